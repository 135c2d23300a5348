"""Find and remove long passages that occur more than once anywhere in a corpus.

A passage of 400 bytes holds a 64-byte string whose hash is the least in it. That string is its anchor, and every
other place of the passage has the same anchor at the same distance, so only anchors are shuffled: about one for every
170 bytes of text. The surroundings of equal anchors are then compared: the text of the passages that have this anchor,
and no more, so each passage is looked up once. The text to the right of the anchors forms a sorted
suffix array; a stack scan over the common prefixes of neighbours builds the tree of intervals that share a prefix,
and where intervals join, members with different text to the left show how far a repeat extends. Every place of a
repeat is found this way, not just neighbours in the array.

An anchor with very many surroundings is first split into parts that share more text, until a task can hold each part.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.exact_dedup import common_prefix
from fleetspark.llm.tables import materialize, read_table, with_given_ids, with_own_ids

GATHERED = 1000  # surroundings of an anchor that one task compares
RANGES = (64, 8, 1)  # how many neighbouring passages around an anchor stay together when it is split, step by step

BYTE_CODES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Lengths:
    """The length of a passage in bytes, and what follows from it."""

    passage: int

    @property
    def anchor(self) -> int:
        """A power of two, between a fourth and an eighth of the passage."""
        return 1 << max(self.passage // 4, 1).bit_length() - 1

    @property
    def before(self) -> int:
        """How far before its anchor a passage can start."""
        return self.passage - self.anchor


PASSAGE = Lengths(400)
SHORT_PASSAGE = Lengths(200)  # fewer bytes than 50 words have in running text


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def find_anchors(text: bytes, size: Lengths) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all passages of a text, and where the text of each anchor's passages starts
    and ends; ties all count."""
    if len(text) < size.passage:
        return (np.empty(0, np.int64),) * 4
    codes, width = BYTE_CODES[np.frombuffer(text, np.uint8)], 1
    while width < size.anchor:
        left = codes[:-width] * MIX
        codes = (left ^ (left >> np.uint64(31))) * MIX + codes[width:]
        width *= 2
    codes ^= codes >> np.uint64(32)
    least = sliding(codes, size.before + 1, np.minimum)
    # A string is an anchor if it is the least of some passage around it: the greatest of those passages' least.
    edge = np.zeros(size.before, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), size.before + 1, np.maximum) == codes)
    # Neighbouring passages with the same least hash form a run; runs and their anchors come in the same order.
    found, turns = codes[at], np.flatnonzero(least[1:] != least[:-1]) + 1
    run = np.concatenate([[0], np.cumsum(found[1:] != found[:-1])])
    first = np.maximum(np.concatenate([[0], turns])[run], at - size.before)
    last = np.minimum(np.concatenate([turns, [len(least)]])[run] - 1, at)
    return at, found.view(np.int64), first, last + size.passage


def anchor_table(docs: DataFrame, size: Lengths) -> DataFrame:
    """doc_id, position, anchor, around (a digest of the text of its passages), reach_before and reach_after (how far that
    text goes from the anchor) for documents (doc_id, text)."""
    names = ["doc_id", "position", "anchor", "around", "reach_before", "reach_after"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = (value.as_py() or "").encode()
                at, codes, start, end = find_anchors(text, size)
                if len(at):
                    around = [hashlib.blake2b(text[s:e], digest_size=8, salt=(p - s).to_bytes(2)).digest()
                              for p, s, e in zip(at.tolist(), start.tolist(), end.tolist())]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([doc_id] * len(at), pa.int64()), pa.array(at), pa.array(codes),
                        pa.array(np.frombuffer(b"".join(around), np.int64)), pa.array(at - start), pa.array(end - at)], names)

    return docs.select("doc_id", "text").mapInArrow(find, ", ".join(f"{name} long" for name in names))


def reaches(places: list[tuple[bytes, bytes, int]], passage: int) -> list[tuple[int, int]]:
    """How far before and after a common anchor each place's text is part of a repeated passage; (0, 0) if it is not.

    ``places`` are different surroundings (reversed text before the anchor, text from the anchor on, occurrences),
    sorted by the text from the anchor on.
    """
    reach = [[len(before), len(after)] if n > 1 else [0, 0] for before, after, n in places]

    def join(large: list, small: list, shared: int) -> list:
        """Merge two intervals that share a prefix. In the order of the text before, the closest member matches furthest."""
        if len(large) < len(small):
            large, small = small, large
        for member in small:
            at = bisect_left(large, member)
            for _, other in large[max(0, at - 1):at + 1]:
                i = member[1]
                before = common_prefix(places[i][0], places[other][0])
                if before + shared >= passage:
                    for k in (i, other):
                        reach[k] = [max(reach[k][0], before), max(reach[k][1], shared)]
            insort(large, member)
        return large

    stack: list[tuple[int, list]] = []  # open intervals: prefix shared with the interval below, members
    for i, (before, after, _) in enumerate(places):
        shared, members = common_prefix(places[i - 1][1], after) if i else 0, [(before, i)]
        while len(stack) > 1 and stack[-1][0] >= shared:
            depth, top = stack.pop()
            below, rest = stack.pop()
            stack.append((below, join(rest, top, depth)))
        stack.append((shared, members))
    while len(stack) > 1:
        depth, top = stack.pop()
        below, rest = stack.pop()
        stack.append((below, join(rest, top, depth)))
    return [tuple(r) for r in reach]


def texts_around(docs: DataFrame, places: DataFrame) -> DataFrame:
    """anchor, around, n, before (reversed) and after for places (doc_id, position, anchor, around, reach_before,
    reach_after, n)."""
    # Written out first: if only few documents have such places, Spark need not shuffle all texts to find them.
    wanted = materialize(places.groupBy("doc_id").agg(F.collect_list(F.struct(
        "position", "anchor", "around", "reach_before", "reach_after", "n")).alias("places")), "wanted-places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch.column(0), batch.column(1)):
                body, rows = text.as_py().encode(), []
                for place in found.as_py():
                    p, left, right = (place.pop(k) for k in ("position", "reach_before", "reach_after"))
                    rows.append(place | {"before": body[p - left:p][::-1], "after": body[p:p + right]})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("anchor", pa.int64()), ("around", pa.int64()), ("n", pa.int64()), ("before", pa.binary()), ("after", pa.binary())]))

    return docs.join(wanted, "doc_id").select("text", "places").mapInArrow(
        cut, "anchor long, around long, n long, before binary, after binary")


REACHES = "anchor long, around long, reach_before long, reach_after long"


def compare_parts(surroundings: DataFrame, size: Lengths) -> DataFrame:
    """Compare all surroundings (anchor, part, around, n, before, after) of each part of an anchor; columns as in REACHES."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor, part and the text from the anchor on."""
        names = [field.split()[0] for field in REACHES.split(", ")]
        now, keys, places, rows = None, [], [], []

        def close() -> None:
            rows.extend((now[0], around, *reach) for around, reach in zip(keys, reaches(places, size.passage)) if reach[1])
            keys.clear()
            places.clear()

        for batch in batches:
            for anchor, part, around, n, before, after in zip(*(c.to_pylist() for c in batch.columns)):
                if (anchor, part) != now:
                    close()
                    now = anchor, part
                keys.append(around)
                places.append((before, after, n))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
                rows.clear()
        close()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return surroundings.select("anchor", "part", "around", "n", "before", "after").repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part", "after").mapInArrow(compare, REACHES)


def split_ranges(found: DataFrame, size: Lengths, held: int, width: int) -> DataFrame:
    """Cut ranges of ``held`` passages around an anchor into ranges of ``width``; ``first`` is the least distance from
    a passage's start to the anchor.

    One row per range that has passages: part is a digest of the text that they all share, span one of all their text.
    Both are compared together with the anchor, which is a hash as well.
    """
    names = ["anchor", "around", "first", "n", "part", "span", "reach_before", "reach_after"]

    def digest(text: bytes, salt: int) -> int:
        return int.from_bytes(hashlib.blake2b(text, digest_size=8, salt=salt.to_bytes(2)).digest(), signed=True)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for anchor, around, before, after, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                text, at = before[::-1] + after, len(before)
                for begin, n in ((r["first"], r["n"]) for r in ranges):
                    for first in range(begin, min(begin + held, size.before + 1), width):
                        last = min(first + width - 1, size.before)
                        if first > at or last < size.passage - len(after):
                            continue  # they have another anchor or would reach over an end of the document
                        left, right = min(last, at), min(size.passage - first, len(after))
                        rows.append((anchor, around, first, n, digest(text[at - first:at - last + size.passage], first),
                                     digest(text[at - left:at + right], left), left, right))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return found.select("anchor", "around", "before", "after", "ranges").mapInArrow(
        split, ", ".join(f"{name} long" for name in names))


def compare_crowded(found: DataFrame, size: Lengths, gathered: int) -> DataFrame:
    """Like ``compare_parts`` for surroundings (anchor, around, n, before, after) of anchors with too many for one task.

    They are split by the text that the passages of a range share. In a part, those that are equal over the whole range
    repeat each other, and one of them goes on. Parts that a task can hold are compared, others split into smaller ranges.
    """
    waiting, held = found.withColumn("ranges", F.array(F.struct(F.lit(0).cast("long").alias("first"), "n"))), size.before + 1
    repeated = [found.where("n > 1").select("anchor", "around", *(
        F.length(side).cast("long").alias(f"reach_{side}") for side in ("before", "after")))]
    part, span = ["anchor", "first", "part"], ["anchor", "first", "part", "span"]
    for width in RANGES:
        ranges = materialize(split_ranges(waiting, size, held, width), "ranges")
        spans = materialize(ranges.groupBy(span).agg(F.sum("n").alias("n"), F.min("around").alias("around")), "spans")
        # Where n is greater, the whole text that was split is known to repeat.
        repeated.append(ranges.where("n = 1").drop("n").join(spans.where("n > 1").select(span), span, "left_semi").select(
            "anchor", "around", "reach_before", "reach_after"))
        if width == 1:
            break  # the passages of a part are equal now
        mixed = spans.join(materialize(spans.groupBy(part).count().where("count > 1"), "mixed-parts"), part)
        # Here n says nothing about the text beyond the range, so each counts once.
        repeated.append(compare_parts(found.withColumn("n", F.lit(1).cast("long")).join(mixed.where(
            F.col("count") <= gathered).select("anchor", "part", "around"), ["anchor", "around"]), size))
        larger = materialize(mixed.where(F.col("count") > gathered).groupBy("anchor", "around").agg(
            F.collect_list(F.struct("first", "n")).alias("ranges")), "larger-parts")
        if larger.isEmpty():
            break
        waiting, held = found.join(larger, ["anchor", "around"]), width
    return reduce(DataFrame.unionAll, repeated).groupBy("anchor", "around").agg(
        F.max("reach_before").alias("reach_before"), F.max("reach_after").alias("reach_after"))


def repeated_surroundings(anchors: DataFrame, docs: DataFrame, size: Lengths, gathered: int) -> DataFrame:
    """anchor, around, reach_before and reach_after for all surroundings of an anchor that hold a repeated passage."""
    kinds = materialize(anchors.groupBy("anchor", "around", "reach_before", "reach_after").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "position")).alias("place")), "surroundings")
    several = materialize(kinds.groupBy("anchor").count().where("count > 1"), "varied-anchors")
    # An anchor that always has the same surroundings needs no text: if it occurs twice, all of them repeat.
    alike = kinds.where("n > 1").join(several, "anchor", "left_anti").select("anchor", "around", "reach_before", "reach_after")
    places = kinds.join(several, "anchor").select(
        "place.doc_id", "place.position", "anchor", "around", "reach_before", "reach_after", "n", "count")
    repeated = alike.unionAll(compare_parts(
        texts_around(docs, places.where(F.col("count") <= gathered)).withColumn("part", F.lit(0).cast("long")), size))
    if several.where(F.col("count") > gathered).isEmpty():
        return repeated
    crowded = materialize(texts_around(docs, places.where(F.col("count") > gathered)), "crowded-anchors")
    return repeated.unionAll(compare_crowded(crowded, size, gathered))


def repeated_spans(docs: DataFrame, size: Lengths, gathered: int) -> DataFrame:
    """doc_id and spans, its byte ranges that are covered by repeated passages; they may overlap."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    anchors = materialize(anchor_table(docs, size), "anchors")
    repeated = materialize(repeated_surroundings(anchors, docs, size, gathered), "repeated")
    start, end = F.greatest(F.col("position") - F.col("reach_before"), F.lit(0)), F.col("position") + F.col("reach_after")
    return materialize(anchors.drop("reach_before", "reach_after").join(repeated, ["anchor", "around"]).groupBy("doc_id").agg(
        F.collect_list(F.struct(start.alias("start"), end.alias("end"))).alias("spans")), "spans")

CUT = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("rest", pa.binary())])


def cut_spans(text: str | None, spans: list[dict] | None) -> dict:
    """A text without its spans, as bytes, and how much went."""
    body = (text or "").encode()
    kept, at, removed, runs = [], 0, 0, 0
    for start, end in sorted((s["start"], min(s["end"], len(body))) for s in spans or ()):
        if start > at or not runs:
            kept.append(body[at:start])
            runs += 1
            at = start
        removed += max(0, end - at)
        at = max(at, end)
    kept.append(body[at:])
    return {"n_bytes": len(body), "n_removed": removed, "n_spans": runs, "rest": b"".join(kept)}


def remove_repeats(docs: DataFrame, size: Lengths = PASSAGE, gathered: int = GATHERED) -> DataFrame:
    """Add a struct column ``_cut`` to documents (doc_id, text, ...): n_bytes, n_removed, n_spans and rest.

    Each byte goes that a passage of the given length covers which also starts elsewhere in the corpus, the same document
    included. A NULL text counts as empty. Repeated rows repeat each other's passages. Rows without a doc_id are left
    as they are. Other columns stay.
    """

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, rest binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut_spans(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], CUT)

    spans = repeated_spans(docs, size, gathered).withColumnRenamed("doc_id", "_doc_id").withColumnRenamed("spans", "_spans")
    return docs.join(spans, docs["doc_id"] == spans["_doc_id"], "left").withColumn("_cut", cut("text", "_spans")).drop("_doc_id", "_spans")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats in the whole documents table: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and text of what is left."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "_cut.n_bytes", "_cut.n_removed", "_cut.n_spans", F.sha2("_cut.rest", 256).alias("kept_sha256"),
                      readable("_cut.rest").alias("text"))


def readable(rest: str) -> Column:
    """Remaining bytes as text; a character that was cut in two becomes U+FFFD."""
    return F.make_valid_utf8(F.col(rest).cast("string"))


def drop_repeats(docs: DataFrame, size: Lengths = SHORT_PASSAGE) -> DataFrame:
    """A documents table whose texts lack all repeated passages; a character that was cut in two becomes U+FFFD."""
    cut = remove_repeats(with_own_ids(docs), size)
    rest = F.when(F.col("_cut.n_removed") > 0, readable("_cut.rest")).otherwise(F.col("text"))
    return with_given_ids(cut.withColumn("text", rest).withColumn("n_chars", F.char_length("text").cast("long")), docs.columns)
