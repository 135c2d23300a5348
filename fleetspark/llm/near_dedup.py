"""Find documents whose sets of five-word shingles overlap by three quarters or more.

One hash function orders all shingles, and a document's sketch holds its smallest hashes. Two similar documents share
most of their sketch, so they meet in the inverted list of a hash they both retain. Because they must share many,
only a document's rarest retained hashes need lists: text that thousands of documents quote makes no long ones.
The sketch of the union estimates the overlap of a candidate pair, and the full sets decide.

Links are found in two passes. The first compares the members of each list with a few of them, which joins a large
group of near copies with a few comparisons each. The second compares members that are still in different groups. It
first counts the shingles that a set has to itself: no other set can share them, so a copy with too many edits of its
own is not compared with the thousands of others that lie just as far from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.llm.tables import materialize, read_table, with_given_ids, with_own_ids

SHINGLE_WORDS = 5
SIMILAR = 75  # per cent of the union
SKETCH = 64
# Hashes of the union's sketch that a similar pair shares. Of 64 hashes it shares 48 on average, and fewer than 30
# less than once in a million pairs.
SHARED = 30
# The same for the second pass, which has longer sketches: on average 192 are shared, and fewer than 157 as rarely.
LONG_SKETCH = 256
LONG_SHARED = 157
# Members of each list that the first pass compares all others with.
HEADS = 3
CACHED_WORDS = 1_000_000

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


class WordHashes(dict):
    """word -> 64-bit hash, emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        code = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return code


_hashes = WordHashes()


def shingle_set(text: str) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles, as non-negative 64-bit integers.

    Letters A-Z are lower-cased, and words are what ASCII white space separates. A text with fewer than five words has
    one shingle, all of them; one without words has none.
    """
    words = text.encode("utf-8").lower().split()
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(len(words), SHINGLE_WORDS)
    if not size:
        return np.empty(0, np.int64)
    mixed = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIERS[i] + codes[i:len(codes) - size + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MULTIPLIERS[0]
    return np.unique((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(1)).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (a digest of the whole set) and sketch of each document (doc_id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), pa.array(map(len, sets), pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """doc_id and shingles of each document."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(
                    [shingle_set(t.as_py() or "") for t in part.column(1)], pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(gather, "doc_id long, shingles array<long>")


def rare_postings(sets: DataFrame) -> DataFrame:
    """The inverted lists: value, id, n_shingles and lists (all of a set's own) for its rarest retained hashes.

    A similar pair shares at least ``needed`` of its retained hashes. In one common order, rarest first, it then shares
    one of the first ``retained - needed + 1``. Hashes that only one set retains come first and need no list.
    """
    postings = sets.select("id", "n_shingles", F.explode("sketch").alias("value"))
    common = materialize(postings.groupBy("value").count().where("count > 1"), "hash-counts")
    retained = F.least("n_shingles", F.lit(SKETCH))
    # A set that is retained whole shares three quarters with a similar one, or two thirds if that one may be larger
    # than a sketch.
    n = F.col("n_shingles")
    needed = F.when(n > SKETCH, SHARED).when(100 * n > SIMILAR * SKETCH, F.ceil(n * 2 / 3)).otherwise(F.ceil(n * SIMILAR / 100))
    lists = postings.join(common, "value").groupBy("id", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"))
    listed = (retained - needed + 1 - (retained - F.size("shared"))).cast("int")
    values = F.transform(F.slice("shared", 1, F.greatest(listed, F.lit(0))), lambda s: s["value"])
    return lists.where(listed > 0).select("id", "n_shingles", values.alias("lists")).select(
        F.explode("lists").alias("value"), "id", "n_shingles", "lists")


def likely_similar(a: Column, b: Column, size_a: Column, size_b: Column, length: int = SKETCH, least: int = SHARED) -> Column:
    """Do the sketches allow enough overlap? Counts the union's smallest hashes that both sets retain."""
    common = F.array_intersect(a, b)
    # Sets that are retained whole need no estimate.
    exact = reachable(F.size(common), size_a, size_b)
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, length)
    estimate = (F.size(common) >= least) & (F.size(F.array_intersect(common, union)) >= least)
    return close_sizes(size_a, size_b) & F.when(F.greatest(size_a, size_b) <= length, exact).otherwise(estimate)


def close_sizes(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= SIMILAR * F.greatest(a, b)


def refine(open_sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Give sets (id, n_shingles, sketch) a long sketch and n_shared: how many of their shingles another of them holds."""
    ids = open_sets.select(F.col("id").alias("doc_id")).distinct()
    # The short sketch tells apart different texts that carry the same doc_id.
    full = materialize(full_sets(docs.join(ids, "doc_id", "left_semi")).select(
        F.col("doc_id").alias("id"), F.xxhash64(F.slice("shingles", 1, SKETCH)).alias("part"), "shingles").dropDuplicates(["id", "part"]), "open-shingles")
    single = full.select(F.struct("id", "part").alias("holder"), F.explode("shingles").alias("value")).groupBy("value").agg(
        F.min("holder").alias("holder"), F.count("*").alias("holders")).where("holders = 1")
    own = single.groupBy("holder.id", "holder.part").agg(F.count("*").alias("own"))
    return (open_sets.select("id", "n_shingles", F.xxhash64("sketch").alias("part"))
            .join(full.select("id", "part", F.slice("shingles", 1, LONG_SKETCH).alias("sketch")), ["id", "part"])
            .join(own, ["id", "part"], "left")
            .select("id", "sketch", (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("n_shared"), "n_shingles"))


def reachable(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Would sets of these sizes be similar if they had ``shared`` shingles in common?"""
    return 100 * shared >= SIMILAR * (size_a + size_b - shared)


def confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The candidate pairs (u, v) whose full sets are similar."""
    pairs = materialize(pairs, "candidates")
    involved = materialize(pairs.select(F.col("u").alias("doc_id")).unionAll(pairs.select("v")).distinct(), "involved")
    sets = materialize(full_sets(docs.join(involved, "doc_id", "left_semi")), "shingles")
    both = (pairs.join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b")), "v"))
    shared = F.size(F.array_intersect("a", "b"))
    return materialize(both.where(100 * shared >= SIMILAR * (F.size("a") + F.size("b") - shared)).select("u", "v"), "similar")


def link_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Components of similar sets (id, n_shingles, sketch): node and component, without the least node of each."""
    postings = materialize(rare_postings(sets), "postings")
    sketches = sets.select("id", "sketch")

    member = F.struct("id", "n_shingles")
    heads = materialize(postings.groupBy("value").agg(F.array(
        F.min_by(member, "id"), *(F.min_by(member, F.xxhash64("id", F.lit(i))) for i in range(1, HEADS))).alias("heads")), "list-heads")
    stars = postings.join(heads, "value").select("id", "n_shingles", F.explode(F.array_distinct("heads")).alias("first"))
    stars = stars.where((F.col("first.id") != F.col("id")) & close_sizes(F.col("first.n_shingles"), F.col("n_shingles")))
    stars = (stars.select(F.col("id").alias("u"), F.col("first.id").alias("v"), F.col("n_shingles").alias("nu"), F.col("first.n_shingles").alias("nv")).distinct()
             .join(sketches.select(F.col("id").alias("u"), F.col("sketch").alias("su")), "u")
             .join(sketches.select(F.col("id").alias("v"), F.col("sketch").alias("sv")), "v"))
    links = confirm(stars.where(likely_similar(F.col("su"), F.col("sv"), F.col("nu"), F.col("nv"))).select("u", "v"), docs)

    groups = materialize(connected_components(links), "groups")
    placed = materialize(postings.join(groups, postings["id"] == groups["node"], "left").select(
        "value", "id", "n_shingles", "lists", F.coalesce("component", "id").alias("component")), "placed")
    mixed = materialize(placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("value"), "mixed-lists")
    open_lists = materialize(placed.join(mixed, "value", "left_semi"), "open-lists")
    open_sets = materialize(sets.join(open_lists.select("id").distinct(), "id", "left_semi").select("id", "n_shingles", "sketch"), "open-sets")
    open_sets = refine(open_sets, docs).where(reachable(F.col("n_shared"), F.col("n_shingles"), F.col("n_shared")))
    open_lists = materialize(open_lists.join(open_sets.drop("n_shingles"), "id"), "compared-lists")
    u, v = open_lists.alias("u"), open_lists.alias("v")
    # A pair that has several lists in common is compared in the first of them.
    here = F.element_at(F.array_intersect("u.lists", "v.lists"), 1) == F.col("u.value")
    across = u.join(v, (F.col("u.value") == F.col("v.value")) & (F.col("u.id") > F.col("v.id")) & (F.col("u.component") != F.col("v.component"))
                    & reachable(F.least("u.n_shared", "v.n_shared"), F.col("u.n_shingles"), F.col("v.n_shingles")) & here
                    & likely_similar(F.col("u.sketch"), F.col("v.sketch"), F.col("u.n_shingles"), F.col("v.n_shingles"), LONG_SKETCH, LONG_SHARED))
    more = confirm(across.select(F.col("u.id").alias("u"), F.col("v.id").alias("v")), docs)
    return materialize(connected_components(links.unionAll(more)), "components")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of similar documents that each document belongs to.

    One row per document, repeated rows included: doc_id, n_shingles, component_id (the least doc_id that links lead
    to, its own included) and kept (true for that document). A NULL or blank text has no shingles and no links. Other
    columns are ignored, and rows without a doc_id form groups of their own.
    """
    docs = docs.select("doc_id", "text")
    sketched = materialize(sketch_documents(docs), "sketches")
    # Documents with equal sets are one node, named by the least of them.
    sets = materialize(sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min_by("sketch", "doc_id").alias("sketch")), "sets")
    components = link_sets(sets, docs)
    named = materialize(sets.join(components, sets["id"] == components["node"], "left").select(
        "set_id", F.coalesce("component", "id").alias("component_id")), "named-sets")
    found = sketched.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(named, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """A documents table with one document of each group of similar ones.

    Texts are compared whether or not they have a doc_id of their own.
    """
    own = with_own_ids(docs)
    kept = near_duplicates(own).where("kept").select("doc_id")
    return with_given_ids(own.join(kept, "doc_id", "left_semi"), docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents in the whole documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))
