"""A manifest that proves what is in a dataset: one hash tree per source, and one over all sources.

Every 16 neighbouring nodes become one node above them. Nodes are kept in an append log, in the order in which they are
completed (postorder). Where a node stands in it follows from the number of leaves before it, so its siblings are
found by address. Builders work on aligned blocks of 4096 leaves, whose parts of the log don't depend on each other;
the nodes that they end with are the leaves of the next tier.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.tables import materialize, read_table

RUN = 16
TALLEST = 3
BLOCK = RUN**TALLEST  # leaves of one builder
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: binary, after: binary>>"
NODES = f"tree string, number long, path {PATH}, subroot binary, root binary"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def completed(leaf: int) -> int:
    """The position of a leaf in the log: the leaves before it and all nodes that those completed."""
    at = leaf
    while leaf := leaf // RUN:
        at += leaf
    return at


def position(level: int, index: int, leaves: int) -> int:
    """The position of a node, the ``index``-th of its level in a tree of so many leaves (level 0)."""
    return completed(min((index + 1) * RUN**level, leaves) - 1) + level


def height(block: int, leaves: int) -> int:
    """How many levels a builder puts above its leaves: one node must remain, but blocks of larger trees are equally high."""
    levels = TALLEST if block else 0
    while RUN**levels < leaves:
        levels += 1
    return levels


def grow(leaves: list[bytes], levels: int) -> list[bytes]:
    """The log of a tree, made by appending its leaves one by one. Digests are hex text."""
    log, waiting = [], [[] for _ in range(levels + 1)]
    for n, node in enumerate(leaves, 1):
        for level in range(levels + 1):
            log.append(node)
            waiting[level].append(node)
            if level == levels or (len(waiting[level]) < RUN and n < len(leaves)):
                break
            node = sha256(b"".join(waiting[level])).hexdigest().encode()
            waiting[level] = []
    return log


def siblings(log: list[bytes], leaves: int, level: int, index: int) -> dict[str, bytes]:
    """The siblings of a node, before and after it."""
    first, end = index - index % RUN, min(index - index % RUN + RUN, -(-leaves // RUN**level))
    return {"before": b"".join(log[position(level, i, leaves)] for i in range(first, index)),
            "after": b"".join(log[position(level, i, leaves)] for i in range(index + 1, end))}


def paths(log: list[bytes], leaves: int, levels: int) -> Iterator[list[dict[str, bytes]]]:
    """For each leaf its siblings on all levels, from the leaf up."""
    above: list[dict[str, bytes]] = []
    for leaf in range(leaves):
        if leaf % RUN == 0:
            above = [siblings(log, leaves, level, leaf // RUN**level) for level in range(1, levels)]
        yield ([siblings(log, leaves, 0, leaf)] if levels else []) + above


def fold(leaf: bytes, path: list[dict[str, bytes]]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for level in path:
        leaf = sha256(level["before"] + leaf + level["after"]).hexdigest().encode()
    return leaf


def same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``number``, the place of each row in its tree (column tree) in the given order, from 0.

    Rows are dealt by range, so that a large tree spans many tasks; each range starts where those before it end.
    """
    ranges = materialize(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")), "ordered-leaves")
    parts = ranges.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("tree").alias("_tree"), F.col("_part").alias("_range"), "_first",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return ranges.join(starts, same(F.col("tree"), F.col("_tree")) & (F.col("_part") == F.col("_range"))).withColumn(
        "number", F.col("_row") - F.col("_first") + F.col("_before")).drop("_tree", "_part", "_row", "_range", "_first", "_before")


def build_blocks(leaves: DataFrame) -> DataFrame:
    """One row per block of leaves (tree, number, digest, doc_id, tampered): tree, block, log, end (its last node) and its members."""
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("log", pa.binary()), ("end", pa.binary()),
                        ("doc_ids", pa.list_(pa.int64())), ("tampered", pa.list_(pa.binary()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tree and number."""
        now, members = None, []

        def close() -> pa.RecordBatch:
            (tree, block), (digests, doc_ids, tampered) = now, zip(*members)
            log = grow([digest.hex().encode() for digest in digests], height(block, len(digests)))
            members.clear()
            return pa.RecordBatch.from_pylist([{
                "tree": tree, "block": block, "log": bytes.fromhex(b"".join(log).decode()), "end": bytes.fromhex(log[-1].decode()),
                "doc_ids": doc_ids, "tampered": tampered}], schema)

        for batch in batches:
            for tree, block, *member in zip(*(c.to_pylist() for c in batch.columns)):
                if members and (tree, block) != now:
                    yield close()
                now = tree, block
                members.append(member)
        if members:
            yield close()

    blocks = leaves.withColumn("block", F.floor(F.col("number") / BLOCK)).repartition("tree", "block")
    return materialize(blocks.sortWithinPartitions("tree", "block", "number").select("tree", "block", "digest", "doc_id", "tampered").mapInArrow(
        build, "tree string, block long, log binary, end binary, doc_ids array<long>, tampered array<binary>"), "tree-log")


def build_tiers(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, tier by tier, until each tree has a single one. A tier has 1/4096 of the rows below it."""
    tiers = [build_blocks(leaves)]
    while not tiers[-1].where("block > 0").isEmpty():
        tiers.append(build_blocks(tiers[-1].select("tree", F.col("block").alias("number"), F.col("end").alias("digest"),
                                                   F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("tampered"))))
    return tiers


NODE = [("tree", pa.string()), ("number", pa.int64()), ("path", pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))),
        ("subroot", pa.binary()), ("root", pa.binary())]
PROOF = [("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()),
         ("proof_sha256", pa.string()), ("folded_root", pa.string()), ("verified", pa.bool_())]


def node_row(tree: str | None, number: int, leaf: bytes, path: list, above: dict, doc_id: int | None, tampered: bytes | None) -> tuple:
    return tree, number, path, above["subroot"], above["root"]


def proof_row(tree: str | None, number: int, leaf: bytes, path: list, above: dict, doc_id: int | None, tampered: bytes | None) -> tuple:
    root, folded = above["root"], fold(tampered.hex().encode() if tampered else leaf, path)
    proof = sha256(b"".join(level["before"] + level["after"] for level in path)).hexdigest()
    return doc_id, leaf.decode(), above["subroot"].decode(), root.decode(), proof, folded.decode(), folded == root


def descend(blocks: DataFrame, above: DataFrame, row: Callable[..., tuple], columns: list[tuple[str, pa.DataType]], schema: str) -> DataFrame:
    """A row for each leaf of the blocks, with its siblings up to the root.

    ``above`` (tree, number, path, subroot, root) has the node that each block ends with; its path continues those of the block.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                text, leaves = block["log"].hex().encode(), len(block["doc_ids"])
                log = [text[at:at + 64] for at in range(0, len(text), 64)]
                rows = [row(block["tree"], block["block"] * BLOCK + leaf, log[completed(leaf)], path + block["path"], block, *member)
                        for leaf, (path, *member) in enumerate(zip(
                            paths(log, leaves, height(block["block"], leaves)), block["doc_ids"], block["tampered"]))]
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), columns)],
                                                 [name for name, _ in columns])

    ends = above.select(F.col("tree").alias("_tree"), F.col("number").alias("_number"), "path", "subroot", "root")
    return blocks.join(ends, same(F.col("tree"), F.col("_tree")) & (F.col("block") == F.col("_number"))).drop(
        "_tree", "_number", "end").mapInArrow(walk, schema)


def leaf_digest(text: Column) -> Column:
    """The digest of a document's fields, each as its length in bytes and its value; ``-`` stands for NULL."""
    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*(part(text if name == "text" else F.col(name)) for name in FIELDS)), 256))


def prove(docs: DataFrame, changed: Column, tampered_text: Column) -> DataFrame:
    """Build the manifest of a documents table and check every document against it.

    Where ``changed`` holds, the document is checked as if its text were ``tampered_text``. Columns: doc_id, leaf,
    subroot (its source's root), root, proof_sha256 (of its siblings, from the leaf up), folded_root (what the checked
    document and the siblings lead to) and verified. Documents of a source are ordered by doc_id, NULL first, then by
    digest; those without a source form one of their own. An empty table has no root and gives no rows.
    """
    leaves = materialize(docs.select("doc_id", F.col("source").alias("tree"), leaf_digest(F.col("text")).alias("digest"),
                                     F.when(changed, leaf_digest(tampered_text)).alias("tampered")), "leaves")
    tiers = build_tiers(numbered(leaves, ["doc_id", "digest"]))
    none = F.lit(None)
    sources = materialize(numbered(tiers[-1].select(none.cast("string").alias("tree"), F.col("tree").alias("source"),
                                                    F.col("end").alias("digest")), ["source"]), "sources")
    top = build_tiers(sources.select("tree", "number", "digest", none.cast("long").alias("doc_id"), none.cast("binary").alias("tampered")))
    nodes = top[-1].select("tree", F.col("block").alias("number"), F.array().cast(PATH).alias("path"), F.lit(b"").alias("subroot"),
                           F.encode(F.lower(F.hex("end")), "UTF-8").alias("root"))
    for tier in reversed(top):
        nodes = descend(tier, nodes, node_row, NODE, NODES)
    nodes = nodes.drop("tree", "subroot").join(sources.select("number", "source", "digest"), "number").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("number"), "path",
        F.encode(F.lower(F.hex("digest")), "UTF-8").alias("subroot"), "root")
    for tier in reversed(tiers[1:]):
        nodes = descend(tier, nodes, node_row, NODE, NODES)
    return descend(tiers[0], nodes, proof_row, PROOF, PROOFS)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Check the whole documents table against its manifest, with every fifth text put in lower case (A-Z) beforehand."""
    docs = read_table(spark, folder, "documents")
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return prove(docs, fifth, F.translate("text", ascii_uppercase, ascii_lowercase))
