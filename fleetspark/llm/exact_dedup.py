"""Find texts that occur more than once, byte for byte.

Each task inserts its texts into a compressed radix trie whose end nodes hold the owner of a text, so a text goes
over the network once per task however many copies it has. Texts then meet by length and content hash, and a trie
per such partition compares them in full: equal hashes never merge different texts. A trie that outgrows its
memory hands on its largest subtrees, whose entries are merged in the next step like any others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import materialize, read_table

TRIE_BYTES = 64 << 20


class Node:
    """An edge label and what lies below it; ``count`` is 0 where no text ends."""

    __slots__ = ("children", "count", "label", "owner")

    def __init__(self, label: bytes, owner: int | None = None, count: int = 0):
        self.label, self.owner, self.count = label, owner, count
        self.children: dict[int, Node] = {}


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Texts with the largest id and the number of their copies."""

    def __init__(self):
        self.root, self.held = Node(b""), 0

    def insert(self, text: bytes, owner: int | None, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.held += len(text) - at
                node = child
                break
            shared = common_prefix(child.label, text[at:at + len(child.label)])
            if shared < len(child.label):
                fork = Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.children[child.label[0]] = child
                node.children[text[at]] = child = fork
            node, at = child, at + shared
        node.count += count
        if owner is not None and (node.owner is None or owner > node.owner):
            node.owner = owner

    def take(self, subtree: int | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """Remove and return all entries, or those of one subtree of the root."""
        if subtree is None:
            stack, self.root, self.held = [(b"", self.root)], Node(b""), 0
        else:
            stack = [(b"", self.root.children.pop(subtree))]
        while stack:
            before, node = stack.pop()
            text = before + node.label
            if subtree is not None:
                self.held -= len(node.label)
            if node.count:
                yield text, node.owner, node.count
            stack += [(text, child) for child in node.children.values()]


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, kinds = ["text", "owner", "copies"], [pa.binary(), pa.int64(), pa.int64()]
    trie = RadixTrie()
    for batch in batches:
        for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            trie.insert(text.as_py(), owner)
        while trie.held > TRIE_BYTES:
            if rows := list(trie.take(next(iter(trie.root.children)))):
                yield _batch(rows, names, kinds)
    rows = []
    for row in trie.take():
        rows.append(row)
        if len(rows) == 1000:
            yield _batch(rows, names, kinds)
            rows = []
    if rows:
        yield _batch(rows, names, kinds)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text. Rows come sorted by length and hash, so a trie is complete when those change."""
    names, kinds = ["digest", "keep_id", "group_size"], [pa.string(), pa.int64(), pa.int64()]
    trie, now = RadixTrie(), None
    rows = []
    for batch in batches:
        for size, code, text, owner, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if (size, code) != now:
                rows += [(hashlib.sha256(t).hexdigest(), o, n) for t, o, n in trie.take()]
                now = size, code
            trie.insert(text, owner, copies)
        if rows:
            yield _batch(rows, names, kinds)
            rows = []
    if rows := [(hashlib.sha256(t).hexdigest(), o, n) for t, o, n in trie.take()]:
        yield _batch(rows, names, kinds)


def text_owners(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: digest (SHA-256), keep_id (its largest key) and group_size (its rows).

    A NULL text counts as empty. A text whose rows all lack a key has none to keep.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    partial = docs.select(F.col(key).cast("long"), body).mapInArrow(_combine, "text binary, owner long, copies long")
    size, code = F.length("text").alias("size"), F.xxhash64("text").alias("code")
    met = partial.select(size, code, "text", "owner", "copies").repartition("size", "code")
    return met.sortWithinPartitions("size", "code").mapInArrow(_own, "digest string, keep_id long, group_size long")


def mark_copies(docs: DataFrame) -> DataFrame:
    """The owner of each document's text.

    One row per document, repeated rows included: doc_id, keep_id, group_size, kept, text_sha256. Of equal texts the
    row with the largest doc_id stays. Other columns are ignored; an empty table gives no rows.
    """
    owners = materialize(text_owners(docs), "owners")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")
    return (docs.select("doc_id", digest).join(owners, F.col("text_sha256") == owners["digest"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """A documents table with one row per text, that with the largest doc_id.

    Repeated rows count as copies too. Different texts all stay, also if they share their doc_id or have none.
    """
    # The id is left out where it is NULL. With it in the key, the copies of a common text are spread over all tasks.
    owners = text_owners(docs).select(F.concat_ws(" ", "digest", "keep_id").alias("_owner"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    marked = docs.withColumn("_owner", F.concat_ws(" ", digest, F.col("doc_id").cast("long")))
    return marked.join(owners, "_owner", "left_semi").dropDuplicates(["_owner"]).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies in the whole documents table."""
    return mark_copies(read_table(spark, folder, "documents"))
