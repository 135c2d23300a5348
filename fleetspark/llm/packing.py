"""Pack tokenized documents into training sequences of fixed length, similar documents together.

A document's hashed word counts are projected to a few dimensions, and its cell there gets a number along a Hilbert
curve, so documents with close numbers have similar words. The table is sorted by that number across the cluster,
and each task packs its stretch of the curve: long documents are cut into full sequences, and what remains of each
goes where it leaves the least room. Only a few numbers per piece are shuffled, never text or ids.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fleetspark.llm.bpe import read_vocabulary, shared_codec, vocabulary_path
from fleetspark.llm.tables import materialize, read_table

SEQUENCE_TOKENS = 2048
DIMENSIONS, BITS = 4, 12
BUCKETS = 1 << 16
# Sequences that later documents of the same task may still fill.
OPEN_SEQUENCES = 20_000

PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The position along the Hilbert curve of each row of cell coordinates, each of ``bits`` bits."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        low = q - 1
        for i in range(n):
            inverted = (x[i] & q) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> b & 1
    return key


def curve_cells(vectors: np.ndarray) -> np.ndarray:
    """Cells of projected vectors by direction alone, so that a document's length does not move it."""
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = vectors / np.where(size == 0, 1, size)
    return np.minimum(((unit + 1) / 2 * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, size: int = SEQUENCE_TOKENS,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``size`` ids, the end-of-document id included.

    Columns: the key, curve (place along the Hilbert curve), start, length, ids_crc32, doc_tokens.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(held.value)
        axes = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS), np.float32)
        for batch in batches:
            keys, vectors, rows = batch.column(0), [], []
            for i, t in enumerate(batch.column(1)):
                ids = codec.encode(t.as_py() or "") + end
                vectors.append(axes.take(np.frombuffer(ids, np.uint32) % BUCKETS, axis=0).sum(axis=0))
                n, view = len(ids) // 4, memoryview(ids)
                rows += [(i, s, min(size, n - s), zlib.crc32(view[4 * s:4 * (s + size)]), n) for s in range(0, n, size)]
            if not rows:
                continue
            at, *numbers = map(pa.array, zip(*rows))
            curve = pa.array(hilbert_keys(curve_cells(np.array(vectors))))
            yield pa.RecordBatch.from_arrays([keys.take(at), curve.take(at), *numbers], [
                key, "curve", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, curve long, {PIECE}")


def place_pieces(lengths: list[int], size: int, room: list[tuple[int, int]], first: int) -> tuple[list, list, int]:
    """Best fit, longest first: the sequence and offset of each piece, and the next unused sequence number.

    ``room`` holds (free ids, sequence) of sequences that still have some, in order, and is updated.
    """
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[i], 0))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free, number, first = size, first, first + 1
        sequence[i], offset[i] = number, size - free
        if free > lengths[i]:
            insort(room, (free - lengths[i], number))
    return sequence, offset, first


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, key: str = "doc_id") -> DataFrame:
    """Give each piece of ``cut_documents`` a sequence and its offset there.

    Sequences are filled without gaps from offset 0. Rows with equal curve positions are ordered by key and start,
    so a crowd of equal documents is spread over tasks like any other stretch of the curve.
    """

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        room: list[tuple[int, int]] = []
        following = TaskContext.get().partitionId() << 40
        for frame in frames:
            sequence, offset, following = place_pieces(frame["length"].tolist(), size, room, following)
            del room[:-OPEN_SEQUENCES]
            yield frame.assign(sequence_id=sequence, offset=offset)

    ordered = pieces.repartitionByRange("curve", key, "start").sortWithinPartitions("curve", key, "start")
    kind = pieces.schema[key].dataType.simpleString()
    return ordered.mapInPandas(place, f"`{key}` {kind}, curve long, {PIECE}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of 2048 ids.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset. An empty or NULL text is a
    document of one id, the end mark. Repeated rows are packed as often as they occur. An empty table gives no rows.
    Other columns are ignored.
    """
    words = read_vocabulary(vocabulary or vocabulary_path("byte_bpe_50k.json"))
    pieces = materialize(cut_documents(docs, words, end_id), "pieces")
    return pack(pieces).drop("curve")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The packing plan of the whole documents table."""
    return pack_documents(read_table(spark, folder, "documents"))
