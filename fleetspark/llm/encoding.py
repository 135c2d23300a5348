"""Encode texts into token ids and decode ids into text, with any vocabulary file of the tokenizers library.

The words of a text are cut at forced boundaries and encoded piecewise; see ``bpe``. A NULL text counts as
empty and has no ids. Rows are independent: repeated rows and ties give repeated results, an empty table gives an
empty one, and no column but the given one is read, so others may have any name.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.bpe import read_vocabulary, shared_codec, vocabulary_path
from fleetspark.llm.tables import read_table


def encoder(spark: SparkSession, vocabulary: str):
    """A function of a text column: its ids, as little-endian unsigned 32-bit integers in a binary column."""
    held = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = shared_codec(held.value)
        return pa.array([codec.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode


def decoder(spark: SparkSession, vocabulary: str):
    """A function of a column of such ids: their text, special tokens included."""
    held = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = shared_codec(held.value)
        return pa.array([codec.decode(i.as_py() or b"") for i in ids], pa.string())

    return decode


def n_ids(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encoding_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, to compare tokenizer versions.

    One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    text = read_vocabulary(vocabulary or vocabulary_path("word_bpe_49k.json"))
    encode, decode = encoder(spark, text), decoder(spark, text)
    tokens = read_table(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return tokens.select("doc_id", n_ids(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(decode("ids").cast("binary"), 256).alias("decoded_sha256"))
