"""Count the tokens of texts without shuffling a single word.

The first tier is a broadcast table of frequent words with their token counts: the words that the vocabulary
holds whole, since a byte-pair vocabulary is itself the list of the commonest strings. Its size is bounded by the
vocabulary. Words outside it are encoded once per worker and remembered there, in a cache of bounded size.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.bpe import ODD, WordCache, read_vocabulary, shared_codec, vocabulary_path
from fleetspark.llm.tables import read_table

CONTEXT_TOKENS = 512

_caches: dict[int, WordCache] = {}


def frequent_lengths(vocabulary: str) -> dict[str, int]:
    """word -> number of tokens, for every vocabulary entry that is one whole word of some text."""
    codec = shared_codec(vocabulary)
    words = (codec.decode(codec.vocab[t].to_bytes(4, "little")) for t in codec.vocab)
    return {w: len(codec.encode(w)) // 4 for w in words if not ODD.search(w) and codec.split(w) == [w]}


def token_counter(spark: SparkSession, vocabulary: str):
    """A function of a text column: its number of tokens. NULL counts as empty and has none."""
    held = spark.sparkContext.broadcast((vocabulary, frequent_lengths(vocabulary)))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        words, lengths = held.value
        codec = shared_codec(words)
        if id(codec) not in _caches:
            _caches[id(codec)] = WordCache(codec, len, lengths)
        cache = _caches[id(codec)]
        return pa.array([sum(codec.values(t.as_py() or "", cache)) for t in texts], pa.int64())

    return count


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None,
                          limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context.

    One row per document, repeated rows included: doc_id, n_bytes, n_tokens, over_limit.
    """
    count = token_counter(spark, read_vocabulary(vocabulary or vocabulary_path("byte_bpe_50k.json")))
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
