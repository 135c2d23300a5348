"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.runtime import fresh_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query as soon as it ends, not when the driver next collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    given = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, given)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a table once and read it back: it is not computed again for each use or after a lost executor, and
    Spark knows its true size, so it broadcasts it only if that is small and can split its hot keys in joins.

    Nothing reads its shuffle files again, so they don't add up over the steps of a long job."""
    path = fresh_folder(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, ...) of which no two different texts share a doc_id; the given ones are in ``_given_id``.

    Only rows without a doc_id and rows that share theirs get another, made from the text and larger than usual ids.
    """
    given = docs.withColumn("_given_id", F.col("doc_id"))
    unclear = materialize(docs.select("doc_id").groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
                          .select(F.col("doc_id").alias("_unclear_id"), F.lit(True).alias("_unclear")), "unclear-ids")
    if unclear.isEmpty():
        return given
    made = F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    marked = given.join(unclear, F.col("doc_id") == F.col("_unclear_id"), "left")
    own = F.when(F.col("doc_id").isNull() | F.col("_unclear").isNotNull(), made).otherwise(F.col("doc_id"))
    return materialize(marked.withColumn("doc_id", own).drop("_unclear_id", "_unclear"), "own-ids")


def with_given_ids(docs: DataFrame, columns: list[str]) -> DataFrame:
    """These columns of documents from ``with_own_ids``, with the doc_id that was given."""
    return docs.select(*(F.col("_given_id").alias(c) if c == "doc_id" else F.col(f"`{c}`") for c in columns))
