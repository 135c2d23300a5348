"""Selecting rows by key: a short list of ids, a DataFrame of ids, or everything."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Ids = Iterable[int] | DataFrame | None


def select_keys(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``ids``. A list becomes an ``isin`` filter that reaches the
    Parquet scan; a DataFrame of ids (first column, or one named ``column``) becomes a left-semi join, so
    repeated ids never repeat rows. ``None`` keeps every row."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        key = column if column in ids.columns else ids.columns[0]
        wanted = ids.select(F.col(key).cast("bigint").alias(column)).where(F.col(column).isNotNull())
        return df.join(wanted, column, "left_semi")
    values = [int(i) for i in ids]
    return df.where(F.col(column).isin(values))


def assign_keys(existing: DataFrame, key: str, new_rows: DataFrame, new_key: str | None = None,
                floor: int = 0, block: int = 1 << 20) -> DataFrame:
    """Give ``new_rows`` consecutive ids above the largest ``key`` in ``existing`` (or ``floor``, if
    higher), in ``seq`` order, without gaps: the row with the smallest seq gets max + 1.

    A global ``row_number`` would run in one task. Instead rows are numbered inside blocks of ``block``
    consecutive log positions, and each block is offset by the number of new rows in earlier blocks; only
    the small table of per-block counts is ordered as a whole. The result does not depend on partitioning.
    """
    from pyspark.sql import Window

    name = new_key or key
    base = F.greatest(F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0)), F.lit(int(floor))).cast("bigint")
    rows = new_rows.withColumn("_blk", F.floor(F.col("seq") / F.lit(block)).cast("bigint"))
    counts = rows.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("_blk", "_off")
    ranked = rows.withColumn("_r", F.row_number().over(Window.partitionBy("_blk").orderBy("seq")))
    return ranked.join(offsets, "_blk").withColumn(
        name, (base + F.col("_off") + F.col("_r")).cast("bigint")).drop("_blk", "_off", "_r")
