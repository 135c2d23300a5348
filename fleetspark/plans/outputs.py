"""Writing job outputs to fresh folders and reading them back.

Reading a written table back both cuts the lineage (later steps start from files, not from a long plan)
and returns exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetspark.runtime import fresh_folder


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    df.write.mode(mode).format(fmt).save(path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
