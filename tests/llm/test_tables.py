"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from fleetspark.llm.tables import materialize


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").splitlines() if "/shuffle_" in name}


def test_written_tables_leave_no_shuffle_files(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    given, before = spark.conf.get(key), shuffle_files(spark)
    numbers = spark.range(1000)
    written = materialize(numbers.groupBy((F.col("id") % 7).alias("rest")).count().join(numbers, F.col("rest") == F.col("id")), "numbers")
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left and written.count() == 7 and spark.conf.get(key) == given
