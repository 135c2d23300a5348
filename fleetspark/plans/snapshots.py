"""Snapshot folders: a set of tables written together and marked complete last.

A snapshot folder holds versions. Each version writes the tables a job changed into its own sub-folder and
then a small manifest naming the files of every table, so unchanged tables are referred to, not copied. A table
that only gained rows keeps its files, and just the new rows are written beside them.
The manifest is written last: a version without one is unfinished and never read. The newest manifest is
the folder's current snapshot, so replacing a snapshot only adds files; nothing is updated in place or
deleted.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetspark import schema
from fleetspark.dataset import Dataset, read_table

MANIFESTS = "_manifests"

# Columns each written table is sorted by within its partitions (no shuffle), so Parquet row groups carry
# narrow min/max ranges for the filters that jobs push down: rentals by start time for date searches.
WRITE_ORDER = {"rentals": ["rentalStartTime"]}


def write_snapshot(ds: Dataset, folder: str, changed: set[str] | None = None) -> dict:
    """Write a new version under ``folder``: the ``changed`` tables (all when None, or when a table's
    source is unknown), then its manifest. Of a table that only had rows appended, those rows are written.
    Returns the manifest."""
    spark = ds.spark
    folder = folder.rstrip("/")
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    known = ds.locations or {}
    tables = {}
    for name in schema.RELATIONAL_TABLES:
        if changed is None or name in changed or name not in known:
            path = f"{folder}/{version}/{name}.parquet"
            appended = (ds.changes or {}).get(name) if name in known else None
            df = ds.table(name) if appended is None else appended
            if name in WRITE_ORDER:
                df = df.sortWithinPartitions(*WRITE_ORDER[name])
            df.write.mode("errorifexists").parquet(path)
            tables[name] = [*([] if appended is None else known[name]), (path, "parquet")]
        else:
            tables[name] = list(known[name])
    manifest = {"version": version, "tables": tables}
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string").coalesce(1).write.mode(
        "errorifexists").text(f"{folder}/{MANIFESTS}/{version}")
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    """The newest complete version's manifest, or None when the folder holds no complete snapshot."""
    try:
        # Versions sort by time, so only the newest manifest leaves the executors.
        newest = spark.read.text(f"{folder.rstrip('/')}/{MANIFESTS}/*").agg(
            F.max_by("value", F.get_json_object("value", "$.version"))).first()[0]
    except AnalysisException:
        return None
    return json.loads(newest) if newest else None


def read_snapshot(spark: SparkSession, folder: str) -> Dataset:
    """Load the current snapshot of a folder written by ``write_snapshot``."""
    manifest = read_manifest(spark, folder)
    if manifest is None:
        raise FileNotFoundError(f"no complete snapshot in {folder}")
    tables = {}
    for name, files in manifest["tables"].items():
        tables[name] = reduce(DataFrame.unionAll, [read_table(spark, path.rpartition("/")[0], name, fmt) for path, fmt in files])
    return Dataset(**tables, locations=manifest["tables"])
