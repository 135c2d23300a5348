"""Typed scans of table folders, bulk loading into snapshot folders, and schema migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark import schema
from fleetspark.dataset import CSV_TABLE_OPTIONS, Dataset, load_dataset, read_table, read_text_table, table_path, typed
from fleetspark.plans.snapshots import read_manifest, read_snapshot, write_snapshot


# Dates and times that a cast keeps whole. It would drop a time zone, digits below a microsecond, or a date's time.
DATE_SHAPE = r"^\d{4,}-\d{1,2}-\d{1,2}\z"
TIME_SHAPE = r"^\d{4,}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,6})?)?)?\z"


def _misread(field: T.StructField) -> Column:
    """Whether a value's text does not cast to its column's type, or only to another value."""
    text, value = F.trim(field.name), typed(field.name, field.dataType)
    kept = F.lit(True)
    if isinstance(field.dataType, T.DecimalType):
        kept = text.try_cast("decimal(38,18)") == value
    elif isinstance(field.dataType, T.DateType):
        kept = text.rlike(DATE_SHAPE)
    elif isinstance(field.dataType, T.TimestampNTZType):
        kept = text.rlike(TIME_SHAPE)
    return F.col(field.name).isNotNull() & ~F.coalesce(value.isNotNull() & kept, F.lit(False))


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read every table of a folder with its fixed schema. Returns (per-table row and column counts,
    values that their column's type cannot hold as they are, as (table_name, column_name, value)). Parquet files
    carry their types, so only CSV and JSON can hold such values."""
    counts = []
    bad_values = spark.createDataFrame([], "table_name string, column_name string, value string")
    for name, sch in schema.ALL_TABLES.items():
        df = read_table(spark, root, name, fmt)
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(sch.fields)).alias("column_count")))
        if fmt != "parquet":
            # All columns of a table are checked in one scan.
            misread = F.array_compact(F.array(*(
                F.when(_misread(f), F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value")))
                for f in sch.fields if not isinstance(f.dataType, T.StringType))))
            bad_values = bad_values.unionByName(read_text_table(spark, root, name, fmt).select(
                F.lit(name).alias("table_name"), F.explode(misread).alias("v")).select("table_name", "v.*"))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report, bad_values


def write_tables(ds: Dataset, root: str, fmt: str) -> None:
    """Write every table of a snapshot as ``<root>/<table>.<format>`` (used to move data between
    formats)."""
    for name in schema.ALL_TABLES:
        df = getattr(ds, name)
        if df is None:
            continue
        w = df.write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            w = w.options(**CSV_TABLE_OPTIONS)
        w.save(table_path(root, name, fmt))


def init_dataset(ds: Dataset, target: str, reset: bool = False) -> DataFrame:
    """Bulk-load the eight tables into a snapshot folder. With a complete snapshot already there and no
    reset, nothing is written; otherwise all tables are written as a new version and marked complete last,
    so a stopped run leaves no complete snapshot and running again finishes the job. Returns
    (table_name, row_count now in the target, written)."""
    spark = ds.spark
    existing = read_manifest(spark, target)
    written = existing is None or reset
    if written:
        write_snapshot(ds.replace(locations=None), target)
    current = read_snapshot(spark, target)
    parts = [current.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count", F.lit(written).alias("written"))
        for n in schema.RELATIONAL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns added after the first release, with the value old rows get (None means NULL).
ADDED_COLUMNS = [
    ("users", "userStatus", "active"),
    ("users", "createTime", None),
    ("users", "updateTime", None),
    ("owners", "verificationStatus", "pending"),
    ("vehicles", "verificationStatus", "pending"),
    ("rentals", "pickupLocation", None),
    ("rentals", "dropoffLocation", None),
]


def migrate_schema(spark: SparkSession, old_root: str, target: str) -> DataFrame:
    """Bring tables written before the status columns existed up to the current schema: reading with the
    current schema adds the missing columns as NULL, and the two status columns get their defaults.
    Present values never change. Writes the migrated users, owners, vehicles and rentals to ``target`` and
    returns one row per added column: (table_name, column_name, default_value, rows_filled)."""
    report = []
    for name in ["users", "owners", "vehicles", "rentals"]:
        path = table_path(old_root, name)
        on_file = set(spark.read.option("mergeSchema", True).parquet(path).columns)
        df = read_table(spark, old_root, name)
        fills = {}
        for table, column, default in ADDED_COLUMNS:
            if table != name:
                continue
            if default is not None:
                fills[column] = default
            missing = column not in on_file
            rows = df.count() if missing else (
                df.where(F.col(column).isNull()).count() if default is not None else 0)
            report.append((name, column, default, rows))
        migrated = df.select([F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills else F.col(c)
                              for c in df.columns])
        migrated.write.mode("errorifexists").parquet(table_path(target, name))
    return spark.createDataFrame(report, "table_name string, column_name string, default_value string, "
                                         "rows_filled bigint")


def load_any(spark: SparkSession, root: str) -> Dataset:
    """A snapshot folder with a manifest, or a plain folder of Parquet tables."""
    if read_manifest(spark, root) is not None:
        return read_snapshot(spark, root)
    return load_dataset(spark, root)


LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, CAST({len(t.fields)} AS INTEGER) AS column_count FROM {n}"
    for n, t in schema.ALL_TABLES.items())

INIT_DATASET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, true AS written FROM {n}" for n in schema.RELATIONAL_TABLES)
