"""Admin exports: single CSV files in the dialect of Python's csv module, and JSON lines.

CSV dialect: comma separator, double quotes only where needed, quotes doubled, CRLF line ends, NULL and
empty text both written as an empty field, text byte for byte (no trimming, line breaks inside fields
kept), decimals with their two places, and zone-less times as ``yyyy-MM-dd HH:mm:ss`` whatever the
session time zone.

A single output file is the point of these exports. On a mounted disk many tasks write it, each its own range of
the file. Other stores (HDFS, object stores) can't write into the middle of a file, so one task writes it there.
Reading back is parallel everywhere.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.dataset import Dataset

USER_EXPORT_COLUMNS = ["user_id", "userType", "userStatus", "name", "gmail", "identityNo", "address"]
VEHICLE_EXPORT_COLUMNS = ["vehicle_id", "owner_id", "carType", "lisenceNum", "year", "seatNum", "status",
                          "dailyPrice", "brand", "model", "location", "verificationStatus"]


def csv_field(c: Column, data_type: T.DataType) -> Column:
    """One field as Python's csv module writes it: quoted (quotes doubled) only when it holds a comma, a
    quote or a line break; NULL as an empty field; times as yyyy-MM-dd HH:mm:ss, decimals with their
    scale."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        text = F.substring(c.cast("string"), 1, 19)
    else:
        text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """A path as the operating system knows it, or None if it is in a store that only Hadoop's file systems read."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def join_files(spark: SparkSession, head: bytes, files: list[str], target: str) -> None:
    """Write ``head`` and then all files into the new file ``target``; each file is copied by a task of its own."""
    starts = list(accumulate(map(os.path.getsize, files), initial=len(head)))
    with open(target, "xb") as out:
        out.write(head)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                with open(files[i], "rb") as source, open(target, "r+b") as out:
                    out.seek(starts[i])
                    shutil.copyfileobj(source, out, 1 << 20)
            yield batch

    if files:
        spark.range(0, len(files), 1, len(files)).mapInArrow(copy, "id long").count()


def write_single_csv(df: DataFrame, key: str, path: str) -> str:
    """Write ``df`` ordered by ``key`` as one CSV file with a header under ``path``, a new folder.

    Each line is built as text and written by the text writer with CRLF line ends, so field text,
    line breaks inside quoted fields included, is kept byte for byte."""
    spark, names = df.sparkSession, ",".join(df.columns)
    line = F.concat_ws(",", *[csv_field(F.col(f.name), f.dataType) for f in df.schema.fields])
    rows = df.select(F.lit(1).alias("_h"), F.col(key).cast("bigint").alias("_k"), line.alias("value"))
    options = {"lineSep": "\r\n", "compression": "none"}
    folder = mounted_path(spark, path)
    if folder is None:
        header = spark.createDataFrame([(0, None, names)], "_h int, _k bigint, value string")
        out = header.unionByName(rows).repartition(1).sortWithinPartitions("_h", "_k").select("value")
        out.write.mode("errorifexists").options(**options).text(path)
        return path
    os.makedirs(folder)
    sorted_lines = f"{folder}/_lines"  # readers skip names with an underscore
    rows.orderBy("_k").select("value").write.options(**options).text(f"file://{sorted_lines}")
    files = sorted((f for f in os.listdir(sorted_lines) if f.startswith("part-")), key=lambda f: int(f.split("-")[1]))
    join_files(spark, f"{names}\r\n".encode(), [f"{sorted_lines}/{f}" for f in files], f"{sorted_lines}/joined")
    os.rename(f"{sorted_lines}/joined", f"{folder}/part-00000.csv")
    shutil.rmtree(sorted_lines)
    return path


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of one CSV file with CRLF line ends, as text without the header.

    Tasks read ranges of the file. A line with an odd number of quotes opens or closes a field that goes on over line
    ends, so the number of such lines before a range tells whether it starts within a field.
    """
    text = F.col("value")
    quotes = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\r\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("range"), (quotes % 2).cast("long").alias("turns"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("range").agg(F.sum("turns").alias("turns")).select(
        "range", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("before"))  # one row per range
    before = ranges.agg(F.map_from_entries(F.collect_list(F.struct("range", "before")))).scalar()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the place of each line, and the number of its record if that has several lines."""
        now = at = seen = None
        for batch in batches:
            places, records = [], []
            for start, turns, count in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if start != now:
                    now, at, seen = start, start, count
                places.append(at)
                records.append(seen // 2 if turns or seen % 2 else None)
                at, seen = at + 1, seen + turns
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.int64()), pa.array(records, pa.int64())],
                                             ["value", "place", "record"])

    numbered = lines.select("value", "range", "turns", before[F.col("range")].alias("before")).mapInArrow(
        number, "value string, place long, record long").where("place > 0")
    parts = F.sort_array(F.collect_list(F.struct("place", "value")))
    return numbered.where("record IS NULL").select("value").unionAll(
        numbered.where("record IS NOT NULL").groupBy("record").agg(parts.alias("parts")).select(
            F.array_join("parts.value", "\r\n").alias("value")))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """An exported CSV read back as text, empty fields as empty strings."""
    fields = F.from_csv("value", ", ".join(f"`{c}` string" for c in columns), {
        "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    df = csv_records(spark, path).select(fields.alias("fields"))
    return df.select([F.coalesce(F.col(f"fields.`{c}`"), F.lit("")).alias(c) for c in columns])


def export_users_csv(ds: Dataset, path: str) -> str:
    """All users, seven columns, by user id; no password or times."""
    return write_single_csv(ds.users.select(*USER_EXPORT_COLUMNS), "user_id", path)


def export_vehicles_csv(ds: Dataset, path: str) -> str:
    """All vehicles, twelve columns (no photo, register time or description), by vehicle id."""
    return write_single_csv(ds.vehicles.select(*VEHICLE_EXPORT_COLUMNS), "vehicle_id", path)


def export_rentals_csv(ds: Dataset, path: str) -> str:
    """All rentals, all fourteen columns, by rental id."""
    return write_single_csv(ds.rentals, "rental_id", path)


JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "encoding": "UTF-8"}


def export_json(df: DataFrame, path: str) -> str:
    """Any result as JSON lines: one object per row, every field present (NULL as null), times as
    ``yyyy-MM-dd HH:mm:ss``, non-ASCII text unescaped. Written in parallel, one file per task."""
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def _csv_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for c, kind in columns:
        if kind == "time":
            parts.append(f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S'), '') AS {c}")
        else:
            parts.append(f"coalesce(CAST({c} AS VARCHAR), '') AS {c}")
    return f"SELECT {', '.join(parts)} FROM {table}"


EXPORT_USERS_CSV_SQL = _csv_sql("users", [(c, "text") for c in USER_EXPORT_COLUMNS])
EXPORT_VEHICLES_CSV_SQL = _csv_sql("vehicles", [(c, "text") for c in VEHICLE_EXPORT_COLUMNS])
EXPORT_RENTALS_CSV_SQL = _csv_sql("rentals", [
    (c, "time" if c in ("rentalStartTime", "rentalEndTime", "returnTime", "createTime") else "text")
    for c in ["rental_id", "vehicle_id", "renter_id", "rentalStartTime", "rentalEndTime", "pickupLocation",
              "dropoffLocation", "totalAmount", "orderStatus", "paymentStatus", "returnTime", "dailyPrice",
              "createTime", "insurance_id"]])
