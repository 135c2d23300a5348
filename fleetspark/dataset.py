"""The tables of one marketplace snapshot, read with their fixed schemas."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark import schema

TABLE_NAMES = tuple(schema.ALL_TABLES)


@dataclasses.dataclass(frozen=True)
class Dataset:
    """One consistent snapshot: a DataFrame per table. ``command_log`` is absent for a bare snapshot."""

    users: DataFrame
    owners: DataFrame
    renters: DataFrame
    vehicles: DataFrame
    insurances: DataFrame
    rentals: DataFrame
    rental_insurances: DataFrame
    payments: DataFrame
    command_log: DataFrame | None = None
    # The (path, format) pairs each table was read from, so a new snapshot can refer to what it did not change.
    locations: dict | None = None
    # What happened to tables since they were read: the rows appended to each, or None if it was replaced.
    changes: dict | None = None

    @property
    def spark(self) -> SparkSession:
        return self.rentals.sparkSession

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"this snapshot has no {name} table")
        return df

    def replace(self, **tables: DataFrame) -> Dataset:
        """A new snapshot with some tables swapped."""
        return dataclasses.replace(self, **tables, changes=(self.changes or {}) | dict.fromkeys(tables))

    def append(self, **rows: DataFrame) -> Dataset:
        """A new snapshot with rows added to some tables, whose other rows stay as they are."""
        changes, tables = dict(self.changes or {}), {}
        for name, new in rows.items():
            new = new.select([F.col(f.name).cast(f.dataType) for f in schema.ALL_TABLES[name].fields])
            tables[name] = self.table(name).unionByName(new)
            if name not in changes:
                changes[name] = new
            elif changes[name] is not None:
                changes[name] = changes[name].unionByName(new)
        return dataclasses.replace(self, **tables, changes=changes)

    def relational(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schema.RELATIONAL_TABLES}

    def register_views(self, prefix: str = "") -> None:
        """Expose every table as a temporary view, for users who prefer SQL."""
        for name in TABLE_NAMES:
            df = getattr(self, name)
            if df is not None:
                df.createOrReplaceTempView(prefix + name)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Where a table lives under a snapshot folder: ``<root>/<name>.<format>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


# CSV table folders: header, quotes doubled, text kept as is, and NULL written as \N so that it reads back
# apart from the empty string.
CSV_TABLE_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "\\N",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_text_table(spark: SparkSession, root: str, name: str, fmt: str) -> DataFrame:
    """A CSV or JSON table with every column as the text it holds."""
    reader = spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.ALL_TABLES[name].fields]))
    if fmt == "csv":
        reader = reader.options(**CSV_TABLE_OPTIONS)
    return reader.format(fmt).load(table_path(root, name, fmt))


def typed(column: str, data_type: T.DataType) -> Column:
    """A text column as another type: spaces around a value don't matter, and what does not cast is NULL."""
    return F.col(column) if isinstance(data_type, T.StringType) else F.trim(column).try_cast(data_type)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema. CSV and JSON values that do not cast become NULL; see
    ``sources.tables`` for the reader that also reports them."""
    if fmt != "parquet":
        return read_text_table(spark, root, name, fmt).select([
            typed(f.name, f.dataType).alias(f.name) for f in schema.ALL_TABLES[name].fields])
    df = spark.read.schema(schema.ALL_TABLES[name]).parquet(table_path(root, name))
    # Non-nullable key fields in the schema are a statement of intent; the file decides actual nulls.
    return df.select([F.col(f.name) for f in schema.ALL_TABLES[name].fields])


def load_dataset(spark: SparkSession, root: str, fmt: str = "parquet", with_log: bool = True) -> Dataset:
    """Lazily read a snapshot folder holding one file set per table."""
    tables = {name: read_table(spark, root, name, fmt) for name in schema.RELATIONAL_TABLES}
    log = read_table(spark, root, "command_log", fmt) if with_log else None
    locations = {name: [(table_path(root, name, fmt), fmt)] for name in schema.RELATIONAL_TABLES}
    return Dataset(**tables, command_log=log, locations=locations)
