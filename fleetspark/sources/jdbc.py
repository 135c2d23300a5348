"""Reading the eight tables from a relational database over JDBC.

Each table is read in parallel ranges of its integer key (bounds from one small min/max query), then cast
to the fixed schema, so a database copy and a Parquet copy of the same data give identical DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import schema
from fleetspark.dataset import Dataset

# Table names in the relational database, by our table name.
SOURCE_NAMES = {
    "users": "User",
    "owners": "Owner",
    "renters": "Renter",
    "vehicles": "Vehicle",
    "insurances": "Insurance",
    "rentals": "Rental",
    "rental_insurances": "RentalInsurance",
    "payments": "Payment",
}


def _cast(df: DataFrame, name: str) -> DataFrame:
    fields = schema.RELATIONAL_TABLES[name].fields
    lower = {c.lower(): c for c in df.columns}
    return df.select([F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in fields])


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict, partitions: int = 16,
                    quote: str = '"') -> DataFrame:
    """One table, split on its first key column into ``partitions`` ranges."""
    source = SOURCE_NAMES[name]
    key = schema.KEYS[name][0]
    table = f"{quote}{source}{quote}"
    props = {"preferTimestampNTZ": "true", **properties}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                             numPartitions=partitions, properties=props)
    return _cast(df, name)


def read_jdbc(spark: SparkSession, url: str, properties: dict, partitions: int = 16, quote: str = '"') -> Dataset:
    """All eight tables from one database."""
    tables = {n: read_jdbc_table(spark, url, n, properties, partitions, quote) for n in schema.RELATIONAL_TABLES}
    return Dataset(**tables)
