"""Snapshots that keep the rules of the relational schema, and the differences between two snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import schema
from fleetspark.dataset import Dataset
from fleetspark.operators.quality import CHECK_CONSTRAINTS_SQL, key_text, missing_parents, row_rules
from fleetspark.plans.outputs import materialize
from fleetspark.sqltext import named_columns


def _without_copies(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """One row of each key, the first by a hash of its content, and the others. Only rows of repeated keys are sorted."""
    keys = list(schema.KEYS[table])
    repeated = materialize(rows.groupBy(*keys).count().where("count > 1").select(*keys), f"repeated-{table}")
    if repeated.isEmpty():
        return rows, rows.limit(0)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64(*rows.columns)))
    copies = materialize(rows.join(repeated, keys, "left_semi").withColumn("_place", place), f"copies-{table}")
    alone = rows.join(repeated, keys, "left_anti")
    return alone.unionByName(copies.where("_place = 1").drop("_place")), copies.where("_place > 1").drop("_place")


def consistent_snapshot(ds: Dataset) -> tuple[Dataset, dict[str, DataFrame]]:
    """The largest part of a snapshot that breaks no rule of the schema, and the removed rows of each table.

    A row goes if it breaks a rule itself (``cascaded`` is false), or if a non-NULL foreign key of it refers to a row
    that goes (``cascaded`` is true). Of rows with the same key one stays. Removed rows keep all their columns.

    Tables are taken parents first. A table is only joined with the keys that are gone from its parents; these are
    written out before, so Spark broadcasts them if they are few and otherwise can split keys that many rows refer to.
    """
    missing = missing_parents(ds)
    gone = {parent: missing.where(F.col("parent") == parent).select("value", F.lit(True).alias("missing"))
            for parent in dict.fromkeys(k[2] for k in schema.FOREIGN_KEYS)}
    kept, removed = {}, {}
    for table in schema.RELATIONAL_TABLES:
        own, passed_on = reduce(Column.__or__, [condition for condition, _ in row_rules(table)]), F.lit(False)
        rows = ds.table(table)
        columns = rows.columns
        for i, (_, column, parent, _) in enumerate(k for k in schema.FOREIGN_KEYS if k[0] == table):
            lost = gone[parent].select(F.col("value").alias(f"_value{i}"), F.col("missing").alias(f"_missing{i}"))
            rows = rows.join(lost, F.col(column) == F.col(f"_value{i}"), "left")
            own, passed_on = own | F.coalesce(f"_missing{i}", F.lit(False)), passed_on | F.col(f"_value{i}").isNotNull()
        marked = rows.select(*columns, F.when(own, False).when(passed_on, True).alias("cascaded"))
        kept[table], copies = _without_copies(marked.where("cascaded IS NULL").drop("cascaded"), table)
        removed[table] = materialize(marked.where("cascaded IS NOT NULL").unionByName(
            copies.withColumn("cascaded", F.lit(False))), f"quarantine-{table}")
        if table in gone:
            key = schema.KEYS[table][0]
            # A key is gone if all its rows are; one of several copies stays.
            lost = removed[table].select(F.col(key).alias("value")).where("value IS NOT NULL").distinct()
            if not copies.isEmpty():
                lost = lost.join(kept[table].select(F.col(key).alias("value")), "value", "left_anti")
            gone[table] = materialize(gone[table].unionByName(lost.withColumn("missing", F.lit(False))), f"gone-{table}")
    return ds.replace(**kept), removed


def removed_keys(removed: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_value and cascaded of all removed rows."""
    return reduce(DataFrame.unionAll, [rows.select(F.lit(table).alias("table_name"), key_text(table).alias("key_value"), "cascaded")
                                       for table, rows in removed.items()])


def table_changes(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """The rows of a table that differ between two snapshots, matched by key.

    Columns: the new values (of deleted rows only the key), change (inserted, deleted or updated) and changed_columns,
    in the table's order, for updated rows. NULL equals NULL; text differs by any character. Keys must be unique.
    """
    keys = list(schema.KEYS[table])
    others = [c for c in before.columns if c not in keys]
    old = before.select(*keys, F.struct(F.lit(1).alias("_there"), *others).alias("_old"))
    new = after.select(*keys, F.struct(F.lit(1).alias("_there"), *others).alias("_new"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in others)))
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").when(F.size(differing) > 0, "updated")
    return old.join(new, keys, "full_outer").withColumn("change", change).where("change IS NOT NULL").select(
        *keys, *(F.col(f"_new.{c}").alias(c) for c in others), "change",
        F.when(F.col("change") == "updated", differing).alias("changed_columns"))


def apply_changes(before: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """A table with a change set of ``table_changes`` applied: exactly the later snapshot's rows."""
    keys = list(schema.KEYS[table])
    return before.join(changes.select(*keys), keys, "left_anti").select(*before.columns).unionByName(
        changes.where("change != 'deleted'").select(*before.columns))


def snapshot_changes(before: Dataset, after: Dataset) -> dict[str, DataFrame]:
    """The change set of each table that may differ between two snapshots, written with the new values."""
    tables = [t for t in schema.RELATIONAL_TABLES if before.table(t) is not after.table(t)]
    return {table: materialize(table_changes(before.table(table), after.table(table), table), f"changes-{table}") for table in tables}


def changed_keys(spark, changes: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_value, change and changed_columns of all changes, without any values."""
    none = spark.createDataFrame([], "table_name string, key_value string, change string, changed_columns array<string>")
    return reduce(DataFrame.unionAll, [rows.select(F.lit(table).alias("table_name"), key_text(table).alias("key_value"),
                                                   "change", "changed_columns") for table, rows in changes.items()], none)


def _consistent_snapshot_sql() -> str:
    """Parents first: a row is out if a violation names it, or a row it refers to is out."""
    parts = [f"broken AS (SELECT DISTINCT table_name, key_value FROM ({CHECK_CONSTRAINTS_SQL}))"]
    for table, keys in schema.KEYS.items():
        key = " || ':' || ".join(f"CAST(t.{k} AS VARCHAR)" for k in keys)
        own = f"EXISTS (SELECT 1 FROM broken b WHERE b.table_name = '{table}' AND b.key_value = {key})"
        parents = [f"EXISTS (SELECT 1 FROM out_{parent} p WHERE p.key_value = CAST(t.{column} AS VARCHAR))"
                   for child, column, parent, _ in schema.FOREIGN_KEYS if child == table]
        parts.append(f"out_{table} AS (SELECT '{table}' AS table_name, {key} AS key_value, NOT {own} AS cascaded "
                     f"FROM {table} t WHERE {' OR '.join([own, *parents])})")
    return "WITH " + ",\n".join(parts) + "\n" + "\nUNION ALL ".join(f"SELECT * FROM out_{t}" for t in schema.KEYS)


# For snapshots with unique keys.
CONSISTENT_SNAPSHOT_SQL = named_columns(_consistent_snapshot_sql(), "table_name", "key_value", "cascaded")
