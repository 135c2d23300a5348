"""Ordered scans within groups that stay parallel when one group is huge.

Applying requests "one at a time in log order" needs, for every request, a summary of the earlier requests
on the same key: the state a rental is in, or the last accepted total. A window over the key would put a
hot key into one task. Instead the scan runs as a tree: requests are grouped into blocks of at most
``fanout`` consecutive log positions per key; each block is folded into one summary, blocks of blocks are
folded the same way, up to one block per key; then every block's starting summary is passed back down.
Every group any task ever holds is bounded by ``fanout`` rows, whatever the key distribution.

The combine function must be associative, with ``identity`` as its neutral element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Combine = Callable[[Column, Column], Column]


def _fold_block(items: DataFrame, keys: list[str], combine: Combine, identity: Column, fanout: int) -> tuple[
        DataFrame, DataFrame]:
    """Group (keys, _pos, _v) rows by (keys, _pos div fanout). Returns per item its exclusive prefix within
    the block, and per block its total."""
    g = items.withColumn("_parent", F.floor(F.col("_pos") / F.lit(fanout)).cast("bigint")).groupBy(
        *keys, "_parent").agg(F.array_sort(F.collect_list(F.struct("_pos", "_v"))).alias("_items"))
    init = F.struct(identity.alias("total"), F.array().cast(F.ArrayType(_type_of(g, identity))).alias("pre"))
    folded = g.withColumn("_acc", F.aggregate(
        "_items", init,
        lambda acc, x: F.struct(combine(acc["total"], x["_v"]).alias("total"),
                                F.array_append(acc["pre"], acc["total"]).alias("pre"))))
    prefixes = folded.select(*keys, "_parent", F.explode(F.arrays_zip(
        F.col("_items._pos").alias("_pos"), F.col("_acc.pre").alias("_pre"))).alias("_z")).select(
        *keys, "_parent", F.col("_z._pos").alias("_pos"), F.col("_z._pre").alias("_pre"))
    totals = folded.select(*keys, F.col("_parent").alias("_pos"), F.col("_acc.total").alias("_v"))
    return prefixes, totals


def _type_of(df: DataFrame, c: Column):
    return df.select(c.alias("_t")).schema["_t"].dataType


def _join_on(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` where NULL matches NULL, keeping one copy of each join column."""
    r = right.select(*[F.col(c).alias("_r_" + c) for c in cols],
                     *[F.col(c) for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(r["_r_" + c])
        cond = eq if cond is None else cond & eq
    return left.join(r, cond).drop(*["_r_" + c for c in cols])


def exclusive_scan(df: DataFrame, keys: list[str], order: str, value: Column, combine: Combine,
                   identity: Column, fanout: int = 256, max_order: int | None = None) -> DataFrame:
    """``df`` with a column ``_prefix``: the fold, with ``combine``, of ``value`` over the rows of the same
    ``keys`` with a smaller ``order`` (``identity`` for the first row). ``order`` must be a non-negative
    whole number, unique within each key. A NULL key is a group of its own."""
    base = df.withColumn("_v", value)
    if max_order is None:
        # One small aggregate decides how many levels the tree needs.
        max_order = base.agg(F.max(order)).first()[0] or 0
    items = base.select(*keys, F.col(order).cast("bigint").alias("_pos"), "_v")
    levels: list[DataFrame] = []
    reach = 1
    while True:
        prefixes, totals = _fold_block(items, keys, combine, identity, fanout)
        levels.append(prefixes)
        reach *= fanout
        if max_order < reach:
            break
        items = totals
    # Top level: its block holds every item of the key, so local prefixes are final.
    entry = levels[-1].select(*keys, "_pos", F.col("_pre").alias("_entry"))
    for prefixes in reversed(levels[:-1]):
        parent = entry.withColumnRenamed("_pos", "_parent").withColumnRenamed("_entry", "_pentry")
        entry = _join_on(prefixes, parent, [*keys, "_parent"]).select(
            *keys, "_pos", combine(F.col("_pentry"), F.col("_pre")).alias("_entry"))
    entry = entry.withColumnRenamed("_pos", order).withColumnRenamed("_entry", "_prefix")
    return _join_on(base.drop("_v"), entry, [*keys, order])


def last_non_null(a: Column, b: Column) -> Column:
    """Combine for "latest value so far": the later value unless it is NULL."""
    return F.coalesce(b, a)


def compose(first: Column, then: Column) -> Column:
    """Combine for state machines given as transition arrays (index = state): apply ``first``, then
    ``then``."""
    return F.transform(first, lambda s: F.element_at(then, s + 1))


def previous_value(df: DataFrame, keys: list[str], order: str, value: Column, fanout: int = 256,
                   max_order: int | None = None) -> DataFrame:
    """``df`` with ``_prefix``: the latest non-NULL ``value`` among earlier rows of the same keys."""
    return exclusive_scan(df, keys, order, value, last_non_null, F.lit(None).cast(_type_of(df, value)), fanout,
                          max_order)
