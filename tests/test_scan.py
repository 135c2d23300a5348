"""The blocked prefix scan against a plain loop, for several fan-outs (tree depths) and skewed keys."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetspark.functions.scan import compose, exclusive_scan, previous_value


@pytest.mark.parametrize("fanout", [2, 7, 256])
def test_previous_value(spark, fanout):
    rnd = random.Random(fanout)
    # One key holds most rows; orders have gaps; some values are NULL.
    rows = [(rnd.choice([1, 1, 1, 1, 2, 3, None]), i * 3 + rnd.randrange(3), rnd.choice([None, rnd.randrange(100)]))
            for i in range(600)]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v bigint")
    got = {(r.k, r.seq): r._prefix for r in previous_value(df, ["k"], "seq", F.col("v"), fanout=fanout).collect()}
    last, want = {}, {}
    for k, s, v in sorted(rows, key=lambda r: r[1]):
        want[(k, s)] = last.get(k)
        if v is not None:
            last[k] = v
    assert got == want


@pytest.mark.parametrize("fanout", [3, 256])
def test_state_machine(spark, fanout):
    rnd = random.Random(fanout)
    table = [[1, 2, 0], [0, 0, 0], [2, 1, 0], [0, 1, 2]]  # transition arrays over three states
    rows = [(rnd.choice([1, 1, 2]), i, rnd.randrange(4)) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, t int")
    arr = F.element_at(F.array(*[F.array(*[F.lit(x) for x in t]) for t in table]), F.col("t") + 1)
    out = exclusive_scan(df, ["k"], "seq", arr, compose, F.array(F.lit(0), F.lit(1), F.lit(2)), fanout=fanout)
    got = {(r.k, r.seq): r.s for r in out.select("k", "seq", F.element_at("_prefix", 1).alias("s")).collect()}
    state, want = {}, {}
    for k, s, t in rows:
        want[(k, s)] = state.get(k, 0)
        state[k] = table[t][state.get(k, 0)]
    assert got == want
