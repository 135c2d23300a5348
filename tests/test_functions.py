"""Column expressions and small operators on rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from fleetspark import schema
from fleetspark.dataset import Dataset
from fleetspark.functions.timeparse import billed_days, calendar_days, parse_iso_datetime, quoted_days
from fleetspark.operators import keys, quality, text


def test_iso_parsing(spark):
    cases = {
        "2025-03-01T10:00:00": dt.datetime(2025, 3, 1, 10),
        "2025-03-01 10:00:00": dt.datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00Z": dt.datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00+08:00": dt.datetime(2025, 3, 1, 2),
        "2025-03-01T01:00:00-05:30": dt.datetime(2025, 3, 1, 6, 30),
        "2025-03-01": dt.datetime(2025, 3, 1),
        "2025": None,
        "next friday": None,
        "2025-13-01T00:00:00": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_iso_datetime(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_three_day_counts(spark):
    t = dt.datetime
    rows = [(t(2024, 1, 1, 23), t(2024, 1, 3, 1)),  # billed 1, quoted 2, calendar 2
            (t(2024, 1, 1, 10), t(2024, 1, 2, 10)),  # exactly 24 hours
            (t(2024, 1, 1, 10), t(2024, 1, 8, 10)),  # exactly 7 days
            (t(2024, 1, 5, 10), t(2024, 1, 1, 10)),  # end before start
            (None, t(2024, 1, 1))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [(r.b, r.q, r.c) for r in df.select(billed_days(F.col("s"), F.col("e")).alias("b"),
                                               quoted_days(F.col("s"), F.col("e")).alias("q"),
                                               calendar_days(F.col("s"), F.col("e")).alias("c")).collect()]
    assert got == [(1, 2, 2), (1, 1, 1), (7, 7, 7), (1, None, -4), (None, None, None)]


def _empty(spark, name):
    return spark.createDataFrame([], schema.RELATIONAL_TABLES[name])


def test_assign_keys_is_consecutive_and_independent_of_partitioning(spark):
    existing = spark.createDataFrame([(5,), (9,)], "user_id bigint")
    new = spark.createDataFrame([(s,) for s in [40, 7, 3_000_000, 12, 1_500_000]], "seq bigint")
    for parts in (1, 3):
        got = keys.assign_keys(existing, "user_id", new.repartition(parts), block=16).collect()
        assert sorted((r.seq, r.user_id) for r in got) == [(7, 10), (12, 11), (40, 12), (1_500_000, 13),
                                                           (3_000_000, 14)]
    floored = keys.assign_keys(existing, "user_id", new, floor=100).agg(F.min("user_id")).first()[0]
    assert floored == 101


def test_constraint_report_finds_injected_faults(spark):
    # Made-up users with deliberately broken keys, statuses and lengths.
    D = decimal.Decimal
    t0 = dt.datetime(2024, 1, 1)
    users = spark.createDataFrame([
        (1, "renter", "A", "a@x.io", "I", "addr", "p", "active", t0, t0),
        (1, "renter", "B", "b@x.io", "I", "addr", "p", None, t0, t0),  # duplicate key and NULL status
        (2, "owner", "x" * 101, "c@x.io", "I", "addr", "p", "active", t0, t0),  # name too long
    ], schema.USERS)
    renters = spark.createDataFrame([(1, 99, D("4.0"), D("0.00"))], schema.RENTERS)  # orphan user
    ds = Dataset(users=users, owners=_empty(spark, "owners"), renters=renters, vehicles=_empty(spark, "vehicles"),
                 insurances=_empty(spark, "insurances"), rentals=_empty(spark, "rentals"),
                 rental_insurances=_empty(spark, "rental_insurances"), payments=_empty(spark, "payments"))
    got = sorted(tuple(r) for r in quality.check_constraints(ds).collect())
    assert got == [("renters", "1", "orphan_user_id"), ("users", "1", "duplicate_key"),
                   ("users", "1", "null_userStatus"), ("users", "2", "too_long_name")]


def test_coverage_items_and_sentences(spark):
    plans = spark.createDataFrame([
        (1, "A", None, None, None, "Theft; Fire；Glass\nRoad;;  ;Tyres;Extra"),
        (2, "B", None, None, None, "   "),
        (3, "C", None, None, None, None),
    ], schema.INSURANCES)
    vehicles = spark.createDataFrame([
        (1, None, None, None, None, None, None, None, None, None, None, None, None, "One. Two! Three?Four。Tail", "p"),
        (2, None, None, None, None, None, None, None, None, None, None, None, None, "", "p"),
    ], schema.VEHICLES)
    ds = Dataset(users=_empty(spark, "users"), owners=_empty(spark, "owners"), renters=_empty(spark, "renters"),
                 vehicles=vehicles, insurances=plans, rentals=_empty(spark, "rentals"),
                 rental_insurances=_empty(spark, "rental_insurances"), payments=_empty(spark, "payments"))
    items = sorted(tuple(r) for r in text.coverage_items(ds).collect())
    assert items == [(1, 1, "Theft"), (1, 2, "Fire"), (1, 3, "Glass"), (1, 4, "Road"), (1, 5, ""),
                     (2, 1, "Basic coverage"), (3, 1, "Basic coverage")]
    sentences = [r.sentence for r in text.description_sentences(ds).orderBy("vehicle_id", "position").collect()]
    assert sentences == ["One.", " Two!", " Three?", "Four。", "Tail"]
    assert "".join(sentences) == "One. Two! Three?Four。Tail"
