"""Consistent snapshots, change sets and utilization on the odd tables and on small ones. All rows built here are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from fleetspark import schema
from fleetspark.dataset import load_dataset
from fleetspark.operators import consistency, orders, quality, utilization
from fleetspark.sources.commands import read_commands
from tests.test_edges import make, rental, vehicle

T = dt.datetime


def keys(removed) -> dict[tuple[str, str], bool]:
    return {(r.table_name, r.key_value): r.cascaded for r in consistency.removed_keys(removed).collect()}


def user(i, status="active", name="N"):
    return (i, "renter", name, None, None, None, None, status, None, None)


def test_removal_follows_references(spark):
    day = T(2025, 1, 1), T(2025, 1, 2)
    ds = make(spark, users=[user(1), user(2, name="x" * 101), user(3)],
              owners=[(1, 1, None, "approved"), (2, 2, None, "approved"), (3, None, None, "approved"), (4, 9, None, "approved")],
              renters=[(1, 3, None, None)],
              vehicles=[vehicle(1, owner=1), vehicle(2, owner=2), vehicle(3, owner=3), vehicle(4, owner=4)],
              rentals=[rental(1, 1, *day), rental(2, 2, *day), rental(3, None, *day), rental(4, 4, *day), rental(5, 1, *day, renter=7),
                       rental(6, 2, *day, plan=9)],
              payments=[(1, 1, None, None, None, None, None), (2, 2, None, None, None, None, None), (3, None, None, None, None, None, None),
                        (4, 8, None, None, None, None, None)])
    assert keys(consistency.consistent_snapshot(ds)[1]) == {
        ("users", "2"): False, ("owners", "2"): True, ("owners", "4"): False, ("vehicles", "2"): True, ("vehicles", "4"): True,
        ("rentals", "2"): True, ("rentals", "4"): True, ("rentals", "5"): False, ("rentals", "6"): False,
        ("payments", "2"): True, ("payments", "4"): False}


def test_one_of_several_copies_stays(spark):
    ds = make(spark, users=[user(1), user(1, name="Other"), user(2), user(2, name="x" * 101)], renters=[(1, 1, None, None), (2, 2, None, None)])
    kept, removed = consistency.consistent_snapshot(ds)
    assert sorted(r.user_id for r in kept.users.collect()) == [1, 2] and kept.renters.count() == 2
    assert keys(removed) == {("users", "1"): False, ("users", "2"): False}


def test_result_is_consistent_and_complete(spark, odd):
    ds = load_dataset(spark, odd)
    kept, removed = consistency.consistent_snapshot(ds)
    assert quality.check_constraints(kept).isEmpty()
    assert keys(consistency.consistent_snapshot(kept)[1]) == {}
    for table in schema.RELATIONAL_TABLES:
        both = kept.table(table).unionByName(removed[table].drop("cascaded"))
        assert both.exceptAll(ds.table(table)).isEmpty() and ds.table(table).exceptAll(both).isEmpty()


def test_change_sets_apply_and_reverse(spark, odd):
    before = load_dataset(spark, odd)
    parsed = read_commands(before.command_log).checkpoint()
    after, _ = orders.replay_order_log(before, parsed)
    after, _ = orders.delete_users(after, parsed)
    changes = consistency.snapshot_changes(before, after)
    assert {"rentals", "payments"} <= changes.keys() and "insurances" not in changes
    back = consistency.snapshot_changes(after, before)
    swap = {"inserted": "deleted", "deleted": "inserted", "updated": "updated"}
    for table, rows in changes.items():
        result, wanted = consistency.apply_changes(before.table(table), rows, table), after.table(table).select(*before.table(table).columns)
        assert result.exceptAll(wanted).isEmpty() and wanted.exceptAll(result).isEmpty()
        key = list(schema.KEYS[table])
        found = {tuple(r[:len(key)]): (r.change, r.changed_columns) for r in rows.select(*key, "change", "changed_columns").collect()}
        assert found == {tuple(r[:len(key)]): (swap[r.change], r.changed_columns)
                         for r in back[table].select(*key, "change", "changed_columns").collect()}


def test_changed_columns(spark):
    start, end = T(2025, 1, 1), T(2025, 1, 2)
    old = make(spark, rentals=[rental(1, 1, start, end), rental(2, 1, start, end), rental(3, None, start, None)])
    new = make(spark, rentals=[rental(1, 1, start, None, pay="Unpaid"), rental(3, None, start, None), rental(4, 1, start, end)])
    found = consistency.table_changes(old.rentals, new.rentals, "rentals").select("rental_id", "change", "changed_columns").collect()
    assert sorted(map(tuple, found)) == [(1, "updated", ["rentalEndTime", "paymentStatus"]), (2, "deleted", None), (4, "inserted", None)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_utilization_equals_a_count_of_hours(spark, zone):
    """Overlapping, nested, touching and repeated rentals across month ends, one in a month with a clock change."""
    rentals = [(T(2025, 1, 30, 5), T(2025, 3, 2, 7)), (T(2025, 1, 31), T(2025, 2, 1)), (T(2025, 3, 2, 7), T(2025, 3, 9, 9)),
               (T(2025, 3, 9, 1), T(2025, 3, 9, 4)), (T(2025, 3, 9, 1), T(2025, 3, 9, 4)), (T(2025, 12, 31, 23), T(2026, 1, 1, 1))]
    ds = make(spark, vehicles=[vehicle(1)], rentals=[rental(i, 1, *r) for i, r in enumerate(rentals)] + [
        rental(90, 2, *rentals[0]), rental(91, 1, T(2025, 6, 2), T(2025, 6, 2)), rental(92, 1, T(2025, 7, 2), T(2025, 7, 3), status="CANCELLED")])
    hours, ids = defaultdict(set), defaultdict(set)
    for i, (at, end) in enumerate(rentals):
        while at < end:
            hours[f"{at:%Y-%m}"].add(at)
            ids[f"{at:%Y-%m}"].add(i)
            at += dt.timedelta(hours=1)
    days = {"2025-01": 31, "2025-02": 28, "2025-03": 31, "2025-12": 31, "2026-01": 31}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {r.month: tuple(r)[2:] for r in utilization.vehicle_utilization(ds).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {m: (len(ids[m]), 3600 * len(h), pytest.approx(len(h) / 24 / days[m])) for m, h in hours.items()}
