"""Bulk changes against the one-request-at-a-time model, on the shared tables, the odd-rows copy, and
small logs built here to exercise interleavings the shared log lacks."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import pyarrow.parquet as pq
import pytest

from fleetspark import schema
from fleetspark.dataset import Dataset, load_dataset
from fleetspark.operators import orders
from fleetspark.sources.commands import read_commands
from tests import model


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _tables(folder):
    return {n: _rows(folder, n) for n in schema.RELATIONAL_TABLES}


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_replay_matches_model(spark, folder):
    ds = load_dataset(spark, folder)
    want, m = model.replay(_tables(folder), _rows(folder, "command_log"))
    new, out = orders.replay_order_log(ds, read_commands(ds.command_log))
    got = {r.seq: (r.kind, r.rental_id, r.reason) for r in out.collect()}
    assert got == {s: v[:3] for s, v in want.items()}
    # Final rental state equals the model's.
    final = {r.rental_id: (r.orderStatus, r.paymentStatus, r.totalAmount, r.rentalEndTime, r.returnTime)
             for r in new.rentals.collect()}
    expect = {k: (r["orderStatus"], r["paymentStatus"], r["totalAmount"], r["rentalEndTime"], r["returnTime"])
              for k, r in m.rentals.items()}
    assert final == expect
    pays = {r.payment_id: (r.rental_id, r.paymentAmount, r.paymentMethod, r.TransactionNumber, r.paymentStatus)
            for r in new.payments.collect()}
    expect_pays = {k: (p["rental_id"], p["paymentAmount"], p["paymentMethod"], p["TransactionNumber"],
                       p["paymentStatus"]) for k, p in m.payments.items()}
    assert pays == expect_pays


def test_extend_outcomes_match_model(spark, folder):
    ds = load_dataset(spark, folder)
    want, _ = model.replay(_tables(folder), _rows(folder, "command_log"), kinds=("extend",))
    _, out = orders.extend_rentals(ds, read_commands(ds.command_log))
    got = {r.seq: (r.reason, r.new_total, r.extra_due) for r in out.collect()}
    assert got == {s: (v[2], *(v[3] or (None, None))) for s, v in want.items()}


def test_book_matches_model(spark, folder):
    ds = load_dataset(spark, folder)
    want, _ = model.book_all(_tables(folder), _rows(folder, "command_log"))
    _, out = orders.book_rentals(ds, read_commands(ds.command_log))
    got = {r.seq: (r.reason, r.rental_id, r.totalAmount) for r in out.collect()}
    assert got == want


def test_register_matches_model(spark, folder):
    ds = load_dataset(spark, folder)
    want, _ = model.register_all(_tables(folder), _rows(folder, "command_log"))
    _, out = orders.register_users(ds, read_commands(ds.command_log))
    got = {r.seq: (r.reason, r.user_id, r.profile_id) for r in out.collect()}
    assert got == want


def test_parse_matches_model(spark, folder):
    ds = load_dataset(spark, folder)
    want = {c["seq"]: (c["kind"], c["path_id"], c["path_user_id"], c["fields"], c["reason"])
            for c in model.parse_log(_rows(folder, "command_log"))}
    got = {r.seq: (r.kind, r.path_id, r.path_user_id, r.fields, r.reason)
           for r in read_commands(ds.command_log).collect()}
    assert got == want


# Small made-up marketplace: one renter (user 10, renter 1), two rentals, one vehicle.
T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def _small(spark, log):
    D = decimal.Decimal
    tables = {
        "users": [dict(user_id=10, userType="renter", name="Test Renter", gmail="r@example.com", identityNo="X",
                       address="1 Test Road", password="h", userStatus="active", createTime=T0, updateTime=T0)],
        "renters": [dict(renter_id=1, user_id=10, rating=D("5.0"), balance=D("0.00"))],
        "owners": [],
        "vehicles": [dict(vehicle_id=7, owner_id=None, carType="SUV", lisenceNum="P1", year=2020, seatNum=5,
                          status="rented", photoURL=None, registerTime=T0, dailyPrice=D("100.00"), brand="B",
                          model="M", location="L", description=None, verificationStatus="approved")],
        "insurances": [dict(insurance_id=1, types="Basic", fee=D("20.00"), validityPeriod="1 year", company="C",
                            description=None)],
        "rentals": [
            dict(rental_id=1, vehicle_id=7, renter_id=1, rentalStartTime=T0, rentalEndTime=T0 + dt.timedelta(days=2),
                 pickupLocation=None, dropoffLocation=None, totalAmount=D("220.00"), orderStatus="pending",
                 paymentStatus="unpaid", returnTime=None, dailyPrice=D("100.00"), createTime=T0, insurance_id=1),
            dict(rental_id=2, vehicle_id=7, renter_id=1, rentalStartTime=T0, rentalEndTime=T0 + dt.timedelta(days=1),
                 pickupLocation=None, dropoffLocation=None, totalAmount=D("100.00"), orderStatus="confirmed",
                 paymentStatus="paid", returnTime=None, dailyPrice=D("100.00"), createTime=T0, insurance_id=None),
        ],
        "rental_insurances": [],
        "payments": [],
    }
    frames = {n: spark.createDataFrame(rows, schema.RELATIONAL_TABLES[n]) for n, rows in tables.items()}
    log_rows = [dict(seq=i + 1, ts=T0 + dt.timedelta(minutes=i), method=m, route=r, body=b)
                for i, (m, r, b) in enumerate(log)]
    log_df = spark.createDataFrame(log_rows, schema.COMMAND_LOG)
    return Dataset(**frames, command_log=log_df), tables, log_rows


# Interleavings: pay after cancel revives; cancel after pay is refused; two extensions chain; the
# second return is refused; a truncated body is quarantined. All requests are made up for the test.
SMALL_LOG = [
    ("POST", "/rental/1/cancel", json.dumps({"user_id": 10})),
    ("POST", "/pay", json.dumps({"rental_id": 1, "paymentAmount": 220.0, "paymentMethod": "card",
                                  "TransactionNumber": "TX1"})),
    ("POST", "/rental/1/cancel", json.dumps({"user_id": 10})),
    ("POST", "/rental/1/extend", json.dumps({"user_id": 10, "rentalEndTime": "2025-01-05T10:00:00"})),
    ("POST", "/rental/1/extend", json.dumps({"user_id": "10", "rentalEndTime": "2025-01-06T18:00:00+08:00"})),
    ("POST", "/rental/2/extend", json.dumps({"user_id": 10, "rentalEndTime": "2025-01-04 10:00:00"})),
    ("POST", "/rental/2/extend", json.dumps({"user_id": 10, "rentalEndTime": "next friday"})),
    ("POST", "/return", json.dumps({"rental_id": 2})),
    ("POST", "/return", json.dumps({"rental_id": 2})),
    ("POST", "/rental/2/extend", json.dumps({"user_id": 10, "rentalEndTime": "2025-01-09T10:00:00"})),
    ("POST", "/rental/1/cancel", json.dumps({"user_id": 0})),
    ("POST", "/pay", '{"rental_id": 2, "paymentAm'),
    ("POST", "/pay", json.dumps({"rental_id": 2, "paymentAmount": "12345678901.5", "paymentMethod": "x",
                                  "TransactionNumber": "TX2"})),
    ("POST", "/pay", json.dumps({"rental_id": "abc", "paymentAmount": 1, "paymentMethod": "x",
                                  "TransactionNumber": "TX3"})),
    ("POST", "/return", json.dumps({"rental_id": None})),
    ("POST", "/rent", json.dumps({"vehicle_id": 7, "user_id": 10, "rentalStartTime": "2025-02-01T10:00:00",
                                   "rentalEndTime": "2025-02-03T09:00:00", "pickupLocation": "A",
                                   "dropoffLocation": "B", "insurance_id": 1})),
]


def test_small_replay_matches_model(spark):
    ds, tables, log_rows = _small(spark, SMALL_LOG)
    want, _ = model.replay(tables, log_rows)
    _, out = orders.replay_order_log(ds, read_commands(ds.command_log))
    got = {r.seq: (r.kind, r.rental_id, r.reason) for r in out.collect()}
    assert got == {s: v[:3] for s, v in want.items()}
    assert got[1][2] is None and got[3][2] == "already_paid" and got[9][2] == "already_completed"


def test_small_extend_chain(spark):
    ds, tables, log_rows = _small(spark, SMALL_LOG)
    want, _ = model.replay(tables, log_rows, kinds=("extend",))
    new, out = orders.extend_rentals(ds, read_commands(ds.command_log))
    got = {r.seq: (r.reason, r.new_total, r.extra_due) for r in out.collect()}
    assert got == {s: (v[2], *(v[3] or (None, None))) for s, v in want.items()}
    adjustments = [p for p in new.payments.collect() if p.paymentMethod == "adjustment"]
    assert [p.TransactionNumber.startswith("EXTEND-2-") for p in adjustments] == [True]


def test_scan_fanout_does_not_change_results(spark):
    ds, _, _ = _small(spark, SMALL_LOG * 1)
    cmds = read_commands(ds.command_log)
    _, a = orders.run_order_log(ds, cmds, fanout=2)
    _, b = orders.run_order_log(ds, cmds, fanout=256)
    assert sorted(r._reason or "" for r in a.collect()) == sorted(r._reason or "" for r in b.collect())


def test_edits_match_model(spark, folder):
    from fleetspark.operators import edits

    ds = load_dataset(spark, folder)
    cmds = read_commands(ds.command_log)
    want, m = model.edits_all(_tables(folder), _rows(folder, "command_log"))
    got = {}
    for op in (edits.set_vehicle_status, edits.set_rental_status, edits.patch_rentals, edits.patch_vehicles):
        _, out = op(ds, cmds)
        got.update({r.seq: r.reason for r in out.collect()})
    assert got == want


def test_single_kind_edits_leave_model_state(spark, folder):
    from fleetspark.operators import edits

    ds = load_dataset(spark, folder)
    cmds = read_commands(ds.command_log)
    rows = _rows(folder, "command_log")
    only = [r for r in rows if "/vehicles/" in r["route"] and r["route"].startswith("/owner/")]
    _, m = model.edits_all(_tables(folder), only)
    new, _ = edits.patch_vehicles(ds, cmds)
    got = {r.vehicle_id: tuple(r[k] for k in model.VEHICLE_PATCH_KEYS) for r in new.vehicles.collect()}
    want = {k: tuple(v[x] for x in model.VEHICLE_PATCH_KEYS) for k, v in m.vehicles.items()}
    assert got == want
    new_status, _ = edits.set_rental_status(ds, cmds)
    status_only = [r for r in rows if r["route"].startswith("/admin/rentals/") and r["route"].endswith("/status")]
    _, m = model.edits_all(_tables(folder), status_only)
    got = {r.rental_id: (r.orderStatus, r.returnTime) for r in new_status.rentals.collect()}
    assert got == {k: (v["orderStatus"], v["returnTime"]) for k, v in m.rentals.items()}


def test_delete_users_matches_model(spark, folder):
    ds = load_dataset(spark, folder)
    want = model.delete_all(_tables(folder), _rows(folder, "command_log"))
    _, out = orders.delete_users(ds, read_commands(ds.command_log))
    got = {r.seq: (r.reason, r.removed_rows) for r in out.collect()}
    assert got == want


def test_booking_conflicts_match_brute_force(spark, folder):
    from fleetspark.operators import conflicts

    ds = load_dataset(spark, folder)
    rentals = [r for r in _rows(folder, "rentals") if r["vehicle_id"] is not None
               and r["rentalStartTime"] is not None and r["rentalEndTime"] is not None
               and (r["orderStatus"] is None or r["orderStatus"].lower() != "cancelled")]
    by_vehicle = {}
    for r in rentals:
        by_vehicle.setdefault(r["vehicle_id"], []).append(r)
    want = {}
    for c in model.parse_log(_rows(folder, "command_log")):
        if c["kind"] != "book" or c["reason"] is not None:
            continue
        v = model.as_int(c["fields"].get("vehicle_id"))
        s, e = model.as_time(c["fields"].get("rentalStartTime")), model.as_time(c["fields"].get("rentalEndTime"))
        if v is None or s is None or e is None:
            continue
        lo = dt.datetime.combine(s.date(), dt.time(0, 0, 0))
        hi = dt.datetime.combine(e.date(), dt.time(23, 59, 59))
        n = sum(1 for r in by_vehicle.get(v, []) if r["rentalStartTime"] < hi and r["rentalEndTime"] > lo)
        want[c["seq"]] = (v, n, n == 0)
    got = {r.seq: (r.vehicle_id, r.conflicts, r.free)
           for r in conflicts.booking_conflicts(ds, read_commands(ds.command_log)).collect()}
    assert got == want
