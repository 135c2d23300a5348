"""Edge cases on small tables built here: boundaries, NULLs, empty tables, ties, wildcards. Every user,
email and password in these rows is made up for the test."""

from __future__ import annotations

import datetime as dt
import decimal

from fleetspark import schema
from fleetspark.dataset import Dataset
from fleetspark.operators import history, lookups, reports, text, views

D = decimal.Decimal
T = dt.datetime


def make(spark, **rows) -> Dataset:
    frames = {n: spark.createDataFrame(rows.get(n, []), s) for n, s in schema.RELATIONAL_TABLES.items()}
    return Dataset(**frames)


def vehicle(i, status="available", car="SUV", price="100.00", brand="B", owner=1):
    return (i, owner, car, f"P{i}", 2020, 5, status, None, T(2024, 1, 1), None if price is None else D(price), brand,
            "M", "L", None, "approved")


def rental(i, v, start, end, status="pending", pay="unpaid", total="100.00", renter=1, created=None, plan=None):
    return (i, v, renter, start, end, None, None, None if total is None else D(total), status, pay, None,
            D("100.00"), created, plan)


def test_overlap_boundaries(spark):
    lo, hi = T(2025, 3, 1), T(2025, 3, 31, 23, 59, 59)
    ds = make(spark, vehicles=[vehicle(i) for i in range(1, 8)] + [vehicle(8, status="maintenance")],
              rentals=[rental(1, 1, T(2025, 2, 1), lo),  # ends exactly at lo
                       rental(2, 2, hi, T(2025, 4, 5)),  # starts exactly at hi
                       rental(3, 3, T(2025, 3, 5), T(2025, 3, 6), status="Cancelled"),
                       rental(4, 4, T(2025, 3, 5), T(2025, 3, 6), status=None),
                       rental(5, 5, None, T(2025, 3, 6)),
                       rental(6, 6, T(2025, 3, 31, 23), T(2025, 4, 2)),  # overlaps the last day
                       rental(7, 7, T(2025, 2, 1), T(2025, 3, 1, 0, 0, 1))])  # overlaps by one second
    got = sorted(r.vehicle_id for r in lookups.available_vehicles(ds, "2025-03-01", "2025-03-31").collect())
    assert got == [1, 2, 3, 4, 5]
    one_date = sorted(r.vehicle_id for r in lookups.available_vehicles(ds, "2025-03-01", "").collect())
    assert one_date == [1, 2, 3, 4, 5, 6, 7]


def test_search_filters(spark):
    ds = make(spark, vehicles=[vehicle(1, car="Compact SUV", price="0.00"), vehicle(2, car="suv", price="50.00"),
                               vehicle(3, car="Sedan", price="500.00"), vehicle(4, car=None),
                               vehicle(5, car="S_V", status="Available"), vehicle(6, status="available ")])
    assert sorted(r.vehicle_id for r in lookups.search_vehicles(ds, "SUV").collect()) == [1, 2]
    assert sorted(r.vehicle_id for r in lookups.search_vehicles(ds, "s_v").collect()) == [1, 2, 5]
    assert sorted(r.vehicle_id for r in lookups.search_vehicles(ds, "", 0, 50).collect()) == [1, 2]
    assert sorted(r.vehicle_id for r in lookups.search_vehicles(ds, "%", max_price=0).collect()) == [1]


def test_reports_on_empty_tables(spark):
    ds = make(spark)
    assert [tuple(r) for r in reports.platform_stats(ds).collect()] == [(0, 0, D("0.00"), 0, 0, 0)]
    for fn in (reports.monthly_revenue, reports.order_status_stats, reports.vehicle_brand_stats, reports.top_vehicles,
               reports.insurance_usage_stats, reports.rental_duration_stats, reports.insurance_options):
        assert fn(ds).count() == 0


def test_null_groups_ties_and_limits(spark):
    vs = [vehicle(i, brand=b) for i, b in enumerate(["Zeta", "zeta", None, "", "Alpha", "beta", None], start=1)]
    rs = [rental(1, 3, T(2024, 1, 1), T(2024, 1, 2), total=None, pay="PAID"),
          rental(2, 3, T(2024, 2, 1), T(2024, 2, 2), total=None, pay="paid"),
          rental(3, 5, T(2024, 3, 1), T(2024, 3, 2), total="10.00"),
          rental(4, 6, T(2024, 3, 1), T(2024, 3, 2), total="10.00")]
    ds = make(spark, vehicles=vs, rentals=rs)
    brands = [(r.brand, r["count"]) for r in reports.vehicle_brand_stats(ds, k=3).collect()]
    assert brands == [(None, 2), ("Zeta", 2), ("", 1)]
    months = [(r.month, r.order_count, r.total_revenue) for r in reports.monthly_revenue(ds).collect()]
    assert months == [("2024-02", 1, None), ("2024-01", 1, None)]
    top = [(r.vehicle_id, r.rental_count, r.total_revenue) for r in reports.top_vehicles(ds, k=3).collect()]
    assert top == [(3, 2, D("0.00")), (5, 1, D("10.00")), (6, 1, D("10.00"))]


def test_owner_months_are_clamped(spark):
    owners = [(1, 30, D("4.0"), "approved"), (2, 30, D("3.0"), "pending")]  # a user with two owner profiles
    rs = [rental(i, 1, T(2024, 1, 1), T(2024, 1, 2), pay="paid", created=T(2023, i, 1)) for i in range(1, 13)]
    rs.append(rental(13, 2, T(2024, 1, 1), T(2024, 1, 2), pay="paid", created=None))
    ds = make(spark, owners=owners, vehicles=[vehicle(1, owner=1), vehicle(2, owner=2)], rentals=rs)
    assert reports.owner_monthly_revenue(ds, months=0).count() == 1
    assert reports.owner_monthly_revenue(ds, months=99).count() == 12
    statement = text.owner_statements(ds).first().statement
    assert statement.startswith("2023-12: $100.00 (1 orders) | 2023-11") and statement.count(" | ") == 5


def test_order_references_never_cut_ids(spark):
    ds = make(spark, rentals=[rental(7, 1, None, None), rental(1234567, 1, None, None)])
    got = sorted(tuple(r) for r in text.order_references(ds, "2025-07-01 12:00:00").collect())
    assert got == [(7, "#ORD-2025-00007"), (1234567, "#ORD-2025-1234567")]


def test_duplicate_profiles_and_missing_joins(spark):
    users = [(5, "renter", "R", "r@x.io", "I", "A", "p", "active", None, None),
             (6, "Renter", "Q", "q@x.io", "I", "A", "p", "active", None, None)]
    renters = [(2, 5, D("4.0"), D("1.00")), (1, 5, D("3.0"), D("2.00")), (3, 6, None, None)]
    ds = make(spark, users=users, renters=renters, vehicles=[vehicle(1)],
              rentals=[rental(1, 1, T(2024, 1, 1), T(2024, 1, 2), renter=2),
                       rental(2, 1, T(2024, 1, 3), T(2024, 1, 4), renter=1),
                       rental(3, 99, T(2024, 1, 3), T(2024, 1, 4), renter=1)])  # unknown vehicle
    resolved = sorted(tuple(r) for r in views.resolve_renters(ds, [5, 6, 7]).collect())
    assert resolved == [(5, 1, None), (6, None, "not_renter"), (7, None, "unknown_user")]
    assert sorted(r.rental_id for r in views.user_rentals(ds, [5]).collect()) == [1, 2]
    details = {r.rental_id: r.paymentMethod for r in views.order_details(ds).collect()}
    assert details == {1: None, 2: None}
    directory = {r.user_id: (r.type_id, r.balance) for r in views.user_directory(ds).collect()}
    assert directory == {5: (1, D("2.00")), 6: (3, None)}
    assert [r.user_id for r in history.renter_summary(ds).orderBy("user_id").collect()] == [5, 6]


def test_directory_filters(spark):
    users = [(1, "owner", "Own", "Boss_1@Fleet.io", "I", "A", "p", "active", None, None),
             (2, "renter", "Ren", "bossx1@fleet.io", "I", "A", "p", "DISABLED", None, None),
             (3, "RENTER", "Ren2", None, "I", "A", "p", "active", None, None)]
    owners = [(1, 1, D("4.5"), "approved")]
    renters = [(1, 2, D("4.0"), D("0.00")), (2, 3, D("4.0"), D("0.00"))]
    ds = make(spark, users=users, owners=owners, renters=renters,
              vehicles=[vehicle(1, status="Available"), vehicle(2, status="rented")],
              rentals=[rental(1, 1, None, None, renter=1, status="Confirmed", pay="PAID"),
                       rental(2, 2, None, None, renter=2)])
    assert [r.user_id for r in views.user_directory(ds, gmail="boss_1").collect()] == [1, 2]
    assert [r.user_id for r in views.user_directory(ds, gmail="boss\\_1").collect()] == [1]
    assert [r.user_id for r in views.user_directory(ds, user_type="renter", user_status="disabled").collect()] == [2]
    assert [r.vehicle_id for r in views.vehicle_directory(ds, status="AVAILABLE", owner_gmail="FLEET").collect()] == [1]
    assert [r.rental_id for r in views.rental_directory(ds, order_status="confirmed", payment_status="paid",
                                                        renter_gmail="%x1").collect()] == [1]
    assert views.rental_directory(ds, renter_gmail="nobody").count() == 0


def test_overlaps_with_mixed_lengths_match_brute_force(spark):
    import random

    from fleetspark.operators import conflicts

    rnd = random.Random(7)
    rows = []
    for i in range(1, 400):
        v = rnd.choice([1, 1, 1, 2, 3])  # vehicle 1 is packed with rentals
        start = T(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 60))
        length = dt.timedelta(minutes=rnd.choice([30, 45, 90, 600, 60 * 24 * 3, 60 * 24 * 40]))
        rows.append(rental(i, v, start, start + length, status=rnd.choice(["pending", "cancelled", None])))
    ds = make(spark, rentals=rows)
    keep = [r for r in rows if r[8] is None or r[8].lower() != "cancelled"]
    want = set()
    for a in keep:
        for b in keep:
            if a[1] == b[1] and a[0] < b[0] and a[3] < b[4] and b[3] < a[4]:
                want.add((a[1], a[0], b[0], max(a[3], b[3]), min(a[4], b[4])))
    got = [tuple(r) for r in conflicts.overlapping_rentals(ds).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_booking_conflicts_with_reversed_and_endless_ranges_match_brute_force(spark):
    import json
    import random

    from fleetspark.operators import conflicts
    from fleetspark.sources.commands import read_commands

    rnd = random.Random(11)
    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)

    def moment():
        return T(2024, 1, 1) + rnd.randrange(40) * day + rnd.choice(
            [0 * second, second, 43200 * second, 86398 * second, 86399 * second, 86399.5 * second])

    rentals = []
    for i in range(1, 300):
        s, e = moment(), rnd.choice([moment(), moment(), T(9999, 12, 30)])
        # One in five stays as it is, even if it ends before it starts.
        s, e = (s, e) if i % 5 == 0 else (min(s, e), max(s, e))
        rentals.append(rental(i, rnd.choice([1, 1, 2, 3]), s, e, status=rnd.choice(["pending", "Cancelled", None])))
    asked = []
    for seq in range(1, 120):
        asked.append((seq, rnd.choice([1, 2, 3, 4]), moment(), rnd.choice([moment(), moment(), moment(), T(9999, 12, 30)])))
    # Requests made up for this test.
    log = [(seq, T(2024, 1, 1), "POST", "/rent", json.dumps({
        "vehicle_id": v, "user_id": 1, "rentalStartTime": s.isoformat(), "rentalEndTime": e.isoformat(),
        "pickupLocation": "A", "dropoffLocation": "B"})) for seq, v, s, e in asked]
    want = {}
    for seq, v, s, e in asked:
        lo, hi = dt.datetime.combine(s.date(), dt.time()), dt.datetime.combine(e.date(), dt.time(23, 59, 59))
        n = sum(r[1] == v and (r[8] or "").lower() != "cancelled" and r[3] < hi and r[4] > lo for r in rentals)
        want[seq] = (v, n, n == 0)
    commands = read_commands(spark.createDataFrame(log, "seq bigint, ts timestamp_ntz, method string, route string, body string"))
    got = {r[0]: tuple(r)[1:] for r in conflicts.booking_conflicts(make(spark, rentals=rentals), commands).collect()}
    assert got == want and any(e < s for _, _, s, e in asked)


def test_readers_switch_to_refreshed_reports_together(spark, tmp_path):
    from fleetspark.plans.dashboards import ADMIN_REPORTS, read_admin_reports, refresh_admin_reports

    target = str(tmp_path / "reports")
    assert read_admin_reports(spark, target) == {}
    for n in (1, 2):
        ds = make(spark, vehicles=[vehicle(i) for i in range(n)])
        refresh_admin_reports(ds, target)
        current = read_admin_reports(spark, target)
        assert set(current) == set(ADMIN_REPORTS)
        assert sum(r["count"] for r in current["vehicle_status_stats"].collect()) == n
        assert len({df.inputFiles()[0].rsplit("/", 2)[0] for df in current.values() if df.inputFiles()}) == 1


def test_request_bodies_must_be_one_json_object(spark):
    from pyspark.sql import functions as F

    from fleetspark.sources.commands import parse_body

    bodies = {
        '{"rental_id": 5}': {"rental_id": "5"},
        "{'rental_id': 5}": None,
        '{"rental_id": 5} xyz': None,
        '{"rental_id": 5}}': None,
        '{"a": 1}, {"b": 2}': None,
        '{"a": "say \\"x\\": 5, ok", "b": 2.50}': {"a": 'say "x": 5, ok', "b": "2.50"},
        '{"a": {"b": 1, "c": [{"d": -2}, "]"]}, "e": 3, "f": [4, {"g": 5}]}':
            {"a": '{"b":1,"c":[{"d":-2},"]"]}', "e": "3", "f": '[4,{"g":5}]'},
        "{}": {},
        "": None,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r[0]: r[1] for r in df.select("body", parse_body(F.col("body"))).collect()} == bodies


def test_form_checks_take_plain_numbers_and_addresses(spark):
    from pyspark.sql import functions as F

    from fleetspark.operators.quality import EMAIL_SHAPE, PRICE_SHAPE

    texts = {"380": (0, 1), "-3.5e2": (0, 1), "NaN": (0, 0), "Infinity": (0, 0), "380d": (0, 0), "0x1p3": (0, 0), "5\n": (0, 0),
             "a@b.example": (1, 0), "a@b.example\n": (0, 0), "a\u00a0b@c.example": (0, 0), "a@b\u3000c.example": (0, 0)}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", F.col("t").rlike(EMAIL_SHAPE).cast("int"), F.col("t").rlike(PRICE_SHAPE).cast("int")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == texts


def test_a_backslash_in_a_filter_is_text(spark):
    from pyspark.sql import functions as F

    from fleetspark.functions.text import contains_ci

    df = spark.createDataFrame([("a\\b",), ("axb",), ("a%b",)], "t string")
    assert [r[0] for r in df.where(contains_ci(F.col("t"), "A\\b")).collect()] == ["a\\b"]
    assert [r[0] for r in df.where(contains_ci(F.col("t"), "a\\%b")).collect()] == ["a%b"]


def test_quotes_list_any_number_of_plans(spark):
    from fleetspark.operators.pricing import insurance_quotes

    plans = [(i, f"plan {i}", D("1.00"), None, None, None) for i in range(12_000)]
    ds = make(spark, vehicles=[vehicle(1), vehicle(2)], insurances=plans)
    assert insurance_quotes(ds).count() == 2 * 12_001
