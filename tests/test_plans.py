"""Physical plans: no Python evaluation, no Cartesian or nested-loop joins, and filters reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetspark import jobs
from fleetspark.dataset import load_dataset
from fleetspark.operators import conflicts, edits, orders
from fleetspark.sources.commands import read_commands

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

READ_ONLY = [
    "available_vehicles", "search_vehicles", "order_details", "rental_vehicles", "user_rentals", "can_return",
    "user_directory", "owner_vehicles", "owner_rentals", "vehicle_directory", "rental_directory", "rental_details",
    "current_rentals", "recent_history", "next_trips", "renter_summary", "rental_actions", "rental_status_labels",
    "rental_countdowns", "platform_stats", "monthly_revenue", "yearly_revenue", "owner_monthly_revenue",
    "order_status_stats", "vehicle_type_stats", "user_type_stats", "vehicle_status_stats", "rental_duration_stats",
    "owner_rating_stats", "renter_rating_stats", "payment_method_stats", "insurance_usage_stats",
    "owner_rental_counts", "top_vehicles", "vehicle_brand_stats", "list_insurances", "rental_payments",
    "insurance_options", "price_rentals", "quote_rentals", "insurance_quotes", "vehicle_titles", "coverage_items",
    "description_sentences", "receipts", "order_references", "owner_statements", "validate_registrations",
    "validate_vehicles", "overlapping_rentals", "booking_conflicts", "renter_dashboard", "owner_dashboard",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_read_only_plans(spark, sf01, name):
    text = plan_text(getattr(jobs, name)(spark, sf01))
    # A quote matrix is every vehicle under every plan, so it alone joins without a key.
    allowed = {"BroadcastNestedLoopJoin", "CartesianProduct"} if name == "insurance_quotes" else set()
    assert not [f for f in FORBIDDEN if f in text and f not in allowed]


@pytest.mark.parametrize("op", [orders.book_rentals, orders.register_users, orders.create_vehicles,
                                orders.replay_order_log, orders.delete_users, edits.patch_vehicles,
                                edits.patch_rentals, edits.set_rental_status])
def test_bulk_change_plans(spark, sf01, op):
    ds = load_dataset(spark, sf01)
    new, outcomes = op(ds, read_commands(ds.command_log))
    for df in (outcomes, new.rentals, new.vehicles, new.users):
        text = plan_text(df)
        assert not [f for f in FORBIDDEN if f in text]


def test_search_window_reaches_the_scan(spark, sf01):
    text = plan_text(jobs.available_vehicles(spark, sf01))
    assert "LessThan(rentalStartTime" in text and "GreaterThan(rentalEndTime" in text


def test_overlaps_join_on_vehicle_and_bucket(spark, sf01):
    text = plan_text(conflicts.overlapping_rentals(load_dataset(spark, sf01)))
    assert "_b" in text and ("SortMergeJoin" in text or "BroadcastHashJoin" in text)


def test_top_n_history_is_limited_before_the_shuffle(spark, sf01):
    assert "WindowGroupLimit" in plan_text(jobs.recent_history(spark, sf01))


def test_rental_details_moves_rentals_once_per_large_table(spark, sf01):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            jobs.rental_details(spark, sf01).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = out.getvalue().splitlines()
    at = next(i for i, line in enumerate(lines) if "/rentals.parquet" in line)
    depth, moved_by = len(lines[at]), []
    for line in reversed(lines[:at + 1]):  # from the scan up to the root
        start = len(line) - len(line.lstrip(" :+-"))
        if start < depth:
            depth = start
            moved_by += [line.split("hashpartitioning(")[1].split("#")[0]] if "Exchange hashpartitioning(" in line else []
    assert sorted(moved_by) == ["insurance_id", "rental_id", "renter_id", "vehicle_id"]
