"""Properties that hold on any snapshot."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetspark.dataset import load_dataset
from fleetspark.operators import edits, orders, reports, views
from fleetspark.sources.commands import read_commands


def test_owner_revenue_sums_to_paid_total_when_no_month_is_cut(spark, sf01):
    ds = load_dataset(spark, sf01)
    monthly = reports.owner_monthly_revenue(ds, months=24)
    months = monthly.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_revenue").alias("sum"))
    uncut = months.where(F.col("n") < 24)
    owners = views.owner_of_user(ds).select("user_id", "owner_id")
    paid = (ds.rentals.where(F.lower("paymentStatus") == "paid")
            .join(ds.vehicles.select("vehicle_id", "owner_id"), "vehicle_id").join(owners, "owner_id")
            .groupBy("user_id").agg(F.coalesce(F.sum("totalAmount"), F.lit(0)).alias("paid")))
    rows = uncut.join(paid, "user_id").collect()
    assert rows and all(r["sum"] == r["paid"] for r in rows)


def test_rejected_requests_change_nothing(spark, sf01):
    """Dropping the rejected requests from a batch leaves the resulting snapshot as it was."""
    ds = load_dataset(spark, sf01)
    cmds = read_commands(ds.command_log)
    for op, tables in [(orders.book_rentals, ["rentals", "vehicles"]),
                       (orders.replay_order_log, ["rentals", "vehicles", "payments"]),
                       (edits.set_rental_status, ["rentals", "vehicles"]), (edits.patch_vehicles, ["vehicles"]),
                       (orders.register_users, ["users", "renters", "owners"])]:
        full, out = op(ds, cmds)
        accepted = out.where(F.col("accepted")).select("seq")
        only, _ = op(ds, cmds.join(accepted, "seq", "left_semi"))
        for table in tables:
            assert sorted(full.table(table).collect(), key=repr) == sorted(only.table(table).collect(), key=repr), \
                (op.__name__, table)
