"""Dashboards computed for everyone at once, and the scheduled refresh of the admin reports."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetspark.dataset import Dataset
from fleetspark.operators import history, reports, text, views
from fleetspark.operators.history import DEFAULT_AS_OF

ADMIN_REPORTS = [
    "platform_stats", "monthly_revenue", "yearly_revenue", "order_status_stats", "vehicle_type_stats",
    "user_type_stats", "vehicle_status_stats", "rental_duration_stats", "owner_rating_stats",
    "renter_rating_stats", "payment_method_stats", "insurance_usage_stats", "top_vehicles", "vehicle_brand_stats",
]


ADMIN_DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({getattr(reports, name.upper() + '_SQL')}) AS q"
    for name in ADMIN_REPORTS)


def admin_reports(ds: Dataset, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every admin report over one snapshot, with its default arguments."""
    out = {}
    for name in ADMIN_REPORTS:
        fn = getattr(reports, name)
        out[name] = fn(ds, as_of) if name == "platform_stats" else fn(ds)
    return out


def refresh_admin_reports(ds: Dataset, target: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write every admin report as a table named after it, as one new version of ``target``: the report
    tables go to a new sub-folder and a manifest naming them is written last, so readers switch to the
    new set of tables together. Returns (report, row_count) of the tables written."""
    spark = ds.spark
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    base = f"{target.rstrip('/')}/{version}"
    counts = []
    for name, df in admin_reports(ds, as_of).items():
        path = f"{base}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"))
    manifest = json.dumps({"version": version, "reports": {n: f"{base}/{n}" for n in ADMIN_REPORTS}})
    spark.createDataFrame([(manifest,)], "manifest string").coalesce(1).write.mode("errorifexists").text(
        f"{target.rstrip('/')}/_manifests/{version}")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_admin_reports(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The current set of report tables of a refresh folder."""
    try:
        # Versions sort by time, so only the newest manifest leaves the executors.
        newest = spark.read.text(f"{target.rstrip('/')}/_manifests/*").agg(
            F.max_by("value", F.get_json_object("value", "$.version"))).first()[0]
    except AnalysisException:
        return {}
    return {name: spark.read.parquet(path) for name, path in json.loads(newest)["reports"].items()} if newest else {}


def renter_dashboard(ds: Dataset, as_of=DEFAULT_AS_OF, recent: int = 5) -> DataFrame:
    """Per renter user: the summary counts, the current rental with its countdown, the ``recent`` latest
    rentals that are not both confirmed and paid, and the next trip. Lists are bounded by ``recent``."""
    summary = history.renter_summary(ds, as_of)
    current = history.current_rentals(ds)
    countdown = history.rental_countdowns(ds, as_of)
    current = current.join(countdown, "rental_id", "left").select(
        "user_id", F.struct("rental_id", "rentalStartTime", "rentalEndTime", "carType", "brand", "model",
                            "totalAmount", "phase", "amount", "unit", "tone").alias("current_rental"))
    hist = history.recent_history(ds, n=recent).groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "rental_id", "rentalStartTime", "rentalEndTime", "orderStatus", "paymentStatus",
        "totalAmount"))).alias("recent_history"))
    nxt = history.next_trips(ds, as_of).select("user_id", F.struct(
        "rental_id", "rentalStartTime", "rentalEndTime", "carType", "brand", "model").alias("next_trip"))
    return (summary.join(current, "user_id", "left").join(hist, "user_id", "left").join(nxt, "user_id", "left")
            .select("user_id", "ongoing_count", "completed_count", "next_start", "current_rental",
                    "recent_history", "next_trip"))


def owner_dashboard(ds: Dataset, latest: int = 5) -> DataFrame:
    """Per owner user (lowest owner profile): counts of listed vehicles by status, rental and paid counts,
    the ``latest`` newest-created rentals of their vehicles, and the six-month revenue statement. The
    fleet owner's thousands of vehicles are counted, never gathered into one row."""
    owners = views.owner_of_user(ds).select("user_id", "owner_id")
    fleet = ds.vehicles.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        F.count_if(F.coalesce(F.lower("status") == "available", F.lit(False))).alias("available_count"),
        F.count_if(F.coalesce(F.lower("status") == "rented", F.lit(False))).alias("rented_count"),
        F.count_if(F.coalesce(F.lower("status") == "maintenance", F.lit(False))).alias("maintenance_count"))
    counts = reports.owner_rental_counts(ds)
    w = Window.partitionBy("user_id").orderBy(F.col("createTime").desc_nulls_last(), F.col("rental_id").desc())
    newest = views.owner_rental_rows(ds).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= latest) \
        .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(
            F.col("_rn").alias("rank"), "rental_id", "vehicle_id", "rentalStartTime", "rentalEndTime",
            "totalAmount", "orderStatus", "paymentStatus", "createTime"))).alias("latest_rentals"))
    statements = text.owner_statements(ds)
    return (owners.join(fleet, "owner_id", "left").join(counts, "user_id", "left")
            .join(newest, "user_id", "left").join(statements, "user_id", "left")
            .select("user_id", "owner_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                      ["vehicle_count", "available_count", "rented_count", "maintenance_count"]],
                    "rental_count", "paid_count", "latest_rentals", "statement"))
