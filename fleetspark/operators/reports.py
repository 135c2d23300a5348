"""Admin and owner reports: counts, revenue, rankings and histograms.

Every report is a grouped aggregation, so Spark runs a partial aggregation in each task before the
shuffle; skewed groups (a popular brand, a common status) cost one row per task. Where a report joins a
fact table to a dimension, the fact is aggregated first on the join key (aggregate below the join).
Text groups ignore letter case and are labelled by their smallest spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.sqltext import named_columns
from fleetspark.dataset import Dataset
from fleetspark.functions.buckets import duration_bucket, rating_bucket
from fleetspark.functions.text import count_by_ci, eq_ci, eq_exact
from fleetspark.functions.timeparse import calendar_days, month_text
from fleetspark.operators.history import DEFAULT_AS_OF, as_of_literal
from fleetspark.operators.keys import Ids, select_keys
from fleetspark.operators.views import owner_of_user

SUM = "decimal(20,2)"


def _paid():
    return eq_ci(F.col("paymentStatus"), "paid")


def platform_stats(ds: Dataset, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: total and today's orders, paid revenue (0.00 if none), users (admins included), active
    orders (confirmed or active) and available vehicles. Each table is scanned once."""
    day = F.to_date(as_of_literal(as_of))
    r = ds.rentals.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.coalesce(F.to_date("createTime") == day, F.lit(False))).alias("today_orders"),
        F.coalesce(F.sum(F.when(_paid(), F.col("totalAmount"))), F.lit(0)).cast(SUM).alias("total_revenue"),
        F.count_if(F.coalesce(F.lower("orderStatus").isin("confirmed", "active"), F.lit(False))).alias("active_orders"),
    )
    # The user and vehicle counts are scalar subqueries: each table is aggregated once, with no join.
    users = ds.users.agg(F.count(F.lit(1))).scalar()
    available = ds.vehicles.agg(F.count_if(eq_ci(F.col("status"), "available"))).scalar()
    return r.select("total_orders", "today_orders", "total_revenue", users.alias("total_users"), "active_orders",
                    available.alias("available_vehicles"))


PLATFORM_STATS_SQL = """
SELECT (SELECT count(*) FROM rentals),
       (SELECT count(*) FROM rentals WHERE CAST(createTime AS DATE) = DATE '2025-07-01'),
       (SELECT CAST(coalesce(sum(totalAmount), 0) AS DECIMAL(20,2)) FROM rentals WHERE lower(paymentStatus) = 'paid'),
       (SELECT count(*) FROM users),
       (SELECT count(*) FROM rentals WHERE lower(orderStatus) IN ('confirmed', 'active')),
       (SELECT count(*) FROM vehicles WHERE lower(status) = 'available')
"""


def monthly_revenue(ds: Dataset, months: int = 6) -> DataFrame:
    """Paid rentals by start month: the latest ``months`` months that have data, newest first, gaps not
    filled. A NULL start forms a NULL month that sorts after every real month."""
    g = ds.rentals.where(_paid()).groupBy(month_text(F.col("rentalStartTime")).alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("totalAmount").cast(SUM).alias("total_revenue"))
    return g.orderBy(F.col("month").desc_nulls_last()).limit(int(months))


MONTHLY_REVENUE_SQL = """
SELECT strftime(rentalStartTime, '%Y-%m') AS month, count(*) AS order_count,
       CAST(sum(totalAmount) AS DECIMAL(20,2)) AS total_revenue
FROM rentals WHERE lower(paymentStatus) = 'paid'
GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 6
"""


def yearly_revenue(ds: Dataset) -> DataFrame:
    """Paid revenue per year and month of rental start, all history, ascending; no subtotals."""
    return (
        ds.rentals.where(_paid())
        .groupBy(F.year("rentalStartTime").alias("year"), F.month("rentalStartTime").alias("month"))
        .agg(F.sum("totalAmount").cast(SUM).alias("monthly_revenue"))
        .orderBy("year", "month")
    )


YEARLY_REVENUE_SQL = """
SELECT CAST(year(rentalStartTime) AS INTEGER), CAST(month(rentalStartTime) AS INTEGER),
       CAST(sum(totalAmount) AS DECIMAL(20,2))
FROM rentals WHERE lower(paymentStatus) = 'paid' GROUP BY 1, 2
"""


def owner_monthly_revenue(ds: Dataset, user_ids: Ids = None, months: int = 6) -> DataFrame:
    """Each owner user's paid rentals by creation month: the latest ``months`` (clamped to 1..24) months
    with data; a NULL creation time forms a NULL month sorting after all others."""
    n = max(1, min(24, int(months)))
    owners = select_keys(owner_of_user(ds), "user_id", user_ids).select("user_id", "owner_id")
    paid = ds.rentals.where(_paid()).select("vehicle_id", "totalAmount", month_text(F.col("createTime")).alias("month"))
    # Aggregate per (vehicle, month) before joining to owners: the fact shrinks before the join.
    per_vehicle = paid.groupBy("vehicle_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("totalAmount").alias("amount"))
    g = (
        per_vehicle.join(ds.vehicles.select("vehicle_id", "owner_id"), "vehicle_id")
        .join(owners, "owner_id")
        .groupBy("user_id", "month")
        .agg(F.sum("n").alias("order_count"), F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM).alias("total_revenue"))
    )
    w = Window.partitionBy("user_id").orderBy(F.col("month").desc_nulls_last())
    return g.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn").select(
        "user_id", "month", F.col("order_count").cast("bigint").alias("order_count"), "total_revenue")


OWNER_MONTHLY_REVENUE_SQL = """
WITH o AS (SELECT user_id, min(owner_id) AS owner_id FROM owners WHERE user_id IS NOT NULL GROUP BY user_id),
g AS (SELECT o.user_id, strftime(r.createTime, '%Y-%m') AS month, count(*) AS order_count,
             CAST(coalesce(sum(r.totalAmount), 0) AS DECIMAL(20,2)) AS total_revenue
      FROM o JOIN vehicles v ON v.owner_id = o.owner_id JOIN rentals r ON r.vehicle_id = v.vehicle_id
      WHERE lower(r.paymentStatus) = 'paid' GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY month DESC NULLS LAST) AS rn FROM g)
SELECT user_id, month, order_count, total_revenue FROM k WHERE rn <= 6
"""


def order_status_stats(ds: Dataset) -> DataFrame:
    """Rentals per order status, ignoring case; NULL is a group of its own."""
    return count_by_ci(ds.rentals, "orderStatus")


ORDER_STATUS_STATS_SQL = "SELECT min(orderStatus), count(*) FROM rentals GROUP BY lower(orderStatus)"


def vehicle_type_stats(ds: Dataset) -> DataFrame:
    """Vehicles per car type ignoring case, largest first."""
    return count_by_ci(ds.vehicles, "carType").orderBy(F.col("count").desc(), F.col("carType").asc_nulls_first())


VEHICLE_TYPE_STATS_SQL = "SELECT min(carType), count(*) FROM vehicles GROUP BY lower(carType)"


def user_type_stats(ds: Dataset) -> DataFrame:
    """Users per type ignoring case, without admins or missing types, largest first."""
    u = ds.users.where(F.col("userType").isNotNull() & (F.lower("userType") != "admin"))
    return count_by_ci(u, "userType").orderBy(F.col("count").desc(), "userType")


USER_TYPE_STATS_SQL = """
SELECT min(userType), count(*) FROM users
WHERE userType IS NOT NULL AND lower(userType) <> 'admin' GROUP BY lower(userType)
"""


def vehicle_status_stats(ds: Dataset) -> DataFrame:
    """Vehicles per status ignoring case, largest first."""
    return count_by_ci(ds.vehicles, "status").orderBy(F.col("count").desc(), F.col("status").asc_nulls_first())


VEHICLE_STATUS_STATS_SQL = "SELECT min(status), count(*) FROM vehicles GROUP BY lower(status)"


def rental_duration_stats(ds: Dataset) -> DataFrame:
    """Rentals by calendar-day length in four buckets, shortest first; empty buckets are absent."""
    label, ordinal = duration_bucket(calendar_days(F.col("rentalStartTime"), F.col("rentalEndTime")))
    r = ds.rentals.where(F.col("rentalStartTime").isNotNull() & F.col("rentalEndTime").isNotNull())
    return (r.groupBy(ordinal.alias("_o"), label.alias("duration_range")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy("_o").drop("_o"))


RENTAL_DURATION_STATS_SQL = """
WITH d AS (SELECT date_diff('day', CAST(rentalStartTime AS DATE), CAST(rentalEndTime AS DATE)) AS d
           FROM rentals WHERE rentalStartTime IS NOT NULL AND rentalEndTime IS NOT NULL)
SELECT CASE WHEN d <= 1 THEN '1 day' WHEN d <= 3 THEN '2-3 days' WHEN d <= 7 THEN '4-7 days' ELSE '7+ days' END,
       count(*) FROM d GROUP BY 1
"""


def _rating_stats(df: DataFrame) -> DataFrame:
    label, ordinal = rating_bucket(F.col("rating"))
    return (df.where(F.col("rating").isNotNull())
            .groupBy(ordinal.alias("_o"), label.alias("rating_range")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy("_o").drop("_o"))


def owner_rating_stats(ds: Dataset) -> DataFrame:
    """Owner profiles by rating in five half-point buckets, best first."""
    return _rating_stats(ds.owners)


def renter_rating_stats(ds: Dataset) -> DataFrame:
    """Renter profiles by rating in five half-point buckets, best first."""
    return _rating_stats(ds.renters)


_RATING_SQL = """
SELECT CASE WHEN rating >= 4.5 THEN '4.5-5.0' WHEN rating >= 4.0 THEN '4.0-4.4' WHEN rating >= 3.5 THEN '3.5-3.9'
            WHEN rating >= 3.0 THEN '3.0-3.4' ELSE 'Below 3.0' END, count(*)
FROM {table} WHERE rating IS NOT NULL GROUP BY 1
"""
OWNER_RATING_STATS_SQL = _RATING_SQL.format(table="owners")
RENTER_RATING_STATS_SQL = _RATING_SQL.format(table="renters")


def payment_method_stats(ds: Dataset) -> DataFrame:
    """Payments per method ignoring case (any status, adjustments and double submissions included): count
    and total amount; most used first."""
    p = ds.payments.where(F.col("paymentMethod").isNotNull())
    return (
        p.groupBy(F.lower("paymentMethod").alias("_k"))
        .agg(F.min("paymentMethod").alias("paymentMethod"), F.count(F.lit(1)).alias("count"),
             F.sum("paymentAmount").cast(SUM).alias("total_amount"))
        .drop("_k").orderBy(F.col("count").desc(), "paymentMethod")
    )


PAYMENT_METHOD_STATS_SQL = """
SELECT min(paymentMethod), count(*), CAST(sum(paymentAmount) AS DECIMAL(20,2))
FROM payments WHERE paymentMethod IS NOT NULL GROUP BY lower(paymentMethod)
"""


def insurance_usage_stats(ds: Dataset) -> DataFrame:
    """Per plan: rentals booked with it (any status) and fee × max(uses, 1), so an unused plan shows its
    fee once. Rentals are counted per plan id before joining the plans."""
    uses = ds.rentals.where(F.col("insurance_id").isNotNull()).groupBy("insurance_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (
        ds.insurances.join(uses, "insurance_id", "left")
        .select("insurance_id", F.col("types").alias("insurance_type"),
                F.coalesce("n", F.lit(0)).cast("bigint").alias("usage_count"),
                (F.col("fee") * F.greatest(F.coalesce("n", F.lit(0)), F.lit(1))).cast(SUM).alias("total_fee"))
        .orderBy(F.col("usage_count").desc(), "insurance_id")
    )


INSURANCE_USAGE_STATS_SQL = """
WITH u AS (SELECT insurance_id, count(*) AS n FROM rentals WHERE insurance_id IS NOT NULL GROUP BY 1)
SELECT i.insurance_id, i.types, coalesce(u.n, 0),
       CAST(i.fee * greatest(coalesce(u.n, 0), 1) AS DECIMAL(20,2))
FROM insurances i LEFT JOIN u ON u.insurance_id = i.insurance_id
"""


def owner_rental_counts(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """Per owner user (lowest owner profile): rentals of their vehicles and how many are exactly 'paid'."""
    per_vehicle = ds.rentals.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(eq_exact(F.col("paymentStatus"), "paid")).alias("p"))
    per_owner = per_vehicle.join(ds.vehicles.select("vehicle_id", "owner_id"), "vehicle_id").groupBy(
        "owner_id").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    owners = select_keys(owner_of_user(ds), "user_id", user_ids).select("user_id", "owner_id")
    return owners.join(per_owner, "owner_id", "left").select(
        "user_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("rental_count"),
        F.coalesce("p", F.lit(0)).cast("bigint").alias("paid_count"))


OWNER_RENTAL_COUNTS_SQL = """
WITH o AS (SELECT user_id, min(owner_id) AS owner_id FROM owners WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT o.user_id, count(r.rental_id), count(r.rental_id) FILTER (WHERE r.paymentStatus = 'paid')
FROM o LEFT JOIN vehicles v ON v.owner_id = o.owner_id LEFT JOIN rentals r ON r.vehicle_id = v.vehicle_id
GROUP BY o.user_id
"""


def top_vehicles(ds: Dataset, k: int = 5) -> DataFrame:
    """The ``k`` most rented vehicles over all rentals whatever their status, by count, then revenue, then
    vehicle id; never-rented vehicles count with zeros."""
    per_vehicle = ds.rentals.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("totalAmount").alias("rev"))
    return (
        ds.vehicles.select("vehicle_id", "brand", "model", "carType", "dailyPrice")
        .join(per_vehicle, "vehicle_id", "left")
        .select("vehicle_id", "brand", "model", "carType",
                F.coalesce("dailyPrice", F.lit(0)).cast("decimal(10,2)").alias("dailyPrice"),
                F.coalesce("n", F.lit(0)).cast("bigint").alias("rental_count"),
                F.coalesce("rev", F.lit(0)).cast(SUM).alias("total_revenue"))
        .orderBy(F.col("rental_count").desc(), F.col("total_revenue").desc(), "vehicle_id")
        .limit(int(k))
    )


TOP_VEHICLES_SQL = """
WITH r AS (SELECT vehicle_id, count(*) AS n, sum(totalAmount) AS rev FROM rentals
           WHERE vehicle_id IS NOT NULL GROUP BY 1)
SELECT v.vehicle_id, v.brand, v.model, v.carType, CAST(coalesce(v.dailyPrice, 0) AS DECIMAL(10,2)),
       coalesce(r.n, 0) AS rental_count, CAST(coalesce(r.rev, 0) AS DECIMAL(20,2)) AS total_revenue
FROM vehicles v LEFT JOIN r ON r.vehicle_id = v.vehicle_id
ORDER BY rental_count DESC, total_revenue DESC, v.vehicle_id LIMIT 5
"""


def vehicle_brand_stats(ds: Dataset, k: int = 10) -> DataFrame:
    """The ``k`` commonest brands ignoring case (NULL and empty are groups of their own), ties by brand."""
    return count_by_ci(ds.vehicles, "brand").orderBy(F.col("count").desc(), F.col("brand").asc_nulls_first()).limit(int(k))


VEHICLE_BRAND_STATS_SQL = """
SELECT min(brand) AS brand, count(*) AS n FROM vehicles GROUP BY lower(brand)
ORDER BY n DESC, brand ASC NULLS FIRST LIMIT 10
"""


def list_insurances(ds: Dataset) -> DataFrame:
    """All plans, cheapest first (NULL fee first), then by id."""
    return ds.insurances.orderBy(F.col("fee").asc_nulls_first(), "insurance_id")


LIST_INSURANCES_SQL = "SELECT * FROM insurances"


def rental_payments(ds: Dataset, rental_ids: Ids = None) -> DataFrame:
    """Each rental's payment ledger, newest first (NULL times last), then highest payment id. Reads only
    payments, so payments of unknown rentals are listed too."""
    return select_keys(ds.payments, "rental_id", rental_ids).orderBy(
        "rental_id", F.col("paymentTime").desc_nulls_last(), F.col("payment_id").desc())


RENTAL_PAYMENTS_SQL = "SELECT * FROM payments"


def insurance_options(ds: Dataset) -> DataFrame:
    """Booking-page choices: a 'No Insurance' option at position 0, then every plan in ``list_insurances``
    order at positions 1, 2, ... Empty when there are no plans. The plan table is a small, fixed-size
    dimension, so numbering it in one ordered window is cheap."""
    plans = ds.insurances
    w = Window.orderBy(F.col("fee").asc_nulls_first(), "insurance_id")
    numbered = plans.select(F.row_number().over(w).cast("int").alias("position"), *plans.columns)
    none_row = plans.limit(1).select(
        F.lit(0).alias("position"), F.lit(None).cast("bigint").alias("insurance_id"),
        F.lit("No Insurance").alias("types"), F.lit(0).cast("decimal(10,2)").alias("fee"),
        F.lit("None").alias("validityPeriod"), F.lit("None").alias("company"),
        F.lit(None).cast("string").alias("description"))
    return none_row.unionByName(numbered).orderBy("position")


INSURANCE_OPTIONS_SQL = """
SELECT 0 AS position, NULL::BIGINT, 'No Insurance', CAST(0 AS DECIMAL(10,2)), 'None', 'None', NULL::VARCHAR
WHERE EXISTS (SELECT 1 FROM insurances)
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY fee ASC NULLS FIRST, insurance_id) AS INTEGER), * FROM insurances
"""


# Output columns of the statements above, named as the jobs name them.
INSURANCE_OPTIONS_SQL = named_columns(INSURANCE_OPTIONS_SQL, 'position', 'insurance_id', 'types', 'fee', 'validityPeriod', 'company', 'description')
INSURANCE_USAGE_STATS_SQL = named_columns(INSURANCE_USAGE_STATS_SQL, 'insurance_id', 'insurance_type', 'usage_count', 'total_fee')
ORDER_STATUS_STATS_SQL = named_columns(ORDER_STATUS_STATS_SQL, 'orderStatus', 'count')
OWNER_RATING_STATS_SQL = named_columns(OWNER_RATING_STATS_SQL, 'rating_range', 'count')
OWNER_RENTAL_COUNTS_SQL = named_columns(OWNER_RENTAL_COUNTS_SQL, 'user_id', 'rental_count', 'paid_count')
PAYMENT_METHOD_STATS_SQL = named_columns(PAYMENT_METHOD_STATS_SQL, 'paymentMethod', 'count', 'total_amount')
PLATFORM_STATS_SQL = named_columns(PLATFORM_STATS_SQL, 'total_orders', 'today_orders', 'total_revenue', 'total_users', 'active_orders', 'available_vehicles')
RENTAL_DURATION_STATS_SQL = named_columns(RENTAL_DURATION_STATS_SQL, 'duration_range', 'count')
RENTER_RATING_STATS_SQL = named_columns(RENTER_RATING_STATS_SQL, 'rating_range', 'count')
TOP_VEHICLES_SQL = named_columns(TOP_VEHICLES_SQL, 'vehicle_id', 'brand', 'model', 'carType', 'dailyPrice', 'rental_count', 'total_revenue')
USER_TYPE_STATS_SQL = named_columns(USER_TYPE_STATS_SQL, 'userType', 'count')
VEHICLE_BRAND_STATS_SQL = named_columns(VEHICLE_BRAND_STATS_SQL, 'brand', 'count')
VEHICLE_STATUS_STATS_SQL = named_columns(VEHICLE_STATUS_STATS_SQL, 'status', 'count')
VEHICLE_TYPE_STATS_SQL = named_columns(VEHICLE_TYPE_STATS_SQL, 'carType', 'count')
YEARLY_REVENUE_SQL = named_columns(YEARLY_REVENUE_SQL, 'year', 'month', 'monthly_revenue')
