"""Per-renter dashboard selections and per-rental status flags, computed for everyone at once.

Choosing one rental per renter (current rental, next trip) is a ``max_by``/``min_by`` aggregation, which
pre-aggregates on the map side, so the corporate account holding a tenth of all rentals is reduced before
the shuffle. The top-n history uses a ranking window that Spark limits per group before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.sqltext import named_columns
from fleetspark.dataset import Dataset
from fleetspark.functions.text import eq_exact
from fleetspark.functions.timeparse import seconds_between
from fleetspark.operators import views
from fleetspark.operators.keys import Ids

DEFAULT_AS_OF = "2025-07-01 12:00:00"


def as_of_literal(as_of) -> Column:
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def _confirmed_and_paid() -> Column:
    return eq_exact(F.col("orderStatus"), "confirmed") & eq_exact(F.col("paymentStatus"), "paid")


def _latest_start_key() -> Column:
    """Ordering key: latest start wins, a NULL start counts as earliest, ties go to the highest id."""
    return F.struct(F.col("rentalStartTime").isNotNull(), F.col("rentalStartTime"), F.col("rental_id"))


def current_rentals(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """Each renter's confirmed and paid rental with the latest start."""
    cols = ["rental_id", "rentalStartTime", "rentalEndTime", "carType", "brand", "model", "totalAmount"]
    ur = views.user_rental_rows(ds, user_ids).where(_confirmed_and_paid())
    return ur.groupBy("user_id").agg(F.max_by(F.struct(*cols), _latest_start_key()).alias("c")).select(
        "user_id", *[F.col("c." + c) for c in cols])


CURRENT_RENTALS_SQL = "WITH " + views._USER_RENTALS_CTE + """,
c AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rentalStartTime DESC NULLS LAST,
                                    rental_id DESC) AS rn
      FROM ur WHERE orderStatus = 'confirmed' AND paymentStatus = 'paid')
SELECT user_id, rental_id, rentalStartTime, rentalEndTime, carType, brand, model, totalAmount FROM c WHERE rn = 1
"""


def recent_history(ds: Dataset, user_ids: Ids = None, n: int = 5) -> DataFrame:
    """Each renter's ``n`` latest-starting rentals that are not both confirmed and paid (rank 1 is the
    latest; NULL starts count as earliest; ties by higher rental id)."""
    ur = views.user_rental_rows(ds, user_ids).where(~_confirmed_and_paid())
    w = Window.partitionBy("user_id").orderBy(F.col("rentalStartTime").desc_nulls_last(), F.col("rental_id").desc())
    return ur.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "user_id", "rank", "rental_id", "rentalStartTime", "rentalEndTime", "orderStatus", "paymentStatus",
        "totalAmount")


RECENT_HISTORY_SQL = "WITH " + views._USER_RENTALS_CTE + """,
h AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rentalStartTime DESC NULLS LAST,
                                    rental_id DESC) AS rn
      FROM ur WHERE NOT (coalesce(orderStatus = 'confirmed', false) AND coalesce(paymentStatus = 'paid', false)))
SELECT user_id, CAST(rn AS INTEGER) AS rank, rental_id, rentalStartTime, rentalEndTime, orderStatus,
       paymentStatus, totalAmount FROM h WHERE rn <= 5
"""


def _upcoming(as_of) -> Column:
    return (F.col("rentalStartTime") > as_of_literal(as_of)) & (
        eq_exact(F.col("paymentStatus"), "paid") | eq_exact(F.col("orderStatus"), "confirmed"))


def next_trips(ds: Dataset, as_of=DEFAULT_AS_OF, user_ids: Ids = None) -> DataFrame:
    """Each renter's earliest rental starting after ``as_of`` that is paid or confirmed (ties: lowest id)."""
    cols = ["rental_id", "rentalStartTime", "rentalEndTime", "carType", "brand", "model"]
    ur = views.user_rental_rows(ds, user_ids).where(_upcoming(as_of))
    return ur.groupBy("user_id").agg(
        F.min_by(F.struct(*cols), F.struct("rentalStartTime", "rental_id")).alias("t")).select(
        "user_id", *[F.col("t." + c) for c in cols])


NEXT_TRIPS_SQL = "WITH " + views._USER_RENTALS_CTE + """,
t AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rentalStartTime, rental_id) AS rn
      FROM ur WHERE rentalStartTime > TIMESTAMP '2025-07-01 12:00:00'
        AND (paymentStatus = 'paid' OR orderStatus = 'confirmed'))
SELECT user_id, rental_id, rentalStartTime, rentalEndTime, carType, brand, model FROM t WHERE rn = 1
"""


def renter_summary(ds: Dataset, as_of=DEFAULT_AS_OF, user_ids: Ids = None) -> DataFrame:
    """Per renter user: ongoing (confirmed and paid) and completed counts, and the next upcoming start.
    Renter users without rentals get zeros and NULL."""
    ur = views.user_rental_rows(ds, user_ids)
    stats = ur.groupBy("user_id").agg(
        F.count_if(_confirmed_and_paid()).alias("ongoing_count"),
        F.count_if(eq_exact(F.col("orderStatus"), "completed")).alias("completed_count"),
        F.min(F.when(_upcoming(as_of), F.col("rentalStartTime"))).alias("next_start"),
    )
    from fleetspark.operators.keys import select_keys

    people = select_keys(ds.renters.where(F.col("user_id").isNotNull()).select("user_id").distinct(),
                         "user_id", user_ids)
    return people.join(stats, "user_id", "left").select(
        "user_id", F.coalesce("ongoing_count", F.lit(0)).cast("bigint").alias("ongoing_count"),
        F.coalesce("completed_count", F.lit(0)).cast("bigint").alias("completed_count"), "next_start")


RENTER_SUMMARY_SQL = "WITH " + views._USER_RENTALS_CTE + """,
s AS (SELECT user_id,
             count(*) FILTER (WHERE orderStatus = 'confirmed' AND paymentStatus = 'paid') AS ongoing_count,
             count(*) FILTER (WHERE orderStatus = 'completed') AS completed_count,
             min(rentalStartTime) FILTER (WHERE rentalStartTime > TIMESTAMP '2025-07-01 12:00:00'
                AND (paymentStatus = 'paid' OR orderStatus = 'confirmed')) AS next_start
      FROM ur GROUP BY user_id),
p AS (SELECT DISTINCT user_id FROM renters WHERE user_id IS NOT NULL)
SELECT p.user_id, coalesce(s.ongoing_count, 0), coalesce(s.completed_count, 0), s.next_start
FROM p LEFT JOIN s USING (user_id)
"""


def rental_actions(ds: Dataset, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Renter actions offered on the history page for rentals that are not both confirmed and paid:
    cancel (not paid, and pending or confirmed) and extend (not completed, end not before ``as_of``)."""
    r = ds.rentals.where(~_confirmed_and_paid())
    can_cancel = ~eq_exact(F.col("paymentStatus"), "paid") & (
        eq_exact(F.col("orderStatus"), "pending") | eq_exact(F.col("orderStatus"), "confirmed"))
    can_extend = ~eq_exact(F.col("orderStatus"), "completed") & F.coalesce(
        F.col("rentalEndTime") >= as_of_literal(as_of), F.lit(False))
    return r.select("rental_id", can_cancel.alias("can_cancel"), can_extend.alias("can_extend"))


RENTAL_ACTIONS_SQL = """
SELECT rental_id,
       NOT coalesce(paymentStatus = 'paid', false) AND coalesce(orderStatus IN ('pending', 'confirmed'), false),
       NOT coalesce(orderStatus = 'completed', false)
         AND coalesce(rentalEndTime >= TIMESTAMP '2025-07-01 12:00:00', false)
FROM rentals
WHERE NOT (coalesce(orderStatus = 'confirmed', false) AND coalesce(paymentStatus = 'paid', false))
"""


def rental_status_labels(ds: Dataset, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Readable status of each rental, first match wins: completed, overdue (``as_of`` after the end),
    cancelled, awaiting_payment (not exactly paid), in_progress. Overdue is tested before cancelled."""
    label = (
        F.when(eq_exact(F.col("orderStatus"), "completed"), "completed")
        .when(F.coalesce(as_of_literal(as_of) > F.col("rentalEndTime"), F.lit(False)), "overdue")
        .when(eq_exact(F.col("orderStatus"), "cancelled"), "cancelled")
        .when(~eq_exact(F.col("paymentStatus"), "paid"), "awaiting_payment")
        .otherwise("in_progress")
    )
    return ds.rentals.select("rental_id", label.alias("label"))


RENTAL_STATUS_LABELS_SQL = """
SELECT rental_id,
  CASE WHEN orderStatus = 'completed' THEN 'completed'
       WHEN TIMESTAMP '2025-07-01 12:00:00' > rentalEndTime THEN 'overdue'
       WHEN orderStatus = 'cancelled' THEN 'cancelled'
       WHEN paymentStatus IS DISTINCT FROM 'paid' THEN 'awaiting_payment'
       ELSE 'in_progress' END
FROM rentals
"""


def _round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("bigint")


def rental_countdowns(ds: Dataset, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Countdown for confirmed, paid rentals with both times: hours or days to pickup, overdue, or time
    left. Hours are rounded half up; under 24 hours is 'soon' (0 before pickup is 'imminent'); otherwise
    days are the rounded hours / 24, rounded half up."""
    now = as_of_literal(as_of)
    r = ds.rentals.where(_confirmed_and_paid() & F.col("rentalStartTime").isNotNull()
                         & F.col("rentalEndTime").isNotNull())
    before = now < F.col("rentalStartTime")
    overdue = F.col("rentalEndTime") <= now
    h_pick = _round_half_up(seconds_between(now, F.col("rentalStartTime")) / F.lit(3600.0))
    h_left = _round_half_up(seconds_between(now, F.col("rentalEndTime")) / F.lit(3600.0))
    h = F.when(before, h_pick).otherwise(h_left)
    days = _round_half_up(h / F.lit(24.0))
    phase = F.when(before, "pickup").when(overdue, "overdue").otherwise("remaining")
    amount = (F.when(before & (h <= 0), F.lit(0).cast("bigint")).when(overdue & ~before, F.lit(None))
              .when(h < 24, h).otherwise(days))
    unit = (F.when(before & (h <= 0), "hours").when(overdue & ~before, F.lit(None))
            .when(h < 24, "hours").otherwise("days"))
    tone = (F.when(before & (h <= 0), "imminent").when(overdue & ~before, "overdue")
            .when(h < 24, "soon").otherwise("normal"))
    return r.select("rental_id", phase.alias("phase"), amount.cast("bigint").alias("amount"),
                    unit.alias("unit"), tone.alias("tone"))


RENTAL_COUNTDOWNS_SQL = """
WITH b AS (
  SELECT rental_id,
         TIMESTAMP '2025-07-01 12:00:00' < rentalStartTime AS before,
         rentalEndTime <= TIMESTAMP '2025-07-01 12:00:00' AS overdue,
         CAST(floor(CASE WHEN TIMESTAMP '2025-07-01 12:00:00' < rentalStartTime
                    THEN date_diff('second', TIMESTAMP '2025-07-01 12:00:00', rentalStartTime)
                    ELSE date_diff('second', TIMESTAMP '2025-07-01 12:00:00', rentalEndTime) END / 3600.0 + 0.5)
              AS BIGINT) AS h
  FROM rentals
  WHERE orderStatus = 'confirmed' AND paymentStatus = 'paid'
    AND rentalStartTime IS NOT NULL AND rentalEndTime IS NOT NULL)
SELECT rental_id,
  CASE WHEN before THEN 'pickup' WHEN overdue THEN 'overdue' ELSE 'remaining' END,
  CASE WHEN before AND h <= 0 THEN 0 WHEN NOT before AND overdue THEN NULL WHEN h < 24 THEN h
       ELSE CAST(floor(h / 24.0 + 0.5) AS BIGINT) END,
  CASE WHEN before AND h <= 0 THEN 'hours' WHEN NOT before AND overdue THEN NULL WHEN h < 24 THEN 'hours'
       ELSE 'days' END,
  CASE WHEN before AND h <= 0 THEN 'imminent' WHEN NOT before AND overdue THEN 'overdue' WHEN h < 24 THEN 'soon'
       ELSE 'normal' END
FROM b
"""


# Output columns of the statements above, named as the jobs name them.
RENTAL_ACTIONS_SQL = named_columns(RENTAL_ACTIONS_SQL, 'rental_id', 'can_cancel', 'can_extend')
RENTAL_COUNTDOWNS_SQL = named_columns(RENTAL_COUNTDOWNS_SQL, 'rental_id', 'phase', 'amount', 'unit', 'tone')
RENTAL_STATUS_LABELS_SQL = named_columns(RENTAL_STATUS_LABELS_SQL, 'rental_id', 'label')
RENTER_SUMMARY_SQL = named_columns(RENTER_SUMMARY_SQL, 'user_id', 'ongoing_count', 'completed_count', 'next_start')
