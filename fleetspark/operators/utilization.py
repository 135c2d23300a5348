"""How much of its time every vehicle is booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.dataset import Dataset
from fleetspark.functions.timeparse import epoch_seconds
from fleetspark.operators.conflicts import holding_rentals


def vehicle_utilization(ds: Dataset) -> DataFrame:
    """Per vehicle and calendar month with any booked time: rentals that hold the vehicle in it, held_seconds (those in
    which at least one does) and utilization, their share of the month.

    Rentals hold their vehicle from start to end, the end excluded; cancelled ones, unknown vehicles and rentals without
    a positive length don't count. Rentals are cut at month ends. Of those that start in the same second of a month only
    the latest end is kept, already before the shuffle, so what a task sorts for one vehicle and month is bounded by the
    seconds of a month, however often the vehicle is booked.
    """
    rentals = holding_rentals(ds)
    first, last = F.trunc("s", "MM"), F.trunc(F.col("e") - F.expr("INTERVAL 1 SECOND"), "MM")
    months = rentals.withColumn("month", F.explode(F.sequence(first, F.greatest(first, last), F.expr("INTERVAL 1 MONTH"))))
    begin, end = (epoch_seconds(F.col(c).cast("timestamp_ntz")) for c in ("month", "next_month"))
    pieces = months.withColumn("next_month", F.add_months("month", 1)).select(
        "vehicle_id", "month", (end - begin).alias("seconds"),
        F.greatest(epoch_seconds(F.col("s")), begin).alias("start"), F.least(epoch_seconds(F.col("e")), end).alias("end"))
    spans = pieces.groupBy("vehicle_id", "month", "seconds", "start").agg(F.max("end").alias("end"), F.count("*").alias("rentals"))
    earlier = Window.partitionBy("vehicle_id", "month").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), "start")), F.lit(0))
    held = spans.withColumn("new", new).groupBy("vehicle_id", "month", "seconds").agg(
        F.sum("rentals").alias("rentals"), F.sum("new").alias("held_seconds"))
    return held.join(ds.vehicles.select("vehicle_id"), "vehicle_id", "left_semi").select(
        "vehicle_id", F.date_format("month", "yyyy-MM").alias("month"), "rentals", "held_seconds",
        (F.col("held_seconds") / F.col("seconds")).alias("utilization"))


# Counts open rentals at every start and end instead of merging their ranges.
VEHICLE_UTILIZATION_SQL = """
WITH r AS (
  SELECT vehicle_id, rentalStartTime AS s, rentalEndTime AS e FROM rentals
  WHERE rentalEndTime > rentalStartTime AND coalesce(lower(orderStatus) <> 'cancelled', true)
    AND vehicle_id IN (SELECT vehicle_id FROM vehicles)),
m AS (SELECT *, unnest(generate_series(date_trunc('month', s), e, INTERVAL 1 MONTH)) AS b FROM r),
p AS (SELECT vehicle_id, b, greatest(s, b) AS s, least(e, b + INTERVAL 1 MONTH) AS e FROM m WHERE e > b),
steps AS (SELECT vehicle_id, b, s AS t, 1 AS d FROM p UNION ALL SELECT vehicle_id, b, e, -1 FROM p),
totals AS (SELECT vehicle_id, b, t, sum(d) AS d FROM steps GROUP BY ALL),
depths AS (SELECT vehicle_id, b, t, sum(d) OVER w AS depth, lead(t) OVER w AS n FROM totals
           WINDOW w AS (PARTITION BY vehicle_id, b ORDER BY t)),
held AS (SELECT vehicle_id, b, sum(date_diff('second', t, n)) AS held FROM depths WHERE depth > 0 GROUP BY ALL)
SELECT vehicle_id, strftime(b, '%Y-%m') AS month, n.rentals, held::BIGINT AS held_seconds,
       held / date_diff('second', b, b + INTERVAL 1 MONTH) AS utilization
FROM held JOIN (SELECT vehicle_id, b, count(*) AS rentals FROM p GROUP BY ALL) n USING (vehicle_id, b)
"""
