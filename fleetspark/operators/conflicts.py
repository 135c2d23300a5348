"""Time-range overlaps between rentals of one vehicle, and between booking requests and rentals.

Overlapping rentals are a range join on (vehicle, time). Spark has no interval join, so each rental is
replicated into the time buckets it touches and joined on (vehicle, bucket); a pair is kept only in the
bucket where its overlap begins, so no pair appears twice. A popular vehicle therefore costs work in
proportion to the rentals that share a bucket, never all pairs of its history.

Booking requests only need the number of rentals in their way. That comes from running counts of starts and
ends per vehicle and day, without building any pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.sqltext import named_columns
from fleetspark.dataset import Dataset
from fleetspark.functions.timeparse import epoch_seconds, iso_datetime_sql, parse_iso_datetime
from fleetspark.sources.commands import COMMANDS_SQL_CTE, field, int_field, valid_commands, valid_commands_sql

WEEK_SECONDS = 7 * 86400
HOUR_SECONDS = 3600
# Bits of the number of days between the first and last dates a timestamp can hold.
DAY_BITS = 22


def _bucket_w(t: Column, width: Column) -> Column:
    return F.floor(epoch_seconds(t) / width).cast("bigint")


def holding_rentals(ds: Dataset) -> DataFrame:
    """vehicle_id, rental_id, start s and end e of rentals that hold a vehicle for some time and aren't cancelled."""
    return ds.rentals.where(
        F.col("vehicle_id").isNotNull() & F.col("rentalStartTime").isNotNull() & F.col("rentalEndTime").isNotNull()
        & (F.col("rentalEndTime") > F.col("rentalStartTime"))
        & F.coalesce(F.lower(F.col("orderStatus")) != "cancelled", F.lit(True))
    ).select("vehicle_id", "rental_id", F.col("rentalStartTime").alias("s"), F.col("rentalEndTime").alias("e"))


def overlapping_rentals(ds: Dataset, max_bucket_seconds: int = WEEK_SECONDS,
                        min_bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Pairs (a < b by rental id) of non-cancelled rentals of the same vehicle whose time ranges overlap
    (touching ranges do not), with the overlap's start and end. Rentals need a vehicle, both times and an
    end after the start; a NULL status qualifies.

    Each vehicle gets its own bucket width: its average rental length, kept between an hour and a week.
    Rentals sharing a bucket of about one rental's length mostly do overlap, so a vehicle packed with
    short rentals compares few non-overlapping pairs, while a rental still lands in only one or two
    buckets."""
    r = holding_rentals(ds)
    widths = r.groupBy("vehicle_id").agg(F.avg(F.timestamp_diff("SECOND", F.col("s"), F.col("e"))).alias("_avg")) \
        .select("vehicle_id", F.least(F.lit(max_bucket_seconds), F.greatest(
            F.lit(min_bucket_seconds), F.ceil("_avg"))).cast("bigint").alias("_w"))
    r = r.join(widths, "vehicle_id")
    spread = r.withColumn("_b", F.explode(F.sequence(_bucket_w(F.col("s"), F.col("_w")),
                                                     _bucket_w(F.col("e"), F.col("_w")))))
    a = spread.select("vehicle_id", "_b", "_w", F.col("rental_id").alias("rental_id_a"), F.col("s").alias("sa"),
                      F.col("e").alias("ea"))
    b = spread.select("vehicle_id", "_b", F.col("rental_id").alias("rental_id_b"), F.col("s").alias("sb"),
                      F.col("e").alias("eb"))
    overlap_start = F.greatest("sa", "sb")
    j = a.join(b, ["vehicle_id", "_b"]).where(
        (F.col("rental_id_a") < F.col("rental_id_b")) & (F.col("sa") < F.col("eb")) & (F.col("sb") < F.col("ea"))
        & (_bucket_w(overlap_start, F.col("_w")) == F.col("_b")))
    return j.select("vehicle_id", "rental_id_a", "rental_id_b", overlap_start.alias("overlap_start"),
                    F.least("ea", "eb").alias("overlap_end"))


OVERLAPPING_RENTALS_SQL = """
WITH q AS (SELECT vehicle_id, rental_id, rentalStartTime AS s, rentalEndTime AS e FROM rentals
           WHERE vehicle_id IS NOT NULL AND rentalStartTime IS NOT NULL AND rentalEndTime IS NOT NULL
             AND rentalEndTime > rentalStartTime AND coalesce(lower(orderStatus) <> 'cancelled', true))
SELECT a.vehicle_id, a.rental_id, b.rental_id, greatest(a.s, b.s), least(a.e, b.e)
FROM q a JOIN q b ON a.vehicle_id = b.vehicle_id AND a.rental_id < b.rental_id AND a.s < b.e AND b.s < a.e
"""


def booking_requests(commands: DataFrame) -> DataFrame:
    """Valid booking requests with an integer vehicle id and parseable times (zones converted to UTC):
    (seq, vehicle_id, first, last), the requested days as day numbers."""
    c = valid_commands(commands, "book").select(
        "seq", int_field("vehicle_id").alias("vehicle_id"),
        parse_iso_datetime(field("rentalStartTime")).alias("s"), parse_iso_datetime(field("rentalEndTime")).alias("e"))
    c = c.where(F.col("vehicle_id").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull())
    return c.select("seq", "vehicle_id", F.unix_date(F.to_date("s")).alias("first"), F.unix_date(F.to_date("e")).alias("last"))


def _covered(requests: DataFrame, rentals: DataFrame) -> DataFrame:
    """(seq, vehicle_id, n) for each rental whose days reach over all days of a request.

    A rental lies in at most two buckets of the first power of two above its length, whatever that is. A request looks
    into the one bucket of each size that holds its earliest day."""
    low, high = F.least("began", "ended"), F.greatest("began", "ended") - 1
    spans = rentals.select("vehicle_id", low.alias("low"), high.alias("high")).where("high >= low")
    spans = spans.withColumn("size", F.length(F.bin(F.col("high") - F.col("low")))).select(
        "*", F.explode(F.sequence(F.expr("shiftright(low, size)"), F.expr("shiftright(high, size)"))).alias("bucket"))
    asked = requests.select("seq", "vehicle_id", F.least("first", "last").alias("from"), F.greatest("first", "last").alias("to"),
                            F.explode(F.sequence(F.lit(1), F.lit(DAY_BITS))).alias("size"))
    asked = asked.withColumn("bucket", F.expr("shiftright(from, size)"))
    return asked.join(spans, ["vehicle_id", "size", "bucket"]).where("low <= from AND high >= to").select(
        "seq", "vehicle_id", F.lit(1).cast("bigint").alias("n"))


def booking_conflicts(ds: Dataset, commands: DataFrame) -> DataFrame:
    """For each valid booking request: how many existing rentals of the vehicle (cancelled ones aside; a
    NULL status counts) overlap the requested days, and whether the vehicle is free. Requests do not block
    each other; rentals with a NULL time never conflict.

    The requested days run from 00:00:00 on the first to 23:59:59 on the last. The rentals in the way are those that
    began before the end, less those that ended by the start. Two kinds of faulty rows need a correction, which looks
    only at such rows: rentals that end before they start, and requests whose last day is before the first (these
    conflict with the rentals that reach over all days between)."""
    asked = booking_requests(commands)
    rentals = ds.rentals.where(
        F.col("vehicle_id").isNotNull() & F.col("rentalStartTime").isNotNull() & F.col("rentalEndTime").isNotNull()
        & F.coalesce(F.lower(F.col("orderStatus")) != "cancelled", F.lit(True))
    ).select(
        "vehicle_id",
        # The first day whose 23:59:59 is after the start, and the first whose 00:00:00 is not before the end.
        F.unix_date(F.to_date(F.timestamp_add("SECOND", F.lit(1), F.col("rentalStartTime")))).alias("began"),
        (F.unix_date(F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("rentalEndTime")))) + 1).alias("ended"))

    def by_day(df: DataFrame, start: str, end: str, counted: int) -> DataFrame:
        day = F.explode(F.array(*(F.struct(F.col(c).alias("day"), F.lit(counted * (c == start)).alias("starts"),
                                           F.lit(counted * (c == end)).alias("ends")) for c in (start, end))))
        return df.select("vehicle_id", day.alias("d")).select("vehicle_id", "d.*")

    # A vehicle has one row per day at most, so its running counts stay small however many rentals it has.
    days = by_day(rentals, "began", "ended", 1).unionAll(by_day(asked, "first", "last", 0)).groupBy("vehicle_id", "day").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    so_far = Window.partitionBy("vehicle_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.select("vehicle_id", "day", F.sum("starts").over(so_far).alias("begun"), F.sum("ends").over(so_far).alias("over"))

    backward = F.col("last") < F.col("first")
    ends = asked.select("seq", "vehicle_id", backward.alias("backward"), F.explode(F.array(
        F.struct(F.col("last").alias("day"), F.lit(True).alias("is_last")),
        F.struct(F.col("first").alias("day"), F.lit(False).alias("is_last")))).alias("d")).select("seq", "vehicle_id", "backward", "d.*")
    counts = ends.join(totals, ["vehicle_id", "day"]).select("seq", "vehicle_id", F.when(F.col("backward"), 0).when(
        F.col("is_last"), F.col("begun")).otherwise(-F.col("over")).alias("n"))

    faulty = rentals.where("ended < began")
    near_faulty = asked.where(~backward).join(faulty.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
    parts = counts.unionByName(_covered(near_faulty, faulty)).unionByName(_covered(asked.where(backward), rentals.where("began <= ended")))
    return parts.groupBy("seq", "vehicle_id").agg(F.sum("n").alias("conflicts")).withColumn("free", F.col("conflicts") == 0)


def _int_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN TRY_CAST(trim({text}) AS BIGINT) END"


BOOKING_CONFLICTS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
c AS (SELECT seq, """ + _int_sql("json_extract_string(body, '$.vehicle_id')") + """ AS v,
             """ + iso_datetime_sql("json_extract_string(body, '$.rentalStartTime')") + """ AS s,
             """ + iso_datetime_sql("json_extract_string(body, '$.rentalEndTime')") + """ AS e
      FROM parsed WHERE """ + valid_commands_sql("book") + """),
q AS (SELECT seq, v, CAST(CAST(s AS DATE) AS TIMESTAMP) AS lo,
             CAST(CAST(e AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND AS hi
      FROM c WHERE v IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL)
SELECT q.seq, q.v, count(r.rental_id) AS conflicts, count(r.rental_id) = 0 AS free
FROM q LEFT JOIN rentals r ON r.vehicle_id = q.v AND coalesce(lower(r.orderStatus) <> 'cancelled', true)
     AND r.rentalStartTime < q.hi AND r.rentalEndTime > q.lo
GROUP BY q.seq, q.v
"""


# Output columns of the statements above, named as the jobs name them.
BOOKING_CONFLICTS_SQL = named_columns(BOOKING_CONFLICTS_SQL, 'seq', 'vehicle_id', 'conflicts', 'free')
OVERLAPPING_RENTALS_SQL = named_columns(OVERLAPPING_RENTALS_SQL, 'vehicle_id', 'rental_id_a', 'rental_id_b', 'overlap_start', 'overlap_end')
