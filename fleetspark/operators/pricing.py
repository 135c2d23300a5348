"""Prices of rentals: the billed price, the pre-booking quote, and the quote matrix over insurance options.

Three day counts exist side by side and are kept apart on purpose: billing counts whole elapsed 24-hour
periods (at least one), the quote rounds up, and the duration histogram counts calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.sqltext import named_columns
from fleetspark.dataset import Dataset
from fleetspark.functions.timeparse import billed_days, quoted_days
from fleetspark.operators.keys import Ids, select_keys

SUM = "decimal(20,2)"


def _priced(ds: Dataset, days: Column, extra: list[Column]) -> DataFrame:
    r = ds.rentals.select("rental_id", "vehicle_id", "rentalStartTime", "rentalEndTime", "insurance_id")
    v = ds.vehicles.select("vehicle_id", F.col("dailyPrice").alias("_price"))
    plans = ds.insurances.select("insurance_id", F.col("fee").alias("_fee"))
    j = r.join(v, "vehicle_id").join(plans, "insurance_id", "left").withColumn("days", days)
    ok = F.col("days").isNotNull() & F.col("_price").isNotNull()
    base = F.when(ok, (F.col("days") * F.col("_price")).cast(SUM))
    fee = F.when(ok, F.coalesce(F.col("_fee"), F.lit(0)).cast("decimal(10,2)"))
    return j.select("rental_id", *extra, "days", base.alias("baseAmount"), fee.alias("insuranceFee"),
                    (base + fee).cast(SUM).alias("totalAmount"))


def price_rentals(ds: Dataset) -> DataFrame:
    """Billed price of each rental whose vehicle exists: max(1, whole 24-hour periods) × the vehicle's
    current daily price, plus the plan fee once (0.00 without a plan, an unknown plan or a NULL fee). NULL
    times or price make the amounts NULL. The stored total is not used."""
    return _priced(ds, billed_days(F.col("rentalStartTime"), F.col("rentalEndTime")), [])


PRICE_RENTALS_SQL = """
WITH j AS (
  SELECT r.rental_id, v.dailyPrice AS price, i.fee,
         CASE WHEN r.rentalStartTime IS NOT NULL AND r.rentalEndTime IS NOT NULL
              THEN greatest(1, CAST(floor(date_diff('second', r.rentalStartTime, r.rentalEndTime) / 86400) AS BIGINT))
         END AS days
  FROM rentals r JOIN vehicles v ON r.vehicle_id = v.vehicle_id
  LEFT JOIN insurances i ON r.insurance_id = i.insurance_id)
SELECT rental_id, days,
       CASE WHEN days IS NOT NULL AND price IS NOT NULL THEN CAST(days * price AS DECIMAL(20,2)) END,
       CASE WHEN days IS NOT NULL AND price IS NOT NULL THEN CAST(coalesce(fee, 0) AS DECIMAL(10,2)) END,
       CASE WHEN days IS NOT NULL AND price IS NOT NULL THEN CAST(days * price + coalesce(fee, 0) AS DECIMAL(20,2)) END
FROM j
"""


def quote_rentals(ds: Dataset) -> DataFrame:
    """Pre-booking quote of each rental whose vehicle exists: days rounded up; a request whose end is not
    after its start is invalid and gets NULL days and amounts."""
    s, e = F.col("rentalStartTime"), F.col("rentalEndTime")
    valid = F.coalesce(s.isNotNull() & e.isNotNull() & (e > s), F.lit(False))
    return _priced(ds, quoted_days(s, e), [valid.alias("valid")])


QUOTE_RENTALS_SQL = """
WITH j AS (
  SELECT r.rental_id, v.dailyPrice AS price, i.fee,
         coalesce(r.rentalEndTime > r.rentalStartTime, false) AS valid,
         CASE WHEN r.rentalEndTime > r.rentalStartTime
              THEN CAST(ceil(date_diff('second', r.rentalStartTime, r.rentalEndTime) / 86400) AS BIGINT) END AS days
  FROM rentals r JOIN vehicles v ON r.vehicle_id = v.vehicle_id
  LEFT JOIN insurances i ON r.insurance_id = i.insurance_id)
SELECT rental_id, valid, days,
       CASE WHEN days IS NOT NULL AND price IS NOT NULL THEN CAST(days * price AS DECIMAL(20,2)) END,
       CASE WHEN days IS NOT NULL AND price IS NOT NULL THEN CAST(coalesce(fee, 0) AS DECIMAL(10,2)) END,
       CASE WHEN days IS NOT NULL AND price IS NOT NULL THEN CAST(days * price + coalesce(fee, 0) AS DECIMAL(20,2)) END
FROM j
"""


def insurance_quotes(ds: Dataset, vehicle_ids: Ids = None, days: int = 1) -> DataFrame:
    """Every vehicle's price for ``days`` days under each insurance option ('No Insurance' included):
    daily price × days + the fee once; NULL when the price or the plan's fee is NULL. No plans, no rows.

    The result is every vehicle under every option, so this is a join without a key: Spark sends the plans to all
    tasks while they are few.
    """
    if int(days) < 1:
        raise ValueError("days must be a positive integer")
    plans = ds.insurances.select("insurance_id", F.col("types").alias("option_name"), "fee")
    without = ds.insurances.limit(1).select(
        F.lit(None).cast("bigint").alias("insurance_id"), F.lit("No Insurance").alias("option_name"),
        F.lit(0).cast("decimal(10,2)").alias("fee"))
    v = select_keys(ds.vehicles, "vehicle_id", vehicle_ids).select("vehicle_id", "dailyPrice")
    return v.crossJoin(without.unionByName(plans)).select(
        "vehicle_id", "insurance_id", "option_name", "fee",
        (F.col("dailyPrice") * F.lit(int(days)) + F.col("fee")).cast(SUM).alias("quote"))


INSURANCE_QUOTES_SQL = """
WITH o AS (SELECT insurance_id, types AS option_name, fee FROM insurances
           UNION ALL SELECT NULL, 'No Insurance', CAST(0 AS DECIMAL(10,2)) WHERE EXISTS (SELECT 1 FROM insurances))
SELECT v.vehicle_id, o.insurance_id, o.option_name, o.fee, CAST(v.dailyPrice * 1 + o.fee AS DECIMAL(20,2))
FROM vehicles v, o
"""


# Output columns of the statements above, named as the jobs name them.
INSURANCE_QUOTES_SQL = named_columns(INSURANCE_QUOTES_SQL, 'vehicle_id', 'insurance_id', 'option_name', 'fee', 'quote')
PRICE_RENTALS_SQL = named_columns(PRICE_RENTALS_SQL, 'rental_id', 'days', 'baseAmount', 'insuranceFee', 'totalAmount')
QUOTE_RENTALS_SQL = named_columns(QUOTE_RENTALS_SQL, 'rental_id', 'valid', 'days', 'baseAmount', 'insuranceFee', 'totalAmount')
