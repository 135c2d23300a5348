"""The payment ledger against the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.dataset import Dataset


def reconcile_payments(ds: Dataset) -> DataFrame:
    """What was billed and received for each rental, and what is wrong about it.

    One row per rental_id in either table; payments without one share a NULL row. Only payments that are paid, ignoring
    case, count. Those equal in rental, amount, method and a non-NULL transaction number are one payment sent several
    times: it counts once, the others are in ``repeats``. ``finding`` is the first that fits: unknown_rental, no_total,
    overpaid, short (marked as paid, but less came in), unmarked (paid in full, but not marked) or ok.

    Repeated payments are merged before the shuffle by rental, so a rental with very many payments costs few rows.
    """
    paid = F.coalesce(F.lower("paymentStatus") == "paid", F.lit(False))
    same = ds.payments.groupBy("rental_id", "paymentAmount", "paymentMethod", "TransactionNumber", paid.alias("paid")).agg(F.count("*").alias("n"))
    once = F.when(~F.col("paid"), 0).when(F.col("TransactionNumber").isNotNull(), 1).otherwise(F.col("n"))
    sums = same.withColumn("once", once).groupBy("rental_id").agg(
        F.sum(F.coalesce("paymentAmount", F.lit(0)) * F.col("once").cast("decimal(10,0)")).cast("decimal(20,2)").alias("received"),
        F.sum(F.when(F.col("paid"), F.col("n") - F.col("once")).otherwise(0)).alias("repeats"))
    orders = ds.rentals.select("rental_id", F.col("totalAmount").alias("billed"),
                               F.coalesce(F.lower("paymentStatus") == "paid", F.lit(False)).alias("marked_paid"))
    billed, received, marked = F.col("billed"), F.col("received"), F.col("marked_paid")
    finding = (F.when(marked.isNull(), "unknown_rental").when(billed.isNull(), "no_total").when(received > billed, "overpaid")
               .when(marked & (received < billed), "short").when(~marked & (received == billed) & (received > 0), "unmarked").otherwise("ok"))
    return orders.join(sums, "rental_id", "full_outer").select(
        "rental_id", "billed", F.coalesce("received", F.lit(0).cast("decimal(20,2)")).alias("received"),
        F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"), "marked_paid").withColumn("finding", finding)


RECONCILE_PAYMENTS_SQL = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY rental_id, paymentAmount, paymentMethod, TransactionNumber ORDER BY payment_id) > 1
            AND TransactionNumber IS NOT NULL AS again
  FROM payments WHERE lower(paymentStatus) = 'paid'),
ids AS (SELECT rental_id FROM rentals UNION SELECT rental_id FROM payments),
s AS (SELECT i.rental_id, r.totalAmount AS billed, r.rental_id IS NOT NULL AS known, coalesce(lower(r.paymentStatus) = 'paid', false) AS marked,
        (SELECT coalesce(sum(paymentAmount), 0) FROM p WHERE p.rental_id IS NOT DISTINCT FROM i.rental_id AND NOT again) AS received,
        (SELECT count(*) FROM p WHERE p.rental_id IS NOT DISTINCT FROM i.rental_id AND again) AS repeats
      FROM ids i LEFT JOIN rentals r ON r.rental_id = i.rental_id)
SELECT rental_id, billed, received::DECIMAL(20,2) AS received, repeats, CASE WHEN known THEN marked END AS marked_paid,
  CASE WHEN NOT known THEN 'unknown_rental' WHEN billed IS NULL THEN 'no_total' WHEN received > billed THEN 'overpaid'
       WHEN marked AND received < billed THEN 'short' WHEN NOT marked AND received = billed AND received > 0 THEN 'unmarked'
       ELSE 'ok' END AS finding
FROM s
"""
