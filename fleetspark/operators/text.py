"""Display text derived from the tables: titles, coverage items, description sentences, receipts, order
references, owner statements and map-tagged locations. All are column expressions over one table, or one
grouped aggregation per rental or owner."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.sqltext import named_columns
from fleetspark.dataset import Dataset
from fleetspark.operators import reports
from fleetspark.operators.history import DEFAULT_AS_OF
from fleetspark.operators.keys import Ids, select_keys

# Default text of a plan without a description, and of a vehicle without type.
DEFAULT_COVERAGE = "Basic coverage"
DEFAULT_VEHICLE_LABEL = "Vehicle"
ORDER_PREFIX = "#ORD-"


def _non_empty(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def vehicle_titles(ds: Dataset) -> DataFrame:
    """Title: brand and model (each kept if non-empty) joined by a space, else the type, else 'Vehicle';
    the long title appends ' · ' and the type label. Text is used as stored."""
    parts = F.concat_ws(" ", _non_empty(F.col("brand")), _non_empty(F.col("model")))
    type_label = F.coalesce(_non_empty(F.col("carType")), F.lit(DEFAULT_VEHICLE_LABEL))
    title = F.when(F.length(parts) > 0, parts).otherwise(type_label)
    return ds.vehicles.select("vehicle_id", title.alias("title"),
                              F.concat(title, F.lit(" · "), type_label).alias("long_title"))


VEHICLE_TITLES_SQL = """
WITH t AS (SELECT vehicle_id, concat_ws(' ', nullif(brand, ''), nullif(model, '')) AS parts,
                  coalesce(nullif(carType, ''), 'Vehicle') AS type_label FROM vehicles)
SELECT vehicle_id, CASE WHEN length(parts) > 0 THEN parts ELSE type_label END,
       (CASE WHEN length(parts) > 0 THEN parts ELSE type_label END) || ' · ' || type_label FROM t
"""


def coverage_items(ds: Dataset, max_items: int = 5) -> DataFrame:
    """Up to five coverage items per plan: the description (a default when NULL or blank) split on ';', a
    fullwidth '；' or a line feed, empty pieces dropped before trimming, each kept piece trimmed."""
    text = F.when(F.col("description").isNotNull() & (F.length(F.trim(F.regexp_replace(
        F.col("description"), r"(?U)\s", " "))) > 0), F.col("description")).otherwise(F.lit(DEFAULT_COVERAGE))
    pieces = F.slice(F.filter(F.split(text, "[;；\n]", -1), lambda p: F.length(p) > 0), 1, max_items)
    x = ds.insurances.select("insurance_id", F.posexplode(pieces).alias("pos", "piece"))
    return x.select("insurance_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.regexp_replace("piece", r"(?U)^\s+|\s+$", "").alias("item"))


def description_sentences(ds: Dataset, max_sentences: int = 5) -> DataFrame:
    """First five sentences of each non-empty vehicle description, cut right after '。', '.', '!' or '?',
    marks kept, pieces untrimmed; concatenating all pieces gives the description back."""
    v = ds.vehicles.where(F.length("description") > 0)
    pieces = F.slice(F.filter(F.split(F.col("description"), "(?<=[。.!?])", -1), lambda p: F.length(p) > 0),
                     1, max_sentences)
    return v.select("vehicle_id", F.posexplode(pieces).alias("pos", "sentence")).select(
        "vehicle_id", (F.col("pos") + 1).cast("int").alias("position"), "sentence")


DESCRIPTION_SENTENCES_SQL = """
WITH a AS (SELECT vehicle_id,
                  list_filter(regexp_extract_all(description, '[^。.!?]*[。.!?]|[^。.!?]+$'), lambda x: length(x) > 0) AS arr
           FROM vehicles WHERE length(description) > 0),
b AS (SELECT vehicle_id, arr, unnest(range(1, least(len(arr), 5) + 1)) AS i FROM a)
SELECT vehicle_id, CAST(i AS INTEGER), arr[i] FROM b
"""


def _money_text(c: Column) -> Column:
    return F.coalesce(c.cast("decimal(20,2)").cast("string"), F.lit("null"))


def receipts(ds: Dataset, rental_ids: Ids = None) -> DataFrame:
    """One receipt per rental with payments: a line per payment, newest first (NULL times last, then
    highest payment id): 'time | HK$amount | method | status | transaction number'."""
    p = select_keys(ds.payments.where(F.col("rental_id").isNotNull()), "rental_id", rental_ids)
    line = F.concat_ws(" | ",
                       F.coalesce(F.substring(F.col("paymentTime").cast("string"), 1, 19), F.lit("")),
                       F.concat(F.lit("HK$"), _money_text(F.col("paymentAmount"))),
                       F.coalesce(F.col("paymentMethod"), F.lit("null")),
                       F.coalesce(F.col("paymentStatus"), F.lit("null")),
                       F.coalesce(F.col("TransactionNumber"), F.lit("null")))
    key = F.struct(F.col("paymentTime").isNotNull().alias("k0"), F.col("paymentTime").alias("k1"),
                   F.col("payment_id").alias("k2"), line.alias("line"))
    g = p.groupBy("rental_id").agg(F.count(F.lit(1)).alias("payment_count"),
                                   F.sort_array(F.collect_list(key), asc=False).alias("_l"))
    return g.select("rental_id", "payment_count",
                    F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("receipt"))


RECEIPTS_SQL = """
WITH l AS (
  SELECT rental_id, payment_id, paymentTime,
         coalesce(strftime(paymentTime, '%Y-%m-%d %H:%M:%S'), '') || ' | HK$' ||
         coalesce(CAST(CAST(paymentAmount AS DECIMAL(20,2)) AS VARCHAR), 'null') || ' | ' ||
         coalesce(paymentMethod, 'null') || ' | ' || coalesce(paymentStatus, 'null') || ' | ' ||
         coalesce(TransactionNumber, 'null') AS line
  FROM payments WHERE rental_id IS NOT NULL)
SELECT rental_id, count(*),
       string_agg(line, chr(10) ORDER BY paymentTime DESC NULLS LAST, payment_id DESC)
FROM l GROUP BY rental_id
"""


def order_references(ds: Dataset, as_of=DEFAULT_AS_OF, prefix: str = ORDER_PREFIX) -> DataFrame:
    """Customer-facing order code: prefix, the year of ``as_of``, '-', and the id zero-padded to at least
    five digits (longer ids are written in full)."""
    year = dt.datetime.fromisoformat(str(as_of)).year if not isinstance(as_of, dt.datetime) else as_of.year
    return ds.rentals.select("rental_id", F.concat(F.lit(f"{prefix}{year:04d}-"),
                                                   F.format_string("%05d", F.col("rental_id"))).alias("reference"))


ORDER_REFERENCES_SQL = "SELECT rental_id, '#ORD-2025-' || lpad(CAST(rental_id AS VARCHAR), CAST(greatest(5, length(CAST(rental_id AS VARCHAR))) AS INTEGER), '0') FROM rentals"


def owner_statements(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """One line per owner with paid revenue: the latest six months, newest first, each as
    'month: $amount (n orders)', joined by ' | '; a NULL month reads 'null' and comes last."""
    m = reports.owner_monthly_revenue(ds, user_ids, 6)
    item = F.concat(F.coalesce(F.col("month"), F.lit("null")), F.lit(": $"),
                    F.col("total_revenue").cast("decimal(20,2)").cast("string"),
                    F.lit(" ("), F.col("order_count").cast("string"), F.lit(" orders)"))
    key = F.struct(F.col("month").isNotNull().alias("k0"), F.col("month").alias("k1"), item.alias("item"))
    return m.groupBy("user_id").agg(F.sort_array(F.collect_list(key), asc=False).alias("_l")).select(
        "user_id", F.array_join(F.transform("_l", lambda x: x["item"]), " | ").alias("statement"))


OWNER_STATEMENTS_SQL = "WITH m AS (" + reports.OWNER_MONTHLY_REVENUE_SQL + """)
SELECT user_id, string_agg(coalesce(month, 'null') || ': $' || CAST(total_revenue AS VARCHAR) || ' (' ||
                           CAST(order_count AS VARCHAR) || ' orders)', ' | ' ORDER BY month DESC NULLS LAST)
FROM m GROUP BY user_id
"""

COVERAGE_ITEMS_SQL = """
WITH d AS (SELECT insurance_id,
                  CASE WHEN length(regexp_replace(coalesce(description, ''), '\\s', '', 'g')) > 0 THEN description
                       ELSE 'Basic coverage' END AS t FROM insurances),
a AS (SELECT insurance_id, list_filter(regexp_split_to_array(t, '[;；\n]'), lambda x: length(x) > 0) AS arr FROM d),
b AS (SELECT insurance_id, arr, unnest(range(1, least(len(arr), 5) + 1)) AS i FROM a)
SELECT insurance_id, CAST(i AS INTEGER), regexp_replace(arr[i], '^\\s+|\\s+$', '', 'g') FROM b
"""

_TRAILING_PAIR = r"(?U)\s*\([\d.\-]+\s*,\s*[\d.\-]+\)\s*$"


def tag_location(text: Column, lat: Column, lng: Column) -> Column:
    """Location text with a trailing '(lat, lng)' pair replaced by the given one (four decimals each),
    after a space unless the remaining text is empty. Tagging twice equals tagging once."""
    base = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), _TRAILING_PAIR, ""),
                            r"(?U)^\s+|\s+$", "")
    pair = F.format_string("(%.4f, %.4f)", lat.cast("double"), lng.cast("double"))
    return F.concat(base, F.when(F.length(base) > 0, F.lit(" ")).otherwise(F.lit("")), pair)


def tag_locations(df: DataFrame, key: str, text: str, lat: str, lng: str) -> DataFrame:
    """(key, tagged) for a DataFrame carrying location text and coordinates."""
    return df.select(key, tag_location(F.col(text), F.col(lat), F.col(lng)).alias("tagged"))


# Output columns of the statements above, named as the jobs name them.
COVERAGE_ITEMS_SQL = named_columns(COVERAGE_ITEMS_SQL, 'insurance_id', 'position', 'item')
DESCRIPTION_SENTENCES_SQL = named_columns(DESCRIPTION_SENTENCES_SQL, 'vehicle_id', 'position', 'sentence')
ORDER_REFERENCES_SQL = named_columns(ORDER_REFERENCES_SQL, 'rental_id', 'reference')
OWNER_STATEMENTS_SQL = named_columns(OWNER_STATEMENTS_SQL, 'user_id', 'statement')
RECEIPTS_SQL = named_columns(RECEIPTS_SQL, 'rental_id', 'payment_count', 'receipt')
VEHICLE_TITLES_SQL = named_columns(VEHICLE_TITLES_SQL, 'vehicle_id', 'title', 'long_title')
