"""Entity lookups and vehicle search.

Single-entity reads of the marketplace become views over all entities with an optional key filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.dataset import Dataset
from fleetspark.functions.text import contains_ci, given, strip
from fleetspark.operators.keys import Ids, select_keys

USER_COLUMNS = ["user_id", "userType", "name", "gmail", "identityNo", "address", "userStatus", "createTime",
                "updateTime"]


def get_users(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """User rows by key, without the password hash."""
    return select_keys(ds.users, "user_id", user_ids).select(*USER_COLUMNS)


def get_vehicles(ds: Dataset, vehicle_ids: Ids = None) -> DataFrame:
    """Vehicle rows by key, whatever their status or verification."""
    return select_keys(ds.vehicles, "vehicle_id", vehicle_ids)


def get_insurances(ds: Dataset, insurance_ids: Ids = None) -> DataFrame:
    """Insurance plans by key."""
    return select_keys(ds.insurances, "insurance_id", insurance_ids)


GET_USERS_SQL = "SELECT " + ", ".join(USER_COLUMNS) + " FROM users"
GET_VEHICLES_SQL = "SELECT * FROM vehicles"
GET_INSURANCES_SQL = "SELECT * FROM insurances"


def _search_filter(car_type=None, min_price=None, max_price=None):
    cond = F.lit(True)
    if given(car_type):
        cond = cond & contains_ci(F.col("carType"), str(car_type))
    if given(min_price):
        cond = cond & F.coalesce(F.col("dailyPrice") >= F.lit(float(min_price)), F.lit(False))
    if given(max_price):
        cond = cond & F.coalesce(F.col("dailyPrice") <= F.lit(float(max_price)), F.lit(False))
    return cond


def search_vehicles(ds: Dataset, car_type: str | None = None, min_price=None, max_price=None) -> DataFrame:
    """Available vehicles (lower-cased status exactly 'available') by type substring and an inclusive price
    range. Empty arguments are ignored, but a bound of 0 applies."""
    available = F.coalesce(F.lower(F.col("status")) == "available", F.lit(False))
    return ds.vehicles.where(available & _search_filter(car_type, min_price, max_price))


SEARCH_VEHICLES_SQL = "SELECT * FROM vehicles WHERE lower(status) = 'available'"

AVAILABLE_COLUMNS = ["vehicle_id", "carType", "brand", "model", "dailyPrice", "status", "location"]


def _day_bounds(start_date, end_date):
    lo = dt.datetime.combine(dt.date.fromisoformat(str(start_date)), dt.time(0, 0, 0))
    hi = dt.datetime.combine(dt.date.fromisoformat(str(end_date)), dt.time(23, 59, 59))
    return lo, hi


def _ntz(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def available_vehicles(ds: Dataset, start_date="2025-03-01", end_date="2025-03-31", car_type=None,
                       min_price=None, max_price=None) -> DataFrame:
    """Vehicles free for the whole of the requested days.

    Keeps vehicles whose lower-cased status is 'available' or 'rented' and that have no non-cancelled
    rental overlapping [start 00:00:00, end 23:59:59]. A rental with a NULL status or time never blocks;
    touching ranges do not overlap. With only one date, this is ``search_vehicles``.

    The blocking side is filtered on the time window (min/max statistics prune Parquet row groups) and
    reduced to distinct vehicle ids before the shuffle, so a heavily booked vehicle costs one row per task.
    """
    if not (given(start_date) and given(end_date)):
        return search_vehicles(ds, car_type, min_price, max_price).select(*AVAILABLE_COLUMNS)
    lo, hi = _day_bounds(start_date, end_date)
    blocking = (
        ds.rentals.where(
            (F.lower(F.col("orderStatus")) != "cancelled")
            & (F.col("rentalStartTime") < _ntz(hi))
            & (F.col("rentalEndTime") > _ntz(lo))
        )
        .select("vehicle_id")
        .distinct()
    )
    listed = F.coalesce(F.lower(F.col("status")).isin("available", "rented"), F.lit(False))
    return (
        ds.vehicles.where(listed & _search_filter(car_type, min_price, max_price))
        .select(*AVAILABLE_COLUMNS)
        .join(blocking, "vehicle_id", "left_anti")
    )


AVAILABLE_VEHICLES_SQL = """
SELECT v.vehicle_id, v.carType, v.brand, v.model, v.dailyPrice, v.status, v.location
FROM vehicles v
WHERE lower(v.status) IN ('available', 'rented')
  AND NOT EXISTS (
    SELECT 1 FROM rentals r
    WHERE r.vehicle_id = v.vehicle_id
      AND lower(r.orderStatus) <> 'cancelled'
      AND r.rentalStartTime < TIMESTAMP '2025-03-31 23:59:59'
      AND r.rentalEndTime > TIMESTAMP '2025-03-01 00:00:00')
"""


def account_eligibility(ds: Dataset, emails: DataFrame, admin_only: bool = False) -> DataFrame:
    """Sign-in eligibility of each distinct email in ``emails`` (first column, or one named ``email``).

    Labels, first match: empty (blank or NULL after trimming), unknown (no account), disabled (the account's
    userStatus is not exactly 'active'), eligible. The account is the lowest user_id whose gmail equals the
    trimmed email ignoring case; with ``admin_only`` only userType exactly 'admin' counts. Passwords are
    not checked here.
    """
    col = "email" if "email" in emails.columns else emails.columns[0]
    wanted = emails.select(F.col(col).cast("string").alias("email")).distinct()
    wanted = wanted.withColumn("_k", F.lower(strip(F.col("email"))))
    users = ds.users.where(F.col("gmail").isNotNull())
    if admin_only:
        users = users.where(F.col("userType") == "admin")
    accounts = users.groupBy(F.lower(F.col("gmail")).alias("_k")).agg(
        F.min_by(F.struct("user_id", "name", "userType", "userStatus"), F.col("user_id")).alias("a")
    )
    joined = wanted.join(accounts, "_k", "left")
    label = (
        F.when(F.col("_k").isNull() | (F.col("_k") == ""), "empty")
        .when(F.col("a").isNull(), "unknown")
        .when(~F.coalesce(F.col("a.userStatus") == "active", F.lit(False)), "disabled")
        .otherwise("eligible")
    )
    matched = F.col("_k").isNotNull() & (F.col("_k") != "") & F.col("a").isNotNull()
    return joined.select(
        "email",
        label.alias("label"),
        F.when(matched, F.col("a.user_id")).alias("user_id"),
        F.when(matched, F.col("a.name")).alias("name"),
        F.when(matched, F.col("a.userType")).alias("userType"),
    )
