"""Joined views of rentals, vehicles, users and their profiles.

Every join is an equi-join on a key. Dimension lookups that pick "the lowest id" (a user's renter or owner
profile, a rental's first payment) are written as aggregations, which Spark pre-aggregates on the map
side, so a user or rental with many rows never lands whole in one task. Joins are left to the planner:
it broadcasts a side whose measured size is under the broadcast threshold and otherwise shuffles, with
adaptive execution splitting skewed partitions (the fleet owner, the corporate renter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.sqltext import named_columns
from fleetspark.dataset import Dataset
from fleetspark.functions.text import contains_ci, given
from fleetspark.operators.keys import Ids, select_keys

VEHICLE_COLUMNS = ["vehicle_id", "owner_id", "carType", "lisenceNum", "year", "seatNum", "status", "photoURL",
                   "registerTime", "dailyPrice", "brand", "model", "location", "description",
                   "verificationStatus"]


def renter_of_user(ds: Dataset) -> DataFrame:
    """(user_id, renter_id, renter_count): each user's lowest renter profile."""
    return (
        ds.renters.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("renter_id").alias("renter_id"), F.count(F.lit(1)).alias("renter_count"))
    )


def owner_of_user(ds: Dataset) -> DataFrame:
    """(user_id, owner_id, owner_count): each user's lowest owner profile, whatever the user's type."""
    return (
        ds.owners.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("owner_id").alias("owner_id"), F.count(F.lit(1)).alias("owner_count"))
    )


def resolve_renters(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """renter_id for each input user id, or the reason it has none: unknown_user, not_renter (userType not
    exactly 'renter'), no_profile. Omitted ids mean every user."""
    if user_ids is None:
        wanted = ds.users.select("user_id").distinct()
    elif isinstance(user_ids, DataFrame):
        c = "user_id" if "user_id" in user_ids.columns else user_ids.columns[0]
        wanted = user_ids.select(F.col(c).cast("bigint").alias("user_id")).distinct()
    else:
        wanted = ds.spark.createDataFrame([(int(i),) for i in set(user_ids)], "user_id bigint")
    kinds = ds.users.groupBy("user_id").agg(
        F.bool_or(F.coalesce(F.col("userType") == "renter", F.lit(False))).alias("_renter_type")
    )
    j = wanted.join(kinds, "user_id", "left").join(renter_of_user(ds).drop("renter_count"), "user_id", "left")
    reason = (
        F.when(F.col("_renter_type").isNull(), "unknown_user")
        .when(~F.col("_renter_type"), "not_renter")
        .when(F.col("renter_id").isNull(), "no_profile")
    )
    return j.select("user_id", F.when(reason.isNull(), F.col("renter_id")).alias("renter_id"),
                    reason.alias("reason"))


RESOLVE_RENTERS_SQL = """
WITH k AS (SELECT user_id, bool_or(coalesce(userType = 'renter', false)) AS is_renter FROM users GROUP BY user_id),
p AS (SELECT user_id, min(renter_id) AS renter_id FROM renters WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT k.user_id,
       CASE WHEN k.is_renter AND p.renter_id IS NOT NULL THEN p.renter_id END AS renter_id,
       CASE WHEN NOT k.is_renter THEN 'not_renter' WHEN p.renter_id IS NULL THEN 'no_profile' END AS reason
FROM k LEFT JOIN p USING (user_id)
"""


def resolve_owners(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """Lowest owner_id and number of owner profiles per user, whatever the user's type."""
    return select_keys(owner_of_user(ds), "user_id", user_ids)


RESOLVE_OWNERS_SQL = """
SELECT user_id, min(owner_id) AS owner_id, count(*) AS owner_count
FROM owners WHERE user_id IS NOT NULL GROUP BY user_id
"""


def first_payment(ds: Dataset) -> DataFrame:
    """The payment with the lowest payment_id of each rental (method, time, transaction number)."""
    return ds.payments.where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.min_by(F.struct("paymentMethod", "paymentTime", "TransactionNumber"), F.col("payment_id")).alias("p")
    ).select("rental_id", "p.paymentMethod", "p.paymentTime", "p.TransactionNumber")


def _renter_users(ds: Dataset) -> DataFrame:
    """renter profile joined to its user: (renter_id, renter_user_id, renter_name, renter_email)."""
    return ds.renters.select("renter_id", F.col("user_id").alias("_uid")).join(
        ds.users.select(F.col("user_id").alias("_uid"), F.col("name").alias("renter_name"),
                        F.col("gmail").alias("renter_email")),
        "_uid",
    ).withColumnRenamed("_uid", "renter_user_id")


def order_details(ds: Dataset, rental_ids: Ids = None) -> DataFrame:
    """Order confirmation view: one row per rental whose vehicle, renter profile and renter user exist, with
    the payment details of its lowest-id payment (NULL without payments)."""
    r = select_keys(ds.rentals, "rental_id", rental_ids).select(
        "rental_id", "vehicle_id", "renter_id", "rentalStartTime", "rentalEndTime", "totalAmount",
        "orderStatus", "paymentStatus")
    v = ds.vehicles.select("vehicle_id", "carType", "brand", "model", "year")
    out = (
        r.join(v, "vehicle_id")
        .join(_renter_users(ds).select("renter_id", "renter_name"), "renter_id")
        .join(first_payment(ds), "rental_id", "left")
    )
    return out.select("rental_id", "rentalStartTime", "rentalEndTime", "totalAmount", "orderStatus",
                      "paymentStatus", "carType", "brand", "model", "year", "renter_name", "paymentMethod",
                      "paymentTime", "TransactionNumber")


ORDER_DETAILS_SQL = """
WITH fp AS (SELECT * FROM (SELECT rental_id, paymentMethod, paymentTime, TransactionNumber,
                   row_number() OVER (PARTITION BY rental_id ORDER BY payment_id) AS rn
                   FROM payments WHERE rental_id IS NOT NULL) WHERE rn = 1)
SELECT r.rental_id, r.rentalStartTime, r.rentalEndTime, r.totalAmount, r.orderStatus, r.paymentStatus,
       v.carType, v.brand, v.model, v.year, u.name AS renter_name, fp.paymentMethod, fp.paymentTime,
       fp.TransactionNumber
FROM rentals r JOIN vehicles v ON r.vehicle_id = v.vehicle_id
JOIN renters rt ON r.renter_id = rt.renter_id JOIN users u ON rt.user_id = u.user_id
LEFT JOIN fp ON fp.rental_id = r.rental_id
"""


def rental_vehicles(ds: Dataset, rental_ids: Ids = None) -> DataFrame:
    """The full vehicle row behind each rental, with the rental's id first."""
    r = select_keys(ds.rentals, "rental_id", rental_ids).select("rental_id", "vehicle_id")
    return r.join(ds.vehicles, "vehicle_id").select("rental_id", *VEHICLE_COLUMNS)


RENTAL_VEHICLES_SQL = """
SELECT r.rental_id, v.* FROM rentals r JOIN vehicles v ON r.vehicle_id = v.vehicle_id
"""


def user_rentals(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """Renter history: each renter user's rentals (over all their renter profiles) with vehicle facts and the
    optional plan; latest start first (NULL starts last), then highest rental id."""
    return user_rental_rows(ds, user_ids).orderBy(
        "user_id", F.col("rentalStartTime").desc_nulls_last(), F.col("rental_id").desc())


def user_rental_rows(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """The rows of ``user_rentals`` without the final ordering, for jobs that aggregate them further."""
    renters = select_keys(ds.renters.where(F.col("user_id").isNotNull()), "user_id", user_ids)
    r = ds.rentals.select("rental_id", "vehicle_id", "renter_id", "rentalStartTime", "rentalEndTime",
                          "orderStatus", "paymentStatus", "totalAmount",
                          F.col("dailyPrice").alias("bookedDailyPrice"), "insurance_id")
    v = ds.vehicles.select("vehicle_id", "carType", "brand", "model", "dailyPrice")
    plans = ds.insurances.select("insurance_id", F.col("types").alias("insurance_type"),
                                 F.col("fee").alias("insurance_fee"))
    out = (
        r.join(renters.select("renter_id", "user_id"), "renter_id")
        .join(v, "vehicle_id")
        .join(plans, "insurance_id", "left")
    )
    return out.select("user_id", "rental_id", "rentalStartTime", "rentalEndTime", "orderStatus",
                      "paymentStatus", "totalAmount", "bookedDailyPrice", "carType", "brand", "model",
                      "dailyPrice", "insurance_type", "insurance_fee")


_USER_RENTALS_CTE = """
ur AS (
  SELECT rt.user_id, r.rental_id, r.rentalStartTime, r.rentalEndTime, r.orderStatus, r.paymentStatus,
         r.totalAmount, r.dailyPrice AS bookedDailyPrice, v.carType, v.brand, v.model, v.dailyPrice,
         i.types AS insurance_type, i.fee AS insurance_fee
  FROM rentals r JOIN renters rt ON r.renter_id = rt.renter_id AND rt.user_id IS NOT NULL
  JOIN vehicles v ON r.vehicle_id = v.vehicle_id
  LEFT JOIN insurances i ON r.insurance_id = i.insurance_id)
"""

USER_RENTALS_SQL = "WITH " + _USER_RENTALS_CTE + " SELECT * FROM ur"


def can_return(ds: Dataset, rental_ids: Ids = None) -> DataFrame:
    """Return eligibility: 1 when confirmed and paid (ignoring case), else 0, for rentals whose vehicle
    exists."""
    r = select_keys(ds.rentals, "rental_id", rental_ids).select("rental_id", "vehicle_id", "orderStatus",
                                                                "paymentStatus")
    flag = F.when(
        F.coalesce((F.lower(F.col("orderStatus")) == "confirmed") & (F.lower(F.col("paymentStatus")) == "paid"),
                   F.lit(False)), 1).otherwise(0)
    return r.join(ds.vehicles.select("vehicle_id", "carType", "brand", "model"), "vehicle_id").select(
        "rental_id", "orderStatus", "paymentStatus", "carType", "brand", "model", flag.alias("can_return"))


CAN_RETURN_SQL = """
SELECT r.rental_id, r.orderStatus, r.paymentStatus, v.carType, v.brand, v.model,
       CASE WHEN lower(r.orderStatus) = 'confirmed' AND lower(r.paymentStatus) = 'paid' THEN 1 ELSE 0 END
         AS can_return
FROM rentals r JOIN vehicles v ON r.vehicle_id = v.vehicle_id
"""


def user_directory(ds: Dataset, user_type: str | None = None, gmail: str | None = None,
                   user_status: str | None = None) -> DataFrame:
    """Admin user list with the profile id and rating matching each user's type (lowest profile id), and
    balance for renters. Type and status filters ignore case; gmail is a substring filter."""
    u = ds.users
    if given(user_type):
        u = u.where(F.lower(F.col("userType")) == str(user_type).lower())
    if given(user_status):
        u = u.where(F.lower(F.col("userStatus")) == str(user_status).lower())
    if given(gmail):
        u = u.where(contains_ci(F.col("gmail"), str(gmail)))
    rp = ds.renters.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by(F.struct("renter_id", "rating", "balance"), F.col("renter_id")).alias("rp"))
    op = ds.owners.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by(F.struct("owner_id", "rating"), F.col("owner_id")).alias("op"))
    t = F.lower(F.col("userType"))
    is_r, is_o = F.coalesce(t == "renter", F.lit(False)), F.coalesce(t == "owner", F.lit(False))
    return (
        u.join(rp, "user_id", "left").join(op, "user_id", "left")
        .select("user_id", "userType", "name", "gmail", "userStatus", "createTime",
                F.when(is_r, F.col("rp.renter_id")).when(is_o, F.col("op.owner_id")).alias("type_id"),
                F.when(is_r, F.col("rp.rating")).when(is_o, F.col("op.rating")).alias("rating"),
                F.when(is_r, F.col("rp.balance")).alias("balance"))
        .orderBy("user_id")
    )


USER_DIRECTORY_SQL = """
WITH rp AS (SELECT user_id, renter_id AS rid, rating AS rr, balance AS rb FROM (
              SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY renter_id) AS rn
              FROM renters WHERE user_id IS NOT NULL) WHERE rn = 1),
op AS (SELECT user_id, owner_id AS oid, rating AS orr FROM (
         SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY owner_id) AS rn
         FROM owners WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT u.user_id, u.userType, u.name, u.gmail, u.userStatus, u.createTime,
       CASE WHEN lower(u.userType) = 'renter' THEN rp.rid WHEN lower(u.userType) = 'owner' THEN op.oid END,
       CASE WHEN lower(u.userType) = 'renter' THEN rp.rr WHEN lower(u.userType) = 'owner' THEN op.orr END,
       CASE WHEN lower(u.userType) = 'renter' THEN rp.rb END
FROM users u LEFT JOIN rp ON rp.user_id = u.user_id LEFT JOIN op ON op.user_id = u.user_id
"""


def owner_vehicles(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """Each owner user's vehicles (those of the user's lowest owner profile), highest vehicle id first."""
    owners = select_keys(owner_of_user(ds), "user_id", user_ids).select("user_id", "owner_id")
    return owners.join(ds.vehicles, "owner_id").select(
        "user_id", "owner_id", *(c for c in VEHICLE_COLUMNS if c != "owner_id")).orderBy("user_id", F.col("vehicle_id").desc())


_OWNER_CTE = "o AS (SELECT user_id, min(owner_id) AS owner_id FROM owners WHERE user_id IS NOT NULL GROUP BY user_id)"

OWNER_VEHICLES_SQL = "WITH " + _OWNER_CTE + " SELECT o.user_id, v.owner_id, v.* EXCLUDE (owner_id) FROM o JOIN vehicles v ON v.owner_id = o.owner_id"


def owner_rentals(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """Rentals of each owner user's vehicles with brand, model, type and plate; newest created first
    (NULL creation times last), then highest rental id."""
    return owner_rental_rows(ds, user_ids).orderBy(
        "user_id", F.col("createTime").desc_nulls_last(), F.col("rental_id").desc())


def owner_rental_rows(ds: Dataset, user_ids: Ids = None) -> DataFrame:
    """The rows of ``owner_rentals`` without the final ordering."""
    owners = select_keys(owner_of_user(ds), "user_id", user_ids).select("user_id", "owner_id")
    v = ds.vehicles.select("vehicle_id", "owner_id", "brand", "model", "carType", "lisenceNum")
    r = ds.rentals.select("rental_id", "vehicle_id", "rentalStartTime", "rentalEndTime", "totalAmount",
                          "orderStatus", "paymentStatus", "createTime")
    return (
        owners.join(v, "owner_id").join(r, "vehicle_id")
        .select("user_id", "rental_id", "vehicle_id", "rentalStartTime", "rentalEndTime", "totalAmount",
                "orderStatus", "paymentStatus", "createTime", "brand", "model", "carType", "lisenceNum")
    )


OWNER_RENTALS_SQL = "WITH " + _OWNER_CTE + """
SELECT o.user_id, r.rental_id, r.vehicle_id, r.rentalStartTime, r.rentalEndTime, r.totalAmount, r.orderStatus,
       r.paymentStatus, r.createTime, v.brand, v.model, v.carType, v.lisenceNum
FROM o JOIN vehicles v ON v.owner_id = o.owner_id JOIN rentals r ON r.vehicle_id = v.vehicle_id
"""


def vehicle_directory(ds: Dataset, status: str | None = None, verification: str | None = None,
                      owner_gmail: str | None = None) -> DataFrame:
    """Admin vehicle list with the owner's name and email; vehicles without an existing owner profile and
    user drop out. Listed by vehicle id."""
    v = ds.vehicles
    if given(status):
        v = v.where(F.lower(F.col("status")) == str(status).lower())
    if given(verification):
        v = v.where(F.lower(F.col("verificationStatus")) == str(verification).lower())
    owners = ds.owners.select("owner_id", F.col("user_id").alias("_uid")).join(
        ds.users.select(F.col("user_id").alias("_uid"), F.col("name").alias("owner_name"),
                        F.col("gmail").alias("owner_email")), "_uid")
    if given(owner_gmail):
        owners = owners.where(contains_ci(F.col("owner_email"), str(owner_gmail)))
    return v.join(owners, "owner_id").select(
        "vehicle_id", "owner_id", "carType", "lisenceNum", "brand", "model", "status", "verificationStatus",
        "dailyPrice", "location", "owner_name", "owner_email").orderBy("vehicle_id")


VEHICLE_DIRECTORY_SQL = """
SELECT v.vehicle_id, v.owner_id, v.carType, v.lisenceNum, v.brand, v.model, v.status, v.verificationStatus,
       v.dailyPrice, v.location, u.name AS owner_name, u.gmail AS owner_email
FROM vehicles v JOIN owners o ON v.owner_id = o.owner_id JOIN users u ON o.user_id = u.user_id
"""


def rental_directory(ds: Dataset, order_status: str | None = None, payment_status: str | None = None,
                     renter_gmail: str | None = None) -> DataFrame:
    """Admin rental list with vehicle (current daily price) and renter; highest rental id first."""
    r = ds.rentals.select("rental_id", "rentalStartTime", "rentalEndTime", "totalAmount", "orderStatus",
                          "paymentStatus", "returnTime", "createTime", "vehicle_id", "renter_id")
    if given(order_status):
        r = r.where(F.lower(F.col("orderStatus")) == str(order_status).lower())
    if given(payment_status):
        r = r.where(F.lower(F.col("paymentStatus")) == str(payment_status).lower())
    renters = _renter_users(ds).select("renter_id", "renter_name", "renter_email")
    if given(renter_gmail):
        renters = renters.where(contains_ci(F.col("renter_email"), str(renter_gmail)))
    v = ds.vehicles.select("vehicle_id", "carType", "brand", "model", "dailyPrice")
    return r.join(v, "vehicle_id").join(renters, "renter_id").select(
        "rental_id", "rentalStartTime", "rentalEndTime", "totalAmount", "orderStatus", "paymentStatus",
        "returnTime", "createTime", "vehicle_id", "carType", "brand", "model", "dailyPrice", "renter_id",
        "renter_name", "renter_email").orderBy(F.col("rental_id").desc())


RENTAL_DIRECTORY_SQL = """
SELECT r.rental_id, r.rentalStartTime, r.rentalEndTime, r.totalAmount, r.orderStatus, r.paymentStatus,
       r.returnTime, r.createTime, r.vehicle_id, v.carType, v.brand, v.model, v.dailyPrice, r.renter_id,
       u.name AS renter_name, u.gmail AS renter_email
FROM rentals r JOIN vehicles v ON r.vehicle_id = v.vehicle_id
JOIN renters rt ON r.renter_id = rt.renter_id JOIN users u ON rt.user_id = u.user_id
"""


def rental_details(ds: Dataset, rental_ids: Ids = None) -> DataFrame:
    """Admin detail view of each rental: the rental, its vehicle, the renter and owner users, the plan and the
    lowest-id payment. ``color`` and ``coverage`` are not stored anywhere and come back as NULL text."""
    r = select_keys(ds.rentals, "rental_id", rental_ids)
    v = ds.vehicles.select("vehicle_id", F.col("owner_id").alias("v_owner_id"), "carType", "brand", "model",
                           "year", "seatNum", "lisenceNum", F.col("dailyPrice").alias("vehicle_dailyPrice"),
                           F.col("location").alias("vehicle_location"), F.col("status").alias("vehicle_status"))
    renter = _renter_users(ds)
    owner = ds.owners.select(F.col("owner_id").alias("v_owner_id"), F.col("user_id").alias("_ouid")).join(
        ds.users.select(F.col("user_id").alias("_ouid"), F.col("name").alias("owner_name"),
                        F.col("gmail").alias("owner_email")), "_ouid").withColumnRenamed("_ouid", "owner_user_id")
    plan = ds.insurances.select("insurance_id", F.col("types").alias("insurance_type"),
                                F.col("fee").alias("insurance_fee"), F.col("company").alias("insurance_company"))
    pay = ds.payments.where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.min_by(F.struct("payment_id", "paymentAmount", "paymentMethod", "paymentTime", "TransactionNumber"),
                 F.col("payment_id")).alias("p"))
    # Rentals are the many rows: vehicles meet their owners first, and what adds most text to a rental comes last.
    out = (
        r.join(renter, "renter_id").join(pay, "rental_id", "left").join(v.join(owner, "v_owner_id"), "vehicle_id")
        .join(plan, "insurance_id", "left")
    )
    return out.select(
        "rental_id", "rentalStartTime", "rentalEndTime", "pickupLocation", "dropoffLocation", "totalAmount",
        "orderStatus", "paymentStatus", "returnTime", "dailyPrice", "createTime", "vehicle_id", "carType",
        "brand", "model", "year", "seatNum", "lisenceNum", "vehicle_dailyPrice", "vehicle_status",
        F.lit(None).cast("string").alias("color"), "renter_id", "renter_user_id", "renter_name", "renter_email",
        F.col("v_owner_id").alias("owner_id"), "owner_user_id", "owner_name", "owner_email", "insurance_id",
        "insurance_type", "insurance_fee", F.lit(None).cast("string").alias("coverage"),
        "p.payment_id", "p.paymentAmount", "p.paymentMethod", "p.paymentTime", "p.TransactionNumber",
    )


# Output columns of the statements above, named as the jobs name them.
USER_DIRECTORY_SQL = named_columns(USER_DIRECTORY_SQL, 'user_id', 'userType', 'name', 'gmail', 'userStatus', 'createTime', 'type_id', 'rating', 'balance')
