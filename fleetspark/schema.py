"""Fixed schemas of the rental marketplace tables and the value domains the jobs test against.

Column names keep the spelling existing data was written with (``lisenceNum``, ``PolicyNumer``), so
files load as they are. Keys are 64-bit, money is DECIMAL(10,2), ratings DECIMAL(2,1) and every time is
zone-less (TIMESTAMP_NTZ), so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
RATING = T.DecimalType(2, 1)
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _struct(
    ("user_id", T.LongType(), False),
    ("userType", T.StringType(), True),
    ("name", T.StringType(), True),
    ("gmail", T.StringType(), True),
    ("identityNo", T.StringType(), True),
    ("address", T.StringType(), True),
    ("password", T.StringType(), True),
    ("userStatus", T.StringType(), True),
    ("createTime", NTZ, True),
    ("updateTime", NTZ, True),
)

OWNERS = _struct(
    ("owner_id", T.LongType(), False),
    ("user_id", T.LongType(), True),
    ("rating", RATING, True),
    ("verificationStatus", T.StringType(), True),
)

RENTERS = _struct(
    ("renter_id", T.LongType(), False),
    ("user_id", T.LongType(), True),
    ("rating", RATING, True),
    ("balance", MONEY, True),
)

VEHICLES = _struct(
    ("vehicle_id", T.LongType(), False),
    ("owner_id", T.LongType(), True),
    ("carType", T.StringType(), True),
    ("lisenceNum", T.StringType(), True),
    ("year", T.IntegerType(), True),
    ("seatNum", T.IntegerType(), True),
    ("status", T.StringType(), True),
    ("photoURL", T.StringType(), True),
    ("registerTime", NTZ, True),
    ("dailyPrice", MONEY, True),
    ("brand", T.StringType(), True),
    ("model", T.StringType(), True),
    ("location", T.StringType(), True),
    ("description", T.StringType(), True),
    ("verificationStatus", T.StringType(), True),
)

INSURANCES = _struct(
    ("insurance_id", T.LongType(), False),
    ("types", T.StringType(), True),
    ("fee", MONEY, True),
    ("validityPeriod", T.StringType(), True),
    ("company", T.StringType(), True),
    ("description", T.StringType(), True),
)

RENTALS = _struct(
    ("rental_id", T.LongType(), False),
    ("vehicle_id", T.LongType(), True),
    ("renter_id", T.LongType(), True),
    ("rentalStartTime", NTZ, True),
    ("rentalEndTime", NTZ, True),
    ("pickupLocation", T.StringType(), True),
    ("dropoffLocation", T.StringType(), True),
    ("totalAmount", MONEY, True),
    ("orderStatus", T.StringType(), True),
    ("paymentStatus", T.StringType(), True),
    ("returnTime", NTZ, True),
    ("dailyPrice", MONEY, True),
    ("createTime", NTZ, True),
    ("insurance_id", T.LongType(), True),
)

RENTAL_INSURANCES = _struct(
    ("rental_id", T.LongType(), False),
    ("insurance_id", T.LongType(), False),
    ("PolicyNumer", T.StringType(), True),
    ("effectiveDate", T.DateType(), True),
)

PAYMENTS = _struct(
    ("payment_id", T.LongType(), False),
    ("rental_id", T.LongType(), True),
    ("paymentAmount", MONEY, True),
    ("paymentMethod", T.StringType(), True),
    ("paymentTime", NTZ, True),
    ("TransactionNumber", T.StringType(), True),
    ("paymentStatus", T.StringType(), True),
)

COMMAND_LOG = _struct(
    ("seq", T.LongType(), False),
    ("ts", NTZ, False),
    ("method", T.StringType(), False),
    ("route", T.StringType(), False),
    ("body", T.StringType(), False),
)

# The eight relational tables, in load order (parents before children).
RELATIONAL_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "owners": OWNERS,
    "renters": RENTERS,
    "vehicles": VEHICLES,
    "insurances": INSURANCES,
    "rentals": RENTALS,
    "rental_insurances": RENTAL_INSURANCES,
    "payments": PAYMENTS,
}

# Every table the jobs read, the request log included.
ALL_TABLES: dict[str, T.StructType] = {**RELATIONAL_TABLES, "command_log": COMMAND_LOG}

# Primary key column(s) of each table.
KEYS: dict[str, tuple[str, ...]] = {
    "users": ("user_id",),
    "owners": ("owner_id",),
    "renters": ("renter_id",),
    "vehicles": ("vehicle_id",),
    "insurances": ("insurance_id",),
    "rentals": ("rental_id",),
    "rental_insurances": ("rental_id", "insurance_id"),
    "payments": ("payment_id",),
}

# Foreign keys: (table, column) -> (parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("renters", "user_id", "users", "user_id"),
    ("owners", "user_id", "users", "user_id"),
    ("vehicles", "owner_id", "owners", "owner_id"),
    ("rentals", "vehicle_id", "vehicles", "vehicle_id"),
    ("rentals", "renter_id", "renters", "renter_id"),
    ("rentals", "insurance_id", "insurances", "insurance_id"),
    ("rental_insurances", "rental_id", "rentals", "rental_id"),
    ("rental_insurances", "insurance_id", "insurances", "insurance_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
]

# Columns declared NOT NULL besides the keys.
NOT_NULL: list[tuple[str, str]] = [
    ("users", "userStatus"),
    ("owners", "verificationStatus"),
    ("vehicles", "verificationStatus"),
]

# Declared VARCHAR lengths of the relational schema, in characters; TEXT columns are unlimited.
VARCHAR_LENGTHS: dict[str, dict[str, int]] = {
    "users": {"userType": 20, "name": 100, "gmail": 100, "identityNo": 50, "address": 255,
              "password": 128, "userStatus": 20},
    "owners": {"verificationStatus": 20},
    "vehicles": {"carType": 50, "lisenceNum": 50, "status": 20, "photoURL": 255, "brand": 50,
                 "model": 50, "location": 100, "verificationStatus": 20},
    "insurances": {"types": 50, "validityPeriod": 50, "company": 100},
    "rentals": {"pickupLocation": 255, "dropoffLocation": 255, "orderStatus": 20, "paymentStatus": 20},
    "rental_insurances": {"PolicyNumer": 100},
    "payments": {"paymentMethod": 50, "TransactionNumber": 100, "paymentStatus": 20},
}

# Value domains accepted by the admin commands (exact, case-sensitive).
VEHICLE_STATUSES = ("available", "rented", "maintenance")
VERIFICATION_STATUSES = ("pending", "approved", "rejected")
ORDER_STATUSES = ("pending", "confirmed", "active", "completed", "cancelled")
USER_STATUSES = ("active", "disabled")
