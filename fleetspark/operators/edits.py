"""Bulk application of logged edits: admin status and verification overrides, password resets, rental
and vehicle patches, and the owners' maintenance switch.

Each operator takes the parsed request log and returns ``(new snapshot, outcomes)``. A batch gives the same
result as applying its requests one at a time in ``seq`` order. Edits whose acceptance does not depend on
earlier edits reduce to "the last accepted request per key and field wins": a ``max_by`` aggregation,
pre-aggregated on the map side, so a key with many requests never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.sqltext import named_columns
from fleetspark import schema
from fleetspark.dataset import Dataset
from fleetspark.functions.timeparse import iso_datetime_sql, parse_iso_datetime, to_whole_seconds
from fleetspark.functions.text import eq_exact
from fleetspark.operators.views import owner_of_user
from fleetspark.plans.outputs import materialize
from fleetspark.sources.commands import COMMANDS_SQL_CTE, field, has, int_field, valid_commands, valid_commands_sql


def _exists(table: DataFrame, key: str, alias: str) -> DataFrame:
    return table.select(F.col(key).alias(alias)).distinct().withColumn("_exists", F.lit(True))


def _outcomes(df: DataFrame, key_name: str, reason: Column, with_matched: bool = True) -> DataFrame:
    cols = ["seq", key_name, reason.isNull().alias("accepted"), reason.alias("reason")]
    if with_matched:
        cols.append(F.coalesce(F.col("_exists"), F.lit(False)).alias("matched"))
    return df.select(*cols)


def apply_last_writes(table: DataFrame, key: str, updates: DataFrame, fields: list[str]) -> DataFrame:
    """Overwrite ``fields`` of ``table`` rows from ``updates`` (key plus one ``struct(value)`` column per
    field, NULL when that field is not updated). The struct wrapper keeps "set to NULL" apart from "not
    set"."""
    j = table.join(updates.withColumnRenamed(key, "_k"), table[key] == F.col("_k"), "left")
    out = []
    for f in table.columns:
        if f in fields:
            w = F.col("_u_" + f)
            out.append(F.when(w.isNotNull(), w["v"]).otherwise(F.col(f)).cast(table.schema[f].dataType).alias(f))
        else:
            out.append(F.col(f))
    return j.select(*out)


def last_accepted(cmds: DataFrame, key: str, values: dict[str, Column], carried: dict[str, Column] | None = None
                  ) -> DataFrame:
    """Per key, for each field the value of the last (highest seq) accepted command that carries it."""
    carried = carried or {}
    aggs = []
    for f, v in values.items():
        carries = carried.get(f, F.lit(True))
        aggs.append(F.max_by(F.struct(v.alias("v")), F.when(carries, F.col("seq"))).alias("_u_" + f))
    return cmds.groupBy(key).agg(*aggs)


def _set_column(ds: Dataset, commands: DataFrame, *, kind: str, table: str, key: str, column: str,
                domain: tuple[str, ...], missing_reason: bool, stamp: str | None = None):
    cmds = valid_commands(commands, kind).select("seq", "ts", F.col("path_id").alias(key),
                                                  field(column).alias("_value"))
    target = ds.table(table)
    cmds = cmds.join(_exists(target, key, key), key, "left")
    reason = F.when(~F.col("_value").isin(*domain) | F.col("_value").isNull(), F.lit("bad_status"))
    if missing_reason:
        reason = F.when(F.coalesce(F.col("_value") == "", F.lit(True)), F.lit("missing_status")).otherwise(reason)
    cmds = cmds.withColumn("_reason", reason)
    accepted = cmds.where(F.col("_reason").isNull())
    values = {column: F.col("_value")}
    if stamp:
        values[stamp] = to_whole_seconds(F.col("ts"))
    updated = apply_last_writes(target, key, last_accepted(accepted, key, values), list(values))
    return ds.replace(**{table: updated}), _outcomes(cmds, key, F.col("_reason"))


def set_vehicle_status(ds: Dataset, commands: DataFrame):
    """Admin status overrides: the status must be non-empty and exactly available, rented or maintenance;
    the last accepted request per vehicle wins. Unknown vehicles are accepted and change nothing."""
    return _set_column(ds, commands, kind="set_vehicle_status", table="vehicles", key="vehicle_id",
                       column="status", domain=schema.VEHICLE_STATUSES, missing_reason=True)


def set_vehicle_verification(ds: Dataset, commands: DataFrame):
    """Admin approval of listings: exactly pending, approved or rejected; the last accepted wins."""
    return _set_column(ds, commands, kind="set_vehicle_verification", table="vehicles", key="vehicle_id",
                       column="verificationStatus", domain=schema.VERIFICATION_STATUSES, missing_reason=False)


def set_owner_verification(ds: Dataset, commands: DataFrame):
    """Admin approval of owner profiles, keyed on owner id; the last accepted wins."""
    return _set_column(ds, commands, kind="set_owner_verification", table="owners", key="owner_id",
                       column="verificationStatus", domain=schema.VERIFICATION_STATUSES, missing_reason=False)


def set_user_status(ds: Dataset, commands: DataFrame):
    """Enable or disable accounts (exactly active or disabled), stamping updateTime with the request
    time; the last accepted request per user sets both."""
    return _set_column(ds, commands, kind="set_user_status", table="users", key="user_id",
                       column="userStatus", domain=schema.USER_STATUSES, missing_reason=False, stamp="updateTime")


def patch_users(ds: Dataset, commands: DataFrame):
    """Password resets: replace the stored opaque hash with a non-empty new one; the last accepted wins.
    Outcomes never carry the password."""
    cmds = valid_commands(commands, "set_password").select("seq", F.col("path_id").alias("user_id"),
                                                           field("new_password").alias("_value"))
    cmds = cmds.join(_exists(ds.users, "user_id", "user_id"), "user_id", "left")
    cmds = cmds.withColumn("_reason", F.when(F.coalesce(F.col("_value") == "", F.lit(True)),
                                             F.lit("missing_password")))
    accepted = cmds.where(F.col("_reason").isNull())
    users = apply_last_writes(ds.users, "user_id", last_accepted(accepted, "user_id", {"password": F.col("_value")}),
                              ["password"])
    return ds.replace(users=users), _outcomes(cmds, "user_id", F.col("_reason"))


RENTAL_PATCH_FIELDS = ["rentalStartTime", "rentalEndTime", "totalAmount", "orderStatus", "paymentStatus"]


def patch_rentals(ds: Dataset, commands: DataFrame):
    """Admin edits of rentals, field by field: each present editable key sets its field and the last
    accepted request carrying it wins. A request setting orderStatus exactly 'completed' stamps returnTime
    (the last such wins). Times must be ISO date-times and totals must fit DECIMAL(10,2); nothing is
    repriced and vehicles are untouched."""
    cmds = valid_commands(commands, "patch_rental").select("seq", "ts", "fields", F.col("path_id").alias("rental_id"))
    cmds = cmds.join(_exists(ds.rentals, "rental_id", "rental_id"), "rental_id", "left")
    start, end = parse_iso_datetime(field("rentalStartTime")), parse_iso_datetime(field("rentalEndTime"))
    total = F.trim(field("totalAmount")).try_cast("decimal(10,2)")
    any_field = F.lit(False)
    for f in RENTAL_PATCH_FIELDS:
        any_field = any_field | has(f)
    bad = ((field("rentalStartTime").isNotNull() & start.isNull())
           | (field("rentalEndTime").isNotNull() & end.isNull())
           | (field("totalAmount").isNotNull() & total.isNull()))
    reason = (F.when(F.col("_exists").isNull(), F.lit("unknown_rental")).when(~any_field, F.lit("no_fields"))
              .when(bad, F.lit("bad_value")))
    cmds = cmds.withColumn("_reason", reason)
    accepted = cmds.where(F.col("_reason").isNull())
    values = {"rentalStartTime": start, "rentalEndTime": end, "totalAmount": total,
              "orderStatus": field("orderStatus"), "paymentStatus": field("paymentStatus"),
              "returnTime": to_whole_seconds(F.col("ts"))}
    carried = {f: has(f) for f in RENTAL_PATCH_FIELDS}
    carried["returnTime"] = eq_exact(field("orderStatus"), "completed")
    rentals = apply_last_writes(ds.rentals, "rental_id", last_accepted(accepted, "rental_id", values, carried),
                                list(values))
    return ds.replace(rentals=rentals), _outcomes(cmds, "rental_id", F.col("_reason"), with_matched=False)


def set_rental_status(ds: Dataset, commands: DataFrame):
    """Admin order-status overrides: the last accepted request per rental sets orderStatus. Every accepted
    'completed', even one overridden later, stamps returnTime (the last such) and frees the rental's
    vehicle; 'cancelled' does not free it. Unknown rentals are accepted and change nothing."""
    cmds = valid_commands(commands, "set_rental_status").select(
        "seq", "ts", F.col("path_id").alias("rental_id"), field("orderStatus").alias("_value"))
    cmds = cmds.join(_exists(ds.rentals, "rental_id", "rental_id"), "rental_id", "left")
    reason = (F.when(F.coalesce(F.col("_value") == "", F.lit(True)), F.lit("missing_status"))
              .when(~F.col("_value").isin(*schema.ORDER_STATUSES), F.lit("bad_status")))
    cmds = cmds.withColumn("_reason", reason)
    accepted = cmds.where(F.col("_reason").isNull())
    completing = F.col("_value") == "completed"
    updates = last_accepted(accepted, "rental_id", {"orderStatus": F.col("_value"),
                                                    "returnTime": to_whole_seconds(F.col("ts"))},
                            {"returnTime": completing})
    rentals = apply_last_writes(ds.rentals, "rental_id", updates, ["orderStatus", "returnTime"])
    freed = accepted.where(completing).select("rental_id").distinct().join(
        ds.rentals.select("rental_id", "vehicle_id"), "rental_id").select("vehicle_id").distinct()
    vehicles = free_vehicles(ds.vehicles, freed)
    return ds.replace(rentals=rentals, vehicles=vehicles), _outcomes(cmds, "rental_id", F.col("_reason"))


def free_vehicles(vehicles: DataFrame, freed: DataFrame, status: str = "available") -> DataFrame:
    """Set the status of the vehicles listed in ``freed`` (one column vehicle_id)."""
    f = freed.where(F.col("vehicle_id").isNotNull()).select(F.col("vehicle_id").alias("_fv")).distinct() \
        .withColumn("_hit", F.lit(True))
    j = vehicles.join(f, vehicles["vehicle_id"] == F.col("_fv"), "left")
    return j.select(*[F.when(F.col("_hit"), F.lit(status)).otherwise(F.col(c)).alias(c) if c == "status"
                      else F.col(c) for c in vehicles.columns])


VEHICLE_PATCH_FIELDS = ["carType", "lisenceNum", "year", "seatNum", "status", "photoURL", "dailyPrice", "brand",
                        "model", "location", "description"]


def _typed_field(name: str) -> Column:
    if name in ("year", "seatNum"):
        return int_field(name).try_cast("int")
    if name == "dailyPrice":
        return F.trim(field(name)).try_cast("decimal(10,2)")
    return field(name)


def _owned(ds: Dataset, cmds: DataFrame) -> DataFrame:
    """Adds _owner (lowest owner profile of the route's user) and _owns (the vehicle belongs to it)."""
    # Written out, so that Spark can split the requests of an owner who sends a large share of them.
    owners = materialize(owner_of_user(ds).select(
        F.col("user_id").alias("path_user_id"), F.col("owner_id").alias("_owner")), "owner-profiles")
    v = ds.vehicles.select(F.col("vehicle_id").alias("path_id"), F.col("owner_id").alias("_vowner"))
    return cmds.join(owners, "path_user_id", "left").join(v, "path_id", "left").withColumn(
        "_owns", F.coalesce(F.col("_vowner") == F.col("_owner"), F.lit(False)))


def patch_vehicles(ds: Dataset, commands: DataFrame):
    """Owners' partial vehicle edits: for each allowed key present, the last accepted request carrying it
    sets the field (an explicit null clears it); absent keys keep their values. Requests by a user without
    an owner profile or with no allowed key are rejected; edits of another owner's vehicle change
    nothing."""
    cmds = valid_commands(commands, "patch_vehicle").select("seq", "fields", "path_id", "path_user_id")
    cmds = _owned(ds, cmds)
    any_field = F.lit(False)
    for f in VEHICLE_PATCH_FIELDS:
        any_field = any_field | has(f)
    reason = F.when(F.col("_owner").isNull(), F.lit("not_owner")).when(~any_field, F.lit("no_fields"))
    cmds = cmds.withColumn("_reason", reason)
    applied = cmds.where(F.col("_reason").isNull() & F.col("_owns")).withColumnRenamed("path_id", "vehicle_id")
    updates = last_accepted(applied, "vehicle_id", {f: _typed_field(f) for f in VEHICLE_PATCH_FIELDS},
                            {f: has(f) for f in VEHICLE_PATCH_FIELDS})
    vehicles = apply_last_writes(ds.vehicles, "vehicle_id", updates, VEHICLE_PATCH_FIELDS)
    out = cmds.select("seq", F.col("path_id").alias("vehicle_id"), F.col("_reason").isNull().alias("accepted"),
                      F.col("_reason").alias("reason"), F.col("_owns").alias("matched"))
    return ds.replace(vehicles=vehicles), out


def toggle_maintenance(ds: Dataset, toggles: DataFrame):
    """The owners' maintenance switch. ``toggles`` has (seq, user_id, vehicle_id). A toggle is accepted
    when the user has an owner profile (lowest id) that owns the vehicle. In seq order each accepted toggle
    sets 'available' when the current lower-cased status is exactly 'maintenance', else 'maintenance'.

    Only the count matters: the first toggle flips away from the starting status and each further one
    alternates, so the final status follows from the count's parity, with no ordering work at all.
    Returns (new snapshot, per-vehicle result (vehicle_id, toggles, status), per-toggle outcomes)."""
    t = toggles.select("seq", F.col("user_id").alias("path_user_id"), F.col("vehicle_id").alias("path_id"))
    t = _owned(ds, t)
    reason = F.when(F.col("_owner").isNull(), F.lit("not_owner")).when(~F.col("_owns"), F.lit("not_found"))
    t = t.withColumn("_reason", reason)
    outcomes = t.select("seq", F.col("path_id").alias("vehicle_id"), F.col("_reason").isNull().alias("accepted"),
                        F.col("_reason").alias("reason"))
    counts = t.where(F.col("_reason").isNull()).groupBy(F.col("path_id").alias("vehicle_id")).agg(
        F.count(F.lit(1)).alias("toggles"))
    start = ds.vehicles.select("vehicle_id", F.col("status").alias("_s0"))
    first = F.when(F.coalesce(F.lower(F.col("_s0")) == "maintenance", F.lit(False)), F.lit("available")) \
        .otherwise(F.lit("maintenance"))
    other = F.when(first == "available", F.lit("maintenance")).otherwise(F.lit("available"))
    result = counts.join(start, "vehicle_id").select(
        "vehicle_id", "toggles", F.when(F.col("toggles") % 2 == 1, first).otherwise(other).alias("status"))
    upd = result.select("vehicle_id", F.struct(F.col("status").alias("v")).alias("_u_status"))
    vehicles = apply_last_writes(ds.vehicles, "vehicle_id", upd, ["status"])
    return ds.replace(vehicles=vehicles), result, outcomes


def _set_column_sql(kind: str, key: str, table: str, column: str, domain: tuple[str, ...], missing: bool) -> str:
    values = ", ".join(f"'{d}'" for d in domain)
    missing_case = f"WHEN v IS NULL OR v = '' THEN 'missing_status' " if missing else ""
    return "WITH " + COMMANDS_SQL_CTE + f""",
c AS (SELECT seq, CAST(regexp_extract(route, '([0-9]+)[^0-9]*$', 1) AS BIGINT) AS k,
             json_extract_string(body, '$.{column}') AS v
      FROM parsed WHERE """ + valid_commands_sql(kind) + f"""),
r AS (SELECT seq, k, CASE {missing_case}WHEN v IS NULL OR v NOT IN ({values}) THEN 'bad_status' END AS reason FROM c)
SELECT seq, k AS {key}, reason IS NULL AS accepted, reason,
       EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = r.k) AS matched
FROM r
"""


SET_VEHICLE_STATUS_SQL = _set_column_sql("set_vehicle_status", "vehicle_id", "vehicles", "status",
                                         schema.VEHICLE_STATUSES, True)
SET_VEHICLE_VERIFICATION_SQL = _set_column_sql("set_vehicle_verification", "vehicle_id", "vehicles",
                                               "verificationStatus", schema.VERIFICATION_STATUSES, False)
SET_OWNER_VERIFICATION_SQL = _set_column_sql("set_owner_verification", "owner_id", "owners", "verificationStatus",
                                             schema.VERIFICATION_STATUSES, False)
SET_USER_STATUS_SQL = _set_column_sql("set_user_status", "user_id", "users", "userStatus", schema.USER_STATUSES,
                                      False)
SET_RENTAL_STATUS_SQL = _set_column_sql("set_rental_status", "rental_id", "rentals", "orderStatus",
                                        schema.ORDER_STATUSES, True)

PATCH_USERS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
c AS (SELECT seq, CAST(regexp_extract(route, '/admin/users/([0-9]+)', 1) AS BIGINT) AS k,
             json_extract_string(body, '$.new_password') AS v
      FROM parsed WHERE """ + valid_commands_sql("set_password") + """)
SELECT seq, k AS user_id, coalesce(v <> '', false) AS accepted,
       CASE WHEN coalesce(v <> '', false) THEN NULL ELSE 'missing_password' END AS reason,
       EXISTS (SELECT 1 FROM users u WHERE u.user_id = c.k) AS matched
FROM c
"""


PATCH_VEHICLES_SQL = "WITH " + COMMANDS_SQL_CTE + """,
c AS (SELECT seq, CAST(regexp_extract(route, '^/owner/([0-9]+)', 1) AS BIGINT) AS u,
             CAST(regexp_extract(route, '([0-9]+)$', 1) AS BIGINT) AS v, json_keys(body) AS ks
      FROM parsed WHERE """ + valid_commands_sql("patch_vehicle") + """),
o AS (SELECT user_id, min(owner_id) AS owner_id FROM owners WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT c.seq, c.v,
       CASE WHEN o.owner_id IS NULL THEN 'not_owner' WHEN NOT list_has_any(ks, """ + str(VEHICLE_PATCH_FIELDS) + """)
            THEN 'no_fields' END IS NULL,
       CASE WHEN o.owner_id IS NULL THEN 'not_owner' WHEN NOT list_has_any(ks, """ + str(VEHICLE_PATCH_FIELDS) + """)
            THEN 'no_fields' END,
       coalesce(EXISTS (SELECT 1 FROM vehicles x WHERE x.vehicle_id = c.v AND x.owner_id = o.owner_id), false)
FROM c LEFT JOIN o ON o.user_id = c.u
"""


PATCH_RENTALS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
c AS (SELECT seq, CAST(regexp_extract(route, '/admin/rentals/([0-9]+)', 1) AS BIGINT) AS rid, body,
             json_extract_string(body, '$.rentalStartTime') AS s, json_extract_string(body, '$.rentalEndTime') AS e,
             json_extract_string(body, '$.totalAmount') AS t
      FROM parsed WHERE """ + valid_commands_sql("patch_rental") + """),
r AS (SELECT seq, rid,
        CASE WHEN NOT EXISTS (SELECT 1 FROM rentals x WHERE x.rental_id = c.rid) THEN 'unknown_rental'
             WHEN NOT list_has_any(json_keys(body), """ + str(RENTAL_PATCH_FIELDS) + """) THEN 'no_fields'
             WHEN (s IS NOT NULL AND """ + iso_datetime_sql("s") + """ IS NULL)
               OR (e IS NOT NULL AND """ + iso_datetime_sql("e") + """ IS NULL)
               OR (t IS NOT NULL AND TRY_CAST(trim(t) AS DECIMAL(10,2)) IS NULL) THEN 'bad_value' END AS reason
      FROM c)
SELECT seq, rid, reason IS NULL, reason FROM r
"""


# Output columns of the statements above, named as the jobs name them.
PATCH_RENTALS_SQL = named_columns(PATCH_RENTALS_SQL, 'seq', 'rental_id', 'accepted', 'reason')
PATCH_VEHICLES_SQL = named_columns(PATCH_VEHICLES_SQL, 'seq', 'vehicle_id', 'accepted', 'reason', 'matched')
