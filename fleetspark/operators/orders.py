"""Bulk application of logged requests that create rows or move orders through their life cycle:
registration, vehicle listing, account deletion, booking, payment, return, cancellation and extension.

Each operator takes the parsed request log and returns ``(new snapshot, outcomes)``; a batch equals its
requests applied one at a time in ``seq`` order. The sequential meaning is kept without ever ordering a
whole key in one task:

* "first valid request wins" (a second booking of a vehicle, a second return, a taken email) is a
  ``min(seq)`` aggregation over the requests that would succeed on the starting state;
* chains (an extension repricing what the previous one left) use the blocked prefix scan in
  ``functions.scan``;
* the interleaved order log runs as a small state machine whose transitions are composed by the same scan.

Some users and vehicles get a large share of all requests. What such requests are joined with by user or vehicle is
written out first where it is an aggregate: Spark then shuffles it by itself and can split a hot key over many tasks.

New ids come from ``keys.assign_keys``: consecutive above the table's maximum, in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.sqltext import named_columns
from fleetspark.dataset import Dataset
from fleetspark.functions.scan import compose, exclusive_scan, previous_value
from fleetspark.functions.text import eq_exact
from fleetspark.functions.timeparse import (billed_days, epoch_seconds, iso_datetime_sql, parse_iso_datetime,
                                            to_whole_seconds)
from fleetspark.operators.edits import apply_last_writes, free_vehicles, last_accepted
from fleetspark.operators.keys import assign_keys
from fleetspark.operators.views import owner_of_user, renter_of_user
from fleetspark.plans.outputs import materialize
from fleetspark.sources.commands import (COMMANDS_SQL_CTE, blank, field, has, int_field, valid_commands,
                                         valid_commands_sql)

SUM = "decimal(20,2)"


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


# Registration ------------------------------------------------------------------------------------------

def register_users(ds: Dataset, commands: DataFrame):
    """Registrations: an email already used by a user or by an earlier accepted registration (ignoring
    case) is taken; the password hash must be non-empty. Accepted requests add an active user (times set
    to the request time) and, for userType exactly 'renter' or 'owner', a profile rated 5.0 (renters with a
    0.00 balance, owners pending verification)."""
    c = valid_commands(commands, "register").select(
        "seq", "ts", field("userType").alias("userType"), field("name").alias("name"), field("gmail").alias("gmail"),
        field("identityNo").alias("identityNo"), field("address").alias("address"),
        field("password").alias("password"))
    c = c.withColumn("_email", F.lower("gmail"))
    taken = ds.users.where(F.col("gmail").isNotNull()).select(F.lower("gmail").alias("_email")).distinct() \
        .withColumn("_taken", F.lit(True))
    pw_ok = F.coalesce(F.col("password") != "", F.lit(False))
    first_ok = c.where(pw_ok & F.col("_email").isNotNull()).groupBy("_email").agg(F.min("seq").alias("_first"))
    c = c.join(taken, "_email", "left").join(first_ok, "_email", "left")
    reason = (F.when(F.col("_taken").isNotNull() | F.coalesce(F.col("seq") > F.col("_first"), F.lit(False)),
                     F.lit("email_taken"))
              .when(~pw_ok, F.lit("missing_password")))
    c = c.withColumn("_reason", reason).checkpoint()
    acc = assign_keys(ds.users, "user_id", c.where(F.col("_reason").isNull())).checkpoint()
    stamp = to_whole_seconds(F.col("ts"))
    new_users = acc.select("user_id", "userType", "name", "gmail", "identityNo", "address", "password",
                           F.lit("active").alias("userStatus"), stamp.alias("createTime"), stamp.alias("updateTime"))
    new_renters = assign_keys(ds.renters, "renter_id", acc.where(eq_exact(F.col("userType"), "renter"))).select(
        "seq", "renter_id", "user_id")
    new_owners = assign_keys(ds.owners, "owner_id", acc.where(eq_exact(F.col("userType"), "owner"))).select(
        "seq", "owner_id", "user_id")
    renters = new_renters.select(
        "renter_id", "user_id", F.lit(5.0).cast("decimal(2,1)").alias("rating"),
        F.lit(0).cast("decimal(10,2)").alias("balance"))
    owners = new_owners.select(
        "owner_id", "user_id", F.lit(5.0).cast("decimal(2,1)").alias("rating"),
        F.lit("pending").alias("verificationStatus"))
    profiles = new_renters.select("seq", F.col("renter_id").alias("profile_id")).unionByName(
        new_owners.select("seq", F.col("owner_id").alias("profile_id")))
    out = c.join(acc.select("seq", "user_id"), "seq", "left").join(profiles, "seq", "left").select(
        "seq", F.col("_reason").isNull().alias("accepted"), F.col("_reason").alias("reason"), "user_id",
        "profile_id")
    return ds.append(users=new_users, renters=renters, owners=owners), out


# Vehicle listing ---------------------------------------------------------------------------------------

LISTING_REQUIRED = ["carType", "lisenceNum", "year", "seatNum", "dailyPrice", "location"]


def create_vehicles(ds: Dataset, commands: DataFrame):
    """Vehicle listings by owners (the route's user, lowest owner profile whatever the user's type).
    Required fields must be present and non-empty; year and seats must be integers and the price must fit
    DECIMAL(10,2). Status defaults to 'available' and verification to 'pending' when absent."""
    c = valid_commands(commands, "create_vehicle").select("seq", "ts", "fields", "path_user_id")
    owners = materialize(owner_of_user(ds).select(F.col("user_id").alias("path_user_id"), "owner_id"), "owner-profiles")
    c = c.join(owners, "path_user_id", "left")
    year, seats = int_field("year"), int_field("seatNum")
    price = F.trim(field("dailyPrice")).try_cast("decimal(10,2)")
    missing = _null("string")
    for f in reversed(LISTING_REQUIRED):
        missing = F.when(blank(f), F.lit("missing_" + f)).otherwise(missing)
    bad_number = (year.isNull() | year.try_cast("int").isNull() | seats.isNull() | seats.try_cast("int").isNull()
                  | price.isNull())
    reason = (F.when(F.col("owner_id").isNull(), F.lit("not_owner")).otherwise(missing))
    reason = F.when(reason.isNull() & bad_number, F.lit("bad_number")).otherwise(reason)
    c = c.withColumn("_reason", reason).withColumn("_year", year.try_cast("int")).withColumn(
        "_seats", seats.try_cast("int")).withColumn("_price", price).checkpoint()
    acc = assign_keys(ds.vehicles, "vehicle_id", c.where(F.col("_reason").isNull())).checkpoint()
    new = acc.select(
        "vehicle_id", "owner_id", field("carType").alias("carType"), field("lisenceNum").alias("lisenceNum"),
        F.col("_year").alias("year"), F.col("_seats").alias("seatNum"),
        F.when(has("status"), field("status")).otherwise(F.lit("available")).alias("status"),
        field("photoURL").alias("photoURL"), to_whole_seconds(F.col("ts")).alias("registerTime"),
        F.col("_price").alias("dailyPrice"), field("brand").alias("brand"), field("model").alias("model"),
        field("location").alias("location"), field("description").alias("description"),
        F.when(has("verificationStatus"), field("verificationStatus")).otherwise(F.lit("pending"))
        .alias("verificationStatus"))
    out = c.join(acc.select("seq", "vehicle_id"), "seq", "left").select(
        "seq", F.col("_reason").isNull().alias("accepted"), F.col("_reason").alias("reason"), "vehicle_id",
        "owner_id")
    return ds.append(vehicles=new), out


# Account deletion --------------------------------------------------------------------------------------

def delete_users(ds: Dataset, commands: DataFrame):
    """Account deletion, all or nothing per user. A renter (userType exactly 'renter') is blocked while
    one of their rentals has a payment or policy, or while they hold an owner profile; an owner while a
    rental of one of their vehicles remains, or while they hold a renter profile; any other user while
    they hold any profile. Accepted: a renter's rentals and profiles, or an owner's vehicles and profiles,
    then the user, are removed. Deleting a renter removes their rentals, which can unblock a later
    deletion of the owner of those vehicles; this is the only way one deletion affects another."""
    c = valid_commands(commands, "delete_user").select("seq", F.col("path_id").alias("user_id"))
    users = ds.users.groupBy("user_id").agg(F.max("userType").alias("_type"), F.count(F.lit(1)).alias("_urows"))
    rp = ds.renters.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_nr"))
    op = ds.owners.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_no"))
    renter_of_rental = ds.rentals.select("rental_id", "renter_id", "vehicle_id").join(
        ds.renters.select("renter_id", F.col("user_id").alias("_ruser")), "renter_id", "left")
    # Renter side: rentals with a payment or policy block their renter.
    linked = ds.payments.select("rental_id").unionByName(ds.rental_insurances.select("rental_id")).distinct()
    renter_stats = renter_of_rental.where(F.col("_ruser").isNotNull()).join(
        linked.withColumn("_linked", F.lit(True)), "rental_id", "left").groupBy(
        F.col("_ruser").alias("user_id")).agg(F.count(F.lit(1)).alias("_nrent"),
                                            F.count_if(F.col("_linked").isNotNull()).alias("_nlinked"))
    c = (c.join(users, "user_id", "left").join(rp, "user_id", "left").join(op, "user_id", "left")
         .join(renter_stats, "user_id", "left"))
    is_renter, is_owner = eq_exact(F.col("_type"), "renter"), eq_exact(F.col("_type"), "owner")
    nr, no = F.coalesce("_nr", F.lit(0)), F.coalesce("_no", F.lit(0))
    renter_ok = is_renter & (F.coalesce("_nlinked", F.lit(0)) == 0) & (no == 0)
    other_ok = ~is_renter & ~is_owner & (nr == 0) & (no == 0)
    # Several requests for one user: the first decides for a renter or any other type; later ones find the
    # user deleted (unknown) or blocked the same way.
    firsts = c.groupBy("user_id").agg(F.min("seq").alias("_first_seq"))
    c = c.join(firsts, "user_id")
    # Renters accepted: their removal seq.
    renter_removed = c.where(renter_ok & (F.col("seq") == F.col("_first_seq"))).select(
        "user_id", F.col("seq").alias("_removed_at"))
    # Owner side: every rental on the owner's vehicles must be removed by an earlier accepted renter
    # deletion. Aggregate per owner the latest removal (NULL = never removed).
    owners = ds.owners.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_ouser"), "owner_id")
    owned_rentals = ds.vehicles.select("vehicle_id", "owner_id").join(owners, "owner_id").join(
        renter_of_rental.select("rental_id", "vehicle_id", "_ruser"), "vehicle_id").join(
        renter_removed.withColumnRenamed("user_id", "_ruser"), "_ruser", "left")
    never = F.lit(2 ** 62).cast("bigint")
    owner_block = owned_rentals.groupBy(F.col("_ouser").alias("user_id")).agg(
        F.max(F.coalesce(F.col("_removed_at"), never)).alias("_clear_after"),
        F.count(F.lit(1)).alias("_n_owned_rentals"))
    owner_vehicles = ds.vehicles.join(owners, "owner_id").groupBy(F.col("_ouser").alias("user_id")).agg(
        F.count(F.lit(1)).alias("_nveh"))
    c = c.join(owner_block, "user_id", "left").join(owner_vehicles, "user_id", "left")
    owner_ok_at = is_owner & (nr == 0) & (F.col("seq") > F.coalesce(F.col("_clear_after"), F.lit(-1)))
    owner_first_ok = c.where(owner_ok_at).groupBy("user_id").agg(F.min("seq").alias("_owner_acc"))
    c = c.join(owner_first_ok, "user_id", "left")
    accepted_seq = (F.when(is_renter | (~is_owner), F.when(renter_ok | other_ok, F.col("_first_seq")))
                    .otherwise(F.col("_owner_acc")))
    c = c.withColumn("_acc_seq", accepted_seq)
    reason = (F.when(F.col("_urows").isNull(), F.lit("unknown_user"))
              .when(F.coalesce(F.col("seq") > F.col("_acc_seq"), F.lit(False)), F.lit("unknown_user"))
              .when(F.coalesce(F.col("seq") == F.col("_acc_seq"), F.lit(False)), _null("string"))
              .otherwise(F.lit("has_dependents")))
    c = c.withColumn("_reason", reason).checkpoint()
    removed_rows = (F.when(is_renter, F.coalesce("_nrent", F.lit(0)) + nr)
                    .when(is_owner, F.coalesce("_nveh", F.lit(0)) + no).otherwise(F.lit(0)) + F.col("_urows"))
    out = c.select("seq", "user_id", F.col("_reason").isNull().alias("accepted"), F.col("_reason").alias("reason"),
                   F.when(F.col("_reason").isNull(), removed_rows).otherwise(0).cast("bigint").alias("removed_rows"))
    gone = c.where(F.col("_reason").isNull()).select("user_id", F.col("_type").alias("_gtype")).distinct()
    gone_renters = gone.where(eq_exact(F.col("_gtype"), "renter")).select("user_id")
    gone_owners = gone.where(eq_exact(F.col("_gtype"), "owner")).select("user_id")
    renter_ids = ds.renters.join(gone_renters, "user_id", "left_semi").select("renter_id")
    owner_ids = ds.owners.join(gone_owners, "user_id", "left_semi").select("owner_id")
    new = ds.replace(
        users=ds.users.join(gone.select("user_id"), "user_id", "left_anti"),
        renters=ds.renters.join(gone_renters, "user_id", "left_anti"),
        owners=ds.owners.join(gone_owners, "user_id", "left_anti"),
        rentals=ds.rentals.join(renter_ids, "renter_id", "left_anti"),
        vehicles=ds.vehicles.join(owner_ids, "owner_id", "left_anti"),
    )
    return new, out


# Booking -----------------------------------------------------------------------------------------------

def book_rentals(ds: Dataset, commands: DataFrame):
    """Bookings. Guards in order: the user needs a renter profile (lowest id used); the vehicle must exist
    and its lower-cased status be exactly 'available', which an earlier accepted booking of the same
    vehicle ends; both times must be ISO date-times (zones converted to UTC); a plan id that is not 0,
    absent, NULL or text must name a plan. Accepted: a pending, unpaid rental priced at the vehicle's
    price × max(1, whole 24-hour periods) plus the plan fee once, and the vehicle becomes rented.

    Per vehicle only the first request that passes every guard against the starting state is accepted;
    every later request for it that gets as far as the status check finds the vehicle rented."""
    c = valid_commands(commands, "book").select(
        "seq", "ts", int_field("vehicle_id").alias("vehicle_id"), int_field("user_id").alias("_user"),
        parse_iso_datetime(field("rentalStartTime")).alias("_s"), parse_iso_datetime(field("rentalEndTime")).alias("_e"),
        field("pickupLocation").alias("pickupLocation"), field("dropoffLocation").alias("dropoffLocation"),
        int_field("insurance_id").alias("_plan"))
    renters = materialize(renter_of_user(ds).select(F.col("user_id").alias("_user"), "renter_id"), "renter-profiles")
    c = c.join(renters, "_user", "left")
    v = ds.vehicles.select("vehicle_id", F.col("status").alias("_vstatus"), F.col("dailyPrice").alias("_price"),
                           F.lit(True).alias("_vexists"))
    plans = ds.insurances.select(F.col("insurance_id").alias("_plan"), F.col("fee").alias("_fee"),
                                 F.lit(True).alias("_pexists"))
    c = c.join(v, "vehicle_id", "left").join(plans, "_plan", "left")
    wants_plan = F.coalesce(F.col("_plan") != 0, F.lit(False))
    pre = F.when(F.col("renter_id").isNull(), F.lit("not_renter")).when(F.col("_vexists").isNull(),
                                                                          F.lit("unknown_vehicle"))
    post = (F.when(F.col("_s").isNull() | F.col("_e").isNull(), F.lit("bad_time"))
            .when(wants_plan & F.col("_pexists").isNull(), F.lit("unknown_insurance")))
    available = F.coalesce(F.lower(F.col("_vstatus")) == "available", F.lit(False))
    c = materialize(c.withColumn("_pre", pre).withColumn("_post", post).withColumn("_available", available), "bookings")
    winners = c.where(F.col("_pre").isNull() & F.col("_post").isNull() & F.col("_available")).groupBy(
        "vehicle_id").agg(F.min("seq").alias("_won"))
    c = c.join(materialize(winners, "first-bookings"), "vehicle_id", "left")
    taken = ~F.col("_available") | F.coalesce(F.col("seq") > F.col("_won"), F.lit(False))
    reason = F.coalesce(F.col("_pre"), F.when(taken, F.lit("vehicle_unavailable")), F.col("_post"))
    c = c.withColumn("_reason", reason)
    fee = F.when(wants_plan, F.coalesce(F.col("_fee"), F.lit(0))).otherwise(F.lit(0))
    total = (billed_days(F.col("_s"), F.col("_e")) * F.col("_price") + fee).try_cast("decimal(10,2)")
    c = c.withColumn("_total", total).checkpoint()
    acc = assign_keys(ds.rentals, "rental_id", c.where(F.col("_reason").isNull())).checkpoint()
    new = acc.select(
        "rental_id", "vehicle_id", "renter_id", F.col("_s").alias("rentalStartTime"),
        F.col("_e").alias("rentalEndTime"), "pickupLocation", "dropoffLocation", F.col("_total").alias("totalAmount"),
        F.lit("pending").alias("orderStatus"), F.lit("unpaid").alias("paymentStatus"),
        _null("timestamp_ntz").alias("returnTime"), F.col("_price").alias("dailyPrice"),
        to_whole_seconds(F.col("ts")).alias("createTime"),
        F.when(wants_plan, F.col("_plan")).alias("insurance_id"))
    rented = acc.select("vehicle_id")
    out = c.join(acc.select("seq", "rental_id"), "seq", "left").select(
        "seq", F.col("_reason").isNull().alias("accepted"), F.col("_reason").alias("reason"), "rental_id",
        F.when(F.col("_reason").isNull(), F.col("_total")).alias("totalAmount"))
    return ds.append(rentals=new).replace(vehicles=free_vehicles(ds.vehicles, rented, status="rented")), out


# The order state machine: pay, return, cancel, extend ---------------------------------------------------

# Order states as (orderStatus class, paid?) pairs; index = class * 2 + paid.
_CLASSES = ["pending", "confirmed", "completed", "cancelled"]  # anything else is class 4
PENDING, CONFIRMED, COMPLETED, CANCELLED, OTHER = range(5)
N_STATES = 10


def _state_index(order_status: Column, payment_status: Column) -> Column:
    cls = F.lit(OTHER)
    for i, name in reversed(list(enumerate(_CLASSES))):
        cls = F.when(eq_exact(order_status, name), F.lit(i)).otherwise(cls)
    return cls * 2 + F.when(eq_exact(payment_status, "paid"), 1).otherwise(0)


def _next_state(kind: str, state: int, pre_ok: bool, post_ok: bool) -> int:
    """The order state after one request, from the state before it."""
    o, paid = divmod(state, 2)
    if not pre_ok:
        return state
    if kind == "pay":
        return CONFIRMED * 2 + 1
    if kind == "return":
        return state if o == COMPLETED else COMPLETED * 2 + paid
    if kind == "cancel":
        return CANCELLED * 2 if (not paid and o in (PENDING, CONFIRMED)) else state
    if kind == "extend":
        return state if (o in (COMPLETED, CANCELLED) or not post_ok) else o * 2
    return state


# Transition arrays (element i: the state after the request when the rental is in state i), one per
# (kind, static checks passed, later checks passed); a request looks its array up in this table.
_TRANSITIONS = {
    f"{kind}|{int(pre)}|{int(post)}": [_next_state(kind, i, pre, post) for i in range(N_STATES)]
    for kind in ("pay", "return", "cancel", "extend") for pre in (False, True) for post in (False, True)
}


def _transition(kind: Column, pre_ok: Column, post_ok: Column) -> Column:
    """Next-state array of one request: element i is the state after it when the rental is in state i."""
    table = F.create_map(*[x for k, arr in _TRANSITIONS.items()
                           for x in (F.lit(k), F.array(*[F.lit(v) for v in arr]))])
    key = F.concat_ws("|", kind, pre_ok.cast("int").cast("string"), post_ok.cast("int").cast("string"))
    return F.element_at(table, key)


ORDER_KINDS = ("pay", "return", "cancel", "extend")


def _order_requests(ds: Dataset, commands: DataFrame, kinds) -> DataFrame:
    """Requests of the given kinds with everything that does not depend on earlier requests: the target
    rental's stored fields and the static guard results."""
    c = commands.where(F.col("kind").isin(*kinds) & F.col("reason").isNull())
    body_rental = F.col("kind").isin("pay", "return")
    c = c.select("seq", "ts", "kind", "fields",
                 F.when(body_rental, int_field("rental_id")).otherwise(F.col("path_id")).alias("rental_id"),
                 int_field("user_id").alias("_user"))
    r = ds.rentals.select("rental_id", F.col("vehicle_id").alias("_rvehicle"), F.col("renter_id").alias("_rrenter"),
                          F.col("rentalStartTime").alias("_rstart"), F.col("totalAmount").alias("_rtotal"),
                          F.col("dailyPrice").alias("_rdaily"), F.col("insurance_id").alias("_rplan"),
                          _state_index(F.col("orderStatus"), F.col("paymentStatus")).alias("_init"),
                          F.lit(True).alias("_rexists"))
    c = c.join(r, "rental_id", "left")
    vehicles = ds.vehicles.select(F.col("vehicle_id").alias("_rvehicle"), F.lit(True).alias("_vexists")).distinct()
    renters = renter_of_user(ds).select(F.col("user_id").alias("_user"), F.col("renter_id").alias("_renter"))
    c = c.join(materialize(vehicles, "vehicle-ids"), "_rvehicle", "left")
    c = c.join(materialize(renters, "renter-profiles"), "_user", "left")
    c = c.join(ds.insurances.select(F.col("insurance_id").alias("_rplan"), F.col("fee").alias("_fee")), "_rplan",
               "left")
    kind = F.col("kind")
    amount = F.trim(field("paymentAmount")).try_cast("decimal(10,2)")
    new_end = parse_iso_datetime(field("rentalEndTime"))
    owns = F.coalesce(F.col("_rexists") & (F.col("_rrenter") == F.col("_renter")), F.lit(False))
    missing_user = blank("user_id") | F.coalesce(F.trim(field("user_id")) == "0", F.lit(False))
    pre = (
        F.when(kind == "pay", F.when(F.col("_rexists").isNull(), F.lit("unknown_rental"))
               .when(amount.isNull(), F.lit("bad_amount")))
        .when(kind == "return", F.when(F.col("_rexists").isNull(), F.lit("unknown_rental"))
              .when(F.col("_vexists").isNull(), F.lit("unknown_vehicle")))
        .when(kind == "cancel", F.when(missing_user, F.lit("missing_user_id"))
              .when(F.col("_renter").isNull(), F.lit("not_renter")).when(~owns, F.lit("not_found")))
        .when(kind == "extend", F.when(blank("user_id") | blank("rentalEndTime"), F.lit("missing_fields"))
              .when(F.col("_renter").isNull(), F.lit("not_renter")).when(~owns, F.lit("not_found")))
    )
    post = F.when(kind == "extend", F.when(new_end.isNull(), F.lit("bad_time")).when(
        F.coalesce(new_end <= F.col("_rstart"), F.lit(True)), F.lit("end_before_start")))
    new_total = (F.coalesce(F.col("_rdaily"), F.lit(0)) * billed_days(F.col("_rstart"), new_end)
                 + F.coalesce(F.col("_fee"), F.lit(0))).try_cast("decimal(10,2)")
    return c.select("seq", "ts", "kind", "rental_id", "_rvehicle", "_init", "_rtotal", pre.alias("_pre"),
                    post.alias("_post"), amount.alias("_amount"), field("paymentMethod").alias("_method"),
                    field("TransactionNumber").alias("_txn"), new_end.alias("_new_end"),
                    new_total.alias("_new_total"))


def run_order_log(ds: Dataset, commands: DataFrame, kinds=ORDER_KINDS, fanout: int = 256):
    """Apply pay, return, cancel and extend requests (those of ``kinds``) in ``seq`` order through the
    order state machine. Returns (new snapshot, per-request frame with reason, new_total, extra_due and
    payment_id)."""
    c = _order_requests(ds, commands, kinds)
    c = c.withColumn("_t", _transition(F.col("kind"), F.col("_pre").isNull(), F.col("_post").isNull()))
    # Lineage is cut after each expensive step: the request frame feeds several outputs (outcomes,
    # rentals, vehicles, payments) and must not be recomputed for each.
    c = c.checkpoint()
    max_seq = c.agg(F.max("seq")).first()[0] or 0
    identity = F.array(*[F.lit(i) for i in range(N_STATES)])
    c = exclusive_scan(c, ["rental_id"], "seq", F.col("_t"), compose, identity, fanout=fanout,
                       max_order=max_seq).drop("_t")
    state = F.element_at(F.col("_prefix"), F.coalesce(F.col("_init"), F.lit(OTHER * 2)) + 1)
    o, paid = F.floor(state / 2), (state % 2) == 1
    kind = F.col("kind")
    dynamic = (F.when((kind == "return") & (o == COMPLETED), F.lit("already_completed"))
               .when((kind == "cancel") & paid, F.lit("already_paid"))
               .when((kind == "cancel") & ~o.isin(PENDING, CONFIRMED), F.lit("bad_state"))
               .when((kind == "extend") & o.isin(COMPLETED, CANCELLED), F.lit("bad_state")))
    c = c.withColumn("_was_paid", paid).withColumn(
        "_reason", F.coalesce(F.col("_pre"), dynamic, F.col("_post"))).drop("_prefix").checkpoint()
    # Extensions: what each accepted extension finds as the previous total.
    ext = c.where((kind == "extend") & F.col("_reason").isNull())
    ext = previous_value(ext, ["rental_id"], "seq", F.col("_new_total"), fanout=fanout, max_order=max_seq)
    old = F.coalesce(F.col("_prefix"), F.col("_rtotal"), F.lit(0))
    extra = F.greatest(F.lit(0), F.col("_new_total") - old).try_cast("decimal(10,2)")
    ext = ext.select("seq", extra.alias("_extra"))
    c = c.join(ext, "seq", "left")
    # New payment rows: accepted payments, and adjustments for paid totals that grew.
    adjust = (kind == "extend") & F.col("_reason").isNull() & F.col("_was_paid") & (F.col("_extra") > 0)
    pays = c.where(((kind == "pay") & F.col("_reason").isNull()) | adjust).select(
        "seq", "rental_id",
        F.when(kind == "pay", F.col("_amount")).otherwise(F.col("_extra")).alias("paymentAmount"),
        F.when(kind == "pay", F.col("_method")).otherwise(F.lit("adjustment")).alias("paymentMethod"),
        to_whole_seconds(F.col("ts")).alias("paymentTime"),
        F.when(kind == "pay", F.col("_txn")).otherwise(F.concat(
            F.lit("EXTEND-"), F.col("rental_id").cast("string"), F.lit("-"),
            epoch_seconds(F.col("ts")).cast("string"))).alias("TransactionNumber"),
        F.when(kind == "pay", F.lit("paid")).otherwise(F.lit("pending")).alias("paymentStatus"))
    pays = assign_keys(ds.payments, "payment_id", pays).checkpoint()
    c = c.join(pays.select("seq", "payment_id"), "seq", "left")
    # Last writes per rental.
    acc = c.where(F.col("_reason").isNull())
    values = {
        "orderStatus": F.when(kind == "pay", F.lit("confirmed")).when(kind == "return", F.lit("completed"))
        .when(kind == "cancel", F.lit("cancelled")),
        "paymentStatus": F.when(kind == "pay", F.lit("paid")).when(kind == "extend", F.lit("unpaid")),
        "returnTime": to_whole_seconds(F.col("ts")),
        "rentalEndTime": F.col("_new_end"),
        "totalAmount": F.col("_new_total"),
    }
    carried = {
        "orderStatus": kind.isin("pay", "return", "cancel"),
        "paymentStatus": kind.isin("pay", "extend"),
        "returnTime": kind == "return",
        "rentalEndTime": kind == "extend",
        "totalAmount": kind == "extend",
    }
    rentals = apply_last_writes(ds.rentals, "rental_id", last_accepted(acc, "rental_id", values, carried),
                                list(values))
    freed = acc.where(kind.isin("return", "cancel")).select(F.col("_rvehicle").alias("vehicle_id"))
    vehicles = free_vehicles(ds.vehicles, freed)
    return ds.replace(rentals=rentals, vehicles=vehicles).append(payments=pays.drop("seq")), c


def _basic(c: DataFrame) -> DataFrame:
    return c.select("seq", "rental_id", F.col("_reason").isNull().alias("accepted"), F.col("_reason").alias("reason"))


def apply_payments(ds: Dataset, commands: DataFrame):
    """Payments: a paid payment row per accepted request, and the rental becomes confirmed and paid
    whatever its state. Only an unknown rental or an amount that does not fit DECIMAL(10,2) rejects."""
    new, c = run_order_log(ds, commands, ("pay",))
    return new, c.select("seq", "rental_id", F.col("_reason").isNull().alias("accepted"),
                         F.col("_reason").alias("reason"), "payment_id")


def return_rentals(ds: Dataset, commands: DataFrame):
    """Returns: complete the rental, stamp returnTime and free its vehicle. Rejected for an unknown rental
    or vehicle, or a rental already completed (an earlier accepted return included)."""
    new, c = run_order_log(ds, commands, ("return",))
    return new, _basic(c)


def cancel_rentals(ds: Dataset, commands: DataFrame):
    """Cancellations by renters of their own rentals that are not exactly 'paid' and are exactly
    'pending' or 'confirmed'; the vehicle becomes available."""
    new, c = run_order_log(ds, commands, ("cancel",))
    return new, _basic(c)


def extend_rentals(ds: Dataset, commands: DataFrame):
    """Extensions: move the end, reprice with the stored daily price and the plan's current fee, reset to
    unpaid; a paid rental whose total grows gets a pending 'adjustment' payment for the difference."""
    new, c = run_order_log(ds, commands, ("extend",))
    ok = F.col("_reason").isNull()
    return new, c.select("seq", "rental_id", ok.alias("accepted"), F.col("_reason").alias("reason"),
                         F.when(ok, F.col("_new_total")).alias("new_total"),
                         F.when(ok, F.col("_extra")).alias("extra_due"))


def replay_order_log(ds: Dataset, commands: DataFrame):
    """The interleaved pay, return, cancel and extend requests applied in ``seq`` order: each request is
    judged against the state every earlier request of any of the four kinds left (a pay after a cancel
    revives the order; a cancel after a pay is already_paid)."""
    new, c = run_order_log(ds, commands, ORDER_KINDS)
    return new, c.select("seq", "kind", "rental_id", F.col("_reason").isNull().alias("accepted"),
                         F.col("_reason").alias("reason"))



REGISTER_ACCEPTED_SQL_CTE = COMMANDS_SQL_CTE + """,
r AS (SELECT seq, lower(json_extract_string(body, '$.gmail')) AS e, json_extract_string(body, '$.password') AS pw
      FROM parsed WHERE """ + valid_commands_sql("register") + """),
firsts AS (SELECT e, min(seq) AS s FROM r WHERE coalesce(pw <> '', false) AND e IS NOT NULL GROUP BY e),
taken AS (SELECT DISTINCT lower(gmail) AS e FROM users WHERE gmail IS NOT NULL),
acc AS (SELECT r.seq FROM r LEFT JOIN firsts f ON f.e = r.e
        WHERE coalesce(r.pw <> '', false)
          AND (r.e IS NULL OR (r.e NOT IN (SELECT e FROM taken) AND r.seq = f.s)))
"""

APPLY_PAYMENTS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
c AS (SELECT seq, TRY_CAST(trim(json_extract_string(body, '$.rental_id')) AS BIGINT) AS rid,
             TRY_CAST(trim(json_extract_string(body, '$.paymentAmount')) AS DECIMAL(10,2)) AS amount,
             regexp_full_match(trim(json_extract_string(body, '$.rental_id')), '[+-]?[0-9]+') AS int_id
      FROM parsed WHERE """ + valid_commands_sql("pay") + """),
r AS (SELECT c.*, CASE WHEN NOT coalesce(int_id, false) OR NOT EXISTS (SELECT 1 FROM rentals x WHERE x.rental_id = c.rid)
                       THEN 'unknown_rental' WHEN amount IS NULL THEN 'bad_amount' END AS reason FROM c),
a AS (SELECT seq, (SELECT coalesce(max(payment_id), 0) FROM payments) + row_number() OVER (ORDER BY seq) AS pid
      FROM r WHERE reason IS NULL)
SELECT r.seq, CASE WHEN coalesce(int_id, false) THEN r.rid END AS rental_id, r.reason IS NULL, r.reason, a.pid
FROM r LEFT JOIN a USING (seq)
"""

RETURN_RENTALS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
c AS (SELECT seq, CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.rental_id')), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(json_extract_string(body, '$.rental_id')) AS BIGINT) END AS rid
      FROM parsed WHERE """ + valid_commands_sql("return") + """),
s AS (SELECT c.seq, c.rid, x.rental_id IS NOT NULL AS known,
             EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = x.vehicle_id) AS has_vehicle,
             coalesce(x.orderStatus = 'completed', false) AS done
      FROM c LEFT JOIN rentals x ON x.rental_id = c.rid),
o AS (SELECT *, row_number() OVER (PARTITION BY rid, known AND has_vehicle ORDER BY seq) AS k FROM s)
SELECT seq, rid AS rental_id,
       CASE WHEN NOT known THEN 'unknown_rental' WHEN NOT has_vehicle THEN 'unknown_vehicle'
            WHEN done OR k > 1 THEN 'already_completed' END IS NULL AS accepted,
       CASE WHEN NOT known THEN 'unknown_rental' WHEN NOT has_vehicle THEN 'unknown_vehicle'
            WHEN done OR k > 1 THEN 'already_completed' END AS reason
FROM o
"""

REGISTER_USERS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
r AS (SELECT seq, lower(json_extract_string(body, '$.gmail')) AS e, json_extract_string(body, '$.password') AS pw,
             json_extract_string(body, '$.userType') AS t
      FROM parsed WHERE """ + valid_commands_sql("register") + """),
firsts AS (SELECT e, min(seq) AS s FROM r WHERE coalesce(pw <> '', false) AND e IS NOT NULL GROUP BY e),
taken AS (SELECT DISTINCT lower(gmail) AS e FROM users WHERE gmail IS NOT NULL),
o AS (SELECT r.*, CASE WHEN r.e IN (SELECT e FROM taken) OR coalesce(r.seq > f.s, false) THEN 'email_taken'
                       WHEN NOT coalesce(r.pw <> '', false) THEN 'missing_password' END AS reason
      FROM r LEFT JOIN firsts f ON f.e = r.e),
u AS (SELECT seq, t, (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS uid
      FROM o WHERE reason IS NULL),
p AS (SELECT seq, (SELECT coalesce(max(renter_id), 0) FROM renters) + row_number() OVER (ORDER BY seq) AS pid
      FROM u WHERE t = 'renter'
      UNION ALL
      SELECT seq, (SELECT coalesce(max(owner_id), 0) FROM owners) + row_number() OVER (ORDER BY seq)
      FROM u WHERE t = 'owner')
SELECT o.seq, o.reason IS NULL, o.reason, u.uid, p.pid
FROM o LEFT JOIN u USING (seq) LEFT JOIN p USING (seq)
"""

CREATE_VEHICLES_SQL = "WITH " + COMMANDS_SQL_CTE + """,
c AS (SELECT seq, CAST(regexp_extract(route, '^/owner/([0-9]+)', 1) AS BIGINT) AS u,
             json_extract_string(body, '$.carType') AS car, json_extract_string(body, '$.lisenceNum') AS plate,
             trim(json_extract_string(body, '$.year')) AS y, trim(json_extract_string(body, '$.seatNum')) AS n,
             json_extract_string(body, '$.dailyPrice') AS price, json_extract_string(body, '$.location') AS loc
      FROM parsed WHERE """ + valid_commands_sql("create_vehicle") + """),
o AS (SELECT user_id, min(owner_id) AS owner_id FROM owners WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT c.seq, o.owner_id,
        CASE WHEN o.owner_id IS NULL THEN 'not_owner'
             WHEN car IS NULL OR car = '' THEN 'missing_carType'
             WHEN plate IS NULL OR plate = '' THEN 'missing_lisenceNum'
             WHEN y IS NULL OR y = '' THEN 'missing_year'
             WHEN n IS NULL OR n = '' THEN 'missing_seatNum'
             WHEN price IS NULL OR price = '' THEN 'missing_dailyPrice'
             WHEN loc IS NULL OR loc = '' THEN 'missing_location'
             WHEN NOT coalesce(regexp_full_match(y, '[+-]?[0-9]+') AND TRY_CAST(y AS INTEGER) IS NOT NULL, false)
               OR NOT coalesce(regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS INTEGER) IS NOT NULL, false)
               OR TRY_CAST(trim(price) AS DECIMAL(10,2)) IS NULL THEN 'bad_number' END AS reason
      FROM c LEFT JOIN o ON o.user_id = c.u),
a AS (SELECT seq, (SELECT coalesce(max(vehicle_id), 0) FROM vehicles) + row_number() OVER (ORDER BY seq) AS vid
      FROM r WHERE reason IS NULL)
SELECT r.seq, r.reason IS NULL, r.reason, a.vid, r.owner_id FROM r LEFT JOIN a USING (seq)
"""

CANCEL_RENTALS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
c AS (SELECT seq, CAST(regexp_extract(route, '/rental/([0-9]+)/cancel', 1) AS BIGINT) AS rid,
             json_extract_string(body, '$.user_id') AS uraw
      FROM parsed WHERE """ + valid_commands_sql("cancel") + """),
rp AS (SELECT user_id, min(renter_id) AS renter_id FROM renters WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT c.seq, c.rid, rp.renter_id, x.rental_id IS NOT NULL AND x.renter_id = rp.renter_id AS owns,
             coalesce(x.paymentStatus = 'paid', false) AS paid,
             coalesce(x.orderStatus IN ('pending', 'confirmed'), false) AS open,
             uraw IS NULL OR uraw = '' OR trim(uraw) = '0' AS missing
      FROM c LEFT JOIN rp ON rp.user_id = CASE WHEN regexp_full_match(trim(c.uraw), '[+-]?[0-9]+')
                                               THEN TRY_CAST(trim(c.uraw) AS BIGINT) END
      LEFT JOIN rentals x ON x.rental_id = c.rid),
g AS (SELECT *, CASE WHEN missing THEN 'missing_user_id' WHEN renter_id IS NULL THEN 'not_renter'
                     WHEN NOT coalesce(owns, false) THEN 'not_found' WHEN paid THEN 'already_paid' END AS pre FROM s),
w AS (SELECT *, row_number() OVER (PARTITION BY rid, pre IS NULL ORDER BY seq) AS k FROM g)
SELECT seq, rid,
       coalesce(pre, CASE WHEN NOT open OR k > 1 THEN 'bad_state' END) IS NULL,
       coalesce(pre, CASE WHEN NOT open OR k > 1 THEN 'bad_state' END)
FROM w
"""


def _int_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN TRY_CAST(trim({text}) AS BIGINT) END"


_RENTER_SQL = "rp AS (SELECT user_id, min(renter_id) AS renter_id FROM renters WHERE user_id IS NOT NULL GROUP BY user_id)"

BOOK_RENTALS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
""" + _RENTER_SQL + """,
c AS (SELECT seq, """ + _int_sql("json_extract_string(body, '$.vehicle_id')") + """ AS v,
             """ + _int_sql("json_extract_string(body, '$.user_id')") + """ AS u,
             """ + _int_sql("json_extract_string(body, '$.insurance_id')") + """ AS plan,
             """ + iso_datetime_sql("json_extract_string(body, '$.rentalStartTime')") + """ AS s,
             """ + iso_datetime_sql("json_extract_string(body, '$.rentalEndTime')") + """ AS e
      FROM parsed WHERE """ + valid_commands_sql("book") + """),
j AS (SELECT c.*, rp.renter_id, x.vehicle_id IS NOT NULL AS vexists,
             coalesce(lower(x.status) = 'available', false) AS avail, x.dailyPrice AS price,
             i.insurance_id IS NOT NULL AS pexists, i.fee, coalesce(c.plan <> 0, false) AS wants
      FROM c LEFT JOIN rp ON rp.user_id = c.u LEFT JOIN vehicles x ON x.vehicle_id = c.v
      LEFT JOIN insurances i ON i.insurance_id = c.plan),
g AS (SELECT *, CASE WHEN renter_id IS NULL THEN 'not_renter' WHEN NOT vexists THEN 'unknown_vehicle' END AS pre,
             CASE WHEN s IS NULL OR e IS NULL THEN 'bad_time' WHEN wants AND NOT pexists THEN 'unknown_insurance' END
               AS post
      FROM j),
w AS (SELECT v, min(seq) AS won FROM g WHERE pre IS NULL AND post IS NULL AND avail GROUP BY v),
r AS (SELECT g.*, coalesce(pre, CASE WHEN NOT avail OR coalesce(g.seq > w.won, false) THEN 'vehicle_unavailable' END,
                           post) AS reason
      FROM g LEFT JOIN w USING (v)),
a AS (SELECT seq, (SELECT coalesce(max(rental_id), 0) FROM rentals) + row_number() OVER (ORDER BY seq) AS rid
      FROM r WHERE reason IS NULL)
SELECT r.seq, r.reason IS NULL, r.reason, a.rid,
       CASE WHEN r.reason IS NULL THEN TRY_CAST(price * greatest(1, floor(date_diff('second', s, e) / 86400))
            + CASE WHEN wants THEN coalesce(fee, 0) ELSE 0 END AS DECIMAL(10,2)) END
FROM r LEFT JOIN a USING (seq)
"""

EXTEND_RENTALS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
""" + _RENTER_SQL + """,
c AS (SELECT seq, CAST(regexp_extract(route, '/rental/([0-9]+)/extend', 1) AS BIGINT) AS rid,
             json_extract_string(body, '$.user_id') AS uraw, json_extract_string(body, '$.rentalEndTime') AS eraw,
             """ + iso_datetime_sql("json_extract_string(body, '$.rentalEndTime')") + """ AS ne
      FROM parsed WHERE """ + valid_commands_sql("extend") + """),
j AS (SELECT c.*, rp.renter_id, x.rental_id AS known, x.renter_id AS owner_renter, x.orderStatus, x.rentalStartTime,
             x.dailyPrice, x.totalAmount, i.fee
      FROM c LEFT JOIN rp ON rp.user_id = """ + _int_sql("c.uraw") + """
      LEFT JOIN rentals x ON x.rental_id = c.rid LEFT JOIN insurances i ON i.insurance_id = x.insurance_id),
g AS (SELECT *,
        CASE WHEN uraw IS NULL OR uraw = '' OR eraw IS NULL OR eraw = '' THEN 'missing_fields'
             WHEN renter_id IS NULL THEN 'not_renter'
             WHEN NOT coalesce(known IS NOT NULL AND owner_renter = renter_id, false) THEN 'not_found'
             WHEN orderStatus IN ('completed', 'cancelled') THEN 'bad_state'
             WHEN ne IS NULL THEN 'bad_time'
             WHEN NOT coalesce(ne > rentalStartTime, false) THEN 'end_before_start' END AS reason,
        TRY_CAST(coalesce(dailyPrice, 0) * greatest(1, floor(date_diff('second', rentalStartTime, ne) / 86400))
                 + coalesce(fee, 0) AS DECIMAL(10,2)) AS nt
      FROM j),
a AS (SELECT seq, nt, lag(nt) OVER (PARTITION BY rid ORDER BY seq) AS prev, totalAmount FROM g WHERE reason IS NULL)
SELECT g.seq, g.rid, g.reason IS NULL, g.reason, a.nt,
       CASE WHEN g.reason IS NULL THEN TRY_CAST(greatest(0, a.nt - coalesce(a.prev, a.totalAmount, 0)) AS DECIMAL(10,2))
       END
FROM g LEFT JOIN a USING (seq)
"""


def _order_class_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ('pending', 'confirmed', 'completed', 'cancelled') THEN {c} ELSE 'other' END"


_REASON_STEP = """CASE WHEN c.pre IS NOT NULL THEN c.pre
            WHEN c.kind = 'return' AND w.o = 'completed' THEN 'already_completed'
            WHEN c.kind = 'cancel' AND w.paid THEN 'already_paid'
            WHEN c.kind = 'cancel' AND w.o NOT IN ('pending', 'confirmed') THEN 'bad_state'
            WHEN c.kind = 'extend' AND w.o IN ('completed', 'cancelled') THEN 'bad_state'
            WHEN c.kind = 'extend' THEN c.post END"""

REPLAY_ORDER_LOG_SQL = "WITH RECURSIVE " + COMMANDS_SQL_CTE + """,
""" + _RENTER_SQL + """,
c0 AS (SELECT seq, kind, body,
              CASE WHEN kind IN ('pay', 'return') THEN """ + _int_sql("json_extract_string(body, '$.rental_id')") + """
                   ELSE CAST(regexp_extract(route, '/rental/([0-9]+)/', 1) AS BIGINT) END AS rid,
              json_extract_string(body, '$.user_id') AS uraw, json_extract_string(body, '$.rentalEndTime') AS eraw,
              """ + iso_datetime_sql("json_extract_string(body, '$.rentalEndTime')") + """ AS ne
       FROM parsed
       WHERE (""" + valid_commands_sql("pay") + """) OR (""" + valid_commands_sql("return") + """)
          OR (""" + valid_commands_sql("cancel") + """) OR (""" + valid_commands_sql("extend") + """)),
c1 AS (SELECT c0.*, x.rental_id IS NOT NULL AS known, x.renter_id AS rrenter, x.rentalStartTime AS rstart,
              EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = x.vehicle_id) AS has_vehicle, rp.renter_id
       FROM c0 LEFT JOIN rentals x ON x.rental_id = c0.rid
       LEFT JOIN rp ON rp.user_id = """ + _int_sql("c0.uraw") + """),
statics AS (
  SELECT seq, kind, rid, known,
    CASE
      WHEN kind = 'pay' THEN CASE WHEN NOT known THEN 'unknown_rental'
           WHEN TRY_CAST(trim(json_extract_string(body, '$.paymentAmount')) AS DECIMAL(10,2)) IS NULL THEN 'bad_amount' END
      WHEN kind = 'return' THEN CASE WHEN NOT known THEN 'unknown_rental' WHEN NOT has_vehicle THEN 'unknown_vehicle' END
      WHEN kind = 'cancel' THEN CASE WHEN uraw IS NULL OR uraw = '' OR trim(uraw) = '0' THEN 'missing_user_id'
           WHEN renter_id IS NULL THEN 'not_renter' WHEN NOT coalesce(known AND rrenter = renter_id, false)
           THEN 'not_found' END
      ELSE CASE WHEN uraw IS NULL OR uraw = '' OR eraw IS NULL OR eraw = '' THEN 'missing_fields'
           WHEN renter_id IS NULL THEN 'not_renter' WHEN NOT coalesce(known AND rrenter = renter_id, false)
           THEN 'not_found' END
    END AS pre,
    CASE WHEN ne IS NULL THEN 'bad_time' WHEN NOT coalesce(ne > rstart, false) THEN 'end_before_start' END AS post
  FROM c1),
steps AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY seq) AS k FROM statics WHERE known),
walk(rid, k, o, paid, seq, reason) AS (
  SELECT x.rental_id, 0, """ + _order_class_sql("x.orderStatus") + """, coalesce(x.paymentStatus = 'paid', false),
         NULL::BIGINT, NULL::VARCHAR
  FROM rentals x WHERE x.rental_id IN (SELECT rid FROM steps)
  UNION ALL
  SELECT w.rid, w.k + 1,
         CASE WHEN (""" + _REASON_STEP + """) IS NULL THEN
              CASE c.kind WHEN 'pay' THEN 'confirmed' WHEN 'return' THEN 'completed' WHEN 'cancel' THEN 'cancelled'
                   ELSE w.o END ELSE w.o END,
         CASE WHEN (""" + _REASON_STEP + """) IS NULL THEN
              CASE c.kind WHEN 'pay' THEN true WHEN 'extend' THEN false ELSE w.paid END ELSE w.paid END,
         c.seq, """ + _REASON_STEP + """
  FROM walk w JOIN steps c ON c.rid = w.rid AND c.k = w.k + 1)
SELECT s.seq, s.kind, s.rid, coalesce(w.reason, s.pre) IS NULL AS accepted, coalesce(w.reason, s.pre) AS reason
FROM statics s LEFT JOIN walk w ON w.seq = s.seq
"""


DELETE_USERS_SQL = "WITH RECURSIVE " + COMMANDS_SQL_CTE + """,
d AS (SELECT seq, CAST(regexp_extract(route, '/admin/users/([0-9]+)', 1) AS BIGINT) AS uid,
             row_number() OVER (ORDER BY seq) AS k
      FROM parsed WHERE """ + valid_commands_sql("delete_user") + """),
u AS (SELECT user_id, max(userType) AS t, count(*) AS n FROM users GROUP BY user_id),
nr AS (SELECT user_id, count(*) AS n FROM renters WHERE user_id IS NOT NULL GROUP BY user_id),
no AS (SELECT user_id, count(*) AS n FROM owners WHERE user_id IS NOT NULL GROUP BY user_id),
linked AS (SELECT rental_id FROM payments UNION SELECT rental_id FROM rental_insurances),
mine AS (SELECT rt.user_id, count(*) AS n, count(*) FILTER (WHERE x.rental_id IN (SELECT rental_id FROM linked)) AS l
         FROM rentals x JOIN renters rt ON rt.renter_id = x.renter_id WHERE rt.user_id IS NOT NULL GROUP BY rt.user_id),
fleet AS (SELECT o.user_id, count(*) AS n FROM owners o JOIN vehicles v ON v.owner_id = o.owner_id
          WHERE o.user_id IS NOT NULL GROUP BY o.user_id),
held AS (SELECT o.user_id, list(rt.user_id) AS renter_users
         FROM owners o JOIN vehicles v ON v.owner_id = o.owner_id JOIN rentals x ON x.vehicle_id = v.vehicle_id
         LEFT JOIN renters rt ON rt.renter_id = x.renter_id
         WHERE o.user_id IS NOT NULL GROUP BY o.user_id),
info AS (SELECT d.seq, d.k, d.uid, u.t, u.n AS urows, coalesce(nr.n, 0) AS nr, coalesce(no.n, 0) AS no,
                coalesce(mine.n, 0) AS nrent, coalesce(mine.l, 0) AS nlinked, coalesce(fleet.n, 0) AS nveh,
                coalesce(held.renter_users, []) AS holders
         FROM d LEFT JOIN u ON u.user_id = d.uid LEFT JOIN nr ON nr.user_id = d.uid LEFT JOIN no ON no.user_id = d.uid
         LEFT JOIN mine ON mine.user_id = d.uid LEFT JOIN fleet ON fleet.user_id = d.uid
         LEFT JOIN held ON held.user_id = d.uid),
walk(k, seq, uid, reason, removed, deleted) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR, 0::BIGINT, []::BIGINT[]
  UNION ALL
  SELECT k, seq, uid, reason, CASE WHEN reason IS NULL THEN removed ELSE 0 END,
         CASE WHEN reason IS NULL THEN list_append(deleted, uid) ELSE deleted END
  FROM (SELECT i.k, i.seq, i.uid, w.deleted,
          CASE WHEN i.urows IS NULL OR list_contains(w.deleted, i.uid) THEN 'unknown_user'
               WHEN i.t = 'renter' AND (i.nlinked > 0 OR i.no > 0) THEN 'has_dependents'
               WHEN i.t = 'owner' AND (i.nr > 0 OR len(list_filter(i.holders,
                    lambda h: h IS NULL OR NOT list_contains(w.deleted, h))) > 0) THEN 'has_dependents'
               WHEN coalesce(i.t NOT IN ('renter', 'owner'), true) AND (i.nr > 0 OR i.no > 0) THEN 'has_dependents'
          END AS reason,
          CASE WHEN i.t = 'renter' THEN i.nrent + i.nr WHEN i.t = 'owner' THEN i.nveh + i.no ELSE 0 END
            + coalesce(i.urows, 0) AS removed
        FROM walk w JOIN info i ON i.k = w.k + 1) step)
SELECT seq, uid, reason IS NULL, reason, removed FROM walk WHERE k > 0
"""


# Output columns of the statements above, named as the jobs name them.
APPLY_PAYMENTS_SQL = named_columns(APPLY_PAYMENTS_SQL, 'seq', 'rental_id', 'accepted', 'reason', 'payment_id')
BOOK_RENTALS_SQL = named_columns(BOOK_RENTALS_SQL, 'seq', 'accepted', 'reason', 'rental_id', 'totalAmount')
CANCEL_RENTALS_SQL = named_columns(CANCEL_RENTALS_SQL, 'seq', 'rental_id', 'accepted', 'reason')
CREATE_VEHICLES_SQL = named_columns(CREATE_VEHICLES_SQL, 'seq', 'accepted', 'reason', 'vehicle_id', 'owner_id')
DELETE_USERS_SQL = named_columns(DELETE_USERS_SQL, 'seq', 'user_id', 'accepted', 'reason', 'removed_rows')
EXTEND_RENTALS_SQL = named_columns(EXTEND_RENTALS_SQL, 'seq', 'rental_id', 'accepted', 'reason', 'new_total', 'extra_due')
REGISTER_USERS_SQL = named_columns(REGISTER_USERS_SQL, 'seq', 'accepted', 'reason', 'user_id', 'profile_id')
REPLAY_ORDER_LOG_SQL = named_columns(REPLAY_ORDER_LOG_SQL, 'seq', 'kind', 'rental_id', 'accepted', 'reason')
