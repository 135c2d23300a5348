"""The raw write-request log as typed commands.

Each log row is one HTTP write request (method, route with ids, JSON body) at position ``seq``. Parsing
names the request's kind from its method and route, pulls the ids out of the route, and turns the body
into a ``map<string,string>`` that keeps an absent key apart from an explicit null. A request that cannot
be applied (unknown route, a body that is not a JSON object, a missing required field) carries a reason
and is quarantined. A request delivered twice (same ``seq``) counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (method, route pattern, kind); ids in routes are integers.
ROUTES = [
    ("POST", r"^/register$", "register"),
    ("POST", r"^/rent$", "book"),
    ("POST", r"^/pay$", "pay"),
    ("POST", r"^/return$", "return"),
    ("POST", r"^/rental/\d+/cancel$", "cancel"),
    ("POST", r"^/rental/\d+/extend$", "extend"),
    ("POST", r"^/owner/\d+/vehicles$", "create_vehicle"),
    ("PUT", r"^/owner/\d+/vehicles/\d+$", "patch_vehicle"),
    ("PUT", r"^/admin/vehicles/\d+/status$", "set_vehicle_status"),
    ("PUT", r"^/admin/vehicles/\d+/verification$", "set_vehicle_verification"),
    ("PUT", r"^/admin/owners/\d+/verification$", "set_owner_verification"),
    ("PUT", r"^/admin/users/\d+/status$", "set_user_status"),
    ("PUT", r"^/admin/users/\d+/password$", "set_password"),
    ("PUT", r"^/admin/rentals/\d+$", "patch_rental"),
    ("PUT", r"^/admin/rentals/\d+/status$", "set_rental_status"),
    ("DELETE", r"^/admin/users/\d+$", "delete_user"),
]

# Fields a request must carry, checked in this order; the first absent one is the reason.
REQUIRED_FIELDS = {
    "register": ["userType", "name", "gmail", "identityNo", "address"],
    "book": ["vehicle_id", "user_id", "rentalStartTime", "rentalEndTime", "pickupLocation", "dropoffLocation"],
    "pay": ["rental_id", "paymentAmount", "paymentMethod", "TransactionNumber"],
    "return": ["rental_id"],
}

_TEXT = r'"(?:[^"\\]++|\\.)*+"'


def _nested(depth: int) -> str:
    """The pattern of a JSON array or object that holds others up to ``depth`` levels deep."""
    return rf'[\[{{](?:[^"\[\]{{}}]++|{_TEXT}{"|" + _nested(depth - 1) if depth else ""})*+[\]}}]'


# A JSON number right after a key, quoted so that the map keeps its text exactly as sent. Other strings and nested
# values are matched whole, so that nothing inside them looks like a key.
_BARE_NUMBER = (r'(")((?:[^"\\]++|\\.)*+"\s*:\s*)(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
                rf'|({_TEXT}|(?<=:\s{{0,9}}){_nested(6)})')

COMMAND_COLUMNS = ["seq", "ts", "kind", "path_id", "path_user_id", "fields", "reason"]


def _template(pattern: str) -> str:
    return pattern.strip("^$").replace(r"\d+", "{id}")


# "METHOD /path/{id}/..." -> kind, looked up in one map instead of testing every pattern.
_KIND_BY_TEMPLATE = {f"{m} {_template(p)}": k for m, p, k in ROUTES}


def _kind(method: Column, route: Column) -> Column:
    """The request kind: the route with each all-digit segment replaced by {id}, looked up with the
    method; anything else is unknown."""
    template = F.regexp_replace(route, r"/\d+(?=/|$)", "/{id}")
    table = F.create_map(*[F.lit(x) for kv in _KIND_BY_TEMPLATE.items() for x in kv])
    return F.coalesce(F.element_at(table, F.concat(method, F.lit(" "), template)), F.lit("unknown"))


def parse_body(body: Column) -> Column:
    """Top-level keys of a JSON object body with their values as text (strings unquoted, numbers as sent,
    explicit null as NULL); NULL when the body is not a JSON object."""
    quoted = F.regexp_replace(body, _BARE_NUMBER, "$1$2$1$3$1$4")
    # As the one element of an array, so that text after the closing brace makes it malformed.
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def read_commands(log: DataFrame) -> DataFrame:
    """Typed commands, one row per distinct ``seq``: kind, route ids, body fields and a reason (NULL when
    the request can be applied).

    Repeated deliveries are whole-row copies, so a batch read drops them with a hash aggregate over the
    row; a stream keeps the seen ``seq`` values in its state store instead."""
    log = log.dropDuplicates(["seq"]) if log.isStreaming else log.distinct()
    method, route = F.upper(F.trim(F.col("method"))), F.col("route")
    # Kind and parsed body are computed once, in their own projection, and only referenced afterwards.
    step = log.select(
        "seq", F.col("ts").cast("timestamp_ntz").alias("ts"), _kind(method, route).alias("kind"),
        F.regexp_extract(route, r"(\d+)\D*$", 1).try_cast("bigint").alias("path_id"),
        F.regexp_extract(route, r"^/owner/(\d+)", 1).try_cast("bigint").alias("path_user_id"),
        parse_body(F.col("body")).alias("_parsed"),
    )
    fields = F.when(F.col("_parsed").isNotNull(), F.col("_parsed")).when(
        F.col("kind") == "delete_user", F.create_map().cast("map<string,string>"))
    step = step.select("seq", "ts", "kind", "path_id", "path_user_id", fields.alias("fields"))
    missing = F.lit(None).cast("string")
    for k, names in reversed(list(REQUIRED_FIELDS.items())):
        first = F.lit(None).cast("string")
        for name in reversed(names):
            first = F.when(~F.map_contains_key(F.col("fields"), F.lit(name)), F.lit("missing_" + name)).otherwise(first)
        missing = F.when(F.col("kind") == k, first).otherwise(missing)
    reason = (
        F.when(F.col("kind") == "unknown", F.lit("unknown_route"))
        .when(F.col("fields").isNull(), F.lit("bad_json"))
        .otherwise(missing)
    )
    return step.withColumn("reason", reason).select(*COMMAND_COLUMNS)


def valid_commands(commands: DataFrame, kind: str) -> DataFrame:
    """Commands of one kind that parsed without a reason."""
    return commands.where((F.col("kind") == kind) & F.col("reason").isNull())


def split_commands(commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) commands."""
    return commands.where(F.col("reason").isNull()), commands.where(F.col("reason").isNotNull())


# Typed access to body fields.

def field(name: str) -> Column:
    """The field's text, NULL when absent or explicitly null."""
    return F.element_at(F.col("fields"), F.lit(name))


def has(name: str) -> Column:
    """Whether the body carries the key, even with a null value."""
    return F.coalesce(F.map_contains_key(F.col("fields"), F.lit(name)), F.lit(False))


def blank(name: str) -> Column:
    """Absent, null or empty."""
    return F.coalesce(field(name) == "", F.lit(True))


def int_field(name: str) -> Column:
    """The field as a whole number, NULL unless it is integer text."""
    t = F.trim(field(name))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))


def money_field(name: str) -> Column:
    """The field as DECIMAL(10,2), NULL when it is not a number or does not fit."""
    return F.trim(field(name)).try_cast("decimal(10,2)")


def _kind_sql() -> str:
    whens = "\n".join(
        f"      WHEN upper(trim(method)) = '{m}' AND regexp_full_match(route, '{p.strip('^$')}') THEN '{k}'"
        for m, p, k in ROUTES)
    return f"CASE\n{whens}\n      ELSE 'unknown' END"


# DuckDB building block: distinct requests with their kind and whether the body is a JSON object.
COMMANDS_SQL_CTE = f"""
log AS (SELECT DISTINCT * FROM command_log),
typed AS (SELECT seq, ts, method, route, body, {_kind_sql()} AS kind FROM log),
parsed AS (SELECT *, coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END::JSON)
                  = 'OBJECT', false) AS is_object FROM typed)
"""


def valid_commands_sql(kind: str) -> str:
    """DuckDB condition selecting the requests of ``kind`` that parse without a reason."""
    required = " AND ".join(f"json_exists(body, '$.{f}')" for f in REQUIRED_FIELDS.get(kind, [])) or "true"
    # A DELETE carries no body, so it needs no JSON object.
    body_ok = "true" if kind == "delete_user" else "is_object"
    return f"kind = '{kind}' AND {body_ok} AND {required}"


def _missing_sql() -> str:
    whens = []
    for kind, names in REQUIRED_FIELDS.items():
        for name in names:
            whens.append(f"WHEN kind = '{kind}' AND NOT json_exists(body, '$.{name}') THEN 'missing_{name}'")
    return "\n       ".join(whens)


READ_COMMANDS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
f AS (SELECT seq, ts, kind, body, is_object,
             CAST(nullif(regexp_extract(route, '([0-9]+)[^0-9]*$', 1), '') AS BIGINT) AS path_id,
             CAST(nullif(regexp_extract(route, '^/owner/([0-9]+)', 1), '') AS BIGINT) AS path_user_id,
             CASE WHEN is_object THEN map_from_entries(list_transform(json_keys(body),
                       lambda k: {'key': k, 'value': json_extract_string(body, '$."' || k || '"')}))
                  WHEN kind = 'delete_user' THEN MAP {}::MAP(VARCHAR, VARCHAR) END AS fields
      FROM parsed)
SELECT seq, ts, kind, path_id, path_user_id, fields,
  CASE WHEN kind = 'unknown' THEN 'unknown_route' WHEN fields IS NULL THEN 'bad_json'
       """ + _missing_sql() + """ END AS reason
FROM f
"""
