"""Data quality: form checks on logged requests, and the table constraints report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.sqltext import named_columns
from fleetspark import schema
from fleetspark.dataset import Dataset
from fleetspark.functions.text import strip
from fleetspark.plans.outputs import materialize
from fleetspark.sources.commands import COMMANDS_SQL_CTE, field, has, valid_commands, valid_commands_sql

# An address shaped like local@domain.tld: one '@', no white space, a dot after the '@' with text around it.
EMAIL_SHAPE = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"

# A price as people write it; a cast alone would also take NaN, Infinity and hexadecimal or suffixed numbers.
PRICE_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _errors(*checks: tuple[Column, str]) -> Column:
    """Array of the names of failed checks, in order."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for failed, name in checks]))


def validate_registrations(commands: DataFrame) -> DataFrame:
    """Registration form rules for each valid register request; every failed rule is reported, in order."""
    c = valid_commands(commands, "register")
    name, address, ident = strip(field("name")), strip(field("address")), strip(field("identityNo"))
    errors = _errors(
        (F.coalesce(field("userType") == "", F.lit(True)), "type_required"),
        (F.coalesce(ident == "", F.lit(True)), "identity_required"),
        (F.coalesce(F.length(name) < 2, F.lit(True)), "name_too_short"),
        (F.coalesce(F.length(address) < 5, F.lit(True)), "address_too_short"),
        (~F.coalesce(field("gmail").rlike(EMAIL_SHAPE), F.lit(False)), "bad_email"),
    )
    return c.select("seq", errors.alias("errors")).withColumn("valid", F.size("errors") == 0)


def validate_vehicles(commands: DataFrame) -> DataFrame:
    """Clean and check vehicle listing requests: text trimmed, blank photo or description NULL, and the
    failed rules in order."""
    c = valid_commands(commands, "create_vehicle")
    text = {n: strip(field(n)) for n in ["carType", "lisenceNum", "location", "photoURL", "description"]}

    def positive_int(n: str) -> Column:
        t = F.trim(field(n))
        v = F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))
        return F.coalesce(v != 0, F.lit(False))

    errors = _errors(
        (F.coalesce(text["carType"] == "", F.lit(True)), "missing_carType"),
        (F.coalesce(text["lisenceNum"] == "", F.lit(True)), "missing_lisenceNum"),
        (F.coalesce(text["location"] == "", F.lit(True)), "missing_location"),
        (~positive_int("year"), "missing_year"),
        (~positive_int("seatNum"), "missing_seatNum"),
        (~F.coalesce(F.trim(field("dailyPrice")).rlike(PRICE_SHAPE), F.lit(False)) | ~has("dailyPrice"), "bad_price"),
    )
    return c.select(
        "seq", text["carType"].alias("carType"), text["lisenceNum"].alias("lisenceNum"),
        text["location"].alias("location"),
        F.when(F.length(text["photoURL"]) > 0, text["photoURL"]).alias("photoURL"),
        F.when(F.length(text["description"]) > 0, text["description"]).alias("description"),
        errors.alias("errors"),
    ).withColumn("valid", F.size("errors") == 0)


def key_text(table: str) -> Column:
    """A row's key as text, the parts of a longer one joined by a colon."""
    keys = schema.KEYS[table]
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws(":", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def _references(ds: Dataset, table: str) -> DataFrame:
    """Each non-NULL foreign key of each row of a table, with the rule that it breaks if its parent is missing."""
    keys = F.explode(F.array(*(
        F.struct(F.lit("orphan_" + column).alias("rule"), F.lit(parent).alias("parent"), F.col(column).alias("value"))
        for child, column, parent, _ in schema.FOREIGN_KEYS if child == table)))
    return ds.table(table).select(F.lit(table).alias("table_name"), key_text(table).alias("key_value"), keys.alias("k")).select(
        "table_name", "key_value", "k.*").where("value IS NOT NULL")


def references(ds: Dataset) -> DataFrame:
    """All non-NULL foreign keys: table_name, key_value, rule, parent, value."""
    return reduce(DataFrame.unionAll, [_references(ds, table) for table in dict.fromkeys(k[0] for k in schema.FOREIGN_KEYS)])


def missing_parents(ds: Dataset) -> DataFrame:
    """parent and value of foreign keys that match no row, written out so that Spark knows how few they are."""
    held = reduce(DataFrame.unionAll, [ds.table(parent).select(F.lit(parent).alias("parent"), F.col(key).alias("value"))
                                       for parent, key in dict.fromkeys(k[2:] for k in schema.FOREIGN_KEYS)])
    return materialize(references(ds).select("parent", "value").distinct().join(held, ["parent", "value"], "left_anti"), "orphans")


def _has_key(table: str) -> Column:
    return reduce(Column.__and__, [F.col(k).isNotNull() for k in schema.KEYS[table]])


def row_rules(table: str) -> list[tuple[Column, str]]:
    """The rules that a row of a table breaks or keeps by itself, each true where it is broken."""
    rules = [(~_has_key(table), "null_key")]
    rules += [(F.col(c).isNull(), "null_" + c) for t, c in schema.NOT_NULL if t == table]
    return rules + [(F.coalesce(F.length(c) > n, F.lit(False)), f"too_long_{c}")
                    for c, n in schema.VARCHAR_LENGTHS.get(table, {}).items()]


def check_constraints(ds: Dataset) -> DataFrame:
    """One row (table_name, key_value, rule) per violated constraint of the relational schema: duplicate or
    NULL keys, orphaned non-NULL foreign keys, NULL in a NOT NULL column, and text longer than its declared
    length. Empty for a clean snapshot.

    Orphans are found on the distinct foreign-key values of all tables at once (partial aggregation removes skew
    from hot keys). The values without a parent are written out before the rows are looked up by them, so Spark
    knows how few they are, or else can split a value that many rows hold.
    """
    parts: list[DataFrame] = []

    def violations(table: str, df: DataFrame, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), key_text(table).alias("key_value"),
                         F.lit(rule).alias("rule"))

    for table, keys in schema.KEYS.items():
        df = ds.table(table)
        dup = df.where(_has_key(table)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(violations(table, dup, "duplicate_key"))
        # Row-level rules of one table in a single scan: an array of the rules each row breaks.
        broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for cond, rule in row_rules(table)]))
        by_row = df.where(F.size(broken) > 0).select(
            F.lit(table).alias("table_name"), key_text(table).alias("key_value"), F.explode(broken).alias("rule"))
        parts.append(by_row)
    used, orphans = references(ds), missing_parents(ds)
    parts.append(used.join(orphans, ["parent", "value"], "left_semi").select("table_name", "key_value", "rule"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _check_constraints_sql() -> str:
    q = []
    for table, keys in schema.KEYS.items():
        kt = f"CAST({keys[0]} AS VARCHAR)" if len(keys) == 1 else \
            " || ':' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
        nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        q.append(f"SELECT '{table}', {kt}, 'duplicate_key' FROM {table} WHERE {nn} GROUP BY {', '.join(keys)} "
                 f"HAVING count(*) > 1")
        q.append(f"SELECT '{table}', {kt}, 'null_key' FROM {table} WHERE " + " OR ".join(f"{k} IS NULL" for k in keys))
    for table, column, parent, pk in schema.FOREIGN_KEYS:
        keys = schema.KEYS[table]
        kt = f"CAST(c.{keys[0]} AS VARCHAR)" if len(keys) == 1 else \
            " || ':' || ".join(f"coalesce(CAST(c.{k} AS VARCHAR), '')" for k in keys)
        q.append(f"SELECT '{table}', {kt}, 'orphan_{column}' FROM {table} c WHERE c.{column} IS NOT NULL AND NOT "
                 f"EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{column})")
    for table, column in schema.NOT_NULL:
        q.append(f"SELECT '{table}', CAST({schema.KEYS[table][0]} AS VARCHAR), 'null_{column}' FROM {table} "
                 f"WHERE {column} IS NULL")
    for table, limits in schema.VARCHAR_LENGTHS.items():
        keys = schema.KEYS[table]
        kt = f"CAST({keys[0]} AS VARCHAR)" if len(keys) == 1 else \
            " || ':' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
        for column, limit in limits.items():
            q.append(f"SELECT '{table}', {kt}, 'too_long_{column}' FROM {table} WHERE length({column}) > {limit}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(q) + "\n)"


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()


VALIDATE_REGISTRATIONS_SQL = "WITH " + COMMANDS_SQL_CTE + """,
r AS (SELECT seq, json_extract_string(body, '$.userType') AS t, json_extract_string(body, '$.name') AS n,
             json_extract_string(body, '$.gmail') AS g, json_extract_string(body, '$.identityNo') AS i,
             json_extract_string(body, '$.address') AS a
      FROM parsed WHERE """ + valid_commands_sql("register") + """),
e AS (SELECT seq, list_filter([
        CASE WHEN t IS NULL OR t = '' THEN 'type_required' END,
        CASE WHEN i IS NULL OR regexp_replace(i, '^\\s+|\\s+$', '', 'g') = '' THEN 'identity_required' END,
        CASE WHEN n IS NULL OR length(regexp_replace(n, '^\\s+|\\s+$', '', 'g')) < 2 THEN 'name_too_short' END,
        CASE WHEN a IS NULL OR length(regexp_replace(a, '^\\s+|\\s+$', '', 'g')) < 5 THEN 'address_too_short' END,
        CASE WHEN g IS NULL OR NOT regexp_full_match(g, '[^\\s@]+@[^\\s@]+\\.[^\\s@]+') THEN 'bad_email' END
      ], lambda x: x IS NOT NULL) AS errors FROM r)
SELECT seq, errors, len(errors) = 0 AS valid FROM e
"""

VALIDATE_VEHICLES_SQL = "WITH " + COMMANDS_SQL_CTE + """,
r AS (SELECT seq,
             regexp_replace(json_extract_string(body, '$.carType'), '^\\s+|\\s+$', '', 'g') AS car,
             regexp_replace(json_extract_string(body, '$.lisenceNum'), '^\\s+|\\s+$', '', 'g') AS plate,
             regexp_replace(json_extract_string(body, '$.location'), '^\\s+|\\s+$', '', 'g') AS loc,
             regexp_replace(json_extract_string(body, '$.photoURL'), '^\\s+|\\s+$', '', 'g') AS photo,
             regexp_replace(json_extract_string(body, '$.description'), '^\\s+|\\s+$', '', 'g') AS descr,
             trim(json_extract_string(body, '$.year')) AS y, trim(json_extract_string(body, '$.seatNum')) AS n,
             json_exists(body, '$.dailyPrice') AS has_price,
             TRY_CAST(trim(json_extract_string(body, '$.dailyPrice')) AS DOUBLE) AS price
      FROM parsed WHERE """ + valid_commands_sql("create_vehicle") + """),
e AS (SELECT *, list_filter([
        CASE WHEN car IS NULL OR car = '' THEN 'missing_carType' END,
        CASE WHEN plate IS NULL OR plate = '' THEN 'missing_lisenceNum' END,
        CASE WHEN loc IS NULL OR loc = '' THEN 'missing_location' END,
        CASE WHEN NOT coalesce(regexp_full_match(y, '[+-]?[0-9]+') AND TRY_CAST(y AS BIGINT) <> 0, false)
             THEN 'missing_year' END,
        CASE WHEN NOT coalesce(regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS BIGINT) <> 0, false)
             THEN 'missing_seatNum' END,
        CASE WHEN NOT has_price OR price IS NULL THEN 'bad_price' END
      ], lambda x: x IS NOT NULL) AS errors FROM r)
SELECT seq, car, plate, loc, CASE WHEN length(photo) > 0 THEN photo END,
       CASE WHEN length(descr) > 0 THEN descr END, errors, len(errors) = 0 FROM e
"""


# Output columns of the statements above, named as the jobs name them.
CHECK_CONSTRAINTS_SQL = named_columns(CHECK_CONSTRAINTS_SQL, 'table_name', 'key_value', 'rule')
VALIDATE_VEHICLES_SQL = named_columns(VALIDATE_VEHICLES_SQL, 'seq', 'carType', 'lisenceNum', 'location', 'photoURL', 'description', 'errors', 'valid')
