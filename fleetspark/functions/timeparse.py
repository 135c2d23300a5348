"""Reading ISO date-times from request text and counting days between times.

Request times arrive as text: ``2025-03-01T10:00:00``, ``2025-03-01 10:00:00``, a date alone, or with a
``Z`` or ``+08:00`` zone. Zoned values are converted to UTC wall time; zone-less values are kept as given.
Anything else (``2025``, ``next friday``) does not parse. The session time zone never enters the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = (
    r"^(\d{4}-\d{2}-\d{2})"  # date
    r"(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(\.\d{1,6})?)?)?"  # optional time: hour[:minute[:second[.frac]]]
    r"(Z|[+-]\d{2}:?\d{2})?)?$"  # optional zone, only after a time
)


def parse_iso_datetime(text: Column) -> Column:
    """TIMESTAMP_NTZ from ISO text, converted to UTC when a zone is given; NULL when it does not parse."""
    t = F.trim(text)
    ok = t.rlike(_ISO)
    date = F.regexp_extract(t, _ISO, 1)
    hh = F.regexp_extract(t, _ISO, 2)
    mi = F.regexp_extract(t, _ISO, 3)
    ss = F.regexp_extract(t, _ISO, 4)
    frac = F.regexp_extract(t, _ISO, 5)
    zone = F.regexp_extract(t, _ISO, 6)

    def part(p: Column) -> Column:
        return F.when(p == "", F.lit("00")).otherwise(p)

    local_text = F.concat(date, F.lit(" "), part(hh), F.lit(":"), part(mi), F.lit(":"), part(ss), frac)
    local = local_text.try_cast("timestamp_ntz")
    digits = F.regexp_replace(zone, "[^0-9]", "")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_s = F.when(
        (zone == "") | (zone == "Z"), F.lit(0)
    ).otherwise(sign * (F.substring(digits, 1, 2).cast("int") * 3600 + F.substring(digits, 3, 2).cast("int") * 60))
    utc = F.timestamp_add("SECOND", -offset_s, local)
    return F.when(ok, utc)


def seconds_between(start: Column, end: Column) -> Column:
    """Signed whole seconds from start to end (zone-free for TIMESTAMP_NTZ)."""
    return F.timestamp_diff("SECOND", start, end)


def billed_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods, at least 1, as the server bills a booking. NULL if a time is NULL
    (``greatest`` would otherwise skip the NULL and give 1)."""
    periods = F.floor(seconds_between(start, end) / F.lit(86400)).cast("bigint")
    return F.when(start.isNotNull() & end.isNotNull(), F.greatest(F.lit(1).cast("bigint"), periods))


def quoted_days(start: Column, end: Column) -> Column:
    """Days rounded up, as the booking page quotes; NULL unless end is after start."""
    secs = seconds_between(start, end)
    return F.when(start.isNotNull() & end.isNotNull() & (secs > 0), F.ceil(secs / F.lit(86400)).cast("bigint"))


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar-date difference, times of day ignored."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_text(c: Column) -> Column:
    """``yyyy-MM`` of a zone-less time, independent of the session time zone."""
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def to_whole_seconds(c: Column) -> Column:
    """Drop the fraction of a second."""
    return F.substring(c.cast("string"), 1, 19).cast("timestamp_ntz")


def epoch_seconds(c: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less time."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def iso_datetime_sql(text: str) -> str:
    """The same reading of ISO text as ``parse_iso_datetime``, as a DuckDB expression over ``text``."""
    t = f"trim({text})"

    def part(i: int) -> str:
        return f"coalesce(nullif(regexp_extract({t}, '{_ISO}', {i}), ''), '00')"

    local = (f"TRY_CAST(regexp_extract({t}, '{_ISO}', 1) || ' ' || {part(2)} || ':' || {part(3)} || ':' || "
             f"{part(4)} || regexp_extract({t}, '{_ISO}', 5) AS TIMESTAMP)")
    zone = f"regexp_extract({t}, '{_ISO}', 6)"
    digits = f"regexp_replace({zone}, '[^0-9]', '', 'g')"
    offset = (f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN starts_with({zone}, '-') THEN -1 ELSE 1 END) * "
              f"(CAST(substr({digits}, 1, 2) AS INTEGER) * 3600 + CAST(substr({digits}, 3, 2) AS INTEGER) * 60) END")
    return f"(CASE WHEN regexp_full_match({t}, '{_ISO}') THEN {local} - to_seconds({offset}) END)"
