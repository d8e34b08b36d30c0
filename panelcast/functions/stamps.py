"""Parsing of vendor date stamps into wall-clock timestamps.

Vendors write a bare day (``2024-03-08``) or a local date-time with the
exchange's UTC offset (``2024-03-08 00:00:00-05:00``).  The wall clock is kept
as it reads and the offset is dropped, not applied: converting to UTC would
move an exchange's midnight bar onto the previous or next calendar day.

The parse is one shape check and Spark's native timestamp cast, so it
stays a small expression inside generated code even on the largest table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, optional time (space or T separated, optional fraction), optional
# offset given as Z, +HH:MM, +HHMM or +HH.
STAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)
# The trailing zone of a date-time: Z, +HH:MM, +HHMM or +HH.
ZONE_PATTERN = r"(Z|[+-]\d{2}(?::?\d{2})?)$"


def parse_stamp(stamp: Column) -> Column:
    """Struct ``(ts, date, offset_minutes)`` parsed from a stamp column.

    ``ts`` is a TIMESTAMP_NTZ holding the local wall clock (midnight for a
    bare day), ``date`` its day and ``offset_minutes`` the dropped offset,
    negative west of UTC and NULL when the stamp has none.  Anything that is
    not a valid date or date-time yields NULL in all three fields.

    After the shape check, Spark's own string-to-TIMESTAMP_NTZ cast reads
    the wall clock; it ignores a trailing zone and returns NULL for
    impossible fields such as February 30 or hour 25.
    """
    ts = F.when(stamp.rlike(STAMP_PATTERN), stamp.try_cast("timestamp_ntz"))
    valid = ts.isNotNull()
    has_time = F.length(stamp) >= 19
    zone = F.when(has_time, F.regexp_extract(stamp, ZONE_PATTERN, 1)).otherwise(F.lit(""))
    digits = F.regexp_replace(F.substring(zone, 2, 5), ":", "")
    minutes = F.substring(digits, 1, 2).cast("int") * 60 + F.coalesce(
        F.when(F.length(digits) == 4, F.substring(digits, 3, 2).cast("int")), F.lit(0)
    )
    offset = (
        F.when(zone == "Z", F.lit(0))
        .when(zone != "", F.when(F.substring(zone, 1, 1) == "-", -minutes).otherwise(minutes))
        .cast("int")
    )
    return F.struct(
        ts.alias("ts"),
        F.to_date(ts).alias("date"),
        F.when(valid, offset).alias("offset_minutes"),
    )


def is_midnight(ts: Column) -> Column:
    """True when a wall-clock timestamp has no time of day."""
    return F.date_trunc("day", ts) == ts
