"""Row-by-row ISO-8601 parsing of due dates and audit instants.

Each value is judged alone against one anchored pattern, so no format is
inferred from other rows, and the result does not depend on the session time
zone: a time without an offset is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally 'T' or one space and hh:mm[:ss[.fraction]], then an
# optional 'Z' or +hh:mm / -hh:mm offset.
ISO_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?))?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def _parts(col: Column):
    matched = col.rlike(ISO_PATTERN)
    day = F.regexp_extract(col, ISO_PATTERN, 1)
    clock = F.regexp_extract(col, ISO_PATTERN, 2)
    zone = F.regexp_extract(col, ISO_PATTERN, 3)
    return matched, day, clock, zone


def parse_instant(col: Column) -> Column:
    """UTC instant; a date alone is midnight, no offset means UTC, written
    offsets are applied, digits beyond microseconds are dropped."""
    matched, day, clock, zone = _parts(col)
    text = F.concat(
        day, F.lit("T"),
        F.when(clock == "", F.lit("00:00:00"))
        .when(F.length(clock) == 5, F.concat(clock, F.lit(":00")))
        .otherwise(clock),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    valid_day = day.try_cast("date").isNotNull()
    return F.when(matched & valid_day, text.try_cast("timestamp"))


def parse_due_date(col: Column) -> Column:
    """The written calendar date (never shifted by an offset); null for any
    other form or a date that does not exist."""
    matched, day, clock, _ = _parts(col)
    ok_clock = (clock == "") | parse_instant(col).isNotNull()
    return F.when(matched & ok_clock, day.try_cast("date"))


def utc_date(col: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
