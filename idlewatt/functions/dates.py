"""Date parsing and calendar attributes.

Days use ``DateType`` and timestamps use ``TimestampNTZType``, so every day is exactly 24 hours
regardless of daylight saving time.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    hour,
    instr,
    lit,
    locate,
    make_date,
    month,
    octet_length,
    pmod,
    substring,
    timestamp_add,
    trim,
    try_to_date,
    unix_micros,
    weekday,
    when,
)
from pyspark.sql.types import DateType, StructField, TimestampNTZType, TimestampType

HOURS_PER_DAY = 24
MICROSECONDS_PER_DAY = HOURS_PER_DAY * 3600 * 10**6

# Column metadata key that marks a bigint as a nanosecond timestamp, which Spark has no type for.
NANOSECONDS = "nanosecond_timestamp"

# English names of the days of the week.
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# Matches YYYY, YYYY-MM, or YYYY-MM-DD with an optional time. Surrounding spaces are allowed.
_PERIOD_PATTERN = r"\A *(?!0000)\d{4}(?:-\d\d-\d\d(?:[T ]|\z)|(?:-\d\d)? *\z)"


def _passes_date_format_check(text: Column) -> Column:
    """Check for the ``YYYY-MM-DD`` format. Any false positives are rejected by the date cast."""
    last_byte = substring(text.cast("binary"), 10, 1)
    return (
        (octet_length(text) == 10)
        & (instr(text, "-") == 5)
        & (locate("-", text, 6) == 8)
        & last_byte.between(lit(b"0"), lit(b"9"))
        & ~text.startswith("0000")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format, returning null for anything else."""
    return when(_passes_date_format_check(text), text).try_cast("date")


def parse_period(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a reporting period as a date, returning null if it is invalid.

    ``YYYY-MM-DD`` may be followed by a time or time zone, which never shifts the date. ``YYYY-MM``
    and ``YYYY`` resolve to their first day. Other formats, such as ``MM/dd/yyyy``, are ambiguous
    and are parsed only if listed in ``extra_formats``. Nearly all periods are plain dates, which
    take a fast path that skips the regex.
    """
    iso_date = (
        when(_passes_date_format_check(text), text)
        .when(text.rlike(_PERIOD_PATTERN), substring(trim(text), 1, 10))
        .try_cast("date")
    )
    return coalesce(
        iso_date, *[try_to_date(trim(text), pattern) for pattern in extra_formats]
    )


def _epoch_ticks_to_date(ticks: Column, ticks_per_day: int) -> Column:
    midnight_ticks = ticks - pmod(ticks, lit(ticks_per_day))
    return date_from_unix_date(F.round(midnight_ticks / ticks_per_day).cast("int"))


def period_to_date(field: StructField, extra_formats: Sequence[str] = ()) -> Column:
    """Convert a period column to a date based on its data type.

    Time-zone-aware timestamps use their UTC date. Numbers are parsed as strings unless the column
    metadata contains :data:`NANOSECONDS`.
    """
    period = col(field.name)
    if isinstance(field.dataType, (DateType, TimestampNTZType)):
        return period.cast("date")
    if isinstance(field.dataType, TimestampType):
        return _epoch_ticks_to_date(unix_micros(period), MICROSECONDS_PER_DAY)
    if NANOSECONDS in field.metadata:
        return _epoch_ticks_to_date(period, MICROSECONDS_PER_DAY * 1000)
    return parse_period(period.cast("string"), extra_formats)


def date_literal(day: date) -> Column:
    """Build a date literal from an ISO string, avoiding ``lit``'s local time zone conversion."""
    return lit(day.isoformat()).cast("date")


def date_key(day: Column) -> Column:
    """Convert a date to an integer ``YYYYMMDD`` key."""
    return F.year(day).cast("long") * 10000 + month(day) * 100 + dayofmonth(day)


def day_name(day: Column) -> Column:
    """Return the full English weekday name for a date."""
    return lit(DAY_NAMES)[weekday(day)]


def is_weekend(day: Column) -> Column:
    """Return whether a date falls on a Saturday or Sunday."""
    return weekday(day) >= DAY_NAMES.index("Saturday")


def start_of_day(day: Column) -> Column:
    """Return the timestamp of midnight at the start of a date."""
    return day.cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour, avoiding ``date_trunc``'s session time zone conversion."""
    return timestamp_add("HOUR", hour(timestamp), start_of_day(timestamp.cast("date")))


def days_to_hours(days: Column) -> Column:
    """Convert a number of days to hours."""
    return days.cast("double") * HOURS_PER_DAY


def days_in_year(year: Column) -> Column:
    """Return 366 for a leap year and 365 otherwise."""
    return dayofyear(make_date(year.cast("int"), lit(12), lit(31)))
