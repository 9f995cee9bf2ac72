"""Date expressions that never raise errors and are independent of time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofweek,
    elt,
    floor,
    lit,
    month,
    timestamp_seconds,
    try_to_date,
    unix_seconds,
    when,
    year,
)

ISO_DATE = "yyyy-MM-dd"

# Weekday names in the order of Spark's `dayofweek`.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Reject 0000, which is not a valid calendar year.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def strict_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse `text` as a date, returning null unless it is valid and matches `date_format` exactly."""
    if date_format == ISO_DATE:
        # A regex check plus a cast is twice as fast as the general date parser.
        return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    parsed = try_to_date(text, date_format)
    return when(F.date_format(parsed, date_format) == text, parsed)


def is_invalid_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Return true where `text` is non-null but `strict_date` cannot parse it."""
    return text.isNotNull() & strict_date(text, date_format).isNull()


def day_name(day: Column) -> Column:
    """Return the full English weekday name of a date, or null for null input."""
    return elt(dayofweek(day), *map(lit, DAY_NAMES))


def to_month_index(day: Column) -> Column:
    """Convert a date to a sequential month index, for computing differences in calendar months."""
    return year(day) * 12 + month(day)


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    epoch_hours = floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
