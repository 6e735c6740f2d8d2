"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    ltrim,
    substring,
    when,
)

ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

_MILLIS_PER_DAY = 86_400_000
_FIRST_DAY, _LAST_DAY = ((day - date(1970, 1, 1)).days for day in (date.min, date.max))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_local_date(text: Column) -> Column:
    """Parse the leading date of a string, ignoring any time and UTC offset after it."""
    return parse_iso_date(substring(ltrim(text, lit(" \t\r")), 1, 10))


def epoch_millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, returning null outside the years 1 to 9999."""
    epoch_days = floor(millis / _MILLIS_PER_DAY)
    return when(
        epoch_days.between(_FIRST_DAY, _LAST_DAY),
        date_from_unix_date(epoch_days.cast("int")),
    )


def format_utc_timestamp(timestamp: datetime) -> str:
    """Format ``timestamp`` in UTC without an offset. Naive values are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return timestamp.isoformat(sep=" ")


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. A plain literal would use the system time zone."""
    return lit(format_utc_timestamp(timestamp)).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
