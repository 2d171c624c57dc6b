"""Date and timestamp expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    pmod,
    timestamp_micros,
    try_to_date,
    unix_micros,
    when,
)

# Year, year-month or year-month-day; only a full date may be followed by a time.
_DATE_PATTERN = r"(?s)\A\s*\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*)?)?)?\s*\z"

_MICROS_PER_HOUR = 3_600_000_000


def parse_date(column: str) -> Column:
    """Parse a string or date column as a date, returning null for malformed or invalid values.

    The format is validated first because Spark also accepts signed and longer years, and would parse
    ``202503`` as a date in the year 202,503.
    """
    date_str = col(column).cast("string")
    return when(date_str.rlike(_DATE_PATTERN), try_to_date(date_str))


def truncate_to_utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour, regardless of the session time zone."""
    micros = unix_micros(column)
    return timestamp_micros(micros - pmod(micros, _MICROS_PER_HOUR))


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000
