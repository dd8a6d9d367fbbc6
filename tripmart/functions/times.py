"""Date and time expressions that are independent of the session time zone.

Trip timestamps are wall-clock times (``timestamp_ntz``). Spark's ``date_trunc``, ``date_format``
and ``timestampdiff`` first convert them to the session time zone, which shifts values that fall in
a daylight-saving gap, so those functions are not used on trip timestamps.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, expr, hour, when

DAY_HOURS = (6, 21)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def minutes_between(start: str, end: str) -> Column:
    """Count minute boundaries crossed from ``start`` to ``end``: 10:00:59 to 10:01:01 gives 1."""
    return expr(minutes_between_sql(start, end))


def minutes_between_sql(start: str, end: str) -> str:
    """Return the SQL expression for `minutes_between`."""
    return (
        f"datediff({end}, {start}) * 1440L"
        f" + (hour({end}) - hour({start})) * 60 + minute({end}) - minute({start})"
    )


def hour_start(column: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return expr(
        f"cast(date({column}) AS timestamp_ntz) + cast(hour({column}) AS INTERVAL HOUR)"
    )


def epoch_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00:00 wall-clock time."""
    return expr(f"({column} - {_EPOCH}) DIV {_MICROSECOND}")


def from_epoch_micros(column: str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of `epoch_micros`."""
    return expr(f"{_EPOCH} + {_MICROSECOND} * ({column})")


def day_of_week(column: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(column) - 1


def day_band(column: str) -> Column:
    """Return ``day`` from 06:00 to 21:59, otherwise ``night``."""
    return when(hour(column).between(*DAY_HOURS), "day").otherwise("night")


def month_key(column: str) -> Column:
    """Return a timestamp's calendar month as a ``yyyyMM`` integer, such as 201903."""
    return expr(f"year({column}) * 100 + month({column})")


def month_key_from_date(day: date) -> int:
    """Return the `month_key` value for a Python date."""
    return day.year * 100 + day.month


def parse_timestamp_ntz(column: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; invalid input gives null."""
    return expr(
        f"if({_matches_timestamp_format(column)}, try_cast({column} AS timestamp_ntz), NULL)"
    )


def parse_utc(column: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp; invalid input gives null."""
    return expr(parse_utc_sql(column))


def parse_utc_sql(column: str) -> str:
    """Return the SQL expression for `parse_utc`."""
    return f"if({_matches_timestamp_format(column)}, try_cast({column} || 'Z' AS timestamp_ltz), NULL)"


def _matches_timestamp_format(column: str) -> str:
    # Casting is several times faster than parsing by pattern, but is too lenient without this check.
    return rf"{column} RLIKE r'^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z'"
