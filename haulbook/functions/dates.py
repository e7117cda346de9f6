"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def _floor_epoch_seconds(timestamp: str, interval_seconds: int) -> str:
    return f"(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {interval_seconds}))"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int({_floor_epoch_seconds(timestamp, SECONDS_PER_DAY)} DIV {SECONDS_PER_DAY}))"
    )


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(
        f"timestamp_seconds({_floor_epoch_seconds(timestamp, SECONDS_PER_HOUR)})"
    )


def period_label(start_date: str, end_date: str) -> Column:
    """Format a date range for a statement. The result is null if either date is null."""
    return expr(
        f"concat(date_format({start_date}, 'MM/dd/yyyy'), ' to ', date_format({end_date}, 'MM/dd/yyyy'))"
    )
