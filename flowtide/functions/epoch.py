"""UTC date and time helpers for epoch-millisecond columns.

All helpers use integer arithmetic, so results don't depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
EPOCH = date(1970, 1, 1)


def period_start(millis_col: str = "time_stamp", days: int = 1) -> Column:
    """Truncate a timestamp to the start of its ``days``-day bucket, in epoch milliseconds."""
    return expr(f"{millis_col} - pmod({millis_col}, {days * DAY_MS})")


def utc_date(millis_col: str = "time_stamp", days: int = 1) -> Column:
    """Return a timestamp's UTC date, or the first date of its ``days``-day bucket."""
    return expr(
        f"date_from_unix_date(int(floor({millis_col} / {days * DAY_MS})) * {days})"
    )


def hour_of_day(millis_col: str = "time_stamp") -> Column:
    """Extract the hour of day (0 to 23) from a timestamp."""
    return expr(f"int(pmod({millis_col}, {DAY_MS}) div {HOUR_MS})")


def weekday(millis_col: str = "time_stamp") -> Column:
    """Extract the day of week from a timestamp, with Monday as 0."""
    return expr(f"int(pmod(floor({millis_col} / {DAY_MS}) + {EPOCH.weekday()}, 7))")


def calendar_columns(millis_col: str = "time_stamp") -> dict[str, Column]:
    """Return a timestamp's ``hour`` and ``weekday`` expressions for use with ``withColumns``."""
    return {"hour": hour_of_day(millis_col), "weekday": weekday(millis_col)}


def date_to_millis(day: date) -> int:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return (day - EPOCH).days * DAY_MS


def millis_to_date(millis: int) -> date:
    """Convert epoch milliseconds to a UTC date."""
    return EPOCH + timedelta(days=millis // DAY_MS)


def parse_date(text: str) -> date:
    """Parse a ``YYYY-MM-DD`` date, raising ``ValueError`` on invalid input."""
    return datetime.strptime(text, "%Y-%m-%d").date()
