"""Date and time arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Log timestamps have no time zone. `date_trunc`, `unix_timestamp` and `timestamp_diff` convert through the
session time zone and shift timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_dt_interval, substring, trunc, when

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse the first 19 characters as `yyyy-MM-dd HH:mm:ss`, returning null if invalid."""
    return when(
        text.rlike(_DATE_PATTERN + r" \d\d:\d\d:\d\d"),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse the entire string as `yyyy-MM-dd`, returning null if invalid."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def day_of(ts: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return ts.cast("date")


def week_of(day: Column) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return trunc(day, "week")


def timestamp_at_hour(day: Column, hour: Column) -> Column:
    """Build a timestamp from a date and an hour of the day."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_at_hour(day_of(ts), F.hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """The seconds since 1970-01-01 00:00:00 on the same zoneless clock."""
    return seconds_between(timestamp_ntz_literal(EPOCH), ts)
