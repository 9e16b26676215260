"""Arithmetic on wall-clock timestamps (`timestamp_ntz`).

Several built-ins, such as `date_trunc` and `timestampdiff`, first convert to the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    floor,
    from_json,
    hour,
    lit,
    make_dt_interval,
    pmod,
    shiftright,
    struct,
    to_date,
    to_json,
    trunc,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400

# A learner is considered idle after this long without an event.
IDLE_TIMEOUT_SECONDS = 300


def date_literal(day: date | None) -> Column:
    """Build a date literal via an ISO string, because `lit` fails on sentinel years such as 1."""
    return lit(day and day.isoformat()).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def wrapped_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, floored and taken modulo one day.

    A negative difference wraps around to a long gap: -60 seconds becomes 86,340.
    """
    return pmod(floor(seconds_between(start, end)).cast("bigint"), SECONDS_PER_DAY)


def active_gap_seconds(
    gap: Column, timeout_seconds: int = IDLE_TIMEOUT_SECONDS
) -> Column:
    """Return the gap if strictly below the idle timeout, else 0 (rather than capping it)."""
    return when(gap < timeout_seconds, gap).otherwise(0)


def mean_gap(earliest: Column, latest: Column, count: Column) -> Column:
    """Return the mean seconds between `count` consecutive timestamps, or null for fewer than two.

    Consecutive gaps sum to the total span, so no sort is needed.
    """
    return when(
        count > 1, seconds_between(earliest, latest).cast("double") / (count - 1)
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert `timestamp` to seconds since the Unix epoch, rounded down."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return floor(seconds_between(epoch, timestamp)).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def day_bucket(day: Column) -> Column:
    """Return the index of the 64-day bucket containing a date."""
    return shiftright(unix_date(day), 6)


def count_distinct_days(day: Column) -> Column:
    """Count distinct dates using a 64-bit bitmap. Each group must span at most 64 days."""
    day_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(unix_date(day), 64)
    )
    return bit_count(bit_or(day_mask))


def parse_time(text: Column, pattern: str | None = None) -> Column:
    """Read a time by a Spark datetime pattern, such as `dd/MM/yy, HH:mm`; null if it doesn't fit.

    The default is `yyyy-MM-dd HH:mm:ss`, with an optional `T` and up to six decimals.
    """
    if pattern is not None:
        # Of the parsers that ignore the session time zone, only this one returns null on failure.
        json_text = to_json(struct(text.alias("time")))
        return from_json(
            json_text, "time timestamp_ntz", {"timestampNTZFormat": pattern}
        )["time"]
    iso_regex = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"
    return when(text.rlike(iso_regex), text.try_cast("timestamp_ntz"))
