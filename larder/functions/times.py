"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`date_format`, `date_trunc` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions give the same result in any time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    current_timestamp,
    date_sub,
    expr,
    floor,
    lit,
    rpad,
    split_part,
    substring_index,
    unix_micros,
    weekday,
)

# End timestamp for a version that is still current.
OPEN_END = "4000-01-01 00:00:00"
EPOCH = "1970-01-01 00:00:00"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def instant(value: date | str | None) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to `timestamp_ntz` in UTC."""
    return instant(EPOCH) + unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")


def trigger_time() -> Column:
    """Return the start time of the streaming micro-batch, which is stable across retries."""
    return to_utc_ntz(current_timestamp())


def seconds(count: int) -> Column:
    """Return an interval literal of `count` seconds."""
    return expr(f"INTERVAL {count} SECONDS")


def end_before(next_start: Column) -> Column:
    """Return a version's inclusive end: one second before `next_start`, or `OPEN_END` if that is null."""
    return coalesce(next_start - seconds(1), instant(OPEN_END))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    return floor(seconds_between(instant(EPOCH), timestamp)).cast("bigint")


def floor_timestamp(timestamp: Column, step_seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `step_seconds`, such as the start of the hour."""
    return instant(EPOCH) + floor(epoch_seconds(timestamp) / step_seconds) * seconds(
        step_seconds
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing `timestamp`, as a date."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def format_timestamp(timestamp: Column, fraction_digits: int = 6) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss.SSSSSS`, truncating or padding fractional seconds to `fraction_digits`."""
    text = timestamp.cast("string")
    fraction = split_part(text, lit("."), lit(2))
    return concat(
        substring_index(text, ".", 1), lit("."), rpad(fraction, fraction_digits, "0")
    )
