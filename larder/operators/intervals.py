"""Build validity intervals from events, query them at a point in time, and validate and merge them.

An interval spans `start_dt` to `end_dt` inclusive and ends one second before the next one starts.
Timestamps inside that one-second gap match no interval, and changes less than a second apart
produce an inverted interval that ends before it starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    explode,
    max_by,
    min_by,
    struct,
    transform,
    when,
)

from larder.functions.times import OPEN_END, end_before, instant, seconds
from larder.operators.ordering import OrderedRows


def is_open() -> Column:
    """Return whether the row is the current, open-ended version."""
    return col("end_dt") == instant(OPEN_END)


def contains(time: Column) -> Column:
    """Return whether the row's interval contains `time`."""
    return time.between(col("start_dt"), col("end_dt"))


def valid_at(history: DataFrame, timestamps: Sequence[date | str]) -> DataFrame:
    """Return the versions valid at each timestamp, with the timestamp in `as_of`. Requires no shuffle."""
    return history.withColumn(
        "as_of", explode(F.filter(array(*map(instant, timestamps)), contains))
    )


def build_status_intervals(df: DataFrame, entries_column: str) -> DataFrame:
    """Explode an array of `{status, dttm}` entries into `status, start_dt, end_dt` rows.

    Entries with a null field are ignored, and the last entry is kept for duplicate timestamps.
    `next_dt` is the start of the next interval, if any. Each input row is processed independently.
    """
    valid_entries = f"filter(`{entries_column}`, entry -> entry.dttm IS NOT NULL AND entry.status IS NOT NULL)"
    sorted_entries = "sort_array(arrays_zip(_complete.dttm, sequence(1, size(_complete)), _complete.status))"
    intervals = "arrays_zip(_ordered.status, _ordered.dttm, slice(_ordered.dttm, 2, size(_ordered)))"
    return (
        df.selectExpr("*", f"{valid_entries} AS _complete")
        .selectExpr("*", f"{sorted_entries} AS _ordered")
        .selectExpr("*", f"inline({intervals}) AS (status, start_dt, next_dt)")
        .where("start_dt IS DISTINCT FROM next_dt")
        .withColumn("end_dt", end_before(col("next_dt")))
        .drop(entries_column, "_complete", "_ordered")
    )


def status_at(entries: Column, time: Column) -> Column:
    """Return the status at `time`, or null, matching `build_status_intervals` without exploding the array."""
    valid_entries = F.filter(entries, lambda entry: entry["status"].isNotNull())
    indexed_entries = transform(
        valid_entries,
        lambda entry, i: struct(
            entry["dttm"].alias("dttm"), i, entry["status"].alias("status")
        ),
    )
    # An entry less than a second after `time` has already closed the previous interval.
    latest_entry = array_max(
        F.filter(indexed_entries, lambda entry: entry["dttm"] < time + seconds(1))
    )
    return when(latest_entry["dttm"] <= time, latest_entry["status"])


def events_to_intervals(events: DataFrame, key: Sequence[str], time: str) -> DataFrame:
    """Convert an event log, unique on key and time, into intervals that each last until the key's next event."""
    ordered = OrderedRows.by(
        events.withColumnRenamed(time, "start_dt"), ["start_dt"], within=key
    )
    with_next = ordered.following("_next", "start_dt").rows
    return with_next.withColumn("end_dt", end_before(col("_next.start_dt"))).drop(
        "_next"
    )


def find_interval_issues(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per version and `issue`: `inverted`, `gap`, `overlap` or `not_open` (latest version closed)."""
    with_next = (
        OrderedRows.by(history, ["start_dt", "end_dt"], within=key)
        .following("_next", "start_dt")
        .rows
    )
    end = col("end_dt")
    next_start = col("_next.start_dt")
    issues = array(
        when(end < col("start_dt"), "inverted"),
        when(next_start > end + seconds(1), "gap"),
        when(next_start <= end, "overlap"),
        when(next_start.isNull() & ~is_open(), "not_open"),
    )
    return (
        with_next.withColumn("issue", explode(issues))
        .where("issue IS NOT NULL")
        .drop("_next")
    )


def merge_adjacent_versions(
    history: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Merge contiguous versions with equal attributes, recording the number merged in `version_cnt`.

    Other columns, such as the surrogate key, take their value from the earliest merged version.
    """
    previous = col("_previous")
    can_merge = (
        struct(*(previous[name] for name in attributes)) == struct(*attributes)
    ) & (col("start_dt") == previous["end_dt"] + seconds(1))
    runs = (
        OrderedRows.by(history, ["start_dt", "end_dt"], within=key)
        .previous("_previous", *attributes, "end_dt")
        .running_sum("_run", when(can_merge, 0).otherwise(1))
        .rows
    )
    sort_key = struct("start_dt", "end_dt")
    first_value_columns = [
        name for name in history.columns if name not in (*key, "end_dt")
    ]
    return (
        runs.groupBy(*key, "_run")
        .agg(
            *(min_by(name, sort_key).alias(name) for name in first_value_columns),
            max_by("end_dt", sort_key).alias("end_dt"),
            count("*").alias("version_cnt"),
        )
        .select(*history.columns, "version_cnt")
    )
