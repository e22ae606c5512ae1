"""Insert, upsert and SCD Type 2 merges for tables with arbitrary key and attribute columns.

Each merge comes in two forms. `get_new_records`, `get_changed_records`, `get_scd2_changes` and
`get_changes_across_loads` return only the rows to write, which incremental loads append.
`insert_if_absent`, `upsert_changed` and `merge_scd2` return the full table after the merge.
All are idempotent, and none deletes rows. Comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from larder.functions.times import end_before
from larder.operators.intervals import is_open

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
UNTOUCHED = "untouched"
OPENED = "opened"
CLOSED = "closed"
KEPT = "kept"


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the latest record for each key, ordered by `order_cols`.

    This uses an aggregation, so skewed keys are partially aggregated before the shuffle, and
    columns that are unused downstream are pruned from the scan.
    """
    return _deduplicate_by_key(df, key_cols, "max_by", order_cols)


def get_earliest_records(
    df: DataFrame, key_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the earliest record for each key, ordered by `order_cols`."""
    return _deduplicate_by_key(df, key_cols, "min_by", order_cols)


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], agg_name: str, order_cols: Sequence[str]
) -> DataFrame:
    order_sql = ", ".join(f"`{name}`" for name in order_cols)
    agg_exprs = [
        expr(f"{agg_name}(`{name}`, ({order_sql})) AS `{name}`")
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs)


def get_new_records(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    first_by: str | None = None,
) -> DataFrame:
    """Return one source record for each key that is not in `target_df`.

    Deduplication keeps the earliest record by `first_by`; omit it if duplicates are identical.
    """
    deduplicated_df = (
        get_earliest_records(source_df, key_cols, first_by)
        if first_by
        else source_df.dropDuplicates(list(key_cols))
    )
    return deduplicated_df.join(target_df, list(key_cols), "left_anti")


def insert_if_absent(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    first_by: str | None = None,
) -> DataFrame:
    """Return `target_df` plus the records from `get_new_records`, flagged by the boolean column `inserted`."""
    new_df = get_new_records(target_df, source_df, key_cols, first_by)
    return target_df.withColumn(INSERTED, lit(False)).unionByName(
        new_df.withColumn(INSERTED, lit(True))
    )


def get_changed_records(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Return the source records that are new or differ in a tracked column, with their `action`.

    Both inputs must have at most one row per key.
    """
    existing_df = target_df.select(*key_cols, struct(*tracked).alias("_stored"))
    return (
        source_df.join(existing_df, list(key_cols), "left")
        .where(~equal_null("_stored", struct(*tracked)))
        .withColumn(ACTION, when(isnull("_stored"), INSERTED).otherwise(UPDATED))
        .drop("_stored")
    )


def upsert_changed(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Upsert new and changed source records and return the full table, with each row's `action`.

    Both inputs must have the same columns and at most one row per key. A row whose tracked
    columns are unchanged also keeps its existing values in the untracked columns.
    """
    value_cols = [name for name in target_df.columns if name not in key_cols]
    old, new = col("_old"), col("_new")
    is_unchanged = struct(*(old[name] for name in tracked)) == struct(
        *(new[name] for name in tracked)
    )
    action = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), UNTOUCHED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        target_df.select(*key_cols, struct(*value_cols).alias("_old"))
        .join(
            source_df.select(*key_cols, struct(*value_cols).alias("_new")),
            list(key_cols),
            "full",
        )
        .withColumns(
            {
                ACTION: action,
                "_row": when(action.isin(INSERTED, UPDATED), new).otherwise(old),
            }
        )
        .select(*key_cols, "_row.*", ACTION)
    )


def get_scd2_changes(
    satellite_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return the SCD Type 2 versions that `source_df` closes and opens, with their `action`.

    `source_df` must have the satellite's columns except `end_dt`, and one row per key and `start_dt`.
    It may span several loads, with the same result as applying them sequentially.
    """
    history_df = _steps(
        satellite_df.where(is_open()).drop("end_dt"),
        source_df,
        key_cols,
        attributes,
        "start_dt",
    )
    return (
        history_df.withColumn(
            "_next", lead("start_dt").over(_load_order_window(key_cols, "start_dt"))
        )
        .where("_incoming OR _next IS NOT NULL")
        .withColumns(
            {
                "end_dt": end_before(col("_next")),
                ACTION: expr(f"if(_incoming, '{OPENED}', '{CLOSED}')"),
            }
        )
        .select(*satellite_df.columns, ACTION)
    )


def merge_scd2(
    satellite_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Apply `get_scd2_changes` and return the full SCD Type 2 history, marking unmodified rows as `kept`."""
    changes_df = get_scd2_changes(satellite_df, source_df, key_cols, attributes)
    still_open_df = satellite_df.where(is_open()).join(
        changes_df.where(col(ACTION) == CLOSED), list(key_cols), "left_anti"
    )
    return (
        satellite_df.where(~is_open())
        .unionByName(still_open_df)
        .withColumn(ACTION, lit(KEPT))
        .unionByName(changes_df)
    )


def count_closed_versions(merged_df: DataFrame) -> int:
    """Count the versions closed by a merge, given the result of `get_scd2_changes` or `merge_scd2`."""
    return merged_df.where(col(ACTION) == CLOSED).count()


def get_changes_across_loads(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    tracked: Sequence[str],
    loaded_at: str,
) -> DataFrame:
    """Return every insert and update across several loads, like applying `get_changed_records` to each in order.

    `source_df` must have one row per key and `loaded_at`.
    """
    return (
        _steps(target_df, source_df, key_cols, tracked, loaded_at)
        .where("_incoming")
        .select(
            *target_df.columns,
            when(isnull("_before"), INSERTED).otherwise(UPDATED).alias(ACTION),
        )
    )


def _steps(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    tracked: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Return each key's change history: its existing row, then the source rows that differ from the previous row."""
    tracked_values = struct(*tracked)
    return (
        target_df.withColumn("_incoming", lit(False))
        .unionByName(
            source_df.select(*target_df.columns).withColumn("_incoming", lit(True))
        )
        .withColumn(
            "_before", lag(tracked_values).over(_load_order_window(key_cols, time_col))
        )
        .where(~equal_null("_before", tracked_values))
    )


def _load_order_window(key_cols: Sequence[str], time_col: str) -> WindowSpec:
    # Each key has one row per load here, regardless of message count, so window partitions stay small.
    return Window.partitionBy(*key_cols).orderBy("_incoming", time_col)
