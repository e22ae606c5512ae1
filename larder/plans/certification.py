"""Pre-commit steps for every warehouse load: validate constraints and refresh column statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, zeroifnull

from larder.operators import constraints, statistics
from larder.operators.constraints import ForeignKey, Rule, Unique
from larder.session import run_concurrently
from larder.sources.layer import IS_NEW, Layer, Load, Snapshot, Table, get_latest_rows

COLUMN_STATISTICS = Table(
    "column_statistics",
    {
        "table_name": "string",
        "column_name": "string",
        "row_cnt": "bigint",
        "null_cnt": "bigint",
        "max_length": "bigint",
        "sketch": "binary",
    },
    key=("table_name", "column_name"),
)


def certify(load: Load, tables: Sequence[Table]) -> None:
    """Validate the rows the load wrote to `tables` and update column statistics if the layer tracks them.

    Keys are also checked against existing rows: all of them, or those within the load's key filter if it has one.
    Raises `ConstraintViolation` if a rule fails, which prevents the load from committing.
    """
    changed_tables = [
        table
        for table in tables
        if load.after.folders_of(table) != load.before.folders_of(table)
    ]
    if not changed_tables:
        return
    written = {table: load.written(table) for table in changed_tables}
    steps = (
        [_enforce_rules, _update_statistics]
        if COLUMN_STATISTICS in load.layer.tables
        else [_enforce_rules]
    )
    run_concurrently(load.layer.spark, [partial(step, load, written) for step in steps])


def audit(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Validate the full tables, not just one load's rows, and return `rule, checked_cnt, violation_cnt`."""
    read_table = cache(snapshot.read)
    return constraints.count_violations(
        [
            (
                read_table(table),
                _build_rules(table, read_table) + _build_unique_rules(table),
            )
            for table in tables
        ]
    )


def table_statistics(snapshot: Snapshot) -> DataFrame:
    """Return the row count, null count, maximum string length and estimated distinct count per certified column."""
    return statistics.estimate_distinct_counts(snapshot.read(COLUMN_STATISTICS))


def row_counts(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Return `table_name, row_cnt` for certified tables from their statistics, without scanning the tables."""
    table_names_df = snapshot.layer.spark.range(0, 1, 1, 1).select(
        explode(lit([table.name for table in tables]))
    )
    return (
        table_names_df.toDF("table_name")
        .join(snapshot.read(COLUMN_STATISTICS), "table_name", "left")
        .groupBy("table_name")
        .agg(zeroifnull(F.max("row_cnt")).alias("row_cnt"))
    )


def analyze(
    layer: Layer, table_name: str, df: DataFrame, columns: Sequence[str]
) -> None:
    """Recompute the statistics of any table from scratch and overwrite its existing statistics."""
    with layer.begin() as load:
        other_stats_df = load.stored(COLUMN_STATISTICS).where(
            col("table_name") != table_name
        )
        new_stats_df = statistics.summarise_columns(
            [statistics.profile_values(table_name, df, columns)]
        )
        empty_stats_df = statistics.empty_summaries(layer.spark, table_name, columns)
        load.replace(
            COLUMN_STATISTICS,
            statistics.merge_summaries(
                other_stats_df.unionByName(new_stats_df).unionByName(empty_stats_df)
            ),
        )
        load.commit()


def _enforce_rules(load: Load, written: dict[Table, DataFrame]) -> None:
    read_merged = cache(load.merged)
    checks = []
    for table, df in written.items():
        merged_df = (
            read_merged(table)
            if load.before.folders_of(table) and (table.unique or not table.mutable)
            else None
        )
        # In a mutable table, a repeated key is an update. In other tables, keys must be unique across loads.
        rules = _build_rules(table, read_merged, None if table.mutable else merged_df)
        if table.revised_at and table.unique:
            unique_rules = _build_unique_rules(
                table, merged_df, load.after.scan(table, load.keys_for(table))
            )
            checks += [(df, rules), (get_latest_rows(table, df), unique_rules)]
        else:
            checks.append((df, rules + _build_unique_rules(table, merged_df)))
    constraints.enforce_constraints(checks)


def _build_rules(
    table: Table,
    read_table: Callable[[Table], DataFrame],
    merged_df: DataFrame | None = None,
) -> list[Rule]:
    required_cols = [name for name in table.columns if name not in table.nullable]
    revision_cols = (table.revised_at,) if table.revised_at else ()
    return [
        constraints.not_null(f"{table.name}: not null", *required_cols),
        Unique(f"{table.name}: key", table.key + revision_cols, merged_df),
        *(
            constraints.non_negative(f"{table.name}: non-negative {name}", name)
            for name in table.non_negative
        ),
        *(
            ForeignKey(
                f"{table.name}: key in {parent.name}", parent.key, read_table(parent)
            )
            for parent in table.parents
        ),
    ]


def _build_unique_rules(
    table: Table,
    merged_df: DataFrame | None = None,
    revisions_df: DataFrame | None = None,
) -> list[Rule]:
    versions = None if revisions_df is None else (revisions_df, table.key)
    return [
        Unique(
            f"{table.name}: unique {', '.join(columns)}", columns, merged_df, versions
        )
        for columns in table.unique
    ]


def _update_statistics(load: Load, written: dict[Table, DataFrame]) -> None:
    overwritten_tables = [
        table.name
        for table in written
        if load.after.replaced_at.get(table.name) == load.load_no
    ]
    existing_stats_df = load.before.read(COLUMN_STATISTICS).where(
        ~col("table_name").isin(overwritten_tables)
    )
    new_stats_df = statistics.summarise_columns(
        statistics.profile_values(table.name, df, list(table.columns), IS_NEW)
        for table, df in written.items()
    )
    load.replace(
        COLUMN_STATISTICS,
        statistics.merge_summaries(existing_stats_df.unionByName(new_stats_df)),
    )
