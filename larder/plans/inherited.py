"""Extend or migrate a legacy vault that another system created with random surrogate keys.

Either merge into its tables individually (`resolve_keys`, `extend_hub`, `extend_satellite`), or run
`migrate_tables` once and let the regular jobs maintain them. Existing keys are preserved.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from larder.functions.json_values import encode
from larder.functions.keys import pack_keys, unpack_keys
from larder.functions.times import EPOCH, instant
from larder.operators.joins import broadcast_if_small, lookup, union_all
from larder.operators.merge import get_earliest_records, insert_if_absent, merge_scd2
from larder.plans import by_user
from larder.plans.certification import certify
from larder.plans.model import LOAD_SOURCE, UNADOPTED_ROWS, Hub, Satellite, VaultTable
from larder.plans.vault import (
    HAS_INHERITED_KEYS,
    LOADED_UNTIL,
    hub_key,
    row_surrogate_key,
)
from larder.session import run_concurrently
from larder.sources.layer import Load


def resolve_keys(df: DataFrame, hubs: Mapping[Hub, DataFrame]) -> DataFrame:
    """Add each hub's surrogate key to `df` by joining on the business key. Unmatched rows are dropped."""
    resolved = df
    for hub, hub_df in hubs.items():
        resolved = lookup(
            resolved, hub_df.select(hub.business_key, hub.pk), [hub.business_key]
        )
    return resolved.select(*df.columns, *(hub.pk for hub in hubs))


def extend_hub(hub: Hub, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the existing hub plus any new business keys in `incoming`, each with its earliest `load_dt`."""
    key = [hub.business_key]
    candidates = get_earliest_records(incoming.dropna(subset=key), key, "load_dt")
    return insert_if_absent(
        existing,
        candidates.withColumns({hub.pk: hub_key(hub), "load_src": lit(LOAD_SOURCE)}),
        key,
    )


def extend_satellite(
    satellite: Satellite,
    existing: DataFrame,
    hub_df: DataFrame,
    updates: DataFrame,
    load_time: datetime,
) -> DataFrame:
    """Return the satellite after an SCD Type 2 merge of `updates`, which has one row of attributes per business key.

    Rows with null attributes or with keys missing from the hub are ignored.
    """
    incoming = (
        resolve_keys(
            updates.dropna(subset=satellite.attributes), {satellite.hub: hub_df}
        )
        .withColumns({"load_src": lit(LOAD_SOURCE), "start_dt": instant(load_time)})
        .withColumn(satellite.pk, row_surrogate_key(satellite))
    )
    return merge_scd2(existing, incoming, [satellite.hub.pk], satellite.attributes)


def migrate_tables(load: Load, legacy_tables: Mapping[VaultTable, DataFrame]) -> None:
    """Load an empty vault with the legacy rows that satisfy its unique and foreign key constraints.

    Rejected rows are written in full to `unadopted_rows`. An `orphan` references a key missing from the
    migrated hub. A `duplicate` shares its unique key with a retained row: the earliest loaded for hubs
    and links, or the latest starting for satellites, with ties broken by the lowest surrogate key.
    """
    if load.before.load_no:
        raise ValueError("Tables can only be adopted into an empty vault.")
    validated: dict[VaultTable, DataFrame] = {}

    def migrate_table(table: VaultTable) -> None:
        validated[table] = _with_rejection_reason(load, table, legacy_tables[table])
        valid_rows = validated[table].where("reason IS NULL")
        # Legacy statuses have no load time, so use the epoch to treat them as always known.
        load.append(
            table,
            (
                valid_rows.withColumn("load_dt", instant(EPOCH))
                if table.revised_at
                else valid_rows
            ),
        )

    run_concurrently(
        load.layer.spark,
        [partial(migrate_table, table) for table in legacy_tables if not table.parents],
    )
    run_concurrently(
        load.layer.spark,
        [partial(migrate_table, table) for table in legacy_tables if table.parents],
    )

    rejected_rows = union_all(
        df.where("reason IS NOT NULL")
        .select(
            lit(table.name),
            table.pk,
            "reason",
            "kept_pk",
            encode(struct(*legacy_tables[table].columns)),
        )
        .toDF(*UNADOPTED_ROWS.columns)
        for table, df in validated.items()
    )
    steps = [
        partial(certify, load, list(legacy_tables)),
        partial(load.append, UNADOPTED_ROWS, rejected_rows),
    ]
    run_concurrently(load.layer.spark, [*steps, partial(by_user.extend, load)])

    load.progress[HAS_INHERITED_KEYS] = True
    # For satellites without `load_dt`, a version's `start_dt` is its load time.
    load_times = (
        load.written(table).select(
            "load_dt" if "load_dt" in table.columns else "start_dt"
        )
        for table in legacy_tables
    )
    if (
        last_load_time := union_all(df.toDF("time") for df in load_times)
        .agg(F.max("time"))
        .first()[0]
    ):
        load.progress[LOADED_UNTIL] = last_load_time.isoformat()


def _with_rejection_reason(load: Load, table: VaultTable, df: DataFrame) -> DataFrame:
    """Add a rejection `reason` (null for valid rows) and, for duplicates, the retained row's key as `kept_pk`.

    Only keys are shuffled to find violations. Full rows are not, as long as the violations are few enough to broadcast.
    """
    if isinstance(table, Satellite):
        unique_key, sort_key = [table.hub.pk, "end_dt"], instant(EPOCH) - col(
            "start_dt"
        )
    else:
        unique_key, sort_key = table.natural_key, col("load_dt")
    hub_keys = [hub.pk for hub in table.parents]
    retained_pk = F.min(struct(sort_key, table.pk))[table.pk]
    agg_exprs = (
        when(count("*") > 1, retained_pk).alias("kept_pk"),
        retained_pk.isNull().alias("_is_orphan"),
    )
    keys = pack_keys(df, *hub_keys).groupBy(*unique_key).agg(*agg_exprs)
    for hub in table.parents:
        migrated_keys = pack_keys(load.written(hub), hub.pk).selectExpr(
            hub.pk, "true AS _in_hub"
        )
        keys = lookup(keys, migrated_keys, [hub.pk], "left")
        keys = keys.withColumn(
            "_is_orphan", expr("_is_orphan OR _in_hub IS NULL")
        ).drop("_in_hub")
    violations = load.keep(
        unpack_keys(keys.where("_is_orphan OR kept_pk IS NOT NULL"), *hub_keys)
    )

    is_orphan = expr(
        " OR ".join(["_is_orphan IS TRUE", *(f"{name} IS NULL" for name in unique_key)])
    )
    reason = when(is_orphan, "orphan").when(
        col("kept_pk") != col(table.pk), "duplicate"
    )
    flagged = lookup(df, broadcast_if_small(violations), unique_key, "left")
    return flagged.withColumns(
        {"reason": reason, "kept_pk": when(~is_orphan, col("kept_pk"))}
    )
