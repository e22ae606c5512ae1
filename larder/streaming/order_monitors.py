"""Live metrics over the enriched stream that stay exact despite late, duplicate and corrected messages.

Corrections arrive weeks late, so these jobs use no watermark and do not depend on micro-batch
boundaries or message order. A single aggregation keeps its state in Spark's state store. Spark cannot
chain aggregations without a watermark, so jobs that need two persist the first in a table and read
back only the keys that a batch affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from larder.functions.times import (
    HOUR,
    MINUTE,
    floor_timestamp,
    instant,
    seconds,
    seconds_between,
)
from larder.operators.joins import lookup
from larder.operators.merge import (
    get_new_records,
    get_changed_records,
    get_latest_records,
)
from larder.reports.orders import order_messages
from larder.schemas import CANCELLED, CLOSED, MONEY, MONEY_TOTAL, OPEN, TIME
from larder.sources.layer import Layer, Load, Snapshot, Table
from larder.streaming.runner import StreamJob

HOURLY_MEMBERS = Table(
    "hourly_members",
    {
        "hour_start": TIME,
        "restaurant_id": "string",
        "role": "string",
        "member_id": "string",
    },
    key=("hour_start", "restaurant_id", "role", "member_id"),
)
HOURLY_CLOSED_ORDERS = Table(
    "hourly_closed_orders",
    {
        "restaurant_id": "string",
        "hour_start": TIME,
        "order_cnt": "bigint",
        "buyer_cnt": "bigint",
        "message_cnt": "bigint",
    },
    key=("hour_start", "restaurant_id"),
    mutable=True,
)

ORDER_STATES = Table(
    "order_states",
    {
        "order_id": "bigint",
        "arrival": "bigint",
        "restaurant_id": "string",
        "final_status": "string",
        "payment": MONEY,
    },
    key=("order_id",),
    mutable=True,
)
RESTAURANT_TOTALS = Table(
    "restaurant_totals",
    {
        "restaurant_id": "string",
        "closed_cnt": "bigint",
        "cancelled_cnt": "bigint",
        "other_cnt": "bigint",
        "revenue": MONEY_TOTAL,
    },
    key=("restaurant_id",),
    mutable=True,
    live_if="closed_cnt + cancelled_cnt + other_cnt > 0",
)

ORDER_MILESTONES = Table(
    "order_milestones",
    {"order_id": "bigint", "final_status": "string", "sent_dttm": TIME},
    key=("order_id", "final_status", "sent_dttm"),
)
CLOSE_LATENCIES = Table(
    "close_latencies",
    {
        "order_id": "bigint",
        "opened_at": TIME,
        "closed_at": TIME,
        "latency_seconds": "bigint",
        "on_time": "boolean",
    },
    key=("order_id",),
    mutable=True,
)

UNFINISHED_ORDERS = Table(
    "unfinished_orders",
    {
        "order_id": "bigint",
        "restaurant_id": "string",
        "final_status": "string",
        "last_sent": TIME,
        "last_received": TIME,
    },
    key=("order_id",),
    mutable=True,
    live_if=f"final_status IS NULL OR final_status NOT IN ('{CLOSED}', '{CANCELLED}')",
)

PLACEMENTS = Table(
    "placements",
    {"order_dt": TIME, "user_id": "string", "order_id": "bigint"},
    key=("order_dt", "user_id", "order_id"),
)
USER_SESSIONS = Table(
    "user_sessions",
    {
        "user_id": "string",
        "session_start": TIME,
        "session_end": TIME,
        "order_cnt": "bigint",
    },
    key=("user_id", "session_start"),
    mutable=True,
    live_if="order_cnt > 0",
)


def hourly_closed_job(enriched: DataFrame, path: str) -> StreamJob:
    """Build the `hourly_closed_orders` job: distinct closed orders and buyers per restaurant and order hour."""
    group_keys = list(HOURLY_CLOSED_ORDERS.key)
    members = (
        order_messages(enriched)
        .where(
            f"final_status = '{CLOSED}' AND restaurant_id IS NOT NULL AND order_dt IS NOT NULL"
        )
        .withColumn("hour_start", floor_timestamp(col("order_dt"), HOUR))
        .selectExpr(
            *group_keys,
            "stack(2, 'order', string(order_id), 'buyer', user_id) AS (role, member_id)",
        )
        .where("member_id IS NOT NULL")
    )

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        member_counts = load.keep(batch_df.groupBy(*HOURLY_MEMBERS.key).count())
        load.focus(member_counts, "hour_start")
        load.append(
            HOURLY_MEMBERS,
            get_new_records(
                load.stored(HOURLY_MEMBERS), member_counts, HOURLY_MEMBERS.key
            ),
        )
        new_members = load.written(HOURLY_MEMBERS).selectExpr(
            *group_keys,
            "int(role = 'order') AS order_cnt",
            "int(role = 'buyer') AS buyer_cnt",
            "0 AS message_cnt",
        )
        messages = member_counts.where("role = 'order'").selectExpr(
            *group_keys, "0 AS order_cnt", "0 AS buyer_cnt", "count AS message_cnt"
        )
        load.append(
            HOURLY_CLOSED_ORDERS,
            _apply_deltas(
                load, HOURLY_CLOSED_ORDERS, new_members.unionByName(messages)
            ),
        )

    return _build_job(members, path, apply_batch, HOURLY_CLOSED_ORDERS, HOURLY_MEMBERS)


def restaurant_totals_job(enriched: DataFrame, path: str) -> StreamJob:
    """Build the `restaurant_totals` job: add each order's latest state by arrival and retract the previous one."""

    def compute_deltas(states: DataFrame, sign: int) -> DataFrame:
        return states.where("restaurant_id IS NOT NULL").selectExpr(
            "restaurant_id",
            f"if(final_status = '{CLOSED}', {sign}, 0) AS closed_cnt",
            f"if(final_status = '{CANCELLED}', {sign}, 0) AS cancelled_cnt",
            f"if(final_status IN ('{CLOSED}', '{CANCELLED}'), 0, {sign}) AS other_cnt",
            f"if(final_status = '{CLOSED}', {sign} * zeroifnull(payment), 0) AS revenue",
        )

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        latest = load.keep(get_latest_records(batch_df, ["order_id"], "arrival"))
        load.focus(latest, "order_id")
        existing = load.stored(ORDER_STATES).selectExpr("order_id", "struct(*) AS old")
        upserts = load.keep(
            latest.join(existing, "order_id", "left").where(
                "old IS NULL OR arrival > old.arrival"
            )
        )
        deltas = compute_deltas(upserts, 1).unionByName(
            compute_deltas(upserts.select("old.*"), -1)
        )
        load.focus(deltas, "restaurant_id")
        load.append_all(
            {
                ORDER_STATES: upserts,
                RESTAURANT_TOTALS: _apply_deltas(load, RESTAURANT_TOTALS, deltas),
            }
        )

    return _build_job(
        order_messages(enriched).select(*ORDER_STATES.columns),
        path,
        apply_batch,
        RESTAURANT_TOTALS,
        ORDER_STATES,
    )


def close_latency_job(
    enriched: DataFrame, path: str, limit_seconds: int = 2 * HOUR
) -> StreamJob:
    """Build the `close_latencies` job: time from each order's first OPEN to its first CLOSED within the limit."""
    milestones = order_messages(enriched).where(col("final_status").isin(OPEN, CLOSED))

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        deduped = load.keep(batch_df.distinct())
        load.focus(deduped, "order_id")
        load.append(
            ORDER_MILESTONES,
            get_new_records(
                load.stored(ORDER_MILESTONES), deduped, ORDER_MILESTONES.key
            ),
        )

        # A late-arriving OPEN event with an earlier time can bring any of the order's CLOSED events into range.
        events = load.merged(ORDER_MILESTONES)
        open_events = events.where(col("final_status") == OPEN)
        first_opens = open_events.groupBy("order_id").agg(
            F.min("sent_dttm").alias("opened_at")
        )
        elapsed = seconds_between(col("opened_at"), col("sent_dttm"))
        closed_on_time = (col("final_status") == CLOSED) & elapsed.between(
            0, limit_seconds
        )
        latencies = (
            lookup(events, first_opens, ["order_id"])
            .groupBy("order_id", "opened_at")
            .agg(
                F.min(when(closed_on_time, col("sent_dttm"))).alias("closed_at"),
                floor(F.min(when(closed_on_time, elapsed)))
                .cast("bigint")
                .alias("latency_seconds"),
                bool_or(closed_on_time).alias("on_time"),
            )
        )
        existing = load.stored(CLOSE_LATENCIES)
        load.append(
            CLOSE_LATENCIES,
            get_changed_records(
                existing, latencies, ["order_id"], CLOSE_LATENCIES.values
            ),
        )

    return _build_job(
        milestones.select(*ORDER_MILESTONES.columns),
        path,
        apply_batch,
        CLOSE_LATENCIES,
        ORDER_MILESTONES,
    )


def unfinished_orders_job(enriched: DataFrame, path: str) -> StreamJob:
    """Build the `unfinished_orders` job. It uses each order's latest message, so a replay cannot reopen an order."""
    sort_key = struct("sent_dttm", "arrival")
    states = (
        order_messages(enriched)
        .groupBy("order_id")
        .agg(
            max_by("restaurant_id", sort_key).alias("restaurant_id"),
            max_by("final_status", sort_key).alias("final_status"),
            F.max("sent_dttm").alias("last_sent"),
            F.max("received_at").alias("last_received"),
        )
    )

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        load.append(UNFINISHED_ORDERS, batch_df)
        max_received = greatest(
            F.max("last_received"), instant(load.progress.get("clock"))
        )
        load.progress["clock"] = (
            load.written(UNFINISHED_ORDERS).agg(max_received.cast("string")).first()[0]
        )

    return _build_job(states, path, apply_batch, UNFINISHED_ORDERS)


def stalled_orders(snapshot: Snapshot, timeout_seconds: int = 2 * HOUR) -> DataFrame:
    """Return unfinished orders idle for longer than the timeout, as of the stream's last received message."""
    idle_seconds = seconds_between(
        col("last_sent"), instant(snapshot.progress.get("clock"))
    )
    return (
        snapshot.read(UNFINISHED_ORDERS)
        .where(idle_seconds > timeout_seconds)
        .withColumn("silent_seconds", floor(idle_seconds).cast("bigint"))
        .drop("last_received")
    )


def user_sessions_job(
    enriched: DataFrame, path: str, gap_seconds: int = 30 * MINUTE
) -> StreamJob:
    """Build the `user_sessions` job: group a user's consecutive orders that are at most `gap_seconds` apart.

    Each batch recomputes only the time range of each user's history that its new orders can affect.
    """
    gap = seconds(gap_seconds)

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        deduped = load.keep(batch_df.distinct())
        load.focus(deduped, "user_id")
        load.append(
            PLACEMENTS,
            get_new_records(load.stored(PLACEMENTS), deduped, PLACEMENTS.key),
        )

        batch_bounds = _get_user_time_bounds(
            load.written(PLACEMENTS).select("user_id", "order_dt", "order_dt")
        )
        affected = load.keep(
            lookup(load.stored(USER_SESSIONS), batch_bounds, ["user_id"])
            .where(
                (col("session_end") + gap >= col("first"))
                & (col("session_start") - gap <= col("last"))
            )
            .select(*USER_SESSIONS.columns)
        )
        bounds = _get_user_time_bounds(
            batch_bounds.union(
                affected.select("user_id", "session_start", "session_end")
            )
        )
        placements = lookup(load.merged(PLACEMENTS), bounds, ["user_id"]).where(
            "order_dt BETWEEN first AND last"
        )
        recomputed = sessionize(placements, gap_seconds)
        # Tombstone each affected session unless a recomputed one has the same start.
        upserts = get_latest_records(
            recomputed.unionByName(affected.withColumn("order_cnt", lit(0))),
            USER_SESSIONS.key,
            "order_cnt",
        )
        load.append(
            USER_SESSIONS,
            get_changed_records(
                affected, upserts, USER_SESSIONS.key, USER_SESSIONS.values
            ),
        )

    return _build_job(
        order_messages(enriched).select(*PLACEMENTS.columns).dropna(),
        path,
        apply_batch,
        USER_SESSIONS,
        PLACEMENTS,
    )


def sessionize(placements: DataFrame, gap_seconds: int) -> DataFrame:
    """Group `user_id, order_id, order_dt` rows into sessions.

    A user's orders within one gap-sized time bucket always share a session. The window therefore runs
    over one row per user and bucket, so its size is bounded by the time range even for skewed users.
    """
    bucketed = placements.withColumn(
        "slot", floor_timestamp(col("order_dt"), gap_seconds)
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = col("first") <= lag("last").over(user_window) + seconds(
        gap_seconds
    )
    session_starts = (
        bucketed.groupBy("user_id", "slot")
        .agg(F.min("order_dt").alias("first"), F.max("order_dt").alias("last"))
        .withColumn("start", when(is_same_session, None).otherwise(col("first")))
        .select(
            "user_id", "slot", F.max("start").over(user_window).alias("session_start")
        )
    )
    return (
        lookup(bucketed, session_starts, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("order_dt").alias("session_end"),
            count_distinct("order_id").alias("order_cnt"),
        )
    )


def _get_user_time_bounds(intervals: DataFrame) -> DataFrame:
    """Return each user's `first` and `last` timestamps from positional (user, start, end) columns."""
    renamed = intervals.toDF("user_id", "first", "last")
    return renamed.groupBy("user_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _apply_deltas(load: Load, totals: Table, deltas: DataFrame) -> DataFrame:
    """Add the deltas to the stored `totals` and return the affected rows."""
    sums = deltas.groupBy(*totals.key).agg(
        *(F.sum(name).alias(f"{name}_delta") for name in totals.values)
    )
    return sums.join(load.stored(totals), list(totals.key), "left").selectExpr(
        *totals.key,
        *(f"zeroifnull({name}) + {name}_delta AS {name}" for name in totals.values),
    )


def _build_job(
    source: DataFrame,
    path: str,
    apply: Callable[[Load, DataFrame], None],
    *tables: Table,
) -> StreamJob:
    return StreamJob(
        tables[0].name, source, Layer(source.sparkSession, path, tables), apply
    )
