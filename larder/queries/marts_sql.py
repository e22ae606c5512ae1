"""The expected results of `larder.queries.marts`, in DuckDB SQL.

Unlike the library, these queries run every recount in full and then keep the latest value of each counter.
"""

from larder.queries.common_sql import VALIDATED, vault
from larder.queries.vault_sql import hub_key

_USERS_WITH_CLOSED_EVENTS = "SELECT DISTINCT user_id, batch_ts AS as_of FROM usable WHERE final_status = 'CLOSED'"


def _all_users(topic: str) -> str:
    return f"SELECT DISTINCT user_id, (SELECT max(batch_ts) FROM {topic}) AS as_of FROM loaded"


def _purchases(requests_sql: str) -> str:
    return f"""
    requests AS ({requests_sql}),
    known_statuses AS (
        SELECT * FROM (SELECT DISTINCT as_of FROM requests) JOIN loaded_statuses ON batch_ts <= as_of
        QUALIFY row_number() OVER (PARTITION BY as_of, order_id, end_dt ORDER BY batch_ts DESC) = 1),
    purchases AS (
        SELECT DISTINCT r.user_id, r.as_of, o.order_id, i.product_id
        FROM requests r
        JOIN loaded o ON o.user_id = r.user_id AND o.batch_ts <= r.as_of
        JOIN known_statuses s ON s.order_id = o.order_id AND s.as_of = r.as_of
        JOIN loaded_items i ON i.order_id = o.order_id AND i.batch_ts <= r.as_of
        WHERE s.status = 'CLOSED' AND r.as_of BETWEEN s.start_dt AND s.end_dt)"""


def _product_counters(requests_sql: str) -> str:
    return f"""
    WITH {_purchases(requests_sql)},
    counts AS (
        SELECT user_id, product_id, as_of, count(*) AS order_cnt FROM purchases GROUP BY 1, 2, 3
        QUALIFY as_of = max(as_of) OVER (PARTITION BY user_id, product_id))
    SELECT user_id, product_id, last(productname ORDER BY batch_ts, arrival, item_no) AS product_name, order_cnt
    FROM counts JOIN loaded_items USING (product_id)
    WHERE batch_ts <= as_of GROUP BY user_id, product_id, order_cnt"""


def _category_counters(requests_sql: str) -> str:
    return f"""
    WITH {_purchases(requests_sql)}
    SELECT user_id, category_name, count(DISTINCT order_id) AS order_cnt
    FROM purchases JOIN (SELECT DISTINCT product_id, category_name, batch_ts FROM loaded_items) USING (product_id)
    WHERE batch_ts <= as_of GROUP BY user_id, category_name, as_of
    QUALIFY as_of = max(as_of) OVER (PARTITION BY user_id, category_name)"""


def _as_one_batch(messages: str, topic: str) -> str:
    load_time = f"(SELECT max(batch_ts) FROM {topic})"
    return f"SELECT arrival, {load_time} AS batch_ts, object_id, object_type, payload FROM {messages}"


INCREMENTAL_PRODUCT_COUNTERS = (
    f"WITH {vault()} SELECT * FROM ({_product_counters(_USERS_WITH_CLOSED_EVENTS)})"
)
INCREMENTAL_CATEGORY_COUNTERS = (
    f"WITH {vault()} SELECT * FROM ({_category_counters(_USERS_WITH_CLOSED_EVENTS)})"
)
REBUILT_PRODUCT_COUNTERS = (
    f"WITH {vault()} SELECT * FROM ({_product_counters(_all_users('enriched_orders'))})"
)
REBUILT_CATEGORY_COUNTERS = f"WITH {vault()} SELECT * FROM ({_category_counters(_all_users('enriched_orders'))})"

PRODUCT_COUNTERS_FROM_RAW_TOPIC = f"""
WITH {VALIDATED}, {vault("accepted")}
SELECT * FROM ({_product_counters(_USERS_WITH_CLOSED_EVENTS)})"""

BACKFILLED_CATEGORY_COUNTERS = f"""
WITH {VALIDATED}, archive AS ({_as_one_batch("accepted", "order_messages")}), {vault("archive")}
SELECT * FROM ({_category_counters(_all_users("order_messages"))})"""

CATEGORY_COUNTERS_OVER_BOTH_TOPICS = f"""
WITH {VALIDATED},
both_topics AS (
    {_as_one_batch("enriched_orders", "enriched_orders")}
    UNION ALL SELECT arrival, batch_ts, object_id, object_type, payload FROM accepted),
{vault("both_topics")}
SELECT * FROM ({_category_counters(_USERS_WITH_CLOSED_EVENTS)})"""

LATEST_AMOUNTS_AND_EVENT_COUNTS = f"""
WITH {VALIDATED}, {vault("accepted")}
SELECT order_id, last(cost ORDER BY arrival) AS cost, last(payment ORDER BY arrival) AS payment,
       count(*) FILTER (final_status = 'CLOSED') AS closed_event_cnt
FROM usable GROUP BY order_id"""

PRODUCT_COUNTER_DRIFT = f"""
SELECT user_id, product_id,
       CASE WHEN s.order_cnt IS NULL THEN 'missing' WHEN r.order_cnt IS NULL THEN 'obsolete'
            WHEN s.order_cnt != r.order_cnt THEN 'count' ELSE 'name' END AS drift,
       s.order_cnt AS stored_cnt, r.order_cnt AS recount_cnt,
       s.product_name AS stored_name, r.product_name AS recount_name
FROM ({INCREMENTAL_PRODUCT_COUNTERS}) s FULL JOIN ({REBUILT_PRODUCT_COUNTERS}) r USING (user_id, product_id)
WHERE s.order_cnt IS DISTINCT FROM r.order_cnt OR s.product_name != r.product_name"""

SERVED_COUNTERS = f"""
SELECT 'user_product_counters' AS mart, {hub_key("user")} AS user_id, {hub_key("product")} AS item_id,
       product_name AS item_name, order_cnt
FROM ({INCREMENTAL_PRODUCT_COUNTERS})
UNION ALL
SELECT 'user_category_counters', {hub_key("user")}, {hub_key("category")}, category_name, order_cnt
FROM ({INCREMENTAL_CATEGORY_COUNTERS})"""
