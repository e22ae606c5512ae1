"""The expected results of `larder.queries.audits`, in DuckDB SQL."""

from larder.queries.common_sql import (
    DECODED,
    VALIDATED,
    ORDERS,
    json_array,
    status_intervals,
    vault,
)

FIELD_USAGE = f"""
WITH {DECODED},
objects AS (
    SELECT arrival, received_at, 'envelope' AS level, doc AS object FROM decoded WHERE is_order
    UNION ALL SELECT arrival, received_at, 'payload', doc -> 'payload' FROM decoded WHERE is_order
    UNION ALL SELECT arrival, received_at, 'item', unnest({json_array("doc", "$.payload.order_items")})
              FROM decoded WHERE is_order)
SELECT level, field, count(DISTINCT arrival) AS message_cnt,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       CASE level
           WHEN 'envelope' THEN field IN ('object_id', 'object_type', 'sent_dttm', 'payload')
           WHEN 'payload' THEN
               field IN ('user', 'restaurant', 'date', 'cost', 'payment', 'final_status', 'order_items', 'statuses')
           ELSE field IN ('id', 'name') END AS declared
FROM (SELECT *, unnest(json_keys(object)) AS field FROM objects) GROUP BY 1, 2"""

FAILED_POLLS = f"""
WITH {VALIDATED},
polled AS (SELECT *, (row_number() OVER (ORDER BY arrival) - 1) // 50 AS poll_no FROM judged),
failed AS (SELECT poll_no FROM polled WHERE verdict NOT IN ('accepted', 'skipped')),
saved AS (SELECT object_id FROM polled WHERE verdict = 'accepted' AND poll_no NOT IN (FROM failed))
SELECT poll_no, min(arrival) AS first_arrival, max(arrival) AS last_arrival,
       count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS bad_cnt,
       count(*) FILTER (verdict = 'accepted') AS accepted_cnt,
       count(DISTINCT object_id) FILTER (verdict = 'accepted' AND object_id NOT IN (FROM saved)) AS lost_order_cnt
FROM polled WHERE poll_no IN (FROM failed) GROUP BY poll_no"""

LATENESS_PROFILE = """
SELECT received_at::DATE AS received_day,
       CASE WHEN late = 0 THEN 'in_order' WHEN late <= 60e6 THEN 'minute' WHEN late <= 3600e6 THEN 'hour'
            WHEN late <= 86400e6 THEN 'day' WHEN late <= 604800e6 THEN 'week' ELSE 'longer' END AS bucket,
       count(*) AS message_cnt, max(late) // 1000000 AS max_late_seconds
FROM (SELECT *, epoch_us(max(sent_dttm) OVER (ORDER BY arrival)) - epoch_us(sent_dttm) AS late FROM enriched_orders)
GROUP BY 1, 2"""

LATE_OVERWRITES = f"""
WITH {ORDERS}
SELECT order_id, staged.sent_dttm AS staged_sent, max(newer.sent_dttm) AS newest_sent,
       staged.final_status AS staged_status,
       last(newer.final_status ORDER BY newer.sent_dttm, newer.arrival) AS newest_status,
       last(newer.arrival ORDER BY newer.sent_dttm, newer.arrival) AS newest_arrival, count(*) AS newer_cnt
FROM current_orders staged JOIN messages newer USING (order_id)
WHERE newer.sent_dttm > staged.sent_dttm
GROUP BY order_id, staged.sent_dttm, staged.final_status"""

CLOSED_MISMATCHES = f"""
WITH {ORDERS},
timeline AS (
    SELECT order_id, status AS timeline_status FROM ({status_intervals("current_orders", "order_id")})
    WHERE (SELECT max(batch_ts) FROM enriched_orders) BETWEEN start_dt AND end_dt)
SELECT order_id, final_status, timeline_status,
       if(final_status = 'CLOSED', 'announced_only', 'timeline_only') AS mismatch
FROM current_orders LEFT JOIN timeline USING (order_id)
WHERE coalesce(final_status = 'CLOSED', false) != coalesce(timeline_status = 'CLOSED', false)"""

STALE_LINKS = f"""
WITH {vault()},
links AS (
    SELECT order_id, batch_ts, 'l_order_user' AS link_name, user_id AS linked_id FROM loaded
    UNION ALL SELECT order_id, batch_ts, 'l_order_product', product_id FROM loaded_items)
SELECT order_id, link_name, linked_id, min(batch_ts) AS first_batch_ts, max(batch_ts) AS last_batch_ts
FROM links GROUP BY 1, 2, 3
HAVING last_batch_ts < (SELECT max(batch_ts) FROM loaded WHERE loaded.order_id = links.order_id)"""
