"""DuckDB reference queries that compute the expected results of `larder.queries.monitors`."""

from larder.queries.common_sql import DECODED, ORDERS

BATCH_COUNTS = f"""
WITH {DECODED}
SELECT batch_ts, count(*) AS message_cnt, count(*) - count(doc) AS malformed_cnt,
       count(*) FILTER (is_order) AS order_cnt, count(doc) FILTER (NOT is_order) AS other_cnt,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM decoded GROUP BY batch_ts"""

DEDUPLICATED_MESSAGES = """
SELECT min(arrival) AS first_arrival, max(arrival) AS last_arrival, count(*) AS copy_cnt,
       first(message_key ORDER BY arrival) AS message_key
FROM order_messages WHERE body IS NOT NULL GROUP BY body"""

HOURLY_CLOSED_ORDERS = f"""
WITH {ORDERS}
SELECT restaurant_id, date_trunc('hour', order_dt) AS hour_start,
       count(DISTINCT order_id) AS order_cnt, count(DISTINCT user_id) AS buyer_cnt, count(*) AS message_cnt
FROM messages WHERE final_status = 'CLOSED' AND restaurant_id IS NOT NULL AND order_dt IS NOT NULL GROUP BY 1, 2"""

RESTAURANT_TOTALS = f"""
WITH {ORDERS}
SELECT restaurant_id, count(*) FILTER (final_status = 'CLOSED') AS closed_cnt,
       count(*) FILTER (final_status = 'CANCELLED') AS cancelled_cnt,
       count(*) - closed_cnt - cancelled_cnt AS other_cnt,
       coalesce(sum(payment) FILTER (final_status = 'CLOSED'), 0) AS revenue
FROM current_orders WHERE restaurant_id IS NOT NULL GROUP BY 1"""

CLOSE_LATENCIES = f"""
WITH {ORDERS}
SELECT o.order_id, opened_at, min(c.sent_dttm) AS closed_at,
       (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS latency_seconds, closed_at IS NOT NULL AS on_time
FROM (SELECT order_id, min(sent_dttm) AS opened_at FROM messages WHERE final_status = 'OPEN' GROUP BY 1) o
LEFT JOIN messages c ON c.order_id = o.order_id AND c.final_status = 'CLOSED'
                    AND c.sent_dttm BETWEEN opened_at AND opened_at + INTERVAL 2 HOUR
GROUP BY 1, 2"""

STALLED_ORDERS = f"""
WITH {ORDERS}
SELECT order_id, restaurant_id, final_status, sent_dttm AS last_sent,
       (epoch_us(clock) - epoch_us(sent_dttm)) // 1000000 AS silent_seconds
FROM (SELECT *, max(received_at) OVER () AS clock FROM messages
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_dttm DESC, arrival DESC) = 1)
WHERE coalesce(final_status NOT IN ('CLOSED', 'CANCELLED'), true) AND sent_dttm < clock - INTERVAL 2 HOUR"""

USER_SESSIONS = f"""
WITH {ORDERS},
marked AS (
    SELECT user_id, order_id, order_dt,
           (order_dt <= lag(order_dt) OVER (PARTITION BY user_id ORDER BY order_dt) + INTERVAL 30 MINUTE)
               IS NOT TRUE AS starts
    FROM messages WHERE user_id IS NOT NULL AND order_dt IS NOT NULL)
SELECT user_id, min(order_dt) AS session_start, max(order_dt) AS session_end, count(DISTINCT order_id) AS order_cnt
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY order_dt) AS session FROM marked)
GROUP BY user_id, session"""
