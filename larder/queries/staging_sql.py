"""DuckDB reference queries that compute the expected results of `larder.queries.staging`."""

from larder.queries.common_sql import (
    DECODED,
    DOCUMENT_VERSIONS,
    VALIDATED,
    validation_query,
    menu_entries,
)

DECODED_ORDERS = f"""
WITH {DECODED}
SELECT arrival, object_id, sent_dttm, order_dt, user_id, restaurant_id, final_status, cost, payment,
       len(items) AS item_cnt, len(statuses) AS status_cnt
FROM decoded WHERE is_order"""

MESSAGE_VERDICTS = f"WITH {VALIDATED} SELECT arrival, verdict FROM judged"

MENU_CATEGORIES = menu_entries("restaurant_docs")

REFRESHED_RESTAURANTS = f"""
WITH {DOCUMENT_VERSIONS},
changes AS (
    SELECT restaurant_id, count(new.entry_cnt) AS product_cnt,
           count(*) - count(old.entry_cnt) AS added_cnt, count(*) - count(new.entry_cnt) AS removed_cnt
    FROM ({menu_entries("fresh_restaurants")}) new
    FULL JOIN ({menu_entries("restaurant_docs")}) old USING (restaurant_id, product_id)
    GROUP BY 1)
SELECT _id AS restaurant_id, name, write_seq, coalesce(product_cnt, 0) AS product_cnt,
       coalesce(added_cnt, 0) AS added_cnt, coalesce(removed_cnt, 0) AS removed_cnt
FROM fresh_restaurants LEFT JOIN changes ON changes.restaurant_id = _id"""

ENRICHED_ITEMS = f"""
WITH {DECODED}
SELECT arrival, item_no::INTEGER AS item_no, item.id AS product_id, item.name AS product_name,
       u.name AS user_name, u.login AS user_login, r.name AS restaurant_name, m.category,
       u._id IS NOT NULL AND m.product_id IS NOT NULL AS resolved
FROM decoded_items i
LEFT JOIN user_docs u ON u._id = i.user_id
LEFT JOIN restaurant_docs r ON r._id = i.restaurant_id
LEFT JOIN ({MENU_CATEGORIES}) m ON m.restaurant_id = i.restaurant_id AND m.product_id = item.id"""

LIVE_LOOKUPS = f"""
WITH {DECODED}, {DOCUMENT_VERSIONS},
seen AS (
    SELECT arrival, items, u.name AS user_name, u.login AS user_login, r.name AS restaurant_name,
           u._id IS NOT NULL AND r._id IS NOT NULL AS found,
           list_transform(r.menu, lambda entry: entry._id) AS offered
    FROM decoded d
    LEFT JOIN user_versions u ON u._id = d.user_id AND coalesce(u.written_at <= d.batch_ts, true)
    LEFT JOIN restaurant_versions r ON r._id = d.restaurant_id AND coalesce(r.written_at <= d.batch_ts, true)
    WHERE is_order
    QUALIFY row_number() OVER (
        PARTITION BY arrival ORDER BY u.write_seq DESC NULLS LAST, r.write_seq DESC NULLS LAST) = 1)
SELECT arrival, user_name, user_login, restaurant_name,
       coalesce(len(list_filter(items, lambda item: list_contains(offered, item.id) IS NOT TRUE)), 0)
           AS unknown_item_cnt,
       found AND unknown_item_cnt = 0 AS resolved
FROM seen"""

# Excludes the message column because its exact JSON formatting is unspecified.
PUBLISHED_MESSAGE_FIELDS = f"""
WITH {VALIDATED}
SELECT arrival, object_id, payload.user.login AS user_login, payload.restaurant.name AS restaurant_name,
       payload.order_items[1].category AS first_category, doc ->> '$.payload.comment' AS comment
FROM accepted"""

STAGED_ORDERS = f"""
WITH {VALIDATED}
SELECT object_id, sent_dttm, payload.date AS order_dt, payload.cost AS cost, payload.payment AS payment,
       payload.final_status AS final_status,
       payload.user.id AS user_id, payload.user.name AS user_name, payload.user.login AS user_login,
       payload.restaurant.id AS restaurant_id, payload.restaurant.name AS restaurant_name,
       len(payload.order_items) AS item_cnt,
       len(list_distinct(list_transform(payload.order_items, lambda item: item.category))) AS category_cnt
FROM accepted
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY arrival DESC) = 1"""

STAGING_CHANGE_COUNTS = """
WITH steps AS (
    SELECT *, lag(arrival) OVER applied IS NULL AS inserts,
           (sent_dttm, payload) IS DISTINCT FROM lag((sent_dttm, payload)) OVER applied AS writes
    FROM enriched_orders WHERE object_type = 'order'
    WINDOW applied AS (PARTITION BY object_id ORDER BY arrival))
SELECT object_id, last(sent_dttm ORDER BY arrival) AS sent_dttm,
       last(payload.final_status ORDER BY arrival) AS final_status,
       last(payload.cost ORDER BY arrival) AS cost, last(payload.payment ORDER BY arrival) AS payment,
       count(*) AS message_cnt, count(*) FILTER (writes AND NOT inserts) AS update_cnt,
       max(arrival) FILTER (writes) AS changed_arrival
FROM steps GROUP BY object_id"""

RETRY_OUTCOMES = f"""
WITH {VALIDATED}, {DOCUMENT_VERSIONS},
retried AS (
    SELECT arrival, old.object_id, old.verdict AS old_verdict, new.verdict AS new_verdict
    FROM judged old JOIN ({validation_query("fresh_users", "fresh_restaurants")}) new USING (arrival)
    WHERE old.verdict LIKE 'unknown%'),
winners AS (
    SELECT max(arrival) AS arrival
    FROM (SELECT object_id, arrival FROM accepted
          UNION ALL SELECT object_id, arrival FROM retried WHERE new_verdict = 'accepted')
    GROUP BY object_id)
SELECT *, arrival IN (SELECT arrival FROM winners) AS staged FROM retried"""
