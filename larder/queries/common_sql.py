"""Common table expressions (CTEs) shared by the DuckDB queries that define expected results."""

OPEN_END = "TIMESTAMP '4000-01-01'"


def as_text(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%f')"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def json_array(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'ARRAY' THEN json_extract({document}, '{path}[*]') END"


def _parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMP) END"


def _parse_amount(field: str) -> str:
    # DuckDB's JSON reader parses long numbers as doubles, so extract the digits from the raw text.
    digits = rf"""regexp_extract(body, '"{field}"\s*:\s*"?([^,"}}\s]+)', 1)"""
    return f"CASE WHEN (doc ->> '$.payload.{field}') IS NOT NULL THEN TRY_CAST({digits} AS DECIMAL(19, 5)) END"


DECODED = f"""
parsed AS (SELECT *, {json_object("body")} AS doc FROM order_messages),
decoded AS (
    SELECT arrival, received_at, batch_ts, body, doc,
           coalesce((doc ->> 'object_type') = 'order', false) AS is_order,
           CASE WHEN regexp_full_match(doc ->> 'object_id', '-?[0-9]+')
                THEN TRY_CAST(doc ->> 'object_id' AS BIGINT) END AS object_id,
           {_parse_timestamp("(doc ->> 'sent_dttm')")} AS sent_dttm,
           {_parse_timestamp("(doc ->> '$.payload.date')")} AS order_dt,
           doc ->> '$.payload.user.id' AS user_id,
           doc ->> '$.payload.restaurant.id' AS restaurant_id,
           doc ->> '$.payload.final_status' AS final_status,
           {_parse_amount("cost")} AS cost,
           {_parse_amount("payment")} AS payment,
           list_transform({json_array("doc", "$.payload.order_items")},
                          lambda item: {{id: item ->> 'id', name: item ->> 'name'}}) AS items,
           list_transform({json_array("doc", "$.payload.statuses")},
                          lambda entry: {{status: entry ->> 'status', dttm: {_parse_timestamp("(entry ->> 'dttm')")}}}) AS statuses
    FROM parsed),
decoded_items AS (
    SELECT arrival, batch_ts, user_id, restaurant_id,
           generate_subscripts(items, 1) - 1 AS item_no, unnest(items) AS item
    FROM decoded WHERE is_order)"""

DOCUMENT_VERSIONS = f"""
writes AS (SELECT *, {json_object("body")} AS doc FROM document_writes),
user_versions AS (
    SELECT _id, name, login, NULL::BIGINT AS write_seq, NULL::TIMESTAMP AS written_at FROM user_docs
    UNION ALL
    SELECT doc_key, doc ->> 'name', doc ->> 'login', write_seq, written_at
    FROM writes WHERE doc_type = 'user' AND doc IS NOT NULL),
restaurant_versions AS (
    SELECT _id, name, menu, NULL::BIGINT AS write_seq, NULL::TIMESTAMP AS written_at FROM restaurant_docs
    UNION ALL
    SELECT doc_key, doc ->> 'name',
           list_transform({json_array("doc", "$.menu")},
                          lambda entry: {{_id: entry ->> '_id', category: entry ->> 'category'}}),
           write_seq, written_at
    FROM writes WHERE doc_type = 'restaurant' AND doc IS NOT NULL),
fresh_users AS (
    SELECT * FROM user_versions QUALIFY row_number() OVER (PARTITION BY _id ORDER BY write_seq DESC NULLS LAST) = 1),
fresh_restaurants AS (
    SELECT * FROM restaurant_versions
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY write_seq DESC NULLS LAST) = 1)"""


def menu_entries(restaurants: str) -> str:
    return f"""
    SELECT restaurant_id, entry._id AS product_id,
           last(entry.category ORDER BY position) AS category, count(*) AS entry_cnt
    FROM (SELECT _id AS restaurant_id, generate_subscripts(menu, 1) AS position, unnest(menu) AS entry
          FROM {restaurants})
    WHERE entry._id IS NOT NULL
    GROUP BY 1, 2"""


def validation_query(
    users: str = "user_docs", restaurants: str = "restaurant_docs"
) -> str:
    """Return SQL that selects every row of `decoded` with its verdict and enriched payload."""
    return f"""
    SELECT d.arrival, d.batch_ts, d.object_id, 'order' AS object_type, d.sent_dttm, d.doc,
           CASE WHEN d.doc IS NULL THEN 'malformed'
                WHEN NOT d.is_order THEN 'skipped'
                WHEN d.object_id IS NULL OR d.sent_dttm IS NULL OR d.order_dt IS NULL OR d.cost IS NULL
                  OR d.payment IS NULL OR d.user_id IS NULL OR d.restaurant_id IS NULL OR d.final_status IS NULL
                  OR d.items IS NULL OR json_type(d.doc, '$.payload.statuses') NOT IN ('ARRAY', 'NULL')
                  OR len(list_filter(d.items, lambda item: item.id IS NULL OR item.name IS NULL)) > 0
                  OR len(list_filter(d.statuses, lambda entry: entry.status IS NULL OR entry.dttm IS NULL)) > 0
                THEN 'bad_field'
                WHEN u._id IS NULL THEN 'unknown_user'
                WHEN r._id IS NULL THEN 'unknown_restaurant'
                WHEN i.misses > 0 THEN 'unknown_product'
                ELSE 'accepted' END AS verdict,
           {{'user': {{id: d.user_id, name: u.name, login: u.login}}, restaurant: {{id: d.restaurant_id, name: r.name}},
             date: d.order_dt, cost: d.cost, payment: d.payment, final_status: d.final_status,
             order_items: coalesce(i.items, []), statuses: d.statuses}} AS payload
    FROM decoded d
    LEFT JOIN {users} u ON u._id = d.user_id
    LEFT JOIN {restaurants} r ON r._id = d.restaurant_id
    LEFT JOIN (
        SELECT arrival, count(*) - count(m.product_id) AS misses,
               list({{id: item.id, name: item.name, category: m.category}} ORDER BY item_no) AS items
        FROM decoded_items di
        LEFT JOIN ({menu_entries(restaurants)}) m ON m.restaurant_id = di.restaurant_id AND m.product_id = item.id
        GROUP BY arrival) i ON i.arrival = d.arrival"""


VALIDATED = f"{DECODED}, judged AS ({validation_query()}), accepted AS (SELECT * FROM judged WHERE verdict = 'accepted')"


def status_intervals(orders: str, key: str) -> str:
    """Return SQL for the status intervals of each row of `orders`, identified by `key`."""
    return f"""
    SELECT *, lead(start_dt) OVER later AS next_dt, lead(status) OVER later AS next_status,
           coalesce(lead(start_dt) OVER later - INTERVAL 1 SECOND, {OPEN_END}) AS end_dt
    FROM (SELECT {key}, entry.dttm AS start_dt, arg_max(entry.status, position) AS status
          FROM (SELECT {key}, generate_subscripts(statuses, 1) AS position, unnest(statuses) AS entry FROM {orders})
          WHERE entry.status IS NOT NULL AND entry.dttm IS NOT NULL
          GROUP BY ALL)
    WINDOW later AS (PARTITION BY {key} ORDER BY start_dt)"""


def _flat_orders(source: str) -> str:
    return f"""
    SELECT object_id AS order_id, * EXCLUDE (object_id, payload),
           payload.user.id AS user_id, payload.user.name AS username, payload.user.login AS userlogin,
           payload.restaurant.id AS restaurant_id, payload.restaurant.name AS restaurantname,
           payload.date AS order_dt, payload.cost AS cost, payload.payment AS payment,
           payload.final_status AS final_status, payload.order_items AS items, payload.statuses AS statuses
    FROM {source} WHERE object_type = 'order'"""


def vault(source: str = "enriched_orders") -> str:
    """Return CTEs that model a vault load of typed messages: `usable`, `loaded`, `loaded_items`, `loaded_statuses`."""
    return f"""
usable AS (
    SELECT * FROM ({_flat_orders(source)})
    WHERE COLUMNS(['user_id', 'username', 'userlogin', 'restaurant_id', 'restaurantname', 'order_dt', 'cost',
                   'payment', 'final_status', 'items']) IS NOT NULL
      AND len(list_filter(items, lambda item: item.id IS NULL OR item.name IS NULL OR item.category IS NULL)) = 0
      AND coalesce(len(list_filter(statuses, lambda entry: entry.status IS NULL OR entry.dttm IS NULL)), 0) = 0),
loaded AS (
    SELECT *, 0 AS item_no FROM usable
    QUALIFY row_number() OVER (PARTITION BY order_id, batch_ts ORDER BY arrival DESC) = 1),
loaded_items AS (
    SELECT order_id, batch_ts, arrival, restaurant_id, item_no,
           item.id AS product_id, item.name AS productname, item.category AS category_name
    FROM (SELECT order_id, batch_ts, arrival, restaurant_id,
                 generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM loaded)),
loaded_statuses AS ({status_intervals("loaded", "order_id, batch_ts")})"""


ORDERS = f"""
messages AS ({_flat_orders("enriched_orders")}),
current_orders AS (
    SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival DESC) = 1),
closed AS (SELECT * FROM current_orders WHERE final_status = 'CLOSED'),
closed_items AS (
    SELECT order_id, user_id, order_dt, item.id AS product_id, item.category AS category_name
    FROM (SELECT order_id, user_id, order_dt, unnest(items) AS item FROM closed))"""
