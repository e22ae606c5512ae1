"""The expected results of `larder.queries.vault`, in DuckDB SQL."""

from larder.queries.common_sql import OPEN_END, as_text, vault

_SOURCE = "'stg-service-orders' AS load_src"


def _uuid(hex_digits: str) -> str:
    return f"CAST(CAST({hex_digits} AS UUID) AS VARCHAR)"


_BUSINESS_KEYS = {
    "order": "order_id",
    "user": "user_id",
    "product": "product_id",
    "restaurant": "restaurant_id",
    "category": "category_name",
}


def hub_key(entity: str) -> str:
    if entity == "order":
        return _uuid(
            "lpad(lower(hex(order_id)), 16, '0') || left(sha256('h_order'), 16)"
        )
    return _uuid(f"md5('h_{entity}|' || {_BUSINESS_KEYS[entity]})")


def _hub(entity: str, source: str, extra_columns: str = "") -> str:
    business_key = _BUSINESS_KEYS[entity]
    return f"""
    SELECT {hub_key(entity)} AS h_{entity}_pk, {business_key}, {extra_columns} min(batch_ts) AS load_dt, {_SOURCE}
    FROM {source} GROUP BY {business_key}"""


def _link(left: str, right: str, source: str) -> str:
    business_keys = f"{_BUSINESS_KEYS[left]}, {_BUSINESS_KEYS[right]}"
    surrogate_key = _uuid(
        f"md5('l_{left}_{right}|' || {hub_key(left)} || '|' || {hub_key(right)})"
    )
    return f"""
    SELECT {surrogate_key} AS hk_{left}_{right}_pk, {hub_key(left)} AS h_{left}_pk, {hub_key(right)} AS h_{right}_pk,
           {business_keys}, min(batch_ts) AS load_dt, {_SOURCE}
    FROM {source} GROUP BY {business_keys}"""


def _versions(key: str, attributes: str, source: str) -> str:
    return f"""
    SELECT {key}, {attributes}, batch_ts AS load_dt
    FROM (SELECT * FROM {source}
          QUALIFY row_number() OVER (PARTITION BY {key}, batch_ts ORDER BY arrival DESC, item_no DESC) = 1)
    QUALIFY row({attributes}) IS DISTINCT FROM lag(row({attributes})) OVER (PARTITION BY {key} ORDER BY batch_ts)"""


def _history(key: str, attributes: str, source: str) -> str:
    end_dt = f"coalesce(lead(load_dt) OVER (PARTITION BY {key} ORDER BY load_dt) - INTERVAL 1 SECOND, {OPEN_END})"
    return f"""
    WITH {vault()}
    SELECT {key}, {attributes}, {_SOURCE}, {as_text("load_dt")} AS start_dt, {as_text(end_dt)} AS end_dt
    FROM ({_versions(key, attributes, source)})"""


# Table name -> query returning its rows with the `load_dt` at which they were first loaded.
_TABLE_QUERIES = {
    "h_order": _hub("order", "loaded", "arg_min(order_dt, batch_ts) AS order_dt,"),
    "h_user": _hub("user", "loaded"),
    "h_product": _hub("product", "loaded_items"),
    "h_restaurant": _hub("restaurant", "loaded"),
    "h_category": _hub("category", "loaded_items"),
    "l_order_product": _link("order", "product", "loaded_items"),
    "l_order_user": _link("order", "user", "loaded"),
    "l_product_category": _link("product", "category", "loaded_items"),
    "l_product_restaurant": _link("product", "restaurant", "loaded_items"),
    "s_order_cost": _versions("order_id", "cost, payment", "loaded"),
    "s_order_status": "SELECT min(batch_ts) AS load_dt FROM loaded_statuses GROUP BY order_id, end_dt",
    "s_product_names": _versions("product_id", "productname", "loaded_items"),
    "s_restaurant_names": _versions("restaurant_id", "restaurantname", "loaded"),
    "s_user_names": _versions("user_id", "username, userlogin", "loaded"),
}

ORDER_HUB = f"WITH {vault()} {_TABLE_QUERIES['h_order']}"
USER_HUB = f"WITH {vault()} {_TABLE_QUERIES['h_user']}"
PRODUCT_HUB = f"WITH {vault()} {_TABLE_QUERIES['h_product']}"
RESTAURANT_HUB = f"WITH {vault()} {_TABLE_QUERIES['h_restaurant']}"
CATEGORY_HUB = f"WITH {vault()} {_TABLE_QUERIES['h_category']}"

ORDER_PRODUCT_LINK = f"WITH {vault()} {_TABLE_QUERIES['l_order_product']}"
ORDER_USER_LINK = f"WITH {vault()} {_TABLE_QUERIES['l_order_user']}"
PRODUCT_CATEGORY_LINK = f"WITH {vault()} {_TABLE_QUERIES['l_product_category']}"
PRODUCT_RESTAURANT_LINK = f"WITH {vault()} {_TABLE_QUERIES['l_product_restaurant']}"

COST_HISTORY = _history("order_id", "cost, payment", "loaded")
PRODUCT_NAME_HISTORY = _history("product_id", "productname", "loaded_items")
RESTAURANT_NAME_HISTORY = _history("restaurant_id", "restaurantname", "loaded")
USER_NAME_HISTORY = _history("user_id", "username, userlogin", "loaded")

_STORED_STATUSES = """
    SELECT * FROM loaded_statuses
    QUALIFY row_number() OVER (PARTITION BY order_id, end_dt ORDER BY batch_ts DESC) = 1"""

STATUS_TIMELINES = f"""
WITH {vault()}
SELECT order_id, status, {_SOURCE}, {as_text("start_dt")} AS start_dt, {as_text("end_dt")} AS end_dt
FROM ({_STORED_STATUSES})"""

TABLE_SIZES_BY_BATCH = f"WITH {vault()} " + " UNION ALL ".join(
    f"""
    SELECT batch_ts, '{table}' AS table_name, count(load_dt) AS row_cnt
    FROM (SELECT DISTINCT batch_ts FROM enriched_orders)
    LEFT JOIN ({query}) ON load_dt <= batch_ts GROUP BY batch_ts"""
    for table, query in _TABLE_QUERIES.items()
)

COSTS_AND_EVENT_COUNTS = f"""
WITH {vault()}
SELECT order_id, arg_max(cost, load_dt) AS cost, arg_max(payment, load_dt) AS payment, count(*) AS version_cnt,
       (SELECT count(*) FROM usable u WHERE u.order_id = v.order_id AND final_status = 'CLOSED') AS closed_event_cnt
FROM ({_TABLE_QUERIES["s_order_cost"]}) v GROUP BY order_id"""

_PHASES = {
    "after_failure": "load_dt < (SELECT max(batch_ts) FROM enriched_orders)",
    "after_retry": "true",
}
TABLE_SIZES_AFTER_FAILURE_AND_RETRY = f"WITH {vault()} " + " UNION ALL ".join(
    f"SELECT '{phase}' AS phase, '{table}' AS table_name, count(*) AS row_cnt FROM ({_TABLE_QUERIES[table]}) WHERE {is_visible}"
    for phase, is_visible in _PHASES.items()
    for table in ("h_order", "l_order_product", "s_order_cost")
)

# Excludes the raw `event` column, whose exact serialization is unspecified.
CLOSED_EVENT_FIELDS = f"""
WITH {vault()}
SELECT arrival, order_id AS object_id, strftime(batch_ts, '%Y-%m-%d %H:%M:%S.%g') AS sent_dttm, order_dt, user_id,
       coalesce(array_to_string(list_transform(items, lambda item: item.id), ','), '') AS product_ids,
       coalesce(array_to_string(list_transform(items, lambda item: item.category), ','), '') AS category_names
FROM usable WHERE final_status = 'CLOSED'"""

ORDERS_AT_REPORTING_INSTANT = f"""
WITH {vault()},
amounts AS (
    SELECT order_id, arg_min(order_dt, batch_ts) AS order_dt,
           arg_max(cost, batch_ts) AS cost, arg_max(payment, batch_ts) AS payment
    FROM loaded WHERE batch_ts <= TIMESTAMP '2024-02-12' GROUP BY 1),
products AS (
    SELECT order_id, count(DISTINCT product_id) AS product_cnt
    FROM loaded_items WHERE batch_ts <= TIMESTAMP '2024-02-12' GROUP BY 1),
states AS (
    SELECT order_id, last(status ORDER BY start_dt, end_dt) AS status
    FROM ({_STORED_STATUSES}) WHERE TIMESTAMP '2024-02-12' BETWEEN start_dt AND end_dt GROUP BY 1)
SELECT order_id, order_dt, cost, payment, coalesce(product_cnt, 0) AS product_cnt, status
FROM amounts LEFT JOIN products USING (order_id) LEFT JOIN states USING (order_id)"""

RESTATEMENTS = f"""
WITH {vault()},
steps AS (
    SELECT batch_ts, first_value(order_dt::DATE) OVER loads AS order_day,
           cost - lag(cost) OVER loads AS cost_delta, payment - lag(payment) OVER loads AS payment_delta
    FROM loaded WINDOW loads AS (PARTITION BY order_id ORDER BY batch_ts))
SELECT batch_ts, order_day, count(*) AS order_cnt, sum(cost_delta) AS cost_delta, sum(payment_delta) AS payment_delta
FROM steps WHERE steps.cost_delta != 0 OR steps.payment_delta != 0 GROUP BY 1, 2"""
