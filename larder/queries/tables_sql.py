"""The expected results of `larder.queries.tables`, in DuckDB SQL."""

from larder.queries.common_sql import (
    DOCUMENT_VERSIONS,
    OPEN_END,
    ORDERS,
    as_text,
    vault,
)
from larder.queries.vault_sql import hub_key

UPSERTED_USERS = f"""
WITH {DOCUMENT_VERSIONS}
SELECT new._id AS user_id, new.name, new.login,
       CASE WHEN old._id IS NULL THEN 'inserted'
            WHEN new.write_seq IS NULL THEN 'untouched'
            WHEN new.name IS DISTINCT FROM old.name OR new.login IS DISTINCT FROM old.login THEN 'updated'
            ELSE 'unchanged' END AS action
FROM fresh_users new LEFT JOIN user_docs old ON old._id = new._id"""

EXTENDED_PRODUCT_HUB = f"""
WITH {ORDERS}
SELECT h_product_pk, product_id, load_dt, load_src, false AS inserted FROM stored_h_product
UNION ALL
SELECT {hub_key("product")}, product_id, min(batch_ts), 'stg-service-orders', true
FROM (SELECT batch_ts, unnest(items).id AS product_id FROM messages)
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stored_h_product)
GROUP BY product_id"""

EXTENDED_USER_NAMES = f"""
WITH changed AS (
    SELECT h_user_pk, name, login
    FROM user_docs JOIN stored_h_user h ON user_id = _id
    WHERE name IS NOT NULL AND login IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM stored_s_user_names s
        WHERE s.h_user_pk = h.h_user_pk AND end_dt = {OPEN_END} AND username = name AND userlogin = login)),
marked AS (
    SELECT *, end_dt = {OPEN_END} AND h_user_pk IN (SELECT h_user_pk FROM changed) AS closes FROM stored_s_user_names)
SELECT h_user_pk, username, userlogin, load_src, {as_text("start_dt")} AS start_dt,
       {as_text("if(closes, TIMESTAMP '2024-02-25 23:59:59', end_dt)")} AS end_dt,
       if(closes, 'closed', 'kept') AS action
FROM marked
UNION ALL
SELECT h_user_pk, name, login, 'stg-service-orders', '2024-02-26 00:00:00.000000', {as_text(OPEN_END)}, 'opened'
FROM changed"""

_VERSION_END_DT = (
    f"coalesce(lead(start_dt) OVER versions - INTERVAL 1 SECOND, {OPEN_END})"
)
_HUBS = {
    "order": "order_id",
    "user": "user_id",
    "product": "product_id",
    "restaurant": "restaurant_id",
    "category": "category_name",
}
_LINKS = ("order_user", "order_product", "product_category", "product_restaurant")
_SATELLITES = (
    "order_cost",
    "order_status",
    "user_names",
    "product_names",
    "restaurant_names",
)


def _validation_ctes(
    table: str,
    source: str,
    pk: str,
    unique_key: str,
    order_by: str,
    hubs: dict[str, str],
) -> str:
    """Build two CTEs: `judged_<table>` with every stored row, and `<table>` without orphans and duplicates."""
    fk_conditions = "".join(
        f" AND {column} IN (SELECT row_pk FROM h_{hub})" for column, hub in hubs.items()
    )
    return f"""
judged_{table} AS MATERIALIZED (
    SELECT *, '{table}' AS table_name, {pk} AS row_pk,
           CASE WHEN true{fk_conditions} THEN first({pk}) OVER (PARTITION BY {unique_key} ORDER BY {order_by}, {pk}) END
               AS kept_pk
    FROM {source}),
{table} AS (SELECT * FROM judged_{table} WHERE row_pk = kept_pk)"""


def _hub_validation_ctes(hub: str) -> str:
    return _validation_ctes(
        f"h_{hub}", f"stored_h_{hub}", f"h_{hub}_pk", _HUBS[hub], "load_dt", {}
    )


def _link_validation_ctes(name: str) -> str:
    source = f"stored_links WHERE link_name = 'l_{name}'"
    hubs = dict(zip(("left_hub_pk", "right_hub_pk"), name.split("_"), strict=True))
    return _validation_ctes(
        f"l_{name}", source, "hk_link_pk", ", ".join(hubs), "load_dt", hubs
    )


def _satellite_validation_ctes(name: str) -> str:
    hub = name.partition("_")[0]
    unique_key = f"h_{hub}_pk, end_dt"
    hubs = {f"h_{hub}_pk": hub}
    return _validation_ctes(
        f"s_{name}",
        f"stored_s_{name}",
        f"hk_{name}_pk",
        unique_key,
        "start_dt DESC",
        hubs,
    )


_VALIDATION_CTES_BY_TABLE = {
    **{f"h_{hub}": _hub_validation_ctes(hub) for hub in _HUBS},
    **{f"l_{name}": _link_validation_ctes(name) for name in _LINKS},
    **{f"s_{name}": _satellite_validation_ctes(name) for name in _SATELLITES},
}
_VALIDATION_CTES = ",".join(_VALIDATION_CTES_BY_TABLE.values())

REJECTED_ROWS = f"""
WITH {_VALIDATION_CTES}
SELECT table_name, row_pk, CASE WHEN kept_pk IS NULL THEN 'orphan' ELSE 'duplicate' END AS reason, kept_pk
FROM ({" UNION ALL ".join(f"SELECT table_name, row_pk, kept_pk FROM judged_{table}" for table in _VALIDATION_CTES_BY_TABLE)})
WHERE row_pk IS DISTINCT FROM kept_pk"""

MIGRATED_VAULT_COUNTERS = f"""
WITH {vault()}, {_VALIDATION_CTES},
owners AS (
    SELECT order_id, user_id
    FROM l_order_user JOIN h_order ON left_hub_pk = h_order_pk JOIN h_user ON right_hub_pk = h_user_pk
    UNION SELECT order_id, user_id FROM loaded),
contents AS (
    SELECT order_id, product_id
    FROM l_order_product JOIN h_order ON left_hub_pk = h_order_pk JOIN h_product ON right_hub_pk = h_product_pk
    UNION SELECT order_id, product_id FROM loaded_items),
filings AS (
    SELECT product_id, category_name
    FROM l_product_category JOIN h_product ON left_hub_pk = h_product_pk JOIN h_category ON right_hub_pk = h_category_pk
    UNION SELECT product_id, category_name FROM loaded_items),
timelines AS (
    SELECT * FROM (
        SELECT order_id, status, start_dt, end_dt, NULL AS batch_ts FROM s_order_status JOIN h_order USING (h_order_pk)
        UNION ALL SELECT order_id, status, start_dt, end_dt, batch_ts FROM loaded_statuses)
    QUALIFY row_number() OVER (PARTITION BY order_id, end_dt ORDER BY batch_ts DESC NULLS LAST) = 1),
old_names AS (
    SELECT product_id, productname, start_dt, end_dt FROM s_product_names JOIN h_product USING (h_product_pk)),
renamings AS (
    SELECT * FROM (
        SELECT product_id, productname, start_dt FROM old_names WHERE end_dt = {OPEN_END}
        UNION ALL
        SELECT product_id, last(productname ORDER BY arrival, item_no), batch_ts
        FROM loaded_items GROUP BY product_id, batch_ts)
    QUALIFY productname IS DISTINCT FROM lag(productname) OVER (PARTITION BY product_id ORDER BY start_dt)),
names AS (
    SELECT product_id, last(productname ORDER BY start_dt, end_dt) AS productname
    FROM (SELECT * FROM old_names WHERE end_dt != {OPEN_END}
          UNION ALL
          SELECT *, {_VERSION_END_DT} FROM renamings WINDOW versions AS (PARTITION BY product_id ORDER BY start_dt))
    WHERE (SELECT max(batch_ts) FROM enriched_orders) BETWEEN start_dt AND end_dt GROUP BY product_id),
purchases AS (
    SELECT DISTINCT user_id, order_id, product_id
    FROM timelines JOIN owners USING (order_id) JOIN contents USING (order_id)
    WHERE status = 'CLOSED' AND (SELECT max(batch_ts) FROM enriched_orders) BETWEEN start_dt AND end_dt)
SELECT 'user_product_counters' AS mart, user_id, product_id AS item_id, productname AS item_name, count(*) AS order_cnt
FROM purchases JOIN names USING (product_id) GROUP BY ALL
UNION ALL
SELECT 'user_category_counters', user_id, category_name, category_name, count(DISTINCT order_id)
FROM purchases JOIN filings USING (product_id) GROUP BY ALL"""

MIGRATED_USER_NAME_HISTORY = f"""
WITH {vault()}, {_VALIDATION_CTES},
inherited AS (
    SELECT user_id, username, userlogin, s.load_src, start_dt, end_dt
    FROM s_user_names s JOIN h_user USING (h_user_pk)),
changes AS (
    SELECT * FROM (
        SELECT * EXCLUDE (end_dt) FROM inherited WHERE end_dt = {OPEN_END}
        UNION ALL
        SELECT user_id, arg_max(username, arrival), arg_max(userlogin, arrival), 'stg-service-orders', batch_ts
        FROM loaded GROUP BY user_id, batch_ts)
    WINDOW versions AS (PARTITION BY user_id ORDER BY start_dt)
    QUALIFY (username, userlogin) IS DISTINCT FROM lag((username, userlogin)) OVER versions)
SELECT * REPLACE ({as_text("start_dt")} AS start_dt, {as_text("end_dt")} AS end_dt)
FROM (SELECT * FROM inherited WHERE end_dt != {OPEN_END}
      UNION ALL
      SELECT *, {_VERSION_END_DT} FROM changes WINDOW versions AS (PARTITION BY user_id ORDER BY start_dt))"""

_EVENT_END_DT = f"coalesce(lead(ts) OVER (PARTITION BY user_id ORDER BY ts) - INTERVAL 1 SECOND, {OPEN_END})"
EVENT_INTERVALS = f"""
SELECT user_id, status, {as_text("ts")} AS start_dt, {as_text(_EVENT_END_DT)} AS end_dt
FROM (SELECT user_id, ts, last(event_type ORDER BY event_id, event_type) AS status
      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2)"""

RESOLVED_TRIPLES = f"""
WITH {ORDERS}
SELECT DISTINCT order_id, user_id, product_id, h_user_pk, h_product_pk
FROM (SELECT order_id, user_id, unnest(items).id AS product_id FROM messages)
JOIN stored_h_user USING (user_id) JOIN stored_h_product USING (product_id)"""

MONTHLY_PRODUCT_NAMES = """
SELECT as_of, product_id, hk_product_names_pk, productname
FROM stored_s_product_names JOIN stored_h_product USING (h_product_pk)
JOIN generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) months(as_of)
  ON as_of BETWEEN start_dt AND end_dt"""

USER_DIMENSION = f"""
SELECT user_id, h.h_user_pk,
       any_value(username) FILTER (end_dt = {OPEN_END}) AS username,
       any_value(userlogin) FILTER (end_dt = {OPEN_END}) AS userlogin,
       any_value(start_dt) FILTER (end_dt = {OPEN_END}) AS valid_from,
       count(start_dt) AS version_cnt, count(DISTINCT userlogin) AS login_cnt
FROM stored_h_user h LEFT JOIN stored_s_user_names s ON s.h_user_pk = h.h_user_pk GROUP BY 1, 2"""

INTERVAL_VIOLATIONS = f"""
WITH versions AS (
    SELECT *, lead(start_dt) OVER (PARTITION BY satellite, hub_pk ORDER BY start_dt, end_dt) AS next_dt
    FROM (SELECT 's_user_names' AS satellite, hk_user_names_pk AS version_pk, h_user_pk AS hub_pk, start_dt, end_dt
          FROM stored_s_user_names
          UNION ALL
          SELECT 's_product_names', hk_product_names_pk, h_product_pk, start_dt, end_dt FROM stored_s_product_names))
SELECT satellite, version_pk, hub_pk, 'inverted' AS issue FROM versions WHERE end_dt < start_dt
UNION ALL SELECT satellite, version_pk, hub_pk, 'gap' FROM versions WHERE next_dt > end_dt + INTERVAL 1 SECOND
UNION ALL SELECT satellite, version_pk, hub_pk, 'overlap' FROM versions WHERE next_dt <= end_dt
UNION ALL SELECT satellite, version_pk, hub_pk, 'not_open' FROM versions
          WHERE next_dt IS NULL AND end_dt != {OPEN_END}"""

COMPACTED_PRODUCT_NAMES = f"""
WITH marked AS (
    SELECT *, (productname = lag(productname) OVER versions
               AND start_dt = lag(end_dt) OVER versions + INTERVAL 1 SECOND) IS NOT TRUE AS starts_run
    FROM stored_s_product_names WINDOW versions AS (PARTITION BY h_product_pk ORDER BY start_dt, end_dt)),
runs AS (SELECT *, sum(starts_run::INT) OVER (PARTITION BY h_product_pk ORDER BY start_dt, end_dt) AS run FROM marked)
SELECT h_product_pk, productname, {as_text("min(start_dt)")} AS start_dt,
       {as_text("last(end_dt ORDER BY runs.start_dt, runs.end_dt)")} AS end_dt, count(*) AS version_cnt
FROM runs GROUP BY h_product_pk, productname, run"""

# Rule name -> (relation to check, violation predicate).
_RULES = {
    "order_not_null": (
        "current_orders",
        "order_dt IS NULL OR cost IS NULL OR payment IS NULL",
    ),
    "user_not_null": (
        "current_orders",
        "user_id IS NULL OR username IS NULL OR userlogin IS NULL",
    ),
    "restaurant_not_null": (
        "current_orders",
        "restaurant_id IS NULL OR restaurantname IS NULL",
    ),
    "amount_non_negative": ("current_orders", "cost < 0 OR payment < 0"),
    "item_not_null": (
        "order_items",
        "item.id IS NULL OR item.name IS NULL OR item.category IS NULL",
    ),
    "status_not_null": ("entries", "entry.status IS NULL OR entry.dttm IS NULL"),
    "status_unique": (
        "(SELECT count(*) AS n FROM entries WHERE entry.dttm IS NOT NULL GROUP BY order_id, entry.dttm)",
        "n > 1",
    ),
    "product_name_unique": (
        "(SELECT count(DISTINCT item.name) AS n FROM order_items WHERE item.id IS NOT NULL GROUP BY item.id)",
        "n > 1",
    ),
    "user_hub_key": (
        "stored_s_user_names LEFT JOIN stored_h_user USING (h_user_pk)",
        "user_id IS NULL",
    ),
    "product_hub_key": (
        "stored_s_product_names LEFT JOIN stored_h_product USING (h_product_pk)",
        "product_id IS NULL",
    ),
}
RULE_VIOLATIONS = f"""
WITH {ORDERS},
order_items AS (SELECT unnest(items) AS item FROM current_orders),
entries AS (SELECT order_id, unnest(statuses) AS entry FROM current_orders)
""" + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) AS checked_cnt, count(*) FILTER ({is_violation}) AS violation_cnt FROM {source}"
    for rule, (source, is_violation) in _RULES.items()
)

_TEXT_COLUMNS = (
    "object_type",
    "payload.user.id",
    "payload.user.name",
    "payload.restaurant.id",
    "payload.final_status",
)
_OTHER_COLUMNS = ("object_id", "sent_dttm", "payload.date", "payload.cost")
# `distinct_cnt` is exact here, whereas the library computes an approximate count.
EXACT_COLUMN_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_cnt, count(*) - count({name}) AS null_cnt,
           {f"max(length({name}))" if name in _TEXT_COLUMNS else "NULL"} AS max_length,
           count(DISTINCT {name}) AS distinct_cnt
    FROM enriched_orders""" for name in _TEXT_COLUMNS + _OTHER_COLUMNS)

DAILY_ORDER_TOTALS = f"""
WITH {ORDERS}
SELECT order_dt::DATE AS order_day, count(*) AS order_cnt, coalesce(sum(len(items)), 0)::BIGINT AS item_cnt,
       coalesce(sum(cost), 0) AS cost_sum
FROM current_orders GROUP BY 1"""
