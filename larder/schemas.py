"""Schemas for the topics, lookup documents and other input tables."""

ORDER_TYPE = "order"
OPEN = "OPEN"
CLOSED = "CLOSED"
CANCELLED = "CANCELLED"

TIME = "timestamp_ntz"
MONEY = "decimal(19,5)"
MONEY_TOTAL = "decimal(38,5)"

ORDER_PAYLOAD_SCHEMA = f"""struct<
    user: struct<id: string, name: string, login: string>,
    restaurant: struct<id: string, name: string>,
    date: {TIME},
    cost: {MONEY},
    payment: {MONEY},
    final_status: string,
    order_items: array<struct<id: string, name: string, category: string>>,
    statuses: array<struct<status: string, dttm: {TIME}>>>"""

MENU_SCHEMA = "array<struct<_id: string, category: string>>"

# `arrival` is a message's position in its topic. `batch_ts` is the load timestamp, shared by all
# messages ingested in the same batch.
_DELIVERY_COLUMNS = f"arrival bigint, received_at {TIME}, batch_ts {TIME}"
_AUDIT_COLUMNS = f"load_dt {TIME}, load_src string"
_VALIDITY_COLUMNS = f"load_src string, start_dt {TIME}, end_dt {TIME}"

MESSAGE_SCHEMA = f"{_DELIVERY_COLUMNS}, message_key string, body string"
ENRICHED_ORDER_SCHEMA = f"{_DELIVERY_COLUMNS}, object_id bigint, object_type string, sent_dttm {TIME}, payload {ORDER_PAYLOAD_SCHEMA}"

INPUT_SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "enriched_orders": ENRICHED_ORDER_SCHEMA,
    "user_docs": "_id string, name string, login string",
    "restaurant_docs": f"_id string, name string, menu {MENU_SCHEMA}",
    "document_writes": f"write_seq bigint, written_at {TIME}, doc_type string, doc_key string, body string",
    "stored_h_order": f"h_order_pk string, order_id bigint, order_dt {TIME}, {_AUDIT_COLUMNS}",
    "stored_h_user": f"h_user_pk string, user_id string, {_AUDIT_COLUMNS}",
    "stored_h_product": f"h_product_pk string, product_id string, {_AUDIT_COLUMNS}",
    "stored_h_restaurant": f"h_restaurant_pk string, restaurant_id string, {_AUDIT_COLUMNS}",
    "stored_h_category": f"h_category_pk string, category_name string, {_AUDIT_COLUMNS}",
    "stored_links": f"hk_link_pk string, link_name string, left_hub_pk string, right_hub_pk string, {_AUDIT_COLUMNS}",
    "stored_s_order_cost": f"hk_order_cost_pk string, h_order_pk string, cost {MONEY}, payment {MONEY}, {_VALIDITY_COLUMNS}",
    "stored_s_order_status": f"hk_order_status_pk string, h_order_pk string, status string, {_VALIDITY_COLUMNS}",
    "stored_s_restaurant_names": (
        f"hk_restaurant_names_pk string, h_restaurant_pk string, restaurantname string, {_VALIDITY_COLUMNS}"
    ),
    "stored_s_user_names": f"hk_user_names_pk string, h_user_pk string, username string, userlogin string, {_VALIDITY_COLUMNS}",
    "stored_s_product_names": f"hk_product_names_pk string, h_product_pk string, productname string, {_VALIDITY_COLUMNS}",
    "events": f"event_id bigint, ts {TIME}, user_id bigint, event_type string",
}
