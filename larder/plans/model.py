"""Definitions of the seventeen warehouse tables and the auxiliary tables maintained by the jobs.

Staging holds each order's latest message by arrival. The vault splits orders into hubs (business keys),
links (relationships between hubs) and satellites (attribute histories). The marts count closed orders per user.
"""

from __future__ import annotations

from dataclasses import replace

from larder.schemas import MONEY, ORDER_PAYLOAD_SCHEMA, TIME
from larder.sources.layer import Table

# Source system name recorded on every vault row.
LOAD_SOURCE = "stg-service-orders"

_AUDIT_COLUMNS = {"load_dt": TIME, "load_src": "string"}
_VALIDITY_COLUMNS = {"load_src": "string", "start_dt": TIME, "end_dt": TIME}


class VaultTable(Table):
    @property
    def pk(self) -> str:
        """The name of the table's own surrogate key column."""
        return next(iter(self.columns))

    @property
    def natural_key(self) -> list[str]:
        """The immutable columns from which a new row's surrogate key is derived."""
        return [name for name in self.key if name != self.pk]


class Hub(VaultTable):
    """An insert-only table that maps each business key to a surrogate key."""

    @classmethod
    def of(cls, entity: str, **columns: str) -> Hub:
        """Define a hub. The first of `columns` is the business key; the others keep their first loaded value."""
        pk = f"h_{entity}_pk"
        return cls(
            f"h_{entity}",
            {pk: "string", **columns, **_AUDIT_COLUMNS},
            key=(pk,),
            unique=(tuple(columns)[:1],),
        )

    @property
    def entity(self) -> str:
        return self.name.removeprefix("h_")

    @property
    def business_key(self) -> str:
        return list(self.columns)[1]

    @property
    def natural_key(self) -> list[str]:
        return [self.business_key]


class Link(VaultTable):
    """An insert-only table that records every observed key pair between two hubs."""

    @classmethod
    def of(cls, left: Hub, right: Hub) -> Link:
        name = f"{left.entity}_{right.entity}"
        pk = f"hk_{name}_pk"
        columns = {
            pk: "string",
            left.pk: "string",
            right.pk: "string",
            **_AUDIT_COLUMNS,
        }
        return cls(
            f"l_{name}",
            columns,
            key=(left.pk, right.pk),
            unique=((pk,),),
            parents=(left, right),
        )


class Satellite(VaultTable):
    """SCD Type 2 history of a set of hub attributes, with each version valid from `start_dt` through `end_dt`."""

    @classmethod
    def of(cls, hub: Hub, suffix: str, **attributes: str) -> Satellite:
        name = f"{hub.entity}_{suffix}"
        pk = f"hk_{name}_pk"
        return cls(
            f"s_{name}",
            {pk: "string", hub.pk: "string", **attributes, **_VALIDITY_COLUMNS},
            # Include `pk` because versions from a legacy system may share a `start_dt`.
            key=(hub.pk, "start_dt", pk),
            mutable=True,
            unique=((pk,), (hub.pk, "end_dt")),
            parents=(hub,),
        )

    @property
    def hub(self) -> Hub:
        return self.parents[0]

    @property
    def attributes(self) -> list[str]:
        return [
            name
            for name in self.columns
            if name not in (self.pk, self.hub.pk, *_VALIDITY_COLUMNS, *_AUDIT_COLUMNS)
        ]


# Staging. `message` is the full enriched JSON text, including fields that are not in the schema.
ORDER_EVENTS = Table(
    "order_events",
    {
        "object_id": "bigint",
        "object_type": "string",
        "sent_dttm": TIME,
        "payload": ORDER_PAYLOAD_SCHEMA,
        "message": "string",
        "arrival": "bigint",
    },
    key=("object_id",),
    mutable=True,
    nullable=("payload",),
)
# A redelivered message does not update its identical row in `order_events`, but must still supersede older messages.
LAST_ARRIVALS = Table(
    "last_arrivals",
    {"object_id": "bigint", "arrival": "bigint"},
    key=("object_id",),
    mutable=True,
)
REJECTED_MESSAGES = Table(
    "rejected_messages",
    {
        "arrival": "bigint",
        "received_at": TIME,
        "batch_ts": TIME,
        "message_key": "string",
        "body": "string",
        "verdict": "string",
    },
    key=("arrival",),
)

# Vault.
H_ORDER = Hub.of("order", order_id="bigint", order_dt=TIME)
H_USER = Hub.of("user", user_id="string")
H_PRODUCT = Hub.of("product", product_id="string")
H_RESTAURANT = Hub.of("restaurant", restaurant_id="string")
H_CATEGORY = Hub.of("category", category_name="string")

L_ORDER_PRODUCT = Link.of(H_ORDER, H_PRODUCT)
L_ORDER_USER = Link.of(H_ORDER, H_USER)
L_PRODUCT_CATEGORY = Link.of(H_PRODUCT, H_CATEGORY)
L_PRODUCT_RESTAURANT = Link.of(H_PRODUCT, H_RESTAURANT)

S_ORDER_COST = Satellite.of(H_ORDER, "cost", cost=MONEY, payment=MONEY)
S_PRODUCT_NAMES = Satellite.of(H_PRODUCT, "names", productname="string")
S_RESTAURANT_NAMES = Satellite.of(H_RESTAURANT, "names", restaurantname="string")
S_USER_NAMES = Satellite.of(H_USER, "names", username="string", userlogin="string")

# Statuses are bitemporal: validity uses event time, and `load_dt` records when a later message revised them.
_STATUS = Satellite.of(H_ORDER, "status", status="string")
S_ORDER_STATUS = replace(
    _STATUS,
    columns={**_STATUS.columns, "load_dt": TIME},
    key=(H_ORDER.pk, "end_dt"),
    unique=((_STATUS.pk,),),
    revised_at="load_dt",
)

UNUSABLE_MESSAGES = Table(
    "unusable_messages",
    {
        "arrival": "bigint",
        "batch_ts": TIME,
        "object_id": "bigint",
        "message": "string",
        "reason": "string",
    },
    key=("arrival",),
)
UNADOPTED_ROWS = Table(
    "unadopted_rows",
    {
        "table_name": "string",
        "row_pk": "string",
        "reason": "string",
        "kept_pk": "string",
        "content": "string",
    },
    key=("table_name", "row_pk"),
)
# Orders received by the vault job, retained so that a batch can be reprocessed when late data arrives.
RECEIVED_ORDERS = Table(
    "received_orders",
    {
        "arrival": "bigint",
        "received_at": TIME,
        "batch_ts": TIME,
        "object_id": "bigint",
        "object_type": "string",
        "sent_dttm": TIME,
        "payload": ORDER_PAYLOAD_SCHEMA,
    },
    key=("batch_ts", "arrival"),
    mutable=True,
)
# Batches loaded later than their `batch_ts` because an archive load had already advanced past it.
LATE_BATCHES = Table(
    "late_batches", {"batch_ts": TIME, "load_dt": TIME}, key=("batch_ts",), mutable=True
)

# The link and status data needed for recounts, clustered by user instead of by order.
USER_PURCHASES = Table(
    "user_purchases",
    {
        H_USER.pk: "string",
        H_ORDER.pk: "string",
        H_PRODUCT.pk: "string",
        "load_dt": TIME,
    },
    key=(H_USER.pk, H_ORDER.pk, H_PRODUCT.pk),
    clustered=True,
)
USER_CLOSINGS = Table(
    "user_closings",
    {
        H_USER.pk: "string",
        H_ORDER.pk: "string",
        "end_dt": TIME,
        "load_dt": TIME,
        "start_dt": TIME,
        "is_closed": "boolean",
        "linked_dt": TIME,
    },
    key=(H_USER.pk, H_ORDER.pk, "end_dt", "load_dt"),
    clustered=True,
)

# Marts. The id columns hold hub keys.
USER_PRODUCT_COUNTERS = Table(
    "user_product_counters",
    {
        "user_id": "string",
        "product_id": "string",
        "product_name": "string",
        "order_cnt": "bigint",
    },
    key=("user_id", "product_id"),
    mutable=True,
    non_negative=("order_cnt",),
)
USER_CATEGORY_COUNTERS = Table(
    "user_category_counters",
    {
        "user_id": "string",
        "category_id": "string",
        "category_name": "string",
        "order_cnt": "bigint",
    },
    key=("user_id", "category_id"),
    mutable=True,
    non_negative=("order_cnt",),
)

# Closed-order events ingested by the mart job.
TAKEN_EVENTS = Table(
    "taken_events",
    {"user_id": "string", "batch_ts": TIME, "arrival": "bigint", "order_id": "bigint"},
    key=("user_id", "batch_ts", "arrival"),
    mutable=True,
)

HUBS = (H_ORDER, H_USER, H_PRODUCT, H_RESTAURANT, H_CATEGORY)
LINKS = (L_ORDER_PRODUCT, L_ORDER_USER, L_PRODUCT_CATEGORY, L_PRODUCT_RESTAURANT)
SATELLITES = (
    S_ORDER_COST,
    S_ORDER_STATUS,
    S_PRODUCT_NAMES,
    S_RESTAURANT_NAMES,
    S_USER_NAMES,
)
VAULT_TABLES = (*HUBS, *LINKS, *SATELLITES)
BY_USER_TABLES = (USER_PURCHASES, USER_CLOSINGS)
MARTS = (USER_PRODUCT_COUNTERS, USER_CATEGORY_COUNTERS)
