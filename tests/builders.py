"""Test data builders. All users, restaurants and orders are synthetic."""

import json
import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.schemas import INPUT_SCHEMAS

OPEN_END = datetime(4000, 1, 1)
SECOND = timedelta(seconds=1)

USERS = [
    {"_id": "u1", "name": "Ann", "login": "ann"},
    {"_id": "u2", "name": "Bo", "login": "bo"},
]
MENU = {"p1": "Soup", "p2": "Soup", "p3": "Drink", "p4": "Cake"}
RESTAURANTS = [
    {
        "_id": "r1",
        "name": "Blue Pot",
        "menu": [{"_id": key, "category": c} for key, c in MENU.items()],
    }
]


def timestamp_at(time_str):
    """Return a timestamp on the day of New York's DST transition, when 02:00 skips to 03:00."""
    return datetime.fromisoformat(f"2024-03-10 {time_str}")


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_inputs(folder, **tables):
    """Append one Parquet file to each of the named input tables in `folder`."""
    for name, rows in tables.items():
        table_folder = Path(folder, f"{name}.parquet")
        table_folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(INPUT_SCHEMAS[name], rows),
            table_folder / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def _to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_raw_order(
    order_id=1,
    user="u1",
    items=(("p1", "Borscht"),),
    timeline=(("CLOSED", "10:30"),),
    **overrides,
):
    """Build the JSON body of a raw order message as a dict; `overrides` replaces payload fields."""
    return {
        "object_id": order_id,
        "object_type": "order",
        "sent_dttm": str(timestamp_at("10:31")),
        "payload": {
            "user": {"id": user},
            "restaurant": {"id": "r1"},
            "date": str(timestamp_at("10:00")),
            "cost": 30,
            "payment": 30,
            "final_status": timeline[-1][0] if timeline else "OPEN",
            "order_items": [{"id": product, "name": name} for product, name in items],
            "statuses": [
                {"status": status, "dttm": str(timestamp_at(time_str))}
                for status, time_str in timeline
            ],
            **overrides,
        },
    }


def make_enriched_order(
    arrival,
    batch_time,
    order_id=1,
    user="u1",
    products=("p1",),
    payment=30,
    closed_at="10:30",
):
    """Build an enriched topic row for a closed order."""
    payload = {
        "user": {"id": user, "name": "Ann", "login": "ann"},
        "restaurant": {"id": "r1", "name": "Blue Pot"},
        "date": timestamp_at("10:00"),
        "cost": Decimal(30),
        "payment": Decimal(payment),
        "final_status": "CLOSED",
        "order_items": [
            {"id": product, "name": product, "category": MENU[product]}
            for product in products
        ],
        "statuses": [{"status": "CLOSED", "dttm": timestamp_at(closed_at)}],
    }
    return (
        arrival,
        timestamp_at(batch_time),
        timestamp_at(batch_time),
        order_id,
        "order",
        timestamp_at("10:31"),
        payload,
    )


def make_topic_rows(bodies, batch_time="12:00", first_arrival=1):
    """Build raw topic rows. Dicts are serialized to JSON; strings and None pass through unchanged."""
    return [
        (
            arrival,
            timestamp_at(batch_time),
            timestamp_at(batch_time),
            None,
            json.dumps(body) if isinstance(body, dict) else body,
        )
        for arrival, body in enumerate(bodies, first_arrival)
    ]


def generate_random_orders(seed, count=400):
    """Generate random enriched messages with low-cardinality keys to exercise every merge rule repeatedly.

    A third share one hot order key. Arrival order is independent of batch order, two batches are under a
    second apart, status times fall on and around batch boundaries, and nulls occur at every nesting level.
    """
    rng = random.Random(seed)
    batch_times = [
        timestamp_at(time_str)
        for time_str in ("01:00", "02:30", "02:30:00.4", "04:00", "05:00", "06:00")
    ]
    event_times = [
        ts + timedelta(seconds=s)
        for ts in batch_times
        for s in (-3600, -1800, -1, -0.5, 0, 0.5, 1)
    ]

    def maybe_null(value):
        return None if rng.random() < 0.012 else value

    def pick(*values):
        return maybe_null(rng.choice(values))

    def make_item():
        product = rng.randrange(14)
        category = pick(*[f"c{product % 5}"] * 12, "", "c1 ", "a|b")
        return maybe_null(
            {
                "id": maybe_null(f"p{product}"),
                "name": pick("Tea", "tea", "Чай"),
                "category": category,
            }
        )

    def make_payload():
        return {
            "user": maybe_null(
                {
                    "id": maybe_null(f"u{rng.randrange(9)}"),
                    "name": pick("Ann", "Ann "),
                    "login": pick("a", ""),
                }
            ),
            "restaurant": maybe_null(
                {"id": pick("r1", "r1", "r2", "r3"), "name": pick("Pot", "Pan")}
            ),
            "date": pick(*event_times),
            "cost": pick(Decimal(0), Decimal("9.5")),
            "payment": pick(Decimal(-1), Decimal("9.50001")),
            "final_status": pick(
                "OPEN", "OPEN", "CLOSED", "CANCELLED", "closed", "COOKING"
            ),
            "order_items": maybe_null([make_item() for _ in range(rng.randrange(5))]),
            "statuses": maybe_null(
                [
                    maybe_null(
                        {
                            "status": pick("OPEN", "CLOSED", "CLOSED", "CANCELLED"),
                            "dttm": pick(*event_times),
                        }
                    )
                    for _ in range(rng.randrange(5))
                ]
            ),
        }

    return [
        {
            "arrival": arrival,
            "received_at": rng.choice(event_times) + timedelta(hours=1),
            "batch_ts": rng.choice(batch_times),
            "object_id": (
                1 << 40 if rng.random() < 1 / 3 else rng.randrange(-3, count // 5)
            ),
            "object_type": pick(*["order"] * 30, "Order"),
            "sent_dttm": rng.choice(event_times),
            "payload": maybe_null(make_payload()),
        }
        for arrival in rng.sample(range(10 * count), count)
    ]
