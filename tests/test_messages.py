"""Tests for message decoding, validation and republishing. The malformed bodies are synthetic test data."""

import json
import random
from decimal import Decimal

import pytest

from larder.plans.decoding import as_topic_messages, decode, order_as_json
from larder.plans.documents import Documents, DocumentStore
from larder.plans.enrichment import validate_and_enrich
from larder.plans.republishing import with_enriched_json
from larder.plans.staging import RejectedMessagesError
from larder.queries import staging, staging_sql, vault, vault_sql
from larder.schemas import ENRICHED_ORDER_SCHEMA, INPUT_SCHEMAS, MESSAGE_SCHEMA
from tests.builders import (
    MENU,
    RESTAURANTS,
    USERS,
    timestamp_at,
    make_df,
    make_raw_order,
    make_topic_rows,
    generate_random_orders,
    write_inputs,
)
from tests.comparing import assert_matches_sql, assert_rows, run_sql

SPECIAL_CHARS_TEXT = '$1 \\ ], "user": {"id": "u1"}}'


def decoded(spark, bodies):
    return decode(make_df(spark, MESSAGE_SCHEMA, make_topic_rows(bodies)))


def column(df, col_name):
    return [value for (value,) in df.orderBy("arrival").select(col_name).collect()]


@pytest.fixture
def documents(spark):
    menu = [
        {"_id": "p1", "category": "Old"},
        None,
        {"_id": None, "category": "X"},
        {"_id": "p1", "category": None},
    ]
    restaurants = [
        *RESTAURANTS,
        ("bare", None, None),
        (
            "twice",
            SPECIAL_CHARS_TEXT,
            [*menu, {"_id": "p3", "category": SPECIAL_CHARS_TEXT}],
        ),
    ]
    return Documents(
        make_df(spark, INPUT_SCHEMAS["user_docs"], [*USERS, ("anonymous", None, None)]),
        make_df(spark, INPUT_SCHEMAS["restaurant_docs"], restaurants),
    )


def test_is_object_requires_exactly_one_json_object(spark):
    valid = ["{}", ' \n{"a": 1}\t', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{},1]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    assert column(decoded(spark, valid + invalid), "is_object") == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_decode_rejects_json_injection_and_malformed_numbers(spark):
    order = json.dumps(make_raw_order())
    injected = [
        order + ',{"_seal":true}]} junk',
        order + ',{"_seal":true}',
        '{}],"_sealed":[' + order,
        order + "]}",
    ]
    assert not any(
        column(
            decoded(spark, [*injected, "{1.5: 2}", '{"a": 01.5}', '{"a": 1.5.5}']),
            "is_object",
        )
    )


def test_unquoted_numeric_ids_preserve_original_text(spark):
    ids = ["1.50", "1e2", "-0", "7", "1" * 43]
    # The second template has a field of the wrong type, which triggers the slower fallback parser.
    templates = [
        '{"payload": {"user": {"id": %s}}}',
        '{"payload": {"statuses": 1, "user": {"id": %s }}}',
    ]
    assert (
        column(
            decoded(
                spark, [template % raw_id for template in templates for raw_id in ids]
            ),
            "payload.user.id",
        )
        == ids * 2
    )


def test_amounts_keep_decimal_precision_and_invalid_values_become_null(spark):
    amounts = {
        "1.000005": "1.00001",
        "-1.000005": "-1.00001",
        '"7.5"': "7.5",
        "12345678901234.12345": "12345678901234.12345",
        "1.234567890123412345e13": "12345678901234.12345",
        "1e-99999999": "0",
        "1e99999999": None,
        '"1.5e00001"': "15",
        '"1e-99999999"': "0",
        '"1e99999999"': None,
        "0.0000049999999999999999999999999999999999999": "0",
        **dict.fromkeys(
            [
                "100000000000000",
                "99999999999999.999995",
                "1e14",
                '"1,5"',
                '"n/a"',
                '""',
                "true",
                "[1]",
                "null",
            ]
        ),
    }
    decoded_df = decoded(
        spark, ['{"payload": {"cost": %s, "payment": 2}}' % text for text in amounts]
    )
    assert column(decoded_df, "payload.cost") == [
        amount and Decimal(amount) for amount in amounts.values()
    ]
    assert set(column(decoded_df, "payload.payment")) == {2}


def test_object_ids_parse_as_64_bit_integers_quoted_or_unquoted(spark):
    ids = {
        2**63 - 1: 2**63 - 1,
        "12": 12,
        -5: -5,
        2**63: None,
        1.5: None,
        "1.5": None,
        "N-1": None,
        "12\n": None,
    }
    assert column(
        decoded(spark, [{"object_id": raw_id} for raw_id in ids]), "object_id"
    ) == list(ids.values())


def test_timestamps_must_be_valid_and_match_expected_format(spark):
    invalid = [
        "2024-02-30 12:00:00",
        "2024-03-10",
        "2024-03-10T02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:00Z",
        5,
    ]
    timestamps = {
        "2024-03-10 02:30:00": timestamp_at("02:30"),
        "2024-03-10 02:30:00.000001": timestamp_at("02:30:00.000001"),
        **dict.fromkeys(invalid),
    }
    assert column(
        decoded(spark, [{"sent_dttm": raw_ts} for raw_ts in timestamps]), "sent_dttm"
    ) == list(timestamps.values())


def test_type_mismatch_does_not_affect_sibling_fields(spark):
    body = make_raw_order(
        user={"nested": 1}, restaurant="r1", order_items="none", statuses={"a": 1}
    )
    (payload,) = column(
        decoded(spark, [json.dumps(body).replace('"cost"', '"\\u0063ost"')]), "payload"
    )
    assert (
        payload.user.id,
        payload.restaurant,
        payload.order_items,
        payload.statuses,
    ) == (None,) * 4
    assert (payload.cost, payload.date, payload.final_status) == (
        30,
        timestamp_at("10:00"),
        "CLOSED",
    )


def test_decode_matches_stdlib_json_on_fuzzed_bodies(spark):
    rng = random.Random(7)

    def fuzz_value(value):
        if rng.random() < 0.05:
            return rng.choice(
                [
                    None,
                    "",
                    "text",
                    5,
                    True,
                    [],
                    [[1], {"id": []}],
                    {},
                    {"id": {"id": "x"}},
                ]
            )
        if isinstance(value, dict):
            return {
                key: fuzz_value(value[key])
                for key in rng.sample(list(value), len(value))
            }
        return (
            [fuzz_value(element) for element in value]
            if isinstance(value, list)
            else value
        )

    def fuzz_text(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text
            if rng.random() < 0.7
            else text[:pos] + rng.choice('{}[],:" 1') + text[pos + rng.randrange(2) :]
        )

    def get_nested(value, *path):
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return value

    def build_expected_row(body):
        try:
            value = json.loads(body)
        except ValueError:
            value = None
        scalars = [
            get_nested(value, "payload", *path)
            for path in (["user", "id"], ["restaurant", "id"], ["final_status"])
        ]
        arrays = [
            get_nested(value, "payload", key) for key in ("order_items", "statuses")
        ]
        return (
            isinstance(value, dict),
            *(
                (
                    field
                    if isinstance(field, str)
                    else json.dumps(field) if isinstance(field, int) else None
                )
                for field in scalars
            ),
            *(
                len(entries) if isinstance(entries, list) else None
                for entries in arrays
            ),
            arrays[1] is not None and not isinstance(arrays[1], list),
        )

    bodies = [
        fuzz_text(
            json.dumps(fuzz_value(make_raw_order(items=[("p1", "a"), ("p2", "b")])))
        )
        for _ in range(3000)
    ]
    fields_expr = """struct(is_object, payload.user.id, payload.restaurant.id, payload.final_status,
                     array_size(payload.order_items), array_size(payload.statuses), statuses_misshapen) AS read"""
    for body, row in zip(
        bodies,
        column(decoded(spark, bodies).selectExpr("arrival", fields_expr), "read"),
        strict=True,
    ):
        assert tuple(row) == build_expected_row(body), body


def test_typed_orders_round_trip_through_json(spark):
    orders_df = make_df(spark, ENRICHED_ORDER_SCHEMA, generate_random_orders(seed=5))
    round_trip_df = decode(as_topic_messages(orders_df, order_as_json())).select(
        *orders_df.columns
    )
    assert (
        round_trip_df.orderBy("arrival").collect()
        == orders_df.orderBy("arrival").collect()
    )


def test_validation_assigns_first_matching_verdict(spark, documents):
    cases = [
        ("{", "malformed"),
        ({}, "skipped"),
        ({**make_raw_order(), "object_type": "Order"}, "skipped"),
        (make_raw_order(user="nobody", cost=None), "bad_field"),
        (make_raw_order(order_items=None), "bad_field"),
        (make_raw_order(order_items=["p1"]), "bad_field"),
        (make_raw_order(items=[("p1", None)]), "bad_field"),
        (make_raw_order(statuses="none"), "bad_field"),
        (make_raw_order(statuses=[{"status": "OPEN", "dttm": "soon"}]), "bad_field"),
        (make_raw_order(user="U1", restaurant={"id": "nowhere"}), "unknown_user"),
        (make_raw_order(restaurant={"id": "nowhere"}), "unknown_restaurant"),
        (make_raw_order(items=[("p1", "Borscht"), ("p9", "Pie")]), "unknown_product"),
        (make_raw_order(restaurant={"id": "bare"}), "unknown_product"),
        (make_raw_order(restaurant={"id": "bare"}, items=[]), "accepted"),
        (
            make_raw_order(user="anonymous", restaurant={"id": "twice"}, statuses=None),
            "accepted",
        ),
    ]
    bodies, verdicts = zip(*cases, strict=True)
    assert (
        tuple(column(validate_and_enrich(decoded(spark, bodies), documents), "verdict"))
        == verdicts
    )


def test_enrichment_updates_only_user_restaurant_and_item_categories(spark, documents):
    def make_item(product_id="p1", name="Borscht", **extra_fields):
        return {"id": product_id, "name": name, **extra_fields}

    def build_expected_message(body):
        payload = body["payload"]
        restaurant_id = payload["restaurant"]["id"]
        name, menu = (
            ("Blue Pot", MENU)
            if restaurant_id == "r1"
            else (SPECIAL_CHARS_TEXT, {"p1": None, "p3": SPECIAL_CHARS_TEXT})
        )
        enriched_fields = {
            "user": {"id": "u1", "name": "Ann", "login": "ann"},
            "restaurant": {"id": restaurant_id, "name": name},
            "order_items": [
                {**item, "category": menu[item["id"]]}
                for item in payload["order_items"]
            ],
        }
        return {**body, "payload": {**payload, **enriched_fields}}

    orders = [
        make_raw_order(items=[]),
        make_raw_order(
            "7",
            order_items=[make_item(price=1.25, tags=["a", None])] * 5000
            + [make_item("p3")],
            note={"": "🙂"},
        ),
        make_raw_order(
            restaurant={"id": "twice", "own": 1},
            order_items=[make_item(name=SPECIAL_CHARS_TEXT), make_item("p3")],
        ),
        make_raw_order(order_items=[make_item(category="mine"), make_item("p3")]),
        make_raw_order(
            order_items=[make_item(), make_item("p3", extras=[{"a": None}])]
        ),
        make_raw_order(restaurant={"id": "r1", "address": {"floor": 1}}),
        {"sender": {"user": {"id": "u1"}, "order_items": []}, **make_raw_order()},
        {"note": SPECIAL_CHARS_TEXT, 'a"user': {}, **make_raw_order()},
    ]
    serializers = [
        json.dumps,
        lambda value: json.dumps(
            value,
            indent=1,
            sort_keys=True,
            ensure_ascii=False,
            separators=(" , ", " : "),
        ),
        lambda value: '"\\u0075ser"'.join(json.dumps(value).rsplit('"user"', 1)),
    ]
    bodies = [serialize(order) for order in orders for serialize in serializers]
    enriched_df = with_enriched_json(
        validate_and_enrich(decoded(spark, bodies), documents)
    )
    for body, message in zip(bodies, column(enriched_df, "message"), strict=True):
        assert json.loads(
            message, object_pairs_hook=without_repeats
        ) == build_expected_message(json.loads(body))


def test_enrichment_preserves_numeric_precision_with_nested_items(spark, documents):
    numbers = ["1.234567890123412345e13", "1" * 43, "1e400", "-0.10", "7"]
    order = make_raw_order(
        order_items=[{"id": "p1", "name": "1.5,", "extras": {"sizes": "LIST"}}],
        cost="COST",
    )
    body = (
        json.dumps(order)
        .replace('"LIST"', f"[{', '.join(numbers)}]")
        .replace('"COST"', numbers[0])
    )
    (message,) = column(
        with_enriched_json(validate_and_enrich(decoded(spark, [body]), documents)),
        "message",
    )
    (item,) = json.loads(message, parse_float=Decimal)["payload"]["order_items"]
    assert (item["name"], item["extras"]["sizes"]) == (
        "1.5,",
        list(map(Decimal, numbers)),
    )
    assert column(decoded(spark, [message]), "payload.cost") == [
        Decimal("12345678901234.12345")
    ]


def test_document_store_fetches_only_referenced_documents_and_deduplicates_menu_versions(
    spark, tmp_path
):
    doc_template = '{"name": "v%d", "menu": [{"_id": "p1", "category": "Soup"}]}'
    writes = [
        (n, timestamp_at(f"0{n}:00"), "restaurant", key, doc_template % n)
        for n in range(1, 9)
        for key in ("r1", "other")
    ]
    restaurants = [*RESTAURANTS, {**RESTAURANTS[0], "_id": "other"}]
    input_dir = write_inputs(
        tmp_path, user_docs=USERS, restaurant_docs=restaurants, document_writes=writes
    )
    batch_times = ["02:00", "12:00", "13:00", "14:00"]
    orders_df = decode(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [
                make_topic_rows([make_raw_order()], batch_time, n)[0]
                for n, batch_time in enumerate(batch_times)
            ],
        )
    )

    snapshot_docs = DocumentStore(input_dir).for_orders(orders_df)
    assert_rows(snapshot_docs.users.select("_id"), [("u1",)])
    assert_rows(
        snapshot_docs.menu_categories().select("restaurant_id").distinct(), [("r1",)]
    )
    versioned_docs = DocumentStore(input_dir, follow_writes=True).for_orders(orders_df)
    assert_rows(
        versioned_docs.restaurants.select("name"), [("v2",), ("v8",), ("v8",), ("v8",)]
    )
    assert_rows(
        versioned_docs.menu_categories().select("restaurant_id", "version.write_seq"),
        [("r1", 2), ("r1", 8)],
    )


def without_repeats(pairs):
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def test_enrichment_uses_highest_write_seq_as_of_batch_time(spark, tmp_path):
    writes = [
        (5, timestamp_at("11:00"), "user", "u1", '{"name": "Anna", "_id": "other"}'),
        (4, timestamp_at("11:30"), "user", "u1", '{"name": "outranked"}'),
        (6, timestamp_at("11:40"), "user", "u1", '{"name": "cut off'),
        (
            7,
            timestamp_at("13:00"),
            "restaurant",
            "r1",
            '{"name": "Empty Pot", "menu": "none"}',
        ),
        (8, timestamp_at("09:00"), "restaurant", "u1", '{"name": "another type"}'),
    ]
    messages = [
        row
        for n, batch_time in enumerate(["10:00", "12:00", "13:00"])
        for row in make_topic_rows([make_raw_order()], batch_time, n)
    ]
    input_dir = write_inputs(
        tmp_path,
        order_messages=messages,
        user_docs=USERS,
        restaurant_docs=RESTAURANTS,
        document_writes=writes * 2,
    )
    assert_rows(
        staging.stream_enrich_live_documents(spark, input_dir),
        [
            (0, "Ann", "ann", "Blue Pot", 0, True),
            (1, "Anna", None, "Blue Pot", 0, True),
            (2, "Anna", None, "Empty Pot", 1, False),
        ],
    )


def test_strict_validation_raises_only_when_a_message_is_rejected(spark, tmp_path):
    valid_messages = make_topic_rows([make_raw_order(), {}])
    input_dir = write_inputs(
        tmp_path,
        order_messages=valid_messages,
        user_docs=USERS,
        restaurant_docs=RESTAURANTS,
    )
    assert_rows(
        staging.validate_order_messages(spark, input_dir, strict=True),
        [(1, "accepted"), (2, "skipped")],
    )
    write_inputs(
        tmp_path,
        order_messages=make_topic_rows(
            [make_raw_order(user="nobody")], first_arrival=3
        ),
    )
    with pytest.raises(RejectedMessagesError, match="arrival 3"):
        staging.validate_order_messages(spark, input_dir, strict=True)


def test_published_messages_match_source_except_for_enriched_fields(spark, data_dir):
    def strip_enrichment(text):
        message = json.loads(text, parse_float=Decimal)
        payload = message["payload"]
        payload.update(
            user=payload["user"]["id"], restaurant=payload["restaurant"]["id"]
        )
        for item in payload["order_items"]:
            item.pop("category", None)
        return message

    published_df = staging.publish_enriched_messages(spark, data_dir)
    assert_matches_sql(
        published_df.drop("message"), staging_sql.PUBLISHED_MESSAGE_FIELDS, data_dir
    )
    bodies = dict(run_sql("SELECT arrival, body FROM order_messages", data_dir)[1])
    for row in published_df.collect():
        assert strip_enrichment(row.message) == strip_enrichment(bodies[row.arrival])


def test_published_events_match_schema_contract(spark, data_dir):
    published_df = vault.publish_closed_events(spark, data_dir)
    assert_matches_sql(
        published_df.drop("event"), vault_sql.CLOSED_EVENT_FIELDS, data_dir
    )
    for row in published_df.collect():
        event = json.loads(row.event)
        products = event["payload"].pop("products")
        payload = {
            "final_status": "CLOSED",
            "date": str(row.order_dt),
            "user_id": row.user_id,
        }
        assert event == {
            "object_id": row.object_id,
            "object_type": "order",
            "sent_dttm": row.sent_dttm,
            "payload": payload,
        }
        assert all(
            product.keys() == {"product_id", "category_name"} for product in products
        )
