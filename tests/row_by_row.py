"""Row-by-row Python reference implementation of the vault and marts, used to verify the set-based loads."""

from collections import defaultdict

from tests.builders import OPEN_END, SECOND


class RowByRowWarehouse:
    """In-memory warehouse that stores each table as a dict indexed by business key.

    Hubs and links map each key to the row's non-key columns. Satellites map it to its version history.
    """

    def __init__(self, messages):
        self.first_seen = defaultdict(dict)
        self.versions = defaultdict(lambda: defaultdict(list))
        self.statuses = {}
        self.product_counters = {}
        self.category_counters = {}
        for batch_ts in sorted({message["batch_ts"] for message in messages}):
            batch = [
                message
                for message in messages
                if message["batch_ts"] == batch_ts and _is_valid_message(message)
            ]
            self._load(sorted(batch, key=lambda message: message["arrival"]), batch_ts)
            for user_id in {
                m["payload"]["user"]["id"]
                for m in batch
                if m["payload"]["final_status"] == "CLOSED"
            }:
                self._recount(user_id, batch_ts)

    def rows(self, table):
        if table == "s_order_status":
            return [
                (order_id, status, start, end)
                for (order_id, end), (status, start) in self.statuses.items()
            ]
        if table.startswith("s_"):
            return [
                (key, *version)
                for key, history in self.versions[table].items()
                for version in history
            ]
        return [(*key, *values) for key, values in self.first_seen[table].items()]

    def _load(self, batch, batch_ts):
        latest_arrivals = {
            message["object_id"]: message["arrival"] for message in batch
        }
        satellite_values = {}
        for message in (
            message
            for message in batch
            if message["arrival"] in latest_arrivals.values()
        ):
            order_id = message["object_id"]
            payload = message["payload"]
            user = payload["user"]
            restaurant = payload["restaurant"]
            self.first_seen["h_order"].setdefault(
                (order_id,), (payload["date"], batch_ts)
            )
            hub_and_link_keys = [
                ("h_user", user["id"]),
                ("h_restaurant", restaurant["id"]),
                ("l_order_user", order_id, user["id"]),
            ]
            satellite_values["s_order_cost", order_id] = (
                payload["cost"],
                payload["payment"],
            )
            satellite_values["s_user_names", user["id"]] = (user["name"], user["login"])
            satellite_values["s_restaurant_names", restaurant["id"]] = (
                restaurant["name"],
            )
            for item in payload["order_items"]:
                hub_and_link_keys += [
                    ("h_product", item["id"]),
                    ("h_category", item["category"]),
                    ("l_order_product", order_id, item["id"]),
                    ("l_product_category", item["id"], item["category"]),
                    ("l_product_restaurant", item["id"], restaurant["id"]),
                ]
                satellite_values["s_product_names", item["id"]] = (item["name"],)
            for table, *key in hub_and_link_keys:
                self.first_seen[table].setdefault(tuple(key), (batch_ts,))
            self._load_statuses(order_id, payload["statuses"] or [])
        for (table, key), value in satellite_values.items():
            _add_version(self.versions[table][key], value, batch_ts)

    def _load_statuses(self, order_id, entries):
        end = OPEN_END
        for start, status in sorted(
            {entry["dttm"]: entry["status"] for entry in entries}.items(), reverse=True
        ):
            self.statuses[order_id, end] = (status, start)
            end = start - SECOND

    def _recount(self, user_id, batch_ts):
        closed_order_ids = {
            order_id
            for order_id, status, start, end in self.rows("s_order_status")
            if status == "CLOSED" and start <= batch_ts <= end
        }
        orders_by_product = defaultdict(set)
        orders_by_category = defaultdict(set)
        for order_id, product_id in self.first_seen["l_order_product"]:
            if (
                order_id in closed_order_ids
                and (order_id, user_id) in self.first_seen["l_order_user"]
            ):
                orders_by_product[product_id].add(order_id)
        for product_id, category in self.first_seen["l_product_category"]:
            if product_id in orders_by_product:
                orders_by_category[category] |= orders_by_product[product_id]
        for product_id, orders in orders_by_product.items():
            self.product_counters[user_id, product_id] = (
                self.versions["s_product_names"][product_id][-1][0],
                len(orders),
            )
        for category, orders in orders_by_category.items():
            self.category_counters[user_id, category] = (len(orders),)


def _add_version(history, value, batch_ts):
    if history and history[-1][:-2] == value:
        return
    if history:
        history[-1] = (*history[-1][:-1], batch_ts - SECOND)
    history.append((*value, batch_ts, OPEN_END))


def _is_valid_message(message):
    payload = message["payload"]
    if message["object_type"] != "order" or payload is None:
        return False
    return _is_complete({**payload, "statuses": payload["statuses"] or []})


def _is_complete(value):
    if isinstance(value, dict):
        return _is_complete(list(value.values()))
    return (
        all(map(_is_complete, value)) if isinstance(value, list) else value is not None
    )
