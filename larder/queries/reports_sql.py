"""DuckDB reference queries that compute the expected results of `larder.queries.reports`."""

from larder.queries.common_sql import ORDERS, menu_entries, status_intervals

_CATEGORY_COUNTS = """
    SELECT user_id, category_name, count(DISTINCT order_id) AS order_cnt
    FROM closed_items WHERE user_id IS NOT NULL AND category_name IS NOT NULL GROUP BY 1, 2"""

LEADERBOARD = f"""
WITH {ORDERS}
SELECT row_number() OVER (ORDER BY order_cnt DESC, user_id, category_name) AS row_no, * FROM ({_CATEGORY_COUNTS})"""

FAVOURITE_CATEGORIES = f"""
WITH {ORDERS}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY order_cnt DESC, category_name)::INTEGER AS rank,
       category_name, order_cnt, order_cnt / total AS share
FROM ({_CATEGORY_COUNTS}) JOIN (SELECT user_id, count(*) AS total FROM closed GROUP BY 1) USING (user_id)
QUALIFY rank <= 3"""

TOP_PRODUCTS = f"""
WITH {ORDERS}
SELECT category_name, row_number() OVER (PARTITION BY category_name ORDER BY sum(n) DESC, product_id)::INTEGER AS rank,
       product_id, sum(n)::BIGINT AS order_cnt, count(user_id) AS buyer_cnt,
       count(user_id) FILTER (n > 1) AS repeat_buyer_cnt
FROM (SELECT category_name, product_id, user_id, count(DISTINCT order_id) AS n
      FROM closed_items WHERE category_name IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY category_name, product_id
QUALIFY rank <= 10"""

DAILY_REVENUE = f"""
WITH {ORDERS}
SELECT *, sum(revenue) OVER (
           PARTITION BY restaurant_id ORDER BY order_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
       ) AS revenue_7d
FROM (SELECT restaurant_id, order_dt::DATE AS order_day, count(*) AS order_cnt,
             count(*) FILTER (final_status = 'CLOSED') AS closed_cnt,
             count(*) FILTER (final_status = 'CANCELLED') AS cancelled_cnt,
             coalesce(sum(cost) FILTER (final_status = 'CLOSED'), 0) AS cost_sum,
             coalesce(sum(payment) FILTER (final_status = 'CLOSED'), 0) AS revenue
      FROM current_orders WHERE restaurant_id IS NOT NULL AND order_dt IS NOT NULL GROUP BY 1, 2)"""

_PURCHASES = (
    "buys AS (SELECT * FROM closed WHERE user_id IS NOT NULL AND order_dt IS NOT NULL)"
)

COHORT_RETENTION = f"""
WITH {ORDERS}, {_PURCHASES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', min(order_dt))::DATE AS cohort_week FROM buys GROUP BY 1))
SELECT cohort_week, ((order_dt::DATE - cohort_week) // 7)::INTEGER AS week_no, count(DISTINCT user_id) AS user_cnt,
       count(*) AS order_cnt, cohort_size, user_cnt / cohort_size AS retention
FROM buys JOIN members USING (user_id) GROUP BY cohort_week, week_no, cohort_size"""

SPEND_SUMMARY = f"""
WITH {ORDERS}, {_PURCHASES},
buyers AS (
    SELECT user_id, count(*) AS order_cnt, max(order_dt) AS last_order_dt, coalesce(sum(payment), 0) AS spend
    FROM buys GROUP BY 1),
favourites AS (
    SELECT user_id, first(restaurant_id ORDER BY n DESC, restaurant_id) AS favourite_restaurant_id
    FROM (SELECT user_id, restaurant_id, count(*) AS n FROM buys WHERE restaurant_id IS NOT NULL GROUP BY 1, 2)
    GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_quintile
FROM buyers LEFT JOIN favourites USING (user_id)"""

TRANSITION_TIMES = f"""
WITH {ORDERS}
SELECT restaurant_id, status AS from_status, next_status AS to_status, count(*) AS move_cnt,
       count(DISTINCT order_id) AS order_cnt,
       avg(micros) / 1e6 AS mean_seconds, median(micros) / 1e6 AS median_seconds, max(micros) / 1e6 AS max_seconds
FROM (SELECT *, epoch_us(next_dt) - epoch_us(start_dt) AS micros
      FROM ({status_intervals("current_orders", "order_id, restaurant_id")}))
WHERE restaurant_id IS NOT NULL AND micros IS NOT NULL GROUP BY 1, 2, 3"""

HOURLY_STATUS_COUNTS = f"""
WITH {ORDERS},
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(received_at)), max(received_at), INTERVAL 1 HOUR)) AS as_of,
           min(received_at) AS first_received
    FROM enriched_orders)
SELECT as_of, status, count(*) AS order_cnt
FROM hours JOIN ({status_intervals("current_orders", "order_id")}) ON as_of BETWEEN start_dt AND end_dt
WHERE as_of >= first_received GROUP BY 1, 2"""

# The next three queries compute the exact values that the library's sketches approximate.
EXACT_DISTINCT_BUYERS = f"""
WITH {ORDERS}
SELECT category_name, coalesce(week, 'all') AS period,
       count(DISTINCT order_id) AS order_cnt, count(DISTINCT user_id) AS buyer_cnt
FROM (SELECT *, strftime(date_trunc('week', order_dt), '%Y-%m-%d') AS week FROM closed_items)
WHERE user_id IS NOT NULL AND order_dt IS NOT NULL AND category_name IS NOT NULL
GROUP BY category_name, ROLLUP (week)"""

SORTED_CLOSE_TIMES = f"""
WITH {ORDERS}
SELECT restaurant_id, list(seconds ORDER BY seconds) AS seconds
FROM (SELECT restaurant_id, (epoch_us(min(entry.dttm)) - epoch_us(order_dt)) / 1e6 AS seconds
      FROM (SELECT order_id, restaurant_id, order_dt, unnest(statuses) AS entry FROM closed)
      WHERE entry.status = 'CLOSED' GROUP BY order_id, restaurant_id, order_dt)
WHERE restaurant_id IS NOT NULL AND seconds IS NOT NULL GROUP BY 1"""

EXACT_KEY_COUNTS = f"""
WITH {ORDERS}
SELECT key_type, key_id, count(*) AS key_cnt, sum(count(*)) OVER (PARTITION BY key_type)::BIGINT AS total_cnt
FROM (SELECT 'user' AS key_type, user_id AS key_id FROM messages
      UNION ALL SELECT 'restaurant', restaurant_id FROM messages
      UNION ALL SELECT 'product', unnest(items).id FROM messages)
WHERE key_id IS NOT NULL GROUP BY 1, 2"""

_BASKETS = """
baskets AS (SELECT DISTINCT order_id, product_id FROM closed_items WHERE product_id IS NOT NULL),
basket_total AS (SELECT count(DISTINCT order_id) FROM baskets)"""

PRODUCT_PAIRS = f"""
WITH {ORDERS}, {_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_cnt, a.n AS a_cnt, b.n AS b_cnt,
       pair_cnt / a_cnt AS confidence_ab, pair_cnt / b_cnt AS confidence_ba,
       pair_cnt * (FROM basket_total) / (a_cnt * b_cnt) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 3"""


def _frequent_sets(size: int) -> str:
    return f"""
sets_{size} AS (
    SELECT order_id, list_append(s.products, b.product_id) AS products
    FROM sets_{size - 1} s JOIN baskets b USING (order_id) WHERE b.product_id > s.products[-1]
    QUALIFY count(*) OVER (PARTITION BY s.products, b.product_id) >= greatest(5, (FROM basket_total) / 10000))"""


PRODUCT_SETS = f"""
WITH {ORDERS}, {_BASKETS},
sets_1 AS (SELECT order_id, [product_id] AS products FROM baskets),
{_frequent_sets(2)}, {_frequent_sets(3)}, {_frequent_sets(4)}
SELECT products[1] AS product_1, products[2] AS product_2,
       coalesce(products[3], '') AS product_3, coalesce(products[4], '') AS product_4,
       len(products)::INTEGER AS set_size, count(*) AS basket_cnt, count(*) / (FROM basket_total) AS support
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY products"""

_EDGES = """
edges AS (
    SELECT user_id, product_id, count(DISTINCT order_id) AS weight
    FROM closed_items WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)"""

SIMILAR_USER_PAIRS = f"""
WITH {ORDERS}, {_EDGES},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM edges QUALIFY n >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_cnt, count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING similarity >= 0.5"""


def _pagerank_iteration(iteration: int) -> str:
    return f"""
scores_{iteration} AS MATERIALIZED (
    SELECT target AS node, 0.15 / (FROM node_total) + 0.85 * sum(score * part) AS score, count(*) AS degree
    FROM arcs JOIN scores_{iteration - 1} USING (node) GROUP BY target)"""


PRODUCT_RANKS = f"""
WITH {ORDERS}, {_EDGES},
arcs AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY node) AS part
    FROM (SELECT ['user', user_id] AS node, ['product', product_id] AS target, weight FROM edges
          UNION ALL SELECT ['product', product_id], ['user', user_id], weight FROM edges)),
node_total AS (SELECT count(DISTINCT node) FROM arcs),
scores_0 AS (SELECT DISTINCT node, 1 / (FROM node_total) AS score FROM arcs),
{", ".join(_pagerank_iteration(iteration) for iteration in range(1, 11))}
SELECT node[2] AS product_id, score, degree AS buyer_cnt FROM scores_10 WHERE node[1] = 'product'"""

RESTAURANT_GROUPS = f"""
WITH RECURSIVE offers AS ({menu_entries("restaurant_docs")}),
neighbours AS (
    SELECT DISTINCT a.restaurant_id, b.restaurant_id AS other FROM offers a JOIN offers b USING (product_id)),
reached (restaurant_id, other) AS (
    SELECT _id, _id FROM restaurant_docs
    UNION SELECT r.restaurant_id, n.other FROM reached r JOIN neighbours n ON n.restaurant_id = r.other),
members AS (SELECT restaurant_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1)
SELECT restaurant_id, group_id, group_size, group_product_cnt
FROM members JOIN (SELECT group_id, count(DISTINCT product_id) AS group_product_cnt
                   FROM members LEFT JOIN offers USING (restaurant_id) GROUP BY 1) USING (group_id)"""
