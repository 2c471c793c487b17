"""Jobs for bundles, value anomalies, approximate aggregates, behavioural segments and ad-hoc questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import sqltext as Q
from orderlake.jobs.common import run_date_after, table
from orderlake.operators import anomalies as A
from orderlake.operators import approx as X
from orderlake.operators import bundles as B
from orderlake.operators import recommend as R
from orderlake.operators import segments as G
from orderlake.plans import query as QM


def product_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least two orders."""
    return B.product_bundles(table(spark, root, "silver_orders"), 2)


_PAIRS = """
WITH b AS (SELECT DISTINCT {scope} order_id, product_name FROM silver_orders WHERE {where}),
tot AS (SELECT {scope_key} count(DISTINCT order_id) AS total_orders FROM b {group_scope}),
per AS (SELECT {scope} product_name, count(*) AS n FROM b GROUP BY {scope} product_name),
pairs AS (SELECT {scope_x} x.product_name AS product_a, y.product_name AS product_b, count(*) AS together
          FROM b x JOIN b y ON x.order_id = y.order_id {scope_join} AND x.product_name < y.product_name
          GROUP BY ALL HAVING count(*) >= 2)
SELECT {scope_p} product_a, product_b, together, pa.n AS orders_a, pb.n AS orders_b,
  CAST(together AS DOUBLE) / total_orders AS support, CAST(together AS DOUBLE) / pa.n AS confidence_ab,
  CAST(together AS DOUBLE) / pb.n AS confidence_ba, CAST(together AS DOUBLE) * total_orders / (pa.n * pb.n) AS lift
FROM pairs p JOIN per pa ON pa.product_name = p.product_a {scope_pa}
JOIN per pb ON pb.product_name = p.product_b {scope_pb} {tot_join}
"""

PRODUCT_BUNDLES_SQL = _PAIRS.format(
    scope="",
    where="order_id IS NOT NULL AND product_name IS NOT NULL",
    scope_key="",
    group_scope="",
    scope_x="",
    scope_join="",
    scope_p="",
    scope_pa="",
    scope_pb="",
    tot_join=", tot",
)


def product_bundles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least two orders of one shipping state."""
    return B.product_bundles_by_state(table(spark, root, "silver_orders"), 2)


PRODUCT_BUNDLES_BY_STATE_SQL = _PAIRS.format(
    scope="shipping_state,",
    where="shipping_state IS NOT NULL AND order_id IS NOT NULL AND product_name IS NOT NULL",
    scope_key="shipping_state,",
    group_scope="GROUP BY shipping_state",
    scope_x="x.shipping_state,",
    scope_join="AND x.shipping_state = y.shipping_state",
    scope_p="p.shipping_state,",
    scope_pa="AND pa.shipping_state = p.shipping_state",
    scope_pb="AND pb.shipping_state = p.shipping_state",
    tot_join="JOIN tot ON tot.shipping_state = p.shipping_state",
)


def value_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Blank, variant, rare and misspelt product names and shipping states in silver."""
    return A.value_anomalies(table(spark, root, "silver_orders"), ("product_name", "shipping_state"), 5, 2)


_WSKEY = f"regexp_replace(lower({Q.utrim('value')}), '[{Q.WS}]+', ' ', 'g')"

VALUE_ANOMALIES_SQL = f"""
WITH c AS (
  SELECT 'product_name' AS column_name, product_name AS value, count(*) AS rows FROM silver_orders GROUP BY 2
  UNION ALL SELECT 'shipping_state', shipping_state, count(*) FROM silver_orders GROUP BY 2),
k AS (SELECT *, {_WSKEY} AS key FROM c WHERE value IS NOT NULL),
blank AS (SELECT column_name, 'blank' AS issue, value, rows, CAST(NULL AS VARCHAR) AS example FROM c
          WHERE coalesce({Q.utrim('value')}, '') = ''),
variant AS (
  SELECT a.column_name, 'variant' AS issue, a.value, a.rows,
    (SELECT b.value FROM k b WHERE b.column_name = a.column_name AND b.key = a.key AND b.value <> a.value
     ORDER BY b.rows DESC, b.value LIMIT 1) AS example
  FROM k a WHERE EXISTS (SELECT 1 FROM k b WHERE b.column_name = a.column_name AND b.key = a.key AND b.value <> a.value)),
rare AS (SELECT column_name, 'rare' AS issue, value, rows, CAST(NULL AS VARCHAR) AS example FROM k
         WHERE rows <= 5 AND coalesce({Q.utrim('value')}, '') <> ''),
typo AS (
  SELECT column_name, 'typo' AS issue, value, rows, cand AS example FROM (
    SELECT r.column_name, r.value, r.rows, m.value AS cand,
      row_number() OVER (PARTITION BY r.column_name, r.value
                         ORDER BY levenshtein(lower(r.value), lower(m.value)), m.rows DESC, m.value) AS o
    FROM rare r JOIN k m ON m.column_name = r.column_name AND m.rows > 5
    WHERE levenshtein(lower(r.value), lower(m.value)) <= 2) WHERE o = 1)
SELECT * FROM blank UNION ALL SELECT * FROM variant UNION ALL SELECT * FROM rare UNION ALL SELECT * FROM typo
"""


def approx_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per day and store (HyperLogLog++, 1% standard error)."""
    return X.approx_unique_customers(table(spark, root, "silver_orders"))


def approx_line_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line revenue per category."""
    return X.approx_line_revenue_quantiles(table(spark, root, "silver_orders"))


def customer_segments_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Five k-means segments of customers by their product mix."""
    return G.customer_segments_behavior(table(spark, root, "silver_orders"), k=5, seed=42)


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Five products for each customer that customers with similar purchases bought and they did not."""
    return R.recommend_products(table(spark, root, "silver_orders"), n=5, min_customers=5)


RECOMMEND_PRODUCTS_SQL = """
WITH owned AS (SELECT DISTINCT customer_id, product_name FROM silver_orders WHERE customer_id <> ''),
sold AS (SELECT product_name, count(*) AS n FROM owned GROUP BY product_name HAVING count(*) >= 5),
has AS (SELECT * FROM owned JOIN sold USING (product_name)),
alike AS (
  SELECT a.product_name AS have, b.product_name AS want, count(*) / sqrt(CAST(any_value(a.n) AS DOUBLE) * any_value(b.n)) AS likeness
  FROM has a JOIN has b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name GROUP BY ALL),
scores AS (
  SELECT customer_id, want AS product_name, round(sum(likeness), 9) AS score
  FROM has JOIN alike ON have = product_name GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_name) AS INTEGER) AS rank,
  product_name, score
FROM scores ANTI JOIN has USING (customer_id, product_name) WHERE score > 0
QUALIFY rank <= 5
"""


STORE_REVENUE_QUESTION = """
SELECT d.store_name, sum(d.revenue) AS revenue, sum(d.orders) AS orders_by_category, s.total_orders
FROM fct_daily_revenue d JOIN dim_store s ON s.store_name = d.store_name
WHERE d.order_date BETWEEN :start AND :end
GROUP BY d.store_name, s.total_orders
ORDER BY revenue DESC, d.store_name
"""


def query_marts(spark: SparkSession, root: str) -> DataFrame:
    """A typical ad-hoc question: store revenue over the last 30 days, next to lifetime orders."""
    silver = table(spark, root, "silver_orders")
    as_of = run_date_after(silver)
    QM.register_marts(silver)
    return QM.query_marts(
        spark, STORE_REVENUE_QUESTION, {"start": as_of - dt.timedelta(days=30), "end": as_of - dt.timedelta(days=1)}
    )


QUERY_MARTS_SQL = """
WITH d AS (SELECT order_date, store_name, category, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
           FROM silver_orders GROUP BY ALL),
s AS (SELECT store_name, count(DISTINCT order_id) AS total_orders FROM silver_orders GROUP BY store_name)
SELECT d.store_name, CAST(sum(d.revenue) AS DECIMAL(38,9)) AS revenue, sum(d.orders) AS orders_by_category, s.total_orders
FROM d JOIN s ON s.store_name = d.store_name
WHERE d.order_date BETWEEN (SELECT max(load_date) + 1 FROM silver_orders) - 30 AND (SELECT max(load_date) FROM silver_orders)
GROUP BY d.store_name, s.total_orders
"""
