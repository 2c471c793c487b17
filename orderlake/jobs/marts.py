"""Mart jobs: build, store and report the line fact, daily revenue, product and store marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas as S
from orderlake.jobs.common import table
from orderlake.jobs.layers import layers_from_tables
from orderlake.operators import marts as M
from orderlake.plans import quality as P


def _mart_layers(spark: SparkSession, root: str, label: str):
    return layers_from_tables(spark, root, label, read_in_place=("silver_orders",))


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """The analyst-facing line fact."""
    return M.fct_orders(table(spark, root, "silver_orders"))


FCT_ORDERS_SQL = f"SELECT {', '.join(S.FCT_ORDERS_FIELDS)} FROM silver_orders"


def exclude_flagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver without future-dated rows, the usual input of trend questions."""
    return M.exclude_flagged_rows(table(spark, root, "silver_orders"), [S.FUTURE_DATED], exclude=True)


EXCLUDE_FLAGGED_ROWS_SQL = "SELECT * FROM silver_orders WHERE NOT list_contains(dq_flags, 'future_dated_order')"


def fct_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the daily revenue mart; return the stored table."""
    return P.write_mart(spark, _mart_layers(spark, root, "fct-daily-revenue"), "fct_daily_revenue")


FCT_DAILY_REVENUE_SQL = """
SELECT order_date, store_name, category, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
  CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM silver_orders GROUP BY order_date, store_name, category
"""


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the product mart; return the stored table."""
    return P.write_mart(spark, _mart_layers(spark, root, "dim-product"), "dim_product")


DIM_PRODUCT_SQL = """
SELECT product_name, min(category) AS category, sum(quantity) AS total_units_sold,
  CAST(sum(revenue) AS DECIMAL(38,9)) AS total_revenue, min(order_date) AS first_sold_date,
  max(order_date) AS last_sold_date
FROM silver_orders GROUP BY product_name
"""


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the store mart; return the stored table."""
    return P.write_mart(spark, _mart_layers(spark, root, "dim-store"), "dim_store")


DIM_STORE_SQL = """
SELECT store_name, count(DISTINCT order_id) AS total_orders, CAST(sum(revenue) AS DECIMAL(38,9)) AS total_revenue,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM silver_orders GROUP BY store_name
"""


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all three marts from silver; one row per mart with its size and revenue."""
    return P.refresh_marts(spark, _mart_layers(spark, root, "marts"))


REFRESH_MARTS_SQL = """
SELECT 'fct_daily_revenue' AS mart_name,
  (SELECT count(*) FROM (SELECT DISTINCT order_date, store_name, category FROM silver_orders)) AS row_count,
  (SELECT CAST(sum(revenue) AS DECIMAL(38,9)) FROM silver_orders) AS total_revenue
UNION ALL SELECT 'dim_product', (SELECT count(DISTINCT product_name) FROM silver_orders),
  (SELECT CAST(sum(revenue) AS DECIMAL(38,9)) FROM silver_orders)
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM (SELECT DISTINCT store_name FROM silver_orders)),
  (SELECT CAST(sum(revenue) AS DECIMAL(38,9)) FROM silver_orders)
"""


def top_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The five stores with the most revenue: the standard 'best stores' answer."""
    return M.top_by_revenue(table(spark, root, "silver_orders"), "store_name", 5).select("value", "revenue", "rank")


TOP_BY_REVENUE_SQL = """
SELECT store_name AS value, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue,
  CAST(row_number() OVER (ORDER BY sum(revenue) DESC, store_name) AS INTEGER) AS rank
FROM silver_orders WHERE store_name IS NOT NULL GROUP BY store_name ORDER BY rank LIMIT 5
"""


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units, orders and customers by month, store and category, with all subtotals."""
    return M.revenue_subtotals(table(spark, root, "silver_orders"))


REVENUE_SUBTOTALS_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(store_name) = 0 THEN 'store_name' END,
  CASE WHEN grouping(category) = 0 THEN 'category' END) AS grouped_by,
  month, store_name, category, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue, sum(quantity) AS units,
  count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM silver_orders)
GROUP BY CUBE (month, store_name, category)
"""
