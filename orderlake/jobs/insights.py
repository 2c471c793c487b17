"""Business-question jobs over silver, run as of the day after the latest silver load.

Range questions cover the 90 days before the run date.  Point lookups (one product, one
customer, one store and day) pick the busiest key, so they exercise the hot path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.common import report_range, run_date_after, table, top_value
from orderlake.operators import insights as I

AS_OF = "(SELECT max(load_date) + 1 FROM silver_orders)"
START = f"({AS_OF} - 90)"
END = f"({AS_OF} - 1)"
IN_RANGE = f"order_date BETWEEN {START} AND {END}"
NOT_FUTURE = "NOT list_contains(dq_flags, 'future_dated_order')"


def _silver(spark: SparkSession, root: str) -> tuple[DataFrame, dt.date]:
    silver = table(spark, root, "silver_orders")
    return silver, run_date_after(silver)


def top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Top five products by revenue in each category over the last 90 days."""
    silver, as_of = _silver(spark, root)
    return I.top_products_by_category(silver, *report_range(as_of), 5)


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT category, product_name, revenue, CAST(rank AS INTEGER) AS rank, share FROM (
  SELECT category, product_name, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue,
    row_number() OVER (PARTITION BY category ORDER BY sum(revenue) DESC, product_name) AS rank,
    CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(sum(revenue)) OVER (PARTITION BY category) AS DOUBLE), 0) AS share
  FROM silver_orders WHERE {IN_RANGE} GROUP BY category, product_name)
WHERE rank <= 5
"""


def category_aov(spark: SparkSession, root: str) -> DataFrame:
    """Average order value and units per category over the last 90 days, ranked."""
    silver, as_of = _silver(spark, root)
    return I.category_aov(silver, *report_range(as_of))


CATEGORY_AOV_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY aov DESC NULLS LAST) AS INTEGER) AS aov_rank,
  CAST(rank() OVER (ORDER BY units DESC NULLS LAST) AS INTEGER) AS units_rank FROM (
  SELECT category, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue, count(DISTINCT order_id) AS orders,
    CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) AS aov
  FROM silver_orders WHERE {IN_RANGE} GROUP BY category)
"""


def product_value_vs_volume(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order against units per product, both ranked."""
    return I.product_value_vs_volume(table(spark, root, "silver_orders"))


PRODUCT_VALUE_VS_VOLUME_SQL = """
SELECT *, volume_rank - value_rank AS rank_gap FROM (
  SELECT *, CAST(rank() OVER (ORDER BY revenue_per_order DESC NULLS LAST) AS INTEGER) AS value_rank,
    CAST(rank() OVER (ORDER BY units DESC NULLS LAST) AS INTEGER) AS volume_rank FROM (
    SELECT product_name, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
      CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue,
      CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) AS revenue_per_order,
      CAST(sum(revenue) AS DOUBLE) / nullif(sum(quantity), 0) AS avg_selling_price
    FROM silver_orders GROUP BY product_name))
"""


def top_products_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Top five products per shipping state over the last 90 days, with their lift over the nation."""
    silver, as_of = _silver(spark, root)
    return I.top_products_by_state(silver, *report_range(as_of), 5)


TOP_PRODUCTS_BY_STATE_SQL = f"""
WITH lines AS (SELECT * FROM silver_orders WHERE {IN_RANGE} AND shipping_state IS NOT NULL),
nat AS (SELECT product_name, CAST(sum(revenue) AS DOUBLE) / CAST(sum(sum(revenue)) OVER () AS DOUBLE) AS national_share
        FROM lines GROUP BY product_name),
st AS (SELECT shipping_state, product_name, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue,
         row_number() OVER (PARTITION BY shipping_state ORDER BY sum(revenue) DESC, product_name) AS rank,
         CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(sum(revenue)) OVER (PARTITION BY shipping_state) AS DOUBLE), 0) AS state_share
       FROM lines GROUP BY shipping_state, product_name)
SELECT shipping_state, product_name, revenue, CAST(rank AS INTEGER) AS rank, state_share, national_share,
  state_share / nullif(national_share, 0) AS state_lift
FROM st JOIN nat USING (product_name) WHERE rank <= 5
"""


def state_product_outliers(spark: SparkSession, root: str) -> DataFrame:
    """States where a product's line revenue differs significantly from the other states."""
    return I.state_product_outliers(table(spark, root, "silver_orders"), 5, 1.96)


STATE_PRODUCT_OUTLIERS_SQL = """
WITH l AS (SELECT product_name, shipping_state, CAST(revenue AS DOUBLE) AS r FROM silver_orders WHERE shipping_state IS NOT NULL),
g AS (SELECT a.product_name, a.shipping_state, count(*) AS lines, avg(r) AS mean_revenue, var_samp(r) AS v1
      FROM l a GROUP BY a.product_name, a.shipping_state HAVING count(*) >= 5),
o AS (SELECT g.product_name, g.shipping_state, count(l.r) AS other_lines, avg(l.r) AS other_mean, var_samp(l.r) AS v2
      FROM g LEFT JOIN l ON l.product_name = g.product_name AND l.shipping_state <> g.shipping_state
      GROUP BY g.product_name, g.shipping_state),
t AS (SELECT g.*, o.other_lines, o.other_mean,
        CASE WHEN g.lines >= 2 AND o.other_lines >= 2 AND sqrt(g.v1 / g.lines + o.v2 / o.other_lines) > 0
             THEN (g.mean_revenue - o.other_mean) / sqrt(g.v1 / g.lines + o.v2 / o.other_lines) END AS t_stat
      FROM g JOIN o USING (product_name, shipping_state))
SELECT product_name, shipping_state, lines, mean_revenue, other_lines, other_mean, t_stat,
  CASE WHEN t_stat > 1.96 THEN 'over' WHEN t_stat < -1.96 THEN 'under' ELSE 'neutral' END AS label
FROM t
"""


def sales_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units per state and product with the change from the week before, gaps as zero."""
    return I.sales_velocity(table(spark, root, "silver_orders"), "week")


SALES_VELOCITY_SQL = f"""
WITH per AS (
  SELECT shipping_state, product_name, CAST(date_trunc('week', order_date) AS DATE) AS period, CAST(sum(quantity) AS BIGINT) AS units
  FROM silver_orders WHERE shipping_state IS NOT NULL AND {NOT_FUTURE} GROUP BY ALL),
span AS (SELECT shipping_state, product_name, min(period) AS f, max(period) AS l FROM per GROUP BY ALL),
cal AS (SELECT shipping_state, product_name,
          CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS period FROM span),
filled AS (SELECT cal.*, coalesce(per.units, 0) AS units FROM cal LEFT JOIN per USING (shipping_state, product_name, period))
SELECT shipping_state, product_name, period, units,
  CAST(coalesce(lag(units) OVER (PARTITION BY shipping_state, product_name ORDER BY period), 0) AS BIGINT) AS prev_units,
  units - CAST(coalesce(lag(units) OVER (PARTITION BY shipping_state, product_name ORDER BY period), 0) AS BIGINT) AS change
FROM filled
"""


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten biggest customers by spend, with their largest order and three favourite products."""
    return I.top_customers(table(spark, root, "silver_orders"), 10, 3, "spend")


TOP_CUSTOMERS_SQL = """
WITH c AS (SELECT * FROM silver_orders WHERE coalesce(customer_id, '') <> ''),
o AS (SELECT customer_id, order_id, CAST(sum(quantity) AS BIGINT) AS u, CAST(sum(revenue) AS DECIMAL(38,9)) AS s FROM c GROUP BY ALL),
t AS (SELECT customer_id, CAST(sum(u) AS BIGINT) AS total_units, CAST(sum(s) AS DECIMAL(38,9)) AS total_spend, count(*) AS orders,
        row_number() OVER (ORDER BY sum(s) DESC, customer_id) AS rank FROM o GROUP BY customer_id),
big AS (SELECT customer_id, order_id AS largest_order_id, u AS largest_order_units, s AS largest_order_spend
        FROM o QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY s DESC, order_id) = 1),
p AS (SELECT customer_id, product_name, count(DISTINCT order_id) AS k FROM c GROUP BY ALL),
fav AS (SELECT customer_id, list(product_name ORDER BY r) AS top_products FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY k DESC, product_name) AS r FROM p) WHERE r <= 3
        GROUP BY customer_id)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, total_units, total_spend, orders, largest_order_id,
  largest_order_units, largest_order_spend, top_products
FROM t JOIN big USING (customer_id) JOIN fav USING (customer_id) WHERE rank <= 10
"""


def customer_segments_region(spark: SparkSession, root: str) -> DataFrame:
    """Customers by usual shipping state and top-revenue category."""
    return I.customer_segments_region(table(spark, root, "silver_orders"))


CUSTOMER_SEGMENTS_REGION_SQL = """
WITH c AS (SELECT * FROM silver_orders WHERE coalesce(customer_id, '') <> ''),
ids AS (SELECT DISTINCT customer_id FROM c),
st AS (SELECT customer_id, shipping_state AS home_state FROM (
         SELECT customer_id, shipping_state, count(*) AS n FROM c WHERE shipping_state IS NOT NULL GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, shipping_state) = 1),
ca AS (SELECT customer_id, category AS top_category FROM (
         SELECT customer_id, category, sum(revenue) AS r FROM c WHERE category IS NOT NULL GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY r DESC, category) = 1),
seg AS (SELECT ids.customer_id, home_state, top_category, home_state || ' | ' || top_category AS segment
        FROM ids LEFT JOIN st USING (customer_id) LEFT JOIN ca USING (customer_id))
SELECT customer_id, home_state, top_category, segment,
  CASE WHEN segment IS NOT NULL THEN count(*) OVER (PARTITION BY segment) END AS segment_customers
FROM seg
"""


def promotion_priority(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked for promotion by recent velocity and lifetime revenue share."""
    silver, as_of = _silver(spark, root)
    return I.promotion_priority(silver, "product", as_of, 28)


PROMOTION_PRIORITY_SQL = f"""
WITH l AS (SELECT * FROM silver_orders WHERE order_date <= {AS_OF}),
per AS (SELECT product_name AS item,
          CAST(sum(CASE WHEN order_date >= {AS_OF} - 27 THEN quantity ELSE 0 END) AS DOUBLE) / 28 AS recent_units_per_day,
          CAST(sum(revenue) AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM l) AS revenue_share
        FROM l WHERE product_name IS NOT NULL GROUP BY product_name),
pr AS (SELECT *, CASE WHEN count(*) OVER () > 1 THEN CAST(rank() OVER (ORDER BY recent_units_per_day) - 1 AS DOUBLE) / (count(*) OVER () - 1) ELSE 0.0 END AS velocity_pct,
         CASE WHEN count(*) OVER () > 1 THEN CAST(rank() OVER (ORDER BY revenue_share) - 1 AS DOUBLE) / (count(*) OVER () - 1) ELSE 0.0 END AS revenue_pct
       FROM per)
SELECT item, recent_units_per_day, revenue_share, velocity_pct, revenue_pct, (velocity_pct + revenue_pct) / 2 AS priority,
  CAST(row_number() OVER (ORDER BY (velocity_pct + revenue_pct) / 2 DESC, item) AS INTEGER) AS rank
FROM pr
"""


def price_tier_mix(spark: SparkSession, root: str) -> DataFrame:
    """Three price tiers per category and their unit and revenue shares."""
    return I.price_tier_mix(table(spark, root, "silver_orders"), 3)


PRICE_TIER_MIX_SQL = """
WITH p AS (SELECT category, product_name, sum(quantity) AS units, sum(revenue) AS revenue,
             CAST(sum(revenue) AS DOUBLE) / nullif(sum(quantity), 0) AS avg_price FROM silver_orders GROUP BY ALL),
t AS (SELECT *, ntile(3) OVER (PARTITION BY category ORDER BY avg_price NULLS LAST, product_name) AS tier FROM p),
g AS (SELECT category, CAST(tier AS INTEGER) AS tier, count(*) AS products, CAST(sum(units) AS BIGINT) AS units,
        CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue FROM t GROUP BY ALL)
SELECT *, CAST(units AS DOUBLE) / sum(units) OVER (PARTITION BY category) AS unit_share,
  CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE) AS revenue_share
FROM g
"""


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """Top five products by revenue over the last 90 days."""
    silver, as_of = _silver(spark, root)
    return I.top_products(silver, *report_range(as_of), 5)


TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(revenue) DESC, product_name) AS INTEGER) AS rank, product_name,
  min(category) AS category, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue, count(DISTINCT order_id) AS orders,
  CAST(sum(quantity) AS BIGINT) AS units
FROM silver_orders WHERE {IN_RANGE} GROUP BY product_name ORDER BY rank LIMIT 5
"""


def product_state_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue by state of the product with the most lines."""
    silver = table(spark, root, "silver_orders")
    return I.product_state_trend(silver, top_value(silver, "product_name"))


_TOP_PRODUCT = (
    "(SELECT product_name FROM silver_orders WHERE product_name IS NOT NULL GROUP BY product_name "
    "ORDER BY count(*) DESC, product_name LIMIT 1)"
)

PRODUCT_STATE_TREND_SQL = f"""
WITH per AS (SELECT shipping_state, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS revenue
             FROM silver_orders WHERE product_name = {_TOP_PRODUCT} AND shipping_state IS NOT NULL AND {NOT_FUTURE}
             GROUP BY ALL),
span AS (SELECT shipping_state, min(month) AS f, max(month) AS l FROM per GROUP BY ALL),
cal AS (SELECT shipping_state, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
filled AS (SELECT cal.*, CAST(coalesce(per.revenue, 0) AS DECIMAL(38,9)) AS revenue FROM cal LEFT JOIN per USING (shipping_state, month)),
w AS (SELECT *, CAST(coalesce(lag(revenue) OVER (PARTITION BY shipping_state ORDER BY month), 0) AS DECIMAL(38,9)) AS prev_revenue,
        CAST(sum(revenue) OVER (PARTITION BY shipping_state) AS DECIMAL(38,9)) AS state_revenue FROM filled)
SELECT shipping_state, month, revenue, prev_revenue, CAST(revenue - prev_revenue AS DECIMAL(38,9)) AS mom_change,
  CASE WHEN prev_revenue <> 0 THEN CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END AS mom_pct,
  state_revenue, CAST(dense_rank() OVER (ORDER BY state_revenue DESC) AS INTEGER) AS state_rank
FROM w
"""


def last_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, units and customers of the previous calendar month, with display text."""
    silver, as_of = _silver(spark, root)
    return I.last_month_summary(silver, as_of)


LAST_MONTH_SUMMARY_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', {AS_OF}) - INTERVAL 1 MONTH AS DATE) AS month,
                  CAST(date_trunc('month', {AS_OF}) - INTERVAL 2 MONTH AS DATE) AS prior),
cur AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,9)) AS revenue, count(DISTINCT order_id) AS orders,
          CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(DISTINCT customer_id) AS customers
        FROM silver_orders, m WHERE CAST(date_trunc('month', order_date) AS DATE) = m.month),
prev AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,9)) AS prev_revenue
         FROM silver_orders, m WHERE CAST(date_trunc('month', order_date) AS DATE) = m.prior)
SELECT m.month, revenue, orders, units, customers, prev_revenue,
  CASE WHEN prev_revenue <> 0 THEN CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) * 100 END AS revenue_change_pct,
  '$' || format('{{:,.2f}}', CAST(round(revenue, 2) AS DOUBLE)) AS revenue_text,
  CASE WHEN prev_revenue <> 0 THEN CAST(round((revenue - prev_revenue) * 100 / prev_revenue, 1) AS DECIMAL(38,1)) || '%' END AS change_text
FROM m, cur, prev
"""


def top_store_yesterday(spark: SparkSession, root: str) -> DataFrame:
    """The store with the most revenue on the day before the run date."""
    silver, as_of = _silver(spark, root)
    return I.top_store_yesterday(silver, as_of)


TOP_STORE_YESTERDAY_SQL = f"""
SELECT order_date, store_name, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue FROM silver_orders
WHERE order_date = {AS_OF} - 1 GROUP BY order_date, store_name ORDER BY sum(revenue) DESC, store_name LIMIT 1
"""


def yesterday_vs_last_week(spark: SparkSession, root: str) -> DataFrame:
    """Category revenue yesterday against the same weekday a week earlier."""
    silver, as_of = _silver(spark, root)
    return I.yesterday_vs_last_week(silver, as_of)


YESTERDAY_VS_LAST_WEEK_SQL = f"""
SELECT category, y AS revenue_yesterday, w AS revenue_last_week, CAST(y - w AS DECIMAL(38,9)) AS change,
  CASE WHEN w <> 0 THEN CAST(y - w AS DOUBLE) / CAST(w AS DOUBLE) END AS change_pct FROM (
  SELECT category,
    CAST(coalesce(sum(revenue) FILTER (WHERE order_date = {AS_OF} - 1), 0) AS DECIMAL(38,9)) AS y,
    CAST(coalesce(sum(revenue) FILTER (WHERE order_date = {AS_OF} - 8), 0) AS DECIMAL(38,9)) AS w
  FROM silver_orders WHERE order_date IN ({AS_OF} - 1, {AS_OF} - 8) GROUP BY category)
"""


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin per category from the business's unit costs."""
    return I.category_margin(table(spark, root, "silver_orders"), table(spark, root, "product_costs"))


_KEY = "lower(regexp_replace({c}, '^[\\s\\v\\x{{85}}\\p{{Z}}]+|[\\s\\v\\x{{85}}\\p{{Z}}]+$', '', 'g'))"

CATEGORY_MARGIN_SQL = f"""
WITH c AS (SELECT {_KEY.format(c='product_name')} AS k, max(unit_cost) AS unit_cost FROM product_costs
           WHERE unit_cost IS NOT NULL GROUP BY 1),
l AS (SELECT s.category, s.quantity, s.revenue, c.unit_cost FROM silver_orders s
      LEFT JOIN c ON {_KEY.format(c='s.product_name')} = c.k),
g AS (SELECT category, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue,
        CAST(coalesce(sum(revenue) FILTER (WHERE unit_cost IS NOT NULL), 0) AS DECIMAL(38,9)) AS costed_revenue,
        CAST(coalesce(sum(quantity * unit_cost) FILTER (WHERE unit_cost IS NOT NULL), 0) AS DECIMAL(38,9)) AS cost
      FROM l GROUP BY category)
SELECT category, revenue, costed_revenue, cost, CAST(costed_revenue - cost AS DECIMAL(38,9)) AS margin,
  CASE WHEN costed_revenue <> 0 THEN CAST(costed_revenue - cost AS DOUBLE) / CAST(costed_revenue AS DOUBLE) END AS margin_pct,
  CAST(revenue - costed_revenue AS DECIMAL(38,9)) AS uncovered_revenue
FROM g
"""


def trending_products(spark: SparkSession, root: str) -> DataFrame:
    """Products selling more units in the last 28 days than in the 28 before."""
    silver, as_of = _silver(spark, root)
    return I.trending_products(silver, as_of, 28)


TRENDING_PRODUCTS_SQL = f"""
SELECT *, recent_units - prior_units AS change,
  CASE WHEN prior_units <> 0 THEN CAST(recent_units - prior_units AS DOUBLE) / prior_units END AS growth_pct FROM (
  SELECT product_name,
    CAST(coalesce(sum(quantity) FILTER (WHERE order_date BETWEEN {AS_OF} - 27 AND {AS_OF}), 0) AS BIGINT) AS recent_units,
    CAST(coalesce(sum(quantity) FILTER (WHERE order_date BETWEEN {AS_OF} - 55 AND {AS_OF} - 28), 0) AS BIGINT) AS prior_units
  FROM silver_orders WHERE order_date BETWEEN {AS_OF} - 55 AND {AS_OF} GROUP BY product_name)
WHERE recent_units > prior_units
"""


def dormant_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with no (non-future) sale in the last 30 days."""
    silver, as_of = _silver(spark, root)
    return I.dormant_products(silver, as_of, 30)


DORMANT_PRODUCTS_SQL = f"""
SELECT product_name, last_sold_date, CAST({AS_OF} - last_sold_date AS INTEGER) AS days_since FROM (
  SELECT product_name, max(order_date) AS last_sold_date FROM silver_orders WHERE {NOT_FUTURE} GROUP BY product_name)
WHERE last_sold_date < {AS_OF} - 30
"""


def underperforming_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores earning less per active day than the median store."""
    return I.underperforming_stores(table(spark, root, "silver_orders"), 1.0)


UNDERPERFORMING_STORES_SQL = f"""
WITH s AS (SELECT store_name, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue, count(DISTINCT order_date) AS active_days,
             CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_date) AS revenue_per_day
           FROM silver_orders WHERE {NOT_FUTURE} GROUP BY store_name),
m AS (SELECT median(revenue_per_day) AS median_per_day FROM s)
SELECT store_name, revenue, active_days, revenue_per_day, median_per_day, revenue_per_day / median_per_day AS ratio_to_median
FROM s, m WHERE revenue_per_day < 1.0 * median_per_day
"""


def store_lifetime_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each store's lifetime revenue, share and rank."""
    return I.store_lifetime_revenue(table(spark, root, "silver_orders"))


STORE_LIFETIME_REVENUE_SQL = """
SELECT store_name, CAST(sum(revenue) AS DECIMAL(38,9)) AS total_revenue,
  CAST(sum(revenue) AS DOUBLE) / CAST(sum(sum(revenue)) OVER () AS DOUBLE) AS share,
  CAST(row_number() OVER (ORDER BY sum(revenue) DESC, store_name) AS INTEGER) AS rank
FROM silver_orders GROUP BY store_name
"""


def store_day_orders(spark: SparkSession, root: str) -> DataFrame:
    """All lines of the busiest store on its busiest day."""
    silver = table(spark, root, "silver_orders")
    row = (
        silver.groupBy("store_name", "order_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "store_name", "order_date")
        .first()
    )
    return I.store_day_orders(silver, row["store_name"], row["order_date"])


STORE_DAY_ORDERS_SQL = """
WITH k AS (SELECT store_name, order_date FROM silver_orders GROUP BY ALL ORDER BY count(*) DESC, store_name, order_date LIMIT 1)
SELECT order_id, order_date, customer_id, product_name, category, quantity, unit_price, revenue, store_name, shipping_state
FROM silver_orders JOIN k USING (store_name, order_date)
"""


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order history of the customer with the most lines (the marketplace account)."""
    silver = table(spark, root, "silver_orders")
    return I.customer_orders(silver, top_value(silver.where(F.col("customer_id") != ""), "customer_id"))


CUSTOMER_ORDERS_SQL = """
SELECT order_id, order_date, customer_id, product_name, category, quantity, unit_price, revenue, store_name, shipping_state
FROM silver_orders WHERE customer_id = (SELECT customer_id FROM silver_orders WHERE customer_id <> ''
  GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
"""


def product_category_history(spark: SparkSession, root: str) -> DataFrame:
    """Every category each product has been sold under."""
    return I.product_category_history(table(spark, root, "silver_orders"))


PRODUCT_CATEGORY_HISTORY_SQL = """
SELECT product_name, category, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue,
  min(order_date) AS first_sold_date, max(order_date) AS last_sold_date,
  CAST(sum(CASE WHEN category IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY product_name) AS BIGINT) AS categories
FROM silver_orders GROUP BY product_name, category
"""


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of active customers who had ordered in an earlier month."""
    return I.repeat_customer_rate(table(spark, root, "silver_orders"))


REPEAT_CUSTOMER_RATE_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM silver_orders WHERE coalesce(customer_id, '') <> ''),
f AS (SELECT customer_id, min(month) AS first FROM m GROUP BY customer_id)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE first < month) AS returning_customers,
  CAST(count(*) FILTER (WHERE first < month) AS DOUBLE) / count(*) AS repeat_rate
FROM m JOIN f USING (customer_id) GROUP BY month
"""


def restated_revenue(
    spark: SparkSession, root: str, reported_on: dt.date = dt.date(2025, 7, 2), as_of: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Months reported by July 2025 whose revenue late orders changed in the second half of that year."""
    return I.restated_revenue(table(spark, root, "silver_orders"), reported_on, as_of)


RESTATED_REVENUE_SQL = """
WITH known AS (
  SELECT date_trunc('month', order_date)::DATE AS month, *, load_date > DATE '2025-07-02' AS late FROM silver_orders
  WHERE load_date <= DATE '2025-12-31' AND date_trunc('month', order_date) + INTERVAL 1 MONTH <= DATE '2025-07-02')
SELECT month, store_name, CAST(coalesce(sum(revenue) FILTER (NOT late), 0) AS DECIMAL(38,9)) AS reported_revenue,
  CAST(sum(revenue) AS DECIMAL(38,9)) AS current_revenue, CAST(sum(revenue) FILTER (late) AS DECIMAL(38,9)) AS change,
  CAST(sum(revenue) FILTER (late) AS DOUBLE) / nullif(CAST(sum(revenue) FILTER (NOT late) AS DOUBLE), 0) AS change_pct,
  count(DISTINCT order_id) FILTER (late) AS late_orders, max(load_date) AS last_load_date
FROM known GROUP BY month, store_name HAVING count(*) FILTER (late) > 0
"""
