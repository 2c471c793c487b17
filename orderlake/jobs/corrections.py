"""Jobs that correct rows the layers already hold: repairs, erasure of customers, misspelt products."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs import sqltext as Q
from orderlake.jobs.common import run_date_after, table
from orderlake.jobs.layers import layers_from_tables
from orderlake.operators import spelling
from orderlake.plans import repair as P
from orderlake.sources.tables import fresh_dir


def repair_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records that could be repaired, as silver now holds them; as of the day after the latest load."""
    layers = layers_from_tables(spark, root, "repair", history=("silver_orders", "dead_letter"))
    return P.repair_dead_letters(spark, layers, run_date_after(table(spark, root, "dead_letter")))


def _field(name: str) -> str:
    return f"raw_row->>'$.{name}' AS {name}"


_DEAD_AS_OF = "(SELECT max(load_date) + 1 FROM dead_letter)"
_FIELDS = Q.RAW_COLS.split(", ")[:13]

REPAIR_DEAD_LETTERS_SQL = f"""
WITH d AS (
  SELECT DISTINCT * FROM dead_letter WHERE json_valid(raw_row) AND json_type(raw_row) = 'OBJECT'
    AND NOT list_has_any(failure_reasons, ['duplicate_order_product_in_file', 'duplicate_order_id_seen_previously'])
),
j AS (SELECT {", ".join(map(_field, _FIELDS))}, source_file, load_date, CAST(raw_row->>'$.loaded_at' AS TIMESTAMPTZ) AS loaded_at FROM d),
v AS (SELECT *, {Q.parse_integer("quantity")} AS q, {Q.parse_money("unit_price")} AS p, {Q.parse_money("revenue")} AS r FROM j),
fixed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match({Q.utrim("order_date")}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      THEN coalesce(strftime(try_strptime({Q.utrim("order_date")}, '%m/%d/%Y'), '%Y-%m-%d'), order_date) ELSE order_date END AS order_date,
    CASE WHEN coalesce({Q.utrim("revenue")}, '') = '' THEN CAST(CAST(q AS DECIMAL(18,0)) * CAST(p AS DECIMAL(20,9)) AS VARCHAR) ELSE revenue END AS revenue,
    CASE WHEN coalesce({Q.utrim("quantity")}, '') = '' THEN CASE WHEN p <> 0 AND r % p = 0 THEN CAST(CAST(round(r / p) AS BIGINT) AS VARCHAR) END
      ELSE quantity END AS quantity)
  FROM v
),
e AS (SELECT *, {Q.EARLY_REASONS} AS early, {Q.flags_list(_DEAD_AS_OF)} AS dq_flags FROM (SELECT *, {Q.TYPED_SELECT}, 1 AS rn FROM fixed)),
free AS (
  SELECT * FROM e WHERE len(early) = 0
    AND NOT EXISTS (SELECT 1 FROM silver_orders s WHERE s.order_id = e.order_id AND s.load_date <> e.load_date)
)
SELECT {Q.TYPED_AS_NAMES}, dq_flags, source_file, load_date, loaded_at FROM free
QUALIFY load_date = min(load_date) OVER (PARTITION BY order_id)
"""


def erase_customers(spark: SparkSession, root: str, customers: Sequence[str] | None = None) -> DataFrame:
    """Rows erased by table and load; by default for the three customers with the greatest ids."""
    if customers is None:
        ids = table(spark, root, "silver_orders").select("customer_id").distinct()
        customers = [r[0] for r in ids.orderBy(F.desc_nulls_last("customer_id")).limit(3).collect()]
    layers = layers_from_tables(
        spark, root, "erasure", read_in_place=(), history=("raw_orders", "silver_orders", "dead_letter")
    )
    return P.erase_customers(spark, layers, customers)


_VALID_EMAIL = f"regexp_full_match(email, '[^@{Q.WS}]+@[^@{Q.WS}]+[.][^@{Q.WS}]+')"

ERASE_CUSTOMERS_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id FROM silver_orders ORDER BY customer_id DESC NULLS LAST LIMIT 3),
contacts AS (
  SELECT 'raw_orders' AS table_name, load_date, customer_id, lower({Q.utrim("customer_email")}) AS email FROM raw_orders
  UNION ALL SELECT 'silver_orders', load_date, customer_id, lower({Q.utrim("customer_email")}) FROM silver_orders
  UNION ALL SELECT 'dead_letter', load_date, raw_row->>'$.customer_id', lower({Q.utrim("(raw_row->>'$.customer_email')")}) FROM dead_letter
)
SELECT table_name, load_date, count(*) AS rows_erased FROM contacts
WHERE customer_id IN (FROM c) OR email IN (SELECT email FROM contacts WHERE customer_id IN (FROM c) AND {_VALID_EMAIL})
GROUP BY table_name, load_date
"""


def merge_misspelt_products(spark: SparkSession, root: str, ratio: int = 20) -> DataFrame:
    """Product totals with misspelt names folded into the right ones; the map of names is stored."""
    silver = table(spark, root, "silver_orders")
    path = os.path.join(fresh_dir(spark, "product-names"), "right_names")
    spelling.right_names(silver.groupBy("product_name").agg(F.count("*").alias("n")), ratio).write.parquet(path)
    return spelling.merged_products(silver, spark.read.parquet(path))


# DuckDB's damerau_levenshtein counts a swap of neighbours as one edit.
MERGE_MISSPELT_PRODUCTS_SQL = """
WITH RECURSIVE names AS (SELECT product_name, count(*) AS n FROM silver_orders GROUP BY product_name),
link AS (
  SELECT a.product_name AS misspelt, arg_min(b.product_name, (-b.n, b.product_name)) AS better
  FROM names a JOIN names b ON b.n >= 20 * a.n AND damerau_levenshtein(a.product_name, b.product_name) = 1
  GROUP BY a.product_name
),
chain AS (
  SELECT misspelt, better FROM link
  UNION ALL SELECT c.misspelt, l.better FROM chain c JOIN link l ON l.misspelt = c.better
),
final AS (SELECT misspelt, better FROM chain WHERE better NOT IN (SELECT misspelt FROM link))
SELECT coalesce(better, s.product_name) AS product_name,
  coalesce(list_sort(list(DISTINCT misspelt) FILTER (WHERE misspelt IS NOT NULL)), []) AS misspellings,
  sum(quantity) AS total_units_sold, CAST(sum(revenue) AS DECIMAL(38,9)) AS total_revenue,
  min(order_date) AS first_sold_date, max(order_date) AS last_sold_date
FROM silver_orders s LEFT JOIN final ON misspelt = s.product_name GROUP BY 1
"""
