"""Bringing the marts up to date from the loads that changed, instead of reading all of silver.

Distinct orders and customers cannot be kept as running totals: an order must go on counting while
any load still has it.  So every load leaves partial results, which are smaller than its rows, and a
changed load's partial results replace the old ones.

* ``mart_lines``: units and revenue per order date, store, category, order and customer.  The days
  that a changed load touches are computed again from these.
* ``mart_totals``: totals and dates per product and per store.

Partial results are replaced after the marts are written.  A run that fails before that may be
repeated, and repeating a finished one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.plans.quality import MART_SORT, refresh_marts
from orderlake.sources.layers import Layers, loads_present, overwrite_loads, overwrite_table, read_layer
from orderlake.sources.tables import shared_dir

_DAY = ["order_date", "store_name", "category"]
_LINES = "order_date date, store_name string, category string, order_id string, customer_id string, units long, revenue decimal(38,9), load_date date"
_TOTALS = "kind string, name string, category string, units long, revenue decimal(38,9), first date, last date, load_date date"


def _lines(silver: DataFrame) -> DataFrame:
    grouped = silver.groupBy("load_date", *_DAY, "order_id", "customer_id")
    return grouped.agg(F.sum("quantity").alias("units"), F.sum("revenue").cast(S.MONEY).alias("revenue"))


def _totals(silver: DataFrame) -> DataFrame:
    """Totals of each load's products and stores, from one pass over its rows."""
    named = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_name").alias("name")) for k in ("product", "store")]))
    rows = silver.select("load_date", "category", "quantity", "revenue", "order_date", named.alias("of"))
    return rows.groupBy("load_date", "of.kind", "of.name").agg(
        F.min("category").alias("category"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").cast(S.MONEY).alias("revenue"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )


def _stored(spark: SparkSession, layers: Layers, name: str) -> DataFrame:
    return spark.read.schema(_LINES if name == "mart_lines" else _TOTALS).parquet(layers.path(name))


def build_updatable_marts(spark: SparkSession, layers: Layers) -> None:
    """Build the marts from all of silver and store the partial results of every load."""
    silver = read_layer(spark, layers, "silver_orders")
    loads = loads_present(silver)
    overwrite_loads(spark, _lines(silver), layers.path("mart_lines"), loads, sort=["order_date"], present=set(loads))
    overwrite_loads(spark, _totals(silver), layers.path("mart_totals"), loads, present=set(loads))
    refresh_marts(spark, layers)


def update_marts_for_loads(spark: SparkSession, layers: Layers, loads: list[dt.date]) -> DataFrame:
    """Update the three marts after ``loads`` were added, replaced or emptied in silver; return the daily one."""
    shared_dir(spark)
    changed = F.col("load_date").isin(loads)
    silver = read_layer(spark, layers, "silver_orders").where(changed)
    new = {"mart_lines": _lines(silver).checkpoint(), "mart_totals": _totals(silver).checkpoint()}
    old = {name: _stored(spark, layers, name) for name in new}
    lines, totals = (old[name].where(~changed).unionByName(new[name]) for name in new)

    touched = old["mart_lines"].where(changed).unionByName(new["mart_lines"]).select("order_date").distinct()
    days = [r[0] for r in touched.collect()]
    daily = lines.where(F.col("order_date").isin(days)).groupBy(*_DAY).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(S.MONEY).alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    kept = read_layer(spark, layers, "fct_daily_revenue").where(~F.col("order_date").isin(days))

    sums = totals.groupBy("kind", "name").agg(
        F.min("category").alias("category"),
        F.sum("units").alias("total_units_sold"),
        F.sum("revenue").cast(S.MONEY).alias("total_revenue"),
        F.min("first").alias("first_sold_date"),
        F.max("last").alias("last_sold_date"),
    )
    products = sums.where("kind = 'product'").withColumnRenamed("name", "product_name").drop("kind")
    dates = [F.col("first_sold_date").alias("first_order_date"), F.col("last_sold_date").alias("last_order_date")]
    stores = sums.where("kind = 'store'").select(F.col("name").alias("store_name"), "total_revenue", *dates)
    orders = lines.groupBy(F.col("store_name").alias("name")).agg(F.count_distinct("order_id").alias("total_orders"))
    stores = stores.join(orders, F.col("store_name").eqNullSafe(F.col("name")))

    marts = {"fct_daily_revenue": kept.unionByName(daily), "dim_product": products, "dim_store": stores}
    for name, mart in marts.items():
        columns = read_layer(spark, layers, name).columns
        overwrite_table(mart.select(*columns).checkpoint(), layers.path(name), sort=MART_SORT[name] or None)
    for name, rows in new.items():
        overwrite_loads(spark, rows, layers.path(name), loads)
    return read_layer(spark, layers, "fct_daily_revenue")
