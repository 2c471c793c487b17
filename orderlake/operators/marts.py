"""Marts built from silver: the line fact, daily revenue, product and store dimensions.

Marts are plain grouped aggregates; distinct counts are exact.  Spark's partial
aggregation combines map-side, so a hot store or day never reaches one reducer whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas as S


def fct_orders(silver: DataFrame) -> DataFrame:
    """Line-level fact for analysts: silver without email, city, ZIP, flags or audit columns."""
    return silver.select(*S.FCT_ORDERS_FIELDS)


def exclude_flagged_rows(silver: DataFrame, flags: Sequence[str], exclude: bool = True) -> DataFrame:
    """Drop (or, with ``exclude=False``, keep only) rows carrying any of ``flags``."""
    wanted = F.array(*[F.lit(f) for f in flags]).cast("array<string>")
    hit = F.coalesce(F.arrays_overlap(F.col("dq_flags"), wanted), F.lit(False)) if flags else F.lit(False)
    return silver.where(~hit if exclude else hit)


def fct_daily_revenue(silver: DataFrame) -> DataFrame:
    """Orders, units, revenue and customers per order date, store and category.

    Distinct counts are not additive: an order spanning categories counts in each.
    """
    return silver.groupBy("order_date", "store_name", "category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").cast(S.MONEY).alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def dim_product(silver: DataFrame) -> DataFrame:
    """Lifetime units, revenue and first and last sale dates per product.

    A product filed under several categories gets the smallest one, a repeatable choice.
    """
    return silver.groupBy("product_name").agg(
        F.min("category").alias("category"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("revenue").cast(S.MONEY).alias("total_revenue"),
        F.min("order_date").alias("first_sold_date"),
        F.max("order_date").alias("last_sold_date"),
    )


def dim_store(silver: DataFrame) -> DataFrame:
    """Lifetime distinct orders, revenue and first and last order dates per store."""
    return silver.groupBy("store_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("revenue").cast(S.MONEY).alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def mart_report(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per mart: its name, row count and total revenue."""
    parts = []
    for name, df in marts.items():
        rev = "revenue" if "revenue" in df.columns else "total_revenue"
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(rev).cast(S.MONEY).alias("total_revenue")).select(
                F.lit(name).alias("mart_name"), "row_count", "total_revenue"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_by_revenue(silver: DataFrame, dimension: str, n: int = 5) -> DataFrame:
    """The ``n`` values of ``dimension`` with the most revenue, ties by value; ``rank`` 1 to n."""
    if dimension not in ("store_name", "product_name", "category"):
        raise ValueError(f"unsupported dimension: {dimension}")
    totals = (
        silver.where(F.col(dimension).isNotNull())
        .groupBy(F.col(dimension).alias("value"))
        .agg(F.sum("revenue").cast(S.MONEY).alias("revenue"))
    )
    return ranked_top(totals, [F.desc("revenue"), F.asc("value")], n)


def ranked_top(df: DataFrame, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based rank; a top-k (``TakeOrderedAndProject``) then a tiny window."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


_SUBTOTAL_KEYS = ["month", "store_name", "category"]
# Subsets of the keys, each with an order of the other keys.  Those in a line share one sort.
_SUBSETS = [
    ([], ["month", "store_name", "category"]), (["month"], ["store_name", "category"]), (["month", "store_name"], ["category"]),
    (["store_name"], ["category", "month"]), (["store_name", "category"], ["month"]),
    (["category"], ["month", "store_name"]), (["category", "month"], ["store_name"]),
]


def _first_seen(lines: DataFrame, counted: str) -> DataFrame:
    """Per month, store and category: how many values of ``counted`` are first seen there, for each subset of the keys.

    A value is seen first in one place of each group, so these numbers can be added up to distinct counts.
    """
    keys = _SUBTOTAL_KEYS
    # Spread by all columns first: a frequent value then has one row per place when its rows meet.
    places = lines.where(F.col(counted).isNotNull()).select(counted, *keys).repartition(counted, *keys).distinct()
    # A fixed number of partitions keeps small ones apart, since a task sorts its rows three times.
    places = places.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), counted)
    first = [
        (F.row_number().over(Window.partitionBy(counted, *subset).orderBy(*others)) == 1).alias(f"{counted}_{i}")
        for i, (subset, others) in enumerate(_SUBSETS)
    ]
    flags = [f"{counted}_{i}" for i in range(len(_SUBSETS))]
    seen = places.select(*keys, *first).groupBy(*keys)
    return seen.agg(*[F.count_if(f).alias(f) for f in flags], F.count(F.lit(1)).alias(f"{counted}_all"))


def revenue_subtotals(silver: DataFrame) -> DataFrame:
    """Revenue, units, orders and customers for every subset of month, store and category.

    ``grouped_by`` names the columns of a row's subset; the others are NULL there, while a NULL
    category inside its subset is a group of its own.  Distinct counts cannot be added up, but the
    places where an order or customer is first seen can.
    """
    keys = _SUBTOTAL_KEYS
    lines = silver.withColumn("month", F.trunc("order_date", "month"))
    sums = lines.groupBy(*keys).agg(F.sum("revenue").cast(S.MONEY).alias("revenue"), F.sum("quantity").alias("units"))
    parts = [sums, _first_seen(lines, "order_id"), _first_seen(lines, "customer_id")]
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part, allowMissingColumns=True)
    subset = F.concat_ws(",", *[F.when(F.grouping(k) == 0, k) for k in keys])

    def distinct(counted: str) -> Column:
        found = F.sum(f"{counted}_all")
        for i, (of, _) in enumerate(_SUBSETS):
            held = [F.grouping(k) == (0 if k in of else 1) for k in keys]
            found = F.when(held[0] & held[1] & held[2], F.sum(f"{counted}_{i}")).otherwise(found)
        return F.coalesce(found, F.lit(0))

    return cells.cube(*keys).agg(
        subset.alias("grouped_by"),
        F.sum("revenue").cast(S.MONEY).alias("revenue"),
        F.sum("units").alias("units"),
        distinct("order_id").alias("orders"),
        distinct("customer_id").alias("customers"),
    ).select("grouped_by", *keys, "revenue", "units", "orders", "customers")
