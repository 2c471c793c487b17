"""Products bought together: pair counts with support, confidence and lift.

Pair counts are the off-diagonal of ``B^T B``, where ``B`` is the order-by-product
incidence matrix.  Instead of emitting every product pair of every order (quadratic in
the basket and unbounded for a huge order), orders are hashed into buckets; each bucket's
incidence block is multiplied with numpy inside ``applyInPandas`` and only the bucket's
non-zero pair counts leave the task.  Those partial counts are then summed by pair, so
the shuffle carries at most one row per pair and bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.shipping import ship_by_value

ship_by_value(__name__)

# Cells of the largest matrix that a task holds at a time, and the most orders in a bucket.
CELLS = 20_000_000
MAX_ORDERS_PER_BUCKET = 200_000

_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("_scope", T.StringType()),
        T.StructField("product_a", T.StringType()),
        T.StructField("product_b", T.StringType()),
        T.StructField("together", T.LongType()),
    ]
)


def _bucket_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
    """Co-occurrence counts of product pairs (a < b) among the orders of one bucket."""
    if pdf.empty:
        return pd.DataFrame(columns=["_scope", "product_a", "product_b", "together"])
    scope = pdf["_scope"].iloc[0]
    orders, o_idx = np.unique(pdf["order_id"].to_numpy(dtype=object), return_inverse=True)
    products, p_idx = np.unique(pdf["product_name"].to_numpy(dtype=object), return_inverse=True)
    if len(products) < 2:
        return pd.DataFrame(columns=["_scope", "product_a", "product_b", "together"])
    # np.unique sorts by code point, so index order is name order and a < b holds.
    starts = range(0, len(products), _block(len(orders), len(products)))
    parts = [_block_pairs(o_idx, p_idx, len(orders), len(products), start) for start in starts]
    a, b, together = (np.concatenate(x) for x in zip(*parts))
    return pd.DataFrame({"_scope": scope, "product_a": products[a], "product_b": products[b], "together": together})


def _block(orders: int, products: int) -> int:
    """Products handled at a time, so that neither matrix exceeds ``CELLS``."""
    return max(1, CELLS // max(orders, products))


def _block_pairs(
    order: np.ndarray, product: np.ndarray, orders: int, products: int, start: int
) -> tuple[np.ndarray, ...]:
    """Pairs whose first product lies in the block from ``start`` on, and their common orders."""
    width = min(_block(orders, products), products - start)
    first = np.zeros((orders, width), np.float32)
    inside = (product >= start) & (product < start + width)
    first[order[inside], product[inside] - start] = 1.0
    found = []
    for other in range(start, products, width):
        size = min(width, products - other)
        second = np.zeros((orders, size), np.float32)
        here = (product >= other) & (product < other + size)
        second[order[here], product[here] - other] = 1.0
        together = first.T @ second
        a, b = np.nonzero(together)
        later = b + other > a + start
        found.append((a[later] + start, b[later] + other, np.rint(together[a[later], b[later]]).astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def pair_counts(baskets: DataFrame, buckets: int) -> DataFrame:
    """Orders that hold both products, by ``_scope`` and pair; ``baskets`` has each product of an order once."""
    bucketed = baskets.withColumn("_bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets)))
    partial = bucketed.groupBy("_scope", "_bucket").applyInPandas(_bucket_pairs, _PAIR_SCHEMA)
    return partial.groupBy("_scope", "product_a", "product_b").agg(F.sum("together").alias("together"))


def bucket_count(baskets: DataFrame) -> int:
    """Buckets so that one bucket's orders times products stay near ``CELLS``.

    A bucket has no more products than the catalogue, nor than its orders have lines.
    """
    est = baskets.agg(
        F.approx_count_distinct("order_id").alias("o"), F.approx_count_distinct("product_name").alias("p"), F.count(F.lit(1)).alias("n")
    ).first()
    orders = max(1, est["o"] or 0)
    by_catalogue = CELLS // max(1, est["p"] or 0)
    by_lines = math.isqrt(CELLS * orders // max(1, est["n"]))
    return math.ceil(orders / max(1, min(MAX_ORDERS_PER_BUCKET, max(by_catalogue, by_lines))))


def _bundles(baskets: DataFrame, min_orders: int, buckets: int | None) -> DataFrame:
    """Pairs per ``_scope`` with together >= ``min_orders`` and their ratios."""
    baskets = baskets.distinct()
    n_buckets = buckets or bucket_count(baskets)
    pairs = pair_counts(baskets, n_buckets).where(F.col("together") >= min_orders)
    per_product = baskets.groupBy("_scope", "product_name").agg(F.count(F.lit(1)).alias("n"))
    # One row for each scope: the whole shop, or a state.
    totals = baskets.groupBy("_scope").agg(F.count_distinct("order_id").alias("total_orders"))
    a = per_product.select("_scope", F.col("product_name").alias("product_a"), F.col("n").alias("orders_a"))
    b = per_product.select("_scope", F.col("product_name").alias("product_b"), F.col("n").alias("orders_b"))
    out = pairs.join(a, ["_scope", "product_a"]).join(b, ["_scope", "product_b"]).join(F.broadcast(totals), "_scope")
    t, oa, ob, n = (F.col(c).cast("double") for c in ["together", "orders_a", "orders_b", "total_orders"])
    return out.select(
        "_scope",
        "product_a",
        "product_b",
        F.col("together").cast("long").alias("together"),
        F.col("orders_a").cast("long").alias("orders_a"),
        F.col("orders_b").cast("long").alias("orders_b"),
        (t / n).alias("support"),
        (t / oa).alias("confidence_ab"),
        (t / ob).alias("confidence_ba"),
        (t * n / (oa * ob)).alias("lift"),
    )


def product_bundles(silver: DataFrame, min_orders: int = 2, buckets: int | None = None) -> DataFrame:
    """Product pairs in at least ``min_orders`` common orders, with support, confidence and lift."""
    baskets = silver.where(F.col("order_id").isNotNull() & F.col("product_name").isNotNull()).select(
        F.lit("").alias("_scope"), "order_id", "product_name"
    )
    return _bundles(baskets, min_orders, buckets).drop("_scope")


def product_bundles_by_state(silver: DataFrame, min_orders: int = 2, buckets: int | None = None) -> DataFrame:
    """As ``product_bundles``, within each shipping state."""
    baskets = silver.where(
        F.col("shipping_state").isNotNull() & F.col("order_id").isNotNull() & F.col("product_name").isNotNull()
    ).select(F.col("shipping_state").alias("_scope"), "order_id", "product_name")
    return _bundles(baskets, min_orders, buckets).withColumnRenamed("_scope", "shipping_state")
