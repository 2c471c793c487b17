"""Approximate aggregates for large marts: sketch-based distinct counts and quantiles.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so partial results
combine map-side and a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.  A quarter of the size of a sketch
# at 1%, which most days and stores do not need.
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact line count and estimated distinct customers per order date and store."""
    return silver.groupBy("order_date", "store_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_line_revenue_quantiles(
    silver: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact line count and estimated revenue quantiles per category."""
    pct = F.percentile_approx(F.col("revenue").cast("double"), list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    out = silver.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), pct.alias("_q"))
    return out.select("category", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
