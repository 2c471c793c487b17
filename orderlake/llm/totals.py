"""Running totals within groups of any size."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(
    rows: DataFrame, group: str, place: Column, order: list[Column], value: str, count: int, name: str
) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows of a group that come earlier.

    ``place`` maps each row to [0, 1) without going against ``order``.  It splits a group into
    about the square root of ``count`` slices, where ``count`` is the table's number of rows.
    Slice totals are added up first and rows within their slice second, so no task has to hold
    a whole group.  ``group`` must not be null.
    """
    slices = max(1, ceil(sqrt(count)))
    sliced = rows.withColumn("_slice", F.floor(place * slices).cast("long"))
    by_slice = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_at")).agg(F.sum(value).alias("_sum"))
    starts = sums.select("_group", "_at", F.coalesce(F.sum("_sum").over(by_slice), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = sliced.join(starts, (F.col(group) == F.col("_group")) & (F.col("_slice") == F.col("_at")))
    total = F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return joined.withColumn(name, total).drop("_slice", "_group", "_at", "_start")
