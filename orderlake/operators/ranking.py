"""Ranking and numbering rows without sending a whole table or a hot group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import shared_dir

#: Slices that a table is cut into for ranking.
SLICES = 64


def rank_all(df: DataFrame, value: str, out: str, tie_breaker: str | None = None, ties: bool = False) -> DataFrame:
    """Add ``out``: the rank of each row by falling ``value`` over the whole table, NULL last.

    Equal values share a rank; with a ``tie_breaker`` column they are numbered by it instead.
    ``ties`` adds ``<out>_ties``, the number of rows with the row's value.

    Approximate quantiles cut the values into slices.  A row's rank is its rank within its slice
    plus the rows of all slices above, so no task sorts the whole table.  ``df`` is stored in the
    shared folder first, because it is read three times.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    number = F.col(value).cast("double")
    cuts = sorted(set(df.select(number.alias("v")).approxQuantile("v", [i / SLICES for i in range(1, SLICES)], 0.005)))
    place = sum((F.when(number < c, 1).otherwise(0) for c in cuts), F.lit(0))
    sliced = df.withColumn("_slice", F.when(number.isNull(), len(cuts) + 1).otherwise(place))
    counts = {r["_slice"]: r["count"] for r in sliced.groupBy("_slice").count().collect()}
    above = [0, *accumulate(counts.get(s, 0) for s in range(len(cuts) + 1))]
    order = [F.desc_nulls_last(value)] + ([F.asc(tie_breaker)] if tie_breaker else [])
    within = Window.partitionBy("_slice").orderBy(*order)
    rank = (F.row_number() if tie_breaker else F.rank()).over(within)
    ranked = sliced.withColumn(out, (rank + F.element_at(F.lit(above), F.col("_slice") + 1)).cast("int"))
    if ties:
        ranked = ranked.withColumn(f"{out}_ties", F.count(F.lit(1)).over(Window.partitionBy("_slice", value)))
    return ranked.drop("_slice")


def group_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "position") -> DataFrame:
    """Rows of groups with two or more rows, with ``out``, their 1-based position in the group.

    ``order`` must be a total order (end it with a unique row id) so positions are exact.  Groups
    of one row, usually almost all, drop out after a grouped count.  The rest is range
    partitioned on the full sort key, which cuts a hot group into slices; slices are numbered
    locally, and a small table of slice sizes adds what comes before.  The slices are written to
    the shared folder, so both uses see the same ones.
    """
    spark = df.sparkSession
    shared_dir(spark)
    several = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    several = several.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    repeated = df.join(several, same, "left_semi")
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = repeated.repartitionByRange(slices, *[F.col(k) for k in keys], *order)
    ranged = ranged.withColumn("_slice", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order)))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        F.col("_slice").alias("_s"),
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = local.join(offsets, [F.col("_slice") == F.col("_s"), *same])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).select(*df.columns, out)
