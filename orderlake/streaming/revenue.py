"""Maintaining the daily revenue mart incrementally from a stream of accepted rows.

Exact distinct counts cannot be kept as running totals, so each micro-batch stores a
compact state: per (order date, store, category, order id, customer id) the batch's units
and revenue.  The batch's order dates are then recomputed from that state alone and
their mart partitions replaced.  Late rows simply reopen their day; nothing is dropped
and no watermark is used.

State and mart are written per batch id and per order date with partition overwrite,
so replaying a batch after a failure rewrites the same files instead of counting twice.  A stream
with a new checkpoint adds its rows to what is there; to read old rows again, start with a new root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas as S
from orderlake.operators import marts as M
from orderlake.sources.layers import overwrite_partitions
from orderlake.streaming.common import batch_name

GROUP = ["order_date", "store_name", "category"]


def state_path(root: str) -> str:
    return os.path.join(root, "daily_revenue_state")


def mart_path(root: str) -> str:
    return os.path.join(root, "fct_daily_revenue")


def update_daily_revenue(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> None:
    """Fold one micro-batch of silver rows into the state and refresh the days it touches."""
    partial = (
        batch.groupBy(*GROUP, "order_id", "customer_id")
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").cast(S.MONEY).alias("revenue"))
        .withColumn("batch_id", F.lit(batch_id))
    )
    overwrite_partitions(partial, state_path(root), ["order_date", "batch_id"])
    days = [r[0] for r in batch.select("order_date").distinct().collect()]
    if not days:
        return
    state = spark.read.parquet(state_path(root)).where(F.col("order_date").isin(days))
    mart = state.groupBy(*GROUP).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast(S.MONEY).alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    overwrite_partitions(mart, mart_path(root), ["order_date"])


def read_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The incrementally maintained mart, in the mart's column order."""
    return spark.read.schema(S.FCT_DAILY_REVENUE_SCHEMA).parquet(mart_path(root)).select(
        *[f.name for f in S.FCT_DAILY_REVENUE_SCHEMA.fields]
    )


def start_daily_revenue_stream(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Stream silver rows from ``source_dir`` (Parquet) into the mart under ``root``."""
    stream = (
        spark.readStream.schema(S.SILVER_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, n: update_daily_revenue(spark, root, df, batch_name(spark, checkpoint, n)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def full_rebuild(silver: DataFrame) -> DataFrame:
    """The same mart rebuilt from all of silver, for comparison."""
    return M.fct_daily_revenue(silver)
