"""Layer upkeep jobs: declaring the layer tables and applying raw retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.common import run_date_after, table
from orderlake.jobs.layers import layers_from_tables
from orderlake.plans.raw import expire_raw
from orderlake.sources.layers import Layers, create_layer_tables as declare
from orderlake.sources.tables import fresh_dir


def create_layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Declare every layer table in a fresh warehouse folder twice; the second call creates nothing."""
    layers = Layers(root=fresh_dir(spark, "layers"))
    declare(spark, layers)
    return declare(spark, layers)


def expire_raw_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Apply 90-day retention to raw, read in place, as of the day after its latest load."""
    raw = table(spark, root, "raw_orders")
    as_of = run_date_after(raw)
    layers = layers_from_tables(spark, root, "retention", read_in_place=(), history=("raw_orders",))
    return expire_raw(spark, layers, as_of, 90)


EXPIRE_RAW_PARTITIONS_SQL = """
SELECT * FROM raw_orders WHERE load_date > (SELECT max(load_date) + 1 FROM raw_orders) - 90
"""
