"""Validation and mart refresh against the stored layers.

``run_dq_for_load`` validates one raw load, ``backfill_dq`` every raw load at once, and
``refresh_marts`` rebuilds the three marts from all of silver.  Each is repeatable: a rerun
replaces the same partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import marts as M
from orderlake.operators.validation import Rule, accepted_rows, rejected_rows, stage
from orderlake.plans.order_index import has_index, index_loads, loads_holding
from orderlake.sources.layers import (
    SILVER_SORT,
    Layers,
    loads_held,
    loads_present,
    overwrite_loads,
    overwrite_partition,
    overwrite_table,
    read_layer,
    read_layer_loads,
)
from orderlake.sources.tables import ROW_ID, stored


def _with_row_ids(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.struct(
            F.xxhash64(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("row")
        ).alias(ROW_ID),
    )


def run_dq_for_load(
    spark: SparkSession,
    layers: Layers,
    load_date: dt.date,
    as_of: dt.date,
    now: dt.datetime,
) -> DataFrame:
    """Validate one raw load into silver and the dead letter; return its counts and reject rate.

    The cross-load reason consults silver under other load dates only, through the index of order
    ids if the layers have one (``order_index``).  The silver and dead-letter partitions of
    ``load_date`` are replaced even when they end empty.
    """
    raw = _with_row_ids(read_layer_loads(spark, layers, "raw_orders", [load_date])).where(
        F.col("load_date") == F.lit(load_date)
    )
    # Only the load's own order ids matter, so history is reduced to them before it is grouped.
    ids = raw.select("order_id").distinct()
    indexed = has_index(spark, layers)
    if indexed:
        silver = loads_holding(spark, layers, ids)
    else:
        silver = read_layer(spark, layers, "silver_orders").join(ids, "order_id", "left_semi")
    silver = silver.where(F.col("load_date") != F.lit(load_date))
    staged = stored(spark, stage(raw, silver, as_of, raw_history=False))
    overwrite_partition(
        accepted_rows(staged), layers.path("silver_orders"), {"load_date": load_date}, sort=SILVER_SORT
    )
    overwrite_partition(rejected_rows(staged, now), layers.path("dead_letter"), {"load_date": load_date})
    if indexed:
        index_loads(spark, layers, [load_date])
    # The partitions now hold exactly the staged rows, so count those instead of re-listing.
    rejected = F.size("failure_reasons") > 0
    return staged.agg(
        F.count_if(~rejected).alias("rows_loaded_to_silver"), F.count_if(rejected).alias("rows_to_dead_letter")
    ).select(
        F.lit(load_date).cast("date").alias("load_date"),
        "rows_loaded_to_silver",
        "rows_to_dead_letter",
        F.try_divide(
            F.col("rows_to_dead_letter").cast("double"),
            (F.col("rows_loaded_to_silver") + F.col("rows_to_dead_letter")).cast("double"),
        ).alias("reject_rate"),
    )


def backfill_dq(
    spark: SparkSession,
    layers: Layers,
    as_of: dt.date,
    now: dt.datetime,
    load_dates: list[dt.date] | None = None,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Validate raw loads in one pass, as if loaded one by one oldest first; return accepted rows.

    All raw loads by default, or only ``load_dates``.  Silver and dead-letter partitions of
    those loads are replaced in one write each.  ``rules`` are checked beside the built-in ones.
    """
    if load_dates is not None:
        raw = _with_row_ids(read_layer_loads(spark, layers, "raw_orders", load_dates)).where(
            F.col("load_date").isin(list(load_dates))
        )
    else:
        raw = _with_row_ids(read_layer(spark, layers, "raw_orders"))
    silver = read_layer(spark, layers, "silver_orders")
    loads = sorted(load_dates) if load_dates is not None else loads_present(raw.select("load_date"))
    staged = stored(
        spark, stage(raw, silver.where(~F.col("load_date").isin(loads)), as_of, raw_history=True, rules=rules)
    )
    accepted = accepted_rows(staged)
    # One pass over the materialised rows tells which loads got accepted and rejected rows.
    kinds = staged.groupBy("load_date").agg(
        F.count_if(F.size("failure_reasons") == 0).alias("a"), F.count_if(F.size("failure_reasons") > 0).alias("r")
    ).collect()
    with_accepted = {k["load_date"] for k in kinds if k["a"] > 0}
    with_rejected = {k["load_date"] for k in kinds if k["r"] > 0}
    overwrite_loads(spark, accepted, layers.path("silver_orders"), loads, sort=SILVER_SORT, present=with_accepted)
    overwrite_loads(spark, rejected_rows(staged, now), layers.path("dead_letter"), loads, present=with_rejected)
    if has_index(spark, layers):
        index_loads(spark, layers, loads)
    return accepted


def validation_runs(loads: list[dt.date], held: set[dt.date]) -> list[list[dt.date]]:
    """Cut loads, in the order they are to be validated, into runs that one pass can validate.

    A pass over a run equals its loads one by one if dates rise within the run and silver holds
    none of them but the first: earlier loads of a run must still see what silver holds for a
    later one.
    """
    runs: list[list[dt.date]] = []
    held = set(held)
    for load in loads:
        if runs and load > runs[-1][-1] and load not in held:
            runs[-1].append(load)
        else:
            runs.append([load])
        held.add(load)
    return runs


def validate_in_order(
    spark: SparkSession, layers: Layers, loads: list[dt.date], as_of: dt.date, now: dt.datetime
) -> None:
    """Validate stored raw loads as if one by one in the given order, in as few passes as that allows."""
    for run in validation_runs(loads, loads_held(spark, layers, "silver_orders")):
        backfill_dq(spark, layers, as_of, now, load_dates=run)


def build_marts(silver: DataFrame) -> dict[str, DataFrame]:
    return {
        "fct_daily_revenue": M.fct_daily_revenue(silver),
        "dim_product": M.dim_product(silver),
        "dim_store": M.dim_store(silver),
    }


MART_SORT = {"fct_daily_revenue": ["order_date", "store_name"], "dim_product": [], "dim_store": []}


def refresh_marts(spark: SparkSession, layers: Layers) -> DataFrame:
    """Rebuild the three marts from all of silver, overwriting each; report size and revenue."""
    silver = read_layer(spark, layers, "silver_orders")
    for name, df in build_marts(silver).items():
        overwrite_table(df, layers.path(name), sort=MART_SORT[name] or None)
    return M.mart_report({name: read_layer(spark, layers, name) for name in MART_SORT})


def write_mart(spark: SparkSession, layers: Layers, name: str) -> DataFrame:
    """Rebuild one mart from silver, overwrite it, and return the stored table."""
    silver = read_layer(spark, layers, "silver_orders")
    overwrite_table(build_marts(silver)[name], layers.path(name), sort=MART_SORT[name] or None)
    return read_layer(spark, layers, name)
