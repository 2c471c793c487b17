"""Finding repeated records: order-product copies within a load, order ids across loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.operators.ranking import group_positions
from orderlake.operators.validation import ensure_row_id, stage
from orderlake.sources.tables import ROW_ID


def in_file_duplicates(raw: DataFrame) -> DataFrame:
    """Every record after the first of its ``(load_date, order_id, raw product_name)`` group.

    Records order by ``loaded_at``, ``source_file``, then the 13 raw fields, NULL first; exact
    copies are interchangeable.  ``dup_position`` is the record's position (2 or more).
    Groups are numbered by range partitioning, so a hot group is spread over many tasks.
    """
    df = ensure_row_id(raw)
    order = [F.col(c).asc_nulls_first() for c in ["loaded_at", "source_file", *S.CSV_FIELDS]] + [F.col(ROW_ID)]
    numbered = group_positions(df, ["load_date", "order_id", "product_name"], order, out="dup_position")
    return numbered.where(F.col("dup_position") >= 2).select(*S.RAW_FIELDS, "dup_position")


def cross_load_duplicates(raw: DataFrame, silver: DataFrame | None) -> DataFrame:
    """Order ids of a raw load that silver holds under another load, or an earlier raw load accepted.

    One row per ``(order_id, load_date)`` whose rows get the cross-load reason: its raw row
    count, whether silver holds the id elsewhere, and the first raw load with a row that
    passes the other eight rules.
    """
    staged = stage(raw, silver, as_of=dt.date.max, raw_history=True, keep_history=True)
    repeat = F.array_contains("failure_reasons", S.DUPLICATE_SEEN_PREVIOUSLY)
    ld = F.col("load_date")
    in_silver = F.col("_silver_min_load").isNotNull() & (
        (F.col("_silver_min_load") != ld) | (F.col("_silver_max_load") != ld)
    )
    return (
        staged.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
        .groupBy("order_id", "load_date")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.max(repeat).alias("_repeat"),
            F.max(in_silver).alias("in_silver"),
            F.min("_first_clean_load").alias("first_raw_load"),
        )
        .where("_repeat")
        .drop("_repeat")
    )
