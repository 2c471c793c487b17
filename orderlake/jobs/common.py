"""Shared parts of the ready-to-run jobs: table loading and default run parameters.

A job takes ``(spark, root)`` where ``root`` is the folder holding the pipeline's tables as
``<name>.parquet``.  Run dates default to the day after the latest load of the table a job
reads, which is when a daily schedule would run it; each default is one tiny aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import read_table, read_table_with_row_id

# Length of the default reporting window of range questions, ending the day before the run date.
RANGE_DAYS = 90


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def raw_with_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table_with_row_id(spark, root, "raw_orders")


def latest_load(df: DataFrame) -> dt.date | None:
    return df.agg(F.max("load_date")).first()[0]


def run_date_after(df: DataFrame) -> dt.date:
    """The day after the latest ``load_date`` of ``df`` (today's UTC date for an empty table)."""
    last = latest_load(df)
    return (last + dt.timedelta(days=1)) if last else dt.datetime.now(dt.timezone.utc).date()


def run_instant(d: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``d``, used as the clock of write steps."""
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def report_range(as_of: dt.date, days: int = RANGE_DAYS) -> tuple[dt.date, dt.date]:
    """``[as_of - days, as_of - 1]``: the reporting window that ends the day before the run date."""
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def max_instant(df: DataFrame, col: str) -> dt.datetime:
    value = df.agg(F.max(col)).first()[0]
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def top_value(df: DataFrame, col: str) -> str | None:
    """The value of ``col`` with the most rows, ties by value: a realistic lookup key for point queries."""
    row = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(col))
        .limit(1)
        .first()
    )
    return row[0] if row else None
