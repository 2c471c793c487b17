"""Repairing rejected records whose fault is only in the way a value is written, or that one number can be derived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.money import times
from orderlake.functions.parsing import parse_integer, parse_money
from orderlake.functions.text import utrim
from orderlake.operators.validation import valid_lines

#: Columns that tell a dead-letter row from others, beside its source file and load date.
REJECTED = ["raw_row", "failure_reasons", "rejected_at"]


def raw_fields(raw_row: Column, names: list[str]) -> Column:
    """Fields of a record kept as JSON, as text in a struct; all NULL if it is no JSON object."""
    parsed = F.from_json(raw_row, ", ".join(f"{name} string" for name in names))
    return F.when(utrim(raw_row).startswith("{"), parsed)


def _blank(value: str) -> Column:
    return F.coalesce(utrim(value), F.lit("")) == ""


def repair_text(raw: DataFrame) -> DataFrame:
    """Raw records with repaired text.

    Dates written ``MM/dd/yyyy`` become ``yyyy-MM-dd``.  A blank revenue becomes quantity times unit
    price, and a blank quantity revenue over unit price if that is whole.
    """
    written = utrim("order_date")
    day = F.when(written.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(written, "MM/dd/yyyy"))
    quantity, price, revenue = parse_integer(F.col("quantity")), parse_money(F.col("unit_price")), parse_money(F.col("revenue"))
    whole = (price != 0) & (F.abs(revenue.cast("double") / price.cast("double")) < 2.0**62) & (revenue % price == 0)
    units = F.when(whole, F.call_function("div", revenue, price))
    return raw.withColumns(
        {
            "order_date": F.coalesce(F.date_format(day, "yyyy-MM-dd"), "order_date"),
            "revenue": F.when(_blank("revenue"), times(quantity, price).cast("string")).otherwise(F.col("revenue")),
            "quantity": F.when(_blank("quantity"), units.cast("string")).otherwise(F.col("quantity")),
        }
    )


def repaired_rows(dead: DataFrame, silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Silver rows won back from the dead letter, each with the ``REJECTED`` columns of its old row.

    Exact copies count once.  Records rejected as duplicates stay out, as do those whose order id
    ``silver`` (``order_id, load_date``) holds under another load, or another repaired record under
    an earlier one.
    """
    duplicate = F.array(F.lit(S.DUPLICATE_IN_FILE), F.lit(S.DUPLICATE_SEEN_PREVIOUSLY))
    rows = dead.where(~F.arrays_overlap("failure_reasons", duplicate)).distinct()
    rows = rows.withColumn("_raw", raw_fields(F.col("raw_row"), [*S.CSV_FIELDS, "loaded_at"]))
    raw = rows.select("_raw.*", "source_file", "load_date", *REJECTED).where("order_id <> ''")
    raw = repair_text(raw.withColumn("loaded_at", F.try_to_timestamp("loaded_at")))
    lines = valid_lines(raw, as_of, keep=REJECTED)

    held = silver.join(lines.select("order_id").distinct(), "order_id", "left_semi").groupBy(F.col("order_id").alias("_id"))
    held = held.agg(F.min("load_date").alias("_first"), F.max("load_date").alias("_last"))
    here = F.col("load_date")
    free = lines.join(held, F.col("order_id") == F.col("_id"), "left")
    free = free.where(F.col("_id").isNull() | ((F.col("_first") == here) & (F.col("_last") == here))).drop("_id", "_first", "_last")
    earliest = free.groupBy(F.col("order_id").alias("_id")).agg(F.min("load_date").alias("_first"))
    return free.join(earliest, (F.col("order_id") == F.col("_id")) & (here == F.col("_first"))).drop("_id", "_first")
