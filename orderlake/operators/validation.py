"""Data-quality validation of raw order records.

A raw record is cleaned and typed, then tagged with the blocking reasons that send it to
the dead letter (in rule order) and the warning flags an accepted row carries into silver.

Two reasons look beyond the row:

* ``duplicate_order_product_in_file``: every record after the first of its
  ``(load_date, order_id, raw product_name)`` group.
* ``duplicate_order_id_seen_previously``: the order id is held by silver under another load
  date, or by a raw record of an earlier load that passes the other eight rules.

Records are dealt out once, by order id, and sorted once; both reasons are then found with
windows.  Order ids with very many records (for instance a blank one holding a third of a load)
would land on a single task, so they go another way:

* The first of each group is found with a grouped ``min`` over the ordering key plus a stable row
  id, and marked through an equi-join on that id, a key with no hot values.
* One grouped aggregate per order id feeds one join; blank ids never qualify and are salted
  so they cannot gather in one join partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas as S
from orderlake.functions.money import differs_from_product
from orderlake.functions.parsing import parse_date, parse_integer, parse_money
from orderlake.functions.text import EMAIL_PATTERN, ZIP_PATTERN, title_case, utrim
from orderlake.sources.tables import ROW_ID, spread

TYPED = "_typed"
OWN_REASONS, OWN_FLAGS = "_own_reasons", "_own_flags"
# Buckets over which records with a blank order id are spread in the cross-load join.
BLANK_ID_SALT = 4096
# Records of one order id that a single task may hold.
MAX_GATHERED = 100_000
HISTORY = ["_first_clean_load", "_silver_min_load", "_silver_max_load"]


@dataclass(frozen=True)
class Rule:
    """A rule of the caller's own: ``condition`` is a column or SQL text over the typed fields.

    A blocking rule sends a record to the dead letter; any other adds a warning flag.
    """

    code: str
    condition: str | Column
    blocking: bool = False


def typed_values(raw: DataFrame | None = None) -> dict[str, Column]:
    """Cleaned and typed value of each of the 13 export fields, keyed by field name."""
    c = F.col
    return {
        "order_id": c("order_id"),
        "order_date": parse_date(c("order_date")),
        "customer_id": c("customer_id"),
        "customer_email": F.lower(utrim(c("customer_email"))),
        "product_name": title_case(utrim(c("product_name"))),
        "category": title_case(utrim(c("category"))),
        "quantity": parse_integer(c("quantity")),
        "unit_price": parse_money(c("unit_price")),
        "revenue": parse_money(c("revenue")),
        "store_name": utrim(c("store_name")),
        "shipping_city": utrim(c("shipping_city")),
        "shipping_state": F.upper(utrim(c("shipping_state"))),
        "shipping_zip": utrim(c("shipping_zip")),
    }


def type_raw_rows(raw: DataFrame) -> DataFrame:
    """Every raw record cleaned and typed as validation sees it; bad text becomes NULL."""
    typed = typed_values()
    return spread(raw).select(*[typed[f].alias(f) for f in S.CSV_FIELDS], *S.AUDIT_FIELDS)


def with_typed(raw: DataFrame) -> DataFrame:
    """Attach the typed values as one struct column next to the untouched raw fields."""
    typed = typed_values()
    return raw.withColumn(TYPED, F.struct(*[typed[f].alias(f) for f in S.CSV_FIELDS]))


def _t(name: str) -> Column:
    return F.col(f"{TYPED}.{name}")


def tag_rules(df: DataFrame, rules: Sequence[Rule], out: str) -> DataFrame:
    """Add ``out``: the codes of all ``rules`` that hold for a row, in list order.

    Conditions see the columns of ``df``.  One that is NULL does not hold.
    """
    conditions = [(r.code, F.expr(r.condition) if isinstance(r.condition, str) else r.condition) for r in rules]
    return df.withColumn(out, _codes(conditions))


def with_own_codes(typed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the codes of the caller's rules to records from ``with_typed``, blocking ones and flags apart."""
    if not rules:
        none = F.array().cast("array<string>")
        return typed.withColumns({OWN_REASONS: none, OWN_FLAGS: none})
    record = F.struct(*[F.col(c) for c in typed.columns]).alias("_record")
    seen = typed.select(record, f"{TYPED}.*", *S.AUDIT_FIELDS)
    seen = tag_rules(seen, [r for r in rules if r.blocking], OWN_REASONS)
    seen = tag_rules(seen, [r for r in rules if not r.blocking], OWN_FLAGS)
    return seen.select("_record.*", OWN_REASONS, OWN_FLAGS)


def _codes(pairs: list[tuple[str, Column]]) -> Column:
    """Codes whose condition holds, in list order; a NULL condition does not fire."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in pairs])).cast(
        T.ArrayType(T.StringType())
    )


def row_rules() -> list[tuple[str, Column]]:
    """The seven blocking rules that need only the row itself, over the typed struct."""
    return [
        (S.MISSING_ORDER_ID, F.coalesce(F.col("order_id"), F.lit("")) == ""),
        (S.INVALID_ORDER_DATE, _t("order_date").isNull()),
        (S.INVALID_QUANTITY, _t("quantity").isNull() | (_t("quantity") <= 0)),
        (S.INVALID_UNIT_PRICE, _t("unit_price").isNull() | (_t("unit_price") < 0)),
        (S.INVALID_REVENUE, _t("revenue").isNull() | (_t("revenue") < 0)),
        (S.MISSING_STORE_NAME, F.coalesce(_t("store_name"), F.lit("")) == ""),
        (S.MISSING_PRODUCT_NAME, F.coalesce(_t("product_name"), F.lit("")) == ""),
    ]


def revenue_mismatch(quantity: Column, unit_price: Column, revenue: Column) -> Column:
    """|revenue - quantity x unit_price| > 0.01, computed exactly."""
    return differs_from_product(revenue, quantity, unit_price, "0.01")


def flag_rules(as_of: dt.date | str | Column) -> list[tuple[str, Column]]:
    """The five warning rules over the typed struct; ``as_of`` is the run date."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    email, state, zip_ = _t("customer_email"), _t("shipping_state"), _t("shipping_zip")
    return [
        (S.REVENUE_MISMATCH, revenue_mismatch(_t("quantity"), _t("unit_price"), _t("revenue"))),
        (S.INVALID_EMAIL, email.isNull() | ~email.rlike(EMAIL_PATTERN)),
        (S.NON_STANDARD_STATE, state.isNotNull() & (F.length(state) != 2)),
        (S.INVALID_ZIP, zip_.isNotNull() & ~zip_.rlike(ZIP_PATTERN)),
        (S.FUTURE_DATED, _t("order_date") > as_of_col),
    ]


def tag_warning_flags(raw: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every raw record with the ordered warning flags of its typed values."""
    return with_typed(spread(raw)).select(*S.RAW_FIELDS, _codes(flag_rules(as_of)).alias("dq_flags"))


def valid_lines(raw: DataFrame, as_of: dt.date | str, keep: Sequence[str] = ()) -> DataFrame:
    """Silver rows of the records that pass the rules on single rows; duplicates are not looked for."""
    tagged = with_typed(raw).where(F.size(_codes(row_rules())) == 0).withColumn("dq_flags", _codes(flag_rules(as_of)))
    return tagged.select(*[_t(f).alias(f) for f in S.CSV_FIELDS], "dq_flags", *S.AUDIT_FIELDS, *keep)


def ensure_row_id(raw: DataFrame) -> DataFrame:
    """Give rows a unique id if the source did not supply a stable one."""
    if ROW_ID in raw.columns:
        return raw
    return raw.withColumn(ROW_ID, F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("row")))


def first_records(raw: DataFrame) -> DataFrame:
    """The first record of each ``(load_date, order_id, raw product_name)`` group, whole.

    Records order by ``loaded_at``, ``source_file``, then the 13 raw fields ascending with
    NULL first; the row id settles exact copies, which are interchangeable.  The grouped
    ``min`` combines map-side, so a hot group costs no more than any other.
    """
    ordering = F.struct(
        *[F.col(c) for c in ["loaded_at", "source_file", *S.CSV_FIELDS]],
        F.col(ROW_ID).alias("_id"),
    )
    firsts = raw.groupBy("load_date", "order_id", "product_name").agg(F.min(ordering).alias("_f"))
    return firsts.select("load_date", "_f.*")


def first_in_group_ids(raw: DataFrame) -> DataFrame:
    """Row id of the first record of each group (see ``first_records``)."""
    return first_records(raw).select(F.col("_id").alias(ROW_ID))


def mark_in_file_duplicates(raw: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Add ``_in_file_dup``: true for every record that is not first in its group.

    The firsts are marked through an equi-join on the row id, a key with no hot values.
    """
    firsts = first_records(raw) if firsts is None else firsts
    marks = firsts.select(F.col("_id").alias(ROW_ID), F.lit(True).alias("_first"))
    return raw.join(marks, ROW_ID, "left").withColumn("_in_file_dup", F.col("_first").isNull()).drop("_first")


def _valid_id() -> Column:
    return F.col("order_id").isNotNull() & (F.col("order_id") != "")


def order_id_history(firsts: DataFrame | None, silver: DataFrame | None, rules: Sequence[Rule] = ()) -> DataFrame:
    """Per order id: first raw load with a record clean on the first eight rules, and silver's load range.

    A record is clean on the first eight rules only if it is first in its group and passes
    the seven row rules, so the group firsts (``first_records``) suffice and the raw rows
    need not be joined first.  One grouped aggregate over the union pre-aggregates both sides.
    A record that one of the caller's blocking ``rules`` rejects does not claim its id either.
    """
    parts = []
    if firsts is not None:
        tagged = with_own_codes(with_typed(firsts), rules)
        clean = tagged.where(_valid_id() & (F.size(_codes(row_rules())) == 0) & (F.size(OWN_REASONS) == 0))
        parts.append(
            clean.select(
                "order_id",
                F.col("load_date").alias("clean_load"),
                F.lit(None).cast("date").alias("silver_load"),
            )
        )
    if silver is not None:
        parts.append(
            silver.where(_valid_id()).select(
                "order_id", F.lit(None).cast("date").alias("clean_load"), F.col("load_date").alias("silver_load")
            )
        )
    hist = parts[0]
    for p in parts[1:]:
        hist = hist.unionByName(p)
    return hist.groupBy("order_id").agg(
        F.min("clean_load").alias("_first_clean_load"),
        F.min("silver_load").alias("_silver_min_load"),
        F.max("silver_load").alias("_silver_max_load"),
    )


def seen_previously(ld: Column) -> Column:
    """True when the id's history (from ``order_id_history``) makes this load a repeat."""
    in_silver = F.col("_silver_min_load").isNotNull() & (
        (F.col("_silver_min_load") != ld) | (F.col("_silver_max_load") != ld)
    )
    earlier_raw = F.coalesce(F.col("_first_clean_load") < ld, F.lit(False))
    return in_silver | earlier_raw


def _frequent_ids(raw: DataFrame) -> DataFrame | None:
    """Order ids with more than ``MAX_GATHERED`` records, NULL and blank ones included; None if there are none."""
    counts = raw.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    found = counts.where(F.col("n") > MAX_GATHERED).select("order_id").collect()
    return raw.sparkSession.createDataFrame(found, "_frequent string") if found else None


def _marked_by_windows(raw: DataFrame, silver: DataFrame | None, raw_history: bool, rules: Sequence[Rule]) -> DataFrame:
    """Typed records with ``_in_file_dup`` and the history of their order id; each id's records meet in one task."""
    same = Window.partitionBy("order_id", "load_date", "product_name").orderBy("loaded_at", "source_file", *S.CSV_FIELDS)
    marked = raw.select(*S.RAW_FIELDS).repartition("order_id").withColumn("_in_file_dup", F.row_number().over(same) > 1)
    marked = with_own_codes(with_typed(marked), rules)
    none = F.lit(None).cast("date")
    clean = _valid_id() & ~F.col("_in_file_dup") & (F.size(_codes(row_rules())) == 0) & (F.size(OWN_REASONS) == 0)
    first = F.min(F.when(clean, F.col("load_date"))).over(Window.partitionBy("order_id")) if raw_history else none
    marked = marked.withColumn("_first_clean_load", first)
    if silver is None:
        return marked.withColumns({"_silver_min_load": none, "_silver_max_load": none})
    return marked.join(order_id_history(None, silver).drop("_first_clean_load"), "order_id", "left")


def _marked_by_joins(raw: DataFrame, silver: DataFrame | None, raw_history: bool, rules: Sequence[Rule]) -> DataFrame:
    """The same for order ids of any frequency; no task holds all records of one."""
    firsts = first_records(raw)
    marked = with_own_codes(with_typed(mark_in_file_duplicates(raw, firsts)), rules)
    if not raw_history and silver is None:
        return marked.withColumns({c: F.lit(None).cast("date") for c in HISTORY})
    history = order_id_history(firsts if raw_history else None, silver, rules)
    # Blank ids never qualify; they get a spread-out key that matches nothing, so they
    # neither form a hot join partition nor need a separate branch.
    valid = _valid_id()
    salt = F.concat(F.lit("blank-"), F.pmod(F.xxhash64(F.col(ROW_ID)), F.lit(BLANK_ID_SALT)).cast("string"))
    keyed = marked.withColumns({"_jv": valid, "_jk": F.when(valid, F.col("order_id")).otherwise(salt)})
    hist = history.select(F.lit(True).alias("_jv"), F.col("order_id").alias("_jk"), *HISTORY)
    return keyed.join(hist, ["_jv", "_jk"], "left").drop("_jv", "_jk")


def stage(
    raw: DataFrame,
    silver: DataFrame | None,
    as_of: dt.date | str,
    raw_history: bool = True,
    keep_history: bool = False,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Tag every raw record with ``failure_reasons`` and ``dq_flags``; keep typed values in ``_typed``.

    ``raw_history`` makes an id accepted in an earlier raw load count as seen, which is
    what processing the loads one by one, oldest first, produces.  Without it only silver
    counts, as when a single load is validated on its own.

    ``rules`` are the caller's own.  Their codes follow the built-in ones, in list order.  A record
    that only they reject still counts as the first of its group within the file.
    """
    columns = [*S.RAW_FIELDS, TYPED, OWN_REASONS, OWN_FLAGS, "_in_file_dup", *HISTORY]
    frequent = _frequent_ids(raw)
    if frequent is None:
        marked = _marked_by_windows(raw, silver, raw_history, rules).select(*columns)
    else:
        listed = F.broadcast(frequent), F.col("order_id").eqNullSafe(F.col("_frequent"))
        held = None if silver is None else silver.join(*listed, "left_semi")
        rare = _marked_by_windows(raw.join(*listed, "left_anti"), silver, raw_history, rules)
        often = _marked_by_joins(ensure_row_id(raw).join(*listed, "left_semi"), held, raw_history, rules)
        marked = rare.select(*columns).unionByName(often.select(*columns))
    repeat = _valid_id() & seen_previously(F.col("load_date"))
    reasons = row_rules() + [(S.DUPLICATE_IN_FILE, F.col("_in_file_dup")), (S.DUPLICATE_SEEN_PREVIOUSLY, repeat)]
    tagged = marked.withColumns({
        "failure_reasons": F.concat(_codes(reasons), F.col(OWN_REASONS)),
        "dq_flags": F.concat(_codes(flag_rules(as_of)), F.col(OWN_FLAGS)),
    })
    return tagged.drop("_in_file_dup", OWN_REASONS, OWN_FLAGS, *([] if keep_history else HISTORY))


def tag_blocking_reasons(raw: DataFrame, silver: DataFrame | None) -> DataFrame:
    """Every raw record with its ordered blocking reasons, in-file and cross-load repeats included."""
    return stage(raw, silver, as_of=dt.date.max).select(*S.RAW_FIELDS, "failure_reasons")


def accepted_rows(staged: DataFrame) -> DataFrame:
    """Silver rows: staged records with no blocking reason, typed, flags kept."""
    return staged.where(F.size("failure_reasons") == 0).select(
        *[_t(f).alias(f) for f in S.CSV_FIELDS], "dq_flags", *S.AUDIT_FIELDS
    )


_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def raw_row_json() -> Column:
    """The whole raw record, all 16 fields and NULLs included, as JSON text."""
    return F.to_json(F.struct(*[F.col(c) for c in S.RAW_FIELDS]), _JSON_OPTIONS)


def rejected_rows(staged: DataFrame, rejected_at: dt.datetime | Column) -> DataFrame:
    """Dead-letter rows: the raw record as JSON with its reasons, stamped ``rejected_at``."""
    ts = rejected_at if isinstance(rejected_at, Column) else F.lit(rejected_at).cast("timestamp")
    return staged.where(F.size("failure_reasons") > 0).select(
        raw_row_json().alias("raw_row"), "failure_reasons", "source_file", "load_date", ts.alias("rejected_at")
    )


def backfill(raw: DataFrame, silver: DataFrame | None, as_of: dt.date | str) -> DataFrame:
    """Accepted rows of all raw loads at once, equal to validating them one by one, oldest first."""
    return accepted_rows(stage(raw, silver, as_of, raw_history=True))
