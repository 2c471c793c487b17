"""Finding and erasing the personal data of customers.

A row belongs to a customer if it has their id, or one of their e-mails: a valid address that
stands beside their id anywhere.  Ids found through an e-mail do not widen the search.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import EMAIL_PATTERN, utrim
from orderlake.operators.repair import raw_fields

PERSONAL = ["customer_id", "customer_email", "shipping_city", "shipping_zip"]
THEIRS = "_theirs"
_SALT = 4096


def contact(table: DataFrame) -> tuple[Column, Column]:
    """Customer id and valid e-mail (trimmed, lower case) of a raw, silver or dead-letter row."""
    if "raw_row" in table.columns:
        record = raw_fields(F.col("raw_row"), ["customer_id", "customer_email"])
        customer, written = record["customer_id"], record["customer_email"]
    else:
        customer, written = F.col("customer_id"), F.col("customer_email")
    email = F.lower(utrim(written))
    return customer, F.when(email.rlike(EMAIL_PATTERN), email)


def customer_emails(tables: Iterable[DataFrame], customers: Sequence[str]) -> DataFrame:
    """Valid e-mails (``email``) on rows with one of the ids, over all tables."""

    def found(table: DataFrame) -> DataFrame:
        customer, email = contact(table)
        return table.where(customer.isin(list(customers)) & email.isNotNull()).select(email.alias("email"))

    return reduce(DataFrame.unionByName, map(found, tables)).distinct()


def mark_by_email(table: DataFrame, customers: Sequence[str], emails: DataFrame) -> DataFrame:
    """Add ``THEIRS``: whether a row has one of the e-mails, but none of the ids.

    Rows without a valid e-mail get keys that match nothing and spread over the join.
    """
    customer, email = contact(table)
    none = F.concat(F.lit("none-"), F.pmod(F.xxhash64(*table.columns), F.lit(_SALT)).cast("string"))
    other = F.coalesce(~customer.isin(list(customers)), F.lit(True))
    keyed = table.withColumns({"_key": F.coalesce(email, none), "_other": other})
    joined = keyed.join(emails.select(F.col("email").alias("_key"), F.lit(True).alias("_found")), "_key", "left")
    return joined.withColumn(THEIRS, F.col("_other") & F.col("_found").isNotNull()).drop("_key", "_other", "_found")


def mark_by_id(table: DataFrame, customers: Sequence[str]) -> DataFrame:
    """Add ``THEIRS``: whether a row has one of the ids."""
    return table.withColumn(THEIRS, F.coalesce(contact(table)[0].isin(list(customers)), F.lit(False)))


def erase_marked(marked: DataFrame) -> DataFrame:
    """Set the personal fields of marked rows to NULL, inside ``raw_row`` too; all else stays as it is."""
    if "raw_row" not in marked.columns:
        return marked.withColumns({c: F.when(~F.col(THEIRS), F.col(c)) for c in PERSONAL})
    # Only the values are replaced, so the rest of the record keeps its exact text.  Quotes inside
    # values are escaped, so a field's name followed by a colon is always a key.
    value = r'"(?:[^"\\]|\\.)*+"|[^,}\s]+'
    keys = "|".join(PERSONAL)
    blanked = F.regexp_replace("raw_row", rf'(?<!\\)"({keys})"(\s*:\s*)(?:{value})', '"$1"$2null')
    return marked.withColumn("raw_row", F.when(F.col(THEIRS), blanked).otherwise(F.col("raw_row")))
