"""Safe parsing of exported text into typed values: bad text becomes NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.text import utrim
from orderlake.schemas import MONEY

_DATE_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]{0,9})?\z"
# A daily export is named orders_<yyyyMMdd>.csv, in any case.
_DAILY_FILE_NAME = r"(?i)\Aorders_([0-9]{8})\.csv\z"


def parse_date(c: Column) -> Column:
    """``yyyy-M-d`` (one- or two-digit month and day) forming a real date, else NULL."""
    t = utrim(c)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-M-d"))


def parse_integer(c: Column) -> Column:
    """Optional sign and digits within bigint, else NULL (``1.5``, ``3.0``, ``0x1A`` are NULL)."""
    t = utrim(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast(T.LongType()))


def parse_money(c: Column) -> Column:
    """Optional sign, digits, optional point and up to nine decimals, else NULL (``$1`` is NULL)."""
    t = utrim(c)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast(MONEY))


def file_date_digits(file_name: Column) -> Column:
    """The eight digits of ``orders_<digits>.csv`` (any case), NULL for other names."""
    return F.when(file_name.rlike(_DAILY_FILE_NAME), F.regexp_extract(file_name, _DAILY_FILE_NAME, 1))


def date_from_file_name(file_name: Column) -> Column:
    """Load date named by a daily export, NULL when the name is not one or its digits are no date."""
    return F.try_to_date(file_date_digits(file_name), "yyyyMMdd")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def load_date_for_name(file_name: Column, fallback_ts: Column) -> Column:
    """Date named by a daily export; other names load under the UTC date of ``fallback_ts``.

    A name with eight digits that form no date gives NULL: such a file must fail.
    """
    digits = file_date_digits(file_name)
    return F.when(digits.isNotNull(), F.try_to_date(digits, "yyyyMMdd")).otherwise(utc_date(fallback_ts))
