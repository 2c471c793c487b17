"""Exact arithmetic on money.

Spark gives up decimal places when a result could exceed 38 digits, whatever the values are.
These helpers narrow the operands first, so that all nine places stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake import schemas as S


def _as(value: Column, digits: int, places: int) -> Column:
    return value.try_cast(f"decimal({digits},{places})")


def minus(a: Column, b: Column) -> Column:
    """``a - b`` for amounts below 10^28."""
    return (_as(a, 37, 9) - _as(b, 37, 9)).cast(S.MONEY)


def times(quantity: Column, price: Column) -> Column:
    """``quantity * price`` if one of them is below 10^9; NULL otherwise."""
    any_quantity = _as(quantity, 19, 0) * _as(price, 18, 9)
    any_price = _as(quantity, 9, 0) * _as(price, 28, 9)
    return F.coalesce(any_quantity, any_price).cast(S.MONEY)


def _parts(amount: Column) -> tuple[Column, Column]:
    """Whole billions of an amount below 10^27, and the rest."""
    billion = F.lit(10**9).cast("decimal(10,0)")
    return F.call_function("div", _as(amount, 36, 9), billion), _as(amount % billion, 18, 9)


def differs_from_product(total: Column, quantity: Column, price: Column, limit: str) -> Column:
    """Whether ``total`` is more than ``limit`` away from ``quantity * price``; NULL if one is NULL.

    Most values take the short way.  Otherwise price and total are split into billions and the
    rest, whose products and differences are exact.  A part that does not fit its type means
    amounts of 10^27 or more on one side only, which differ.
    """
    most = F.lit(limit).cast("decimal(9,9)")
    gap = F.abs(minus(total, times(quantity, price)))
    (high_total, low_total), (high_price, low_price) = _parts(total), _parts(price)
    units = _as(quantity, 19, 0)
    high = _as(_as(high_total, 19, 0) - _as(units * _as(high_price, 18, 0), 37, 0), 18, 0)
    low = minus(low_total, units * low_price)
    wide_gap = F.abs(_as(high * F.lit(10**9).cast("decimal(10,0)"), 27, 0) + _as(low, 37, 9))
    present = total.isNotNull() & quantity.isNotNull() & price.isNotNull()
    return F.when(present, F.coalesce(gap > most, wide_gap > most, F.lit(True)))


def percent_text(part: Column, whole: Column) -> Column:
    """``part`` as a percentage of ``whole`` to one decimal, rounded half up once; NULL if ``whole`` is 0.

    Works on whole billionths, for amounts below 10^18.
    """
    units = lambda x: _as(_as(F.abs(x), 27, 9) * F.lit(10**9).cast("decimal(10,0)"), 27, 0)
    n, d = units(part), units(F.when(whole != 0, whole))
    tenths = F.call_function("div", n * F.lit(2000).cast("decimal(4,0)") + d, d * F.lit(2).cast("decimal(1,0)"))
    signed = tenths * F.signum(part).cast("int") * F.signum(whole).cast("int")
    return F.concat((signed.cast("decimal(20,0)") / 10).cast("decimal(38,1)").cast("string"), F.lit("%"))
