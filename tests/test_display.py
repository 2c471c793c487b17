"""Display strings of the monthly summary: half-up rounding, thousands separators, signed percentages."""

import datetime as dt
from decimal import Decimal

from orderlake import schemas as S
from orderlake.operators.insights import last_month_summary


def silver_rows(spark, rows):
    full = [
        (f"O{i}", d, f"C{i}", None, "P", "Cat", 1, rev, rev, "S", None, "TX", None, [], "f.csv", d, None)
        for i, (d, rev) in enumerate(rows)
    ]
    return spark.createDataFrame(full, S.SILVER_SCHEMA)


def test_summary_text(spark):
    rows = [
        (dt.date(2026, 4, 10), Decimal("1234567.805")),  # April: the month summarised
        (dt.date(2026, 3, 5), Decimal("1278723.000")),  # March: the month before
    ]
    out = last_month_summary(silver_rows(spark, rows), dt.date(2026, 5, 3)).collect()[0]
    assert out["month"] == dt.date(2026, 4, 1)
    assert out["revenue_text"] == "$1,234,567.81"
    # (1234567.805 - 1278723) / 1278723 = -3.4531...%, shown half up to one decimal.
    assert out["change_text"] == "-3.5%"
    assert abs(out["revenue_change_pct"] - (-3.45308)) < 1e-4
    assert (out["orders"], out["units"], out["customers"]) == (1, 1, 1)


def test_empty_month_gives_zeros_and_no_change(spark):
    rows = [(dt.date(2026, 1, 10), Decimal("10.00"))]
    out = last_month_summary(silver_rows(spark, rows), dt.date(2026, 5, 3)).collect()[0]
    assert (out["revenue"], out["orders"], out["units"], out["customers"]) == (Decimal("0E-9"), 0, 0, 0)
    assert out["revenue_text"] == "$0.00"
    assert out["revenue_change_pct"] is None and out["change_text"] is None
