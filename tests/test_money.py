"""Exact money arithmetic, checked against Python's decimals and by hand."""

from decimal import Decimal as D
from decimal import getcontext

import pytest
from pyspark.sql import functions as F

from orderlake.functions.money import differs_from_product, minus, percent_text, times

getcontext().prec = 80
MONEY = "decimal(38,9)"


def test_nine_places_stay(spark):
    row = spark.createDataFrame([(D("5.000000001"), D("2"), 3, D("1.123456789"))], f"a {MONEY}, b {MONEY}, q long, p {MONEY}")
    got = row.select(minus(F.col("a"), F.col("b")), times(F.col("q"), F.col("p"))).first()
    assert tuple(got) == (D("3.000000001"), D("3.370370367"))


@pytest.mark.parametrize(
    "revenue,quantity,price",
    [
        ("30000000.01", 1_000_000_000, "0.03"),
        ("30000000.010000001", 1_000_000_000, "0.03"),
        ("20.01", 2, "10"),
        ("20.010000001", 2, "10"),
        ("9223372036854775807", 9_223_372_036_854_775_807, "1"),
        ("9223372036854775807.02", 9_223_372_036_854_775_807, "1"),
        ("25000000000000000000.01", 5_000_000_000, "5000000000"),
        ("25000000000000000000.02", 5_000_000_000, "5000000000"),
        ("25000000007500000000.51", 5_000_000_000, "5000000001.5000000001"[:20]),
        ("1", 9_223_372_036_854_775_807, "99999999999999999999.5"),
        ("0", 0, "12345678901234567890.5"),
        ("999999999999999999999999999", 1, "0.01"),
    ],
)
def test_gap_from_the_product(spark, revenue, quantity, price):
    row = spark.createDataFrame([(D(revenue), quantity, D(price))], f"r {MONEY}, q long, p {MONEY}")
    got = row.select(differs_from_product(F.col("r"), F.col("q"), F.col("p"), "0.01")).first()[0]
    assert got == (abs(D(revenue) - quantity * D(price)) > D("0.01"))


@pytest.mark.parametrize("part,whole,text", [("3.44999996", "100", "3.4%"), ("3.45", "100", "3.5%"), ("-3.45", "100", "-3.5%"), ("-0.01", "100", "0.0%"), ("5", "0", None), ("200", "3", "6666.7%")])
def test_percentages_are_rounded_once(spark, part, whole, text):
    row = spark.createDataFrame([(D(part), D(whole))], f"a {MONEY}, b {MONEY}")
    assert row.select(percent_text(F.col("a"), F.col("b"))).first()[0] == text
