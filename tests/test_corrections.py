"""Repairing dead letters, erasing customers and merging misspelt products, on small made-up rows."""

import glob
import json
import random

import pytest

from orderlake import schemas as S
from orderlake.operators import spelling
from rows import raw_row
from test_loads import D1, D2, D3


def rejected():
    return [
        raw_row(D1, order_id="date", order_date=" 05/16/2026\t"),
        raw_row(D1, order_id="revenue", revenue=" ", unit_price="0.333333333", quantity="3"),
        raw_row(D1, order_id="quantity", quantity=None, unit_price="2.50", revenue="7.50"),
        raw_row(D1, order_id="broken", quantity="", unit_price="3", revenue="10"),
        raw_row(D1, order_id="free", quantity="", unit_price="0", revenue="0"),
        raw_row(D1, order_id="no-day", order_date="13/45/2026"),
        raw_row(D2, order_id="date", order_date="05/16/2026"),
        raw_row(D2, order_id="held", order_date="05/16/2026"),
        raw_row(D3, order_id="held"),
    ]


def one_edit(a, b):
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    drops = lambda x: {x[:i] + x[i + 1 :] for i in range(len(x))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a != b and (b in swaps or b in drops(a) or a in drops(b) or replaced)


def test_right_names_equal_comparing_all_names(spark):
    rng = random.Random(6)
    names = {"".join(rng.choice("abé") for _ in range(rng.randint(0, 5))): rng.choice([1, 2, 5, 40, 100, 2000]) for _ in range(300)}
    # A chain: each name is a misspelling of the next.
    names |= {"Desk Lmap": 1, "Desk Lamp": 20, "Desk Lamps": 400, "Desk Lamps!": 8000}
    counts = spark.createDataFrame([*names.items(), (None, 9)], "product_name string, n long")
    better = {}
    for a, n in names.items():
        options = [(-m, b) for b, m in names.items() if m >= 20 * n and one_edit(a, b)]
        if options:
            better[a] = min(options)[1]
    expected = {}
    for a in better:
        expected[a] = better[a]
        while expected[a] in better:
            expected[a] = better[expected[a]]
    got = {r.misspelt: r.product_name for r in spelling.right_names(counts).collect()}
    assert got == expected and got["Desk Lmap"] == "Desk Lamps!"
