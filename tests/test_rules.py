"""Blocking reasons, warning flags and cleaning on hand-built records, one change at a time."""

import datetime as dt

import pytest

from orderlake import schemas as S
from orderlake.operators import validation as V
from rows import AS_OF, LOAD_DATE, raw_frame, raw_row, empty_silver

# (case name, changes to the base record, expected reasons, expected flags)
CASES = [
    ("clean", {}, [], []),
    ("empty order id", {"order_id": ""}, [S.MISSING_ORDER_ID], []),
    ("space order id", {"order_id": " "}, [], []),
    ("us date", {"order_date": "05/17/2026"}, [S.INVALID_ORDER_DATE], []),
    ("impossible day", {"order_date": "2026-02-30"}, [S.INVALID_ORDER_DATE], []),
    ("bare year", {"order_date": "2026"}, [S.INVALID_ORDER_DATE], []),
    ("empty date", {"order_date": ""}, [S.INVALID_ORDER_DATE], []),
    ("date with time", {"order_date": "2026-05-17T09:15:00"}, [S.INVALID_ORDER_DATE], []),
    ("short month and day", {"order_date": "2026-5-7"}, [], []),
    ("padded date", {"order_date": " 2026-05-17 "}, [], []),
    ("zero quantity", {"quantity": "0"}, [S.INVALID_QUANTITY], [S.REVENUE_MISMATCH]),
    ("negative quantity", {"quantity": "-1"}, [S.INVALID_QUANTITY], [S.REVENUE_MISMATCH]),
    ("fractional quantity", {"quantity": "1.5"}, [S.INVALID_QUANTITY], []),
    ("whole decimal quantity", {"quantity": "3.0"}, [S.INVALID_QUANTITY], []),
    ("hex quantity", {"quantity": "0x1A"}, [S.INVALID_QUANTITY], []),
    ("text quantity", {"quantity": "abc"}, [S.INVALID_QUANTITY], []),
    ("empty quantity", {"quantity": ""}, [S.INVALID_QUANTITY], []),
    ("negative price", {"unit_price": "-1"}, [S.INVALID_UNIT_PRICE], [S.REVENUE_MISMATCH]),
    ("dollar price", {"unit_price": "$10"}, [S.INVALID_UNIT_PRICE], []),
    ("zero price and revenue", {"unit_price": "0", "revenue": "0"}, [], []),
    ("negative revenue", {"revenue": "-1"}, [S.INVALID_REVENUE], [S.REVENUE_MISMATCH]),
    ("empty revenue", {"revenue": ""}, [S.INVALID_REVENUE], []),
    ("ten decimals", {"revenue": "20.0000000001"}, [S.INVALID_REVENUE], []),
    ("blank store", {"store_name": "  "}, [S.MISSING_STORE_NAME], []),
    ("tab store", {"store_name": "\t "}, [S.MISSING_STORE_NAME], []),
    ("empty product", {"product_name": ""}, [S.MISSING_PRODUCT_NAME], []),
    ("two reasons", {"quantity": "-1", "store_name": ""}, [S.INVALID_QUANTITY, S.MISSING_STORE_NAME], [S.REVENUE_MISMATCH]),
    ("cent off", {"revenue": "20.01"}, [], []),
    ("just over a cent", {"revenue": "20.0100001"}, [], [S.REVENUE_MISMATCH]),
    ("two cents", {"revenue": "20.02"}, [], [S.REVENUE_MISMATCH]),
    ("nine decimals over", {"revenue": "20.010000001"}, [], [S.REVENUE_MISMATCH]),
    ("email without dot", {"customer_email": "a@b"}, [], [S.INVALID_EMAIL]),
    ("email with space", {"customer_email": "a b@c.co"}, [], [S.INVALID_EMAIL]),
    ("email empty", {"customer_email": ""}, [], [S.INVALID_EMAIL]),
    ("email null", {"customer_email": None}, [], [S.INVALID_EMAIL]),
    ("padded upper email, lower state", {"customer_email": " A@B.CO ", "shipping_state": "tx"}, [], []),
    ("state name", {"shipping_state": "Texas"}, [], [S.NON_STANDARD_STATE]),
    ("state empty", {"shipping_state": ""}, [], [S.NON_STANDARD_STATE]),
    ("state ZZ and zip+4", {"shipping_state": "ZZ", "shipping_zip": "73301-0001"}, [], []),
    ("four digit zip", {"shipping_zip": "7330"}, [], [S.INVALID_ZIP]),
    ("empty zip", {"shipping_zip": ""}, [], [S.INVALID_ZIP]),
    ("zip N/A", {"shipping_zip": "N/A"}, [], [S.INVALID_ZIP]),
    ("order on run date", {"order_date": "2026-05-18"}, [], []),
    ("order after run date", {"order_date": "2026-05-19"}, [], [S.FUTURE_DATED]),
    ("far future", {"order_date": "2099-01-01"}, [], [S.FUTURE_DATED]),
    ("empty customer and category", {"customer_id": "", "category": ""}, [], []),
    ("null everything optional", {"customer_id": None, "category": None, "shipping_city": None}, [], []),
]


@pytest.mark.parametrize("name,changes,reasons,flags", CASES, ids=[c[0] for c in CASES])
def test_single_record(spark, name, changes, reasons, flags):
    record = raw_row(**changes) if "order_id" in changes else raw_row(order_id=f"X-{name}", **changes)
    staged = V.stage(raw_frame(spark, [record]), empty_silver(spark), AS_OF)
    row = staged.select("failure_reasons", "dq_flags").collect()
    assert len(row) == 1
    assert row[0]["failure_reasons"] == reasons
    assert row[0]["dq_flags"] == flags


def test_cleaning(spark):
    rows = [
        raw_row(order_id="N1", customer_email=" A@B.CO ", product_name=" usb-c cable ", category="home  & garden"),
        raw_row(order_id="N2", product_name="IPHONE 14", shipping_state=" tx ", store_name="North "),
        raw_row(order_id="N3", product_name="o'neil's  mug", category="\tkitchen"),
    ]
    typed = {r["order_id"]: r for r in V.type_raw_rows(raw_frame(spark, rows)).collect()}
    assert typed["N1"]["customer_email"] == "a@b.co"
    assert typed["N1"]["product_name"] == "Usb-C Cable"
    assert typed["N1"]["category"] == "Home  & Garden"
    assert typed["N2"]["product_name"] == "Iphone 14"
    assert typed["N2"]["shipping_state"] == "TX"
    assert typed["N2"]["store_name"] == "North"
    assert typed["N3"]["product_name"] == "O'neil's  Mug"
    assert typed["N3"]["category"] == "Kitchen"
    assert typed["N1"]["quantity"] == 2
    assert str(typed["N1"]["unit_price"]) == "10.000000000"


def test_same_row_twice_accepts_one(spark):
    staged = V.stage(raw_frame(spark, [raw_row(), raw_row()]), empty_silver(spark), AS_OF)
    reasons = sorted(tuple(r[0]) for r in staged.select("failure_reasons").collect())
    assert reasons == [(), (S.DUPLICATE_IN_FILE,)]


def test_invalid_first_copy_knocks_out_valid_second(spark):
    # Ordered by the raw fields, quantity '0' sorts before '2', so the invalid copy is first.
    staged = V.stage(raw_frame(spark, [raw_row(quantity="0"), raw_row()]), empty_silver(spark), AS_OF)
    got = sorted(tuple(r[0]) for r in staged.select("failure_reasons").collect())
    assert got == sorted([(S.INVALID_QUANTITY,), (S.DUPLICATE_IN_FILE,)])


def test_spellings_of_one_product_both_survive(spark):
    rows = [raw_row(product_name="iPhone 14"), raw_row(product_name="IPHONE 14")]
    staged = V.stage(raw_frame(spark, rows), empty_silver(spark), AS_OF)
    accepted = V.accepted_rows(staged).select("product_name").collect()
    assert sorted(r[0] for r in accepted) == ["Iphone 14", "Iphone 14"]


def test_raw_row_json_keeps_nulls(spark):
    import json

    staged = V.stage(raw_frame(spark, [raw_row(order_id="", shipping_zip=None)]), empty_silver(spark), AS_OF)
    rejected = V.rejected_rows(staged, dt.datetime(2026, 5, 18, tzinfo=dt.timezone.utc)).collect()
    doc = json.loads(rejected[0]["raw_row"])
    assert doc["shipping_zip"] is None and doc["order_id"] == "" and len(doc) == 16
    assert doc["load_date"] == "2026-05-17"


def test_records_are_dealt_out_once_and_frequent_ids_apart_with_the_same_reasons(spark, monkeypatch):
    first, second = LOAD_DATE, LOAD_DATE + dt.timedelta(days=1)
    ids = ["", None, "A1", "A1", "A1", "B2", "C3"]
    rows = [raw_row(load, order_id=i, quantity=str(q)) for load in (first, second) for i in ids for q in (0, 1, 1)]
    silver = V.accepted_rows(V.stage(raw_frame(spark, [raw_row(first, order_id="C3")]), None, AS_OF))
    tagged = lambda: V.tag_blocking_reasons(raw_frame(spark, rows), silver.localCheckpoint())
    gathered = tagged()
    assert gathered._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2
    want = sorted(map(str, gathered.collect()))
    assert any("duplicate_order_id_seen_previously" in r for r in want)
    for most in (0, 3, 6):
        monkeypatch.setattr(V, "MAX_GATHERED", most)
        assert sorted(map(str, tagged().collect())) == want
