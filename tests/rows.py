"""Building small raw-record DataFrames for rule tests."""

import datetime as dt

from orderlake import schemas as S

BASE = dict(
    order_id="A1",
    order_date="2026-05-17",
    customer_id="C1",
    customer_email="a@b.co",
    product_name="Desk Lamp",
    category="Home",
    quantity="2",
    unit_price="10.00",
    revenue="20.00",
    store_name="North",
    shipping_city="Austin",
    shipping_state="TX",
    shipping_zip="73301",
)

LOAD_DATE = dt.date(2026, 5, 17)
AS_OF = dt.date(2026, 5, 18)
LOADED_AT = dt.datetime(2026, 5, 17, 4, 0, tzinfo=dt.timezone.utc)


def raw_row(load_date=LOAD_DATE, source_file=None, loaded_at=None, **changes):
    values = dict(BASE)
    values.update(changes)
    ld = load_date
    return tuple(values[c] for c in S.CSV_FIELDS) + (
        source_file or f"orders_{ld:%Y%m%d}.csv",
        ld,
        loaded_at or dt.datetime(ld.year, ld.month, ld.day, 4, 0, tzinfo=dt.timezone.utc),
    )


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, S.RAW_SCHEMA)


def empty_silver(spark):
    return spark.createDataFrame([], S.SILVER_SCHEMA)
