"""Business questions over a few made-up order lines, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from orderlake import schemas as S
from orderlake.operators import insights as Q

DAY = dt.date(2026, 5, 19)
AS_OF = dt.date(2026, 5, 20)


def silver(spark, *lines):
    """Order lines given as the fields that matter; the rest is filled in."""
    rows = []
    for i, given in enumerate(lines):
        row = dict(
            order_id=f"O{i}", order_date=DAY, customer_id="C1", customer_email="a@b.co", product_name="Lamp", category="Home", quantity=1,
            unit_price=D(1), revenue=D(1), store_name="North", shipping_city="Austin", shipping_state="TX", shipping_zip="73301",
            dq_flags=[], source_file="f.csv", load_date=DAY, loaded_at=dt.datetime(2026, 5, 19),
        )
        row.update({k: D(v) if k == "revenue" else v for k, v in given.items()})
        rows.append(tuple(row[f.name] for f in S.SILVER_SCHEMA.fields))
    return spark.createDataFrame(rows, S.SILVER_SCHEMA)


def test_margin_keeps_nine_places_and_separates_unknown_costs(spark):
    costs = spark.createDataFrame([("LAMP ", D("1.123456789")), ("Lamp", D("1.1")), ("Desk", None)], "product_name string, unit_cost decimal(38,9)")
    lines = silver(spark, dict(quantity=3, revenue="10"), dict(product_name="Desk", revenue="7.000000001"), dict(category="Toys", product_name="Ball", revenue="2"))
    got = {r.category: r for r in Q.category_margin(lines, costs).collect()}
    home, toys = got["Home"], got["Toys"]
    assert (home.revenue, home.costed_revenue, home.cost, home.margin, home.uncovered_revenue) == tuple(map(D, ("17.000000001", "10", "3.370370367", "6.629629633", "7.000000001")))
    assert (toys.cost, toys.margin, toys.margin_pct, toys.uncovered_revenue) == (0, 0, None, 2)


def test_day_against_the_week_before(spark):
    week_before = DAY - dt.timedelta(days=7)
    lines = silver(spark, dict(revenue="5.000000001"), dict(order_date=week_before, revenue="2"), dict(category="Toys", revenue="4"), dict(order_date=AS_OF, revenue="99"))
    got = {r.category: (r.revenue_yesterday, r.revenue_last_week, r.change, r.change_pct) for r in Q.yesterday_vs_last_week(lines, AS_OF).collect()}
    assert got["Home"][:3] == (D("5.000000001"), 2, D("3.000000001")) and abs(got["Home"][3] - 1.5000000005) < 1e-12
    assert got["Toys"] == (4, 0, 4, None)


def test_last_month_is_rounded_once(spark):
    april, march = dt.date(2026, 4, 30), dt.date(2026, 3, 1)
    lines = silver(spark, dict(order_date=april, revenue="103.44999996"), dict(order_date=march, revenue="100"), dict(revenue="7"), dict(order_date=dt.date(2026, 2, 28), revenue="7"))
    got = Q.last_month_summary(lines, AS_OF).first()
    assert (got.month, got.revenue, got.prev_revenue, got.orders) == (dt.date(2026, 4, 1), D("103.44999996"), 100, 1)
    assert (got.revenue_text, got.change_text) == ("$103.45", "3.4%")
    empty = Q.last_month_summary(lines, dt.date(2027, 1, 1)).first()
    assert (empty.revenue, empty.orders, empty.revenue_change_pct, empty.change_text) == (0, 0, None, None)


def test_equal_revenues_have_no_statistic(spark):
    lines = [dict(shipping_state=s, revenue=r) for s, r in [("TX", "0.1")] * 5 + [("CA", "0.1")] * 3 + [("NY", "0.1")] * 5]
    got = Q.state_product_outliers(silver(spark, *lines)).collect()
    assert {(r.shipping_state, r.t_stat, r.label) for r in got} == {("TX", None, "neutral"), ("NY", None, "neutral")}
    apart = [dict(shipping_state="TX", revenue=str(r)) for r in (1, 2, 3, 4, 5)] + [dict(shipping_state="CA", revenue=str(r)) for r in (11, 12, 13, 14, 15)]
    got = {r.shipping_state: (r.t_stat, r.label) for r in Q.state_product_outliers(silver(spark, *apart)).collect()}
    assert abs(got["TX"][0] + 10) < 1e-9 and got["TX"][1] == "under" and got["CA"][1] == "over"


def test_value_and_volume_ranks_share_ties(spark):
    lines = silver(
        spark,
        dict(product_name="A", quantity=1, revenue="100"),
        dict(product_name="B", quantity=5, revenue="10"),
        dict(product_name="C", quantity=5, revenue="10"),
        dict(product_name="D", quantity=9, revenue="1"),
    )
    got = {r.product_name: (r.value_rank, r.volume_rank, r.rank_gap) for r in Q.product_value_vs_volume(lines).collect()}
    assert got == {"A": (1, 4, 3), "B": (2, 2, 0), "C": (2, 2, 0), "D": (4, 1, -3)}


def test_promotion_priority(spark):
    old = DAY - dt.timedelta(days=60)
    lines = silver(
        spark,
        dict(product_name="A", quantity=28, revenue="50"),
        dict(product_name="B", quantity=14, revenue="30"),
        dict(product_name="C", quantity=99, revenue="10", order_date=old),
        dict(product_name=None, quantity=1, revenue="10"),
    )
    got = [(r.rank, r.item, r.recent_units_per_day, r.revenue_share, r.velocity_pct, r.revenue_pct, r.priority) for r in Q.promotion_priority(lines, "product", DAY).orderBy("rank").collect()]
    assert got == [(1, "A", 1.0, 0.5, 1.0, 1.0, 1.0), (2, "B", 0.5, 0.3, 0.5, 0.5, 0.5), (3, "C", 0.0, 0.1, 0.0, 0.0, 0.0)]


def test_no_sales_yesterday(spark):
    assert Q.top_store_yesterday(silver(spark, dict(order_date=AS_OF)), AS_OF).count() == 0
    tied = silver(spark, dict(store_name="South", revenue="5"), dict(store_name="North", revenue="5"))
    assert Q.top_store_yesterday(tied, AS_OF).first().store_name == "North"


def test_top_products_by_state(spark):
    lines = silver(spark, dict(product_name="A", revenue="30"), dict(product_name="B", revenue="10"), dict(product_name="A", shipping_state="CA", revenue="60"), dict(shipping_state=None, revenue="900"))
    got = {(r.shipping_state, r["rank"], r.product_name, r.state_share, r.national_share) for r in Q.top_products_by_state(lines, DAY, DAY, 1).collect()}
    assert got == {("TX", 1, "A", 0.75, 0.9), ("CA", 1, "A", 1.0, 0.9)}


def test_outliers_with_large_amounts_and_small_differences(spark):
    amounts = {"TX": ["1000000.01", "1000000.02", "1000000.03", "1000000.04", "1000000.05"], "CA": ["1.01", "1.02", "1.03"], "NY": ["1.04", "1.05"]}
    rows = [("Lamp", state, D(x)) for state, values in amounts.items() for x in values]
    lines = spark.createDataFrame(rows, "product_name string, shipping_state string, revenue decimal(38,9)")
    got = Q.state_product_outliers(lines).collect()
    assert [(r.shipping_state, r.other_lines, r.label) for r in got] == [("TX", 5, "over")]
    # Both variances are 0.00025.
    assert abs(got[0].t_stat / (999999 / 0.0001**0.5) - 1) < 1e-6
