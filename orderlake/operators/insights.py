"""Business questions over the line fact: rankings, trends, shares and comparisons.

Each takes the silver (or line-fact) DataFrame and its parameters and returns a small
result.  Every one is a grouped aggregate first, so the shuffle carries partial
aggregates, never raw lines; windows run over those aggregates (per product, state or
category), which are bounded by the number of distinct keys, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.money import minus, percent_text, times
from orderlake.operators.marts import ranked_top
from orderlake.operators.ranking import rank_all
from orderlake.sources.tables import shared_dir

def not_future() -> Column:
    """Rows without the future-dated flag: order dates past the run date would distort trends."""
    return ~F.array_contains(F.col("dq_flags"), S.FUTURE_DATED)


def _d(d: dt.date | str) -> Column:
    return F.lit(d).cast("date")


def _in_range(start: dt.date | str, end: dt.date | str) -> Column:
    return F.col("order_date").between(_d(start), _d(end))


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _money(c: Column) -> Column:
    return c.cast(S.MONEY)


def top_products_by_category(silver: DataFrame, start, end, n: int = 5) -> DataFrame:
    """Top ``n`` products by revenue within each category over a date range, with category share."""
    per = (
        silver.where(_in_range(start, end))
        .groupBy("category", "product_name")
        .agg(_money(F.sum("revenue")).alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_name"))
    total = F.sum("revenue").over(Window.partitionBy("category"))
    return (
        per.withColumn("share", F.when(total != 0, _ratio(F.col("revenue"), total)))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("category", "product_name", "revenue", "rank", "share")
    )


def category_aov(silver: DataFrame, start, end) -> DataFrame:
    """Average order value and units per category over a date range, each with a competition rank."""
    per = (
        silver.where(_in_range(start, end))
        .groupBy("category")
        .agg(
            _money(F.sum("revenue")).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
        )
        .withColumn("aov", _ratio(F.col("revenue"), F.col("orders")))
    )
    return per.withColumn("aov_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("aov")))).withColumn(
        "units_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("units")))
    )


def product_value_vs_volume(silver: DataFrame) -> DataFrame:
    """Revenue per order against units per product, with both ranks and their gap."""
    per = silver.groupBy("product_name").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        _money(F.sum("revenue")).alias("revenue"),
    )
    per = per.withColumn("revenue_per_order", _ratio(F.col("revenue"), F.col("orders"))).withColumn(
        "avg_selling_price", _ratio(F.col("revenue"), F.col("units"))
    )
    per = rank_all(rank_all(per, "revenue_per_order", "value_rank"), "units", "volume_rank")
    return per.withColumn("rank_gap", F.col("volume_rank") - F.col("value_rank"))


def top_products_by_state(silver: DataFrame, start, end, n: int = 5) -> DataFrame:
    """Top ``n`` products per shipping state, with state share, national share and their ratio."""
    lines = silver.where(_in_range(start, end) & F.col("shipping_state").isNotNull())
    per = lines.groupBy("shipping_state", "product_name").agg(_money(F.sum("revenue")).alias("revenue"))
    national = lines.groupBy("product_name").agg(F.sum("revenue").alias("_product_total"))
    grand = lines.agg(F.sum("revenue")).scalar()
    national = national.withColumn("national_share", _ratio(F.col("_product_total"), grand)).select(
        "product_name", "national_share"
    )
    w = Window.partitionBy("shipping_state").orderBy(F.desc("revenue"), F.asc("product_name"))
    state_total = F.sum("revenue").over(Window.partitionBy("shipping_state"))
    top = (
        per.withColumn("state_share", _ratio(F.col("revenue"), state_total))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )
    return top.join(national, "product_name", "left").select(
        "shipping_state",
        "product_name",
        "revenue",
        "rank",
        "state_share",
        "national_share",
        _ratio(F.col("state_share"), F.col("national_share")).alias("state_lift"),
    )


def _merged(a: Column, b: Column) -> Column:
    """Moments of two sets of lines put together; differences of means keep small variances exact."""
    n, gap = a["n"] + b["n"], b["mean"] - a["mean"]
    return F.struct(
        n.alias("n"),
        (a["mean"] + gap * b["n"] / n).alias("mean"),
        (a["squares"] + b["squares"] + gap * gap * a["n"] * b["n"] / n).alias("squares"),
        F.least(a["low"], b["low"]).alias("low"),
        F.greatest(a["high"], b["high"]).alias("high"),
    )


def _spread(m: Column) -> Column:
    """Sample variance from moments; equal values have none, whatever rounding leaves."""
    return F.when(m["low"] == m["high"], 0.0).otherwise(F.try_divide(m["squares"], m["n"] - 1))


def state_product_outliers(silver: DataFrame, min_lines: int = 5, z: float = 1.96) -> DataFrame:
    """Welch t statistic of a product's line revenue in one state against all other states.

    Each line is read once.  Count, mean and centred squares per product and state are shuffled; a
    product's states are then merged without the one in question, so nothing has to be subtracted.
    """
    lines = silver.where(F.col("shipping_state").isNotNull()).select(
        "product_name", "shipping_state", F.col("revenue").cast("double").alias("r")
    )
    count = F.count(F.lit(1))
    per_state = lines.groupBy("product_name", "shipping_state").agg(
        count.alias("n"), F.avg("r").alias("mean"), (F.var_pop("r") * count).alias("squares"), F.min("r").alias("low"), F.max("r").alias("high")
    )
    state = F.struct("shipping_state", "n", "mean", "squares", "low", "high")
    products = per_state.groupBy("product_name").agg(F.collect_list(state).alias("states"))
    m = products.select("product_name", "states", F.explode("states").alias("own")).where(F.col("own.n") >= min_lines)
    none = F.lit(None).cast("double")
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"), none.alias("low"), none.alias("high"))
    others = F.filter("states", lambda s: s["shipping_state"] != F.col("own.shipping_state"))
    m = m.select("product_name", "own", F.aggregate(others, nothing, _merged).alias("other"))
    own, other = F.col("own"), F.col("other")
    other_mean = F.when(other["n"] > 0, other["mean"])
    se = F.sqrt(_spread(own) / own["n"] + F.try_divide(_spread(other), other["n"]))
    t = F.when((own["n"] >= 2) & (other["n"] >= 2) & (se > 0), F.try_divide(own["mean"] - other_mean, se))
    label = F.when(t > z, F.lit("over")).when(t < -z, F.lit("under")).otherwise(F.lit("neutral"))
    return m.select(
        "product_name",
        own["shipping_state"].alias("shipping_state"),
        own["n"].alias("lines"),
        own["mean"].alias("mean_revenue"),
        other["n"].alias("other_lines"),
        other_mean.alias("other_mean"),
        t.alias("t_stat"),
        label.alias("label"),
    )


def _period_start(grain: str) -> Column:
    if grain == "week":
        return F.date_trunc("week", F.col("order_date")).cast("date")
    if grain == "month":
        return F.trunc(F.col("order_date"), "month")
    raise ValueError(f"grain must be 'week' or 'month', not {grain!r}")


def _period_series(per: DataFrame, keys: list[str], value: str, grain: str, zero: Column) -> DataFrame:
    """Every calendar period from each key's first to last, with its value (``zero`` in a gap) and the previous one.

    One grouped aggregate gathers each key's (period, value) pairs, bounded by the number of
    periods in its span, not by its rows; the series and the previous values are then built
    with array functions and exploded, so no window or self-join is needed.
    """
    step = F.expr("INTERVAL 7 DAYS") if grain == "week" else F.expr("INTERVAL 1 MONTH")
    g = per.groupBy(*keys).agg(
        F.min("period").alias("_first"),
        F.max("period").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("period", value))).alias("_m"),
    )
    periods = F.sequence(F.col("_first"), F.col("_last"), step)
    values = F.transform(periods, lambda p: F.coalesce(F.try_element_at(F.col("_m"), p), zero))
    g = g.select(*keys, periods.alias("_p"), values.alias("_v"))
    prev = F.concat(F.array(zero), F.slice(F.col("_v"), 1, F.size("_v") - 1))
    return g.select(*keys, F.explode(F.arrays_zip(F.col("_p"), F.col("_v"), prev.alias("_prev"))).alias("_z")).select(
        *keys,
        F.col("_z._p").alias("period"),
        F.col("_z._v").alias(value),
        F.col("_z._prev").alias("prev_" + value),
    )


def sales_velocity(silver: DataFrame, grain: str = "week") -> DataFrame:
    """Units per state, product and week (Monday start) or month, with the change from the period before."""
    lines = silver.where(F.col("shipping_state").isNotNull() & not_future())
    per = lines.groupBy("shipping_state", "product_name", _period_start(grain).alias("period")).agg(
        F.sum("quantity").cast("long").alias("units")
    )
    series = _period_series(per, ["shipping_state", "product_name"], "units", grain, F.lit(0).cast("long"))
    return series.withColumn("change", F.col("units") - F.col("prev_units")).select(
        "shipping_state", "product_name", "period", "units", "prev_units", "change"
    )


def top_customers(silver: DataFrame, n: int = 10, k: int = 3, by: str = "spend") -> DataFrame:
    """The ``n`` biggest customers by units or spend, their largest order and ``k`` favourite products.

    Order totals are aggregated first; only the ``n`` chosen customers (a bounded set, so
    broadcast) are then joined back for their detail, which keeps a marketplace account
    with millions of lines from being gathered anywhere.
    """
    if by not in ("units", "spend"):
        raise ValueError("by must be 'units' or 'spend'")
    cust = silver.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    orders = cust.groupBy("customer_id", "order_id").agg(
        F.sum("quantity").alias("o_units"), _money(F.sum("revenue")).alias("o_spend")
    )
    totals = orders.groupBy("customer_id").agg(
        F.sum("o_units").alias("total_units"),
        _money(F.sum("o_spend")).alias("total_spend"),
        F.count(F.lit(1)).alias("orders"),
    )
    measure = "total_units" if by == "units" else "total_spend"
    top = ranked_top(totals, [F.desc(measure), F.asc("customer_id")], n)
    chosen = F.broadcast(top.select("customer_id"))
    o_measure = "o_units" if by == "units" else "o_spend"
    largest = (
        orders.join(chosen, "customer_id")
        .groupBy("customer_id")
        .agg(F.min(F.struct(F.negative(F.col(o_measure)).alias("m"), "order_id", "o_units", "o_spend")).alias("b"))
        .select(
            "customer_id",
            F.col("b.order_id").alias("largest_order_id"),
            F.col("b.o_units").alias("largest_order_units"),
            F.col("b.o_spend").alias("largest_order_spend"),
        )
    )
    prod = (
        cust.join(chosen, "customer_id")
        .groupBy("customer_id", "product_name")
        .agg(F.count_distinct("order_id").alias("c"))
    )
    pw = Window.partitionBy("customer_id").orderBy(F.desc("c"), F.asc("product_name"))
    fav = (
        prod.withColumn("r", F.row_number().over(pw))
        .where(F.col("r") <= k)
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("r", "product_name"))).alias("p"))
        .select("customer_id", F.col("p.product_name").alias("top_products"))
    )
    return (
        top.join(largest, "customer_id", "left")
        .join(fav, "customer_id", "left")
        .select(
            F.col("rank").cast("int").alias("rank"),
            "customer_id",
            "total_units",
            "total_spend",
            "orders",
            "largest_order_id",
            "largest_order_units",
            "largest_order_spend",
            F.coalesce("top_products", F.array().cast("array<string>")).alias("top_products"),
        )
    )


def customer_segments_region(silver: DataFrame) -> DataFrame:
    """Per customer: usual shipping state, top-revenue category, and the segment they form."""
    cust = silver.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    customers = cust.select("customer_id").distinct()
    state = (
        cust.where(F.col("shipping_state").isNotNull())
        .groupBy("customer_id", "shipping_state")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("customer_id")
        .agg(F.min(F.struct(F.negative("n").alias("k"), "shipping_state")).alias("s"))
        .select("customer_id", F.col("s.shipping_state").alias("home_state"))
    )
    cat = (
        cust.where(F.col("category").isNotNull())
        .groupBy("customer_id", "category")
        .agg(F.sum("revenue").alias("rev"))
        .groupBy("customer_id")
        .agg(F.min(F.struct(F.negative("rev").alias("k"), "category")).alias("c"))
        .select("customer_id", F.col("c.category").alias("top_category"))
    )
    seg = (
        customers.join(state, "customer_id", "left")
        .join(cat, "customer_id", "left")
        .withColumn("segment", F.concat_ws(" | ", "home_state", "top_category"))
        .withColumn(
            "segment", F.when(F.col("home_state").isNotNull() & F.col("top_category").isNotNull(), F.col("segment"))
        )
    )
    sizes = seg.where(F.col("segment").isNotNull()).groupBy("segment").agg(F.count(F.lit(1)).alias("segment_customers"))
    return seg.join(sizes, "segment", "left").select(
        "customer_id", "home_state", "top_category", "segment", "segment_customers"
    )


def promotion_priority(silver: DataFrame, level: str, as_of, days: int = 28) -> DataFrame:
    """Rank products or categories by recent units a day and lifetime revenue share, equally weighted."""
    col = {"product": "product_name", "category": "category"}.get(level)
    if col is None:
        raise ValueError("level must be 'product' or 'category'")
    a = _d(as_of)
    lines = silver.where(F.col("order_date") <= a)
    recent = F.col("order_date") >= F.date_sub(a, days - 1)
    # The NULL item stays in the aggregate until the total of all lines is taken.
    per = lines.groupBy(F.col(col).alias("item")).agg(
        F.sum(F.when(recent, F.col("quantity")).otherwise(0)).alias("_recent_units"),
        F.sum("revenue").alias("_rev"),
    )
    shared_dir(silver.sparkSession)
    per = per.checkpoint()
    items, revenue = per.agg(F.count("item"), F.sum("_rev").cast("double")).first()
    per = per.where(F.col("item").isNotNull()).select(
        "item",
        (F.col("_recent_units") / F.lit(float(days))).alias("recent_units_per_day"),
        _ratio(F.col("_rev"), F.lit(revenue)).alias("revenue_share"),
    )

    def pct(rank: str) -> Column:
        """Share of the other items ranked below; ranks count from the largest value."""
        return (F.lit(items) - F.col(rank) - (F.col(f"{rank}_ties") - 1)) / F.lit(float(max(items - 1, 1)))

    per = rank_all(rank_all(per, "recent_units_per_day", "_v", ties=True), "revenue_share", "_r", ties=True)
    per = per.withColumns({"velocity_pct": pct("_v"), "revenue_pct": pct("_r")})
    per = per.withColumn("priority", (F.col("velocity_pct") + F.col("revenue_pct")) / 2)
    ranked = rank_all(per, "priority", "rank", tie_breaker="item")
    return ranked.select("item", "recent_units_per_day", "revenue_share", "velocity_pct", "revenue_pct", "priority", "rank")


def price_tier_mix(silver: DataFrame, tiers: int = 3) -> DataFrame:
    """Price tiers of each category's products and each tier's unit and revenue shares."""
    per = silver.groupBy("category", "product_name").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    per = per.withColumn("avg_price", _ratio(F.col("revenue"), F.col("units")))
    cw = Window.partitionBy("category")
    per = per.withColumn("_tier", F.ntile(tiers).over(cw.orderBy(F.asc_nulls_last("avg_price"), F.asc("product_name"))))
    out = per.groupBy("category", F.col("_tier").cast("int").alias("tier")).agg(
        F.count(F.lit(1)).alias("products"), F.sum("units").alias("units"), _money(F.sum("revenue")).alias("revenue")
    )
    return out.withColumn("unit_share", _ratio(F.col("units"), F.sum("units").over(cw))).withColumn(
        "revenue_share", _ratio(F.col("revenue"), F.sum("revenue").over(cw))
    )


def top_products(silver: DataFrame, start, end, n: int = 5) -> DataFrame:
    """Top ``n`` products by revenue over a date range, with a category, distinct orders and units."""
    per = (
        silver.where(_in_range(start, end))
        .groupBy("product_name")
        .agg(
            F.min("category").alias("category"),
            _money(F.sum("revenue")).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
        )
    )
    top = ranked_top(per, [F.desc("revenue"), F.asc("product_name")], n)
    return top.select(F.col("rank").cast("int").alias("rank"), "product_name", "category", "revenue", "orders", "units")


def product_state_trend(silver: DataFrame, product: str) -> DataFrame:
    """One product's states ranked by revenue, with month-over-month revenue change, gaps filled."""
    lines = silver.where((F.col("product_name") == product) & F.col("shipping_state").isNotNull() & not_future())
    per = lines.groupBy("shipping_state", F.trunc("order_date", "month").alias("period")).agg(
        _money(F.sum("revenue")).alias("revenue")
    )
    out = _period_series(per, ["shipping_state"], "revenue", "month", F.lit(0).cast(S.MONEY))
    out = out.withColumn("mom_change", minus(F.col("revenue"), F.col("prev_revenue")))
    out = out.withColumn("mom_pct", F.when(F.col("prev_revenue") != 0, _ratio(F.col("mom_change"), F.col("prev_revenue"))))
    # One row per state and month of one product: a small table, ranked whole.
    out = out.withColumn("state_revenue", _money(F.sum("revenue").over(Window.partitionBy("shipping_state"))))
    out = out.withColumn("state_rank", F.dense_rank().over(Window.orderBy(F.desc("state_revenue"))).cast("int"))
    return out.select(
        "shipping_state",
        F.col("period").alias("month"),
        "revenue",
        "prev_revenue",
        "mom_change",
        "mom_pct",
        "state_revenue",
        "state_rank",
    )


def last_month_summary(silver: DataFrame, as_of) -> DataFrame:
    """Revenue, orders, units and customers of the previous calendar month, change and display text."""
    a = _d(as_of)
    month = F.add_months(F.trunc(a, "month"), -1)
    prior = F.add_months(F.trunc(a, "month"), -2)
    # Plain date bounds reach the Parquet scan.
    lines = silver.where((F.col("order_date") >= prior) & (F.col("order_date") < F.trunc(a, "month"))).select(
        (F.col("order_date") >= month).alias("cur"), "order_id", "quantity", "revenue", "customer_id"
    )
    agg = lines.agg(
        _money(F.coalesce(F.sum(F.when(F.col("cur"), F.col("revenue"))), F.lit(0))).alias("revenue"),
        F.count_distinct(F.when(F.col("cur"), F.col("order_id"))).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("cur"), F.col("quantity"))), F.lit(0)).cast("long").alias("units"),
        F.count_distinct(F.when(F.col("cur"), F.col("customer_id"))).alias("customers"),
        _money(F.coalesce(F.sum(F.when(~F.col("cur"), F.col("revenue"))), F.lit(0))).alias("prev_revenue"),
    )
    pct = F.when(
        F.col("prev_revenue") != 0,
        _ratio(minus(F.col("revenue"), F.col("prev_revenue")), F.col("prev_revenue")) * 100,
    )
    rev_text = F.concat(F.lit("$"), F.format_number(F.round(F.col("revenue"), 2), 2))
    change_text = percent_text(minus(F.col("revenue"), F.col("prev_revenue")), F.col("prev_revenue"))
    return agg.select(
        month.alias("month"),
        "revenue",
        "orders",
        "units",
        "customers",
        "prev_revenue",
        pct.alias("revenue_change_pct"),
        rev_text.alias("revenue_text"),
        change_text.alias("change_text"),
    )


def top_store_yesterday(silver: DataFrame, as_of) -> DataFrame:
    """The store with the most revenue on the day before ``as_of`` (no row if the day is empty)."""
    day = F.date_sub(_d(as_of), 1)
    per = silver.where(F.col("order_date") == day).groupBy("order_date", "store_name").agg(
        _money(F.sum("revenue")).alias("revenue")
    )
    return per.orderBy(F.desc("revenue"), F.asc("store_name")).limit(1)


def yesterday_vs_last_week(silver: DataFrame, as_of) -> DataFrame:
    """Category revenue on ``as_of - 1`` against ``as_of - 8``."""
    d1 = F.date_sub(_d(as_of), 1)
    d8 = F.date_sub(_d(as_of), 8)
    per = (
        silver.where((F.col("order_date") == d1) | (F.col("order_date") == d8))
        .groupBy("category")
        .agg(
            _money(F.coalesce(F.sum(F.when(F.col("order_date") == d1, F.col("revenue"))), F.lit(0))).alias(
                "revenue_yesterday"
            ),
            _money(F.coalesce(F.sum(F.when(F.col("order_date") == d8, F.col("revenue"))), F.lit(0))).alias(
                "revenue_last_week"
            ),
        )
    )
    per = per.withColumn("change", minus(F.col("revenue_yesterday"), F.col("revenue_last_week")))
    return per.withColumn(
        "change_pct", F.when(F.col("revenue_last_week") != 0, _ratio(F.col("change"), F.col("revenue_last_week")))
    )


def category_margin(silver: DataFrame, costs: DataFrame) -> DataFrame:
    """Gross margin per category from unit costs, with the revenue that has no known cost.

    Costs match product names trimmed and case-folded; the largest applies.  The cost list
    is reduced to one row per name before joining on that key.
    """
    from orderlake.functions.text import utrim

    def key(c: Column) -> Column:
        return F.lower(utrim(c))

    cost = (
        costs.where(F.col("unit_cost").isNotNull())
        .groupBy(key(F.col("product_name")).alias("_k"))
        .agg(F.max("unit_cost").alias("unit_cost"))
    )
    lines = silver.select("category", "quantity", "revenue", key(F.col("product_name")).alias("_k"))
    j = lines.join(cost, "_k", "left")
    has = F.col("unit_cost").isNotNull()
    per = j.groupBy("category").agg(
        _money(F.sum("revenue")).alias("revenue"),
        _money(F.coalesce(F.sum(F.when(has, F.col("revenue"))), F.lit(0))).alias("costed_revenue"),
        _money(F.coalesce(F.sum(F.when(has, times(F.col("quantity"), F.col("unit_cost")))), F.lit(0))).alias("cost"),
    )
    per = per.withColumn("margin", minus(F.col("costed_revenue"), F.col("cost")))
    return per.select(
        "category",
        "revenue",
        "costed_revenue",
        "cost",
        "margin",
        F.when(F.col("costed_revenue") != 0, _ratio(F.col("margin"), F.col("costed_revenue"))).alias("margin_pct"),
        minus(F.col("revenue"), F.col("costed_revenue")).alias("uncovered_revenue"),
    )


def trending_products(silver: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Products whose units in the last ``days`` exceed those of the ``days`` before."""
    a = _d(as_of)
    recent = F.col("order_date").between(F.date_sub(a, days - 1), a)
    prior = F.col("order_date").between(F.date_sub(a, 2 * days - 1), F.date_sub(a, days))
    per = (
        silver.where(recent | prior)
        .groupBy("product_name")
        .agg(
            F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)).cast("long").alias("recent_units"),
            F.coalesce(F.sum(F.when(prior, F.col("quantity"))), F.lit(0)).cast("long").alias("prior_units"),
        )
        .where(F.col("recent_units") > F.col("prior_units"))
    )
    per = per.withColumn("change", F.col("recent_units") - F.col("prior_units"))
    return per.withColumn("growth_pct", F.when(F.col("prior_units") != 0, _ratio(F.col("change"), F.col("prior_units"))))


def dormant_products(silver: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Products whose last (non-future) sale is more than ``days`` before ``as_of``."""
    a = _d(as_of)
    last = silver.where(not_future()).groupBy("product_name").agg(F.max("order_date").alias("last_sold_date"))
    return last.where(F.col("last_sold_date") < F.date_sub(a, days)).withColumn(
        "days_since", F.datediff(a, F.col("last_sold_date")).cast("int")
    )


def underperforming_stores(silver: DataFrame, ratio: float = 1.0) -> DataFrame:
    """Stores whose revenue per active day is below ``ratio`` times the median store's."""
    per = (
        silver.where(not_future())
        .groupBy("store_name")
        .agg(_money(F.sum("revenue")).alias("revenue"), F.count_distinct("order_date").alias("active_days"))
        .withColumn("revenue_per_day", _ratio(F.col("revenue"), F.col("active_days")))
    )
    return (
        per.withColumn("median_per_day", F.median("revenue_per_day").over(Window.partitionBy()))
        .where(F.col("revenue_per_day") < F.lit(ratio) * F.col("median_per_day"))
        .withColumn("ratio_to_median", _ratio(F.col("revenue_per_day"), F.col("median_per_day")))
    )


def store_lifetime_revenue(silver: DataFrame) -> DataFrame:
    """Each store's lifetime revenue, its share of all revenue and its rank."""
    per = silver.groupBy("store_name").agg(_money(F.sum("revenue")).alias("total_revenue"))
    whole = Window.partitionBy()
    return per.withColumn("share", _ratio(F.col("total_revenue"), F.sum("total_revenue").over(whole))).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("store_name"))).cast("int")
    )


def store_day_orders(silver: DataFrame, store: str, day) -> DataFrame:
    """All order lines of one store on one day; the date filter reaches the scan."""
    return silver.where((F.col("order_date") == _d(day)) & (F.col("store_name") == store)).select(*S.FCT_ORDERS_FIELDS)


def customer_orders(silver: DataFrame, customer: str) -> DataFrame:
    """The full order-line history of one customer, by date then order id."""
    return (
        silver.where(F.col("customer_id") == customer)
        .select(*S.FCT_ORDERS_FIELDS)
        .orderBy("order_date", "order_id")
    )


def product_category_history(silver: DataFrame) -> DataFrame:
    """Every category a product was sold under, with lines, revenue and dates, and its category count."""
    per = silver.groupBy("product_name", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        _money(F.sum("revenue")).alias("revenue"),
        F.min("order_date").alias("first_sold_date"),
        F.max("order_date").alias("last_sold_date"),
    )
    nonnull = F.when(F.col("category").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return per.withColumn("categories", F.sum(nonnull).over(Window.partitionBy("product_name")).cast("long"))


def repeat_customer_rate(silver: DataFrame) -> DataFrame:
    """Per order month: active customers, those who had ordered in an earlier month, and the repeat rate.

    Customers are aggregated to (customer, month) first; the first month per customer comes
    from that small table, so no customer's lines are gathered in one place.
    """
    cust = silver.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    months = cust.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("_first"))
    return (
        months.join(first, "customer_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("_first") < F.col("month")).alias("returning_customers"),
        )
        .withColumn("repeat_rate", _ratio(F.col("returning_customers"), F.col("customers")))
    )


def restated_revenue(silver: DataFrame, reported_on: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """Months that had ended before ``reported_on``, by store, whose revenue late loads changed up to ``as_of``.

    What was known on a day are the rows loaded by then.  Silver is read once; stores without late
    rows in a month have no row for it.
    """
    month, late = F.trunc("order_date", "month"), F.col("load_date") > _d(reported_on)
    known = silver.where((F.last_day("order_date") < _d(reported_on)) & (F.col("load_date") <= _d(as_of)))
    per = known.groupBy(month.alias("month"), "store_name").agg(
        _money(F.coalesce(F.sum(F.when(~late, F.col("revenue"))), F.lit(0))).alias("reported_revenue"),
        _money(F.sum("revenue")).alias("current_revenue"),
        _money(F.sum(F.when(late, F.col("revenue")))).alias("change"),
        F.count_distinct(F.when(late, F.col("order_id"))).alias("late_orders"),
        F.max(F.when(late, F.col("load_date"))).alias("last_load_date"),
    )
    pct = _ratio(F.col("change"), F.col("reported_revenue")).alias("change_pct")
    return per.where(F.col("last_load_date").isNotNull()).select(
        "month", "store_name", "reported_revenue", "current_revenue", "change", pct, "late_orders", "last_load_date"
    )
