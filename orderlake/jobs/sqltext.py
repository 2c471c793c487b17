"""DuckDB SQL fragments for the check queries that state what each job returns.

The check queries are an independent formulation of every rule (row-at-a-time window
functions and correlated aggregates, as a single-node engine would run them).  They are
used to check the Spark jobs on small tables; they are not used by the jobs themselves.
"""

from __future__ import annotations

# Unicode white space: ASCII space class, vertical tab, next-line and the Z categories.
WS = r"\s\v\x{85}\p{Z}"
# ASCII punctuation that starts a new word in title case (all but apostrophe, backtick, '=').
WORD_PUNCT = r"""!"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~"""


def utrim(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def title_case(x: str) -> str:
    s = x
    return (
        f"array_to_string(list_transform(range(1, length({s}) + 1), lambda i: "
        f"CASE WHEN i = 1 OR regexp_full_match(substring({s}, i - 1, 1), '[{WS}{WORD_PUNCT}]') "
        f"THEN upper(substring({s}, i, 1)) ELSE lower(substring({s}, i, 1)) END), '')"
    )


def parse_date(x: str) -> str:
    t = utrim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    )


def parse_integer(x: str) -> str:
    t = utrim(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END"


def parse_money(x: str) -> str:
    t = utrim(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]{{0,9}})?') THEN try_cast({t} AS DECIMAL(38,9)) END"


RAW_COLS = (
    "order_id, order_date, customer_id, customer_email, product_name, category, quantity, unit_price, "
    "revenue, store_name, shipping_city, shipping_state, shipping_zip, source_file, load_date, loaded_at"
)

TYPED_SELECT = ",\n".join(
    [
        "order_id AS t_order_id",
        f"{parse_date('order_date')} AS t_order_date",
        "customer_id AS t_customer_id",
        f"lower({utrim('customer_email')}) AS t_customer_email",
        f"{title_case(utrim('product_name'))} AS t_product_name",
        f"{title_case(utrim('category'))} AS t_category",
        f"{parse_integer('quantity')} AS t_quantity",
        f"{parse_money('unit_price')} AS t_unit_price",
        f"{parse_money('revenue')} AS t_revenue",
        f"{utrim('store_name')} AS t_store_name",
        f"{utrim('shipping_city')} AS t_shipping_city",
        f"upper({utrim('shipping_state')}) AS t_shipping_state",
        f"{utrim('shipping_zip')} AS t_shipping_zip",
    ]
)

TYPED_AS_NAMES = ", ".join(
    f"t_{c} AS {c}"
    for c in [
        "order_id",
        "order_date",
        "customer_id",
        "customer_email",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "revenue",
        "store_name",
        "shipping_city",
        "shipping_state",
        "shipping_zip",
    ]
)


def flags_list(as_of: str) -> str:
    """Warning flags over the ``t_`` columns, as a DuckDB list in rule order."""
    email_ok = f"regexp_full_match(t_customer_email, '[^@{WS}]+@[^@{WS}]+[.][^@{WS}]+')"
    mismatch = (
        "t_quantity IS NOT NULL AND t_unit_price IS NOT NULL AND t_revenue IS NOT NULL AND "
        "abs(t_revenue - CAST(t_quantity AS DECIMAL(18,0)) * CAST(t_unit_price AS DECIMAL(20,9))) > 0.01"
    )
    items = [
        f"CASE WHEN {mismatch} THEN 'revenue_mismatch_qty_x_price' END",
        f"CASE WHEN t_customer_email IS NULL OR NOT {email_ok} THEN 'invalid_email_format' END",
        "CASE WHEN t_shipping_state IS NOT NULL AND length(t_shipping_state) <> 2 THEN 'non_standard_state_code' END",
        "CASE WHEN t_shipping_zip IS NOT NULL AND NOT regexp_full_match(t_shipping_zip, '[0-9]{5}(-[0-9]{4})?') "
        "THEN 'invalid_zip_format' END",
        f"CASE WHEN t_order_date > {as_of} THEN 'future_dated_order' END",
    ]
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


EARLY_REASONS = (
    "list_filter(["
    "CASE WHEN coalesce(order_id, '') = '' THEN 'missing_order_id' END, "
    "CASE WHEN t_order_date IS NULL THEN 'invalid_or_missing_order_date' END, "
    "CASE WHEN t_quantity IS NULL OR t_quantity <= 0 THEN 'invalid_quantity' END, "
    "CASE WHEN t_unit_price IS NULL OR t_unit_price < 0 THEN 'invalid_unit_price' END, "
    "CASE WHEN t_revenue IS NULL OR t_revenue < 0 THEN 'invalid_revenue' END, "
    "CASE WHEN coalesce(t_store_name, '') = '' THEN 'missing_store_name' END, "
    "CASE WHEN coalesce(t_product_name, '') = '' THEN 'missing_product_name' END, "
    "CASE WHEN rn > 1 THEN 'duplicate_order_product_in_file' END"
    "], lambda x: x IS NOT NULL)"
)

IN_FILE_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in [
        "loaded_at",
        "source_file",
        "order_id",
        "order_date",
        "customer_id",
        "customer_email",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "revenue",
        "store_name",
        "shipping_city",
        "shipping_state",
        "shipping_zip",
    ]
)


def staged_cte(as_of: str, raw_history: bool = True) -> str:
    """CTEs ``t``, ``e``, ``clean``, ``sil`` and ``staged``: raw rows with reasons and flags."""
    clean_join = "LEFT JOIN clean USING (order_id)" if raw_history else ""
    clean_cond = "OR clean.first_clean < e.load_date" if raw_history else ""
    return f"""
t AS (
  SELECT {RAW_COLS}, {TYPED_SELECT},
    row_number() OVER (PARTITION BY load_date, order_id, product_name ORDER BY {IN_FILE_ORDER}) AS rn
  FROM raw_orders
),
e AS (SELECT *, {EARLY_REASONS} AS early, {flags_list(as_of)} AS dq_flags FROM t),
clean AS (
  SELECT order_id, min(load_date) AS first_clean FROM e
  WHERE coalesce(order_id, '') <> '' AND len(early) = 0 GROUP BY order_id
),
sil AS (
  SELECT order_id, min(load_date) AS smin, max(load_date) AS smax FROM silver_orders
  WHERE coalesce(order_id, '') <> '' GROUP BY order_id
),
staged AS (
  SELECT e.*, sil.smin, sil.smax,
    CASE WHEN coalesce(e.order_id, '') <> '' AND (
      (sil.smin IS NOT NULL AND (sil.smin <> e.load_date OR sil.smax <> e.load_date)) {clean_cond})
    THEN list_append(early, 'duplicate_order_id_seen_previously') ELSE early END AS failure_reasons
  FROM e LEFT JOIN sil USING (order_id) {clean_join}
)"""


RAW_AS_OF = "(SELECT max(load_date) + 1 FROM raw_orders)"
SILVER_AS_OF = "(SELECT max(load_date) + 1 FROM silver_orders)"
