"""Table layouts of the order pipeline and the codes its quality rules emit.

One ``StructType`` per stored table.  Money is ``decimal(38,9)`` everywhere so sums
never lose cents; all raw fields stay text until validation types them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)

# The 13 fields of a daily order export, in file order.
CSV_FIELDS = [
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

AUDIT_FIELDS = ["source_file", "load_date", "loaded_at"]
RAW_FIELDS = CSV_FIELDS + AUDIT_FIELDS

# Blocking reasons, in the order they are listed on a rejected row.
MISSING_ORDER_ID = "missing_order_id"
INVALID_ORDER_DATE = "invalid_or_missing_order_date"
INVALID_QUANTITY = "invalid_quantity"
INVALID_UNIT_PRICE = "invalid_unit_price"
INVALID_REVENUE = "invalid_revenue"
MISSING_STORE_NAME = "missing_store_name"
MISSING_PRODUCT_NAME = "missing_product_name"
DUPLICATE_IN_FILE = "duplicate_order_product_in_file"
DUPLICATE_SEEN_PREVIOUSLY = "duplicate_order_id_seen_previously"

BLOCKING_REASONS = [
    MISSING_ORDER_ID,
    INVALID_ORDER_DATE,
    INVALID_QUANTITY,
    INVALID_UNIT_PRICE,
    INVALID_REVENUE,
    MISSING_STORE_NAME,
    MISSING_PRODUCT_NAME,
    DUPLICATE_IN_FILE,
    DUPLICATE_SEEN_PREVIOUSLY,
]

# Warning flags, in the order they are listed on an accepted row.
REVENUE_MISMATCH = "revenue_mismatch_qty_x_price"
INVALID_EMAIL = "invalid_email_format"
NON_STANDARD_STATE = "non_standard_state_code"
INVALID_ZIP = "invalid_zip_format"
FUTURE_DATED = "future_dated_order"

WARNING_FLAGS = [REVENUE_MISMATCH, INVALID_EMAIL, NON_STANDARD_STATE, INVALID_ZIP, FUTURE_DATED]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CSV_FIELDS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("revenue", MONEY),
        T.StructField("store_name", T.StringType()),
        T.StructField("shipping_city", T.StringType()),
        T.StructField("shipping_state", T.StringType()),
        T.StructField("shipping_zip", T.StringType()),
    ]
)

SILVER_FIELDS = [f.name for f in TYPED_SCHEMA.fields] + ["dq_flags"] + AUDIT_FIELDS

SILVER_SCHEMA = T.StructType(
    TYPED_SCHEMA.fields
    + [
        T.StructField("dq_flags", T.ArrayType(T.StringType())),
        T.StructField("source_file", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("raw_row", T.StringType()),
        T.StructField("failure_reasons", T.ArrayType(T.StringType())),
        T.StructField("source_file", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("rejected_at", T.TimestampType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("dedupe_key", T.StringType()),
        T.StructField("bucket_name", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("generation", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("pipeline_status", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

FILE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("bucket_name", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("generation", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

FCT_DAILY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", MONEY),
        T.StructField("unique_customers", T.LongType()),
    ]
)

DIM_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_units_sold", T.LongType()),
        T.StructField("total_revenue", MONEY),
        T.StructField("first_sold_date", T.DateType()),
        T.StructField("last_sold_date", T.DateType()),
    ]
)

DIM_STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_name", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_revenue", MONEY),
        T.StructField("first_order_date", T.DateType()),
        T.StructField("last_order_date", T.DateType()),
    ]
)

# The analyst-facing line fact: silver without email, city, ZIP, flags or audit columns.
FCT_ORDERS_FIELDS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "revenue",
    "store_name",
    "shipping_state",
]
