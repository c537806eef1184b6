"""Fixed schemas and table constraints of the feed and the warehouse.

The feed is positional: 27 columns in the order below. Staging keeps all of
them (``order_priority`` renamed ``priority``); the targets take a subset.
Constraints (keys, required columns, text widths, foreign keys) are data, so
the quality jobs can check any table against them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 feed columns in file order, with their Spark types.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("category", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("discount", T.DecimalType(9, 4)),
    ("market", T.StringType()),
    ("record_count", T.IntegerType()),
    ("order_date", T.TimestampNTZType()),
    ("order_id", T.StringType()),
    ("order_priority", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("profit", T.DoubleType()),
    ("quantity", T.IntegerType()),
    ("region", T.StringType()),
    ("row_id", T.LongType()),
    ("sales", T.DoubleType()),
    ("segment", T.StringType()),
    ("ship_date", T.TimestampNTZType()),
    ("ship_mode", T.StringType()),
    ("ship_cost", T.DoubleType()),
    ("state", T.StringType()),
    ("subcategory", T.StringType()),
    ("year", T.IntegerType()),
    ("market2", T.StringType()),
    ("weeknum", T.IntegerType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# The typed feed table: one row per data line of a delivered file.
FEED_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
    + list(FEED_SCHEMA.fields)
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("sender", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("declared_rows", T.LongType(), True),
        T.StructField("window_start", T.DateType(), True),
        T.StructField("window_end", T.DateType(), True),
    ]
)

FEED_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

ERASURE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("channel", T.StringType(), True),
    ]
)

# Staged columns, in order: the feed plus its position and lineage.
STAGED_COLUMNS = (
    ["id", "file_name", "line_no"]
    + ["priority" if c == "order_priority" else c for c in FEED_COLUMNS]
    + ["file_id", "insert_date"]
)

# Natural keys.
ORDER_KEY = ["order_id", "customer_id", "order_date"]
PRODUCT_KEY = ["product_id", "product_name"]
LINE_KEY = ORDER_KEY + PRODUCT_KEY
# A line must carry all of these to be loaded; in this order in reasons.
REQUIRED_KEY_COLUMNS = ["order_id", "customer_id", "order_date", "product_id", "product_name"]

# Declared text widths (characters) of the staged and target columns.
TEXT_WIDTHS: dict[str, int] = {
    "category": 50,
    "city": 75,
    "country": 75,
    "customer_id": 25,
    "customer_name": 75,
    "market": 50,
    "order_id": 50,
    "priority": 50,
    "product_id": 50,
    "product_name": 200,
    "region": 50,
    "segment": 50,
    "ship_mode": 50,
    "state": 100,
    "subcategory": 50,
    "market2": 50,
}

# Columns that must be filled in each target, in report order.
REQUIRED_COLUMNS: list[tuple[str, str]] = [
    ("customers", "customer_id"),
    ("orders", "order_id"),
    ("orders", "customer_id"),
    ("orders", "order_date"),
    ("products", "product_id"),
    ("products", "product_name"),
]

LINEAGE_COLUMNS = ["file_id", "record_id", "insert_date"]

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment", "market"]
ORDER_COLUMNS = ["der_order_id"] + ORDER_KEY + ["priority", "city", "state", "country", "region"]
PRODUCT_COLUMNS = ["der_product_id"] + PRODUCT_KEY + ["category", "subcategory"]
LINE_MEASURES = [
    "quantity",
    "sale_amt",
    "discount",
    "profit",
    "ship_date",
    "ship_mode",
    "ship_cost",
]
ORDER_LINE_COLUMNS = ["id", "der_order_id", "der_product_id"] + LINE_KEY + LINE_MEASURES

# Unique keys of each target (surrogates and natural keys).
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "customers": [["customer_id"]],
    "orders": [["der_order_id"], ORDER_KEY],
    "products": [["der_product_id"], PRODUCT_KEY],
    "orders_products": [["id"], ["der_order_id", "der_product_id"]],
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders_products", "der_order_id", "orders", "der_order_id"),
    ("orders_products", "der_product_id", "products", "der_product_id"),
]

TARGET_TABLES = ["customers", "orders", "products", "orders_products"]

# The lasting tables as declared, parents before children. A varchar's number is
# its width in characters.
_SOURCE = {"file_id": "int", "record_id": "bigint", "insert_date": "timestamp_ntz"}
STORED_TABLES: dict[str, dict[str, str]] = {
    "customers": {
        "customer_id": "varchar(50)",
        "customer_name": "varchar(75)",
        "segment": "varchar(50)",
        "market": "varchar(50)",
    }
    | _SOURCE,
    "orders": {
        "der_order_id": "bigint",
        "order_id": "varchar(50)",
        "customer_id": "varchar(50)",
        "order_date": "timestamp_ntz",
        "priority": "varchar(50)",
        "city": "varchar(75)",
        "state": "varchar(100)",
        "country": "varchar(100)",
        "region": "varchar(50)",
    }
    | _SOURCE,
    "products": {
        "der_product_id": "bigint",
        "product_id": "varchar(50)",
        "product_name": "varchar(200)",
        "category": "varchar(50)",
        "subcategory": "varchar(50)",
    }
    | _SOURCE,
    "orders_products": {
        "id": "bigint",
        "der_order_id": "bigint",
        "der_product_id": "bigint",
        "quantity": "int",
        "sale_amt": "double",
        "discount": "double",
        "profit": "double",
        "ship_date": "timestamp_ntz",
        "ship_mode": "varchar(50)",
        "ship_cost": "double",
    }
    | _SOURCE,
}
# What tells a stored row from all others of its table.
STORED_KEYS = {
    "customers": ["customer_id"],
    "orders": ["der_order_id"],
    "products": ["der_product_id"],
    "orders_products": ["der_order_id", "der_product_id"],
}
