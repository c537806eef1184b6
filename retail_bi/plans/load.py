"""Load the four warehouse tables from the staged feed, and reconcile them.

Each target keeps one row per natural key, chosen by an explicit order:

* customers: the customer's latest staged line (highest ``id``);
* orders and order lines: the highest source ``row_id`` (a NULL ``row_id``
  ranks above every number), ties to the higher ``id``;
* products: the key's latest staged line.

Winners are picked with a map-side-combining aggregate (``latest_per_key``),
so a hot key never lands whole in one task. Surrogates are dense positions in
natural-key order (``with_sequence_id``), which makes reruns reproducible and
gives a product id's names increasing ``der_product_id`` in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_bi.operators.latest import latest_per_key, rank_within_key, row_id_order
from retail_bi.operators.sequence import with_group_sequence_ids, with_sequence_id
from retail_bi.plans.staging import LOAD_TS_SQL, STAGED_LINES_CTE
from retail_bi.schemas import LINE_KEY, ORDER_KEY, PRODUCT_KEY


def _latest_by_id() -> list:
    return [F.col("id")]


def build_customers(valid: DataFrame) -> DataFrame:
    """One row per customer_id from the customer's latest valid line."""
    winners = latest_per_key(
        valid,
        ["customer_id"],
        _latest_by_id(),
        ["customer_name", "segment", "market", "file_id", "id", "insert_date"],
    )
    return winners.select(
        "customer_id",
        "customer_name",
        "segment",
        "market",
        "file_id",
        F.col("id").alias("record_id"),
        "insert_date",
    )


def build_orders(valid: DataFrame) -> DataFrame:
    """One row per order key, attributes from the highest-row_id line."""
    winners = latest_per_key(
        valid,
        ORDER_KEY,
        row_id_order(),
        ["priority", "city", "state", "country", "region", "file_id", "id", "insert_date"],
    )
    numbered = with_sequence_id(winners, ORDER_KEY, name="der_order_id")
    return numbered.select(
        "der_order_id",
        *ORDER_KEY,
        "priority",
        "city",
        "state",
        "country",
        "region",
        "file_id",
        F.col("id").alias("record_id"),
        "insert_date",
    )


def build_products(valid: DataFrame) -> DataFrame:
    """One row per (product_id, product_name); surrogates in key order."""
    winners = latest_per_key(
        valid,
        PRODUCT_KEY,
        _latest_by_id(),
        ["category", "subcategory", "file_id", "id", "insert_date"],
    )
    numbered = with_sequence_id(winners, PRODUCT_KEY, name="der_product_id")
    return numbered.select(
        "der_product_id",
        *PRODUCT_KEY,
        "category",
        "subcategory",
        "file_id",
        F.col("id").alias("record_id"),
        "insert_date",
    )


def line_winners(valid: DataFrame) -> DataFrame:
    """One row per five-column line key: the winning line's measures."""
    return latest_per_key(
        valid,
        LINE_KEY,
        row_id_order(),
        [
            "quantity",
            "sales",
            "discount",
            "profit",
            "ship_date",
            "ship_mode",
            "ship_cost",
            "file_id",
            "id",
            "insert_date",
        ],
    )


def build_order_lines(valid: DataFrame, products: DataFrame) -> DataFrame:
    """The order-lines fact: one row per line key, resolved to surrogates.

    Lines are dealt out once, in ranges of order keys. There winners are picked, and
    lines and orders are counted: an order's place among all is its ``der_order_id``,
    as in ``build_orders``, so that lines need not meet the orders table.
    """
    used = [*LINE_KEY, "row_id", "quantity", "sales", "discount", "profit", "ship_date", "ship_mode", "ship_cost", "file_id", "id", "insert_date"]
    by_order = valid.select(*used).repartitionByRange(*ORDER_KEY)
    placed = with_group_sequence_ids(line_winners(by_order), ORDER_KEY, PRODUCT_KEY, name="line_id", group_name="der_order_id")
    numbered = placed.join(products.select("der_product_id", *PRODUCT_KEY), PRODUCT_KEY)
    return numbered.select(
        F.col("line_id").alias("id"),
        "der_order_id",
        "der_product_id",
        *LINE_KEY,
        "quantity",
        F.col("sales").alias("sale_amt"),
        F.col("discount").cast("double").alias("discount"),
        "profit",
        "ship_date",
        "ship_mode",
        "ship_cost",
        "file_id",
        F.col("id").alias("record_id"),
        "insert_date",
    )


def superseded_lines(valid: DataFrame) -> DataFrame:
    """Valid staged lines that lose their line key to a newer correction.

    ``rank`` is the line's position in the winner order (2 or more) and
    ``winner_id`` the id of the key's winning line.
    """
    order = row_id_order()
    ranked = rank_within_key(valid, LINE_KEY, order, "rank")
    winner = F.max(F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order)], F.col("id").alias("wid")))
    with_winner = ranked.withColumn("winner_id", winner.over(Window.partitionBy(*LINE_KEY)).getField("wid"))
    return with_winner.filter(F.col("rank") > 1).select(
        "id", *LINE_KEY, "row_id", F.col("rank").cast("int").alias("rank"), "winner_id"
    )


def key_count(df: DataFrame, keys: list[str]) -> int:
    """Distinct values of a composite key; a NULL forms its own group."""
    return df.select(*keys).distinct().count()


def filled_key_count(df: DataFrame, keys: list[str]) -> int:
    """Distinct values of a key without NULLs, told apart by 128 bits of hash: long keys don't move."""
    return df.select(F.xxhash64(*keys), F.xxhash64(F.lit(1), *keys)).distinct().count()


def reconcile_counts(valid: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each target beside the distinct natural keys in staging."""
    spark = valid.sparkSession
    keys = {
        "customers": ["customer_id"],
        "orders": ORDER_KEY,
        "products": PRODUCT_KEY,
        "orders_products": LINE_KEY,
    }
    rows = []
    for name, key in keys.items():
        expected = filled_key_count(valid, key)
        actual = tables[name].count()
        rows.append((name, expected, actual, expected == actual))
    return spark.createDataFrame(
        rows, "table_name string, expected bigint, actual bigint, ok boolean"
    )


def reconcile_join(tables: dict[str, DataFrame]) -> DataFrame:
    """Lines joined to their orders and products must neither drop nor multiply."""
    lines = tables["orders_products"]
    joined = lines.join(tables["orders"].select("der_order_id"), "der_order_id").join(
        tables["products"].select("der_product_id"), "der_product_id"
    )
    line_rows = lines.count()
    joined_rows = joined.count()
    return lines.sparkSession.createDataFrame(
        [(line_rows, joined_rows, line_rows == joined_rows)],
        "line_rows bigint, joined_rows bigint, ok boolean",
    )


# --- DuckDB statements computing the same loads, for tests of this module.

WAREHOUSE_CTE = (
    STAGED_LINES_CTE
    + f""",
customers AS (
    SELECT customer_id, customer_name, segment, market, file_id, id AS record_id, insert_date
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS rn FROM valid)
    WHERE rn = 1
),
orders_won AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, order_date
                                     ORDER BY row_id DESC NULLS FIRST, id DESC) AS rn
        FROM valid) WHERE rn = 1
),
orders AS (
    SELECT CAST(row_number() OVER (ORDER BY order_id, customer_id, order_date) AS BIGINT) AS der_order_id,
           order_id, customer_id, order_date, priority, city, state, country, region,
           file_id, id AS record_id, insert_date
    FROM orders_won
),
products_won AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, product_name ORDER BY id DESC) AS rn
        FROM valid) WHERE rn = 1
),
products AS (
    SELECT CAST(row_number() OVER (ORDER BY product_id, product_name) AS BIGINT) AS der_product_id,
           product_id, product_name, category, subcategory, file_id, id AS record_id, insert_date
    FROM products_won
),
lines_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, order_date, product_id, product_name
                                 ORDER BY row_id DESC NULLS FIRST, id DESC) AS rn
    FROM valid
),
orders_products AS (
    SELECT CAST(row_number() OVER (ORDER BY o.der_order_id, p.der_product_id) AS BIGINT) AS id,
           o.der_order_id, p.der_product_id, l.order_id, l.customer_id, l.order_date,
           l.product_id, l.product_name, l.quantity, l.sales AS sale_amt,
           CAST(l.discount AS DOUBLE) AS discount, l.profit, l.ship_date, l.ship_mode,
           l.ship_cost, l.file_id, l.id AS record_id, {LOAD_TS_SQL} AS insert_date
    FROM lines_ranked l
    JOIN orders o USING (order_id, customer_id, order_date)
    JOIN products p USING (product_id, product_name)
    WHERE l.rn = 1
)"""
)

LOAD_CUSTOMERS_SQL = f"WITH {WAREHOUSE_CTE}\nSELECT * FROM customers"
LOAD_ORDERS_SQL = f"WITH {WAREHOUSE_CTE}\nSELECT * FROM orders"
LOAD_PRODUCTS_SQL = f"WITH {WAREHOUSE_CTE}\nSELECT * FROM products"
LOAD_ORDER_LINES_SQL = f"WITH {WAREHOUSE_CTE}\nSELECT * FROM orders_products"

SUPERSEDED_LINES_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT id, order_id, customer_id, order_date, product_id, product_name, row_id,
       CAST(rn AS INTEGER) AS rank,
       first_value(id) OVER (PARTITION BY order_id, customer_id, order_date, product_id, product_name
                             ORDER BY row_id DESC NULLS FIRST, id DESC) AS winner_id
FROM lines_ranked
QUALIFY rn > 1"""

RECONCILE_COUNTS_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT table_name, expected, actual, expected = actual AS ok FROM (
    SELECT 'customers' AS table_name,
           (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM valid)) AS expected,
           (SELECT count(*) FROM customers) AS actual
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_date FROM valid)),
           (SELECT count(*) FROM orders)
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name FROM valid)),
           (SELECT count(*) FROM products)
    UNION ALL
    SELECT 'orders_products',
           (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_date, product_id, product_name FROM valid)),
           (SELECT count(*) FROM orders_products)
)"""

RECONCILE_JOIN_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT line_rows, joined_rows, line_rows = joined_rows AS ok FROM
    (SELECT count(*) AS line_rows FROM orders_products),
    (SELECT count(*) AS joined_rows FROM orders_products l
        JOIN orders o ON l.der_order_id = o.der_order_id
        JOIN products p ON l.der_product_id = p.der_product_id)"""
