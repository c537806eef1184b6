"""Delete requested customers, orders and products with what hangs off them.

Deletes cascade like the declared foreign keys: a customer's orders go with
it, and an order's or a product's lines with it. Parquet has no
DELETE, so the reduced tables are written to a new location by anti joins
and the published tables are left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_bi.plans.load import WAREHOUSE_CTE
from retail_bi.schemas import ORDER_KEY, PRODUCT_KEY, TARGET_TABLES


def requested_ids(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids asked for; repeated requests act once."""
    return requests.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def cascade_delete(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The four tables without the requested customers and what hangs off them."""
    ids = requested_ids(requests)
    customers = tables["customers"].join(ids, "customer_id", "left_anti")
    orders = tables["orders"].join(ids, "customer_id", "left_anti")
    kept_orders = orders.select("der_order_id")
    lines = tables["orders_products"].join(kept_orders, "der_order_id", "left_semi")
    return {
        "customers": customers,
        "orders": orders,
        "products": tables["products"],
        "orders_products": lines,
    }


def without_orders_and_products(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The four tables without the orders and products asked for, and without their lines.

    A request names an order, a product or both; keys with a NULL name nothing.
    """
    asked = lambda name, key: tables[name].join(requests.select(*key).dropna().distinct(), key, "left_semi")
    orders = asked("orders", ORDER_KEY).select("der_order_id")
    products = asked("products", PRODUCT_KEY).select("der_product_id")
    return {
        "customers": tables["customers"],
        "orders": tables["orders"].join(orders, "der_order_id", "left_anti"),
        "products": tables["products"].join(products, "der_product_id", "left_anti"),
        "orders_products": tables["orders_products"]
        .join(orders, "der_order_id", "left_anti")
        .join(products, "der_product_id", "left_anti"),
    }


def write_reduced(
    spark: SparkSession, tables: dict[str, DataFrame], reduced: dict[str, DataFrame], folder: str
) -> DataFrame:
    """Write the reduced tables under ``folder``; report rows before and after."""
    rows = []
    for name in TARGET_TABLES:
        path = f"{folder}/{name}"
        reduced[name].write.mode("overwrite").parquet(path)
        before = tables[name].count()
        after = spark.read.parquet(path).count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint"
    )


def erasure_request_outcomes(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Per request: customer found, its orders and lines, first request flag."""
    ids = requested_ids(requests)
    found = tables["customers"].select("customer_id").join(ids, "customer_id", "left_semi")
    orders = (
        tables["orders"].join(ids, "customer_id", "left_semi").groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("orders")
        )
    )
    lines = (
        tables["orders_products"].join(ids, "customer_id", "left_semi").groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("lines")
        )
    )
    first = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("requested_at", "request_id")
    )
    ranked = requests.withColumn(
        "first_request", F.when(F.col("customer_id").isNull(), F.lit(True)).otherwise(first == 1)
    )
    return (
        ranked.join(found.withColumn("found", F.lit(True)), "customer_id", "left")
        .join(orders, "customer_id", "left")
        .join(lines, "customer_id", "left")
        .select(
            "request_id",
            "customer_id",
            F.coalesce("found", F.lit(False)).alias("found"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            "first_request",
        )
    )


# --- DuckDB statements computing the same reports, for tests of this module.

_ERASURE_CTE = """,
erased_ids AS (SELECT DISTINCT customer_id FROM erasure_requests WHERE customer_id IS NOT NULL),
kept_customers AS (SELECT * FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM erased_ids)),
kept_orders AS (SELECT * FROM orders WHERE customer_id NOT IN (SELECT customer_id FROM erased_ids)),
kept_lines AS (SELECT * FROM orders_products WHERE der_order_id IN (SELECT der_order_id FROM kept_orders))"""


def _cascade_row(name: str, kept: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before, "
        f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM {kept}) AS rows_deleted, "
        f"(SELECT count(*) FROM {kept}) AS rows_after"
    )


def _delete_cascade_sql() -> str:
    rows = [
        _cascade_row("customers", "kept_customers"),
        _cascade_row("orders", "kept_orders"),
        _cascade_row("products", "products"),
        _cascade_row("orders_products", "kept_lines"),
    ]
    return f"WITH {WAREHOUSE_CTE}{_ERASURE_CTE}\n" + "\nUNION ALL\n".join(rows)


def _erasure_outcomes_sql() -> str:
    return f"""WITH {WAREHOUSE_CTE}
SELECT r.request_id, r.customer_id,
       c.customer_id IS NOT NULL AS found,
       CAST(coalesce(o.n, 0) AS BIGINT) AS orders,
       CAST(coalesce(l.n, 0) AS BIGINT) AS lines,
       CASE WHEN r.customer_id IS NULL THEN true
            ELSE row_number() OVER (PARTITION BY r.customer_id ORDER BY r.requested_at, r.request_id) = 1
       END AS first_request
FROM erasure_requests r
LEFT JOIN customers c ON c.customer_id = r.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS n FROM orders GROUP BY customer_id) o ON o.customer_id = r.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS n FROM orders_products GROUP BY customer_id) l
       ON l.customer_id = r.customer_id"""


_REMOVAL_CTE = """,
kept_orders AS (SELECT * FROM orders o WHERE NOT EXISTS (
    SELECT 1 FROM removal_requests r
    WHERE r.order_id = o.order_id AND r.customer_id = o.customer_id AND r.order_date = o.order_date)),
kept_products AS (SELECT * FROM products p WHERE NOT EXISTS (
    SELECT 1 FROM removal_requests r WHERE r.product_id = p.product_id AND r.product_name = p.product_name)),
kept_lines AS (SELECT l.* FROM orders_products l
    JOIN kept_orders USING (der_order_id) JOIN kept_products USING (der_product_id))"""

REMOVE_ORDERS_AND_PRODUCTS_SQL = f"WITH {WAREHOUSE_CTE}{_REMOVAL_CTE}\n" + "\nUNION ALL\n".join(
    [
        _cascade_row("customers", "customers"),
        _cascade_row("orders", "kept_orders"),
        _cascade_row("products", "kept_products"),
        _cascade_row("orders_products", "kept_lines"),
    ]
)
DELETE_CUSTOMER_CASCADE_SQL = _delete_cascade_sql()
ERASURE_REQUEST_OUTCOMES_SQL = _erasure_outcomes_sql()
