"""The warehouse's analytic views: one wide row per line and monthly rollups.

Views are lazy DataFrames over the published tables; Catalyst inlines them
into each report, prunes the columns a report does not use and keeps every
question a single plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_bi.functions import exact_mean, exact_sum, order_month, order_year
from retail_bi.operators.latest import latest_per_key
from retail_bi.plans.load import WAREHOUSE_CTE

FULL_DATASET_COLUMNS = [
    "der_order_id",
    "order_id",
    "customer_id",
    "order_date",
    "priority",
    "city",
    "state",
    "country",
    "region",
    "quantity",
    "sale_amt",
    "discount",
    "profit",
    "ship_date",
    "ship_mode",
    "ship_cost",
    "der_product_id",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "customer_name",
    "segment",
    "market",
]


def customer_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Order lines with their order's and customer's columns, without the product's.

    For questions that no product column answers: the loaded lines all have
    their product, so leaving products out loses no line and saves a join.
    Customers are joined to orders, not to lines: lines would meet in one task
    for each customer, and stay there for whatever is counted by customer.
    """
    lines = tables["orders_products"].select(
        "der_order_id",
        "der_product_id",
        "quantity",
        "sale_amt",
        "discount",
        "profit",
        "ship_date",
        "ship_mode",
        "ship_cost",
    )
    return lines.join(customer_orders(tables), "der_order_id")


def customer_orders(tables: dict[str, DataFrame]) -> DataFrame:
    """Orders with their customer's name, segment and market."""
    orders = tables["orders"].select(
        "der_order_id",
        "order_id",
        "customer_id",
        "order_date",
        "priority",
        "city",
        "state",
        "country",
        "region",
    )
    customers = tables["customers"].select("customer_id", "customer_name", "segment", "market")
    return orders.join(customers, "customer_id")


def full_dataset(tables: dict[str, DataFrame]) -> DataFrame:
    """Order lines joined to their order, product and the order's customer.

    Order columns come from the order, product columns from the product,
    customer_name, segment and market from the customer.
    """
    products = tables["products"].select(
        "der_product_id", "product_id", "product_name", "category", "subcategory"
    )
    return customer_lines(tables).join(products, "der_product_id").select(*FULL_DATASET_COLUMNS)


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_year", order_year("order_date")).withColumn(
        "order_month", order_month("order_date")
    )


def market_sales(lines: DataFrame) -> DataFrame:
    """By market, region, country, year and month: orders, sales, customers."""
    return (
        with_year_month(lines)
        .groupBy("market", "region", "country", "order_year", "order_month")
        .agg(
            F.count_distinct("der_order_id").alias("total_orders"),
            exact_sum("sale_amt").alias("total_sales"),
            exact_mean("sale_amt").alias("average_sale"),
            F.count_distinct("customer_id").alias("total_customers"),
        )
    )


def customer_sales(lines: DataFrame) -> DataFrame:
    """Monthly sales per customer and country."""
    return (
        with_year_month(lines)
        .groupBy("customer_id", "customer_name", "market", "country", "order_year", "order_month")
        .agg(exact_sum("sale_amt").alias("total_sales"))
    )


def product_name_lookup(lines: DataFrame) -> DataFrame:
    """Per product_id, the sold variant's name with the highest der_product_id."""
    return latest_per_key(lines, ["product_id"], [F.col("der_product_id")], ["product_name"])


def product_sales(full: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly discount, profit, quantity and sales per product, canonical name.

    Category and subcategory stay each variant's own, so an id can have two
    rows in a month.
    """
    named = with_year_month(full.drop("product_name")).join(lookup, "product_id")
    return named.groupBy(
        "product_id", "product_name", "category", "subcategory", "order_year", "order_month"
    ).agg(
        exact_mean("discount").alias("avg_discount"),
        exact_sum("profit").alias("total_profit"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        exact_sum("sale_amt").alias("total_sales"),
    )


# --- DuckDB statements computing the same views, for tests of this module.

VIEWS_CTE = (
    WAREHOUSE_CTE
    + """,
full_dataset AS (
    SELECT o.der_order_id, o.order_id, o.customer_id, o.order_date, o.priority, o.city,
           o.state, o.country, o.region, l.quantity, l.sale_amt, l.discount, l.profit,
           l.ship_date, l.ship_mode, l.ship_cost, p.der_product_id, p.product_id,
           p.product_name, p.category, p.subcategory, c.customer_name, c.segment, c.market
    FROM orders_products l
    JOIN orders o ON l.der_order_id = o.der_order_id
    JOIN products p ON l.der_product_id = p.der_product_id
    JOIN customers c ON o.customer_id = c.customer_id
),
full_ym AS (
    SELECT *, CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(month(order_date) AS INTEGER) AS order_month
    FROM full_dataset
),
market_sales AS (
    SELECT market, region, country, order_year, order_month,
           CAST(count(DISTINCT der_order_id) AS BIGINT) AS total_orders,
           CAST(sum(CAST(sale_amt AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
           CAST(sum(CAST(sale_amt AS DECIMAL(18,4))) / count(sale_amt) AS DOUBLE) AS average_sale,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers
    FROM full_ym GROUP BY market, region, country, order_year, order_month
),
customer_sales AS (
    SELECT customer_id, customer_name, market, country, order_year, order_month,
           CAST(sum(CAST(sale_amt AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
    FROM full_ym GROUP BY customer_id, customer_name, market, country, order_year, order_month
),
product_lookup AS (
    SELECT product_id, product_name FROM (
        SELECT product_id, product_name,
               row_number() OVER (PARTITION BY product_id ORDER BY der_product_id DESC) AS rn
        FROM full_dataset) WHERE rn = 1
),
product_sales AS (
    SELECT f.product_id, k.product_name, f.category, f.subcategory, f.order_year, f.order_month,
           CAST(sum(CAST(f.discount AS DECIMAL(18,4))) / count(f.discount) AS DOUBLE) AS avg_discount,
           CAST(sum(CAST(f.profit AS DECIMAL(18,4))) AS DOUBLE) AS total_profit,
           CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
           CAST(sum(CAST(f.sale_amt AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
    FROM full_ym f JOIN product_lookup k USING (product_id)
    GROUP BY f.product_id, k.product_name, f.category, f.subcategory, f.order_year, f.order_month
)"""
)

FULL_DATASET_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM full_dataset"
MARKET_SALES_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM market_sales"
CUSTOMER_SALES_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM customer_sales"
PRODUCT_NAME_LOOKUP_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM product_lookup"
PRODUCT_SALES_SQL = f"WITH {VIEWS_CTE}\nSELECT * FROM product_sales"
