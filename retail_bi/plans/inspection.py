"""Quick looks at the staged feed and the shipments it describes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_bi.plans.views import VIEWS_CTE

SHIPMENT_KEY = ["order_id", "ship_date", "ship_mode", "ship_cost"]


def build_shipments(valid: DataFrame) -> DataFrame:
    """One row per shipment (order, ship date, mode, cost), so a shipping
    charge repeated on several lines counts once."""
    cond = None
    for c in SHIPMENT_KEY:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return valid.filter(cond).groupBy(*SHIPMENT_KEY).agg(F.count(F.lit(1)).alias("lines"))


def preview_rows(staged: DataFrame, n: int = 20) -> DataFrame:
    """Any n staged lines (a sample for a quick look)."""
    return staged.select(
        "id", "order_id", "customer_id", "order_date", "product_id", "product_name", "sales"
    ).limit(n)


def first_rows_by_order_key(staged: DataFrame, n: int = 100) -> DataFrame:
    """The first n staged lines by order key (NULLs last), then id."""
    order = [
        F.col("order_id").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("order_date").asc_nulls_last(),
        F.col("id").asc(),
    ]
    top = staged.select("id", "order_id", "customer_id", "order_date", "product_id").orderBy(*order).limit(n)
    # Numbering the n kept rows: a window over a bounded set.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "id", "order_id", "customer_id", "order_date", "product_id"
    )


# --- DuckDB statements computing the same results, for tests of this module.

BUILD_SHIPMENTS_SQL = f"""WITH {VIEWS_CTE}
SELECT order_id, ship_date, ship_mode, ship_cost, count(*) AS lines FROM valid
WHERE order_id IS NOT NULL AND ship_date IS NOT NULL AND ship_mode IS NOT NULL AND ship_cost IS NOT NULL
GROUP BY order_id, ship_date, ship_mode, ship_cost"""

FIRST_ROWS_BY_ORDER_KEY_SQL = f"""WITH {VIEWS_CTE}
SELECT CAST(row_number() OVER (ORDER BY order_id ASC NULLS LAST, customer_id ASC NULLS LAST,
                               order_date ASC NULLS LAST, id) AS INTEGER) AS position,
       id, order_id, customer_id, order_date, product_id
FROM staged
ORDER BY position LIMIT 100"""
