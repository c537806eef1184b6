"""Grain discovery on the staged feed: which keys determine which columns,
and the detail rows behind each violation.

These probes justify the warehouse keys: a customer is ``customer_id``; an
order is ``(order_id, customer_id, order_date)``; a product is
``(product_id, product_name)``; shipping stays on the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_bi.operators.grain import (
    dependency_verdicts,
    rows_of_violating_groups,
    with_group_count,
)
from retail_bi.plans.views import VIEWS_CTE

# Candidate keys and the columns probed on each.
STAGED_PROBES: list[tuple[list[str], list[str]]] = [
    (["product_id"], ["product_name"]),
    (["product_id", "product_name"], ["category", "subcategory"]),
    (["customer_id"], ["customer_name", "segment", "market", "country"]),
    (["order_id"], ["country"]),
    (["order_id", "customer_id"], ["country", "priority", "city", "state", "region", "order_date"]),
    (["order_id", "customer_id", "order_date"], ["ship_date", "ship_mode", "ship_cost", "product_id"]),
]
FULL_DATASET_PROBES: list[tuple[list[str], list[str]]] = [(["der_product_id"], ["discount"])]


def dependency_report(staged: DataFrame, full: DataFrame) -> DataFrame:
    """One verdict row per probe over all staged lines (and the line view)."""
    parts = [dependency_verdicts(staged, keys, cols) for keys, cols in STAGED_PROBES]
    parts += [dependency_verdicts(full, keys, cols) for keys, cols in FULL_DATASET_PROBES]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def product_name_conflicts(staged: DataFrame) -> DataFrame:
    """Staged lines of product ids carrying more than one name."""
    names = (
        staged.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("product_name").alias("names"))
        .filter(F.col("names") > 1)
    )
    return staged.join(names, "product_id").select(
        "id", "product_id", "product_name", "category", "subcategory", "names"
    )


def customer_country_changes(staged: DataFrame) -> DataFrame:
    """(customer, country) line counts of customers ordering in 2+ countries."""
    per_country = (
        staged.filter(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    counted = per_country.withColumn(
        "countries", F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    )
    return counted.filter(F.col("countries") >= 2).select("customer_id", "country", "lines", "countries")


def order_country_conflicts(staged: DataFrame) -> DataFrame:
    rows = rows_of_violating_groups(staged.filter(F.col("order_id").isNotNull()), ["order_id"], "country")
    return rows.select("id", "order_id", "customer_id", "order_date", "country")


def order_priority_conflicts(staged: DataFrame) -> DataFrame:
    rows = rows_of_violating_groups(staged, ["order_id", "customer_id"], "priority", null_safe=True)
    return rows.select("id", "order_id", "customer_id", "order_date", "priority", "row_id")


def order_date_conflicts(staged: DataFrame) -> DataFrame:
    """Order numbers one customer reused on several dates, per date."""
    triples = (
        staged.filter(
            F.col("order_id").isNotNull()
            & F.col("customer_id").isNotNull()
            & F.col("order_date").isNotNull()
        )
        .groupBy("order_id", "customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    counted = triples.withColumn(
        "dates", F.count(F.lit(1)).over(Window.partitionBy("order_id", "customer_id"))
    )
    return counted.filter(F.col("dates") >= 2).select(
        "order_id", "customer_id", "order_date", "lines", "dates"
    )


def _all_not_null(cols: list[str]):
    cond = None
    for c in cols:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return cond


SHIPMENT_KEY = ["order_id", "ship_date", "ship_mode", "ship_cost"]
ANALYSIS_LINE_KEY = ["order_id", "customer_id", "order_date", "product_id"]


def double_counted_shipping(staged: DataFrame) -> DataFrame:
    """Lines sharing one shipment (order, ship date, mode and cost)."""
    counted = with_group_count(staged.filter(_all_not_null(SHIPMENT_KEY)), SHIPMENT_KEY, "copies")
    return counted.filter(F.col("copies") >= 2).select("id", *SHIPMENT_KEY, "product_id", "copies")


def duplicate_line_keys(staged: DataFrame) -> DataFrame:
    """Lines whose four-column line key occurs more than once."""
    counted = with_group_count(
        staged.filter(_all_not_null(ANALYSIS_LINE_KEY)), ANALYSIS_LINE_KEY, "copies"
    )
    return counted.filter(F.col("copies") >= 2).select(
        "id", *ANALYSIS_LINE_KEY, "product_name", "row_id", "quantity", "sales", "profit", "copies"
    )


def discount_conflicts_per_product(full: DataFrame) -> DataFrame:
    """Products sold at more than one discount rate, with the range seen."""
    return (
        full.groupBy("der_product_id", "product_id", "product_name")
        .agg(
            F.count_distinct("discount").alias("discounts"),
            F.min("discount").alias("min_discount"),
            F.max("discount").alias("max_discount"),
        )
        .filter(F.col("discounts") >= 2)
    )


def null_key_rows(feed_rows: DataFrame) -> DataFrame:
    """Feed rows (every delivery) missing an order, customer or product id."""
    cond = F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("product_id").isNull()
    return feed_rows.filter(cond).select(
        "file_name", "line_no", "order_id", "customer_id", "product_id", "product_name", "order_date"
    )


# --- DuckDB statements computing the same probes, for tests of this module.


def _probe_sql(source: str, keys: list[str], col: str) -> str:
    k = ", ".join(keys)
    return (
        f"SELECT '{','.join(keys)}' AS keys, '{col}' AS dependent, "
        f"CAST(count(*) AS BIGINT) AS violating_keys, count(*) = 0 AS holds FROM "
        f"(SELECT {k} FROM {source} GROUP BY {k} HAVING count(DISTINCT {col}) > 1)"
    )


DEPENDENCY_REPORT_SQL = f"WITH {VIEWS_CTE}\n" + "\nUNION ALL\n".join(
    [_probe_sql("staged", keys, c) for keys, cols in STAGED_PROBES for c in cols]
    + [_probe_sql("full_dataset", keys, c) for keys, cols in FULL_DATASET_PROBES for c in cols]
)

PRODUCT_NAME_CONFLICTS_SQL = f"""WITH {VIEWS_CTE}
SELECT s.id, s.product_id, s.product_name, s.category, s.subcategory, n.names
FROM staged s JOIN (
    SELECT product_id, count(DISTINCT product_name) AS names FROM staged
    WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT product_name) > 1
) n USING (product_id)"""

CUSTOMER_COUNTRY_CHANGES_SQL = f"""WITH {VIEWS_CTE}
SELECT customer_id, country, lines, countries FROM (
    SELECT customer_id, country, count(*) AS lines,
           count(*) OVER (PARTITION BY customer_id) AS countries
    FROM staged WHERE customer_id IS NOT NULL AND country IS NOT NULL
    GROUP BY customer_id, country)
WHERE countries >= 2"""

ORDER_COUNTRY_CONFLICTS_SQL = f"""WITH {VIEWS_CTE}
SELECT id, order_id, customer_id, order_date, country FROM staged
WHERE order_id IN (SELECT order_id FROM staged WHERE order_id IS NOT NULL
                   GROUP BY order_id HAVING count(DISTINCT country) > 1)"""

ORDER_PRIORITY_CONFLICTS_SQL = f"""WITH {VIEWS_CTE}
SELECT s.id, s.order_id, s.customer_id, s.order_date, s.priority, s.row_id FROM staged s
WHERE EXISTS (SELECT 1 FROM (SELECT order_id, customer_id FROM staged GROUP BY order_id, customer_id
                             HAVING count(DISTINCT priority) > 1) g
              WHERE g.order_id IS NOT DISTINCT FROM s.order_id
                AND g.customer_id IS NOT DISTINCT FROM s.customer_id)"""

ORDER_DATE_CONFLICTS_SQL = f"""WITH {VIEWS_CTE}
SELECT order_id, customer_id, order_date, lines, dates FROM (
    SELECT order_id, customer_id, order_date, count(*) AS lines,
           count(*) OVER (PARTITION BY order_id, customer_id) AS dates
    FROM staged WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY order_id, customer_id, order_date)
WHERE dates >= 2"""

DOUBLE_COUNTED_SHIPPING_SQL = f"""WITH {VIEWS_CTE}
SELECT id, order_id, ship_date, ship_mode, ship_cost, product_id, copies FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, ship_date, ship_mode, ship_cost) AS copies
    FROM staged WHERE order_id IS NOT NULL AND ship_date IS NOT NULL
      AND ship_mode IS NOT NULL AND ship_cost IS NOT NULL)
WHERE copies >= 2"""

DUPLICATE_LINE_KEYS_SQL = f"""WITH {VIEWS_CTE}
SELECT id, order_id, customer_id, order_date, product_id, product_name, row_id, quantity,
       sales, profit, copies FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, customer_id, order_date, product_id) AS copies
    FROM staged WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
      AND order_date IS NOT NULL AND product_id IS NOT NULL)
WHERE copies >= 2"""

DISCOUNT_CONFLICTS_PER_PRODUCT_SQL = f"""WITH {VIEWS_CTE}
SELECT der_product_id, product_id, product_name, count(DISTINCT discount) AS discounts,
       min(discount) AS min_discount, max(discount) AS max_discount
FROM full_dataset GROUP BY der_product_id, product_id, product_name
HAVING count(DISTINCT discount) >= 2"""

NULL_KEY_ROWS_SQL = """SELECT file_name, line_no, order_id, customer_id, product_id, product_name, order_date
FROM feed_rows WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL"""
