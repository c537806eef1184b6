"""Trace loaded rows back to the delivered lines that their values came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_bi.operators.lookup import lookup
from retail_bi.plans.load import WAREHOUSE_CTE
from retail_bi.schemas import LINE_KEY, ORDER_KEY, PRODUCT_KEY


#: Lines are looked up by stretches of 4,096 positions.
_STRETCH_BITS = 12


def _stretch(position: str):
    return F.shiftright(position, _STRETCH_BITS).alias("stretch")


def line_offsets(staged: DataFrame) -> DataFrame:
    """For each file and stretch of positions, what to add to a position to get its line number.

    The offset is NULL where the stretch has gaps in its line numbers, so that no one number does.
    """
    offset = F.col("line_no") - F.col("id")
    even = (F.min(offset) == F.max(offset)) & (F.count("line_no") == F.count(F.lit(1)))
    return staged.groupBy("file_id", "file_name", _stretch("id")).agg(F.when(even, F.min(offset)).alias("offset"))


def order_line_lineage(tables: dict[str, DataFrame], staged: DataFrame) -> DataFrame:
    """For each order line, the file and line behind its measures, order, product and customer.

    Line numbers follow from positions where a file has no gaps, so only rows from
    stretches with gaps are joined to staged lines. The tables then meet by their
    numbers: keys come from orders and products, and file names are added last.
    """
    offsets = lookup(line_offsets(staged))
    gaps = offsets.filter(F.col("offset").isNull()).select("file_id", "stretch")
    files = lookup(offsets.select("file_id", "file_name").distinct())
    uneven = None
    if not gaps.isEmpty():
        uneven = staged.select("file_id", _stretch("id"), F.col("id").alias("record_id"), "line_no").join(gaps, ["file_id", "stretch"]).select("record_id", "line_no")

    def located(table: str, name: str, *columns: str) -> DataFrame:
        rows = tables[table].select("record_id", "file_id", _stretch("record_id"), *columns)
        rows = rows.join(offsets.drop("file_name"), ["file_id", "stretch"])
        kept = [*columns, F.col("file_id").alias(f"{name}_file_id")]
        found = rows.filter(F.col("offset").isNotNull()).select(*kept, (F.col("record_id") + F.col("offset")).alias(f"{name}_line"))
        if uneven is None:
            return found
        return found.unionByName(rows.filter(F.col("offset").isNull()).join(uneven, "record_id").select(*kept, F.col("line_no").alias(f"{name}_line")))

    lineage = (
        located("orders_products", "measures", "der_order_id", "der_product_id")
        .join(located("orders", "order", "der_order_id", *ORDER_KEY).join(located("customers", "customer", "customer_id"), "customer_id"), "der_order_id")
        .join(located("products", "product", "der_product_id", *PRODUCT_KEY), "der_product_id")
    )
    roles = ("measures", "order", "product", "customer")
    for name in roles:
        lineage = lineage.join(files.select(F.col("file_id").alias(f"{name}_file_id"), F.col("file_name").alias(f"{name}_file")), f"{name}_file_id")
    return lineage.select(*LINE_KEY, *[f"{name}_{part}" for name in roles for part in ("file", "line")])


# --- DuckDB statement computing the same result, for tests of this module.

ORDER_LINE_LINEAGE_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT l.order_id, l.customer_id, l.order_date, l.product_id, l.product_name,
       m.file_name AS measures_file, m.line_no AS measures_line, so.file_name AS order_file, so.line_no AS order_line,
       sp.file_name AS product_file, sp.line_no AS product_line, sc.file_name AS customer_file, sc.line_no AS customer_line
FROM orders_products l JOIN valid m ON m.id = l.record_id
JOIN orders o USING (der_order_id) JOIN valid so ON so.id = o.record_id
JOIN products p USING (der_product_id) JOIN valid sp ON sp.id = p.record_id
JOIN customers c ON c.customer_id = l.customer_id JOIN valid sc ON sc.id = c.record_id"""
