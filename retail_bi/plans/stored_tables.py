"""Lasting warehouse tables: declared with types and widths, appended to, found by name.

The tables lie in a folder that outlives the session. A session whose catalog
doesn't know them yet declares them over the same files (``open_tables``). Orders
and order lines are stored by order, in the same number of buckets, so that
joining them moves no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.config import lasting_root, read_text, write_text
from retail_bi.plans.load import WAREHOUSE_CTE
from retail_bi.schemas import FOREIGN_KEYS, STORED_KEYS, STORED_TABLES

#: Order lines that a bucket should hold when the tables are created.
LINES_PER_BUCKET = 2_000_000

REFUSED_ROWS = {"table_name": "string", "row_key": "string", "reasons": "array<string>", "row": "string"}
_BY_ORDER = {"orders", "orders_products"}


def open_tables(spark: SparkSession, database: str, folder: str | None = None, buckets: int = 8) -> int:
    """Create the tables that ``database`` lacks; returns the buckets that orders are stored in.

    The number of buckets is settled when the folder is first used and kept beside
    the tables, since later declarations must repeat it.
    """
    root = folder or f"{lasting_root(spark)}/retail_bi/tables/{database}"
    settled = read_text(spark, f"{root}/_buckets")
    if settled is None:
        write_text(spark, f"{root}/_buckets", str(buckets))
    buckets = int(settled or buckets)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    for name, columns in (STORED_TABLES | {"refused_rows": REFUSED_ROWS}).items():
        declared = ", ".join(f"{column} {kind}" for column, kind in columns.items())
        stored_by = f"CLUSTERED BY (der_order_id) SORTED BY (der_order_id) INTO {buckets} BUCKETS" if name in _BY_ORDER else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({declared}) USING parquet {stored_by} LOCATION '{root}/{name}'")
    return buckets


def append_new(spark: SparkSession, table: str, rows: DataFrame, keys: list[str], buckets: int | None = None) -> None:
    """Append the rows whose ``keys`` the table doesn't hold yet, so that a repeated append adds nothing."""
    stored = spark.table(table)
    new = rows.join(stored.select(*keys), keys, "left_anti").select(*stored.columns)
    if buckets:
        # One file for each bucket instead of one for each task and bucket.
        new = new.repartition(buckets, "der_order_id")
    new.write.insertInto(table)


def judge_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables' declared columns with ``too_wide`` and ``orphaned``: the reasons to refuse a row.

    A row is orphaned if it refers to a refused row. Both are empty for rows to store.
    """
    judged: dict[str, DataFrame] = {}
    for name, columns in STORED_TABLES.items():
        widths = {column: int(kind[8:-1]) for column, kind in columns.items() if kind.startswith("varchar")}
        too_wide = [F.when(F.char_length(column) > width, F.lit(f"{column} is longer than {width}")) for column, width in widths.items()]
        rows, orphaned = tables[name].select(*columns), []
        for child, column, parent, parent_column in FOREIGN_KEYS:
            if child == name:
                reason = F.lit(f"{column} refers to a refused row").alias(f"refused_{parent}")
                refused = judged[parent].filter(_refused()).select(F.col(parent_column).alias(column), reason)
                rows = rows.join(refused, column, "left")
                orphaned.append(F.col(f"refused_{parent}"))
        judged[name] = rows.select(
            *columns,
            F.array_compact(F.array(*too_wide)).alias("too_wide"),
            F.array_compact(F.array(*orphaned)).cast("array<string>").alias("orphaned"),
        )
    return judged


def _refused():
    return (F.size("too_wide") > 0) | (F.size("orphaned") > 0)


def store_load(spark: SparkSession, tables: dict[str, DataFrame], database: str, folder: str | None = None) -> DataFrame:
    """Append a load to the lasting tables and report per table what was offered, refused and is stored.

    ``tables`` carry their final surrogate keys. Refused rows are kept whole in the
    table ``refused_rows`` with all reasons. A load that broke off is finished by
    running it again.
    """
    buckets = open_tables(spark, database, folder, max(8, tables["orders_products"].count() // LINES_PER_BUCKET))
    judged, refusals = judge_rows(tables), []
    for name, rows in judged.items():
        accepted = rows.filter(~_refused())
        append_new(spark, f"`{database}`.{name}", accepted, STORED_KEYS[name], buckets if name in _BY_ORDER else None)
        as_json = lambda columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        refusals.append(
            rows.filter(_refused()).select(
                F.lit(name).alias("table_name"),
                as_json(STORED_KEYS[name]).alias("row_key"),
                F.concat("too_wide", "orphaned").alias("reasons"),
                as_json(STORED_TABLES[name]).alias("row"),
            )
        )
    append_new(spark, f"`{database}`.refused_rows", reduce(DataFrame.unionByName, refusals), ["table_name", "row_key"])

    wide = F.size("too_wide") > 0
    counts = [
        rows.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("offered"),
            F.count_if(wide).alias("too_wide"),
            F.count_if(~wide & (F.size("orphaned") > 0)).alias("orphaned"),
        )
        for name, rows in judged.items()
    ]
    stored = [spark.table(f"`{database}`.{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("stored")) for name in judged]
    return reduce(DataFrame.unionByName, counts).join(reduce(DataFrame.unionByName, stored), "table_name")


# --- DuckDB statement computing the same report, for tests of this module.


def _too_wide_sql(name: str) -> str:
    widths = [(column, kind[8:-1]) for column, kind in STORED_TABLES[name].items() if kind.startswith("varchar")]
    return " OR ".join(f"coalesce(length({column}) > {width}, false)" for column, width in widths)


STORED_TABLES_SQL = f"""WITH {WAREHOUSE_CTE},
c AS (SELECT customer_id, {_too_wide_sql('customers')} AS wide, false AS orphan FROM customers),
o AS (SELECT der_order_id, {_too_wide_sql('orders')} AS wide,
             customer_id IN (SELECT customer_id FROM c WHERE wide) AS orphan FROM orders),
p AS (SELECT der_product_id, {_too_wide_sql('products')} AS wide, false AS orphan FROM products),
l AS (SELECT {_too_wide_sql('orders_products')} AS wide,
             der_order_id IN (SELECT der_order_id FROM o WHERE wide OR orphan)
             OR der_product_id IN (SELECT der_product_id FROM p WHERE wide) AS orphan FROM orders_products),
every AS (
    SELECT 'customers' AS table_name, wide, orphan FROM c UNION ALL SELECT 'orders', wide, orphan FROM o
    UNION ALL SELECT 'products', wide, orphan FROM p UNION ALL SELECT 'orders_products', wide, orphan FROM l
)
SELECT table_name, count(*) AS offered, count(*) FILTER (WHERE wide) AS too_wide,
       count(*) FILTER (WHERE orphan AND NOT wide) AS orphaned,
       count(*) FILTER (WHERE NOT orphan AND NOT wide) AS stored
FROM every GROUP BY table_name"""
