"""How monthly sales changed after their month was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_bi.functions import as_money
from retail_bi.operators.latest import row_id_order
from retail_bi.plans.staging import STAGED_LINES_CTE
from retail_bi.schemas import LINE_KEY


def sales_restatements(valid: DataFrame, files: DataFrame, customers: DataFrame, close_days: int = 30) -> DataFrame:
    """Each market's monthly sales as known when the month was closed, and as known now.

    An order month closes ``close_days`` days after the next month's first day; a
    line is known then if its file had arrived. Both winners of a line key, final
    and known at the close, come from one aggregate. ``added_lines`` were unknown
    at the close, ``changed_lines`` had other sales.
    """
    arrived = files.groupBy("file_name").agg(F.min("delivered_at").alias("arrived_at"))
    close = F.timestamp_add("DAY", F.lit(close_days), F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz"))
    winner = F.struct(*row_id_order(), "sales")
    keys = (
        valid.join(arrived, "file_name", "left")
        .groupBy(*LINE_KEY)
        .agg(F.max(winner).alias("final"), F.max(F.when(F.col("arrived_at") < close, winner)).alias("closed"))
        .select("customer_id", "order_date", F.col("final.sales").alias("final"), F.col("closed.sales").alias("closed"), F.isnull("closed").alias("added"))
    )
    total = lambda sales: F.coalesce(F.sum(as_money(sales)).cast("double"), F.lit(0.0))
    return (
        keys.join(customers.select("customer_id", "market"), "customer_id")
        .groupBy("market", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(
            total("closed").alias("closed_sales"),
            total("final").alias("final_sales"),
            F.count_if("added").alias("added_lines"),
            F.count_if(~F.col("added") & ~F.col("final").eqNullSafe(F.col("closed"))).alias("changed_lines"),
        )
    )


# --- DuckDB statement computing the same result, for tests of this module.

SALES_RESTATEMENTS_SQL = f"""WITH {STAGED_LINES_CTE},
known AS (
    SELECT v.*, coalesce(l.first_delivered_at < date_trunc('month', v.order_date) + INTERVAL 1 MONTH + INTERVAL 30 DAY, false) AS in_time
    FROM valid v LEFT JOIN file_log l USING (file_name)
),
line_keys AS (
    SELECT customer_id, order_date, count(*) FILTER (WHERE in_time) = 0 AS added,
           arg_max({{'s': sales}}, (row_id IS NULL, coalesce(row_id, 0), id)).s AS final,
           (arg_max({{'s': sales}}, (row_id IS NULL, coalesce(row_id, 0), id)) FILTER (WHERE in_time)).s AS closed
    FROM known GROUP BY order_id, customer_id, order_date, product_id, product_name
),
markets AS (SELECT customer_id, arg_max({{'m': market}}, id).m AS market FROM valid GROUP BY customer_id)
SELECT market, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       coalesce(CAST(sum(CAST(closed AS DECIMAL(18, 4))) AS DOUBLE), 0) AS closed_sales,
       coalesce(CAST(sum(CAST(final AS DECIMAL(18, 4))) AS DOUBLE), 0) AS final_sales,
       count(*) FILTER (WHERE added) AS added_lines,
       count(*) FILTER (WHERE NOT added AND final IS DISTINCT FROM closed) AS changed_lines
FROM line_keys JOIN markets USING (customer_id) GROUP BY ALL"""
