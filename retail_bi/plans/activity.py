"""Which customers are active when: exact counts over any period, and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_bi.functions import as_money
from retail_bi.operators.sequence import with_partition_sequence_id
from retail_bi.plans.views import VIEWS_CTE, customer_orders


def _month_number(ts: str = "order_date"):
    return F.year(ts) * 12 + F.month(ts) - 1


def monthly_customers(tables: dict[str, DataFrame]) -> DataFrame:
    """The customers of each market and month, as bitmaps that combine to exact counts of any period.

    Customers are numbered; a row holds one market's customers of one month within
    one ``block`` of 32,768 numbers. Each order has an order line, so the orders
    alone tell who was active.
    """
    numbered = with_partition_sequence_id(tables["customers"].select("customer_id"), "number")
    active = (
        customer_orders(tables)
        .select("market", _month_number().alias("month"), "customer_id")
        .distinct()
        .join(numbered, "customer_id")
    )
    return active.groupBy("market", "month", F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers")
    )


def active_customers(monthly: DataFrame) -> DataFrame:
    """Distinct customers per market in each month, the 3 and 12 months ending with it, and to date.

    Reads only the stored ``monthly_customers``. Months without orders have no row
    but count as calendar months.
    """
    market = F.col("market").eqNullSafe
    months = monthly.select("market", "month").distinct()
    blocks = monthly.select(F.col("market").alias("__market"), "block").distinct()
    # A block without a customer in a month still counts for the months before it.
    grid = months.join(blocks, market(F.col("__market"))).drop("__market")
    stored = monthly.select(F.col("market").alias("__market"), F.col("month").alias("__month"), F.col("block").alias("__block"), "customers")
    here = market(F.col("__market")) & (F.col("month") == F.col("__month")) & (F.col("block") == F.col("__block"))
    window = Window.partitionBy("market", "block").orderBy("month")
    periods = {
        "customers_1m": window.rangeBetween(0, 0),
        "customers_3m": window.rangeBetween(-2, 0),
        "customers_12m": window.rangeBetween(-11, 0),
        "customers_to_date": window.rangeBetween(Window.unboundedPreceding, 0),
    }
    counted = grid.join(stored, here, "left").select(
        "market", "month", *[F.bitmap_count(F.bitmap_or_agg("customers").over(period)).alias(name) for name, period in periods.items()]
    )
    return (
        counted.groupBy("market", "month")
        .agg(*[F.sum(name).cast("long").alias(name) for name in periods])
        .select(
            "market",
            F.floor(F.col("month") / 12).cast("int").alias("order_year"),
            (F.col("month") % 12 + 1).cast("int").alias("order_month"),
            *periods,
        )
    )


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by market and month of first order: who orders again in later months, and for how much.

    Lines are summed to one row per customer and month first, so that the first
    month is sought among few rows even for a customer with very many lines.
    """
    months = lines.groupBy("market", "customer_id", _month_number().alias("month")).agg(F.sum(as_money("sale_amt")).alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (
        months.withColumn("cohort", first)
        .groupBy("market", "cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").cast("double").alias("total_sales"))
    )
    # All customers of a cohort are active in its first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("market", "cohort"))
    return cohorts.withColumn("cohort_customers", everyone).select(
        "market",
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        "total_sales",
    )


# --- DuckDB statements computing the same results, for tests of this module.

_CUSTOMER_MONTHS = f"""{VIEWS_CTE},
lines AS (SELECT market, customer_id, order_year * 12 + order_month - 1 AS month, sale_amt FROM full_ym)"""

ACTIVE_CUSTOMERS_SQL = f"""WITH {_CUSTOMER_MONTHS},
active AS (SELECT DISTINCT market, customer_id, month FROM lines)
SELECT m.market, CAST(m.month // 12 AS INTEGER) AS order_year, CAST(m.month % 12 + 1 AS INTEGER) AS order_month,
       count(DISTINCT a.customer_id) FILTER (WHERE a.month = m.month) AS customers_1m,
       count(DISTINCT a.customer_id) FILTER (WHERE a.month > m.month - 3) AS customers_3m,
       count(DISTINCT a.customer_id) FILTER (WHERE a.month > m.month - 12) AS customers_12m,
       count(DISTINCT a.customer_id) AS customers_to_date
FROM (SELECT DISTINCT market, month FROM active) m
JOIN active a ON a.market IS NOT DISTINCT FROM m.market AND a.month <= m.month
GROUP BY m.market, m.month"""

CUSTOMER_COHORTS_SQL = f"""WITH {_CUSTOMER_MONTHS},
cohorts AS (SELECT customer_id, any_value(market) AS market, min(month) AS cohort FROM lines GROUP BY customer_id),
sizes AS (SELECT market, cohort, count(*) AS cohort_customers FROM cohorts GROUP BY market, cohort)
SELECT s.market, make_date(s.cohort // 12, s.cohort % 12 + 1, 1) AS cohort_month,
       CAST(l.month - s.cohort AS INTEGER) AS months_since, s.cohort_customers,
       count(DISTINCT l.customer_id) AS active_customers,
       count(DISTINCT l.customer_id) / s.cohort_customers AS retention,
       CAST(sum(CAST(l.sale_amt AS DECIMAL(18,4))) AS DOUBLE) AS total_sales
FROM lines l JOIN cohorts c USING (customer_id)
JOIN sizes s ON s.market IS NOT DISTINCT FROM c.market AND s.cohort = c.cohort
GROUP BY s.market, s.cohort, l.month, s.cohort_customers"""
