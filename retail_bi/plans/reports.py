"""Business questions over the views: sales by time, market and customer,
and profit by product.

Each function returns the table a chart would plot. Parameters (year,
market, country, k) default to the original analysis' choices. Rollups of
the monthly views sum their exact totals again, so a yearly figure equals
the sum of its loaded lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_bi.functions import exact_total, month_abbr
from retail_bi.operators.topk import top_k_per_group
from retail_bi.plans.views import VIEWS_CTE


def _reaggregate(df: DataFrame, keys: list[str], measure: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(exact_total(measure).alias(name))


def yearly_sales(market_sales: DataFrame) -> DataFrame:
    return _reaggregate(market_sales, ["order_year"], "total_sales", "total_sales")


def yearly_sales_by_market(market_sales: DataFrame) -> DataFrame:
    return _reaggregate(market_sales, ["order_year", "market"], "total_sales", "total_sales")


def monthly_sales_by_year(market_sales: DataFrame) -> DataFrame:
    """Sales per year and month; sort on order_month for calendar order."""
    return (
        _reaggregate(market_sales, ["order_year", "order_month"], "total_sales", "total_sales")
        .withColumn("order_month_word", month_abbr("order_month"))
        .select("order_year", "order_month", "order_month_word", "total_sales")
    )


def monthly_sales_by_market(market_sales: DataFrame, year: int = 2014) -> DataFrame:
    return (
        _reaggregate(
            market_sales.filter(F.col("order_year") == year),
            ["market", "order_month"],
            "total_sales",
            "total_sales",
        )
        .withColumn("order_month_word", month_abbr("order_month"))
        .select("market", "order_month", "order_month_word", "total_sales")
    )


def market_monthly_comparison(
    market_sales: DataFrame, market: str = "US", years: Sequence[int] = (2013, 2014)
) -> DataFrame:
    rows = market_sales.filter((F.col("market") == market) & F.col("order_year").isin(list(years)))
    return monthly_sales_by_year(rows)


def regional_sales(market_sales: DataFrame, market: str = "US") -> DataFrame:
    return _reaggregate(
        market_sales.filter(F.col("market") == market),
        ["order_year", "region"],
        "total_sales",
        "total_sales",
    )


def customer_months_by_country(customer_sales: DataFrame) -> DataFrame:
    """customer_sales rows per non-NULL country, largest first."""
    return (
        customer_sales.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("customer_months"))
        .orderBy(F.desc("customer_months"), F.asc("country"))
    )


def customer_yearly_sales(
    customer_sales: DataFrame, country: str = "United States"
) -> DataFrame:
    """Yearly sales per customer in one country; customers never merged by name."""
    return (
        customer_sales.filter(F.col("country") == country)
        .groupBy("order_year", "customer_id", "customer_name")
        .agg(exact_total("total_sales").alias("total_sales"))
    )


def top_customers(yearly: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the highest sales per year (ties by id)."""
    ranked = top_k_per_group(
        yearly,
        ["order_year"],
        [F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc()],
        k,
    )
    return ranked.select(
        "order_year",
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "customer_name",
        "total_sales",
    )


def top_customers_by_name(yearly: DataFrame, top: DataFrame) -> DataFrame:
    """Every customer whose name equals a top customer's name that year."""
    names = top.select("order_year", "customer_name").filter(F.col("customer_name").isNotNull())
    tops = top.select("order_year", "customer_id", F.lit(True).alias("is_top"))
    return (
        yearly.join(names.distinct(), ["order_year", "customer_name"], "left_semi")
        .join(tops, ["order_year", "customer_id"], "left")
        .select(
            "order_year",
            "customer_id",
            "customer_name",
            "total_sales",
            F.coalesce("is_top", F.lit(False)).alias("is_top"),
        )
    )


def product_yearly_profit(product_sales: DataFrame) -> DataFrame:
    return _reaggregate(
        product_sales, ["order_year", "product_id", "product_name"], "total_profit", "total_profit"
    )


def _profit_rank(yearly: DataFrame, k: int, descending: bool) -> DataFrame:
    profit = F.col("total_profit")
    ranked = top_k_per_group(
        yearly.filter(profit.isNotNull()),
        ["order_year"],
        [profit.desc() if descending else profit.asc(), F.col("product_id").asc()],
        k,
    )
    return ranked.select(
        "order_year",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_name",
        "total_profit",
    )


def most_profitable_products(yearly: DataFrame, k: int = 5) -> DataFrame:
    return _profit_rank(yearly, k, descending=True)


def least_profitable_products(yearly: DataFrame, k: int = 5) -> DataFrame:
    return _profit_rank(yearly, k, descending=False)


def negative_profit_by_year(product_sales: DataFrame) -> DataFrame:
    """Yearly sum of the product-month profits below zero."""
    return _reaggregate(
        product_sales.filter(F.col("total_profit") < 0),
        ["order_year"],
        "total_profit",
        "negative_profit",
    )


def profit_scenarios(product_sales: DataFrame) -> DataFrame:
    """Yearly profit over all product-months and over profitable ones only."""
    profit = F.col("total_profit")
    totals = product_sales.groupBy("order_year").agg(
        exact_total(profit).alias("every"), exact_total(F.when(profit > 0, profit)).alias("positive")
    )
    scenario = lambda only, total: F.struct(F.lit(only).alias("positive_profit_only"), F.col(total).alias("total_profit"))
    return totals.select("order_year", F.inline(F.array(scenario(False, "every"), scenario(True, "positive")))).filter(
        # A year without any profitable product-month has no such row.
        ~F.col("positive_profit_only") | F.col("total_profit").isNotNull()
    )


# --- DuckDB statements computing the same reports, for tests of this module.

_DEC = "CAST(sum(CAST({} AS DECIMAL(18,4))) AS DOUBLE)"
_MONTH_WORD = "strftime(make_date(2000, order_month, 1), '%b')"

YEARLY_SALES_SQL = f"""WITH {VIEWS_CTE}
SELECT order_year, {_DEC.format('total_sales')} AS total_sales FROM market_sales GROUP BY order_year"""

YEARLY_SALES_BY_MARKET_SQL = f"""WITH {VIEWS_CTE}
SELECT order_year, market, {_DEC.format('total_sales')} AS total_sales
FROM market_sales GROUP BY order_year, market"""

MONTHLY_SALES_BY_YEAR_SQL = f"""WITH {VIEWS_CTE}
SELECT order_year, order_month, {_MONTH_WORD} AS order_month_word, total_sales FROM (
    SELECT order_year, order_month, {_DEC.format('total_sales')} AS total_sales
    FROM market_sales GROUP BY order_year, order_month)"""

MONTHLY_SALES_BY_MARKET_SQL = f"""WITH {VIEWS_CTE}
SELECT market, order_month, {_MONTH_WORD} AS order_month_word, total_sales FROM (
    SELECT market, order_month, {_DEC.format('total_sales')} AS total_sales
    FROM market_sales WHERE order_year = 2014 GROUP BY market, order_month)"""

MARKET_MONTHLY_COMPARISON_SQL = f"""WITH {VIEWS_CTE}
SELECT order_year, order_month, {_MONTH_WORD} AS order_month_word, total_sales FROM (
    SELECT order_year, order_month, {_DEC.format('total_sales')} AS total_sales
    FROM market_sales WHERE market = 'US' AND order_year IN (2013, 2014)
    GROUP BY order_year, order_month)"""

REGIONAL_SALES_SQL = f"""WITH {VIEWS_CTE}
SELECT order_year, region, {_DEC.format('total_sales')} AS total_sales
FROM market_sales WHERE market = 'US' GROUP BY order_year, region"""

CUSTOMER_MONTHS_BY_COUNTRY_SQL = f"""WITH {VIEWS_CTE}
SELECT country, count(*) AS customer_months FROM customer_sales
WHERE country IS NOT NULL GROUP BY country"""

_CUSTOMER_YEARLY_CTE = f"""{VIEWS_CTE},
customer_yearly AS (
    SELECT order_year, customer_id, any_value(customer_name) AS customer_name,
           {_DEC.format('total_sales')} AS total_sales
    FROM customer_sales WHERE country = 'United States' GROUP BY order_year, customer_id
),
top_customers AS (
    SELECT * FROM (
        SELECT order_year, CAST(row_number() OVER (PARTITION BY order_year
                   ORDER BY total_sales DESC, customer_id) AS INTEGER) AS rank,
               customer_id, customer_name, total_sales
        FROM customer_yearly) WHERE rank <= 5
)"""

CUSTOMER_YEARLY_SALES_SQL = f"WITH {_CUSTOMER_YEARLY_CTE}\nSELECT * FROM customer_yearly"
TOP_CUSTOMERS_SQL = f"WITH {_CUSTOMER_YEARLY_CTE}\nSELECT * FROM top_customers"
TOP_CUSTOMERS_BY_NAME_SQL = f"""WITH {_CUSTOMER_YEARLY_CTE}
SELECT y.order_year, y.customer_id, y.customer_name, y.total_sales,
       y.customer_id IN (SELECT customer_id FROM top_customers t WHERE t.order_year = y.order_year) AS is_top
FROM customer_yearly y
WHERE EXISTS (SELECT 1 FROM top_customers t
              WHERE t.order_year = y.order_year AND t.customer_name = y.customer_name)"""

_PRODUCT_YEARLY_CTE = f"""{VIEWS_CTE},
product_yearly AS (
    SELECT order_year, product_id, product_name, {_DEC.format('total_profit')} AS total_profit
    FROM product_sales GROUP BY order_year, product_id, product_name
)"""

PRODUCT_YEARLY_PROFIT_SQL = f"WITH {_PRODUCT_YEARLY_CTE}\nSELECT * FROM product_yearly"
MOST_PROFITABLE_PRODUCTS_SQL = f"""WITH {_PRODUCT_YEARLY_CTE}
SELECT * FROM (
    SELECT order_year, CAST(row_number() OVER (PARTITION BY order_year
               ORDER BY total_profit DESC, product_id) AS INTEGER) AS rank,
           product_id, product_name, total_profit
    FROM product_yearly WHERE total_profit IS NOT NULL) WHERE rank <= 5"""
LEAST_PROFITABLE_PRODUCTS_SQL = f"""WITH {_PRODUCT_YEARLY_CTE}
SELECT * FROM (
    SELECT order_year, CAST(row_number() OVER (PARTITION BY order_year
               ORDER BY total_profit ASC, product_id) AS INTEGER) AS rank,
           product_id, product_name, total_profit
    FROM product_yearly WHERE total_profit IS NOT NULL) WHERE rank <= 5"""

NEGATIVE_PROFIT_BY_YEAR_SQL = f"""WITH {VIEWS_CTE}
SELECT order_year, {_DEC.format('total_profit')} AS negative_profit
FROM product_sales WHERE total_profit < 0 GROUP BY order_year"""

PROFIT_SCENARIOS_SQL = f"""WITH {VIEWS_CTE}
SELECT order_year, false AS positive_profit_only, {_DEC.format('total_profit')} AS total_profit
FROM product_sales GROUP BY order_year
UNION ALL
SELECT order_year, true, {_DEC.format('total_profit')}
FROM product_sales WHERE total_profit > 0 GROUP BY order_year"""
