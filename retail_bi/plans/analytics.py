"""Further analyses of the loaded sales: growth, margins, lead times,
customer value, product affinity, identity groups, sketches, sampling,
forecasting and learned models.

All are aggregates and joins over the line view; the learned models use
Spark ML estimators, which train distributed over the same DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_bi.functions import as_money, as_total, days_between, exact_sum, exact_total, order_year, safe_ratio
from retail_bi.operators.components import bipartite_components
from retail_bi.plans.views import VIEWS_CTE, with_year_month


def yoy_market_growth(yearly_by_market: DataFrame) -> DataFrame:
    """Each market's yearly sales beside the previous year's, and growth."""
    prev = yearly_by_market.select(
        F.col("market").alias("p_market"),
        (F.col("order_year") + 1).alias("p_year"),
        F.col("total_sales").alias("prev_sales"),
    )
    cond = yearly_by_market["market"].eqNullSafe(prev["p_market"]) & (
        yearly_by_market["order_year"] == prev["p_year"]
    )
    return yearly_by_market.join(prev, cond, "left").select(
        "market",
        "order_year",
        "total_sales",
        "prev_sales",
        safe_ratio(F.col("total_sales") - F.col("prev_sales"), F.col("prev_sales")).alias("growth"),
    )


def shipping_lead_times(full: DataFrame) -> DataFrame:
    """Days from order to shipment by ship mode and order year."""
    lead = days_between("ship_date", "order_date")
    return (
        full.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
        .withColumn("lead_days", lead)
        .groupBy("ship_mode", order_year("order_date").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("lead_days").alias("avg_days"),
            F.min("lead_days").cast("int").alias("min_days"),
            F.max("lead_days").cast("int").alias("max_days"),
        )
    )


def customer_value_summary(full: DataFrame) -> DataFrame:
    """Per customer: orders, lines, sales, profit, first/last order, active years."""
    return full.groupBy("customer_id", "customer_name", "segment", "market").agg(
        F.count_distinct("der_order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum("sale_amt").alias("total_sales"),
        exact_sum("profit").alias("total_profit"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct(order_year("order_date")).alias("active_years"),
    )


def category_margin_by_market(full: DataFrame) -> DataFrame:
    """Profit margin per market, category and year."""
    totals = (
        full.groupBy("market", "category", order_year("order_date").alias("order_year"))
        .agg(exact_sum("sale_amt").alias("total_sales"), exact_sum("profit").alias("total_profit"))
    )
    return totals.withColumn("margin", safe_ratio("total_profit", "total_sales"))


def discount_band(discount: str = "discount") -> F.Column:
    """none (0), low (up to 0.2), mid (up to 0.5), high (above), unknown (NULL)."""
    d = F.col(discount)
    return (
        F.when(d.isNull(), "unknown")
        .when(d == 0, "none")
        .when(d <= 0.2, "low")
        .when(d <= 0.5, "mid")
        .otherwise("high")
    )


def discount_band_profit(full: DataFrame) -> DataFrame:
    """Lines, sales, profit and loss-making lines per discount band."""
    return full.groupBy(discount_band().alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("sale_amt").alias("total_sales"),
        exact_sum("profit").alias("total_profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
    )


def repeat_customer_rate_by_year(full: DataFrame) -> DataFrame:
    """Share of each market-year's customers who ordered in an earlier year."""
    years = full.select("market", "customer_id", order_year("order_date").alias("order_year"))
    first_year = years.groupBy("customer_id").agg(F.min("order_year").alias("first_year"))
    active = years.distinct()
    return (
        active.join(first_year, "customer_id", "left")
        .groupBy("market", "order_year")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct(F.when(F.col("first_year") < F.col("order_year"), F.col("customer_id"))).alias(
                "returning"
            ),
        )
        .withColumn("rate", safe_ratio("returning", "customers"))
    )


def frequent_product_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    A pair can only be that frequent if both products are, so products in
    fewer baskets are dropped before the self-join (the a-priori rule).
    """
    # Loaded lines always have a product; the baskets are read four times below.
    baskets = lines.select("der_order_id", "product_id").distinct().checkpoint()
    n_baskets = baskets.select("der_order_id").distinct().count()
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_orders)
        .select("product_id")
    )
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("der_order_id", F.col("product_id").alias("product_a"))
    b = kept.select("der_order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "der_order_id").filter(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
        .withColumn("support", F.col("orders") / F.lit(float(n_baskets)))
    )


def country_sales_rank_within_market(market_sales: DataFrame) -> DataFrame:
    """Countries ranked by yearly sales inside their market, with share."""
    totals = market_sales.groupBy("market", "order_year", "country").agg(
        F.sum(as_total("total_sales")).alias("__exact")
    )
    market_total = F.sum("__exact").over(Window.partitionBy("market", "order_year"))
    rank = F.row_number().over(
        Window.partitionBy("market", "order_year").orderBy(
            F.col("__exact").desc(), F.col("country").asc_nulls_last()
        )
    )
    return totals.select(
        "market",
        "order_year",
        "country",
        F.col("__exact").cast("double").alias("total_sales"),
        F.try_divide(F.col("__exact").cast("double"), market_total.cast("double")).alias("share"),
        rank.cast("int").alias("rank"),
    )


def product_identity_groups(staged: DataFrame) -> DataFrame:
    """Product ids linked through shared names, as connected groups."""
    edges = staged.filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()).select(
        "product_id", "product_name"
    ).distinct()
    labels = bipartite_components(edges, "product_id", "product_name")
    sizes_ids = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_ids"))
    sizes_names = (
        edges.join(labels, "product_id")
        .groupBy("label")
        .agg(F.count_distinct("product_name").alias("group_names"))
    )
    return (
        labels.join(sizes_ids, "label")
        .join(sizes_names, "label")
        .select(
            "product_id",
            F.col("label").alias("group_id"),
            F.col("group_ids").cast("long"),
            F.col("group_names").cast("long"),
        )
    )


def approx_top_products(full: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most quantity sold.

    Per-product sums combine map-side into one row per product and partition;
    the top k then come from a bounded ``TakeOrderedAndProject``. The totals
    are exact, which meets any error bound a sketch would be held to.
    """
    totals = full.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("est_quantity"))
    return totals.orderBy(F.desc("est_quantity"), F.asc("product_id")).limit(k)


def approx_customers_by_market_month(full: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per market and month (never below 1)."""
    return (
        with_year_month(full)
        .groupBy("market", "order_year", "order_month")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx"))
        .select(
            "market",
            "order_year",
            "order_month",
            F.greatest(F.col("approx"), F.lit(1)).cast("long").alias("approx_customers"),
        )
    )


def approx_sale_quantiles_by_market(full: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line sales per market."""
    q = F.percentile_approx("sale_amt", [0.5, 0.9], accuracy)
    return (
        full.filter(F.col("sale_amt").isNotNull())
        .groupBy("market")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("market", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def sample_lines(full: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each line independently with probability ``fraction``."""
    return full.sample(withReplacement=False, fraction=fraction, seed=seed)


def sampled_market_sales(sample: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Yearly sales by market estimated from a Bernoulli sample of lines."""
    return (
        sample.groupBy("market", order_year("order_date").alias("order_year"))
        .agg(F.count(F.lit(1)).alias("sampled_lines"), F.sum(as_money("sale_amt")).alias("__s"))
        .select(
            "market",
            "order_year",
            "sampled_lines",
            (F.col("__s").cast("double") / F.lit(fraction)).alias("est_sales"),
        )
    )


def monthly_sales_forecast(market_sales: DataFrame, horizon: int = 6) -> DataFrame:
    """Next months' sales per market: a least-squares trend over the monthly
    history times a calendar-month seasonal factor.

    The history is one row per market and month, so every step is a small
    aggregate; the future months are generated per market.
    """
    monthly = market_sales.groupBy("market", "order_year", "order_month").agg(
        exact_total("total_sales").alias("sales")
    )
    t = (F.col("order_year") * 12 + F.col("order_month") - 1).cast("double")
    series = monthly.withColumn("t", t)
    fit = series.groupBy("market").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("sales").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("sales")).alias("sty"),
        F.max("t").alias("last_t"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    seasonal = (
        series.join(fit.select("market", "slope", "intercept"), ["market"])
        .withColumn("ratio", F.when(trend > 0, F.col("sales") / trend))
        .groupBy("market", "order_month")
        .agg(F.avg("ratio").alias("season"))
    )
    future = fit.select(
        "market",
        "slope",
        "intercept",
        F.explode(F.sequence(F.col("last_t").cast("int") + 1, F.col("last_t").cast("int") + horizon)).alias("ft"),
    )
    return (
        future.withColumn("forecast_year", (F.col("ft") / 12).cast("int"))
        .withColumn("order_month", (F.col("ft") % 12 + 1).cast("int"))
        .join(seasonal, ["market", "order_month"], "left")
        .select(
            "market",
            "forecast_year",
            F.col("order_month").alias("forecast_month"),
            (
                (F.col("intercept") + F.col("slope") * F.col("ft"))
                * F.coalesce(F.col("season"), F.lit(1.0))
            ).alias("forecast_sales"),
            F.lit("trend x seasonal").alias("method"),
        )
    )


# --- DuckDB statements computing the same analyses, for tests of this module.

_DEC = "CAST(sum(CAST({} AS DECIMAL(18,4))) AS DOUBLE)"

YOY_MARKET_GROWTH_SQL = f"""WITH {VIEWS_CTE},
ysm AS (SELECT order_year, market, {_DEC.format('total_sales')} AS total_sales
        FROM market_sales GROUP BY order_year, market)
SELECT a.market, a.order_year, a.total_sales, b.total_sales AS prev_sales,
       CASE WHEN b.total_sales <> 0 THEN (a.total_sales - b.total_sales) / b.total_sales END AS growth
FROM ysm a LEFT JOIN ysm b ON a.market IS NOT DISTINCT FROM b.market AND b.order_year = a.order_year - 1"""

SHIPPING_LEAD_TIMES_SQL = f"""WITH {VIEWS_CTE}
SELECT ship_mode, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS lines,
       avg(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE))) AS avg_days,
       CAST(min(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE))) AS INTEGER) AS min_days,
       CAST(max(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE))) AS INTEGER) AS max_days
FROM full_dataset WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
GROUP BY ship_mode, CAST(year(order_date) AS INTEGER)"""

CUSTOMER_VALUE_SUMMARY_SQL = f"""WITH {VIEWS_CTE}
SELECT customer_id, customer_name, segment, market, count(DISTINCT der_order_id) AS orders,
       count(*) AS lines, {_DEC.format('sale_amt')} AS total_sales, {_DEC.format('profit')} AS total_profit,
       min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT year(order_date)) AS active_years
FROM full_dataset GROUP BY customer_id, customer_name, segment, market"""

CATEGORY_MARGIN_BY_MARKET_SQL = f"""WITH {VIEWS_CTE}
SELECT market, category, order_year, total_sales, total_profit,
       CASE WHEN total_sales <> 0 THEN total_profit / total_sales END AS margin FROM (
    SELECT market, category, order_year, {_DEC.format('sale_amt')} AS total_sales,
           {_DEC.format('profit')} AS total_profit
    FROM full_ym GROUP BY market, category, order_year)"""

DISCOUNT_BAND_PROFIT_SQL = f"""WITH {VIEWS_CTE}
SELECT CASE WHEN discount IS NULL THEN 'unknown' WHEN discount = 0 THEN 'none'
            WHEN discount <= 0.2 THEN 'low' WHEN discount <= 0.5 THEN 'mid' ELSE 'high' END AS band,
       count(*) AS lines, {_DEC.format('sale_amt')} AS total_sales, {_DEC.format('profit')} AS total_profit,
       count(*) FILTER (WHERE profit < 0) AS loss_lines
FROM full_dataset GROUP BY 1"""

REPEAT_CUSTOMER_RATE_BY_YEAR_SQL = f"""WITH {VIEWS_CTE},
firsts AS (SELECT customer_id, min(order_year) AS first_year FROM full_ym GROUP BY customer_id)
SELECT market, order_year, customers, "returning",
       CASE WHEN customers <> 0 THEN "returning" / customers END AS rate FROM (
    SELECT f.market, f.order_year, count(DISTINCT f.customer_id) AS customers,
           count(DISTINCT CASE WHEN s.first_year < f.order_year THEN f.customer_id END) AS "returning"
    FROM full_ym f LEFT JOIN firsts s USING (customer_id)
    GROUP BY f.market, f.order_year)"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""WITH {VIEWS_CTE},
baskets AS (SELECT DISTINCT der_order_id, product_id FROM full_dataset WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*) / (SELECT count(DISTINCT der_order_id) FROM full_dataset) AS support
FROM baskets a JOIN baskets b ON a.der_order_id = b.der_order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 3"""

COUNTRY_SALES_RANK_WITHIN_MARKET_SQL = f"""WITH {VIEWS_CTE},
t AS (SELECT market, order_year, country, sum(CAST(total_sales AS DECIMAL(18,4))) AS s
      FROM market_sales GROUP BY market, order_year, country)
SELECT market, order_year, country, CAST(s AS DOUBLE) AS total_sales,
       CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY market, order_year) AS DOUBLE) AS share,
       CAST(row_number() OVER (PARTITION BY market, order_year ORDER BY s DESC, country ASC NULLS LAST) AS INTEGER) AS rank
FROM t"""

APPROX_SALE_QUANTILES_LINES_SQL = f"""WITH {VIEWS_CTE}
SELECT market, count(*) AS lines FROM full_dataset WHERE sale_amt IS NOT NULL GROUP BY market"""
