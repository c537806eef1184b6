"""Each job against its SQL twin, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from retail_bi import jobs
from retail_bi.plans import activity as C
from retail_bi.plans import analytics as A
from retail_bi.plans import arrival as W
from retail_bi.plans import discovery as D
from retail_bi.plans import erasure as ER
from retail_bi.plans import grain as G
from retail_bi.plans import history as H
from retail_bi.plans import incremental as I
from retail_bi.plans import inspection as N
from retail_bi.plans import lineage as LI
from retail_bi.plans import load as L
from retail_bi.plans import monthly as M
from retail_bi.plans import profile as P
from retail_bi.plans import quality as Q
from retail_bi.plans import reports as R
from retail_bi.plans import restatements as RS
from retail_bi.plans import scrubbing as SC
from retail_bi.plans import staging as ST
from retail_bi.plans import stored_tables as TB
from retail_bi.plans import views as V
from retail_bi.plans import withdrawal as WD
from retail_bi.sources import raw_text as T

from .compare import assert_same
from .conftest import duck_for

PAIRS = [
    (jobs.customer_history, H.CUSTOMER_HISTORY_SQL),
    (jobs.withdraw_sender_files, WD.WITHDRAWN_LINES_SQL),
    (jobs.scrub_erased_customers, SC.SCRUBBED_FILES_SQL),
    (jobs.create_warehouse_tables, TB.STORED_TABLES_SQL),
    (jobs.order_line_lineage, LI.ORDER_LINE_LINEAGE_SQL),
    (jobs.active_customers, C.ACTIVE_CUSTOMERS_SQL),
    (jobs.customer_cohorts, C.CUSTOMER_COHORTS_SQL),
    (jobs.discover_column_dependencies, D.COLUMN_DEPENDENCIES_SQL),
    (jobs.sales_restatements, RS.SALES_RESTATEMENTS_SQL),
    (jobs.load_in_monthly_jobs, M.MONTHLY_JOBS_SQL),
    (jobs.stage_feed, ST.STAGE_FEED_SQL),
    (jobs.load_customers, L.LOAD_CUSTOMERS_SQL),
    (jobs.load_orders, L.LOAD_ORDERS_SQL),
    (jobs.load_products, L.LOAD_PRODUCTS_SQL),
    (jobs.load_order_lines, L.LOAD_ORDER_LINES_SQL),
    (jobs.superseded_lines, L.SUPERSEDED_LINES_SQL),
    (jobs.reconcile_counts, L.RECONCILE_COUNTS_SQL),
    (jobs.reconcile_join, L.RECONCILE_JOIN_SQL),
    (jobs.full_dataset, V.FULL_DATASET_SQL),
    (jobs.market_sales, V.MARKET_SALES_SQL),
    (jobs.customer_sales, V.CUSTOMER_SALES_SQL),
    (jobs.product_name_lookup, V.PRODUCT_NAME_LOOKUP_SQL),
    (jobs.product_sales, V.PRODUCT_SALES_SQL),
    (jobs.yearly_sales, R.YEARLY_SALES_SQL),
    (jobs.yearly_sales_by_market, R.YEARLY_SALES_BY_MARKET_SQL),
    (jobs.monthly_sales_by_year, R.MONTHLY_SALES_BY_YEAR_SQL),
    (jobs.monthly_sales_by_market, R.MONTHLY_SALES_BY_MARKET_SQL),
    (jobs.market_monthly_comparison, R.MARKET_MONTHLY_COMPARISON_SQL),
    (jobs.regional_sales, R.REGIONAL_SALES_SQL),
    (jobs.customer_months_by_country, R.CUSTOMER_MONTHS_BY_COUNTRY_SQL),
    (jobs.customer_yearly_sales, R.CUSTOMER_YEARLY_SALES_SQL),
    (jobs.top_customers, R.TOP_CUSTOMERS_SQL),
    (jobs.top_customers_by_name, R.TOP_CUSTOMERS_BY_NAME_SQL),
    (jobs.product_yearly_profit, R.PRODUCT_YEARLY_PROFIT_SQL),
    (jobs.most_profitable_products, R.MOST_PROFITABLE_PRODUCTS_SQL),
    (jobs.least_profitable_products, R.LEAST_PROFITABLE_PRODUCTS_SQL),
    (jobs.negative_profit_by_year, R.NEGATIVE_PROFIT_BY_YEAR_SQL),
    (jobs.profit_scenarios, R.PROFIT_SCENARIOS_SQL),
    (jobs.dependency_report, G.DEPENDENCY_REPORT_SQL),
    (jobs.product_name_conflicts, G.PRODUCT_NAME_CONFLICTS_SQL),
    (jobs.customer_country_changes, G.CUSTOMER_COUNTRY_CHANGES_SQL),
    (jobs.order_country_conflicts, G.ORDER_COUNTRY_CONFLICTS_SQL),
    (jobs.order_priority_conflicts, G.ORDER_PRIORITY_CONFLICTS_SQL),
    (jobs.order_date_conflicts, G.ORDER_DATE_CONFLICTS_SQL),
    (jobs.double_counted_shipping, G.DOUBLE_COUNTED_SHIPPING_SQL),
    (jobs.duplicate_line_keys, G.DUPLICATE_LINE_KEYS_SQL),
    (jobs.discount_conflicts_per_product, G.DISCOUNT_CONFLICTS_PER_PRODUCT_SQL),
    (jobs.null_key_rows, G.NULL_KEY_ROWS_SQL),
    (jobs.string_widths, P.STRING_WIDTHS_SQL),
    (jobs.integer_maxima, P.INTEGER_MAXIMA_SQL),
    (jobs.value_counts, P.VALUE_COUNTS_SQL),
    (jobs.unregistered_file_rows, Q.UNREGISTERED_FILE_ROWS_SQL),
    (jobs.late_order_lines, Q.LATE_ORDER_LINES_SQL),
    (jobs.register_files, I.REGISTER_FILES_SQL),
    (jobs.quarantine_feed_rows, I.QUARANTINE_FEED_ROWS_SQL),
    (jobs.delete_customer_cascade, ER.DELETE_CUSTOMER_CASCADE_SQL),
    (jobs.erasure_request_outcomes, ER.ERASURE_REQUEST_OUTCOMES_SQL),
    (jobs.build_shipments, N.BUILD_SHIPMENTS_SQL),
    (jobs.first_rows_by_order_key, N.FIRST_ROWS_BY_ORDER_KEY_SQL),
    (jobs.yoy_market_growth, A.YOY_MARKET_GROWTH_SQL),
    (jobs.shipping_lead_times, A.SHIPPING_LEAD_TIMES_SQL),
    (jobs.customer_value_summary, A.CUSTOMER_VALUE_SUMMARY_SQL),
    (jobs.category_margin_by_market, A.CATEGORY_MARGIN_BY_MARKET_SQL),
    (jobs.discount_band_profit, A.DISCOUNT_BAND_PROFIT_SQL),
    (jobs.repeat_customer_rate_by_year, A.REPEAT_CUSTOMER_RATE_BY_YEAR_SQL),
    (jobs.frequent_product_pairs, A.FREQUENT_PRODUCT_PAIRS_SQL),
    (jobs.country_sales_rank_within_market, A.COUNTRY_SALES_RANK_WITHIN_MARKET_SQL),
    (jobs.normalize_header_names, T.NORMALIZE_HEADER_NAMES_SQL),
    (jobs.watermarked_daily_sales, W.WATERMARKED_DAILY_SALES_SQL),
    (jobs.running_market_sales_by_file, W.RUNNING_MARKET_SALES_BY_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck_for(data_dir).execute(sql).df())
