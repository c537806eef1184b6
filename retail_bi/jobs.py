"""Runnable jobs: one function per report or load, taking (spark, data_dir).

``data_dir`` holds the feed tables as ``<name>.parquet``. Jobs that read the
warehouse load it first (once per input and load timestamp; see
``plans.warehouse``) and then plan their question over the published tables.
Every function returns a lazy DataFrame; nothing is collected here.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from retail_bi.config import DEFAULT_LOAD_TS
from retail_bi.plans import activity as C
from retail_bi.plans import analytics as A
from retail_bi.plans import arrival as W
from retail_bi.plans import erasure as E
from retail_bi.plans import grain as G
from retail_bi.plans import incremental as I
from retail_bi.plans import inspection as N
from retail_bi.plans import load as L
from retail_bi.plans import models as M
from retail_bi.plans import profile as P
from retail_bi.plans import quality as Q
from retail_bi.plans import reports as R
from retail_bi.plans import upserts as U
from retail_bi.plans import views as V
from retail_bi.plans.archive import archive_line_check as _archive_line_check
from retail_bi.plans.discovery import discover_column_dependencies as _discover_column_dependencies
from retail_bi.plans.history import update_history
from retail_bi.plans.lineage import order_line_lineage as _order_line_lineage
from retail_bi.plans.monthly import load_in_monthly_jobs as _load_in_monthly_jobs
from retail_bi.plans.published import publish_views
from retail_bi.plans.restatements import sales_restatements as _sales_restatements
from retail_bi.plans.scrubbing import scrub_erased_customers as _scrub_erased_customers
from retail_bi.plans.staging import file_order, valid_lines
from retail_bi.plans.stored_tables import store_load
from retail_bi.plans.text_deliveries import load_text_deliveries as _load_text_deliveries
from retail_bi.plans.warehouse import load_warehouse, staged_lines
from retail_bi.plans.warehouse import warehouse_full_load as _warehouse_full_load
from retail_bi.plans.withdrawal import withdraw_sender_files as _withdraw_sender_files
from retail_bi.sources import raw_text as T
from retail_bi.sources import tables as S
from retail_bi.sources.text_files import delivered_lines


def _full(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.full_dataset(load_warehouse(spark, data_dir).tables(spark))


def _customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.customer_lines(load_warehouse(spark, data_dir).tables(spark))


def _market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.market_sales(_customer_lines(spark, data_dir))


def _customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.customer_sales(_customer_lines(spark, data_dir))


def _product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.product_sales(_full(spark, data_dir), product_name_lookup(spark, data_dir))


# --- staging and loads


def stage_feed(spark: SparkSession, data_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """The staging table as published by the batch load."""
    return staged_lines(spark, data_dir, load_ts)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_warehouse(spark, data_dir).table(spark, "customers")


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_warehouse(spark, data_dir).table(spark, "orders")


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_warehouse(spark, data_dir).table(spark, "products")


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_warehouse(spark, data_dir).table(spark, "orders_products")


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse_full_load(spark, data_dir)


def superseded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.superseded_lines(valid_lines(stage_feed(spark, data_dir)))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = load_warehouse(spark, data_dir)
    return L.reconcile_counts(wh.valid(spark), wh.tables(spark))


def reconcile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.reconcile_join(load_warehouse(spark, data_dir).tables(spark))


def create_warehouse_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Append the load to the lasting tables of ``database`` and report what is stored.

    By default each load has a database of its own, named after it.
    """
    warehouse = load_warehouse(spark, data_dir)
    return store_load(spark, warehouse.tables(spark), database or f"retail_{warehouse.root.rsplit('/', 1)[-1]}")


def order_line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lines behind each order line, its order, product and customer."""
    warehouse = load_warehouse(spark, data_dir)
    return _order_line_lineage(warehouse.tables(spark), warehouse.staged(spark))


# --- views


def full_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full(spark, data_dir)


def market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _market_sales(spark, data_dir)


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customer_sales(spark, data_dir)


def product_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.product_name_lookup(load_order_lines(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product_sales(spark, data_dir)


def publish_warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the loaded tables and views in the session for ad hoc SQL, and list them with their rows."""
    tables = load_warehouse(spark, data_dir).tables(spark)
    relations = {
        "stg_orders": stage_feed(spark, data_dir),
        **tables,
        "agg_full_dataset": full_dataset(spark, data_dir),
        "agg_market_sales": market_sales(spark, data_dir),
        "agg_customers": customer_sales(spark, data_dir),
        "temp_product_lu": product_name_lookup(spark, data_dir),
        "agg_products": product_sales(spark, data_dir),
    }
    return publish_views(spark, relations)


# --- business questions


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_sales(_market_sales(spark, data_dir))


def yearly_sales_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_sales_by_market(_market_sales(spark, data_dir))


def monthly_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_sales_by_year(_market_sales(spark, data_dir))


def monthly_sales_by_market(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    return R.monthly_sales_by_market(_market_sales(spark, data_dir), year)


def market_monthly_comparison(
    spark: SparkSession, data_dir: str, market: str = "US", years: tuple[int, ...] = (2013, 2014)
) -> DataFrame:
    return R.market_monthly_comparison(_market_sales(spark, data_dir), market, years)


def regional_sales(spark: SparkSession, data_dir: str, market: str = "US") -> DataFrame:
    return R.regional_sales(_market_sales(spark, data_dir), market)


def customer_months_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_months_by_country(_customer_sales(spark, data_dir))


def customer_yearly_sales(spark: SparkSession, data_dir: str, country: str = "United States") -> DataFrame:
    return R.customer_yearly_sales(_customer_sales(spark, data_dir), country)


def top_customers(
    spark: SparkSession, data_dir: str, country: str = "United States", k: int = 5
) -> DataFrame:
    return R.top_customers(customer_yearly_sales(spark, data_dir, country), k)


def top_customers_by_name(
    spark: SparkSession, data_dir: str, country: str = "United States", k: int = 5
) -> DataFrame:
    yearly = customer_yearly_sales(spark, data_dir, country)
    return R.top_customers_by_name(yearly, R.top_customers(yearly, k))


def product_yearly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_yearly_profit(_product_sales(spark, data_dir))


def most_profitable_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return R.most_profitable_products(product_yearly_profit(spark, data_dir), k)


def least_profitable_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return R.least_profitable_products(product_yearly_profit(spark, data_dir), k)


def negative_profit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.negative_profit_by_year(_product_sales(spark, data_dir))


def profit_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.profit_scenarios(_product_sales(spark, data_dir))


# --- grain discovery


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_lines(spark, data_dir)


def dependency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.dependency_report(_staged(spark, data_dir), _full(spark, data_dir))


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.product_name_conflicts(_staged(spark, data_dir))


def customer_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.customer_country_changes(_staged(spark, data_dir))


def order_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.order_country_conflicts(_staged(spark, data_dir))


def order_priority_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.order_priority_conflicts(_staged(spark, data_dir))


def order_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.order_date_conflicts(_staged(spark, data_dir))


def double_counted_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.double_counted_shipping(_staged(spark, data_dir))


def duplicate_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.duplicate_line_keys(_staged(spark, data_dir))


def discount_conflicts_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.discount_conflicts_per_product(_full(spark, data_dir))


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.null_key_rows(S.feed_rows(spark, data_dir))


def discover_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the feed determine which others, for all pairs."""
    return _discover_column_dependencies(S.feed_rows(spark, data_dir))


# --- profiling


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_profile(S.feed_rows(spark, data_dir))


def string_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.string_widths(S.feed_rows(spark, data_dir))


def integer_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.integer_maxima(S.feed_rows(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(S.feed_rows(spark, data_dir))


def discount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.discount_range(load_order_lines(spark, data_dir))


# --- quality


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.staged_width_violations(_staged(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.not_null_violations(_staged(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.constraint_report(load_warehouse(spark, data_dir).tables(spark))


def unregistered_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unregistered_file_rows(S.feed_rows(spark, data_dir), S.feed_files(spark, data_dir))


def late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_order_lines(S.feed_rows(spark, data_dir), S.feed_files(spark, data_dir))


def file_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.file_delivery_check(
        S.feed_files(spark, data_dir), S.feed_rows(spark, data_dir), S.feed_text(spark, data_dir)
    )


def daily_delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.daily_delivery_volume(
        S.feed_files(spark, data_dir), S.feed_rows(spark, data_dir), S.feed_text(spark, data_dir)
    )


def file_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.file_delivery_history(
        S.feed_files(spark, data_dir), S.feed_rows(spark, data_dir), S.feed_text(spark, data_dir)
    )


# --- incremental loads, registry, quarantine, erasure


def _upserted(spark: SparkSession, data_dir: str, name: str, *needed: str) -> DataFrame:
    """Table ``name`` of the earlier half of the files with the later half merged in."""
    table = U.TABLES[name]
    surrogate = [table.surrogate] if table.surrogate else []
    tables = U.upsert_later_files(spark, _staged(spark, data_dir), I.new_run_folder(spark, "upserts"), [*needed, name])
    return tables[name].select(*surrogate, *table.keys, *table.values, "inserted_at", "updated_at")


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upserted(spark, data_dir, "customers")


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upserted(spark, data_dir, "orders")


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upserted(spark, data_dir, "products")


def upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upserted(spark, data_dir, "orders_products", "orders", "products")


def upsert_replay(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the same files twice and report what the second merge changed: nothing, if all is well."""
    return U.upsert_replay(spark, _staged(spark, data_dir), folder or I.new_run_folder(spark, "upserts"))


def load_text_deliveries(
    spark: SparkSession, data_dir: str, text_files: str | None = None, folder: str | None = None
) -> DataFrame:
    """Merge the files delivered as text into the loaded tables.

    Their lines come from the files at ``text_files``, or else from ``feed_text``.
    """
    text = delivered_lines(spark, text_files) if text_files else S.feed_text(spark, data_dir)
    target = folder or I.new_run_folder(spark, "text-deliveries")
    return _load_text_deliveries(spark, S.feed_rows(spark, data_dir), S.feed_files(spark, data_dir), text, target)


def load_in_monthly_jobs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the history month by month into ``store`` and report what each job inserted and updated."""
    target = store or I.new_run_folder(spark, "monthly-jobs")
    return _load_in_monthly_jobs(spark, _staged(spark, data_dir), S.feed_files(spark, data_dir), target)


def register_files(
    spark: SparkSession, data_dir: str, registry: str | None = None, load_ts: _dt.datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Register the feed's files in ``registry`` (a fresh one by default)."""
    files = file_order(
        S.feed_files(spark, data_dir), S.feed_rows(spark, data_dir), S.feed_text(spark, data_dir)
    )
    target = registry or f"{I.new_run_folder(spark, 'registry')}/files"
    return I.register_files(spark, files, target, load_ts)


def quarantine_feed_rows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the error table of lines missing a key column and return it."""
    target = folder or I.new_run_folder(spark, "quarantine")
    return I.write_quarantine(spark, S.feed_rows(spark, data_dir), target)


def delete_customer_cascade(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    tables = load_warehouse(spark, data_dir).tables(spark)
    target = folder or I.new_run_folder(spark, "erased")
    return E.write_reduced(spark, tables, E.cascade_delete(tables, S.erasure_requests(spark, data_dir)), target)


def remove_orders_and_products(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the tables without the orders and products asked to be removed, and report what remains."""
    tables = load_warehouse(spark, data_dir).tables(spark)
    reduced = E.without_orders_and_products(tables, S.read_table(spark, data_dir, "removal_requests"))
    return E.write_reduced(spark, tables, reduced, folder or I.new_run_folder(spark, "removed"))


def erasure_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_warehouse(spark, data_dir).tables(spark)
    return E.erasure_request_outcomes(tables, S.erasure_requests(spark, data_dir))


def scrub_erased_customers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the delivered files without the lines of erased customers, typed and raw, and count them by file."""
    raw = {name: S.read_table(spark, data_dir, name) for name in ("feed_text", "feed_archive")}
    typed = {"feed_rows": S.feed_rows(spark, data_dir)}
    return _scrub_erased_customers(spark, typed, raw, S.erasure_requests(spark, data_dir), folder or I.new_run_folder(spark, "scrubbed"))


def withdraw_sender_files(
    spark: SparkSession, data_dir: str, sender: str = "store-pos", folder: str | None = None
) -> DataFrame:
    """Take a faulty sender's files out of the loaded tables and list the order lines that this changes."""
    warehouse, files = load_warehouse(spark, data_dir), S.feed_files(spark, data_dir)
    target = folder or I.new_run_folder(spark, "withdrawn")
    # A new registry numbers the loaded files as staging does.
    registry = I.register_files(spark, file_order(files, warehouse.staged(spark)), f"{target}/registry")
    return _withdraw_sender_files(spark, warehouse.tables(spark), warehouse.valid(spark), registry, files, sender, target)


def customer_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every version of each customer's name, segment and market; files new to ``folder`` are added to it."""
    valid = valid_lines(_staged(spark, data_dir))
    return update_history(spark, valid, S.feed_files(spark, data_dir), folder or I.new_run_folder(spark, "customer-history"))


def build_shipments(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the shipments table and return it."""
    shipments = N.build_shipments(valid_lines(_staged(spark, data_dir)))
    path = f"{folder or I.new_run_folder(spark, 'shipments')}/shipments"
    shipments.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return N.preview_rows(_staged(spark, data_dir), n)


def first_rows_by_order_key(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return N.first_rows_by_order_key(_staged(spark, data_dir), n)


# --- further analyses


def yoy_market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.yoy_market_growth(yearly_sales_by_market(spark, data_dir))


def sales_restatements(spark: SparkSession, data_dir: str, close_days: int = 30) -> DataFrame:
    """Monthly sales by market as known at the month's close and now."""
    warehouse = load_warehouse(spark, data_dir)
    return _sales_restatements(warehouse.valid(spark), S.feed_files(spark, data_dir), warehouse.table(spark, "customers"), close_days)


def active_customers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each market's distinct customers over the trailing month, quarter and year, and to date."""
    monthly = f"{folder or I.new_run_folder(spark, 'activity')}/monthly_customers"
    C.monthly_customers(load_warehouse(spark, data_dir).tables(spark)).write.mode("overwrite").parquet(monthly)
    return C.active_customers(spark.read.parquet(monthly))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each month of first order come back later, and for how much."""
    return C.customer_cohorts(_customer_lines(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.shipping_lead_times(load_order_lines(spark, data_dir))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_value_summary(_customer_lines(spark, data_dir))


def category_margin_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_margin_by_market(_full(spark, data_dir))


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.discount_band_profit(load_order_lines(spark, data_dir))


def repeat_customer_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.repeat_customer_rate_by_year(_customer_lines(spark, data_dir))


def frequent_product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    return A.frequent_product_pairs(load_order_lines(spark, data_dir), min_orders)


def country_sales_rank_within_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.country_sales_rank_within_market(_market_sales(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.product_identity_groups(_staged(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return A.approx_top_products(load_order_lines(spark, data_dir), k)


def approx_customers_by_market_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_customers_by_market_month(_customer_lines(spark, data_dir))


def approx_sale_quantiles_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_sale_quantiles_by_market(_customer_lines(spark, data_dir))


def sampled_market_sales(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, folder: str | None = None
) -> DataFrame:
    """Sample the loaded lines, keep the sample for reuse, estimate sales."""
    path = f"{folder or I.new_run_folder(spark, 'samples')}/lines_sample"
    A.sample_lines(_full(spark, data_dir), fraction).write.mode("overwrite").parquet(path)
    return A.sampled_market_sales(spark.read.parquet(path), fraction)


def monthly_sales_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    return A.monthly_sales_forecast(_market_sales(spark, data_dir), horizon)


def loss_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.loss_line_classifier(_full(spark, data_dir))


def customer_segment_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return M.customer_segment_clusters(_customer_lines(spark, data_dir), k)


# --- raw feed text

PARSED_COLUMNS = [
    "file_name",
    "line_no",
    "ok",
    "error",
    "category",
    "customer_id",
    "discount",
    "order_date",
    "order_id",
    "product_id",
    "product_name",
    "quantity",
    "row_id",
    "sales",
]


def parse_feed_text(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return T.parse_lines(S.feed_text(spark, data_dir), strict).select(*PARSED_COLUMNS)


def archive_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines on which the typed feed and its archived text disagree."""
    return _archive_line_check(S.read_table(spark, data_dir, "feed_archive"), S.feed_rows(spark, data_dir))


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.header_names(S.feed_text(spark, data_dir))


def feed_type_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of each raw column fit each candidate type, and one that doesn't."""
    return T.type_fit(S.feed_text(spark, data_dir))


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.infer_schema(S.feed_text(spark, data_dir))


# --- results in file arrival order


def watermarked_daily_sales(spark: SparkSession, data_dir: str, delay_days: int = 30) -> DataFrame:
    return W.watermarked_daily_sales(_staged(spark, data_dir), delay_days)


def running_market_sales_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.running_market_sales_by_file(_staged(spark, data_dir))
