"""Merging batches of files into stored tables, removals, deliveries and published views."""

from __future__ import annotations

import pytest

from retail_bi import jobs
from retail_bi.plans import erasure, quality

from .compare import assert_same
from .conftest import duck_for

SAME_AS_LOAD = [
    (jobs.upsert_customers, jobs.load_customers, "customers"),
    (jobs.upsert_orders, jobs.load_orders, "orders"),
    (jobs.upsert_products, jobs.load_products, "products"),
    (jobs.upsert_order_lines, jobs.load_order_lines, "orders_products"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_a_batch_again_changes_nothing(spark, data_root, folder):
    expected = {r.table_name: r.expected for r in jobs.reconcile_counts(spark, f"{data_root}/{folder}").collect()}
    for row in jobs.upsert_replay(spark, f"{data_root}/{folder}").collect():
        assert 0 < row.target_rows <= row.merged_rows
        assert row.merged_rows == row.replayed_rows == expected[row.table_name]
        assert row.changed_rows == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.remove_orders_and_products, erasure.REMOVE_ORDERS_AND_PRODUCTS_SQL),
        (jobs.file_delivery_history, quality.FILE_DELIVERY_HISTORY_SQL),
    ],
    ids=["removals", "deliveries"],
)
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck_for(data_dir).execute(sql).df())


def test_published_views_answer_sql_and_leave_other_names_alone(spark, odd_dir):
    spark.range(3).createOrReplaceTempView("customers")
    try:
        first = jobs.publish_warehouse_views(spark, odd_dir).collect()
        assert sorted(first) == sorted(jobs.publish_warehouse_views(spark, odd_dir).collect())
        assert spark.table("customers").count() == 3
        counts = {r.name: r.row_count for r in first}
        assert counts["customers"] == spark.sql("SELECT customer_id FROM retail_customers").count()
        assert counts["agg_market_sales"] == jobs.market_sales(spark, odd_dir).count()
        assert spark.sql("SELECT sum(quantity) FROM agg_full_dataset").first()[0] > 0
    finally:
        spark.catalog.dropTempView("customers")


def test_customer_totals_are_combined_before_they_are_shuffled(spark, small_dir):
    """With one customer in a tenth of the lines, lines must not meet by customer."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.customer_sales(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    total = plan.index("HashAggregate")
    assert "Exchange" in plan[total : plan.index("HashAggregate", total + 1)]
