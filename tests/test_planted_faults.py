"""Quality checks on tables with one planted fault of each kind, and reports without an SQL twin."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_bi import jobs
from retail_bi.config import path_exists, write_text
from retail_bi.operators.constraints import foreign_key_orphans, null_counts, unique_key_violations, width_violations
from retail_bi.plans.profile import column_profile, discount_range
from retail_bi.plans.quality import constraint_report
from retail_bi.plans.warehouse import load_warehouse, publish


def test_constraints_find_planted_faults(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d")], "id int, name string")
    assert {r.name for r in unique_key_violations(rows, ["id"]).collect()} == {"b", "c"}
    parents = spark.createDataFrame([(1,), (3,)], "key int")
    assert {r.name for r in foreign_key_orphans(rows, "id", parents, "key").collect()} == {"b", "c"}
    assert {r.column_name: r.nulls for r in null_counts(rows, ["id", "name"]).collect()} == {"id": 2, "name": 0}
    wide = spark.createDataFrame([(1, "éé"), (2, "ééé"), (3, None)], "id int, name string")
    assert [tuple(r) for r in width_violations(wide, {"name": 2, "absent": 1}).collect()] == [(2, "name", 2, 3)]


def test_constraint_report_counts_a_repeated_and_an_orphaned_row(spark, small_dir):
    tables = load_warehouse(spark, small_dir).tables(spark)
    clean = {tuple(r[:3]): r[-1] for r in constraint_report(tables).collect()}
    orders = tables["orders"]
    first = orders.orderBy("der_order_id").limit(1)
    faulty = orders.unionByName(first.withColumn("customer_id", F.lit("nobody")))
    found = {tuple(r[:3]): r[-1] for r in constraint_report(tables | {"orders": faulty}).collect()}
    worse = {key for key in found if found[key] != clean[key]}
    assert len(found) == len(clean) and 2 <= len(worse) <= 3 and all("orders" in map(str, key) for key in worse)


def test_profile_and_ranges(spark):
    rows = spark.createDataFrame([(1, "é", 0.5), (7, None, None), (7, "abc", 0.1)], "n int, t string, discount double")
    assert column_profile(rows).count() == 3
    assert tuple(discount_range(rows).first())[:2] == (0.1, 0.5)


def test_sampled_sales_of_all_lines_are_the_sales(spark, small_dir):
    sampled = {(r.market, r.order_year): r.est_sales for r in jobs.sampled_market_sales(spark, small_dir, fraction=1.0).collect()}
    exact = {(r.market, r.order_year): r.total_sales for r in jobs.yearly_sales_by_market(spark, small_dir).collect()}
    assert sampled == exact


def test_preview_has_as_many_rows_as_asked(spark, small_dir):
    assert jobs.preview_rows(spark, small_dir, 7).count() == 7


def test_the_first_published_load_stays(spark, tmp_path):
    for name in ("one", "two"):
        write_text(spark, f"{tmp_path}/{name}/mark-{name}", name)
    assert publish(spark, f"{tmp_path}/one", f"{tmp_path}/public") is None
    assert publish(spark, f"{tmp_path}/two", f"{tmp_path}/public") == f"{tmp_path}/two"
    assert path_exists(spark, f"{tmp_path}/public/mark-one") and not path_exists(spark, f"{tmp_path}/public/two")
