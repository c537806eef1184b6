"""Lasting tables: refusals, repeated appends, later sessions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from retail_bi import jobs
from retail_bi.config import lasting_root, scratch_root
from retail_bi.plans import warehouse
from retail_bi.plans.stored_tables import open_tables

from .feeds import feed_row, one_file_log, write_feed


def _row(line_no: int, **values) -> tuple:
    keys = {"order_id": f"o{line_no}", "customer_id": f"c{line_no}", "order_date": dt.datetime(2014, 12, 1), "product_id": "p", "product_name": "Desk"}
    return feed_row("f1.tsv", line_no, **(keys | {"row_id": line_no, "sales": 1.0, "profit": 0.5} | values))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [
        _row(2),
        _row(3, customer_name="n" * 76),
        _row(4, city="c" * 74 + "  "),
        _row(5, product_name="ü" * 200),
        _row(6, product_name="ü" * 201),
        _row(7, ship_mode="s" * 51, customer_name=None),
    ]
    folder = write_feed(spark, str(tmp_path_factory.mktemp("feed")), rows, one_file_log())
    database = f"shop_{uuid.uuid4().hex[:8]}"
    return folder, database, jobs.create_warehouse_tables(spark, folder, database).collect()


def test_wide_rows_and_what_refers_to_them_are_refused(spark, stored):
    _, database, report = stored
    assert {r.table_name: tuple(r)[1:] for r in report} == {
        "customers": (6, 1, 0, 5),
        "orders": (6, 1, 1, 4),
        "products": (3, 1, 0, 2),
        "orders_products": (6, 1, 3, 2),
    }
    reasons = {(r.table_name, *r.reasons) for r in spark.table(f"{database}.refused_rows").collect()}
    assert ("customers", "customer_name is longer than 75") in reasons
    assert ("orders", "customer_id refers to a refused row") in reasons
    assert ("orders_products", "der_product_id refers to a refused row") in reasons


def test_a_repeated_append_adds_nothing(spark, stored):
    folder, database, report = stored
    refused = spark.table(f"{database}.refused_rows").count()
    assert sorted(jobs.create_warehouse_tables(spark, folder, database).collect()) == sorted(report)
    assert spark.table(f"{database}.refused_rows").count() == refused


def test_a_session_without_the_declarations_finds_the_rows(spark, stored):
    _, database, _ = stored
    assert spark.newSession().table(f"{database}.orders").count() == 4
    for table in ["customers", "orders", "products", "orders_products", "refused_rows"]:
        spark.sql(f"DROP TABLE {database}.{table}")
    # The bucket count asked for gives way to the one the files were written with.
    assert open_tables(spark, database, buckets=5) == 8
    assert spark.table(f"{database}.orders").count() == 4
    assert dict(spark.table(f"{database}.orders").dtypes)["order_date"] == "timestamp_ntz"


def test_orders_join_their_lines_without_moving_rows(spark, stored):
    _, database, _ = stored
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{database}.orders_products").join(spark.table(f"{database}.orders"), "der_order_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_load_outlives_its_session(spark, stored):
    folder, _, _ = stored
    root = warehouse.load_warehouse(spark, folder).root
    assert root.startswith(lasting_root(spark)) and not root.startswith(scratch_root(spark))
    warehouse._published.clear()
    written = spark.read.parquet(f"{root}/staging").inputFiles()
    assert warehouse.load_warehouse(spark, folder).staged(spark).inputFiles() == written


def test_a_load_keeps_the_lines_it_leaves_out(spark, tmp_path):
    folder = write_feed(spark, str(tmp_path), [_row(2), _row(3, product_id=None, order_id=None)], one_file_log())
    errors = warehouse.load_warehouse(spark, folder).table(spark, "feed_errors").collect()
    assert [(r.line_no, r.reasons) for r in errors] == [(3, ["missing order_id", "missing product_id"])]
