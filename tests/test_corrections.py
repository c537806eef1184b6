"""Customer history, withdrawn files and scrubbed deliveries. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retail_bi import jobs
from retail_bi.plans.history import update_history
from retail_bi.plans.scrubbing import lines_naming_customers
from retail_bi.plans.warehouse import load_warehouse
from retail_bi.plans.withdrawal import without_files
from retail_bi.schemas import FEED_TEXT_SCHEMA

from .feeds import feed_row, write_feed


def _row(file: int, line_no: int, order: str, customer: str, name: str | None, sales: float) -> tuple:
    keys = {"order_id": order, "customer_id": customer, "order_date": dt.datetime(2014, 12, 1), "product_id": "p", "product_name": "Desk"}
    return feed_row(f"f{file}.tsv", line_no, **keys, customer_name=name, row_id=file * 10 + line_no, sales=sales, profit=0.0)


ROWS = [
    _row(1, 2, "o1", "c1", "Ann", 1.0),
    _row(1, 3, "o2", "c2", None, 2.0),
    _row(2, 2, "o1", "c1", "Anna", 3.0),
    _row(2, 3, "o3", "c3", "Cy", 4.0),
    _row(3, 2, "o4", "c1", "Ann", 5.0),
    _row(3, 3, "o2", "c2", None, 6.0),
]
FILES = [
    (f"f{i}.tsv", "till" if i == 2 else "web", dt.datetime(2015, 1, i), None, dt.date(2014, 12, 1), dt.date(2014, 12, 31))
    for i in (1, 2, 3)
]


def test_history_grows_file_by_file(spark, tmp_path):
    folder = write_feed(spark, str(tmp_path / "feed"), ROWS, FILES)
    valid, files = load_warehouse(spark, folder).valid(spark), spark.read.parquet(f"{folder}/feed_files.parquet")
    for last in (1, 2, 3):
        history = update_history(spark, valid.filter(F.col("file_id") <= last), files, str(tmp_path / "history"))
    found = sorted((r.customer_id, r.version, r.customer_name, r.from_file, r.is_current) for r in history.collect())
    assert found == [
        ("c1", 1, "Ann", "f1.tsv", False),
        ("c1", 2, "Anna", "f2.tsv", False),
        ("c1", 3, "Ann", "f3.tsv", True),
        ("c2", 1, None, "f1.tsv", True),
        ("c3", 1, "Cy", "f2.tsv", True),
    ]
    assert sorted(jobs.customer_history(spark, folder).collect()) == sorted(history.collect())
    # Without new files the stored history stays the same.
    assert update_history(spark, valid, files, str(tmp_path / "history")).inputFiles() == history.inputFiles()


def test_withdrawn_lines_fall_back_or_go(spark, tmp_path):
    folder = write_feed(spark, str(tmp_path / "feed"), ROWS, FILES)
    changed = jobs.withdraw_sender_files(spark, folder, "till", str(tmp_path / "out")).collect()
    assert {(r.order_id, r.outcome, r.sales_before, r.sales_after) for r in changed} == {
        ("o1", "restored", 3.0, 1.0),
        ("o3", "removed", 4.0, None),
    }
    tables = {name: spark.read.parquet(str(tmp_path / "out" / name)) for name in ("customers", "orders", "products", "orders_products")}
    rest = write_feed(spark, str(tmp_path / "rest"), [r for r in ROWS if r[0] != "f2.tsv"], FILES)
    numbers = ["id", "der_order_id", "der_product_id", "file_id", "record_id"]
    for name, expected in load_warehouse(spark, rest).tables(spark).items():
        assert sorted(map(str, tables[name].drop(*numbers).collect())) == sorted(map(str, expected.drop(*numbers).collect())), name
    registry = spark.read.parquet(str(tmp_path / "out" / "files"))
    assert [r.file_name for r in registry.filter("withdrawn_at IS NOT NULL").collect()] == ["f2.tsv"]

    again = without_files(tables, load_warehouse(spark, folder).valid(spark), registry.filter("withdrawn_at IS NOT NULL"))
    for name, rows in again.items():
        assert rows.exceptAll(tables[name]).isEmpty() and rows.count() == tables[name].count()


def test_ids_are_found_in_lines_that_do_not_parse(spark):
    lines = ["c1\theader", 'x\t"c1"\ty', "c1", "x c1\ty", 'x\tc"1\t', "C1\tc11", ""]
    text = spark.createDataFrame([("f.tsv", i, line) for i, line in enumerate(lines, 1)], FEED_TEXT_SCHEMA)
    customers = spark.createDataFrame([('"c1"',), ("c9",)], "customer_id string")
    assert sorted(r.line_no for r in lines_naming_customers(text, customers).collect()) == [2, 3, 5]


def test_scrubbing_scrubbed_files_deletes_nothing(spark, small_dir, tmp_path):
    first = jobs.scrub_erased_customers(spark, small_dir, str(tmp_path / "once"))
    assert first.agg(F.sum("lines_deleted")).first()[0] > 0
    requests = spark.read.parquet(f"{small_dir}/erasure_requests.parquet")
    requests.write.parquet(str(tmp_path / "once" / "erasure_requests.parquet"))
    second = jobs.scrub_erased_customers(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    assert second.agg(F.sum("lines_deleted")).first()[0] == 0
