"""Large tables move and are read no more often than they need. All rows are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from retail_bi import jobs
from retail_bi.operators import sequence
from retail_bi.operators.lookup import lookup
from retail_bi.operators.merge import merge_latest
from retail_bi.plans.archive import archive_line_check
from retail_bi.plans.discovery import column_dependencies
from retail_bi.plans.scrubbing import without_customers
from retail_bi.plans.staging import file_order, stage_feed
from retail_bi.plans.text_deliveries import typed_lines
from retail_bi.plans.warehouse import write_tables
from retail_bi.schemas import FEED_FILES_SCHEMA, FEED_ROWS_SCHEMA, FEED_TEXT_SCHEMA
from tests.feeds import feed_row, one_file_log, write_feed


@pytest.fixture
def no_chosen_broadcasts(spark):
    """As if every table were too large for Spark to broadcast it by itself."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_typed_lines_without_an_archive_do_not_move(spark, no_chosen_broadcasts):
    rows = spark.createDataFrame([feed_row("kept.tsv", 2), feed_row("other.tsv", 2)], FEED_ROWS_SCHEMA)
    archive = spark.createDataFrame([("kept.tsv", 1, "header"), ("kept.tsv", 3, "broken")], FEED_TEXT_SCHEMA)
    found = archive_line_check(archive, rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin [file_name#" in plan
    assert sorted((r.file_name, r.line_no, r.problem) for r in found.collect()) == [("kept.tsv", 2, "not_archived"), ("kept.tsv", 3, "unparsed")]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_of_other_customers_do_not_move(spark, no_chosen_broadcasts):
    erased = lookup(spark.createDataFrame([("C1",)], "customer_id string"))
    rows = spark.createDataFrame([feed_row("f.tsv", n, customer_id=c) for n, c in enumerate(["C1", "C2", None], 2)], FEED_ROWS_SCHEMA)
    text = spark.createDataFrame([("f.tsv", 1, "C1"), ("f.tsv", 2, "x\tC1"), ("f.tsv", 3, "x\tC2")], FEED_TEXT_SCHEMA)
    for table, typed, kept in ((rows, True, [3, 4]), (text, False, [1, 3])):
        left = without_customers(table, erased, typed)
        assert left.columns == table.columns and sorted(r.line_no for r in left.collect()) == kept
        assert "Exchange hashpartitioning" not in plan_of(left)


def test_typed_lines_are_not_dealt_out_to_find_copies(spark):
    rows = spark.createDataFrame([feed_row("f1.tsv", n, order_id="O", customer_id="C", order_date=one_file_log()[0][2], product_id="P", product_name="p") for n in (2, 3, 3)], FEED_ROWS_SCHEMA)
    files = spark.createDataFrame(one_file_log(), FEED_FILES_SCHEMA)
    lines = typed_lines(rows, files, file_order(files, rows))
    assert not re.search(r"hashpartitioning\(file_name#\d+, line_no#", plan_of(lines))
    assert sorted(r.id for r in lines.collect()) == [(1 << 32) + 2, (1 << 32) + 3]


def test_merged_rows_are_dealt_out_before_they_are_combined(spark):
    stored, batch = (spark.createDataFrame([("k", n, str(n))], "key string, n int, value string") for n in (1, 2))
    merged = merge_latest(stored, batch, ["key"], ["n"], ["value"])
    assert "ENSURE_REQUIREMENTS" not in plan_of(merged)
    assert [(r.value, r.target_value) for r in merged.collect()] == [("2", "1")]


def test_code_for_many_columns_is_short_enough_to_compile(spark, capsys):
    names = [f"c{i}" for i in range(27)]
    rows = spark.range(4).selectExpr(*(f"id % {i + 1} AS {name}" for i, name in enumerate(names)))
    found = column_dependencies(rows, names)
    assert len(found.collect()) == 27 * 26
    capsys.readouterr()
    found.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM only interprets longer methods.
    assert sizes and max(sizes) < 8000


@pytest.mark.parametrize("last_line", [4, 9])
def test_order_lines_are_traced_by_position_where_files_have_no_gaps(spark, no_chosen_broadcasts, tmp_path, last_line):
    line = dict(order_id="O", customer_id="C", order_date=dt.datetime(2014, 12, 1))
    rows = [feed_row("f1.tsv", n, product_id=f"P{n}", product_name="p", row_id=-n, **line) for n in (2, 3, last_line)]
    lineage = jobs.order_line_lineage(spark, write_feed(spark, str(tmp_path), rows, one_file_log()))
    assert ("hashpartitioning(record_id" in plan_of(lineage)) == (last_line == 9)
    found = {(r.product_id, r.measures_line, r.order_line, r.product_line, r.customer_line) for r in lineage.collect()}
    assert found == {(f"P{n}", n, 2, n, last_line) for n in (2, 3, last_line)}
    assert {r[name] for r in lineage.collect() for name in ("measures_file", "order_file", "product_file", "customer_file")} == {"f1.tsv"}


def test_order_lines_move_once_to_be_numbered(spark, no_chosen_broadcasts, monkeypatch, tmp_path):
    line = dict(customer_id="C", order_date=dt.datetime(2014, 12, 1), product_name="p")
    rows = [feed_row("f1.tsv", n, order_id=f"O{n % 3}", product_id=f"P{n}", **line) for n in range(2, 9)]
    staged = stage_feed(spark.createDataFrame(rows, FEED_ROWS_SCHEMA), spark.createDataFrame(one_file_log(), FEED_FILES_SCHEMA))
    plans = []
    keep = sequence.frozen
    monkeypatch.setattr(sequence, "frozen", lambda df: plans.append((df.columns, plan_of(df))) or keep(df))
    lines = write_tables(keep(staged), str(tmp_path))["orders_products"]
    numbered = [plan for columns, plan in plans if "quantity" in columns and "row_id" not in columns]
    assert [plan.count("Exchange ") for plan in numbered] == [1]
    expected = sorted((f"O{n % 3}", f"P{n}") for n in range(2, 9))
    assert [(r.order_id, r.product_id) for r in lines.orderBy("id").collect()] == expected
    assert {(r.order_id, r.der_order_id) for r in lines.collect()} == {("O0", 1), ("O1", 2), ("O2", 3)}
