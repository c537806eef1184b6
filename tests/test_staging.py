"""Staged lines and their positions, for files with gaps, copies and long stretches. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_bi import jobs
from retail_bi.config import list_dirs
from retail_bi.plans import staging
from retail_bi.schemas import FEED_FILES_SCHEMA, FEED_ROWS_SCHEMA
from tests.feeds import feed_row, one_file_log, write_feed


def feed(spark, lines: dict[str, list[int]]):
    rows = [feed_row(name, n, order_id=f"{name}-{n}") for name, numbers in lines.items() for n in numbers]
    log = one_file_log("late") + [("early", "web", dt.datetime(2014, 1, 1), None, dt.date(2014, 1, 1), dt.date(2014, 1, 1))]
    return spark.createDataFrame(rows, FEED_ROWS_SCHEMA), spark.createDataFrame(log, FEED_FILES_SCHEMA)


@pytest.mark.parametrize("broadcast", [staging.BROADCAST_STRETCHES, 0])
def test_positions_follow_file_order(spark, monkeypatch, broadcast):
    monkeypatch.setattr(staging, "BROADCAST_STRETCHES", broadcast)
    border = 1 << 15
    lines = {
        "unlogged": [2, 3, 4],
        "late": [3, 2, 4, 3, 3],  # copies
        "early": [2, 3, 70, border - 1, border, border + 1, 5 * border + 7],  # gaps, and several stretches
        "copy hides gap": [1, 1, 3],
    }
    staged = staging.stage_feed(*feed(spark, lines)).select("id", "file_id", "file_name", "line_no", "order_id").collect()
    order = ["early", "late", "copy hides gap", "unlogged"]
    expected = [(order.index(f) + 1, f, n, f"{f}-{n}") for f in order for n in sorted(set(lines[f]))]
    assert sorted(map(tuple, staged)) == [(i, *line) for i, line in enumerate(expected, 1)]


def test_files_without_gaps_and_copies_are_numbered_in_place(spark):
    rows, files = feed(spark, {"late": list(range(2, 500)), "early": list(range(2, 500))})
    stretches = staging.line_stretches(rows, files)
    assert stretches.filter("NOT whole").isEmpty()
    assert stretches.agg(F.count("*"), F.max("lines_before")).first() == (2, 498)


def test_merges_and_first_rows_need_only_the_staged_lines(spark, tmp_path):
    rows = [feed_row("f1.tsv", n, order_id=f"O{n}", customer_id="C", order_date=dt.datetime(2014, 12, 1), product_id="P", product_name="p") for n in (2, 3)]
    folder = write_feed(spark, str(tmp_path), rows, one_file_log())
    assert jobs.upsert_orders(spark, folder).count() == 2
    assert jobs.first_rows_by_order_key(spark, folder).count() == 2
    root = jobs.stage_feed(spark, folder).inputFiles()[0].rsplit("/", 2)[0]
    assert list_dirs(spark, root) == ["staging"]
    jobs.load_orders(spark, folder)
    assert list_dirs(spark, root) == ["staging", "tables"]
