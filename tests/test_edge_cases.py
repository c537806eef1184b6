"""Seven hand-made staged lines that separate each load rule from its
likely mistake. The rows and names are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from retail_bi import jobs

from .feeds import feed_row, one_file_log, write_feed

D = dt.datetime


def _rows(override: dict | None = None):
    override = override or {}
    base = [
        # line_no, row_id, order, customer, name, date, priority, product, product name, sales, profit
        (2, 20, "O1", "C1", "Ann", D(2013, 1, 5), "High", "P1", "Desk", 100.0, 10.0),
        (3, 10, "O1", "C1", "Ann", D(2013, 1, 5), "Low", "P1", "Desk", 90.0, 5.0),
        (4, 30, "O1", "C2", "Ann", D(2013, 1, 5), "Low", "P1", "Desk XL", 50.0, -30.0),
        (5, 5, "O1", "C1", "Ann B", D(2013, 2, 1), "Medium", "P1", "Desk", 70.0, 25.0),
        (6, 50, "O2", "C3", "Ann", D(2014, 3, 1), "Low", "P2", "Lamp", 40.0, 0.0),
        (7, 60, "O2", "C3", "Ann", D(2014, 3, 1), "Low", "P3", "Pen", 20.0, 8.0),
        (8, 70, "O3", "C2", "Ann", D(2014, 3, 9), "Low", "P3", "Pen", 10.0, -2.0),
    ]
    rows = []
    for line_no, row_id, order, cust, name, date, prio, pid, pname, sales, profit in base:
        values = dict(
            row_id=row_id, order_id=order, customer_id=cust, customer_name=name, order_date=date,
            order_priority=prio, product_id=pid, product_name=pname, sales=sales, profit=profit,
        )
        values.update(override.get(line_no, {}))
        rows.append(feed_row("f1.tsv", line_no, **values))
    return rows


@pytest.fixture(scope="module")
def fixture_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-edge-", dir="/tmp")
    return write_feed(spark, folder, _rows(), one_file_log())


def test_customers_take_the_latest_line(spark, fixture_dir):
    rows = {r.customer_id: r.customer_name for r in jobs.load_customers(spark, fixture_dir).collect()}
    assert rows == {"C1": "Ann B", "C2": "Ann", "C3": "Ann"}


def test_orders_take_the_highest_row_id(spark, fixture_dir):
    orders = jobs.load_orders(spark, fixture_dir).collect()
    assert len(orders) == 5
    first = [o for o in orders if (o.order_id, o.customer_id, o.order_date) == ("O1", "C1", D(2013, 1, 5))]
    assert first[0].priority == "High"


def test_products_and_canonical_name(spark, fixture_dir):
    assert jobs.load_products(spark, fixture_dir).count() == 4
    lookup = {r.product_id: r.product_name for r in jobs.product_name_lookup(spark, fixture_dir).collect()}
    assert lookup["P1"] == "Desk XL"


def test_lines_drop_the_superseded_duplicate(spark, fixture_dir):
    assert jobs.load_order_lines(spark, fixture_dir).count() == 6
    superseded = jobs.superseded_lines(spark, fixture_dir).collect()
    assert [(r.id, r.rank) for r in superseded] == [(2, 2)]


def test_yearly_sales_count_the_winner_once(spark, fixture_dir):
    rows = {r.order_year: r.total_sales for r in jobs.yearly_sales(spark, fixture_dir).collect()}
    assert rows == {2013: 220.0, 2014: 70.0}


def test_top_customer_and_namesakes(spark, fixture_dir):
    top = jobs.top_customers(spark, fixture_dir, k=1).filter("order_year = 2014").collect()
    assert [(r.customer_id, r.total_sales) for r in top] == [("C3", 60.0)]
    named = jobs.top_customers_by_name(spark, fixture_dir, k=1).filter("order_year = 2014").collect()
    assert sorted((r.customer_id, r.total_sales, r.is_top) for r in named) == [
        ("C2", 10.0, False),
        ("C3", 60.0, True),
    ]


def test_negative_profit_is_judged_per_product_month(spark, fixture_dir):
    rows = {r.order_year: r.negative_profit for r in jobs.negative_profit_by_year(spark, fixture_dir).collect()}
    assert rows == {2013: -20.0}


def test_profit_scenarios(spark, fixture_dir):
    rows = {
        (r.order_year, r.positive_profit_only): r.total_profit
        for r in jobs.profit_scenarios(spark, fixture_dir).collect()
    }
    assert rows == {(2013, False): 5.0, (2014, False): 6.0, (2013, True): 25.0, (2014, True): 6.0}


def test_null_row_id_wins(spark):
    folder = tempfile.mkdtemp(prefix="run-edge-", dir="/tmp")
    write_feed(spark, folder, _rows({3: {"row_id": None}}), one_file_log())
    orders = jobs.load_orders(spark, folder).filter("order_id = 'O1' AND customer_id = 'C1'").collect()
    assert {o.order_date: o.priority for o in orders}[D(2013, 1, 5)] == "Low"
    lines = jobs.load_order_lines(spark, folder).filter("order_id = 'O1' AND customer_id = 'C1'").collect()
    assert sorted(r.sale_amt for r in lines) == [70.0, 90.0]


def test_null_order_id_is_quarantined(spark):
    folder = tempfile.mkdtemp(prefix="run-edge-", dir="/tmp")
    write_feed(spark, folder, _rows({8: {"order_id": None}}), one_file_log())
    report = {r.table_name: r for r in jobs.warehouse_full_load(spark, folder).collect()}
    assert report["staging"].rows_written == 7
    assert report["orders_products"].rows_written == 5
    assert all(r.ok and r.quarantined == 1 for r in report.values())
    errors = jobs.quarantine_feed_rows(spark, folder).collect()
    assert [(e.line_no, e.reasons) for e in errors] == [(8, ["missing order_id"])]


def test_redelivered_file_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="run-edge-", dir="/tmp")
    rows = _rows()
    log = one_file_log() + [("f1.tsv", "mail", D(2015, 1, 9), None, dt.date(2014, 12, 1), dt.date(2014, 12, 31))]
    write_feed(spark, folder, rows + rows, log)
    assert jobs.stage_feed(spark, folder).count() == 7
    assert jobs.load_order_lines(spark, folder).count() == 6


def test_cascade_delete(spark, fixture_dir):
    import datetime as _d

    from retail_bi.plans.erasure import cascade_delete

    requests = spark.createDataFrame(
        [(1, "C1", _d.datetime(2014, 7, 1), "web"), (2, "C1", _d.datetime(2014, 8, 1), "mail"), (3, None, _d.datetime(2014, 8, 1), "web")],
        "request_id bigint, customer_id string, requested_at timestamp_ntz, channel string",
    )
    from retail_bi.plans.warehouse import load_warehouse

    reduced = cascade_delete(load_warehouse(spark, fixture_dir).tables(spark), requests)
    counts = {k: v.count() for k, v in reduced.items()}
    assert counts == {"customers": 2, "orders": 3, "orders_products": 4, "products": 4}
