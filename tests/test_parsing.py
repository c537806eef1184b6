"""Raw feed text parsing. The lines below are made up for the test."""

from __future__ import annotations

from retail_bi.schemas import FEED_COLUMNS
from retail_bi.sources.raw_text import header_names, parse_lines

GOOD = {
    "category": "Office",
    "city": "Springfield",
    "country": "United States",
    "customer_id": "CU-1",
    "customer_name": "Ann",
    "discount": "0.2",
    "market": "US",
    "record_count": "1",
    "order_date": "2014-03-01 00:00:00",
    "order_id": "US-2014-1",
    "order_priority": "Low",
    "product_id": "P-1",
    "product_name": "Desk",
    "profit": "-1.5",
    "quantity": "3",
    "region": "East",
    "row_id": "77",
    "sales": "12.25",
    "segment": "Consumer",
    "ship_date": "2014-03-04 00:00:00",
    "ship_mode": "Standard Class",
    "ship_cost": "0.5",
    "state": "Ohio",
    "subcategory": "Desks",
    "year": "2014",
    "market2": "North America",
    "weeknum": "9",
}


def line(**values) -> str:
    row = dict(GOOD)
    row.update(values)
    return "\t".join(row[c] for c in FEED_COLUMNS)


def parse(spark, lines):
    text = spark.createDataFrame(
        [("f.tsv", i + 1, s) for i, s in enumerate(["header"] + lines)],
        "file_name string, line_no bigint, line string",
    )
    return {r.line_no: r for r in parse_lines(text).collect()}


def test_quoting_nulls_and_types(spark):
    rows = parse(
        spark,
        [
            line(product_name='"5"" x\tdesk"', state="\\N", city='""', region=""),
            line(),
        ],
    )
    r = rows[2]
    assert r.ok and r.error is None
    assert r.product_name == '5" x\tdesk'
    assert r.state is None and r.city == "" and r.region is None
    assert r.quantity == 3 and r.row_id == 77 and float(r.discount) == 0.2 and r.sales == 12.25
    assert str(r.order_date) == "2014-03-01 00:00:00"
    assert rows[3].ok


def test_bad_lines_keep_a_reason(spark):
    short = "\t".join(line().split("\t")[:26])
    rows = parse(
        spark,
        [
            line(quantity="oops"),
            line(order_date="2014-02-30 00:00:00"),
            short,
            line() + "\textra",
            line(sales="1,5"),
        ],
    )
    assert rows[2].error == "bad quantity"
    assert rows[3].error == "bad order_date"
    assert rows[4].error == "fields: 26"
    assert rows[5].error == "fields: 28"
    assert rows[6].error == "bad sales"
    assert all(not r.ok and r.order_id is None for r in rows.values())


def test_empty_lines_and_header_are_skipped(spark):
    rows = parse(spark, ["", line()])
    assert sorted(rows) == [3]


def test_header_names(spark):
    text = spark.createDataFrame(
        [("f.tsv", 1, "Customer ID\tSub-Category\tcustomer_id\t记录数")],
        "file_name string, line_no bigint, line string",
    )
    got = [(r.position, r.column_name, r.collides) for r in header_names(text).orderBy("position").collect()]
    assert got == [(1, "customer_id", True), (2, "sub_category", False), (3, "customer_id", True), (4, "记录数", False)]
