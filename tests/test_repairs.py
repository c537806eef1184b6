"""Long chains, null partitions and odd feed lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_bi.operators.components import bipartite_components, connected_components
from retail_bi.operators.prefix import running_aggregate
from retail_bi.plans.quality import file_line_counts
from retail_bi.sources.raw_text import INTEGER_PATTERN, tokens


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    labels = connected_components(links).collect()
    assert {r.node: r.label for r in labels} == {n: 0 for n in range(1, 301)}


def test_bipartite_components_keep_unlinked_nodes(spark):
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "a")], "p string, n string")
    assert {(r.p, r.label) for r in bipartite_components(edges, "p", "n").collect()} == {("a", "a"), ("b", "a"), ("c", "c")}


def test_running_totals_of_a_null_partition_pass_block_borders(spark):
    rows = spark.createDataFrame([(i, None if i % 2 else "EU", 1) for i in range(40)], "seq int, market string, n int")
    totals = running_aggregate(rows, "seq", "n", "total", partition=["market"], block_size=4).collect()
    assert all(r.total == r.seq // 2 + 1 for r in totals)


def test_an_empty_first_field_is_a_field(spark):
    line = spark.createDataFrame([("\tb\t\t\"x\ty\"\t",)], "line string")
    assert line.select(tokens(F.col("line"))).first()[0] == ["", "b", "", '"x\ty"', ""]


def test_a_carriage_return_is_no_digit(spark):
    rows = spark.createDataFrame([("9",), ("9\r",), ("9\n",)], "v string")
    assert [r[0] for r in rows.select(F.col("v").rlike(INTEGER_PATTERN)).collect()] == [True, False, False]


def test_a_file_with_only_a_header_has_no_lines(spark):
    typed = spark.createDataFrame([], "file_name string, line_no long")
    text = spark.createDataFrame([("a", 1, "Header"), ("b", 1, "Header"), ("b", 2, "x")], "file_name string, line_no long, line string")
    assert dict(file_line_counts(typed, text).collect()) == {"a": 0, "b": 1}
