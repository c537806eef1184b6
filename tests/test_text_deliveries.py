"""Files delivered as text: line numbers, loading and comparison with the typed feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retail_bi import jobs
from retail_bi.plans.archive import archive_line_check
from retail_bi.plans.text_deliveries import load_text_deliveries
from retail_bi.schemas import FEED_ROWS_SCHEMA, LINE_KEY, LINE_MEASURES
from retail_bi.sources import tables as S
from retail_bi.sources.text_files import delivered_lines


def as_text(rows):
    """Typed feed lines written out as a sender would, every text quoted."""
    fields = []
    for field in FEED_ROWS_SCHEMA.fields[2:]:
        value = F.col(field.name).cast("string")
        if field.dataType.simpleString() == "string":
            value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        elif field.dataType.simpleString() == "double":
            value = F.col(field.name).cast("decimal(18,4)").cast("string")
        elif field.dataType.simpleString() == "timestamp_ntz":
            value = F.date_format(field.name, "yyyy-MM-dd HH:mm:ss")
        fields.append(F.coalesce(value, F.lit("\\N")))
    return rows.dropDuplicates(["file_name", "line_no"]).select("file_name", "line_no", F.concat_ws("\t", *fields).alias("line"))


def same_rows(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_lines_of_a_file_in_several_splits_are_numbered_in_order(spark, tmp_path):
    made = {"a.tsv": [f"line {n} " + "x" * (n % 40) for n in range(5000)], "b.tsv": ["only"], "c.tsv": ["", "é\t1", ""], "d.tsv": []}
    for name, lines in made.items():
        (tmp_path / name).write_bytes("".join(line + ("\r\n" if name == "c.tsv" else "\n") for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = delivered_lines(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 1
        read = {(r.file_name, r.line_no): r.line for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read == {(name, n): line for name, lines in made.items() for n, line in enumerate(lines, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_and_typed_files_give_the_same_lines(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    rows, files = S.feed_rows(spark, data_dir), S.feed_files(spark, data_dir)
    names = sorted(r.file_name for r in rows.select("file_name").distinct().collect())
    as_typed = rows.filter(~F.col("file_name").isin(names[1::2]))
    text = as_text(rows).unionByName(spark.createDataFrame([(names[1], 1, "Header"), (names[1], 10**6, "bad")], "file_name string, line_no long, line string"))
    found = load_text_deliveries(spark, as_typed, files, text, f"{tmp_path}/all")
    expected = jobs.load_order_lines(spark, data_dir).select(*LINE_KEY, *LINE_MEASURES)
    assert same_rows(found.select(*expected.columns), expected)

    origin = found.join(rows.dropDuplicates(["file_name", "line_no"]).select("file_name", "line_no", *LINE_KEY), ["file_name", "line_no", *LINE_KEY])
    assert origin.count() == found.count()
    errors = {(r.file_name, r.line_no) for r in spark.read.parquet(f"{tmp_path}/all/feed_errors").collect()}
    assert (names[1], 10**6) in errors and (names[1], 1) not in errors
    assert {r.file_name for r in spark.read.parquet(f"{tmp_path}/all/files").collect()} == set(names)
    known = spark.read.parquet(f"{tmp_path}/all/loaded/orders").select("der_order_id", "order_id", "customer_id", "order_date")
    kept = spark.read.parquet(f"{tmp_path}/all/merged/orders").join(known, known.columns, "left_semi")
    assert kept.count() == known.count()


def test_text_files_can_be_read_from_a_folder(spark, small_dir, tmp_path):
    text = S.feed_text(spark, small_dir)
    (name,) = [r.file_name for r in text.select("file_name").distinct().collect()]
    lines = [r.line for r in text.orderBy("line_no").collect()]
    (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    assert same_rows(jobs.load_text_deliveries(spark, small_dir, str(tmp_path / name)), jobs.load_text_deliveries(spark, small_dir))


def test_archive_differences_are_named(spark, small_dir):
    rows = S.feed_rows(spark, small_dir).dropDuplicates(["file_name", "line_no"])
    name = rows.agg(F.min("file_name")).first()[0]
    rows = rows.filter(F.col("file_name") == name)
    first = [r.line_no for r in rows.orderBy("line_no").limit(6).collect()]
    archive = as_text(rows)
    assert archive_line_check(archive, rows).count() == 0

    # Faults planted for the test, one line each.
    line = F.col("line_no")
    altered = rows.withColumn("quantity", F.when(line == first[0], 99).otherwise(F.col("quantity")))
    altered = altered.withColumn("city", F.when(line == first[0], "").otherwise(F.col("city")))
    broken = as_text(altered).filter(line != first[1]).withColumn("line", F.when(line == first[2], "one\ttwo").when(line == first[4], "").otherwise(F.col("line")))
    typed = rows.filter(line != first[3])
    found = {r.line_no: (r.problem, r.differing_columns) for r in archive_line_check(broken, typed.unionByName(typed)).collect()}
    assert found == {
        first[0]: ("differs", ["city", "quantity"]),
        first[1]: ("not_archived", None),
        first[2]: ("unparsed", None),
        first[3]: ("not_typed", None),
        first[4]: ("not_archived", None),
    }
