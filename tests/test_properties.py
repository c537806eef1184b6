"""Properties and brute-force checks of the operators and jobs without SQL."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from retail_bi import jobs
from retail_bi.config import list_dirs, scratch_root
from retail_bi.operators.sequence import with_group_sequence_ids, with_sequence_id
from retail_bi.plans.warehouse import load_warehouse


def test_sequence_ids_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = with_sequence_id(df, ["k"], name="pos", num_partitions=7).collect()
    assert sorted((r.k, r.pos) for r in got) == [(k, k + 1) for k in range(5000)]


def test_warehouse_load_is_idempotent(spark, small_dir):
    first = jobs.warehouse_full_load(spark, small_dir).collect()
    again = jobs.warehouse_full_load(spark, small_dir).collect()
    assert sorted(first) == sorted(again)
    assert all(r.ok for r in first)


def test_views_sum_to_the_lines(spark, odd_dir):
    lines = jobs.full_dataset(spark, odd_dir).agg(F.sum(F.col("sale_amt").cast("decimal(18,4)"))).first()[0]
    yearly = jobs.yearly_sales(spark, odd_dir).agg(F.sum(F.col("total_sales").cast("decimal(18,4)"))).first()[0]
    assert float(lines) == float(yearly)


def test_frequent_pairs_match_brute_force(spark, odd_dir):
    full = jobs.full_dataset(spark, odd_dir).select("der_order_id", "product_id").distinct().collect()
    baskets = defaultdict(set)
    for r in full:
        if r.product_id is not None:
            baskets[r.der_order_id].add(r.product_id)
    counts = Counter(p for items in baskets.values() for p in itertools.combinations(sorted(items), 2))
    want = {p: n for p, n in counts.items() if n >= 3}
    got = {(r.product_a, r.product_b): r.orders for r in jobs.frequent_product_pairs(spark, odd_dir).collect()}
    assert got == want


def test_identity_groups_match_union_find(spark, odd_dir):
    staged = jobs.stage_feed(spark, odd_dir)
    edges = staged.filter("product_id IS NOT NULL AND product_name IS NOT NULL").select(
        "product_id", "product_name"
    ).distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for e in edges:
        a, b = find(("id", e.product_id)), find(("name", e.product_name))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    for e in edges:
        groups[find(("id", e.product_id))].add(e.product_id)
    want = {pid: min(ids) for ids in groups.values() for pid in ids}
    got = {r.product_id: r.group_id for r in jobs.product_identity_groups(spark, odd_dir).collect()}
    assert got == want


def test_approximate_answers_stay_in_bounds(spark, odd_dir):
    full = jobs.full_dataset(spark, odd_dir)
    exact = {
        (r.market, r.order_year, r.order_month): r.n
        for r in full.groupBy("market", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    approx = jobs.approx_customers_by_market_month(spark, odd_dir).collect()
    close = sum(abs(r.approx_customers - exact[(r.market, r.order_year, r.order_month)]) <= 0.05 * max(1, exact[(r.market, r.order_year, r.order_month)]) for r in approx)
    assert close >= 0.95 * len(approx) and all(r.approx_customers >= 1 for r in approx)
    top = jobs.approx_top_products(spark, odd_dir, k=5).collect()
    totals = {r.product_id: r.q for r in full.groupBy("product_id").agg(F.sum("quantity").alias("q")).collect()}
    assert all(r.est_quantity == totals[r.product_id] for r in top)


def test_loss_classifier_beats_guessing(spark, small_dir):
    metrics = {r.metric: r.value for r in jobs.loss_line_classifier(spark, small_dir).collect()}
    assert metrics["test_rows"] > 0
    assert metrics["auc"] > 0.6


def test_stream_results_as_published(spark, odd_dir):
    running = jobs.running_market_sales_by_file(spark, odd_dir)
    last = running.agg(F.max("file_seq")).first()[0]
    final = running.filter(F.col("file_seq") == last).agg(F.sum(F.col("cumulative_sales").cast("decimal(18,4)"))).first()[0]
    valid = load_warehouse(spark, odd_dir).valid(spark).agg(F.sum(F.col("sales").cast("decimal(18,4)"))).first()[0]
    assert float(final) == float(valid)


def test_numbering_keeps_rows_in_compressed_files(spark):
    """Checkpointed rows would take several times the room of the table."""
    folders = lambda: {name for name in list_dirs(spark, scratch_root(spark)) if name.startswith("rdd-")}
    before = folders()
    assert with_sequence_id(spark.range(50), ["id"], name="pos").filter("pos != id + 1").count() == 0
    assert folders() == before


def test_rows_and_groups_are_numbered_across_partitions(spark):
    pairs = [(g * 7 % 50, r) for g in range(50) for r in range(g % 4 + 1)]
    ranged = spark.createDataFrame(pairs, "g long, r long").repartitionByRange(7, "g")
    got = with_group_sequence_ids(ranged, ["g"], ["r"], "row", "place").collect()
    assert sorted((r.row, r.place, r.g, r.r) for r in got) == [(i, g + 1, g, r) for i, (g, r) in enumerate(sorted(pairs), 1)]
