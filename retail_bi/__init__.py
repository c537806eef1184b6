"""retail_bi: a Spark-native retail sales warehouse.

The package ingests a delimited retail order feed, stages it in file order,
loads deduplicated customer, order, product and order-line tables with
surrogate keys and lineage, checks them against their constraints, and answers
sales and profit questions by market, customer and product. Every step is a
DataFrame plan that Spark partitions and shuffles; nothing passes whole
through the driver.

Layout:

* ``sources``    typed readers for the feed tables and raw feed text
* ``functions``  column expressions (exact money sums, calendar labels)
* ``operators``  reusable distributed operators (sequence ids, latest row per
  key, dependency probes, constraint checks, connected components)
* ``plans``      the jobs: staging, loads, views, reports, profiling, quality,
  incremental merges and analytics
* ``streaming``  file-at-a-time ingestion and streaming aggregates
"""

from retail_bi.config import DEFAULT_LOAD_TS, configure_session, scratch_root

__all__ = ["DEFAULT_LOAD_TS", "configure_session", "scratch_root"]
