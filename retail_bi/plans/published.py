"""Name the warehouse's tables and views in the session, for ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Session setting that lists the names this module has published.
_PUBLISHED = "retail_bi.published_views"


def publish_views(spark: SparkSession, relations: dict[str, DataFrame], prefix: str = "retail_") -> DataFrame:
    """Register each relation under its name and list the names with their row counts.

    A name that something else in the session has already is published with
    ``prefix`` before it. Publishing again replaces the earlier definitions.
    """
    own = set(spark.conf.get(_PUBLISHED, "").split(","))
    rows = []
    for name, relation in relations.items():
        view = prefix + name if spark.catalog.tableExists(name) and name not in own else name
        relation.createOrReplaceTempView(view)
        own.add(view)
        rows.append((name, spark.table(view).count()))
    spark.conf.set(_PUBLISHED, ",".join(sorted(own - {""})))
    return spark.createDataFrame(rows, "name string, row_count long")
