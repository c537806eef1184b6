"""Table constraints as distributed checks that return the offending rows.

Parquet tables enforce no keys, NOT NULL or widths, so each declared
constraint becomes a small Spark job: an aggregate for uniqueness, an anti
join for foreign keys, filters for required columns and widths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _all_not_null(keys: list[str]):
    cond = None
    for k in keys:
        part = F.col(k).isNotNull()
        cond = part if cond is None else cond & part
    return cond


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "copies") -> DataFrame:
    """Key values (none NULL) that occur on two or more rows, with their count."""
    return (
        df.filter(_all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def unique_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose non-NULL key value occurs more than once."""
    dup = duplicate_keys(df, keys)
    return df.join(dup.select(*keys), keys, "left_semi")


def foreign_key_orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    parents = parent.select(F.col(parent_column).alias(column)).distinct()
    return child.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there (one scan)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, nulls)")


def width_violations(df: DataFrame, widths: dict[str, int], id_col: str = "id") -> DataFrame:
    """One row per (row, column) whose text is longer than the column width.

    Length is in characters (Unicode code points).
    """
    present = [(c, w) for c, w in widths.items() if c in df.columns]
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(w).alias("width"),
                F.length(F.col(c)).alias("length"),
            )
            for c, w in present
        ]
    )
    exploded = df.select(id_col, F.explode(checks).alias("v"))
    return exploded.filter(F.col("v.length") > F.col("v.width")).select(
        id_col,
        F.col("v.column_name").alias("column_name"),
        F.col("v.width").cast("int").alias("width"),
        F.col("v.length").cast("int").alias("length"),
    )
