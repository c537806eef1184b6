"""Functional-dependency probes: does a key determine a column?

A key group violates ``keys -> column`` when it holds two or more distinct
non-NULL values of the column. ``min(column) <> max(column)`` answers that
exactly (both ignore NULLs) with a map-side-combining aggregate, instead of a
distinct count that would expand and shuffle every value; one aggregate per
key set serves all the columns probed on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join_cond(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def dependency_flags(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key group (NULL keys group together): one boolean per column,
    true when the group holds several distinct non-NULL values of it."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}")]
    grouped = df.groupBy(*keys).agg(*aggs)
    return grouped.select(
        *keys,
        *[
            F.coalesce(F.col(f"__min_{c}") != F.col(f"__max_{c}"), F.lit(False)).alias(c)
            for c in columns
        ],
    )


def dependency_verdicts(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per probed column: keys, dependent, violating_keys, holds."""
    flags = dependency_flags(df, keys, columns)
    counts = flags.agg(*[F.count_if(F.col(c)).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) AS (dependent, violating_keys)").select(
        F.lit(",".join(keys)).alias("keys"),
        "dependent",
        F.col("violating_keys").cast("long").alias("violating_keys"),
        (F.col("violating_keys") == 0).alias("holds"),
    )


def rows_of_violating_groups(
    df: DataFrame, keys: list[str], column: str, null_safe: bool = False
) -> DataFrame:
    """The rows of key groups that violate ``keys -> column``."""
    flags = dependency_flags(df, keys, [column]).filter(F.col(column)).select(*keys)
    if null_safe:
        return df.join(flags, _null_safe_join_cond(df, flags, keys), "left_semi")
    return df.join(flags, keys, "left_semi")


def with_group_count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the number of rows sharing each row's key (a windowed count)."""
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
