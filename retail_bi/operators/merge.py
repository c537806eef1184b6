"""Merge a batch into an existing keyed table (an upsert without MERGE).

Target rows and batch rows are unioned with a source tag and reduced per key
in one aggregate: the winner by an explicit order, the target's own row (for
surrogates, audit fields and change detection) and whether the batch held
the key. One shuffle on the key and no full outer join. Rows are dealt out as
they are: a key has one in each input, so that combining them earlier would sort
them for nothing and send most values twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_TARGET = 0
SOURCE_BATCH = 1


def merge_latest(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    target_only: list[str] = (),
    largest: list[str] = (),
) -> DataFrame:
    """Per key: ``values`` of the row greatest in ``order`` over both inputs.

    ``order`` columns must be non-NULL in both inputs. Output columns: keys,
    the winner's order columns and values, ``target_only`` (from the target row,
    NULL for new keys), ``largest`` (the largest value over both inputs),
    ``in_target``, ``from_batch`` (the winner came from the batch) and
    ``target_<column>`` for values and ``largest`` (the target row's, to detect
    changes).
    """
    compared = [*values, *largest]
    t = target.select(*keys, *order, *compared, *target_only, F.lit(SOURCE_TARGET).alias("__src"))
    b = batch.select(
        *keys,
        *order,
        *compared,
        *[F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target_only],
        F.lit(SOURCE_BATCH).alias("__src"),
    )
    is_target = F.col("__src") == SOURCE_TARGET
    merged = t.unionByName(b).repartition(*keys).groupBy(*keys).agg(
        F.max(F.struct(*order, "__src", *values)).alias("__w"),
        F.max(F.when(is_target, F.struct(*target_only, *compared))).alias("__t"),
        F.max(is_target).alias("in_target"),
        *[F.max(c).alias(c) for c in largest],
    )
    return merged.select(
        *keys,
        *[F.col(f"__w.{c}").alias(c) for c in [*order, *values]],
        *[F.col(f"__t.{c}").alias(c) for c in target_only],
        *largest,
        "in_target",
        (F.col("__w.__src") == SOURCE_BATCH).alias("from_batch"),
        *[F.col(f"__t.{c}").alias(f"target_{c}") for c in compared],
    )


def changed(values: list[str]) -> Column:
    """True when any value differs from the target row's (NULL-safe)."""
    cond = F.lit(False)
    for v in values:
        cond = cond | ~F.col(v).eqNullSafe(F.col(f"target_{v}"))
    return cond
