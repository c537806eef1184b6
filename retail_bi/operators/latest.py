"""Pick one whole row per key by an explicit order, and rank the others.

``latest_per_key`` is an aggregate of ``max(struct(order..., values...))``.
Unlike a ``row_number`` window it combines map-side, so a key that holds a
large share of the rows (one hot customer) is reduced inside each map task
before the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_id_order(row_id: str = "row_id", tiebreak: str = "id") -> list[Column]:
    """Highest ``row_id`` first with a NULL above every number, then ``tiebreak``.

    Each part is non-NULL so that struct comparison is a total order.
    """
    return [
        F.col(row_id).isNull().alias("__row_id_missing"),
        F.coalesce(F.col(row_id), F.lit(0).cast("long")).alias("__row_id"),
        F.col(tiebreak).alias("__tiebreak"),
    ]


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    values: list[str],
) -> DataFrame:
    """One row per ``keys``: ``values`` of the row greatest in ``order``.

    ``order`` must be non-NULL and unique within a key for a deterministic
    winner (end it with a unique column such as the staged ``id``).
    """
    named_order = [c.alias(f"__o{i}") for i, c in enumerate(order)]
    packed = F.struct(*named_order, *[F.col(v) for v in values])
    return df.groupBy(*keys).agg(F.max(packed).alias("__winner")).select(
        *keys, *[F.col(f"__winner.{v}").alias(v) for v in values]
    )


def rank_within_key(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row within its key, best first."""
    window = Window.partitionBy(*keys).orderBy(*[c.desc() for c in order])
    return df.withColumn(name, F.row_number().over(window))
