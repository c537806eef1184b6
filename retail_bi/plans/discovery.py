"""Find which columns of a feed determine which others.

A column determines another if no value of it goes with two values of the other.
Every line gives one row for each of its columns as a key, with a hash of all
other values; a key's smallest and largest hash of a column differ exactly if the
column has several values. So one shuffle of each key, reduced before it, answers all pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_bi.plans.staging import STAGED_LINES_CTE
from retail_bi.schemas import FEED_COLUMNS


#: Columns taken as keys in one grouping. The code that Spark generates for many more is too
#: long for the JVM to compile, and interpreted it takes several times as long.
KEYS_AT_ONCE = 9


def _hash(column: str, seed: int = 0) -> Column:
    """A 64-bit hash of a value; NULL stays NULL."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(F.lit(seed), column))


def column_dependencies(rows: DataFrame, columns: list[str]) -> DataFrame:
    """For each ordered pair of ``columns``: distinct values of determinant, those with several values of dependent.

    NULL is no value, so a column that is always NULL determines all others and
    depends on all. Keys are told apart by 128 bits of hash. Repeated rows don't
    matter, and an empty table has no violations.
    """
    numbers = range(len(columns))
    hashes = [_hash(c).alias(f"v{i}") for i, c in enumerate(columns)]
    ranges = [f(f"v{i}").alias(f"{name}{i}") for i in numbers for name, f in (("low", F.min), ("high", F.max))]
    several = [F.count_if(F.col(f"low{i}") != F.col(f"high{i}")).alias(f"n{i}") for i in numbers]

    def counted(some: range) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(i).alias("key"), _hash(columns[i]).alias("a"), _hash(columns[i], 1).alias("b")) for i in some))
        values = rows.select(*hashes, F.inline(keys)).filter(F.col("a").isNotNull())
        return values.groupBy("key", "a", "b").agg(*ranges).groupBy("key").agg(F.count(F.lit(1)).alias("key_values"), *several)

    counts = reduce(DataFrame.unionByName, (counted(numbers[i : i + KEYS_AT_ONCE]) for i in numbers[::KEYS_AT_ONCE]))

    # At most a row for each column from here on.
    named = rows.sparkSession.createDataFrame(list(enumerate(columns)), "key int, determinant string")
    pairs = F.array(*(F.struct(F.lit(c).alias("dependent"), F.coalesce(f"n{i}", F.lit(0)).alias("violating_values")) for i, c in enumerate(columns)))
    found = named.join(counts, "key", "left").select("determinant", F.coalesce("key_values", F.lit(0)).alias("key_values"), F.inline(pairs))
    return found.filter("determinant != dependent").select(
        "determinant", "dependent", "key_values", "violating_values", (F.col("violating_values") == 0).alias("holds")
    )


def discover_column_dependencies(feed_rows: DataFrame) -> DataFrame:
    """The dependencies between all columns of the feed, under their staged names."""
    renamed = feed_rows.withColumnRenamed("order_priority", "priority")
    return column_dependencies(renamed, ["priority" if c == "order_priority" else c for c in FEED_COLUMNS])


# --- DuckDB statement computing the same result, for tests of this module.

_STAGED_NAMES = ["priority" if c == "order_priority" else c for c in FEED_COLUMNS]
COLUMN_DEPENDENCIES_SQL = f"WITH {STAGED_LINES_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{key}' AS determinant, unnest({[c for c in _STAGED_NAMES if c != key]}) AS dependent, key_values,
       unnest([{", ".join(f"n_{c}" for c in _STAGED_NAMES if c != key)}]) AS violating_values,
       unnest([{", ".join(f"n_{c} = 0" for c in _STAGED_NAMES if c != key)}]) AS holds
FROM (SELECT count(*) AS key_values, {", ".join(f"count(*) FILTER (WHERE d_{c} > 1) AS n_{c}" for c in _STAGED_NAMES if c != key)}
      FROM (SELECT {", ".join(f"count(DISTINCT {c}) AS d_{c}" for c in _STAGED_NAMES if c != key)}
            FROM staged WHERE {key} IS NOT NULL GROUP BY {key}))"""
    for key in _STAGED_NAMES
)
