"""Profile the typed feed to choose keys, types and widths.

Each profile is one pass over the table: a single aggregate computes every
column's measure, and ``stack`` turns the wide result into one row per
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# The feed's low-cardinality text columns, as value_counts reports them.
LOW_CARDINALITY_COLUMNS = [
    "category",
    "subcategory",
    "market",
    "market2",
    "segment",
    "order_priority",
    "ship_mode",
    "region",
    "country",
]


def _stack(columns: list[str], prefix: str) -> str:
    return ", ".join(f"'{c}', `{prefix}{c}`" for c in columns)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls, distinct non-NULL values, widest text
    (in code points) and largest integer."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        aggs.append(F.count_distinct(c).alias(f"d_{f.name}"))
        aggs.append(
            (F.max(F.length(c)) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")).alias(
                f"l_{f.name}"
            )
        )
        aggs.append(
            (F.max(c).cast("long") if isinstance(f.dataType, INTEGER_TYPES) else F.lit(None).cast("long")).alias(
                f"i_{f.name}"
            )
        )
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', `n_{f.name}`, `d_{f.name}`, `l_{f.name}`, `i_{f.name}`"
        for f in fields
    )
    return wide.selectExpr(
        "__rows",
        f"stack({len(fields)}, {rows}) AS (column_name, data_type, nulls, distinct_values, max_length, max_int)",
    ).select(
        "column_name",
        "data_type",
        F.col("__rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
        F.col("max_length").cast("int").alias("max_length"),
        F.col("max_int").cast("long").alias("max_int"),
    )


def string_widths(df: DataFrame) -> DataFrame:
    """Longest value (in code points) of each string column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    wide = df.agg(*[F.max(F.length(c)).alias(f"w_{c}") for c in cols])
    return wide.selectExpr(f"stack({len(cols)}, {_stack(cols, 'w_')}) AS (column_name, max_length)").select(
        "column_name", F.col("max_length").cast("int").alias("max_length")
    )


def integer_maxima(df: DataFrame) -> DataFrame:
    """Largest value of each integer column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES)]
    wide = df.agg(*[F.max(c).cast("long").alias(f"m_{c}") for c in cols])
    return wide.selectExpr(f"stack({len(cols)}, {_stack(cols, 'm_')}) AS (column_name, max_value)")


def value_counts(df: DataFrame, columns: list[str] = LOW_CARDINALITY_COLUMNS) -> DataFrame:
    """Frequency of each non-NULL value per column, ranked largest first."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    )
    counts = (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    )
    return counts.withColumn("rank", rank.cast("int"))


def discount_range(full: DataFrame) -> DataFrame:
    """Smallest and largest discount of the loaded lines."""
    return full.agg(
        F.min("discount").alias("min_discount"),
        F.max("discount").alias("max_discount"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("discount").isNull()).alias("null_discounts"),
    )


# --- DuckDB statements computing the same profiles, for tests of this module.

STRING_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(max(length({c})) AS INTEGER) AS max_length FROM feed_rows"
    for c in [
        "file_name", "category", "city", "country", "customer_id", "customer_name", "market",
        "order_id", "order_priority", "product_id", "product_name", "region", "segment",
        "ship_mode", "state", "subcategory", "market2",
    ]
)

INTEGER_MAXIMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(max({c}) AS BIGINT) AS max_value FROM feed_rows"
    for c in ["line_no", "record_count", "quantity", "row_id", "year", "weeknum"]
)

VALUE_COUNTS_SQL = "SELECT column_name, value, rows, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER) AS rank FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM feed_rows WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in LOW_CARDINALITY_COLUMNS
) + ")"
