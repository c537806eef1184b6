"""Parse raw tab-separated feed lines into typed rows, JVM-side.

Format: one header line per file, then data lines of 27 tab-separated fields
in feed order. A field may be quoted with ``"``; inside quotes a doubled quote
is one quote and tabs are data. ``\\N`` and an unquoted empty field are NULL,
``""`` is an empty string. Timestamps are ``yyyy-MM-dd HH:mm:ss`` and must be
real dates; numbers use plain digits and ``.``.

Each line is tokenised with one regular expression (possessive quantifiers,
so long quoted fields do not backtrack), checked by re-joining the tokens,
decoded and type-checked with built-in expressions. Nothing runs in Python
workers. Lines that fail keep a reason instead of typed values; the strict
mode fails the whole job on the first bad line instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_bi.schemas import FEED_FIELDS

FIELD_COUNT = len(FEED_FIELDS)
# One field after its tab: a quoted run (doubled quotes inside) or an unquoted run.
TOKEN_PATTERN = '\t("(?:[^"]++|"")*+"|[^\t"]*+)'
NULL_MARKER = "\\N"
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"
TIMESTAMP_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def tokens(line: Column) -> Column:
    """The raw (still quoted) fields of a line."""
    return F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(TOKEN_PATTERN), 1)


def _decode_expr(name: str) -> str:
    """SQL expression decoding the raw field column ``name``."""
    return (
        f"CASE WHEN {name} IS NULL THEN NULL "
        f"WHEN length({name}) >= 2 AND startswith({name}, '\"') AND endswith({name}, '\"') "
        f"THEN replace(substring({name}, 2, length({name}) - 2), '\"\"', '\"') "
        f"WHEN {name} = '' OR {name} = '\\\\N' THEN NULL ELSE {name} END"
    )


def _typed(value: Column, dtype: T.DataType) -> Column:
    """The value in its feed type, NULL when it does not parse."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.DecimalType)):
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):
        parsed = F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT))
        checked = F.when(
            value.rlike(TIMESTAMP_PATTERN)
            & (F.date_format(parsed, TIMESTAMP_FORMAT) == value),
            parsed,
        )
        return checked.cast("timestamp_ntz")
    raise TypeError(f"unsupported feed type {dtype}")


def parse_lines(text: DataFrame, strict: bool = False) -> DataFrame:
    """Typed rows from raw lines (header and empty lines skipped).

    Columns: file_name, line_no, ok, error, then the 27 feed columns (NULL on
    failed lines). With ``strict`` the job fails on the first bad line.
    """
    data = text.filter((F.col("line_no") != 1) & (F.col("line") != ""))
    tokenised = data.withColumn("__raw", tokens(F.col("line")))
    count_ok = F.size("__raw") == FIELD_COUNT
    names = [n for n, _ in FEED_FIELDS]
    # Three projections (decode, type, judge) keep each generated method small.
    decoded = tokenised.select(
        "file_name",
        "line_no",
        F.when(count_ok, F.lit(None)).otherwise(
            F.concat(F.lit("fields: "), F.size("__raw").cast("string"))
        ).alias("__count_error"),
        (F.array_join("__raw", "\t") == F.col("line")).alias("__rejoin_ok"),
        *[F.when(count_ok, F.expr(_decode_expr(f"__raw[{i}]"))).alias(f"__d_{n}") for i, n in enumerate(names)],
    )
    typed = decoded.select(
        "file_name",
        "line_no",
        "__count_error",
        "__rejoin_ok",
        *[F.col(f"__d_{n}") for n in names],
        *[_typed(F.col(f"__d_{n}"), t).alias(n) for n, t in FEED_FIELDS],
    )
    problems = [F.when(F.col(f"__d_{n}").isNotNull() & F.col(n).isNull(), F.lit(f"bad {n}")) for n in names]
    error = F.coalesce(
        F.col("__count_error"),
        F.when(~F.col("__rejoin_ok"), F.lit("quoting")),
        *problems,
    )
    staged = typed.select("file_name", "line_no", error.alias("error"), *names)
    ok = F.col("error").isNull()
    if strict:
        message = F.concat(
            F.lit("bad feed line "),
            F.col("file_name"),
            F.lit(":"),
            F.col("line_no").cast("string"),
            F.lit(": "),
            F.col("error"),
        )
        ok = F.when(ok, F.lit(True)).otherwise(F.raise_error(message))
    return staged.select(
        "file_name",
        "line_no",
        ok.alias("ok"),
        "error",
        *[F.when(F.col("error").isNull(), F.col(n)).alias(n) for n in names],
    )


def header_names(text: DataFrame) -> DataFrame:
    """Each file's header fields as column names: lower case, spaces and
    dashes to underscores; ``collides`` flags names repeated in a file."""
    headers = text.filter(F.col("line_no") == 1).select(
        "file_name", F.posexplode(F.split(F.col("line"), "\t")).alias("pos", "raw_name")
    )
    named = headers.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        F.regexp_replace(F.lower(F.col("raw_name")), "[ -]", "_").alias("column_name"),
    )
    # A header has a few dozen fields: the window per file is small.
    dup = F.count(F.lit(1)).over(Window.partitionBy("file_name", "column_name"))
    return named.withColumn("collides", dup > 1)


def field_values(text: DataFrame) -> DataFrame:
    """The decoded fields of all data lines with the right field count: ``position`` (from 1), ``value``."""
    data = text.filter((F.col("line_no") != 1) & (F.col("line") != "")).select(tokens(F.col("line")).alias("__raw"))
    fields = data.filter(F.size("__raw") == FIELD_COUNT).select(F.posexplode("__raw").alias("pos", "raw"))
    return fields.select((F.col("pos") + 1).cast("int").alias("position"), F.expr(_decode_expr("raw")).alias("value"))


def type_fit(text: DataFrame) -> DataFrame:
    """For each feed column and candidate type: how many values fit, and the smallest that doesn't.

    Nothing is trimmed and an empty string fits no type. Every column has its
    four rows, also without any value; ``share`` is then NULL.
    """
    value = F.col("value")
    whole = value.rlike(INTEGER_PATTERN)
    moment = F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT))
    fits = {
        "int": whole & value.try_cast("int").isNotNull(),
        "bigint": whole & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(PLAIN_NUMBER_PATTERN),
        "timestamp": value.rlike(TIMESTAMP_PATTERN) & F.coalesce(F.date_format(moment, TIMESTAMP_FORMAT) == value, F.lit(False)),
    }
    judged = field_values(text).filter(value.isNotNull()).select("position", "value", *[fit.alias(name) for name, fit in fits.items()])
    candidates = [
        F.struct(
            F.lit(name).alias("candidate_type"),
            F.count_if(F.col(name)).alias("fitting"),
            F.min(F.when(~F.col(name), value)).alias("misfit"),
        )
        for name in fits
    ]
    found = judged.groupBy("position").agg(F.count(F.lit(1)).alias("non_null"), F.array(*candidates).alias("types"))
    found = found.select("position", "non_null", F.inline("types"))
    names = [(i, name, kind) for i, (name, _) in enumerate(FEED_FIELDS, 1) for kind in fits]
    every = text.sparkSession.createDataFrame(names, "position int, column_name string, candidate_type string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return every.join(found, ["position", "candidate_type"], "left").select(
        "column_name",
        "candidate_type",
        count("non_null").alias("non_null"),
        count("fitting").alias("fitting"),
        F.try_divide("fitting", "non_null").alias("share"),
        "misfit",
    )


def infer_schema(text: DataFrame) -> DataFrame:
    """Column names and types inferred from the text feed's values.

    Per position: the header's normalised name, the narrowest type all
    non-NULL values fit (int, bigint, double, timestamp, else string), the
    NULL count and the longest value. Lines with a wrong field count are
    left out.
    """
    names = header_names(text).groupBy("position").agg(F.min("column_name").alias("column_name"))
    values = field_values(text)
    v = F.col("value")
    present = v.isNotNull()
    stats = values.groupBy("position").agg(
        F.count_if(~present).alias("nulls"),
        F.count_if(present).alias("filled"),
        F.count_if(present & v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull()).alias("ints"),
        F.count_if(present & v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()).alias("bigints"),
        F.count_if(present & v.rlike(DECIMAL_PATTERN)).alias("doubles"),
        F.count_if(present & v.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(v, F.lit(TIMESTAMP_FORMAT)).isNotNull()).alias(
            "timestamps"
        ),
        F.max(F.length(v)).alias("max_length"),
    )
    filled = F.col("filled")
    inferred = (
        F.when(filled == 0, "string")
        .when(F.col("ints") == filled, "int")
        .when(F.col("bigints") == filled, "bigint")
        .when(F.col("doubles") == filled, "double")
        .when(F.col("timestamps") == filled, "timestamp")
        .otherwise("string")
    )
    return stats.join(names, "position", "left").select(
        "position",
        "column_name",
        inferred.alias("inferred_type"),
        F.col("nulls").cast("long"),
        F.col("max_length").cast("int"),
    )


# --- DuckDB statement computing the same header names, for tests of this module.

NORMALIZE_HEADER_NAMES_SQL = """WITH h AS (
    SELECT file_name, string_split(line, chr(9)) AS parts FROM feed_text WHERE line_no = 1
), f AS (
    SELECT file_name, CAST(i AS INTEGER) AS position, parts[i] AS raw_name,
           regexp_replace(lower(parts[i]), '[ -]', '_', 'g') AS column_name
    FROM h, range(1, len(parts) + 1) t(i)
)
SELECT file_name, position, raw_name, column_name,
       count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM f"""
