"""Compare the typed feed with the archived text of the same files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_bi.operators.lookup import lookup
from retail_bi.schemas import FEED_COLUMNS
from retail_bi.sources.raw_text import parse_lines

_LINE = ["file_name", "line_no"]


def differing_columns(one: str, other: str, columns: list[str]) -> F.Column:
    """Names of the columns in which two structs differ, in order; NULL equals only NULL."""
    names = F.array(*(F.when(~F.col(f"{one}.{c}").eqNullSafe(F.col(f"{other}.{c}")), F.lit(c)) for c in columns))
    return F.array_compact(names)


def archive_line_check(archive: DataFrame, rows: DataFrame) -> DataFrame:
    """The lines on which archive and typed feed disagree, in files that the archive has.

    ``problem`` is unparsed (the archived line can't be read), not_typed or
    not_archived (the line is on one side only), or differs, with the names in
    ``differing_columns``. Headers and empty lines don't count as archived.
    """
    archived = parse_lines(archive).select(*_LINE, "ok", F.struct(*FEED_COLUMNS).alias("archived"))
    typed = (
        rows.join(lookup(archive.select("file_name").distinct()), "file_name", "left_semi")
        .dropDuplicates(_LINE)
        .select(*_LINE, F.struct(*FEED_COLUMNS).alias("typed"))
    )
    both = archived.join(typed, _LINE, "full").withColumn("differing_columns", differing_columns("typed", "archived", FEED_COLUMNS))
    problem = (
        F.when(~F.col("ok"), "unparsed")
        .when(F.col("typed").isNull(), "not_typed")
        .when(F.col("archived").isNull(), "not_archived")
        .when(F.size("differing_columns") > 0, "differs")
    )
    return (
        both.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select(*_LINE, "problem", F.when(F.col("problem") == "differs", F.col("differing_columns")).alias("differing_columns"))
    )
