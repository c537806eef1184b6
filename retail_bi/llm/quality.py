"""Document quality from rules that vote, weighed by how reliable they prove to be.

Each rule calls a text good or bad, or abstains. No rule decides alone:
expectation-maximisation estimates from the votes of the whole corpus how often
each rule is right about good and about bad texts, and turns the votes on a
text into the probability that it is good. The estimate needs only the number
of texts with each combination of votes, a table whose size is bounded by the
number of rules.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.config import configure_session
from retail_bi.sources.tables import read_table

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_ended_lines", "n_upper_words", "n_distinct_words", "n_marks", "n_punctuation",
)

#: Bytes that are no ASCII punctuation or symbols.
_UNMARKED = bytes(b for b in range(256) if b > 127 or b <= 32 or chr(b).isalnum())


def measure_text(text: bytes) -> tuple[int, ...]:
    """The MEASURES of a UTF-8 text; words stand between ASCII white space."""
    words = text.split()
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        counts, covered = Counter(triples), 0  # words before ``covered`` are counted
        for i, triple in enumerate(triples):
            if counts[triple] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line.strip() for line in text.split(b"\n")]
    full = [(line, kept) for line, kept in zip(text.split(b"\n"), lines) if kept]
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(text.count(c) for c in (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")),
        len(full) - len({line for line, _ in full}),
        repeated,
        len(full),
        sum(kept.endswith((b".", b"!", b"?", b":", b";", b'"', b")")) for _, kept in full),
        sum(map(bytes.isupper, words)),
        len(set(words)),
        text.count(b"!") + text.count(b"?"),
        len(text.translate(None, _UNMARKED)),
    )


def measures(text: str | Column) -> Column:
    """The MEASURES of a text as a struct of longs; a null text has no words."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in MEASURES) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        rows = [measure_text(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
        columns = np.array(rows, np.int64).reshape(-1, len(MEASURES)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))

    return measure(text)


class Rule(NamedTuple):
    """Calls a text bad where ``value`` is over ``bad``, and good where it is under ``good``."""

    name: str
    value: Column
    good: float
    bad: float


def rules() -> list[Rule]:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return [
        Rule("repeats phrases", share("n_repeat_words", "n_words"), 0.1, 0.3),
        Rule("repeats words", 1 - share("n_distinct_words", "n_words") - F.log10(F.greatest("n_words", F.lit(10))) / 5, 0.1, 0.3),
        Rule("repeats lines", share("n_dup_lines", "n_lines"), 0.05, 0.3),
        Rule("symbols", share("n_symbols", "n_words"), 0.02, 0.1),
        Rule("capitals", share("n_upper_words", "n_words"), 0.1, 0.25),
        Rule("exclamations", share("n_marks", "n_words"), 0.05, 0.2),
        Rule("punctuation", share("n_punctuation", "word_chars"), 0.05, 0.1),
        Rule("lines without an end", 1 - share("n_ended_lines", "n_lines"), 0.3, 0.7),
        Rule("word length", F.abs(share("word_chars", "n_words") - 6), 2.5, 5),
    ]


def votes() -> Column:
    """A text's votes in the order of the rules: + for good, - for bad, 0 for none."""
    return F.concat(*(F.when(r.value > r.bad, "-").when(r.value < r.good, "+").otherwise("0") for r in rules()))


def estimate_quality(counts: dict[str, int], steps: int = 200) -> dict[str, float]:
    """Probability of a good text for each combination of votes, from the number of texts with each.

    A text is first taken for good if no rule calls it bad, for doubtful if one
    does, and for bad if more do: bad texts pass most rules, so good votes say
    little. Then how each rule votes on good and on bad texts, and how common good texts are,
    are estimated from these probabilities, and these again from the votes,
    until they settle.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    number = np.array([counts[p] for p in patterns], float)
    cast = np.array([[[vote == kind for kind in "+-0"] for vote in p] for p in patterns], float)
    good = np.array([0.95, 0.5, 0.05])[np.minimum(cast[:, :, 1].sum(1).astype(int), 2)]
    for _ in range(steps):
        sides = np.stack([good, 1 - good]) * number
        # One made-up vote of each kind keeps chances above zero.
        chances = np.einsum("sp,prk->srk", sides, cast) + 1
        chances /= chances.sum(2, keepdims=True)
        log = np.einsum("srk,prk->sp", np.log(chances), cast) + np.log(sides.sum(1) + 1)[:, None]
        new = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        settled = np.abs(new - good).max() < 1e-6
        good = new
        if settled:
            break
    return dict(zip(patterns, good.tolist()))


def judge(measured: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Add votes, quality, base_failed and kept to rows with the MEASURES as columns.

    ``base_failed`` is true under 50 words, or where repeated phrases make up
    over half of the words; such texts are never kept. Others are kept from a
    ``quality`` (the probability of a good text) of ``min_quality``.
    """
    voted = measured.withColumn("votes", votes())
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = dict(voted.groupBy("votes").count().collect())  # at most 3 combinations for each rule, multiplied
    quality = measured.sparkSession.createDataFrame(list(estimate_quality(counts).items()), "votes string, quality double")
    return (
        voted.join(F.broadcast(quality), "votes", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.coalesce("quality", F.lit(0.0)) >= min_quality))
    )


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that the rules keep, with their columns as they were. Null and empty texts go."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    measured = docs.select(row, measures(text_col).alias("measures")).select("row", "measures.*")
    return judge(measured).filter("kept").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures, votes and verdict for every document."""
    configure_session(spark)
    docs = read_table(spark, sf_dir, "documents")
    measured = docs.select("doc_id", measures("text").alias("measures")).select("doc_id", "measures.*").checkpoint()
    return judge(measured).select("doc_id", *MEASURES[:5], "base_failed", "kept", "votes", "quality")
