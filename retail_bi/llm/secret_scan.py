r"""Credentials in texts, by their form and by the randomness of their characters.

Known forms (assignments to a password or token, access key ids, long
hexadecimal strings) are found by patterns. Strings of no known form are
candidates if they are long and mix letters with digits, or are letters with
capitals inside: a window slides over them, and they are reported if its Shannon
entropy reaches what random strings of their character class have. Everything is built from Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.sources.tables import read_table

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"


class CharacterClass(NamedTuple):
    """Characters a random string may be made of, and the bits a character must carry."""

    name: str
    pattern: str
    min_entropy: float


#: The first class that a candidate fits decides. Fewer different characters carry
#: fewer bits: of 20 random letters and digits, 1% have less than their class asks for.
CLASSES = (
    CharacterClass("hex", r"[0-9a-fA-F]+", 2.9),
    CharacterClass("lower case", r"[0-9a-z]+", 3.38),
    CharacterClass("upper case", r"[0-9A-Z]+", 3.34),
    CharacterClass("letters", r"[A-Za-z]+", 3.58),
    CharacterClass("alphanumeric", r"[0-9A-Za-z]+", 3.64),
    CharacterClass("base64", r"[0-9A-Za-z+/_=-]+", 3.8),
)
_WITH_DIGIT = r"(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9])"
_CAPITALS_INSIDE = r"(?=[A-Za-z][a-z]*[A-Z])(?=[A-Za-z]+(?![0-9A-Za-z+/_=-]))"
CANDIDATE = rf"(?<![0-9A-Za-z+/_=-])(?:{_WITH_DIGIT}|{_CAPITALS_INSIDE})[0-9A-Za-z+/_=-]{{20,}}"
WINDOW = 20

#: High-entropy strings that are no secrets: alphabets, counting digits, content
#: hashes named as such, UUIDs and keys that documentation marks as examples.
ALLOWED = (
    r"(?i)abcdefghij",
    r"0123456789",
    r"(?i)^(sha(1|256|384|512)|md5)[-_=]",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|dummy",
)

#: Names of capitalised words are no secrets either: letters with a capital among
#: them, and at least three small letters after every capital or row of capitals.
CAPITALISED = r"^[a-z]*[A-Z][A-Za-z]*$"
SHORT_WORD = r"[A-Z](?:[a-z]{1,2}(?![a-z])|$)"

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column, block: int = 128) -> Column:
    """The sum of each number of an array and all before it.

    Sums are taken within blocks first: adding to one long array step by step
    would copy it as often.
    """

    def within(part: Column) -> Column:
        none = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("sums"))
        add = lambda done, n: F.struct((done.last + n).alias("last"), F.concat(done.sums, F.array(done.last + n)).alias("sums"))
        return F.aggregate(part, none, add)

    cut = lambda all_numbers: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_numbers) / block).cast("int")), lambda i: within(F.slice(all_numbers, i * block + 1, block))
    )
    none = F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("blocks"))
    shift = lambda done, part: F.struct(
        (done.last + part["last"]).alias("last"),
        F.concat(done.blocks, F.array(F.transform(part["sums"], lambda n: n + done.last))).alias("blocks"),
    )
    return F.aggregate(_with(numbers, cut), none, shift, lambda done: F.flatten(done.blocks))


def _spans(text: Column, pattern: str, kind: str, rank: int, keep: Column | None = None) -> Column:
    """Start and end of the matches of a pattern, from the lengths of matches and of the text between them.

    ``keep`` tells for each match whether it counts.
    """
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    keep = F.transform(sizes, lambda _: F.lit(True)) if keep is None else keep
    gaps = F.transform(F.split(text, pattern), F.length)
    ends = _with(sizes, lambda found: running_sums(F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, size: gap + size)))
    span = lambda at: F.struct(
        (at["end"] - at["size"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), at["end"].alias("end")
    )
    found = F.filter(F.arrays_zip(sizes.alias("size"), ends.alias("end"), keep.alias("keep")), lambda at: at["keep"])
    return F.when(text.rlike(pattern), F.transform(found, span)).otherwise(F.array().cast(_SPANS))


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits a character, of any ``window`` characters side by side.

    As the window moves on, only the counts of the characters that leave and
    enter change, and the entropy by their terms alone. A shorter string has an
    entropy of 0.
    """
    # A character that occurs n times takes n * log2(n) from the entropy: what the next occurrence adds to that.
    terms = [n * log2(n) if n else 0.0 for n in range(window + 1)]
    more = F.array(*(F.lit(after - before) for before, after in zip(terms, terms[1:])))
    start = F.struct(F.array().cast("array<int>").alias("inside"), F.lit(0.0).alias("terms"), F.lit(0.0).alias("best"))

    def slide(done: Column, enters: Column) -> Column:
        full = F.size(done.inside) == window
        stay = F.when(full, F.slice(done.inside, 2, window - 1)).otherwise(done.inside)
        added = lambda code: F.get(more, F.size(F.filter(stay, lambda other: other == code)))
        lost = F.when(full, added(F.get(done.inside, F.lit(0)))).otherwise(0.0)
        return F.struct(
            F.concat(stay, F.array(enters)).alias("inside"), (done.terms + added(enters) - lost).alias("terms"), done.best.alias("best")
        )

    def compare(done: Column) -> Column:
        entropy = F.when(F.size(done.inside) == window, F.log2(F.lit(float(window))) - done.terms / window).otherwise(0.0)
        return F.struct(done.inside.alias("inside"), done.terms.alias("terms"), F.greatest(done.best, entropy).alias("best"))

    codes = F.transform(F.split(string, ""), F.ascii)
    # Each step compares what the step before it left, so that its terms are worked out once.
    return F.aggregate(codes, start, lambda done, code: slide(compare(done), code), lambda done: compare(done).best)


def looks_random(string: Column) -> Column:
    """Whether a candidate's entropy reaches its character class and no allowed form explains it."""
    limit = reduce(
        lambda rest, one: F.when(string.rlike(f"^{one.pattern}$"), one.min_entropy).otherwise(rest), reversed(CLASSES), F.lit(99.0)
    )
    allowed = reduce(lambda a, b: a | b, (string.rlike(p) for p in ALLOWED))
    allowed |= string.rlike(CAPITALISED) & ~string.rlike(SHORT_WORD)
    return ~allowed & (window_entropy(string) >= limit)


def secret_spans(text: Column) -> Column:
    """All secrets of a text by start: an array of start, rank, kind and end.

    Kinds, in order of rank: assign (a value of 6 or more characters given to a
    password, token or key), access (access key ids of 20 or more), hex (24 or
    more hexadecimal digits) and entropy (other random strings). Places count
    characters from 0, end exclusive. Spans of different kinds may overlap. Null
    and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))
    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    return F.array_sort(
        F.concat(
            _spans(text, ASSIGNMENT, "assign", 0, F.transform(values, lambda value: F.length(value) >= 6)),
            _spans(text, ACCESS_KEY, "access", 1),
            _spans(text, HEXADECIMAL, "hex", 2),
            _spans(text, CANDIDATE, "entropy", 3, F.transform(candidates, looks_random)),
        )
    )


def documents_with_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda span: span.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda span: span.kind != "entropy")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
