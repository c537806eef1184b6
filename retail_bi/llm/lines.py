"""Passages of lines that a corpus repeats, removed but for their first copy.

Every line that lies in a repeated passage of PASSAGE_WORDS words or more is
found, wherever the passage starts and whatever surrounds it: from each line the
shortest run of lines with so many words is listed, and so is the shortest run
that ends there. Any such passage is covered by runs that lie inside it, and they
are the same in each of its copies.

Shorter passages are found by chunks: documents are also cut where a rolling hash
over the last lines is higher than one line earlier and later, so that a chunk
has two lines at least and three on average. The cuts depend on nearby lines only.
Runs and chunks with equal hashes are compared byte by byte before any copy is
removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retail_bi.config import configure_session
from retail_bi.sources.tables import read_table

#: Lines that the rolling hash covers.
WINDOW_LINES = 2

#: Repeated passages of so many words always go; shorter chunks count from MIN_WORDS words.
PASSAGE_WORDS = 50
MIN_WORDS = 10

#: Bits of the table by which runs that surely occur once are passed over (8 MB).
_FILTER_BITS = 26

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _chunk_cuts(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where chunks start and end: at peaks of the rolling hash, and around lines that are a passage alone."""
    rolling = hashes.copy()
    for back in range(1, WINDOW_LINES):
        rolling[back:] += hashes[:-back] * np.uint64(pow(_FACTOR, back, 1 << 64))
    padded = np.concatenate([[0], rolling, [0]]).astype(np.uint64)
    long = words >= PASSAGE_WORDS
    peak = (padded[:-2] < rolling) & (rolling > padded[2:])
    return np.unique(np.concatenate([[0], np.flatnonzero(peak | long) + 1, np.flatnonzero(long), [len(words)]]))


def repeatable_runs(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of lines to look for elsewhere: their hashes, first lines and numbers of lines."""
    hashes = np.fromiter(map(xxh64_intdigest, lines), np.uint64, len(lines))
    words = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
    upto = np.concatenate([[0], np.cumsum(words)])

    # Runs start and end with a line that has words.
    worded = np.flatnonzero(words)
    starts = worded[upto[-1] - upto[worded] >= PASSAGE_WORDS]
    stops = worded[upto[worded + 1] >= PASSAGE_WORDS] + 1
    cuts = _chunk_cuts(hashes, words)
    chunk = (np.diff(cuts) > 1) & (np.diff(upto[cuts]) >= MIN_WORDS)
    first = np.concatenate([starts, np.searchsorted(upto, upto[stops] - PASSAGE_WORDS, "right") - 1, cuts[:-1][chunk]])
    end = np.concatenate([np.searchsorted(upto, upto[starts] + PASSAGE_WORDS), stops, cuts[1:][chunk]])
    first, end = np.divmod(np.unique(first * (len(lines) + 1) + end), len(lines) + 1)

    # A polynomial over the hashes of a run's lines, whatever comes before it.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_FACTOR, len(lines)), dtype=np.uint64)])
    value = (sums[end] - sums[first]) * _powers(_INVERSE, len(lines))[first]
    return value ^ (value >> np.uint64(32)), first, end - first


def _lines(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().split(b"\n")


def _run_hashes(text: str | Column) -> Column:
    """Hashes of all runs of a text."""

    @F.arrow_udf("array<long>")
    def run_hashes(texts: pa.Array) -> pa.Array:
        rows = [repeatable_runs(_lines(t))[0] if t.is_valid else np.zeros(0, np.uint64) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return run_hashes(text)


def _filter_table(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of the last bits of a hash: whether one of ``hashes`` has it."""
    slot = F.col("hash").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    bit = F.expr(f"shiftleft(1L, CAST(hash & {(1 << 6) - 1} AS INT))")
    rows = hashes.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table


def _runs_in(text: str | Column, table: np.ndarray, with_text: bool) -> Column:
    """The runs whose hash has its bit set in a filter table: hash, and either their text or their place."""
    fields = {"hash": pa.int64()} | ({"run": pa.binary()} if with_text else {"first": pa.int32(), "lines": pa.int32()})

    @F.arrow_udf("array<struct<hash:long,run:binary>>" if with_text else "array<struct<hash:long,first:int,lines:int>>")
    def runs_in(texts: pa.Array) -> pa.Array:
        rows = []
        for one in texts:
            lines = _lines(one) if one.is_valid else []
            hashes, first, count = repeatable_runs(lines)
            slot = (hashes & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)
            found = np.flatnonzero(table[slot >> 6] >> (slot & 63) & 1)
            places = zip(hashes[found].view(np.int64).tolist(), first[found].tolist(), count[found].tolist())
            if with_text:
                # A text that repeats itself gives each of its runs once.
                rows.append([dict(zip(fields, run)) for run in {(h, b"\n".join(lines[at : at + n])) for h, at, n in places}])
            else:
                rows.append([dict(zip(fields, place)) for place in places])
        return pa.array(rows, pa.list_(pa.struct(list(fields.items()))))

    return runs_in(text)


def _without_lines(text: Column, runs: Column) -> Column:
    """A text without the lines of ``runs``, and the number of these lines."""

    @F.arrow_udf("struct<text:string,removed:long>")
    def without_lines(texts: pa.Array, copies: pa.Array) -> pa.Array:
        left, removed = [], []
        for one, runs in zip(texts, copies):
            if not runs.is_valid or not one.is_valid:
                left.append(None)
                removed.append(0)
                continue
            lines = _lines(one)
            # One more run covers a line from where a run starts, and one fewer from where it ends.
            change = np.zeros(len(lines) + 1, np.int64)
            np.add.at(change, runs.values.field("first").to_numpy(), 1)
            np.add.at(change, runs.values.field("end").to_numpy(), -1)
            covered = np.cumsum(change[:-1]) > 0
            left.append(b"\n".join(line for line, gone in zip(lines, covered.tolist()) if not gone))
            removed.append(int(covered.sum()))
        return pa.StructArray.from_arrays([pa.array(left, pa.binary()).view(pa.string()), pa.array(removed, pa.int64())], names=["text", "removed"])

    return without_lines(text, runs)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the later copies of repeated passages, and ``removed_lines``, their number of lines.

    The copy that stays is the one in the document with the smallest id (null
    first), and there the first; of copies that overlap it, nothing is removed.
    Rows that are equal in id and text count as one document. The lines around a
    removed passage stay as they are. Null texts stay null; a text whose lines
    all go becomes empty.
    """
    configure_session(docs.sparkSession)
    hashes = docs.select(F.explode(_run_hashes(text_col)).alias("hash"))
    table = _filter_table(hashes.groupBy("hash").count().filter("count > 1"))
    # Two hashes name a row by id and text, also where ids are null or repeated.
    row = [F.xxhash64(id_col, text_col).alias("row_hash"), F.xxhash64(text_col).alias("text_hash")]
    places = docs.select(F.col(id_col).alias("id"), *row, F.inline(_runs_in(text_col, table, False))).checkpoint()
    repeated = (
        places.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "row_hash", "text_hash", "first")).alias("kept"))
        .filter("copies > 1")
        .drop("copies")
    )
    # Equal runs meet here as one row; a hash that two different texts share proves nothing.
    texts = docs.select(F.inline(_runs_in(text_col, table, True))).distinct()
    equal = texts.groupBy("hash").count().filter("count = 1").select("hash")
    same_row = (F.col("row_hash") == F.col("kept.row_hash")) & (F.col("text_hash") == F.col("kept.text_hash"))
    copies = (
        places.join(repeated.join(equal, "hash"), "hash")
        .filter(~(same_row & (F.col("first") < F.col("kept.first") + F.col("lines"))))
        .groupBy("row_hash", "text_hash")
        .agg(F.collect_set(F.struct("first", (F.col("first") + F.col("lines")).alias("end"))).alias("copied_runs"))
    )
    text = F.col("row")[text_col]
    return (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *row)
        .join(copies, ["row_hash", "text_hash"], "left")
        .withColumn("left", _without_lines(F.when(F.col("copied_runs").isNotNull(), text), F.col("copied_runs")))
        .select(
            F.col("row").withField(f"`{text_col}`", F.when(F.col("left.removed") > 0, F.col("left.text")).otherwise(text)).alias("row"),
            F.col("left.removed").alias("removed_lines"),
        )
        .select("row.*", "removed_lines")
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that earlier documents have."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)
