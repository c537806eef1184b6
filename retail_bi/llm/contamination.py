"""Benchmark passages inside documents, exact or slightly edited.

Every window of a document that is as long as a benchmark item can be compared
with it by SimHash. A multi-index finds the items near a window's fingerprint:
if at most ``RADIUS`` of 64 bits differ, at least one of the 8 bytes differs in
``RADIUS // 8`` bits at most, so looking up each byte with its neighbours misses
none. Items found are then compared shingle by shingle, which alone decides.

A window can only reach the required similarity if most of its shingles occur
somewhere in the benchmark, so the others are passed over without a fingerprint.
"""

from __future__ import annotations

import functools
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from retail_bi.config import scratch_root
from retail_bi.llm.simhash import majority_bits
from retail_bi.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

#: Bits in which fingerprints may differ. Texts of 0.8 similarity differ in
#: about 10 bits, with a standard deviation of 3.
RADIUS = 23

#: Benchmark text searched for at once; a larger benchmark takes more passes.
BLOCK_CHARS = 20_000_000

#: ASCII characters other than letters and digits separate words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: An odd number, so that its powers can be undone, and its inverse among 64-bit numbers.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def separate_words(lower_text: str) -> bytes:
    """A lower-case text with a space for every character that isn't part of a word."""
    return lower_text.encode().translate(_WORD_BYTES)


@functools.lru_cache(maxsize=64)
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words: polynomials over the bytes of a word, then over words."""
    characters = np.frombuffer(text, np.uint8)
    in_word = characters != 32
    starts = np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1
    starts = np.concatenate([[0], starts]) if in_word[:1].any() else starts
    count = len(starts) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    bits = max(16, len(text).bit_length())
    terms = characters * in_word * _powers(_BASE, bits)[: len(text)]
    words = np.add.reduceat(terms, starts) * _powers(_INVERSE, bits)[starts]
    words = (words ^ (words >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = reduce(lambda done, i: done * np.uint64(_BASE) + words[i : i + count], range(1, size), words[:count])
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ordered array."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def weighted_similarity(a: list[bytes], b: list[bytes], size: int) -> float:
    """Shingles that two word lists share, by number of occurrences, as a share of all of theirs."""
    one, other = (Counter(zip(*(words[i:] for i in range(size)))) for words in (a, b))
    return (one & other).total() / max((one | other).total(), 1)


class PassageIndex:
    """Benchmark items that use shingles of one size, ready to be looked for."""

    def __init__(self, items: list[tuple[object, list[bytes]]], size: int):
        self.items, self.size = items, size
        hashes = [_shingle_hashes(b" ".join(words), size) for _, words in items]
        self.lengths = np.array([len(words) for _, words in items])
        self.shingles = {n: np.unique(np.concatenate([h for h, (_, w) in zip(hashes, items) if len(w) == n])) for n in set(self.lengths.tolist())}
        self.prints = np.array([majority_bits(h) for h in hashes], np.uint64)
        of_byte = self.prints.view(np.uint8).reshape(-1, 8).T
        self.lists = [[np.flatnonzero(row == value) for value in range(256)] for row in of_byte]
        flips = [sum(1 << b for b in bits) for n in range(RADIUS // 8 + 1) for bits in combinations(range(8), n)]
        self.flips = np.array(flips, np.uint8)
        self.known = np.unique(np.concatenate(hashes))
        # Most shingles are ruled out by their first bits, which is faster than a search.
        self.shift = np.uint64(64 - max(16, int(len(self.known) * 64).bit_length()))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.known >> self.shift] = True

    def within_radius(self, fingerprint: int, length: int) -> np.ndarray:
        """Numbers of all items of a length whose fingerprints differ in at most RADIUS bits."""
        own = np.uint64(fingerprint)
        found = [lists[v] for lists, byte in zip(self.lists, np.array([own]).view(np.uint8)) for v in self.flips ^ byte]
        near = np.unique(np.concatenate(found))
        near = near[self.lengths[near] == length]
        return near[np.bitwise_count(self.prints[near] ^ own) <= RADIUS]

    def windows(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Windows with most of their shingles in items of a length: that length, first word, words."""
        at = np.flatnonzero(self.seen[hashes >> self.shift])
        at = at[_among(hashes[at], self.known)] if len(at) else at
        for length, shingles in self.shingles.items() if len(at) else ():
            occurs = np.zeros(len(hashes) + 1, np.int64)
            occurs[at + 1] = _among(hashes[at], shingles)
            upto = np.cumsum(occurs)
            size = min(length - self.size + 1, len(hashes))
            # Of two sets of n shingles, m shared ones give a similarity of m / (2n - m).
            needed = 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY) * size - 1e-9
            for first in np.flatnonzero(upto[size:] - upto[:-size] >= needed).tolist():
                yield length, first, size + self.size - 1

    def matches(self, text: bytes) -> dict[object, tuple[float, int, int]]:
        """For each item found: its best similarity, and where that window starts and how long it is."""
        best: dict[object, tuple[float, int, int]] = {}
        hashes, words = _shingle_hashes(text, self.size), None
        for item_length, first, length in self.windows(hashes):
            words = words or text.split()
            window = words[first : first + length]
            for number in self.within_radius(majority_bits(hashes[first : first + length - self.size + 1]), item_length):
                item, item_words = self.items[number]
                similarity = weighted_similarity(window, item_words, self.size)
                if similarity >= MIN_SIMILARITY and (item not in best or similarity > best[item][0]):
                    best[item] = similarity, first, length
        return best


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[PassageIndex]:
    """Indexes of the benchmark, one at a time, each over a block of bounded size."""
    block: list[tuple[object, list[bytes]]] = []
    chars = 0
    for item, text in items.select(id_col, text_col).toLocalIterator():
        words = separate_words((text or "").lower()).split()
        if len(words) >= SHINGLE_WORDS:
            block.append((item, words))
            chars += len(text)
        if chars >= BLOCK_CHARS:
            yield PassageIndex(block, SHINGLE_WORDS)
            block, chars = [], 0
    if block:
        yield PassageIndex(block, SHINGLE_WORDS)


def short_items(items: DataFrame, text_col: str = "text") -> int:
    """How many benchmark items have too few words to be looked for."""
    words = F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    return items.filter(F.size(words) < SHINGLE_WORDS).count()


def _found(text: str | Column, index: PassageIndex, item_type: DataType) -> Column:
    """The items of one index that a text contains: an array of item_id, first_word, n_words, similarity."""
    fields = {"item_id": to_arrow_type(item_type), "first_word": pa.int64(), "n_words": pa.int64(), "similarity": pa.float64()}

    @F.arrow_udf(f"array<struct<item_id:{item_type.simpleString()},first_word:long,n_words:long,similarity:double>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for one in texts:
            best = index.matches(separate_words((one.as_py() or "").lower()))
            rows.append([dict(zip(fields, (item, first, n, similarity))) for item, (similarity, first, n) in best.items()])
        return pa.array(rows, pa.list_(pa.struct(list(fields.items()))))

    return found(text)


def benchmark_passages(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text", id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Every benchmark item that a document contains: ``doc_id``, item_id, first_word, n_words and similarity.

    Words are runs of letters and digits, without regard to case. An item is
    contained if a window of its length shares enough five-word shingles: a
    similarity of 0.8, counting repeats. Items under five words say nothing about
    a document and are not looked for; ``short_items`` counts them. Repeated items
    are reported once for each id. A null or empty text contains nothing.

    The benchmark is searched for in blocks, each of which is written before the
    next is read.
    """
    spark = docs.sparkSession
    item_type = items.schema[id_col].dataType
    folder = f"{scratch_root(spark)}/passages-{uuid.uuid4().hex}"
    kind = docs.schema[doc_id].dataType.simpleString()
    columns = f"`{doc_id}` {kind}, item_id {item_type.simpleString()}, first_word long, n_words long, similarity double"
    spark.createDataFrame([], columns).write.parquet(folder)
    for index in _blocks(items, id_col, text_col):
        docs.select(doc_id, F.inline(_found(doc_text, index, item_type))).write.mode("append").parquet(folder)
    return spark.read.schema(columns).parquet(folder)


def without_benchmark_passages(
    docs: DataFrame, items: DataFrame, doc_text: str = "text", id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the documents that contain an item as ``benchmark_passages`` finds them."""
    scratch_root(docs.sparkSession)
    searched = None
    for index in _blocks(items, id_col, text_col):
        # All blocks but the last are done with before the next is read.
        docs = docs if searched is None else searched.checkpoint()
        searched = docs.filter(F.size(_found(doc_text, index, items.schema[id_col].dataType)) == 0)
    return docs if searched is None else searched


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity; clean documents have no row."""
    return benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
