"""Token ids of whole documents, and the exact histogram of their lengths.

Most words of a corpus are repeats, so each task encodes a word once and looks
the rest up; the ids are those that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from retail_bi.config import configure_session
from retail_bi.operators.prefix import running_aggregate
from retail_bi.sources.tables import read_table

DEFAULT_TOKENIZER = "word_bpe_49k.json"

#: Text handed to the word lookup at once, and words that a task remembers (about 35 bytes each).
#: A block with more distinct words than that is remembered whole until the next new word.
_BLOCK_BYTES = 1_000_000
_MAX_WORDS = 300_000


class _KnownWords:
    """Token ids of words, found by a 64-bit hash of the word."""

    def __init__(self):
        self.hashes = np.zeros(1, np.uint64)
        self.first = np.zeros(1, np.int64)
        self.size = np.zeros(1, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)  # doubled when full, so that it is rarely copied
        self.used = 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of words, and whether they are known."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def add(self, hashes: np.ndarray, ids: list[np.ndarray]) -> None:
        order = np.argsort(hashes)
        size = np.fromiter(map(len, ids), np.int32, len(ids))
        first = self.used + np.cumsum(size, dtype=np.int64) - size
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.first = np.insert(self.first, at, first[order])
        self.size = np.insert(self.size, at, size[order])
        start, self.used = self.used, self.used + int(size.sum())
        while self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        np.concatenate(ids, out=self.ids[start : self.used])


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class DocumentEncoder:
    """Encodes texts with a tokenizer file, without special tokens.

    Tokenizers that drop white space encode word by word, so known words are
    looked up. Any other tokenizer, and any text that spells out one of the
    tokenizer's special tokens, is encoded as a whole.
    """

    def __init__(self, path: str, end_id: int | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.array([] if end_id is None else [end_id], "<u4")
        self.specials = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self._ids(" x\ty\n") == self._ids("x") + self._ids("y") and self._ids("X") == self._ids("x")
        self.parts_marks = self._ids("word, x. ") == [i for part in ("word", ",", "x", ".") for i in self._ids(part)]
        self.separator = self._ids("|")
        self.known = _KnownWords()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._ids(text), "<u4")

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Encode words by the hundred: one call for each would cost more than the encoding."""
        ids = []
        for at in range(0, len(words), 500):
            block = [w if "|" not in w else "" for w in words[at : at + 500]]
            joined = np.array(self.tokenizer.encode_batch_fast([" | ".join(block)], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(joined == self.separator[0])
            ids += [joined[start:stop] for start, stop in zip([0, *(cuts + 1)], [*cuts, len(joined)], strict=True)]
        return [self._whole(w) if "|" in w else found for w, found in zip(words, ids)]

    def _places(self, words: list[str]) -> np.ndarray:
        """Places of all ``words`` among the known ones, after learning the new ones."""
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        at, known = self.known.find(hashes)
        if known.all():
            return at
        if len(self.known.hashes) + np.count_nonzero(~known) > _MAX_WORDS:
            self.known = _KnownWords()
            known[:] = False  # the words of this block that were known are learnt again with the others
        new = np.flatnonzero(~known)
        self.known.add(hashes[new], self._encode_words([words[i] for i in new.tolist()]))
        return self.known.find(hashes)[0]

    def _looked_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.parts_marks:  # a word is the same with and without a mark after it
            texts = pc.replace_substring_regex(texts, r"([a-z])([,.;:!?])(\s|$)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        at = self._places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        known = self.known
        size = np.append(known.size[at], len(self.end)).astype(np.int64)
        first = np.append(known.first[at], 0)
        ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        index = np.insert(coded.indices.to_numpy(), ends, len(at))
        n = size[index]
        upto = np.cumsum(n)
        places = np.repeat(first[index] - (upto - n), n)
        places += np.arange(len(places))
        flat, last = known.ids[places], upto[ends + np.arange(len(ends))]
        if len(self.end):
            flat[last - 1] = self.end
        return flat, last

    def _block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.by_word:
            lower = pc.ascii_lower(texts)
            if not any(pc.any(pc.match_substring(lower, s)).as_py() for s in self.specials):
                return self._looked_up(lower)
        ids = [np.append(self._whole(t), self.end) for t in texts.to_pylist()]
        return np.concatenate(ids), np.cumsum([len(x) for x in ids])

    def encode(self, texts: pa.Array):
        """For blocks of ``texts`` in order: all their ids, and where each text's ids end."""
        texts = pc.fill_null(texts, "")
        size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        block = np.cumsum(size) // _BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield self._block(texts.slice(start, stop - start))


@functools.lru_cache(maxsize=2)
def encoder(path: str, end_id: int | None = None) -> DocumentEncoder:
    """The task's encoder: Python workers serve many tasks and keep what they have learnt."""
    return DocumentEncoder(path, end_id)


def token_length(text: str | Column, tokenizer: str | None = None) -> Column:
    """Number of token ids of a text; null counts as empty, so 0."""
    path = tokenizer_path(tokenizer)

    @F.arrow_udf("long")
    def length(texts: pa.Array) -> pa.Array:
        sizes = [np.diff(ends, prepend=0) for _, ends in encoder(path).encode(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]), pa.int64())

    return length(text)


def length_histogram(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Exact totals for every context limit at which they change.

    One row for each token length that occurs, taken as a context limit:

    * ``documents``: documents of exactly this length
    * ``documents_over``, ``tokens_over``: documents longer than the limit, and all their tokens
    * ``total_tokens``: tokens left when every document is truncated to the limit
    * ``share_within``: share of documents that fit; the smallest limit with at
      least q is the q-quantile of the lengths

    For a limit between two rows, take the row below it and add
    ``documents_over`` for each further token. Null and empty texts have length
    0. An empty table gives no rows.
    """
    configure_session(docs.sparkSession)
    counts = (
        docs.select(token_length(text_col, tokenizer).alias("context_limit"))
        .groupBy("context_limit")
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("tokens", F.col("context_limit") * F.col("documents"))
        .withColumn("longest_first", -F.col("context_limit"))
        .checkpoint()
    )
    over = running_aggregate(counts, "longest_first", "documents", "documents_over", inclusive=False)
    over = running_aggregate(over, "longest_first", "tokens", "tokens_over", inclusive=False)
    all_documents, all_tokens = counts.agg(F.sum("documents"), F.sum("tokens")).first()
    documents_over, tokens_over = (F.coalesce(c, F.lit(0)) for c in ("documents_over", "tokens_over"))
    return over.select(
        "context_limit",
        "documents",
        documents_over.alias("documents_over"),
        tokens_over.alias("tokens_over"),
        (F.lit(all_tokens) - tokens_over + F.col("context_limit") * documents_over).alias("total_tokens"),
        (1 - documents_over / F.lit(all_documents)).alias("share_within"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents, for every context limit."""
    return length_histogram(read_table(spark, sf_dir, "documents"))
