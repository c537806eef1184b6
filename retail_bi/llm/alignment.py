"""How the tokens of two tokenizers correspond, text by text and over a corpus.

Both tokenizers divide the same bytes. Places where tokens of both end cut a text
into groups, the smallest stretches that both spell with whole tokens of their
own; tokens are linked if their bytes overlap.

The tokens of any stretch of a text form a fragment: an open beginning up to the
first common end, closed groups, and an open end after the last one. Two
fragments side by side make one fragment, in whichever order they are put
together. So a very long text is cut, its stretches are encoded by different
tasks, and their fragments are merged as a tree.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_bi.config import configure_session, scratch_root
from retail_bi.llm.units import UnitEncoder, byte_level_encoder, piece_encoder, safe_cuts
from retail_bi.sources.tables import read_table

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

#: Texts of more bytes are cut into stretches of about this size.
STRETCH_BYTES = 1 << 16
#: Fragments merged at once.
FAN_IN = 8


class Tokens(NamedTuple):
    """Ids side by side, and the place in the text where each one's bytes end."""

    ids: np.ndarray
    ends: np.ndarray


class Groups(NamedTuple):
    """Closed groups of several texts, with an entry for each text."""

    n_groups: np.ndarray
    #: ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers, group by group.
    spelled: list[bytes]
    #: Linked pairs of ids and how often each occurs; those of a text end at its entry in ``link_ends``.
    link_ends: np.ndarray
    a: np.ndarray
    b: np.ndarray
    n: np.ndarray


class Aligner:
    """Finds the groups and links of tokens from two vocabularies."""

    def __init__(self, a_size: int, b_size: int):
        self.sizes = a_size, b_size
        # Each id as written before a further id of its tokenizer, and as the last one of a group.
        written = [f"{i}{mark}" for n, marks in ((a_size, ",|"), (b_size, ",;")) for i in range(n) for mark in marks]
        self.written = pa.array(written)

    def close(self, a: Tokens, b: Tokens, stops: np.ndarray) -> Groups:
        """Groups of texts that end at ``stops``, where tokens of both end as well."""
        both = np.concatenate([a.ends, b.ends])
        both.sort(kind="stable")
        again = both[1:] == both[:-1]
        common, stretches = both[1:][again], both[np.append(True, ~again)] if len(both) else both
        text_of = np.searchsorted(stops, common)

        # Write each group's ids of the first tokenizer, then those of the second.
        group_a, group_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
        last_a, last_b = common[group_a] == a.ends, common[group_b] == b.ends
        b_upto = np.append(0, np.flatnonzero(last_b) + 1)
        a_upto = np.append(0, np.flatnonzero(last_a) + 1)
        order = np.empty(len(both), np.int64)
        order[np.arange(len(a.ids)) + b_upto[group_a]] = 2 * a.ids.astype(np.int64) + last_a
        order[np.arange(len(b.ids)) + a_upto[group_b + 1]] = 2 * (b.ids.astype(np.int64) + self.sizes[0]) + last_b
        out = self.written.take(pa.array(order))
        tokens_upto = np.searchsorted(a.ends, stops, "right") + np.searchsorted(b.ends, stops, "right")
        ends = np.frombuffer(out.buffers()[1], np.int32)[tokens_upto].tolist()
        letters = memoryview(out.buffers()[2] or b"")
        spelled = [bytes(letters[start : max(end - 1, start)]) for start, end in zip([0, *ends], ends)]

        # Between two ends next to each other lies one link.
        pair = a.ids[np.searchsorted(a.ends, stretches)].astype(np.int64) * self.sizes[1] + b.ids[np.searchsorted(b.ends, stretches)]
        pairs = self.sizes[0] * self.sizes[1]
        links, n = np.unique(np.searchsorted(stops, stretches) * pairs + pair, return_counts=True)
        link_ends = np.searchsorted(links, (np.arange(len(stops)) + 1) * pairs)
        a_ids, b_ids = np.divmod(links % pairs, self.sizes[1])
        return Groups(np.bincount(text_of, minlength=len(stops)), spelled, link_ends, a_ids, b_ids, n)


class Fragment(NamedTuple):
    """What is known of a stretch of a text.

    ``head`` and ``tail`` hold both tokenizers' tokens up to the first common end
    and after the last one: ids and where they end in the text. Without a common
    end all tokens are in ``head``, and ``closed`` is false.
    """

    head: tuple[list[int], list[int], list[int], list[int]]
    closed: bool
    n_a: int
    n_b: int
    n_groups: int
    spelled: str
    links: list[tuple[int, int, int]]
    tail: tuple[list[int], list[int], list[int], list[int]]


_NOTHING = ([], [], [], [])


def _joined(x, y):
    return tuple([*one, *other] for one, other in zip(x, y))


def fragment(aligner: Aligner, tokens: tuple[list[int], list[int], list[int], list[int]]) -> Fragment:
    """The fragment of those tokens of both tokenizers that end in one stretch of a text: ids and ends."""
    arrays = [np.asarray(x, np.int64) for x in tokens]
    common = np.intersect1d(arrays[1], arrays[3], assume_unique=True)
    if not len(common):
        return Fragment(tokens, False, 0, 0, 0, "", [], _NOTHING)

    def between(start: int, stop: int) -> tuple[list[int], list[int], list[int], list[int]]:
        kept = [slice(*np.searchsorted(ends, [start, stop], "right")) for ends in arrays[1::2]]
        return tuple(x[kept[n // 2]].tolist() for n, x in enumerate(arrays))

    first, last = common[0], common[-1]
    middle = between(first, last)
    groups = closed_groups(aligner, middle)
    return Fragment(between(-1, first), True, len(middle[0]), len(middle[2]), *groups, between(last, np.iinfo(np.int64).max))


def closed_groups(aligner: Aligner, tokens) -> tuple[int, str, list[tuple[int, int, int]]]:
    """Number of groups, the groups as written, and the links of tokens that begin and end together."""
    a_ids, a_ends, b_ids, b_ends = (np.asarray(x, np.int64) for x in tokens)
    if not len(a_ids):
        return 0, "", []
    found = aligner.close(Tokens(a_ids, a_ends), Tokens(b_ids, b_ends), a_ends[-1:])
    return int(found.n_groups[0]), found.spelled[0].decode(), list(zip(found.a.tolist(), found.b.tolist(), found.n.tolist()))


def merge(aligner: Aligner, x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two stretches side by side."""
    if not x.closed:
        return y._replace(head=_joined(x.head, y.head))
    if not y.closed:
        return x._replace(tail=_joined(x.tail, y.head))
    between = _joined(x.tail, y.head)
    n_groups, spelled, links = closed_groups(aligner, between)
    counts = Counter()
    for a, b, n in [*x.links, *links, *y.links]:
        counts[a, b] += n
    return Fragment(
        x.head,
        True,
        x.n_a + len(between[0]) + y.n_a,
        x.n_b + len(between[2]) + y.n_b,
        x.n_groups + n_groups + y.n_groups,
        ";".join(filter(None, [x.spelled, spelled, y.spelled])),
        [(a, b, n) for (a, b), n in counts.items()],
        y.tail,
    )


def whole_text(aligner: Aligner, x: Fragment) -> tuple[int, int, int, str, list[tuple[int, int, int]]]:
    """n_a, n_b, n_groups, groups and links of a fragment that covers a text from its start to its end."""
    start = Fragment(_NOTHING, True, 0, 0, 0, "", [], _NOTHING)
    done = merge(aligner, start, x)
    return done.n_a, done.n_b, done.n_groups, done.spelled, done.links


_LINKS = "array<struct<a:int,b:int,n:long>>"
_ARROW_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
_TEXT_FIELDS = f"n_a long, n_b long, n_groups long, groups string, links {_LINKS}"
_TEXT_NAMES = ["n_a", "n_b", "n_groups", "groups", "links"]
_OPEN = "array<array<int>>"
_FRAGMENT_FIELDS = f"head {_OPEN}, closed boolean, n_a long, n_b long, n_groups long, spelled string, links {_LINKS}, tail {_OPEN}"


class TokenizerPair(NamedTuple):
    """Files of a byte-level tokenizer and of a SentencePiece model."""

    a: str
    b: str

    def encoders(self) -> tuple[UnitEncoder, UnitEncoder]:
        return byte_level_encoder(self.a, specials_as_text=True), piece_encoder(self.b)

    def aligner(self) -> Aligner:
        if self not in _ALIGNERS:
            _ALIGNERS[self] = Aligner(*(len(e.token_bytes) for e in self.encoders()))
        return _ALIGNERS[self]


_ALIGNERS: dict[TokenizerPair, Aligner] = {}


def _whole_texts(pair: TokenizerPair):
    """Aligns rows of (row, text with a space before it)."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, encode_b), aligner = pair.encoders(), pair.aligner()
        for batch in batches:
            row = 0
            for (a, a_stops), (b, b_stops) in zip(encode_a.encode(batch.column(1)), encode_b.encode(batch.column(1))):
                texts = len(a_stops)
                a_text, b_text = (np.repeat(np.arange(texts), np.diff(stops, prepend=0)) for stops in (a_stops, b_stops))
                usable = np.ones(texts, bool)
                usable[a_text[a == encode_a.broken]] = usable[b_text[b == encode_b.broken]] = False
                a, b = a[usable[a_text]], b[usable[b_text]]
                n_a, n_b = (np.bincount(text[usable[text]], minlength=texts) for text in (a_text, b_text))
                a, b = Tokens(a, np.cumsum(encode_a.sizes[a])), Tokens(b, np.cumsum(encode_b.sizes[b]))
                stops = np.append(0, a.ends)[np.cumsum(n_a)][usable]
                found = aligner.close(a, b, stops)
                n_groups, link_ends = np.zeros(texts, np.int64), np.zeros(texts, np.int64)
                n_groups[usable], link_ends[usable] = found.n_groups, np.diff(found.link_ends, prepend=0)
                spelled = iter(found.spelled)
                links = pa.StructArray.from_arrays(
                    [pa.array(x.astype(kind)) for x, kind in ((found.a, np.int32), (found.b, np.int32), (found.n, np.int64))],
                    fields=list(_ARROW_LINK),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, texts),
                        pa.array(n_a),
                        pa.array(n_b),
                        pa.array(n_groups),
                        pa.array([next(spelled) if ok else b"" for ok in usable.tolist()], pa.binary()).cast(pa.string()),
                        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(link_ends)).astype(np.int32)), links),
                    ],
                    names=["row", *_TEXT_NAMES],
                )
                row += texts

    return aligned


def _stretches(size: int):
    """Cuts rows of (row, text) into (row, part, start, text) after every ``size`` bytes, at the next place where both tokenizers begin a token."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                cuts = safe_cuts(data)
                at = np.searchsorted(cuts, np.arange(size, len(data), size))
                ends = [0, *np.unique(cuts[at[at < len(cuts)]]).tolist(), len(data)]
                for part, (start, end) in enumerate(zip(ends, ends[1:])):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row.as_py()]), pa.array([part], pa.int32()), pa.array([start]), pa.array([data[start:end].tobytes().decode()])],
                        names=["row", "part", "start", "text"],
                    )

    return cut


def _fragment_rows(rows: list[tuple]) -> pa.RecordBatch:
    """A record batch of rows (row, part, fragment or None)."""
    opened = pa.list_(pa.list_(pa.int32()))
    kinds = [opened, pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(_ARROW_LINK), opened]
    columns = []
    for name, kind, values in zip(Fragment._fields, kinds, zip(*(f or [None] * len(kinds) for _, _, f in rows))):
        if name == "links":
            values = [None if v is None else [dict(zip("abn", link)) for link in v] for v in values]
        columns.append(pa.array(values, kind))
    keys = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32())]
    return pa.RecordBatch.from_arrays([*keys, *columns], names=["row", "part", *Fragment._fields])


def _read_fragment(row: dict) -> Fragment | None:
    """The fragment of a row, or None if its text can't be aligned."""
    if row["head"] is None:
        return None
    links = [(link["a"], link["b"], link["n"]) for link in row["links"]]
    return Fragment(**{name: row[name] for name in Fragment._fields} | {"links": links})


def _fragments(pair: TokenizerPair):
    """Encodes stretches (row, part, start, text) and finds their fragments; null where tokens don't give back the bytes."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, aligner = pair.encoders(), pair.aligner()
        for batch in batches:
            for at in range(len(batch)):
                tokens = []
                for encoder in encoders:
                    ((ids, _),) = encoder.encode(batch.column(3).slice(at, 1))
                    tokens += [ids.tolist(), (batch.column(2)[at].as_py() + np.cumsum(encoder.sizes[ids])).tolist()]
                broken = any(encoder.broken in ids for encoder, ids in zip(encoders, tokens[::2]))
                found = None if broken else fragment(aligner, tuple(tokens))
                yield _fragment_rows([(batch.column(0)[at].as_py(), batch.column(1)[at].as_py(), found)])

    return encoded


def _merged(pair: TokenizerPair):
    """Merges the fragments of a group of neighbours into one."""

    def merged(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["part"])
        found = [_read_fragment(row) for row in rows]
        whole = None if None in found else reduce(lambda x, y: merge(pair.aligner(), x, y), found)
        return pa.Table.from_batches([_fragment_rows([(rows[0]["row"], rows[0]["part"] // FAN_IN, whole)])])

    return merged


def _finished(pair: TokenizerPair):
    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _read_fragment(row)
                n_a, n_b, n_groups, groups, links = whole_text(pair.aligner(), found) if found else (0, 0, 0, "", [])
                values = [row["row"]], [n_a], [n_b], [n_groups], [groups], [[dict(zip("abn", link)) for link in links]]
                kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(_ARROW_LINK)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, values, kinds)], names=["row", *_TEXT_NAMES])

    return finished


def align_texts(
    texts: DataFrame,
    row_col: str,
    text_col: str,
    a: str | None = None,
    b: str | None = None,
    stretch_bytes: int = STRETCH_BYTES,
) -> DataFrame:
    """Align the tokens of two tokenizers in every text: ``row_col``, n_a, n_b, n_groups, groups and links.

    ``row_col`` holds a different long for each row. A space goes before each
    text, as the SentencePiece model ``b`` puts one there itself. Texts that are
    null or empty, or whose tokens don't give back every byte, have no tokens:
    zeros, an empty ``groups`` and no links. Links are pairs of ids and how often
    the text links them. Texts of more than ``stretch_bytes`` are encoded in
    stretches, by several tasks, with the same result.
    """
    spark = texts.sparkSession
    configure_session(spark)
    folder = os.environ.get("TOKENIZER_DIR", "")
    pair = TokenizerPair(a or os.path.join(folder, BYTE_LEVEL_TOKENIZER), b or os.path.join(folder, PIECE_TOKENIZER))
    spaced = F.concat(F.lit(" "), text_col)
    rows = texts.select(F.col(row_col).alias("row"), spaced.alias("text"))
    long = F.octet_length("text") > stretch_bytes
    usual = rows.filter(~long & (F.length("text") > 1)).mapInArrow(_whole_texts(pair), f"row long, {_TEXT_FIELDS}")
    none = rows.filter(F.col("text").isNull() | (F.length("text") == 1)).select(
        "row", *(F.lit(0).cast("long").alias(n) for n in _TEXT_NAMES[:3]), F.lit("").alias("groups"), F.array().cast(_LINKS).alias("links")
    )

    parts = rows.filter(long).mapInArrow(_stretches(stretch_bytes), "row long, part int, start long, text string").repartition("row", "part")
    fragments = parts.mapInArrow(_fragments(pair), f"row long, part int, {_FRAGMENT_FIELDS}").checkpoint()
    last_part = fragments.agg(F.max("part")).first()[0] or 0
    while last_part:
        near = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("block"))
        fragments = near.applyInArrow(_merged(pair), f"row long, part int, {_FRAGMENT_FIELDS}")
        last_part //= FAN_IN
    cut = fragments.mapInArrow(_finished(pair), f"row long, {_TEXT_FIELDS}")
    return usual.unionByName(none).unionByName(cut).withColumnRenamed("row", row_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each pair of ids, and whether no other partner of ``b`` has more."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("total"))
    return counts.withColumn("highest", F.max("total").over(Window.partitionBy("b"))).select(
        "a", "b", "total", (F.col("total") == F.col("highest")).alias("is_best")
    )


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document, and how common its links are."""
    folder = f"{scratch_root(spark)}/alignment-{uuid.uuid4().hex}"
    groups_sha256 = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    aligned = align_texts(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    aligned.withColumn("groups_sha256", groups_sha256).drop("groups").write.parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    link_counts(aligned).write.parquet(f"{folder}/links")

    # Spark broadcasts the counts only if the files written are small.
    links = aligned.select("doc_id", F.inline("links")).join(spark.read.parquet(f"{folder}/links"), ["a", "b"])
    scores = links.groupBy("doc_id").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum")
    )
    return aligned.join(scores, "doc_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")), "groups_sha256"
    )
