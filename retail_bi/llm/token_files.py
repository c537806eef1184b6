"""Token ids of a corpus in files that give any token without decoding its neighbours.

Ids are stored as directly addressable codes. The lowest eight bits of every id
form the first level, with one bit each that says whether the id goes on; the
next eight bits of those that do form the second level, and so on. A directory
counts the continuation bits before every 64th, so that the place of an id in the
next level takes one look-up and one bit count. Small ids take little room, and
reading a token costs the same wherever it stands.

The files are Parquet files of segments. A segment holds whole documents with
their codes; documents stand in ascending order of their ids in a segment, in a
file and over all files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_bi.config import configure_session, scratch_root
from retail_bi.llm.units import byte_level_encoder
from retail_bi.sources.tables import read_table

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

#: Ids after which a segment ends with the document at hand.
SEGMENT_IDS = 1 << 16

#: A task has one encoder here, which may remember more units and look up larger blocks.
_KNOWN_UNITS = 1_000_000
_BLOCK_BYTES = 1_000_000


class Level(NamedTuple):
    """One chunk of eight bits of each id that reaches this level."""

    chunks: np.ndarray
    #: Whether each id goes on in the next level, 64 to a word, the first in the lowest bit.
    more: np.ndarray
    #: Ids that go on before each word of ``more``.
    before: np.ndarray


def pack_codes(ids: np.ndarray) -> list[Level]:
    """The levels of unsigned ids; no levels for no ids."""
    levels = []
    while len(ids):
        rest = ids >> 8
        goes_on = rest > 0
        bits = np.zeros(-(-len(ids) // 64) * 64, bool)
        bits[: len(ids)] = goes_on
        more = np.packbits(bits, bitorder="little").view("<u8")
        before = np.cumsum(np.bitwise_count(more), dtype=np.uint32) - np.bitwise_count(more)
        levels.append(Level(ids.astype(np.uint8), more, before.astype("<u4")))
        ids = rest[goes_on]
    return levels


def read_codes(levels: list[Level], at: np.ndarray) -> np.ndarray:
    """The ids at places ``at``, in any order, each found by itself."""
    ids, reading = np.zeros(len(at), "<u4"), np.arange(len(at))
    for number, level in enumerate(levels):
        if not len(at):
            break
        ids[reading] |= level.chunks[at].astype(np.uint32) << np.uint32(8 * number)
        word, bit = level.more[at >> 6], (at & 63).astype(np.uint64)
        goes_on = (word >> bit & np.uint64(1)).astype(bool)
        earlier = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        at, reading = (level.before[at >> 6] + earlier)[goes_on].astype(np.int64), reading[goes_on]
    return ids


def stored_levels(levels: list[dict]) -> list[Level]:
    """The levels of a segment as read from a file."""
    kinds = {"chunks": np.uint8, "more": "<u8", "before": "<u4"}
    return [Level(**{name: np.frombuffer(level[name], kind) for name, kind in kinds.items()}) for level in levels]


_LEVELS = "array<struct<chunks:binary,more:binary,before:binary>>"
_ARROW_LEVELS = pa.list_(pa.struct({name: pa.binary() for name in Level._fields}))


def write_token_files(
    docs: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> None:
    """Write the ids of all texts into a new ``folder``, each document followed by ``end_id``.

    A null text counts as empty and gives just ``end_id``. Documents without an
    id come first; those with equal ids stand side by side, ordered by text. The
    tokenizer is a byte-level one; special tokens are not added, but a text that
    spells one out gets its id. An empty table gives files without segments.
    """
    configure_session(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_TOKENIZER)
    id_type = docs.schema[id_col].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        names, parts, sizes, file = [], [], [], None

        def segment() -> pa.RecordBatch:
            levels = [{k: v.tobytes() for k, v in level._asdict().items()} for level in pack_codes(np.concatenate(parts))]
            row = [[file], [before], [sizes], [levels]]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), _ARROW_LEVELS]
            doc_ids = pa.concat_arrays(names)
            ids = pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids)
            return pa.RecordBatch.from_arrays([*map(pa.array, row, kinds), ids], names=["file", "before", "lengths", "levels", "ids"])

        for batch in batches:
            file, row = batch.column(2)[0].as_py() if len(batch) else file, 0
            for ids, ends in byte_level_encoder(path, False, _KNOWN_UNITS, _BLOCK_BYTES).encode(batch.column(1)):
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                # A segment ends with the first document that reaches its size.
                first = start = 0
                while first < len(ends):
                    room = SEGMENT_IDS - sum(sizes)
                    stop = min(int(np.searchsorted(ends, start + room)) + 1, len(ends))
                    names.append(batch.column(0).slice(row + first, stop - first))
                    parts.append(ids[start : ends[stop - 1]])
                    sizes += np.diff(ends[first:stop], prepend=start).tolist()
                    first, start = stop, int(ends[stop - 1])
                    if sum(sizes) >= SEGMENT_IDS:
                        yield segment()
                        before += sum(sizes)
                        names, parts, sizes = [], [], []
                row += len(ends)
        if sizes:
            yield segment()

    (
        docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .withColumn("file", F.spark_partition_id())
        .mapInArrow(segments, f"file int, before long, lengths array<long>, levels {_LEVELS}, ids array<{id_type}>")
        .write.parquet(folder)
    )


def read_documents(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the token files: its id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included.
    """
    segments = spark.read.parquet(folder)
    id_type = segments.schema["ids"].dataType.elementType

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, lengths, levels, names = (batch.column(i)[row] for i in range(4))
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                found = read_codes(stored_levels(levels.as_py()), np.arange(ends[-1]))
                offsets = pa.py_buffer((4 * np.append(0, ends)).astype(np.int32))
                ids = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(start.as_py() + ends - sizes), lengths.values, ids],
                    names=[id_col, "start", "n_tokens", "ids"],
                )

    # One row for each file.
    totals = segments.groupBy("file").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    return (
        segments.join(F.broadcast(starts), "file")
        .select((F.col("file_start") + F.col("before")).alias("start"), "lengths", "levels", "ids")
        .mapInArrow(documents, f"`{id_col}` {id_type.simpleString()}, start long, n_tokens long, ids binary")
    )


def stored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back, and give each document's place and checksum."""
    folder = f"{scratch_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, sf_dir, "documents"), folder)
    return read_documents(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
