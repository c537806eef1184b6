"""Packing documents into token sequences of a fixed capacity.

The packing is found for the whole corpus at once, from the number of pieces
of each length: a table of at most ``capacity`` rows, whatever the corpus size.
Large pieces (over a third of the capacity) are matched first, two to a
sequence; smaller ones then go where they leave the least room. The result is a
short list of runs such as "the first 5,000 pieces of 700 tokens go to
sequences 0 to 4,999, after the large piece", by which every piece finds its
place from its length and its number among the pieces of that length.

The ids are written once, by the tasks that encode them; each task numbers its
own pieces of each length. Only counts move between tasks after that.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_bi.config import configure_session, scratch_root
from retail_bi.llm.tokens import encoder, tokenizer_path
from retail_bi.sources.tables import read_table

CAPACITY = 2048
END_ID = 0


class Run(NamedTuple):
    """Pieces ``first_rank`` to ``last_rank`` of one length: ``per_sequence`` in each sequence from
    ``first_sequence`` on, side by side from ``first_offset``."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Sequences:
    """Sequences opened so far, in groups that have the same room left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self.rooms: list[int] = []
        self.groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, how many)

    def add(self, room: int, first: int, number: int) -> None:
        if number:
            if not self.groups[room]:
                insort(self.rooms, room)
            self.groups[room].append((first, number))

    def open(self, number: int) -> int:
        self.opened += number
        return self.opened - number

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """The group with the least room that holds ``length``: its room, first sequence and number."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        group = self.groups[room].pop()
        if not self.groups[room]:
            self.rooms.pop(at)
        return room, *group


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity`` tokens."""
    left = {length: n for length, n in counts.items() if n}
    placed: dict[int, int] = defaultdict(int)
    sequences, runs = _Sequences(capacity), []

    def place(length: int, pieces: int, first: int, per_sequence: int, offset: int) -> None:
        rank = placed[length]
        runs.append(Run(length, rank, rank + pieces - 1, first, per_sequence, offset))
        placed[length] += pieces
        left[length] -= pieces

    # Large pieces: the longest one left takes the longest partner that fits beside it.
    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        partners = [x for x in large if x <= capacity - length and left[x] > (x == length)]
        partner = partners[-1] if partners else None
        if partner is None:
            number = left[length]
            first = sequences.open(number)
            place(length, number, first, 1, 0)
            sequences.add(capacity - length, first, number)
        elif partner == length:
            number = left[length] // 2
            first = sequences.open(number)
            place(length, 2 * number, first, 2, 0)
            sequences.add(capacity - 2 * length, first, number)
        else:
            number = min(left[length], left[partner])
            first = sequences.open(number)
            place(length, number, first, 1, 0)
            place(partner, number, first, 1, length)
            sequences.add(capacity - length - partner, first, number)
        large = [x for x in large if left[x]]

    # Small pieces, longest first: into the tightest room left, as many as fit there.
    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            group = sequences.take_tightest(length)
            if group is None:
                number = -(-left[length] // (capacity // length))
                group = capacity, sequences.open(number), number
            room, first, number = group
            per_sequence = min(room // length, left[length])
            filled = min(number, left[length] // per_sequence)
            place(length, filled * per_sequence, first, per_sequence, capacity - room)
            sequences.add(room - per_sequence * length, first, filled)
            sequences.add(room, first + filled, number - filled)
    return runs


def encode_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut where they pass ``capacity``.

    Returns ``id_col``, piece (from 0), start (ids of the document before the
    piece), length, ids (little-endian unsigned 32-bit), task, and task_rank: the
    piece's number, from 0, among the task's pieces of its length. A null text
    counts as empty and gives one piece that holds just ``end_id``. Rows with the
    same or a null id are packed each on their own.
    """
    configure_session(docs.sparkSession)
    path = tokenizer_path(tokenizer)

    def pieces(batches):
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row = 0
            for flat, ends in encoder(path, end_id).encode(batch.column(1)):
                sizes = np.diff(ends, prepend=0)
                per_text = -(-sizes // capacity)
                text = np.repeat(np.arange(len(ends)), per_text)
                number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
                length = np.minimum(sizes[text] - number * capacity, capacity)
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                offsets = pa.py_buffer((4 * np.append(0, np.cumsum(length))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + text)),
                        pa.array(number.astype(np.int32)),
                        pa.array(number * capacity),
                        pa.array(length),
                        pa.Array.from_buffers(pa.binary(), len(length), [None, offsets, pa.py_buffer(flat)]),
                        batch.column(2).take(pa.array(row + text)),
                        pa.array(rank),
                    ],
                    names=["id", "piece", "start", "length", "ids", "task", "task_rank"],
                )
                row += len(ends)

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), text_col, F.spark_partition_id().alias("task"))
        .mapInArrow(pieces, f"id {kind}, piece int, start long, length long, ids binary, task int, task_rank long")
        .withColumnRenamed("id", id_col)
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Replace ``task`` and ``task_rank`` by ``sequence_id`` and ``offset``: where each piece goes.

    ``pieces`` must be a stored table, so that its numbers are settled; other
    columns are carried along. The pieces of a sequence lie side by side from
    offset 0, without gaps or overlaps. An empty table stays empty. Spark sends
    the tasks' counts of each length to all others while they are small, and
    only beyond that moves the pieces to them.
    """
    spark = pieces.sparkSession
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counted = pieces.groupBy("length", "task").count()
    folder = f"{scratch_root(spark)}/piece-counts-{uuid.uuid4().hex}"
    counted.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).write.parquet(folder)
    counted = spark.read.parquet(folder)
    counts = dict(counted.groupBy("length").agg(F.sum("count")).collect())  # at most a row for each length up to the capacity
    plan = spark.createDataFrame(
        plan_packing(counts, capacity),
        "run_length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long",
    )
    number = F.col("before") + F.col("task_rank")
    rank = number - F.col("first_rank")
    return (
        pieces.join(counted.drop("count"), ["length", "task"])
        .join(F.broadcast(plan), (F.col("length") == F.col("run_length")) & number.between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(rank / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + rank % F.col("per_sequence") * F.col("length"))
        .select(*(c for c in pieces.columns if c not in ("task", "task_rank")), "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, **options) -> DataFrame:
    """Encode and pack documents: the pieces of ``encode_pieces`` with their ids and places."""
    folder = f"{scratch_root(docs.sparkSession)}/pieces-{uuid.uuid4().hex}"
    encode_pieces(docs, **options).write.parquet(folder)
    return pack_pieces(docs.sparkSession.read.parquet(folder), options.get("capacity", CAPACITY))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens, with a checksum of its packed ids."""
    return pack_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
