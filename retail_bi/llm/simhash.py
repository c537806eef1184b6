"""Near-duplicate documents by the SimHash of their words.

A document's fingerprint takes each of its 64 bits by majority over the hashes
of its word shingles, so similar documents differ in few bits. Two fingerprints
that differ in at most d bits agree in at least 8 - d of their 8 bytes. The
index lists fingerprints by the bytes at some positions. For the pairs of a list
the matching bytes are counted, and only those with the guaranteed number are
compared bit by bit. Lists for single bytes would each hold a 256th of the
corpus, so an entry stands for several positions, chosen such that every pair
within d bits shares a list.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retail_bi.config import configure_session
from retail_bi.operators.components import connected_components
from retail_bi.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) // 255 * 255  # sums of 255 bits fit a byte, which adds fastest
    counts = bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    counts += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(bits), bitorder="little").view(np.uint64)[0])


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: words between ASCII white space, A-Z in lower case."""
    words = text.lower().split()  # both touch ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    return majority_bits(np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64))


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long with the fingerprint's 64 bits; null counts as empty, so 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = (text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts)
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return simhash(text)


def list_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which one at least lies in any ``8 - max_distance`` positions.

    Up to a distance of 3, the 14 sets of four positions whose numbers cancel out
    by XOR are enough: three positions lie in exactly one of them, and the four
    positions outside it are another.
    """
    if max_distance > 3:
        return list(combinations(range(8), max(8 - max_distance, 0)))
    return [at for at in combinations(range(8), 4) if reduce(xor, at) == 0]


def _index_keys(prints: Column, max_distance: int) -> Column:
    """For each set of positions: its number, and the fingerprint with other bytes cleared."""
    masks = [sum(0xFF << 8 * i for i in at) for at in list_positions(max_distance)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.array(*(F.struct(F.lit(i).alias("choice"), prints.bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)))


def _near(one: np.int64, others: np.ndarray, max_distance: int) -> np.ndarray:
    """Which fingerprints share enough bytes with ``one``, and then differ in few enough bits."""
    differing = others ^ one
    near = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1) >= 8 - max_distance
    near[near] = np.bitwise_count(differing[near]) <= max_distance
    return near


def _spanning_links(listed: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one list wherever steps of ``max_distance`` bits lead.

    Every fingerprint found leaves the rest at once, so a list of near copies
    takes about as many comparisons as it has members and gives fewer links
    than members.
    """
    links, rest = [], listed
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            near = _near(reached.pop(), rest, max_distance)
            if near.any():
                found = rest[near]
                links += [(int(first), x) for x in found.tolist()]
                reached += list(found)
                rest = rest[~near]
    return links


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    They span the same components as all such pairs. The fingerprints of a list
    agree in four of their eight bytes.
    """

    def links(batches):
        for batch in batches:
            lists = batch.column(0)
            pairs = [p for x in lists for p in _spanning_links(x.values.to_numpy(), max_distance)]
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    # The few rows would share a task or two, and each gives many keys. Dealt by
    # fingerprint, they would stay where they are.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (
        spread.select("fingerprint", F.explode(_index_keys(F.col("fingerprint"), max_distance)).alias("key"))
        .groupBy("key.choice", "key.bytes")
        .agg(F.collect_list("fingerprint").alias("listed"))
        .filter(F.size("listed") > 1)
        .select("listed")
        .mapInArrow(links, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """One row for each document: ``id_col``, fingerprint, component_id, component_key and ``carried`` columns.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links, the
    document's own included, and ``component_key`` the smallest fingerprint, which
    also tells components of null ids apart. Null and empty texts have fingerprint 0 and are
    linked like others. Null ids never name a component unless it has no other.
    Repeated rows stay repeated.
    """
    configure_session(docs.sparkSession)
    rows = docs.select(id_col, *carried, fingerprint(text_col, shingle_words).alias("fingerprint")).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    stars = connected_components(fingerprint_links(distinct, max_distance))
    members = stars.union(stars.select("label", "label")).distinct().withColumnRenamed("node", "fingerprint")
    smallest = members.join(distinct, "fingerprint").groupBy("label").agg(F.min("first_id").alias("smallest_id"))
    linked = members.join(smallest, "label").select("fingerprint", "label", "smallest_id")
    components = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("smallest_id", "first_id").alias("component_id"),
        F.coalesce("label", "fingerprint").alias("component_key"),
    )
    return rows.join(components, "fingerprint").select(id_col, *carried, "fingerprint", "component_id", "component_key")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id (null last)."""
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    found = near_duplicates(narrow, "id", "text", carried=("text_hash",))
    kept = (
        found.groupBy("component_key")
        .agg(F.min(F.struct(F.isnull("id"), "id", "text_hash")).alias("first"))
        .select(F.struct("first.id", "first.text_hash").alias("key"))
    )
    # A struct compares null ids as equal; rows equal in id and text are left to the last step.
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("key")
    rows = docs.select(key, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint (in hex) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents")).drop("component_key")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
