"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept. Stages are written out in
turn, so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.config import scratch_root
from retail_bi.llm.contamination import without_benchmark_passages
from retail_bi.llm.lines import remove_repeated_passages
from retail_bi.llm.packing import pack_documents
from retail_bi.llm.quality import good_documents
from retail_bi.llm.simhash import without_near_duplicates
from retail_bi.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return good_documents(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cut = remove_repeated_passages(docs)
    return cut.filter((F.col("removed_lines") == 0) | (F.trim("text") != "")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack their token ids into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages; returns the packed pieces with their token ids."""
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    rows = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, rows, sf_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
