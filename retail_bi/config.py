"""Session settings, the shared scratch folder and small file-system helpers.

All intermediate and warehouse data lives under the folder the cluster names
in ``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The load timestamp stamped into insert_date / load_date when a job is not
# given one. A fixed value keeps reruns of a load byte-for-byte identical.
DEFAULT_LOAD_TS = _dt.datetime(2015, 2, 1, 0, 0, 0)

# Settings the jobs are written for. Adaptive execution re-plans joins from
# runtime sizes (broadcasting only what measures under the threshold), splits
# skewed shuffle partitions and coalesces small ones.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Rows and bytes handed to Python at once: few enough for long texts.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    scratch_root(spark)
    return spark


@contextmanager
def small_splits(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Let the jobs that run inside read files in pieces of ``size``, unless the session has its own.

    Stored columns take a tenth of the room of the rows that they give, and less. Sorting
    the rows of a piece of Spark's usual size doesn't fit a task's memory.
    """
    name = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.unset(name)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the session if it was not yet.

    A cluster must name it in ``spark.checkpoint.dir``; only a local session
    without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="retail-bi-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The folder whose contents later sessions find again.

    That is the one named by ``spark.retail_bi.warehouse.dir``, or else by
    ``spark.checkpoint.dir`` (``scratch_root`` is a part of it that belongs to one
    session). Without both, it is the session's own folder.
    """
    own = scratch_root(spark)
    settings = spark.sparkContext.getConf()
    for name in ("spark.retail_bi.warehouse.dir", "spark.checkpoint.dir"):
        folder = spark.conf.get(name, None) or settings.get(name, None)
        if folder:
            return folder.rstrip("/")
    return own


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file (overwriting it)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    return bool(fs.rename(jsrc, jdst))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (never input)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of input files, to key derived data."""
    parts = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        if not fs.exists(jpath):
            parts.append(f"{path}:absent")
            continue
        for status in fs.listStatus(jpath):
            parts.append(
                f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}"
            )
    return "|".join(sorted(parts))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())
