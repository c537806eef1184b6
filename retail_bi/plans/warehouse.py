"""The batch load: stage the feed, build the four tables, check, publish.

A load writes every table into a fresh build folder, checks keys, foreign
keys and reconciliation counts on what was written, and only then publishes
the folder under a name derived from the input files and the load timestamp.
Running the load again on the same input finds the published tables and
leaves them as they are; readers never see a half-written warehouse.

The staged lines are published first, in a folder of their own: jobs that need
only these don't wait for the tables.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.config import (
    DEFAULT_LOAD_TS,
    input_signature,
    lasting_root,
    path_exists,
    read_text,
    remove_own_path,
    rename_path,
    small_splits,
    write_text,
)
from retail_bi.operators.constraints import duplicate_keys, foreign_key_orphans
from retail_bi.plans import load as L
from retail_bi.plans.incremental import incomplete_lines
from retail_bi.plans.staging import stage_feed, valid_lines
from retail_bi.schemas import FOREIGN_KEYS, LINE_KEY, ORDER_KEY, PRODUCT_KEY, TARGET_TABLES
from retail_bi.sources.tables import feed_files, feed_rows, table_path

#: Raise it whenever the stored tables change, so that older loads aren't reused.
LAYOUT = 3

_PUBLISHED_MARKER = "_PUBLISHED"
_DELIVERED = "_DELIVERED_LINES"
_published: dict[str, "Warehouse"] = {}

_NATURAL_KEYS = {
    "customers": ["customer_id"],
    "orders": ORDER_KEY,
    "products": PRODUCT_KEY,
    "orders_products": LINE_KEY,
}


@dataclass(frozen=True)
class Warehouse:
    """A published set of tables: staging, the four targets, reconciliation and ``feed_errors``.

    ``feed_errors`` holds the lines left out for a missing key column, with the reasons.
    """

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/staging" if name == "staging" else f"{self.root}/tables/{name}"

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {name: self.table(spark, name) for name in TARGET_TABLES}

    def staged(self, spark: SparkSession) -> DataFrame:
        return self.table(spark, "staging")

    def valid(self, spark: SparkSession) -> DataFrame:
        return valid_lines(self.staged(spark))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(staged: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the four targets of the staged lines under ``folder``.

    Later steps read what earlier steps wrote, so each stage's plan starts
    from stored Parquet rather than recomputing its inputs.
    """
    valid = valid_lines(staged)
    customers = _write(L.build_customers(valid), f"{folder}/customers")
    orders = _write(L.build_orders(valid), f"{folder}/orders")
    products = _write(L.build_products(valid), f"{folder}/products")
    lines = _write(L.build_order_lines(valid, products), f"{folder}/orders_products")
    return {"customers": customers, "orders": orders, "products": products, "orders_products": lines}


def reconciliation(staged: DataFrame, delivered_lines: int, written: dict[str, DataFrame]) -> DataFrame:
    """Rows written per table against the distinct keys expected.

    ``quarantined`` counts staged lines left out for a NULL key column.
    """
    valid = valid_lines(staged)
    staged_rows = staged.count()
    quarantined = staged_rows - valid.count()
    result = [("staging", staged_rows, delivered_lines)]
    for name in TARGET_TABLES:
        result.append((name, written[name].count(), L.filled_key_count(valid, _NATURAL_KEYS[name])))
    return staged.sparkSession.createDataFrame(
        [(n, w, e, w == e, quarantined) for n, w, e in result],
        "table_name string, rows_written bigint, expected bigint, ok boolean, quarantined bigint",
    )


def check_tables(written: dict[str, DataFrame]) -> list[str]:
    """Names of the failed publish checks (empty when all pass)."""
    failures = []
    for name, keys in [
        ("customers", ["customer_id"]),
        ("orders", ["der_order_id"]),
        ("orders", ORDER_KEY),
        ("products", ["der_product_id"]),
        ("products", PRODUCT_KEY),
        ("orders_products", ["id"]),
        ("orders_products", ["der_order_id", "der_product_id"]),
    ]:
        if not duplicate_keys(written[name], keys).isEmpty():
            failures.append(f"{name} unique {','.join(keys)}")
    for child, col, parent, pcol in FOREIGN_KEYS:
        if foreign_key_orphans(written[child], col, written[parent], pcol).limit(1).count():
            failures.append(f"{child}.{col} -> {parent}")
    return failures


def publish(spark: SparkSession, build: str, target: str) -> str | None:
    """Give a finished build its public name; returns where it lies if another load of the same input came first."""
    if path_exists(spark, target) or not rename_path(spark, build, target):
        return build
    # If the name was taken in between, the build was put inside that folder.
    inside = f"{target}/{build.rsplit('/', 1)[-1]}"
    return inside if path_exists(spark, inside) else None


def _build(spark: SparkSession, target: str, load_ts: _dt.datetime, write: Callable[[str], list[str]]) -> str:
    """Publish what ``write`` puts into a fresh folder as ``target``, unless it finds faults, which it returns."""
    if path_exists(spark, f"{target}/{_PUBLISHED_MARKER}"):
        return target
    build = f"{target}.build-{uuid.uuid4().hex}"
    with small_splits(spark):
        failures = write(build)
    if failures:
        remove_own_path(spark, build)
        raise RuntimeError(f"warehouse checks failed: {failures}")
    write_text(spark, f"{build}/{_PUBLISHED_MARKER}", load_ts.isoformat())
    unused = publish(spark, build, target)
    if unused:
        remove_own_path(spark, unused)
    return target


def build_staging(spark: SparkSession, rows: DataFrame, files: DataFrame, target: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> str:
    """Stage the feed in a fresh folder, check that no line is missing or repeated, and publish it as ``target``."""

    def write(folder: str) -> list[str]:
        written = _write(stage_feed(rows, files, load_ts), folder).count()
        delivered = L.key_count(rows, ["file_name", "line_no"])
        write_text(spark, f"{folder}/{_DELIVERED}", str(delivered))
        return [] if written == delivered else ["staging"]

    return _build(spark, target, load_ts, write)


def build_warehouse(spark: SparkSession, staging: str, target: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> str:
    """Load the staged lines at ``staging`` into a fresh folder, check, and publish it as ``target``."""

    def write(folder: str) -> list[str]:
        staged = spark.read.parquet(staging)
        written = write_tables(staged, folder)
        _write(incomplete_lines(staged), f"{folder}/feed_errors")
        delivered = int(read_text(spark, f"{staging}/{_DELIVERED}"))
        recon = _write(reconciliation(staged, delivered, written), f"{folder}/reconciliation")
        return check_tables(written) + [r.table_name for r in recon.filter(~F.col("ok")).select("table_name").collect()]

    return _build(spark, target, load_ts, write)


def _root(spark: SparkSession, data_dir: str, load_ts: _dt.datetime) -> str:
    """Where a load of the feed tables in ``data_dir`` lies, derived from the input files and the load timestamp."""
    paths = [table_path(data_dir, "feed_rows"), table_path(data_dir, "feed_files")]
    signature = "|".join([str(LAYOUT), input_signature(spark, paths), load_ts.isoformat()])
    digest = hashlib.sha1(signature.encode("utf-8")).hexdigest()[:20]
    return f"{lasting_root(spark)}/retail_bi/warehouse/{digest}"


def _staging_folder(spark: SparkSession, data_dir: str, root: str, load_ts: _dt.datetime) -> str:
    return build_staging(spark, feed_rows(spark, data_dir), feed_files(spark, data_dir), f"{root}/staging", load_ts)


def staged_lines(spark: SparkSession, data_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """The published staging table for the feed tables in ``data_dir``, without loading the others."""
    return spark.read.parquet(_staging_folder(spark, data_dir, _root(spark, data_dir, load_ts), load_ts))


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
) -> Warehouse:
    """The published warehouse for the feed tables in ``data_dir``.

    The same input is loaded once and reused by every report, also of later
    sessions.
    """
    root = _root(spark, data_dir, load_ts)
    if root not in _published:
        build_warehouse(spark, _staging_folder(spark, data_dir, root, load_ts), f"{root}/tables", load_ts)
        _published[root] = Warehouse(root)
    return _published[root]


def warehouse_full_load(
    spark: SparkSession, data_dir: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Run the whole batch load and return its reconciliation report."""
    return load_warehouse(spark, data_dir, load_ts).table(spark, "reconciliation")
