"""Readers for the feed: typed Parquet tables and raw tab-separated text."""

from retail_bi.sources.tables import (
    erasure_requests,
    feed_files,
    feed_rows,
    feed_text,
    read_table,
    table_path,
)

__all__ = [
    "erasure_requests",
    "feed_files",
    "feed_rows",
    "feed_text",
    "read_table",
    "table_path",
]
