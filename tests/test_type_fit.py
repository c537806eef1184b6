"""Which types raw values fit, against plain Python. All lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from retail_bi.schemas import FEED_COLUMNS, FEED_TEXT_SCHEMA
from retail_bi.sources.raw_text import type_fit

VALUES = ["7", "-7", "+7", " 7", "007", "2147483648", "9223372036854775808", "1.5", "1.", ".5", "1e3", "-", '""', "", "\\N", "NaN"]
VALUES += ["2014-02-28 23:59:59", "2014-02-30 00:00:00", "2014-02-28", "2014-02-28 24:00:00", "٣", "7"]


def _moment(value: str) -> bool:
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d", value, re.ASCII)) and bool(dt.datetime.fromisoformat(value))
    except ValueError:
        return False


def _whole(value: str, bits: int) -> bool:
    return bool(re.fullmatch("-?[0-9]+", value)) and -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1)


FITS = {
    "int": lambda v: _whole(v, 32),
    "bigint": lambda v: _whole(v, 64),
    "double": lambda v: bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v)),
    "timestamp": _moment,
}


def test_values_are_counted_for_each_type(spark):
    lines = ["header", ""] + ["\t".join([value] + ["\\N"] * 26) for value in VALUES] + ["1\t2"]
    text = spark.createDataFrame([("f.tsv", i, line) for i, line in enumerate(lines, 1)], FEED_TEXT_SCHEMA)
    result = {(r.column_name, r.candidate_type): r for r in type_fit(text).collect()}
    assert len(result) == 4 * 27

    values = [v.strip('"') for v in VALUES if v not in ("", "\\N")]
    for name, fits in FITS.items():
        found = result[FEED_COLUMNS[0], name]
        good = [v for v in values if fits(v)]
        assert (found.non_null, found.fitting, found.misfit) == (len(values), len(good), min(set(values) - set(good))), name
        assert found.share == len(good) / len(values)
        empty = result[FEED_COLUMNS[1], name]
        assert (empty.non_null, empty.fitting, empty.share, empty.misfit) == (0, 0, None, None)
