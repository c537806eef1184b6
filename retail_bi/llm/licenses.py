"""License notices in documents, also where their wording was slightly changed.

A notice found with at most k changed characters contains at least one of any
k + 1 parts of it unchanged. Those parts are the seeds: one pass of an
Aho-Corasick automaton finds them all, and only around a seed does the regex
library look for the whole notice with a bounded number of errors.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.sources.tables import read_table

#: Phrases whose words name a license wherever they stand side by side.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Short notices by which works are licensed, as words, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "licensed under the gnu general public license version": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc",
    "licensed under a creative commons attribution": "cc",
}

#: Words of the notices that name a license; these must stand unchanged.
NAMES = frozenset(["mit", "apache", "gnu", "lesser", "mozilla", "cc", "by", "creative", "commons"])

#: Characters of a notice that may be inserted, deleted or replaced: one for so
#: many characters that it has, up to a limit.
CHARS_PER_CHANGE = 15
MAX_CHANGES = 3

#: All bytes as they count in words: A-Z in lower case, other ASCII but letters and digits as a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SPAN = "struct<label:string,start:long,end:long,changes:long>"
RESULT = (
    "struct<n_words:long,phrase_words:array<long>,phrase_labels:array<string>,"
    f"notices:array<{SPAN}>,score:double>"
)


class Notice(NamedTuple):
    text: str
    label: str
    changes: int
    pattern: regex.Pattern
    names: frozenset[str]


def seeds(text: str, changes: int) -> list[tuple[int, str]]:
    """``changes`` + 1 parts of nearly equal length that make up a text, with their starts."""
    cuts = [i * len(text) // (changes + 1) for i in range(changes + 2)]
    return [(start, text[start:end]) for start, end in zip(cuts, cuts[1:])]


class NoticeSearch:
    def __init__(self, notices: dict[str, str], max_changes: int):
        self.notices = []
        parts: dict[str, list[tuple[int, int]]] = {}
        for number, (text, label) in enumerate(notices.items()):
            changes = min(max_changes, len(text) // CHARS_PER_CHANGE)
            pattern = regex.compile(rf"(?e)(?<![^ ])(?:{regex.escape(text, literal_spaces=True)}){{e<={changes}}}(?![^ ])")
            self.notices.append(Notice(text, label, changes, pattern, NAMES.intersection(text.split())))
            for start, part in seeds(text, changes):
                parts.setdefault(part, []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for part, places in parts.items():
            self.automaton.add_word(part, (len(part), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        """Label, start, end and changes of every notice in a text of lower-case words, by start."""
        areas: dict[int, list[list[int]]] = {}
        for last, (size, places) in self.automaton.iter(text):
            for number, at in places:
                notice = self.notices[number]
                start = last + 1 - size - at - notice.changes
                end = start + len(notice.text) + 2 * notice.changes
                own = areas.setdefault(number, [])
                if own and start <= own[-1][1]:
                    own[-1][0], own[-1][1] = min(own[-1][0], start), max(own[-1][1], end)
                else:
                    own.append([start, end])
        found = set()
        for number, own in areas.items():
            notice = self.notices[number]
            for start, end in own:
                for match in notice.pattern.finditer(text, max(0, start), min(len(text), end)):
                    if notice.names <= set(match.group().split()):
                        found.add((notice.label, match.start(), match.end(), sum(match.fuzzy_counts)))
        return sorted(found, key=lambda m: (m[1], m[2], m[0]))


@functools.lru_cache(maxsize=4)
def _search(notices: tuple[tuple[str, str], ...], max_changes: int) -> NoticeSearch:
    return NoticeSearch(dict(notices), max_changes)


def _phrase_places(words: bytes, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Number of the first word and label of every place where a phrase stands; ``words`` has a space around each."""
    places = []
    for phrase, label in phrases.items():
        wanted, at = f" {phrase} ".encode(), -1
        while (at := words.find(wanted, at + 1)) >= 0:
            places.append((words.count(b" ", 0, at), label))
    return sorted(places)


def license_notices(
    text: str | Column,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    max_changes: int = MAX_CHANGES,
) -> Column:
    """What a text says about its license.

    * ``n_words``: runs of ASCII letters and digits and of all other characters beyond ASCII
    * ``phrase_words``, ``phrase_labels``: for every place of a phrase, the number
      of its first word (from 0) and its label, in order
    * ``notices``: label, start, end (characters of the text, end exclusive) and
      changed characters of every notice found; up to ``max_changes`` characters
      may differ, fewer in notices under 45, but none in the words that name the
      license; notices consist of whole words, and case and punctuation don't count
    * ``score``: 1 for a phrase or an unchanged notice, less by the share of
      characters changed, 0 if nothing is found

    Null and empty texts have no words and a score of 0.
    """
    wanted = tuple(notices.items())

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        search, rows = _search(wanted, max_changes), []
        for one in texts:
            raw = one.as_buffer().to_pybytes() if one.is_valid else b""
            split = raw.translate(_WORD_BYTES).split()
            words = b" ".join([b"", *split, b""])
            places = _phrase_places(words, phrases)
            spans = search.find(words.decode()) if split else []
            score = max([float(bool(places)), *(1 - changes / max(end - start, 1) for _, start, end, changes in spans)])
            rows.append(
                {
                    "n_words": len(split),
                    "phrase_words": [at for at, _ in places],
                    "phrase_labels": [label for _, label in places],
                    "notices": _in_text(raw.decode(), words.decode(), spans) if spans else [],
                    "score": max(0.0, score),
                }
            )
        return pa.array(rows, _ARROW_RESULT)

    return scan(text)


_ARROW_RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "phrase_words": pa.list_(pa.int64()),
        "phrase_labels": pa.list_(pa.string()),
        "notices": pa.list_(pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64(), "changes": pa.int64()})),
        "score": pa.float64(),
    }
)


def _in_text(text: str, words: str, spans: list[tuple[str, int, int, int]]) -> list[dict]:
    """Spans over the joined words as spans of the text that reach from their first to their last word."""
    places = [match.span() for match in _WORD.finditer(text)]
    rows = []
    for label, start, end, changes in spans:
        first = words.count(" ", 0, start + 1) - 1 if words[start] != " " else words.count(" ", 0, start)
        last = words.count(" ", 0, max(start + 1, len(words[:end].rstrip()))) - 1
        first, last = min(max(first, 0), len(places) - 1), min(max(last, first, 0), len(places) - 1)
        rows.append({"label": label, "start": places[first][0], "end": places[last][1], "changes": changes})
    return rows


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words, license phrases and fuzzy license notices of every document."""
    docs = read_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", license_notices("text").alias("found")).select("doc_id", "found.*")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_words").cast("long").alias("n_base"),
        F.array_min("phrase_words").alias("first_word"),
        F.array_max("phrase_words").alias("last_word"),
        joined(F.col("phrase_labels")).alias("base_labels"),
        joined(F.concat("phrase_labels", F.transform("notices", lambda n: n.label))).alias("labels"),
        "score",
        "notices",
    )
