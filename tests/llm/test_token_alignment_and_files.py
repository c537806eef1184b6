"""Alignment of two tokenizers, and token files, against the tokenizers themselves."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retail_bi.llm import units
from retail_bi.llm.alignment import BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER, Aligner, align_texts, fragment, link_counts, merge, whole_text
from retail_bi.llm.token_files import pack_codes, read_codes, read_documents, write_token_files

RANDOM = random.Random(8)
PARTS = ["a", "word", " ", "  ", "\n", "\t", " ", "　", "é", "—", "▁", "<|endoftext|>", "1", "'s", ".", "!!", "中", "\r", "😀", "\x00", "\x85"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    made = ["".join(RANDOM.choices(PARTS, k=RANDOM.randint(1, 12))) for _ in range(600)]
    words = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(1, 9))) for _ in range(300)]
    long = " ".join(RANDOM.choices(words, k=4000)) + "x" * 3000
    return [*made, long, long, "中" * 2000, "", None, " "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)


def spelled_out(texts):
    """Tokens and groups of every text, one text and one token at a time."""
    tokenizer, pieces = Tokenizer.from_file(path(BYTE_LEVEL_TOKENIZER)), SentencePieceProcessor(model_file=path(PIECE_TOKENIZER))
    tokenizer.encode_special_tokens = True
    size_of = units.byte_level_encoder(path(BYTE_LEVEL_TOKENIZER), True).sizes
    piece_size = units.piece_encoder(path(PIECE_TOKENIZER)).sizes
    for text in texts:
        if not text or "▁" in text:
            yield "", Counter()
            continue
        a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        a_ends, b_ends = np.cumsum(size_of[a]).tolist(), np.cumsum(piece_size[b]).tolist()
        groups, links, i, j = [], Counter(), 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            first = i, j
            while i < len(a) and a_ends[i] <= end:
                i += 1
            while j < len(b) and b_ends[j] <= end:
                j += 1
            groups.append(",".join(map(str, a[first[0] : i])) + "|" + ",".join(map(str, b[first[1] : j])))
            for x in range(first[0], i):
                for y in range(first[1], j):
                    starts = (a_ends[x - 1] if x else 0), (b_ends[y - 1] if y else 0)
                    links[a[x], b[y]] += max(starts) < min(a_ends[x], b_ends[y])
        yield ";".join(groups), +links


@pytest.mark.parametrize("stretch_bytes", [1 << 16, 700])
def test_groups_and_links_equal_brute_force(docs, texts, stretch_bytes):
    found = {r.doc_id: r for r in align_texts(docs, "doc_id", "text", stretch_bytes=stretch_bytes).collect()}
    total = Counter()
    for number, (groups, links) in enumerate(spelled_out(texts)):
        assert found[number].groups == groups
        assert {(x.a, x.b): x.n for x in found[number].links} == links
        assert found[number].n_groups == (groups.count(";") + 1 if groups else 0)
        total += links
    if stretch_bytes == 700:
        counts = link_counts(align_texts(docs, "doc_id", "text")).collect()
        assert {(r.a, r.b): r.total for r in counts} == total
        highest = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
        assert all(r.is_best == (r.total == highest[r.b]) for r in counts)
    assert align_texts(docs.limit(0), "doc_id", "text").count() == 0


def test_fragments_can_be_merged_in_any_order():
    """Texts are cut anywhere; a token belongs to the stretch in which it ends."""
    aligner = Aligner(50, 50)
    for _ in range(300):
        size = RANDOM.randint(1, 60)
        ends = [sorted({size, *RANDOM.sample(range(1, size + 1), RANDOM.randint(1, size))}) for _ in "ab"]
        ids = [[RANDOM.randrange(50) for _ in x] for x in ends]
        cuts = [0, *sorted(RANDOM.choices(range(size), k=RANDOM.randint(0, 6))), size]
        parts = []
        for start, stop in zip(cuts, cuts[1:]):
            inside = [[start < end <= stop for end in x] for x in ends]
            pick = lambda values, n: [v for v, keep in zip(values, inside[n]) if keep]
            parts.append(fragment(aligner, (pick(ids[0], 0), pick(ends[0], 0), pick(ids[1], 1), pick(ends[1], 1))))
        while len(parts) > 1:
            at = RANDOM.randrange(len(parts) - 1)
            parts[at : at + 2] = [merge(aligner, parts[at], parts[at + 1])]
        *merged, links = whole_text(aligner, parts[0])
        *whole, all_links = whole_text(aligner, fragment(aligner, (ids[0], ends[0], ids[1], ends[1])))
        assert merged == whole and sorted(links) == sorted(all_links)


def test_an_open_end_and_an_open_beginning_make_a_group():
    aligner = Aligner(9, 9)
    left, right = fragment(aligner, ([1, 2], [2, 4], [3, 4], [2, 3])), fragment(aligner, ([5], [7], [6, 7], [5, 7]))
    assert left.tail == ([2], [4], [4], [3]) and right.head == ([5], [7], [6, 7], [5, 7])
    assert whole_text(aligner, merge(aligner, left, right))[3] == "1|3;2,5|4,6,7"


def test_any_token_is_read_by_itself():
    for top in (1, 200, 60_000, 2**32):
        ids = np.array([RANDOM.randrange(top) for _ in range(1000)], np.uint32)
        at = np.array([RANDOM.randrange(1000) for _ in range(300)])
        assert (read_codes(pack_codes(ids), at) == ids[at]).all()
    assert pack_codes(np.zeros(0, np.uint32)) == [] and len(read_codes([], np.zeros(0, np.int64))) == 0


def test_token_files_give_back_every_document(spark, docs, texts, tmp_path):
    tokenizer = Tokenizer.from_file(path(BYTE_LEVEL_TOKENIZER))
    write_token_files(docs.unionByName(docs.filter("doc_id = 600")).withColumnRenamed("doc_id", "id"), f"{tmp_path}/files", id_col="id")
    found = read_documents(spark, f"{tmp_path}/files", "id").orderBy("start").collect()
    start = 0
    for r, number in zip(found, sorted([*range(len(texts)), 600]), strict=True):
        ids = [*tokenizer.encode(texts[number] or "", add_special_tokens=False).ids, 0]
        assert (r.id, r.start, r.n_tokens) == (number, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    write_token_files(docs.limit(0), f"{tmp_path}/none")
    assert read_documents(spark, f"{tmp_path}/none").count() == 0


def test_units_beyond_those_remembered_are_learnt_again(texts):
    encoder, tokenizer = units.byte_level_encoder(path(BYTE_LEVEL_TOKENIZER), max_units=50, block_bytes=500), Tokenizer.from_file(path(BYTE_LEVEL_TOKENIZER))
    made = [t or "" for t in texts]
    found = [ids.tolist() for flat, ends in encoder.encode(pa.array(made)) for ids in np.split(flat, ends[:-1])]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in made]
