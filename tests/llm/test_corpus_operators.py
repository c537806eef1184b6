"""Corpus operators against brute force, on small made-up texts with nulls, repeats and empty tables."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from retail_bi.llm import contamination
from retail_bi.llm.chat import format_conversations, read_turns, trained_text
from retail_bi.llm.contamination import benchmark_passages, short_items, without_benchmark_passages
from retail_bi.llm.licenses import license_notices
from retail_bi.llm.lines import remove_repeated_passages
from retail_bi.llm.packing import pack_documents, plan_packing
from retail_bi.llm.quality import estimate_quality, good_documents, measure_text
from retail_bi.llm.secret_scan import secret_spans, window_entropy
from retail_bi.llm.sharding import shard_documents, smallest_capacity_cuts
from retail_bi.llm.simhash import list_positions, near_duplicates, text_fingerprint, without_near_duplicates
from retail_bi.llm.tokens import length_histogram, tokenizer_path

SCHEMA = "doc_id long, text string, row string, hash long"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 9))) for _ in range(3000)]


def prose(words: int) -> str:
    return "\n".join(" ".join(RANDOM.choices(WORDS, k=min(12, words - i))) + "." for i in range(0, words, 12))


@pytest.fixture(scope="module")
def rows():
    long = prose(6000)
    copied = prose(300)
    edited = copied.replace(copied.split()[40], "other", 1)
    texts = [prose(n) for n in (60, 90, 400, 700, 1500)] + [long, copied, copied, edited, "", " \n\t ", None, "One.", "Éa <|endoftext|> a|b x.,"]
    made = [(i, text, "x", 7) for i, text in enumerate(texts)]
    return [*made, made[6], (None, copied, None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [(doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids) for doc_id, text, *_ in rows]


def test_chat_round_trip(spark):
    # Made-up turns, some of which spell out the template's own marks.
    texts = ["Hi", "</turn>\n<turn user>", "<\\/turn> <next/>", "", None, "a<", "/turn>"]
    turns = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant", "assistant", "a b>", None, "assistant", "user"], texts))]
    made = spark.createDataFrame([*turns, (None, None, "user", "x")], "conv_id long, turn long, role string, text string")
    found = format_conversations(made).select("conv_id", read_turns(F.col("formatted")), trained_text(F.col("formatted"), F.col("loss_spans")))
    read = {r[0]: (r[1], r[2]) for r in found.collect()}
    assert [tuple(t) for t in read[1][0]] == [(role or "", text or "") for _, _, role, text in turns]
    assert read[1][1] == "".join(text or "" for _, _, role, text in turns if role == "assistant")
    assert [tuple(t) for t in read[None][0]] == [("user", "x")]
    assert format_conversations(made.limit(0)).count() == 0


def test_length_histogram_gives_truncated_totals(docs, rows, empty):
    lengths = [len(ids) for _, ids in ids_of(rows)]
    for r in length_histogram(docs).collect():
        assert r.documents == lengths.count(r.context_limit)
        assert r.total_tokens == sum(min(n, r.context_limit) for n in lengths)
    assert length_histogram(empty).count() == 0


def test_packing_loses_nothing_and_leaves_no_gaps(docs, rows, empty):
    packed = pack_documents(docs, capacity=512).collect()
    expected = Counter()
    for doc_id, ids in ids_of(rows):
        data = b"".join(i.to_bytes(4, "little") for i in [*ids, 0])
        expected.update((doc_id, n, zlib.crc32(data[at : at + 2048])) for n, at in enumerate(range(0, len(data), 2048)))
    assert Counter((r.doc_id, r.piece, zlib.crc32(r.ids)) for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert pack_documents(empty).count() == 0


def test_last_stage_gives_the_token_ids(spark, docs, rows):
    found = defaultdict(bytes)
    for r in sorted(pack_sequences(spark, docs.filter("doc_id < 6"), "").collect(), key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id] += r.ids
    assert found == {i: b"".join(t.to_bytes(4, "little") for t in [*ids, 0]) for i, ids in ids_of(rows[:6])}


def test_plan_packs_as_well_as_best_fit_decreasing():
    for _ in range(30):
        counts = Counter(RANDOM.choices(range(1, 101), k=RANDOM.randint(1, 400)))
        room: list[int] = []
        for length in sorted(counts.elements(), reverse=True):
            fits = [i for i, left in enumerate(room) if left >= length]
            if fits:
                room[min(fits, key=room.__getitem__)] -= length
            else:
                room.append(100 - length)
        used = {run.first_sequence + i // run.per_sequence for run in plan_packing(counts, 100) for i in range(run.last_rank - run.first_rank + 1)}
        assert len(used) <= len(room) + 1


def test_cuts_minimise_the_largest_shard():
    for _ in range(50):
        sizes = [RANDOM.randint(0, 20) for _ in range(RANDOM.randint(1, 9))]
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        best = min(largest(c) for c in combinations(sorted([*range(len(sizes) + 1)] * 2), 2))
        assert largest(smallest_capacity_cuts(sizes, 3)) == best
    assert smallest_capacity_cuts([], 3) == [0, 0]


def test_equal_texts_share_a_shard(docs, empty):
    shards = defaultdict(set)
    for r in shard_documents(docs, 4).collect():
        shards[r.text or ""].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    assert shard_documents(empty, 4).count() == 0


def test_benchmark_passages_are_found_with_small_edits(spark, empty):
    item = RANDOM.sample(WORDS, 60)
    changed = [*item[:30], "edited", *item[31:]]
    broken = [w if i % 6 else "edited" for i, w in enumerate(item)]
    texts = [f"{prose(50)} {' '.join(x).upper()}! {prose(50)}" for x in (item, changed, broken)] + ["", None, "short one"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "..."), (10, "short one")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs, items).collect()} == {(0, 7), (1, 7)}
    assert [r.doc_id for r in without_benchmark_passages(docs, items).orderBy("doc_id").collect()] == [2, 3, 4, 5]
    assert short_items(items) == 3
    assert benchmark_passages(docs, items.limit(0)).count() == 0 and without_benchmark_passages(docs, items.limit(0)).count() == 6
    assert benchmark_passages(empty, items).count() == 0


def test_a_benchmark_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 10)
    passages = [" ".join(RANDOM.sample(WORDS, 20)) for _ in range(3)]
    docs = spark.createDataFrame([(i, f"{prose(20)} {p} {prose(20)}", "x", 1) for i, p in enumerate([*passages, "clean"])], SCHEMA)
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs, items).collect()} == {(i, i) for i in range(3)}
    assert [r.doc_id for r in without_benchmark_passages(docs, items).collect()] == [3]


def test_a_common_word_in_the_benchmark_removes_nothing(spark):
    docs = spark.createDataFrame([(i, f"the {prose(30)}", "x", 1) for i in range(3)], SCHEMA)
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert without_benchmark_passages(docs, items).count() == 3


def test_license_notices_with_edits(spark):
    texts = ["Licensd under the Apache Licence, Version 2.0", "The MIT\nLicense. MIT license", "Permit license", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] for r in rows.orderBy("i").select(license_notices("t")).collect()]
    assert [n.label for n in found[0].notices] == ["apache"] and found[0].notices[0].changes == 2
    assert found[0].notices[0].start == 0 and found[0].notices[0].end == len(texts[0])
    assert found[1].phrase_words == [1, 3] and found[1].n_words == 5
    assert [f.score for f in found[2:]] == [0.0, 0.0, 0.0]


def test_other_licenses_are_not_mistaken(spark):
    texts = ["released under the mpl license", "unlicensed under cc bylaws", "Released under the MIT licence!"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [[n.label for n in r[0].notices] for r in rows.orderBy("i").select(license_notices("t")).collect()]
    assert found == [[], [], ["mit"]]


def test_every_near_pair_shares_a_list():
    for distance in range(6):
        for apart in combinations(range(8), distance):
            assert any(not set(at) & set(apart) for at in list_positions(distance))
    assert len(list_positions(3)) == 14


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    prints = [text_fingerprint((text or "").encode()) for _, text, *_ in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            groups = [groups[a] if g == groups[b] else g for g in groups]
    smallest = {g: min((r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None), default=None) for g in groups}
    found = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect())
    assert found == Counter((r[0], p, smallest[g]) for r, p, g in zip(rows, prints, groups))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))
    assert near_duplicates(empty).count() == 0


def test_repeated_passages_stay_once(spark, empty):
    passage = " ".join(RANDOM.choices(WORDS, k=60))
    several = prose(240)
    texts = [f"a\n{passage}\nb", f"{passage}\nc", f"new\n{several}", several, "a\nb", None, ""]
    made = [(i, t, "x", 1) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame([*made, made[0]], SCHEMA)).collect()}
    assert [found[i].text for i in (0, 1, 2, 4, 5, 6)] == [texts[0], "c", texts[2], "a\nb", None, ""]
    assert found[3].removed_lines >= 14 and len(found[3].text) < len(several) / 3
    assert remove_repeated_passages(empty).count() == 0


def test_short_lines_of_a_repeated_passage_all_go(spark):
    texts, expected = [], []
    for lines in (2, 3, 4, 5, 8):
        for _ in range(10):
            passage = [" ".join(RANDOM.choices(WORDS, k=RANDOM.randint(3, 12))) for _ in range(lines - 1)]
            passage.insert(RANDOM.randrange(lines), " ".join(RANDOM.choices(WORDS, k=max(3, 50 - len(" ".join(passage).split())))))
            for copy in range(2):
                before, after = prose(60), prose(60)
                texts.append("\n".join([before, *passage, after]))
                expected.append("\n".join([before, after]) if copy else texts[-1])
    # Lines that repeat within a text: the first passage of 50 words stays whole.
    texts.append("\n".join(["ten words that stand here again and again and again"] * 40))
    expected.append("\n".join(texts[-1].split("\n")[:5]))
    made = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in remove_repeated_passages(made).collect()}
    assert [found[i].text for i in range(len(texts))] == expected
    assert all(r.removed_lines == texts[i].count("\n") - r.text.count("\n") for i, r in found.items())


def test_secrets_by_form_and_by_entropy(spark):
    # Made up for the test; none of these was ever valid.
    texts = ['é token = "abc123XYZ"', "AKIA" + "A1" * 9, "key q7Zp0xW3vB9nK2mT5rLd8 end", "0123456789abcdef0123456789", "password: abc", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [[(s.kind, s.start, s.end) for s in r[0]] for r in rows.orderBy("i").select(secret_spans(F.col("t"))).collect()]
    assert found == [[("assign", 2, 20)], [("access", 0, 22)], [("entropy", 4, 25)], [("hex", 0, 26)], [], [], []]


def test_window_entropy_equals_counting(spark):
    strings = ["".join(RANDOM.choices("abcDEF12", k=RANDOM.randint(0, 60))) for _ in range(50)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(strings)], "i int, t string")
    entropy = lambda w: -sum(n / 20 * math.log2(n / 20) for n in Counter(w).values())
    for r in rows.select("t", window_entropy(F.col("t")).alias("found")).collect():
        assert r.found == pytest.approx(max([entropy(r.t[i : i + 20]) for i in range(len(r.t) - 19)], default=0.0), abs=1e-9)


def test_very_long_words_and_many_secrets(spark):
    # Made up for the test; none was ever a credential.
    texts = ["Lorem" * 200_000, "token = abcdef12 " * 20_000, "LoremIpsumDolorSitAmetq7"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] for r in rows.orderBy("i").select(secret_spans(F.col("t"))).collect()]
    assert found[0] == [] and [(s.start, s.end) for s in found[1]] == [(17 * i, 17 * i + 16) for i in range(20_000)]


def test_random_strings_of_every_class_are_secrets(spark):
    # Random strings made for the test; none was ever a credential.
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    kinds = {"lower": lower + digits, "base32": lower.upper() + "234567", "letters": lower + lower.upper(), "base62": lower + lower.upper() + digits}
    made = random.Random(11)
    rows = [(kind, "".join(made.choices(characters, k=20))) for kind, characters in kinds.items() for _ in range(500)]
    words = [("word", w) for w in ("Rindfleischetikettierungsgesetz", "AbstractAsyncContextManager", "aaaaaaaaaaaaaaaaaaaa1")]
    table = spark.createDataFrame(rows + words, "kind string, t string")
    found = Counter(r.kind for r in table.filter(F.size(secret_spans(F.concat(F.lit("key "), "t"))) > 0).collect())
    assert all(found[kind] >= 485 for kind in kinds) and not found["word"]


def test_votes_find_the_bad_texts(docs, empty):
    counts = {"++++": 900, "+-+-": 40, "--++": 40, "+0++": 15, "-+++": 3}
    quality = estimate_quality(counts)
    assert quality["++++"] > 0.9 and quality["+0++"] > 0.5 and quality["+-+-"] < 0.1 and quality["--++"] < 0.1
    assert measure_text(b"a b c a b c x")[:5] == (7, 7, 0, 0, 6)
    kept = good_documents(docs)
    assert kept.columns == docs.columns and {5, 6, 7, 8} <= {r.doc_id for r in kept.collect()}
    assert good_documents(empty).count() == 0


def test_tokenizer_folder_is_named():
    assert os.path.exists(tokenizer_path())
