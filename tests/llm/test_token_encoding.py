"""Looked-up token ids equal those of encoding a text as a whole."""

from __future__ import annotations

import random

import pyarrow as pa

from retail_bi.llm import tokens
from retail_bi.llm.tokens import DocumentEncoder, tokenizer_path


def test_ids_equal_whole_texts():
    random.seed(3)
    # Made-up texts with marks after, before and between words.
    texts = [None, "", "a,", "a, b.\x0bc, d", 'x.", y.) z,, w', "é, ü. ß! end.", "it's, don't. 're; 3, 4.", "a|b, | c."]
    texts += ["".join(random.choice("aB ,.;:!?'s|\n\t\x0b3é́ -") for _ in range(60)) for _ in range(500)]
    encoder, got = DocumentEncoder(tokenizer_path(), end_id=0), []
    for flat, ends in encoder.encode(pa.array(texts)):
        start = 0
        for end in ends.tolist():
            got.append(flat[start:end].tolist())
            start = end
    assert got == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def test_text_with_more_words_than_are_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_WORDS", 50)
    encoder = DocumentEncoder(tokenizer_path())
    encode_words, calls = encoder._encode_words, []

    def counted(words):
        calls.append(len(words))
        assert len(calls) <= 3, "words are learnt over and over"
        return encode_words(words)

    monkeypatch.setattr(encoder, "_encode_words", counted)
    for text in ("id7 id8", " ".join(f"id{i}" for i in range(200)), "id7 other"):
        [(flat, _)] = encoder.encode(pa.array([text]))
        assert flat.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert calls == [2, 200, 2]
