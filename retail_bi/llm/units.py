"""Token ids of whole texts, from the ids of the short units they consist of.

Tokenizers that keep white space still never join a space to a word before it,
nor a letter to a mark after it. So a text can be cut at these places, and each
unit encoded by itself. Most units of a corpus are repeats: a task encodes each
once and looks the rest up, and the ids are those of the whole text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from retail_bi.llm.tokens import _KnownWords

#: Text looked up at once, and text handed to the tokenizer at once when new units are learnt.
BLOCK_BYTES = 1 << 18
_JOINED_BYTES = 1 << 16

#: Units that a task remembers, at about 35 bytes each. When they are more, it starts anew.
MAX_UNITS = 300_000

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SPACE = np.isin(np.arange(256), np.frombuffer(b"\t\n\r ", np.uint8))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!,.:;?", np.uint8))


def ends_safely(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the characters before places ``at`` are certainly no white space.

    Control characters count as white space, and so do all characters in whose
    part of Unicode white space or the lower block (U+2581) lies.
    """
    one, two, three = (data[np.maximum(at - n, 0)] for n in (1, 2, 3))
    return (one > 32) & ((one < 128) | ((two != 0xC2) & ((three < 0xE1) | (three > 0xE3))))


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Places before a space or a mark at which a text can be cut without changing its ids."""
    letter = _LETTER[data]
    marks = np.flatnonzero(letter[:-1] & _MARK[data[1:]]) + 1
    spaces = np.flatnonzero(data[1:] == 32) + 1
    return np.sort(np.concatenate([marks, spaces[ends_safely(data, spaces)]]))


class UnitEncoder:
    """Encodes texts with ``tokenize``, which takes a string to ids whose bytes ``token_bytes`` lists.

    ``tokenize_word`` may do the same faster for a space with ASCII letters after it. A text of which the tokens don't give back every byte holds the id
    ``broken`` in some place.
    """

    def __init__(
        self,
        tokenize: Callable[[str], list[int]],
        token_bytes: list[bytes],
        tokenize_word: Callable[[str], list[int]] | None = None,
        max_units: int = MAX_UNITS,
        block_bytes: int = BLOCK_BYTES,
    ):
        self.max_units, self.block_bytes = max_units, block_bytes
        self.tokenize, self.token_bytes, self.tokenize_word = tokenize, token_bytes, tokenize_word
        self.broken = len(token_bytes)
        self.sizes = np.array([*map(len, token_bytes), 0], np.int64)
        self.known = _KnownWords()

    def _alone(self, unit: bytes) -> np.ndarray:
        ids = self.tokenize(unit.decode(errors="replace"))
        whole = b"".join(map(self.token_bytes.__getitem__, ids)) == unit
        return np.array(ids if whole else [self.broken], np.uint32)

    def _joined(self, units: list[bytes]) -> list[np.ndarray]:
        """Ids of units that start with white space and end safely, in one call."""
        text = b"".join(units)
        ids = np.array(self.tokenize(text.decode(errors="replace")), np.uint32)
        if b"".join(map(self.token_bytes.__getitem__, ids.tolist())) != text:
            return [self._alone(unit) for unit in units]
        ends = np.cumsum([len(unit) for unit in units])
        cuts = [0, *(np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1).tolist()]
        return [ids[start:stop] for start, stop in zip(cuts, cuts[1:])]

    def _learn(self, hashes: np.ndarray, units: list[bytes]) -> None:
        data, ends = np.frombuffer(b"".join(units), np.uint8), np.cumsum([*map(len, units)])
        safe = _SPACE[data[np.append(0, ends[:-1])]] & ends_safely(data, ends)
        ids: list[np.ndarray | None] = [None if ok else self._alone(u) for u, ok in zip(units, safe.tolist())]
        if self.tokenize_word:
            for number, unit in enumerate(units):
                if unit[:1] == b" " and unit[1:].isalpha():  # of bytes: only ASCII letters
                    ids[number] = np.array(self.tokenize_word(unit.decode()), np.uint32)
                    safe[number] = False
        block, size = [], 0
        for number in [*np.flatnonzero(safe).tolist(), None]:
            if block and (number is None or size > _JOINED_BYTES):
                for i, found in zip(block, self._joined([units[i] for i in block]), strict=True):
                    ids[i] = found
                block, size = [], 0
            if number is not None:
                block.append(number)
                size += len(units[number])
        self.known.add(hashes, ids)

    def _places(self, units: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(map(xxh3_64_intdigest, units), np.uint64, len(units))
        at, known = self.known.find(hashes)
        if known.all():
            return at
        if len(self.known.hashes) + np.count_nonzero(~known) > self.max_units:
            self.known = _KnownWords()
            known[:] = False
        new = np.flatnonzero(~known)
        self._learn(hashes[new], [units[i] for i in new.tolist()])
        return self.known.find(hashes)[0]

    def _block(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that end at ``ends`` in ``data``, and where each text's ids end."""
        starts = np.sort(np.concatenate([[0], ends, safe_cuts(data)]), kind="stable")
        starts = starts[np.append(True, starts[1:] > starts[:-1])]
        units = pa.Array.from_buffers(
            pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
        ).dictionary_encode()
        if not len(units):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        at, known = self._places(units.dictionary.to_numpy(zero_copy_only=False).tolist()), self.known
        index = units.indices.to_numpy()
        n = known.size[at].astype(np.int64)[index]
        upto = np.cumsum(n)
        places = np.repeat(known.first[at][index] - (upto - n), n)
        places += np.arange(len(places))
        return known.ids[places], np.append(0, upto)[np.searchsorted(starts, ends)]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For blocks of ``texts`` in order: all their ids, and where each text's ids end. None may be null."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        block = (offsets[1:] - offsets[0]) // self.block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                first = offsets[start]
                yield self._block(data[first : offsets[stop]], offsets[start + 1 : stop + 1] - first)


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible ones stand for themselves."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def byte_level_encoder(
    path: str, specials_as_text: bool = False, max_units: int = MAX_UNITS, block_bytes: int = BLOCK_BYTES
) -> UnitEncoder:
    """Encoder of a byte-level tokenizer file, kept by the worker with what it has learnt.

    Special tokens are never added. Where a text spells one out, it gives that
    token's id, or the ids of its characters with ``specials_as_text``.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    tokenizer, letters = Tokenizer.from_file(path), _byte_letters()
    tokenizer.encode_special_tokens = specials_as_text
    spelled = sorted(tokenizer.get_vocab().items(), key=lambda item: item[1])
    space = next(letter for letter, byte in letters.items() if byte == 32)
    return UnitEncoder(
        lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        [bytes(letters[c] for c in token) for token, _ in spelled],
        lambda word: [token.id for token in tokenizer.model.tokenize(space + word[1:])],
        max_units,
        block_bytes,
    )


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> UnitEncoder:
    """Encoder of a SentencePiece model that puts a space before every text; takes texts that have it already.

    The model joins nothing to a line break, so units are encoded after one.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    before = len(model.encode("\n"))
    return UnitEncoder(
        lambda text: model.encode("\n" + text, num_threads=1)[before:],
        [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)],
    )
