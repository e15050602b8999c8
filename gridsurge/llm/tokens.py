"""Token ids of whole text columns with a byte-level BPE vocabulary.

Byte-level BPE first splits a text into short pieces (a word with the space before
it, a number, punctuation, white space) and then encodes every piece on its own. A
corpus repeats its pieces, so this module finds the pieces of a whole slice of text
with numpy, encodes each piece that it has not met yet, and looks up all the others.
The ids are those the tokenizer itself gives.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from gridsurge.llm.words import _BASE, _power_tables, mix, row_slices, text_buffers

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that are split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: The split pattern of byte-level BPE, for pieces that are encoded one by one.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SLOT_BITS = 20
_HELD_IDS = 2_000_000


@cache
def _character_classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    classes[_WHITE_SPACE] = _SPACE
    return classes


def piece_starts(chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions at which a piece begins, for texts laid end to end.

    ``chars`` are code points; text r is ``chars[bounds[r]:bounds[r + 1]]``.
    """
    size = len(chars)
    if not size:
        return np.zeros(0, np.int64)
    kinds = _character_classes()[chars]
    opens = np.zeros(size + 1, bool)
    opens[bounds] = True
    run = opens[:-1].copy()
    run[1:] |= kinds[1:] != kinds[:-1]
    space = kinds == _SPACE
    joined = np.zeros(size, bool)  # a single blank goes with what follows it
    joined[1:] = (chars[:-1] == 32) & ~space[1:] & ~opens[1:-1]
    starts = run & ~joined
    before_text = np.zeros(size, bool)
    before_text[:-1] = space[:-1] & ~space[1:] & ~opens[1:-1]
    starts |= before_text

    quotes = np.flatnonzero(starts & (chars == 39))
    for ending in _CONTRACTIONS:
        after = quotes + 1 + len(ending)
        fits = after <= size
        at, after = quotes[fits], after[fits]
        for k, letter in enumerate(ending):
            same = (chars[at + 1 + k] == ord(letter)) & ~opens[at + 1 + k]
            at, after = at[same], after[same]
        starts[at + 1] = False
        starts[after[after < size]] = True
    return np.flatnonzero(starts)


class TextEncoder:
    """Encodes text columns with the vocabulary of a tokenizer's JSON file."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        self.tokenizer_file = tokenizer_file
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)
        self.special = [t["content"] for t in model["added_tokens"]]
        vocabulary = {k: v for k, v in model["model"]["vocab"].items() if k not in self.special}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary must list merged tokens in merge order")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.pieces = tiktoken.Encoding("vocabulary", pat_str=_PATTERN, special_tokens={}, mergeable_ranks={
            bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()})
        self._forget()

    @cached_property
    def whole_tokenizer(self):
        """The tokenizer itself, slower and large; only texts with special tokens need it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.tokenizer_file)

    def _forget(self) -> None:
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.first = np.zeros(1 << _SLOT_BITS, np.int32)
        self.count = np.zeros(1 << _SLOT_BITS, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces and keep their ids; returns where each one's ids are."""
        encode = self.pieces.encode_ordinary
        found = [encode(chars[a:b].tobytes().decode("utf-32-le")) for a, b in zip(starts.tolist(), ends.tolist())]
        count = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(count.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(len(self.ids), np.uint32))
        self.ids[self.used:self.used + len(flat)] = flat
        first = self.used + np.cumsum(count) - count
        self.used += len(flat)
        return first, count

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ids of each text, as (first row, ids, row bounds) per slice; null is empty."""
        data, offsets = text_buffers(texts)
        for begin, end in row_slices(offsets):
            part = data[offsets[begin]:offsets[end]].tobytes()
            if any(s.encode() in part for s in self.special):
                rows = [e.ids for e in self.whole_tokenizer.encode_batch(
                    [(t.as_py() or "") for t in texts[begin:end]], add_special_tokens=False)]
                yield begin, np.array([i for r in rows for i in r], np.uint32), np.cumsum([0, *map(len, rows)])
                continue
            chars = np.frombuffer(part.decode("utf-8").encode("utf-32-le"), np.uint32)
            heads = np.zeros(len(part) + 1, np.int64)
            np.cumsum((np.frombuffer(part, np.uint8) & 0xC0) != 0x80, out=heads[1:])
            bounds = heads[offsets[begin:end + 1] - offsets[begin]]
            yield begin, *self._encode_slice(chars, bounds)

    def _encode_slice(self, chars: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = piece_starts(chars, bounds)
        ends = np.append(starts[1:], len(chars))
        up, down = _power_tables(len(chars) + 1)
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(mix(chars.astype(np.uint64) + _BASE) * up[:len(chars)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts[:len(ends)]]) * down[starts]) if len(starts) else np.zeros(0, np.uint64)
        ends = ends[:len(starts)]

        if self.used > _HELD_IDS:
            self._forget()
        slot = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        first, count = self.first[slot], self.count[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            fresh, sample, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            sample = missing[sample]
            new_first, new_count = self._learn(chars, starts[sample], ends[sample])
            first[missing], count[missing] = new_first[back], new_count[back]
            own = slot[sample]
            # Pieces that share a slot overwrite each other in the same order in all three tables.
            self.keys[own], self.first[own], self.count[own] = fresh, new_first, new_count

        total = np.zeros(len(count) + 1, np.int64)
        np.cumsum(count, out=total[1:])
        ids = self.ids[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, bounds)]


@cache
def encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a file, loaded once per Python worker."""
    return TextEncoder(tokenizer_file)
