"""Words of whole Arrow text columns as NumPy arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return, with ``A``-``Z`` lower-cased.  All words
of a block of texts are found and hashed at once, without a Python loop, so
the operators that count or compare words can do so at memory speed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text makes a block of its own.
BLOCK_BYTES = 500_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_011)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Factors that tell a word's place in a run; no two sets of places have one sum.
_PLACE = np.random.Generator(np.random.PCG64(20_021)).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of a block of texts, in order of appearance."""

    first: np.ndarray  # per text, index of its first word; one entry more than texts
    start: np.ndarray  # byte offset of each word in `data`
    end: np.ndarray
    code: np.ndarray  # 64-bit hash of each lower-cased word
    data: np.ndarray  # the block's bytes, lower-cased

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]), dtype=np.uint64) for b in (_BASE, inverse))


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offset in them; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most `rows` rows with about `size` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = bytes_of(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, min(at + rows, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1))
            yield batch.slice(at, to - at)
            at = to


def find_words(column: pa.Array) -> Words:
    """All words of a text column."""
    data, offsets = bytes_of(column)
    data = _LOWER[data]
    word = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=word[:-1])
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    begins[offsets] |= word[offsets]
    ends[:-1] &= ~word[1:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] |= word[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(max(BLOCK_BYTES * 2, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    code = mix((sums[end] - sums[start]) * down[start])
    return Words(np.searchsorted(start, offsets), start, end, code, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every run of `size` words.

    A text with fewer words (at least one) has its whole word sequence as its
    only run; a text without words has none.
    """
    count, total = words.count, len(words.code)
    full = np.zeros(max(total - size + 1, 0), np.uint64)
    for k in range(size):
        full += words.code[k : k + len(full)] * _PLACE[k]
    text = words.text
    whole = text[: len(full)] == text[size - 1 :] if len(full) else np.zeros(0, bool)
    code, owner = mix(full[whole]), text[: len(full)][whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        value = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = count[short] > k
            value[has] += words.code[words.first[short[has]] + k] * _PLACE[k]
        code = np.concatenate([code, mix(value + count[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        code, owner = code[order], owner[order]
    return code, owner


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices start[0] .. start[0] + length[0] - 1, then those of start[1], and so on."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))
