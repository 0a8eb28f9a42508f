"""Fingerprint documents with a Merkle tree over sections, paragraphs and pieces.

A text's paragraphs are its lines, cut into pieces of a few words where the
content says so; runs of paragraphs, again cut by content, form sections.  A
node's hash covers its children, so equal roots mean equal texts, and two
trees differ exactly along the branches that lead to an edit.

A fingerprint is text: the root, then each section's hash with its paragraphs,
each paragraph's hash with its pieces.  It can be stored, compared for
equality, and searched for the edited parts without the document.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from spamsift.llm.words import _BYTE_VALUES, _SPACE, _powers, blocks, bytes_of, mix

#: A piece ends after one word in `_PIECE`, a section after one paragraph in `_SECTION`.
_PIECE, _SECTION = 3, 4
_DIGITS = 10  # hexadecimal digits of a piece, paragraph or section in a fingerprint: 40 bits, so that long texts share none by chance


def fingerprints(column: pa.Array) -> list[str]:
    """Fingerprint of every text; null counts as empty."""
    data, offsets = bytes_of(column)
    size = len(data)
    if not size:
        return [_root(b"")] * len(column)
    up, down = _powers(1 << int(size).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * up[:size], dtype=np.uint64)])
    space = _SPACE[data]
    starts = ~space  # a word begins: a place where a piece may end
    starts[1:] &= space[:-1]
    opens = np.zeros(size, bool)
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    lines = opens.copy()
    lines[1:] |= data[:-1] == 10
    words = np.flatnonzero(starts | lines)
    code = mix((sums[np.append(words[1:], size)] - sums[words]) * down[words])
    ends = np.concatenate([[True], (code[:-1] >> np.uint64(20)) % np.uint64(_PIECE) == 0]) | lines[words]
    pieces = words[ends]
    code = mix((sums[np.append(pieces[1:], size)] - sums[pieces]) * down[pieces])
    paragraph = np.flatnonzero(lines[pieces])
    place = np.arange(len(pieces)) - np.repeat(paragraph, np.diff(np.append(paragraph, len(pieces))))
    above = mix(np.add.reduceat(mix(code + place.astype(np.uint64)), paragraph))
    closes = (above >> np.uint64(20)) % np.uint64(_SECTION) == 0
    first = np.searchsorted(pieces[paragraph], offsets)
    width = 4 * _DIGITS
    short = [[f"{x:0{_DIGITS}x}" for x in (c >> np.uint64(64 - width)).tolist()] for c in (code, above)]
    bounds, raw = np.append(paragraph, len(pieces)).tolist(), data.tobytes()
    out = []
    for i in range(len(column)):
        sections, held = [], []
        for p in range(first[i], first[i + 1]):
            held.append(short[1][p] + "".join(short[0][bounds[p] : bounds[p + 1]]))
            if closes[p] or p + 1 == first[i + 1]:
                joined = ".".join(held)
                sections.append(hashlib.blake2b(joined.encode(), digest_size=_DIGITS // 2).hexdigest() + "." + joined)
                held = []
        out.append(_root(raw[offsets[i] : offsets[i + 1]], sections))
    return out


def _root(text: bytes, sections: list[str] | None = None) -> str:
    """Root hash over the exact text and its sections, followed by these."""
    below = "/".join(sections or [])
    return hashlib.blake2b(text, digest_size=16, key=hashlib.blake2b(below.encode(), digest_size=16).digest()).hexdigest() + ("/" + below if below else "")


def _held(branch: str) -> int:
    """Pieces under a section, or a paragraph, of a fingerprint."""
    paragraphs = branch.count(".")
    return (len(branch) - paragraphs) // _DIGITS - max(paragraphs, 0) - 1


def _unmatched(one: list[str], other: list[str]) -> tuple[list[str], list[str], int]:
    """Branches of two lists that have no equal in the other, and the pieces under those that have."""
    common = Counter(one) & Counter(other)
    if not common:
        return one, other, 0
    rest = [list((Counter(side) - common).elements()) for side in (one, other)]
    return *rest, sum(_held(branch) * n for branch, n in common.items())


def likeness(one: str, other: str) -> float:
    """Share of pieces that two trees have in common, 0 to 1; 1 only for equal roots.

    The trees are compared from the top: what lies under equal sections and equal
    paragraphs counts as shared without a look at it.
    """
    if one == other:
        return 1.0
    sections = [text.split("/")[1:] for text in (one, other)]
    total = sum(map(_held, sections[0])) + sum(map(_held, sections[1]))
    if not sections[0] or not sections[1] or not total:
        return 0.0
    *sections, shared = _unmatched(*sections)
    *paragraphs, more = _unmatched(*([p for s in side for p in s.split(".")[1:]] for side in sections))
    pieces = [Counter(p[k : k + _DIGITS] for p in side for k in range(_DIGITS, len(p), _DIGITS)) for side in paragraphs]
    return min(2 * (shared + more + (pieces[0] & pieces[1]).total()) / total, 0.999)


def edits(one: str, other: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers of `one` that have no equal in `other`.

    Equal sections are skipped without looking at their paragraphs.
    """
    theirs = {s.split(".")[0]: s for s in other.split("/")[1:]}
    known = {p for s in theirs.values() for p in s.split(".")[1:]}
    return [(i, j) for i, s in enumerate(one.split("/")[1:]) if s.split(".")[0] not in theirs
            for j, p in enumerate(s.split(".")[1:]) if p not in known]


def compare_texts(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Append `fingerprint` of the column `text`, and how it is like other columns.

    For each `{column: name}` of `others`, that column's fingerprint is appended as
    `name`_fingerprint and its likeness to the text as near_`name`.  Null texts
    count as empty; every row stays; columns named like the new ones are replaced.
    """
    new = ["fingerprint", *(f"{n}_fingerprint" for n in others.values()), *(f"near_{n}" for n in others.values())]
    columns = [f for f in docs.schema.fields if f.name not in new]
    schema = StructType([*columns, *(StructField(n, DoubleType() if n.startswith("near_") else StringType()) for n in new)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text, 400_000):
            own, *found = (fingerprints(batch.column(c)) for c in (text, *others))
            near = [[likeness(a, b) for a, b in zip(own, x, strict=True)] for x in found]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in columns), *map(pa.array, (own, *found, *near))], schema.names)

    return docs.mapInArrow(run, schema)
