"""Encode text into subword pieces, and back, by unigram Viterbi.

The pieces and their log scores come from a SentencePiece model file and are
stored in a double-array trie.  A text is cut wherever no piece can span two
bytes, so every distinct fragment is segmented once per block, all fragments
in step.  Characters without a piece become byte pieces; spaces are part of
the pieces (the white-space marker), so decoding restores the text exactly.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spamsift.llm.columns import append_columns
from spamsift.llm.words import _BYTE_VALUES, _powers, bytes_of, mix, spread

_MARK = "▁".encode()
#: Fragments up to this many bytes are segmented in step, longer ones alone.
_IN_STEP = 128


class Vocabulary(NamedTuple):
    base: np.ndarray  # double array: node + byte -> base[node] + byte
    check: np.ndarray  # parent of each slot, -1 where free
    piece: np.ndarray  # piece id that ends at a slot, -1 if none
    score: np.ndarray  # its log score
    bytes_: np.ndarray  # piece id of each byte
    unknown: float  # log score of a character without a piece
    joined: np.ndarray  # whether some piece holds two bytes side by side
    text: np.ndarray  # bytes of all pieces, one after another
    first: np.ndarray  # offset of each piece in `text`


def log_scores(scores: np.ndarray) -> np.ndarray:
    """Log scores as they stand; merge ranks (0, -1, -2, ...) by Zipf's law."""
    if len(scores) > 1 and np.array_equal(np.sort(-scores), np.arange(len(scores))):
        return -np.log(2.0 - scores) - np.log(np.log(len(scores) + 2.0))
    return scores


def load(path: str) -> Vocabulary:
    """Read a SentencePiece model file; it needs a byte piece for every byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    bytes_ = np.full(256, -1, np.int32)
    texts, own = [b""] * len(ids), []
    for i in ids:
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:-1], 16)
            bytes_[value], texts[i] = i, bytes([value])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            texts[i] = model.id_to_piece(i).encode().replace(_MARK, b" ")
            own.append(i)
    if (bytes_ < 0).any():
        raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
    scores = log_scores(np.array([model.get_score(i) for i in own]))
    return build(texts, own, scores, bytes_)


def build(texts: list[bytes], own: list[int], scores: np.ndarray, bytes_: np.ndarray) -> Vocabulary:
    """Lay the pieces `own` of `texts` out in a double-array trie."""
    children: list[dict[int, int]] = [{}]
    ends: dict[int, tuple[int, float]] = {}
    joined = np.zeros(65536, bool)
    for i, score in zip(own, scores.tolist(), strict=True):
        node = 0
        for byte in texts[i]:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ends[node] = (i, score)
        for a, b in zip(texts[i], texts[i][1:], strict=False):
            joined[a << 8 | b] = True
    size = 4 * len(children) + 1024
    base, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    piece, value = np.full(size, -1, np.int32), np.zeros(size)
    free, wide, taken, slots = 256, 256, bytearray(size), [0] * len(children)
    taken[0] = 1
    for node, below in enumerate(children):  # a parent comes before its children
        slot = slots[node]
        if node in ends:
            piece[slot], value[slot] = ends[node]
        if not below:
            continue
        while taken[free]:
            free += 1
        least, at = min(below), free if len(below) == 1 else max(wide, free)
        begun = at
        while any(taken[at - least + b] for b in below):
            at += 1
        if at - begun > 64:  # the slots before are too crowded for several children
            wide = at - 32
        base[slot] = at - least
        for byte, child in below.items():
            slots[child] = at - least + byte
            taken[slots[child]], check[slots[child]] = 1, slot
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    lowest = float(scores.min()) if len(scores) else 0.0
    return Vocabulary(base, check, piece, value, bytes_, lowest - 10.0, joined, np.frombuffer(b"".join(texts), np.uint8), first)


def _segment(vocabulary: Vocabulary, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of fragments of similar length: ids in order, and how many each has."""
    base, check, piece, score = vocabulary[:4]
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    count, width = len(start), int(length[0])
    best = np.full((width + 1, count), -np.inf)
    best[0] = 0.0
    step, chosen = np.zeros((width + 1, count), np.int32), np.zeros((width + 1, count), np.int32)
    for i in range(width):
        live = np.flatnonzero(best[i, : np.searchsorted(-length, -i, "left")] > -np.inf)
        lead = data[start[live] + i]
        size = np.where(lead < 0x80, 1, np.where(lead < 0xE0, 2, np.where(lead < 0xF0, 3, 4)))
        size = np.minimum(size, length[live] - i)
        at, node, k, single = live, np.zeros(len(live), np.int32), 0, np.zeros(count, bool)
        while len(at):
            slot = base[node] + data[start[at] + i + k]
            ok = check[slot] == node
            at, node, k = at[ok], slot[ok], k + 1
            end = piece[node] >= 0
            to, ending = at[end], node[end]
            total = best[i, to] + score[ending]
            better = total > best[i + k, to]
            to, ending = to[better], ending[better]
            best[i + k, to], step[i + k, to], chosen[i + k, to] = total[better], k, piece[ending]
            single[at[end][size[np.searchsorted(live, at[end])] == k]] = True
            more = length[at] > i + k
            at, node = at[more], node[more]
        alone = ~single[live]
        to, size = live[alone], size[alone]
        total = best[i, to] + vocabulary.unknown
        better = total > best[i + size, to]
        to, size = to[better], size[better]
        best[i + size, to] = total[better]
        for j in range(int(size.max(initial=0))):  # no piece ends inside a character, so its bytes can be chained here
            part = to[size > j]
            step[i + j + 1, part], chosen[i + j + 1, part] = 1, vocabulary.bytes_[data[start[part] + i + j]]
    place, n, found = length.copy(), np.zeros(count, np.int64), []
    live = np.arange(count)
    while len(live):
        found.append((live, chosen[place[live], live]))
        n[live] += 1
        place[live] -= step[place[live], live]
        live = live[place[live] > 0]
    ids, first, back = np.empty(int(n.sum()), np.int32), np.cumsum(n) - n, np.empty(count, np.int64)
    for k, (who, what) in enumerate(found):
        ids[first[who] + n[who] - 1 - k] = what
    back[order] = np.arange(count)
    return ids[spread(first[back], n[back])], n[back]


def _segment_long(vocabulary: Vocabulary, data: np.ndarray, start: int, length: int) -> np.ndarray:
    """Best pieces of one long fragment, character by character."""
    base, check, piece, score = vocabulary[:4]
    text = data[start : start + length].tolist()
    best, back = [0.0] + [-np.inf] * length, [(0, 0)] * (length + 1)
    for i in range(length):
        if best[i] == -np.inf:
            continue
        size = min(1 if text[i] < 0x80 else 2 if text[i] < 0xE0 else 3 if text[i] < 0xF0 else 4, length - i)
        node, single = 0, False
        for j in range(i, length):
            slot = int(base[node]) + text[j]
            if check[slot] != node:
                break
            node = slot
            if piece[node] >= 0:
                single |= j + 1 - i == size
                if (total := best[i] + float(score[node])) > best[j + 1]:
                    best[j + 1], back[j + 1] = total, (i, int(piece[node]))
        if not single and best[i] + vocabulary.unknown > best[i + size]:
            best[i + size] = best[i] + vocabulary.unknown
            for j in range(size):
                back[i + j + 1] = (i + j, int(vocabulary.bytes_[text[i + j]]))
    ids, at = [], length
    while at:
        at, what = back[at]
        ids.append(what)
    return np.array(ids[::-1], np.int32)


def encode(vocabulary: Vocabulary, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and each text's offset; a null or empty text has none."""
    raw, offsets = bytes_of(column)
    count = np.diff(offsets)
    full = np.flatnonzero(count > 0)
    # Every text starts with a space, as if it followed a word.
    data = np.insert(raw, offsets[:-1][full], 32)
    begin = offsets[:-1][full] + np.arange(len(full))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
    cut = np.ones(len(data), bool)
    cut[1:] = ~vocabulary.joined[data[:-1].astype(np.uint16) << 8 | data[1:]] & ((data[1:] & 0xC0) != 0x80)
    cut[begin] = True
    start = np.flatnonzero(cut)
    length = np.diff(np.append(start, len(data)))
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    code = mix((sums[start + length] - sums[start]) * down[start] + length.astype(np.uint64))
    _, sample, which = np.unique(code, return_index=True, return_inverse=True)
    first, n, ids, held = np.zeros(len(sample), np.int64), np.zeros(len(sample), np.int64), [], 0
    low = 0
    for high in (8, 16, 32, 64, _IN_STEP):
        some = np.flatnonzero((length[sample] > low) & (length[sample] <= high))
        for part in np.array_split(some, 1 + len(some) * high // 4_000_000) if len(some) else []:
            got, n[part] = _segment(vocabulary, data, start[sample[part]], length[sample[part]])
            first[part] = held + np.cumsum(n[part]) - n[part]
            ids.append(got)
            held += len(got)
        low = high
    for i in np.flatnonzero(length[sample] > _IN_STEP):
        got = _segment_long(vocabulary, data, int(start[sample[i]]), int(length[sample[i]]))
        first[i], n[i] = held, len(got)
        ids.append(got)
        held += len(got)
    pieces = np.concatenate(ids)[spread(first[which], n[which])]
    ends = np.concatenate([[0], np.cumsum(n[which])])
    total = np.zeros(len(column), np.int64)
    total[full] = np.diff(np.append(ends[np.searchsorted(start, begin)], ends[-1]))
    return pieces, np.concatenate([[0], np.cumsum(total)])


def decode(vocabulary: Vocabulary, pieces: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's offset, without the leading space."""
    length = np.diff(vocabulary.first)[pieces]
    data = vocabulary.text[spread(vocabulary.first[pieces], length)]
    ends = np.concatenate([[0], np.cumsum(length)])[offsets]
    full = np.diff(ends) > 0
    return np.delete(data, ends[:-1][full]), ends - np.concatenate([[0], np.cumsum(full)])


def model_path(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a model file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append piece_ids, n_pieces, n_bytes (byte pieces used) and restored (whether
    decoding gives the text back) to every row; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make(column):
        known = shared.value
        pieces, offsets = encode(known, column)
        raw, ends = decode(known, pieces, offsets)
        data, starts = bytes_of(column)
        same = np.array_equal(ends, starts)
        wrong = np.concatenate([[0], np.cumsum(raw != data)]) if same and len(raw) == len(data) else None
        restored = wrong[ends[1:]] == wrong[ends[:-1]] if wrong is not None else np.array(
            [bytes(raw[a:b]) == bytes(data[c:d]) for a, b, c, d in zip(ends, ends[1:], starts, starts[1:], strict=False)], bool)
        fallback = np.concatenate([[0], np.cumsum(np.isin(pieces, known.bytes_))])[offsets]
        ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(pieces))
        return [ids, np.diff(offsets), np.diff(fallback), restored]

    return append_columns(docs, text, keep, "piece_ids array<int>, n_pieces long, n_bytes long, restored boolean", make)


def decode_texts(docs: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", keep: list[str] | None = None) -> DataFrame:
    """Append decoded, the text that each row's piece ids stand for; null stays null."""
    from pyspark.sql import functions as F

    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in docs.columns if c != "decoded" and (keep is None or c in keep)]
    source = docs.select(*kept, F.col(ids).alias("_ids"))
    schema = docs.select(*kept).schema.add("decoded", "string")

    def run(batches):
        for batch in batches:
            lists = batch.column(len(kept))
            flat = lists.fill_null([])
            pieces = flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(flat.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            raw, ends = decode(shared.value, pieces, offsets)
            texts = [None if gone else bytes(raw[a:b]).decode("utf-8", "replace") for gone, a, b in
                     zip(lists.is_null().to_pylist(), ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)
