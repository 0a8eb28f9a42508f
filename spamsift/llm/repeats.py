"""Remove passages that stand anywhere else in a corpus, to the byte.

A string of `length` bytes is repeated if it starts at two places, in one
document or in two; every byte under a repeated string goes.

Equal strings have to meet to be compared.  Each string is dealt by an anchor:
of the short grams inside it, the one with the least hash.  Neighbouring strings
mostly have the same anchor, so a document becomes a few *stretches* of string
starts, and only stretches whose anchor occurs again can hold a repeat.  Equal
stretches are copies; one of them stands for all from then on.

Stretches that share an anchor but differ are sorted as suffixes, in two stages:
suffixes smaller than their successor are sorted directly; all others follow from
these by scanning the buckets of first bytes in order.  Neighbours in this order
with a common prefix of `length` bytes are repeats.

No group has to fit a task.  Stretches are dealt in ranges, and where a range cuts
through the stretches of an anchor, as with a passage that very many documents
share, what the sorted parts leave open is counted over all parts by hash: first
a few neighbouring strings at once by the bytes they have in common, and only
where those occur again each string by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.llm.words import _BYTE_VALUES, _powers, blocks, bytes_of, mix, spread

#: Bytes of the grams that serve as anchors.
GRAM = 64
#: Stretches sorted at once; a group of more than four times as many is cut.
BLOCK = 400
#: Neighbouring strings of a cut group that are first looked up together.
CELL = 12

_OWNER = "a long, b int"
_RUN = f"{_OWNER}, start long, count long"
_STRETCH = f"{_RUN}, anchor long, ahead long"


def stretches(column: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Runs of string starts with one anchor, in every text of a column.

    text: the text's index; start, count: its first string's offset in it and how
    many strings there are; ahead: the anchor's offset from there; anchor, body: hashes of the anchor and of all bytes
    that the strings cover.
    """
    data, offsets = bytes_of(column)
    size, window = len(data), length - GRAM + 1
    up, down = _powers(1 << max(size, 1).bit_length())
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:size], out=sums[1:])
    grams = max(size - GRAM + 1, 0)
    code = mix((sums[GRAM:] - sums[: size + 1 - GRAM]) * down[:grams]) if grams else np.zeros(0, np.uint64)
    # The least hash of every window of grams, the first one of equals.
    place = np.arange(grams, dtype=np.uint64)
    keyed = np.full(-(-max(grams, 1) // window) * window + window, 2**64 - 1, np.uint64)
    keyed[:grams] = (code & np.uint64(0xFFFFFFFF00000000)) | place
    rows = keyed.reshape(-1, window)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: -window], ahead[window - 1 : -1]) & np.uint64(0xFFFFFFFF)
    held = np.maximum(np.diff(offsets) - length + 1, 0)
    at = spread(offsets[:-1], held)
    text = np.repeat(np.arange(len(held)), held)
    anchor = least[at].astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))) if len(at) else np.zeros(0, int)
    count = np.diff(np.append(new, len(at)))
    start = at[new]
    body = mix((sums[start + count + length - 1] - sums[start]) * down[start] + count.astype(np.uint64))
    return {"text": text[new], "start": start - offsets[text[new]], "count": count,
            "anchor": code[anchor[new]].view(np.int64), "ahead": anchor[new] - start, "body": body.view(np.int64)}


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array in order of their first `depth` bytes.

    Runs of one byte should be short: each takes as many scans as it is long.
    """
    size = len(data)
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]), size - 1)
    rises = np.append(data[ends[:-1]] < data[ends[:-1] + 1], False)
    small = np.repeat(rises, np.diff(np.append(-1, ends)))  # smaller than its successor
    text = data.tobytes().decode("latin-1")
    direct = np.flatnonzero(small).tolist()
    keys = {i: text[i : i + depth] for i in direct}
    direct = np.array(sorted(direct, key=keys.__getitem__), np.int64)

    total, sorted_ = np.bincount(data, minlength=256), np.bincount(data[direct], minlength=256)
    begin = np.cumsum(total) - total
    free, order = begin.copy(), np.empty(size, np.int64)
    order[spread(begin + total - sorted_, sorted_)] = direct

    def induce(found: np.ndarray) -> None:
        """Append the larger predecessors of sorted suffixes to their buckets."""
        found = found[found > 0] - 1
        found = found[~small[found]]
        found = found[np.argsort(data[found], kind="stable")]
        count = np.bincount(data[found], minlength=256)
        order[spread(free, count)] = found
        free[:] += count

    induce(np.array([size]))
    for byte in np.flatnonzero(total):
        done, smaller = begin[byte], begin[byte] + total[byte] - sorted_[byte]
        while done < free[byte]:
            at, done = done, free[byte]
            induce(order[at:done])
        induce(order[smaller : smaller + sorted_[byte]])
    return order


def shared_prefix(data: np.ndarray, one: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at `one` and `other` have their first `length` bytes in common."""
    wide = np.append(data, np.zeros(8, np.uint8))
    word = sum(wide[k : k + len(data)].astype(np.uint64) << np.uint64(8 * k) for k in range(8))
    alive = np.arange(len(one))
    for step in [*range(0, length - 8, 8), length - 8]:
        alive = alive[word[one[alive] + step] == word[other[alive] + step]]
    same = np.zeros(len(one), bool)
    same[alive] = True
    return same


def _list_stretches(length: int):
    """Owner, place and hashes of every stretch of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = stretches(batch.column("text"), length)
            text = pa.array(found.pop("text"))
            yield pa.RecordBatch.from_arrays([batch.column("a").take(text), batch.column("b").take(text), *map(pa.array, found.values())],
                                             ["a", "b", *found])

    return run


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches, sorted by anchor and body, that are copies or share an anchor.

    copies: how many equal ones this row stands for, 0 if it is itself stood for.
    differs: whether others may have the anchor but not the body.  The edges of a
    batch can't see their neighbours, so they count as such.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, body = (batch.column(c).to_numpy() for c in ("anchor", "body"))
        other = np.append(True, anchor[1:] != anchor[:-1])
        new = other | np.append(True, body[1:] != body[:-1])
        first, group = np.flatnonzero(new), np.flatnonzero(other)
        held = np.diff(np.append(first, len(new)))
        copies = np.zeros(len(new), np.int64)
        copies[first] = held
        bodies = np.add.reduceat(new.astype(int), group)
        differs = np.repeat(bodies > 1, np.diff(np.append(group, len(new))))
        differs |= (anchor == anchor[0]) | (anchor == anchor[-1])
        copied = np.repeat(held > 1, held)
        keep = pa.array(np.flatnonzero(copied | differs))
        full = pa.RecordBatch.from_arrays([*batch.select(["a", "b", "start", "count", "anchor", "ahead"]).columns, pa.array(copies), pa.array(copied), pa.array(differs & new)],
                                          ["a", "b", "start", "count", "anchor", "ahead", "copies", "copied", "differs"])
        yield full.take(keep)


def _cut_out(length: int):
    """The bytes of the listed stretches of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = bytes_of(batch.column("text"))
            lists = batch.column("items")
            owner = pa.array(np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy()))
            items = lists.flatten()
            start, count = (items.field(c).to_numpy() for c in ("start", "count"))
            raw, at = data.tobytes(), offsets[owner.to_numpy()] + start
            cut = pa.array([raw[i:j] for i, j in zip(at.tolist(), (at + count + length - 1).tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("a").take(owner), batch.column("b").take(owner), *[items.field(c) for c in ("start", "count", "anchor", "ahead", "copies")], cut],
                                             ["a", "b", "start", "count", "anchor", "ahead", "copies", "bytes"])

    return run


def _compare(length: int, block: int):
    """Repeated string starts among stretches sorted by anchor.

    All strings of an anchor that is cut between blocks are reported as repeated.
    Rows with `core` list them again, cell by cell, so that those which occur only
    once can be taken back: `core` is the hash of the bytes that all strings of a
    cell share, wherever it stands, and `strings` has a hash for each.
    """
    def solve(table: pa.Table, cut: set[int]) -> pa.RecordBatch:
        column = {c: table[c].to_numpy() for c in ("a", "b", "start", "count", "anchor", "ahead", "copies")}
        parts = table["bytes"].to_pylist()
        size = np.array([len(p) + 1 for p in parts])
        begin, count = np.cumsum(size) - size, column["count"]
        data = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)
        row = np.full(len(data), -1)
        row[spread(begin, count)] = np.repeat(np.arange(len(parts)), count)
        order = sort_suffixes(data, length)
        order = order[row[order] >= 0]
        first = np.flatnonzero(np.append(True, ~shared_prefix(data, order[:-1], order[1:], length)))
        held = np.add.reduceat(column["copies"][row[order]], first)
        repeated = np.zeros(len(data) + 1, bool)
        repeated[order] = np.repeat(held > 1, np.diff(np.append(first, len(order))))
        is_cut = np.flatnonzero(np.isin(column["anchor"], list(cut)))
        at = spread(begin[is_cut], count[is_cut])
        repeated[at] = True
        edge = np.diff(np.append(0, repeated.view(np.int8)), append=0)
        low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)

        up, down = _powers(1 << len(data).bit_length())
        sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64))
        code = lambda x, y: mix((sums[y] - sums[x]) * down[x]).view(np.int64)
        anchor_at = (begin + column["ahead"])[row[at]]
        cell = (anchor_at - at) // CELL
        new = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (row[at[1:]] != row[at[:-1]]))[: len(at)])
        many = np.diff(np.append(new, len(at)))
        _, one, same = np.unique(code(at[new], at[new] + many + length - 1), return_index=True, return_inverse=True)
        copies = np.bincount(same, column["copies"][row[at[new]]]).astype(int)
        latest = anchor_at[new[one]] - CELL * cell[new[one]]
        strings = pa.ListArray.from_arrays(
            pa.array(np.append(np.zeros(len(low) + 1, int), np.cumsum(many[one])), pa.int32()),
            pa.array((lambda x: code(x, x + length))(at[spread(new[one], many[one])])))
        place = np.append(low, at[new[one]])
        owner = row[place]
        return pa.RecordBatch.from_arrays([
            pa.array(column["a"][owner]), pa.array(column["b"][owner]), pa.array(column["start"][owner] + place - begin[owner]),
            pa.array(np.append(high - low, many[one])), pa.array(column["anchor"][owner]),
            pa.array(np.append(np.zeros(len(low), int), code(latest, latest + length - CELL + 1)), mask=np.arange(len(place)) < len(low)),
            strings, pa.array(np.append(np.zeros(len(low), int), copies))],
            ["a", "b", "start", "count", "anchor", "core", "strings", "copies"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cut = None, set()
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                cut.add(batch.column("anchor")[0].as_py())
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            anchor = table["anchor"].to_numpy()
            groups = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
            at = 0
            while len(anchor) - at > 4 * block:
                to = int(groups[np.searchsorted(groups, at + block)]) if groups[-1] >= at + block else len(anchor)
                if to > at + 4 * block or to == len(anchor):
                    to = at + 4 * block
                    cut.add(int(anchor[to]))
                    cut.add(int(anchor[to - 1]))
                yield solve(table.slice(at, to - at), cut)
                at = to
            held = table.slice(at)
        if held is not None and len(held):
            cut.add(held["anchor"][-1].as_py())
            yield solve(held, cut)

    return run


def _open_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells, sorted by anchor and core: whole if their core stands alone, else string by string.

    The edges of a batch can't see their neighbours, so they are opened.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, core, start, count = (batch.column(c).to_numpy() for c in ("anchor", "core", "start", "count"))
        other = np.append(True, (anchor[1:] != anchor[:-1]) | (core[1:] != core[:-1]))
        alone = other & np.append(other[1:], True)
        alone[[0, -1]] = False
        whole, opened = np.flatnonzero(alone), np.flatnonzero(~alone)
        row = np.append(whole, np.repeat(opened, count[opened]))
        strings = batch.column("strings").take(pa.array(opened)).flatten().to_numpy()
        place = np.append(start[whole], spread(start[opened], count[opened]))
        yield pa.RecordBatch.from_arrays([
            *batch.select(["a", "b"]).take(pa.array(row)).columns, pa.array(place), pa.array(np.append(count[whole], np.ones(len(strings), int))),
            pa.array(anchor[row]), pa.array(np.append(core[whole], strings)), batch.column("copies").take(pa.array(row))],
            ["a", "b", "start", "count", "anchor", "hash", "copies"])


def _remove(length: int, columns: list[str]):
    """Texts without the bytes under repeated strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = bytes_of(batch.column("text"))
            lists = batch.column("runs")
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy())
            runs = lists.flatten()
            start, count, sign = (runs.field(c).to_numpy() for c in ("start", "count", "sign"))
            change, start = np.zeros(len(data) + 1, np.int64), start + offsets[owner]
            np.add.at(change, start, sign)
            np.add.at(change, start + count, -sign)
            begins = np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))
            gone = begins[1:] > begins[np.maximum(np.arange(len(data)) + 1 - length, 0)]
            inner = np.append(gone, False)
            edge = np.diff(np.append(False, inner).astype(np.int8))
            last = np.zeros(len(data) + 1, bool)
            last[offsets] = True  # a run ends with its text
            low = np.flatnonzero((edge == 1) | (last & inner))
            high = np.flatnonzero((edge == -1) | (last & np.append(False, gone)))
            text = np.searchsorted(offsets, low, "right") - 1
            first = np.append(0, np.cumsum(np.bincount(text, minlength=batch.num_rows)))
            spans = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(low - offsets[text]), pa.array(high - offsets[text])], ["start", "end"]))
            left = np.append(0, np.cumsum(~gone))[offsets]
            kept = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, pa.array(np.diff(offsets)), spans, kept.cast(pa.binary())],
                                             [*columns, "n_bytes", "removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = 400, block: int = BLOCK) -> DataFrame:
    """`docs` with n_bytes, removed (runs of bytes: start, end) and kept, the rest as binary.

    `docs` has doc_id and text.  Places are offsets in the UTF-8 bytes of the
    text; a removed run may end inside a character, which is why `kept` is binary.
    `block` sets how many stretches are sorted at once, not what is found.
    What repeats is judged on the texts as given.  Null texts count as empty;
    texts under `length` bytes stay whole; repeated rows repeat each other.  Other
    columns stay, those named like the new ones are replaced.
    """
    taken = {"n_bytes", "removed", "kept", "a", "b", "runs"}
    columns = [f.name for f in docs.schema.fields if f.name.lower() not in taken]
    owned = docs.select(*[F.col(f"`{c}`") for c in columns], F.xxhash64("doc_id", "text").alias("a"), F.hash("text", "doc_id").alias("b"))
    texts = owned.select("a", "b", "text")
    order = ["anchor", "body", "a"]
    found = texts.mapInArrow(_list_stretches(length), f"{_STRETCH}, body long").repartitionByRange(*order).sortWithinPartitions(*order)
    sifted = found.mapInArrow(_sift, f"{_STRETCH}, copies long, copied boolean, differs boolean").checkpoint()
    differing = sifted.where("differs").groupBy("a", "b").agg(F.collect_list(F.struct("start", "count", "anchor", "ahead", "copies")).alias("items"))
    cut = texts.join(differing, ["a", "b"]).mapInArrow(_cut_out(length), f"{_STRETCH}, copies long, bytes binary")
    compared = cut.repartitionByRange("anchor", "a").sortWithinPartitions("anchor", "a").mapInArrow(
        _compare(length, block), f"{_RUN}, anchor long, core long, strings array<long>, copies long").checkpoint()
    order = ["anchor", "core", "a"]
    cells = compared.where("core is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    once = cells.mapInArrow(_open_cells, f"{_RUN}, anchor long, hash long, copies long").groupBy("anchor", "hash").agg(F.sum("copies").alias("copies"), F.min(F.struct("a", "b", "start", "count")).alias("at"))
    run = ["a", "b", "start", "count"]
    runs = (sifted.where("copied").select(*run, F.lit(1).alias("sign"))
            .union(compared.where("core is null").select(*run, F.lit(1)))
            .union(once.where("copies = 1").select("at.*", F.lit(-2))))
    listed = runs.groupBy("a", "b").agg(F.collect_list(F.struct("start", "count", "sign")).alias("runs"))
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in columns],
                        "n_bytes long, removed array<struct<start:long,end:long>>, kept binary"])
    return owned.join(listed, ["a", "b"], "left").mapInArrow(_remove(length, columns), schema)
