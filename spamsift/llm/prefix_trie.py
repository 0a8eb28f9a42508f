"""Prefix trie of conversations: which share their first turns, and what that would save.

Distinct conversations, as sequences of turn hashes, are sorted, so all that
start with the same turns stand together.  Every prefix of every conversation is
a candidate.  It looks for the first and last row that share it by binary search
in a sparse table of range minima over the common prefixes of neighbours, on its
own, so a block of rows is done in a few array operations.

Blocks follow the sort order, so a first turn that very many conversations share
is split over many tasks.  Only prefixes that reach over a block's edge are put
together afterwards; all they carry adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spamsift.llm.words import mix, spread

_NODES = ("key long, depth long, open boolean, conv_id long, parent_key long, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string")
_NO_IDS = hashlib.sha256().hexdigest()


def _sequences(turns: DataFrame) -> DataFrame:
    """conv_id, codes (two hashes per turn, in order) and words (one count per turn)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select("conv_id", F.when(F.col("turn").isNotNull(), turn).alias("item"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("item")).alias("items")).select(
        "conv_id", F.flatten(F.transform("items", lambda t: F.array(t["a"], t["b"]))).alias("codes"), F.col("items.words").alias("words"))


def _digest_ids(members: DataFrame) -> DataFrame:
    """Per sequence, the SHA-256 of its ascending conversation ids, comma-joined.

    Ids are joined to strings where a range of them lies; one task then only
    hashes the strings of a sequence, however many conversations share it.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("conv_id").to_pylist()
            runs = [(key, [ids[i] for i, _ in run]) for key, run in groupby(enumerate(batch.column("sequence").to_pylist()), lambda x: x[1])]
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _ in runs], pa.string()), pa.array([run[0] for _, run in runs], pa.int64()),
                pa.array([",".join(map(str, run)) for _, run in runs], pa.string())], ["sequence", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key == held:
                    state.update(b",")
                else:
                    if state:
                        done.append((held, state.hexdigest()))
                    held, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["sequence", "ends"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([held]), pa.array([state.hexdigest()])], ["sequence", "ends"])

    order = ["sequence", "conv_id"]
    joined = members.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "sequence string, first long, ids string")
    return joined.repartition("sequence").sortWithinPartitions("sequence", "first").mapInArrow(digest, "sequence string, ends string")


def _common(one: Column, other: Column) -> Column:
    """Turns that two sequences of codes have in common at their start, -1 if one is missing."""
    shared = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False) - 1
    turns = F.floor(F.when(shared >= 0, shared).otherwise(F.least(F.size(one), F.size(other))) / 2)
    return F.when(one.isNotNull() & other.isNotNull(), turns).otherwise(-1)


def _edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Per partition, the turns its first and last row share with the rows outside it.

    Two numbers per partition reach the driver, -1 where there is no such row.
    """
    ends = ordered.groupBy("part").agg(F.min("codes").alias("low"), F.max("codes").alias("high"))
    by = Window.orderBy("part")
    return {r.part: (r.before, r.after) for r in ends.select(
        "part", _common(F.lag("high").over(by), F.col("low")).alias("before"),
        _common(F.col("high"), F.lead("low").over(by)).alias("after")).collect()}


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the least of values[i : i + 2**k]."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def _extent(shared: np.ndarray, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last row, from `row` on, up to which all neighbours share `depth` turns.

    `shared[i]` counts the turns that rows i and i + 1 have in common.
    """
    at = row.copy()
    for k, least in reversed(list(enumerate(_minima(shared)))):
        fits = np.flatnonzero(at < len(least))
        fits = fits[least[at[fits]] >= depth[fits]]
        at[fits] += 2**k
    return at


def common_prefixes(first: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Leading entries that each row of a ragged array shares with the next one."""
    size = np.diff(first)
    shared = np.minimum(size[:-1], size[1:])
    pair = np.repeat(np.arange(len(shared)), shared)
    one, other = spread(first[:-2], shared), spread(first[1:-1], shared)
    differ = np.flatnonzero((codes[one] != codes[other]).any(axis=1))
    where, at = np.unique(pair[differ], return_index=True)
    shared[where] = one[differ[at]] - first[where]
    return shared


def block_nodes(first: np.ndarray, codes: np.ndarray, words: np.ndarray, members: np.ndarray, ids: np.ndarray,
                before: int, after: int) -> dict[str, np.ndarray]:
    """Nodes of a block of sorted distinct sequences.

    Row i has the turns first[i] to first[i + 1] of `codes` and `words`;
    `members` conversations have it, the smallest is `ids`.  `before` and `after`
    count the turns shared with the rows next to the block.
    """
    size = np.diff(first)
    shared = common_prefixes(first, codes)
    prior, following = np.append(before, shared), np.append(shared, after)
    row = np.repeat(np.arange(len(size)), size + 1)
    depth = spread(np.zeros(len(size), int), size + 1)
    right = _extent(shared, row, depth)
    left = len(size) - 1 - _extent(shared[::-1], len(size) - 1 - row, depth)
    start = np.cumsum(size + 1) - size - 1
    node = start[left] + depth  # where this prefix stands as a candidate of its first row
    said = np.append(0, np.cumsum(words))
    to_depth = said[np.repeat(first[:-1], size + 1) + depth] - said[first[row]]
    total = to_depth[start + size]
    power = np.cumprod(np.full(int(size.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    weighed = np.append(np.uint64(0), np.cumsum((codes[:, 0] + mix(codes[:, 1])) * power[spread(np.zeros(len(size), int), size)], dtype=np.uint64))
    key = mix(weighed[first[row] + depth] - weighed[first[row]] + mix(depth.astype(np.uint64))).view(np.int64)

    own = np.flatnonzero(left == row)
    l, r, d = row[own], right[own], depth[own]
    sums = lambda x: (lambda s: s[r + 1] - s[l])(np.append(0, np.cumsum(x)))
    n_convs = sums(members)
    # Turns of all members from this depth on, less one copy of each node's turn.
    new = total - to_depth[start + np.maximum(prior, 0)]
    once = sums(new) - new[l] + total[l] - to_depth[start[l] + np.maximum(np.maximum(prior[l], d - 1), 0)]
    least, level = _minima(ids), np.log2(r - l + 1).astype(int)
    smallest = np.empty(len(own), np.int64)
    for k in np.unique(level):
        at = np.flatnonzero(level == k)
        smallest[at] = np.minimum(least[k][l[at]], least[k][r[at] + 1 - 2**k])
    is_open = ((l == 0) & (before >= d)) | ((r == len(size) - 1) & (after >= d))
    appears = np.flatnonzero((depth > 0) & (depth > prior[row]))
    children = np.bincount(node[appears - 1], minlength=len(row))
    above = np.searchsorted(own, node[np.maximum(own - 1, 0)])
    return {"key": key[own], "depth": d, "open": is_open, "conv_id": smallest,
            "parent_key": np.where(d > 0, key[own - 1], 0), "parent_open": is_open[above] & (d > 0), "parent_conv_id": smallest[above],
            "n_convs": n_convs, "n_children": children[own], "n_leaves": sums(following < size),
            "saved_tokens": sums(members * total) - n_convs * to_depth[start[l] + np.maximum(d - 1, 0)] - once,
            "ends_at": np.where((size[l] == d) & (prior[l] < d), l, -1)}


def _find_nodes(edges: dict[int, tuple[int, int]]):
    """Nodes of every Arrow batch of a sorted partition."""
    def last(batch: pa.RecordBatch, at: int) -> list[int]:
        return batch.column("codes")[at].as_py()

    def shared(one: list[int], other: list[int]) -> int:
        return next((k for k, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other))) // 2

    def nodes(batch: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
        codes, words = batch.column("codes"), batch.column("words")
        first = np.append(0, np.cumsum(words.value_lengths().to_numpy())).astype(int)
        found = block_nodes(first, codes.flatten().to_numpy().view(np.uint64).reshape(-1, 2), words.flatten().to_numpy(),
                            batch.column("members").to_numpy(), batch.column("conv_id").to_numpy(), before, after)
        root, wait, at = found["depth"] == 0, found["parent_open"], found["ends_at"]
        found["parent_key"] = pa.array(found["parent_key"], mask=~wait)
        found["parent_conv_id"] = pa.array(found["parent_conv_id"], mask=wait | root)
        found["ends"] = batch.column("ends").take(pa.array(at, mask=at < 0))
        names = [f.split()[0] for f in _NODES.split(", ")]
        return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in map(found.get, names)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                before = edges[batch.column("part")[0].as_py()][0]
            else:
                after = shared(last(held, -1), last(batch, 0))
                yield nodes(held, before, after)
                before = after
            held = batch
        if held is not None:
            yield nodes(held, before, edges[held.column("part")[0].as_py()][1])

    return run


def build_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    `turns` has conv_id, turn, role and text; other columns are ignored.  Turns
    go by number, equal numbers in a fixed order by content.  Null roles and
    texts count as empty.  A row without a turn number only says that its
    conversation exists, so one may have no turns.  Rows without a conv_id are
    left out.  An empty table has no nodes.

    A node is shown by conv_id, its smallest member, and depth: the texts are that
    conversation's first turns.  parent_conv_id is the parent's conv_id; n_convs
    counts the members, n_children the next turns they take, n_leaves the nodes
    below (or this one) after which none goes on.  saved_tokens counts the words
    that need not be read again if every shared prefix from this node on is read
    once.  ends_sha256 is the SHA-256 of the ids of the members that end here,
    ascending and comma-joined.  Turns are compared by 128-bit hashes.
    """
    chats = _sequences(turns.where("conv_id is not null")).withColumn("sequence", F.md5(F.array_join("codes", " "))).checkpoint()
    ends = _digest_ids(chats.select("sequence", "conv_id"))
    distinct = chats.groupBy("sequence").agg(F.first("codes").alias("codes"), F.first("words").alias("words"),
                                             F.count("*").alias("members"), F.min("conv_id").alias("conv_id"))
    ordered = distinct.join(ends, "sequence").drop("sequence").repartitionByRange("codes").sortWithinPartitions("codes").checkpoint()
    ordered = ordered.withColumn("part", F.spark_partition_id())
    nodes = ordered.mapInArrow(_find_nodes(_edges(ordered)), _NODES).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("open").groupBy("key", "depth").agg(
        F.lit(True).alias("open"), F.min("conv_id").alias("conv_id"), F.first("parent_key").alias("parent_key"),
        F.first("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends").alias("ends"))
    parents = merged.select(F.col("key").alias("parent_key"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent"))
    every = nodes.where("not open").unionByName(merged).join(parents, ["parent_key", "depth"], "left")
    return every.select("conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(_NO_IDS)).alias("ends_sha256"))
