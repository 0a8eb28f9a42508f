"""Join documents whose word shingles overlap, with work that fits each set's size.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join is exact and treats light and heavy sets differently:

* Small sets list all subsets of the size that a link needs.  Sets that share
  such a subset are linked; nothing has to be verified.
* Large sets enter inverted lists under the few shingles that a partner cannot
  all miss, rare shingles first.  Each list forms a star around its first set;
  sets around one centre are compared with each other where they meet.

The sizes up to which subsets cost less than lists follow from the threshold.
Identical sets are one node throughout.  Links are reported as components:
inside a group of near copies each set is tied to the group once, so the
output grows with the number of documents and not with that of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spamsift.llm.words import blocks, find_words, mix, shingles, spread
from spamsift.session import scratch_path

#: Bits of a shingle's hash; the rest of a 64-bit key holds a text's place in its block.
_BITS = 52
_ROWS = 2000
_CODE = np.uint64((1 << _BITS) - 1)
#: What it costs to compare a large set's text in its star, in listed keys.
_COMPARE = 64
#: A star with more sets or shingles than this is compared in blocks of this size.
_STAR_SETS, _STAR_SHINGLES = 4000, 3_000_000
_FEW = 8
#: Every set's shingles are counted in so many bins, by their hashes.
_BINS = 256
#: Places of sets in stars (32 bytes each) are sent to every executor up to this many.
_BROADCAST = 1_000_000
_MANY, _SURE = 1 << 20, 1 << 40
#: Bits of a listed key for the size class of its set.
_CLASS = 8
# Kinds of keys, in their lowest two bits: the two sides of subsets shared by sets
# of different sizes, subsets shared by sets of one size, and shingles.
_LEAD, _FOLLOW, _EQUAL, _LIST = range(4)


def needed(one: int, other: int, percent: int) -> int:
    """Least overlap with which sets of these sizes link."""
    return -(-percent * (one + other) // (100 + percent))


@lru_cache
def _partners(size: int, percent: int, most: int) -> list[tuple[int, int]]:
    """Sizes up to `most` that a set of `size` can link with, and the overlap each needs."""
    return [(m, c) for m in range(1, most + 1) if (c := needed(size, m, percent)) <= min(size, m)]


@lru_cache
def boundary(percent: int) -> int:
    """Largest size at which listing subsets costs less than inverted lists."""
    size = 1
    while True:
        keys = sum(comb(size + 1, c) for _, c in _partners(size + 1, percent, size + 1))
        # Keys of subsets have eight bits for a size.
        if size == 255 or keys > (size + 1) * (100 - percent) // 100 + 1 + _COMPARE:
            return size
        size += 1


def _size_class(size: np.ndarray, percent: int) -> np.ndarray:
    """Classes such that sets which can link are in the same or in adjacent ones.

    Wider ones than needed do no harm, and keep their number within eight bits.
    """
    return (np.log(np.maximum(size, 1)) / np.log(100 / min(percent, 90)) * (1 - 1e-9)).astype(np.int64)


def _sets(column: pa.Array, width: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, rare ones first in each, and each text's offset."""
    code, owner = shingles(find_words(column), width)
    code &= _CODE
    late = np.zeros(len(code), np.uint64)
    if len(common):
        late = (common[np.minimum(np.searchsorted(common, code), len(common) - 1)] == code).astype(np.uint64)
    key = np.sort(owner.astype(np.uint64) << np.uint64(_BITS + 1) | late << np.uint64(_BITS) | code)
    key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
    offsets = np.searchsorted(key, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(_BITS + 1))
    return key & _CODE, offsets


def _nodes(code: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of each whole set; 0 for an empty one."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(code), dtype=np.uint64)])
    count = np.diff(offsets)
    return np.where(count > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + count.astype(np.uint64)) | np.uint64(1), np.uint64(0)).view(np.int64)


def _subset_keys(codes: np.ndarray, percent: int, most: int) -> list[int]:
    """A key for every subset that a link with another small set may share."""
    size, parts, keys = len(codes), mix(codes).tolist(), []
    total = sum(parts)
    for other, overlap in _partners(size, percent, most):
        small, large = min(size, other), max(size, other)
        for gone in combinations(parts, size - overlap):
            rest = (total - sum(gone)) * 0x9E3779B97F4A7C15 + (small << 8 | large) * 0xBF58476D1CE4E5B9
            first = (rest ^ rest >> 29) & ((1 << 61) - 1)
            if size == other:
                keys.append(first << 2 | _EQUAL)
            else:  # once with each side in the lead, so that every set meets one of the other size
                second = (first * 0x94D049BB133111EB + 1) & ((1 << 61) - 1)
                keys += [first << 2 | (_LEAD if size < other else _FOLLOW), second << 2 | (_FOLLOW if size < other else _LEAD)]
    return keys


def _signatures(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document its node (set hash), size, bin counts and keys; a set's keys come once per task."""
    shared, most = docs.sparkSession.sparkContext.broadcast(common), boundary(percent)
    least = -(-percent * (most + 1) // 100)  # smaller sets only link with small ones

    def run(batches):
        seen = set()
        for batch in blocks(batches, rows=_ROWS):
            code, offsets = _sets(batch.column("text"), width, shared.value)
            node, count = _nodes(code, offsets), np.diff(offsets)
            bins = np.bincount(np.repeat(np.arange(len(count)), count) * _BINS + (code % np.uint64(_BINS)).astype(np.int64), minlength=len(count) * _BINS)
            bins = pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1, dtype=np.int32) * _BINS), pa.array(bins.astype(np.int32)))
            named = batch.column("doc_id").is_valid().to_pylist()  # rows without an id link with nothing, so they stand for none
            new = np.array([n != 0 and ok and n not in seen and not seen.add(n) for n, ok in zip(node.tolist(), named, strict=True)], bool)
            listed = np.where(new & (count >= least), count + 1 + -percent * count // 100, 0)  # all but what a partner must share
            subsets = {i: _subset_keys(code[offsets[i] : offsets[i + 1]], percent, most) for i in np.flatnonzero(new & (count <= most)).tolist()}
            class_ = np.repeat(_size_class(count, percent), listed).astype(np.uint64)
            flat = (code[spread(offsets[:-1], listed)] << np.uint64(_CLASS + 2) | class_ << np.uint64(2) | np.uint64(_LIST)).view(np.int64)
            if subsets:
                ends = np.cumsum(listed)
                flat = np.insert(flat, np.repeat([ends[i] for i in subsets], [len(x) for x in subsets.values()]), [k for x in subsets.values() for k in x])
                listed[list(subsets)] += [len(x) for x in subsets.values()]
            keys = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(listed)]).astype(np.int32)), pa.array(flat.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(node), pa.array(count), bins, keys], ["doc_id", "node", "n_shingles", "bins", "keys"])

    return docs.mapInArrow(run, "doc_id long, node long, n_shingles long, bins array<int>, keys array<long>")


def _common(docs: DataFrame, width: int, most: int) -> np.ndarray:
    """The up to `most` most frequent shingles, of those that several documents hold.

    They only decide in which order shingles are listed, never which sets
    link.  So an estimate will do: a shingle counts where it occurs twice among
    the some thousand documents that are looked at together.
    """
    def run(batches):
        held, size = [], 0

        def out():
            code, n = np.unique(np.concatenate(held), return_counts=True)
            often = n > 1
            return pa.RecordBatch.from_arrays([pa.array(code[often].view(np.int64)), pa.array(n[often])], ["code", "n"])

        for batch in blocks(batches, rows=_ROWS):
            held.append(_sets(batch.column("text"), width, np.zeros(0, np.uint64))[0])
            size += len(held[-1])
            if size > 6_000_000:
                yield out()
                held, size = [], 0
        if held:
            yield out()

    found = docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).where("n >= 4")
    return np.sort(found.orderBy(F.desc("n"), "code").limit(most).select("code").toArrow()["code"].to_numpy().view(np.uint64))


def _ties(key: np.ndarray, node: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Pairs of nodes under sorted keys, with what each pair weighs."""
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])
    key, node = key[new], node[new]
    kind, shingle = key & 3, key >> _CLASS + 2
    listed = kind == _LIST
    begin = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
    size = np.diff(np.append(begin, len(key)))
    for t in range(2, _FEW + 1):  # short lists: every pair whose sizes can link
        row = begin[size == t]
        for i in range(t):
            for j in range(i + 1, t):
                one, two = row + i, row + j
                ok = listed[one] & listed[two] & (np.abs((key[one] >> 2) - (key[two] >> 2)) <= 1) & (node[one] != node[two])
                yield np.maximum(node[one], node[two])[ok], np.minimum(node[one], node[two])[ok], 1
    rest = ~listed | np.repeat(size > _FEW, size)
    if not rest.any():
        return
    key, node, kind, listed = key[rest], node[rest], kind[rest], listed[rest]
    # A group is a subset, or a shingle with one size class; the next class has the next number.
    group = np.where(listed, key >> 2, -1 - (key >> 2))
    begins = np.concatenate([[True], group[1:] != group[:-1]])
    ids, heads, at = group[begins], node[begins], np.cumsum(begins) - 1
    led = kind[begins] == _LEAD
    above = np.concatenate([[False], (ids[1:] == ids[:-1] + 1) & (ids[1:] > 0) & (ids[1:] >> _CLASS == ids[:-1] >> _CLASS)])
    lower = np.concatenate([[0], heads[:-1]])
    for some, head, weight in ((listed, heads, _MANY), (listed & above[at], lower, _MANY), ((kind == _EQUAL) | (kind == _FOLLOW) & led[at], heads, _SURE)):
        some = some & (node != head[at])
        yield node[some], head[at][some], weight


def _stars(keys: DataFrame) -> DataFrame:
    """Pairs of nodes that share keys: (node, centre, weight).

    Under a shingle that few sets list, all pairs are formed, and their weight
    counts the shingles they share.  Where many list it, nodes of one size
    class are tied to their first one and to the first of the class below, so
    that any two that could link meet at a centre; such ties weigh `_MANY`.
    Under a subset all are tied to the first one, as `_SURE` links.
    """
    def table(key, node):
        parts = [(a, b, np.full(len(a), w, np.int64)) for a, b, w in _ties(key, node) if len(a)]
        one, two, weight = (np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]) for i in range(3))
        return pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(weight)], ["node", "centre", "weight"])

    def run(batches):
        key, node = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key, node = (np.concatenate([x, batch.column(c).to_numpy()]) for x, c in ((key, "key"), (node, "node")))
            whole = int(np.searchsorted(key, key[-1] >> _CLASS + 2 << _CLASS + 2)) if len(key) else 0
            if whole:  # the last shingle may go on in the next batch
                yield table(key[:whole], node[:whole])
                key, node = key[whole:], node[whole:]
        if len(key):
            yield table(key, node)

    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartition(parts, F.shiftright("key", _CLASS + 2)).sortWithinPartitions("key", "node")
    return ordered.mapInArrow(run, "node long, centre long, weight long").groupBy("node", "centre").agg(F.sum("weight").alias("weight"))


def _can_link(one: str, two: str, weight: str, percent: int) -> Column:
    """Whether sets of these sizes can link if they share `weight` listed shingles.

    A set lists all but `least - 1` of its shingles, and only those can overlap unseen.
    """
    least = F.ceil(F.greatest(one, two) * percent / 100)
    return F.col(weight) + least - 1 >= F.ceil((F.col(one) + F.col(two)) * percent / (100 + percent))


def _leave_out_unlike(ties: DataFrame, signed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The (node, centre) of `ties` without those that the bin counts of both sets rule out.

    Two sets share at most the smaller count of each bin.  A tie from a long
    list also brings its node together with the star's other sets, so it only
    goes if there are none.  Stars with several such ties keep them unseen.
    """
    long = F.col("weight") >= _MANY
    ties = ties.withColumn("long_ties", F.count_if(long).over(Window.partitionBy("centre"))).checkpoint()
    crowded = long & (F.col("long_ties") > 1)
    unseen, ties = ties.where(crowded).select("node", "centre"), ties.where(~crowded)
    wanted = ties.select("node").union(ties.select("centre")).distinct().join(nodes, "node").select("doc_id", "node").checkpoint()
    if wanted.count() <= _BROADCAST:
        wanted = F.broadcast(wanted)
    bins = signed.join(wanted, ["doc_id", "node"]).select("node", "bins").dropDuplicates(["node"])
    shared = F.aggregate(F.zip_with("bins", "bins_centre", lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n)
    alike = (ties.join(bins, "node").join(bins.select(F.col("node").alias("centre"), F.col("bins").alias("bins_centre")), "centre")
             .select("node", "centre", "weight", (shared >= F.ceil((F.col("n_node") + F.col("n_centre")) * percent / (100 + percent))).alias("alike"))
             .where(F.col("alike") | long).checkpoint())
    stars = alike.groupBy("centre").agg(F.count("*").alias("ties"), F.max("alike").alias("alike")).where("ties > 1 or alike")
    return unseen.union(alike.join(stars.select("centre"), "centre", "left_semi").select("node", "centre"))


def _follow_only(group: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each row of a symmetric boolean matrix."""
    label = np.arange(len(group))
    while True:
        new = np.minimum(label, np.where(group, label[None, :], len(group)).min(axis=1, initial=len(group)))
        new = np.minimum(new, new[new])
        if np.array_equal(new, label):
            return label
        label = new


def _compare(code: np.ndarray, owner: np.ndarray, size: np.ndarray, centre: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between the sets of one star, beyond those with its centre.

    `centre` marks sets that are linked with the centre; one of them stands
    for all.  Only shingles that several sets hold can make an overlap.
    """
    _, which, times = np.unique(code, return_inverse=True, return_counts=True)
    shared = times[which] > 1
    able = np.bincount(owner[shared], minlength=len(size)) * 100 >= percent * size
    open_ = np.flatnonzero(able & ~centre)
    if not len(open_) or able.sum() < 2:
        return
    others = np.flatnonzero(able)
    keep = shared & able[owner]
    _, column = np.unique(which[keep], return_inverse=True)
    row = np.searchsorted(others, owner[keep])
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    overlap, picked = np.zeros((len(open_), len(others)), np.float32), np.searchsorted(others, open_)
    place = np.full(len(others), -1)
    place[picked] = np.arange(len(open_))
    held_by = np.bincount(column)
    for t in range(2, _FEW + 1):  # shingles of few sets: pair by pair
        members = row[held_by[column] == t].reshape(-1, t)
        for i in range(t):
            at = place[members[:, i]]
            for j in range(t):
                np.add.at(overlap, (at[at >= 0], members[at >= 0, j]), 1)
    often = held_by[column] > _FEW  # the others: as matrices
    row, column = row[often], np.unique(column[often], return_inverse=True)[1]
    for low in range(0, int(column.max(initial=-1)) + 1, 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        held = np.zeros((len(others), 2048), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        overlap += held[picked] @ held.T
    links = overlap * (100 + percent) >= percent * (size[open_][:, None] + size[others][None, :]).astype(np.float32)
    links[np.arange(len(open_)), picked] = False
    near = links & centre[others][None, :]
    for i in np.flatnonzero(near.any(axis=1)).tolist():
        yield int(open_[i]), int(others[near[i].argmax()])
    label = _follow_only(links[:, picked])
    for i in np.flatnonzero(label != np.arange(len(open_))).tolist():
        yield int(open_[i]), int(open_[label[i]])


def _links(stars: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the texts of (centre, cell, node, text), sorted by star: links (node, other)."""
    def star_links(rows: pa.Table) -> pa.RecordBatch | None:
        found = []
        star = np.stack([rows[c].to_numpy() for c in ("centre", "cell")], 1)
        begins = np.concatenate([[True], (star[1:] != star[:-1]).any(axis=1)])
        group = np.cumsum(begins) - 1
        parts = [_sets(rows["text"].slice(k, _ROWS).combine_chunks(), width, np.zeros(0, np.uint64)) for k in range(0, len(rows), _ROWS)]
        code, size = np.concatenate([p[0] for p in parts]), np.concatenate([np.diff(p[1]) for p in parts])
        node = np.concatenate([_nodes(*p) for p in parts])
        # Rows that share an id with the wanted text but hold another one, and repeated rows, drop out.
        right = node == rows["node"].to_numpy()
        _, first = np.unique(np.stack([group, node], 1), axis=0, return_index=True)
        once = np.zeros(len(node), bool)
        once[first] = True
        right &= once
        owner = np.repeat(np.arange(len(size)), size)
        middle = np.full(group[-1] + 1, -1)
        at = np.flatnonzero(right & (node == star[:, 0]))
        middle[group[at]] = at
        tagged = mix(code + group[owner].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        of_centre = np.zeros(len(size), bool)
        of_centre[at] = True
        inside = np.isin(tagged, tagged[of_centre[owner]])
        overlap = np.bincount(owner[inside], minlength=len(size))
        tied = right & (middle[group] >= 0)
        tied &= overlap * (100 + percent) >= percent * (size + size[middle[group]])
        found += [(node[i], star[i, 0]) for i in np.flatnonzero(tied & ~of_centre).tolist()]
        bounds, starts = np.append(np.flatnonzero(begins), len(size)), np.concatenate([[0], np.cumsum(size)])
        left = np.bincount(group[right & ~tied], minlength=len(bounds) - 1)
        for g in np.flatnonzero((left > 0) & (np.bincount(group[right], minlength=len(left)) > 2)).tolist():
            a, b = bounds[g], bounds[g + 1]
            some = right[owner[starts[a] : starts[b]]]
            for i, j in _compare(code[starts[a] : starts[b]][some], owner[starts[a] : starts[b]][some] - a, size[a:b], tied[a:b], percent):
                found.append((node[a + i], node[a + j]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "other"])

    def run(batches):
        held, size = [], 0
        for batch in blocks(batches, rows=_ROWS):
            held.append(batch)
            size += batch.column("text").nbytes
            if size < 2_000_000:
                continue
            rows = pa.Table.from_batches(held)
            centre, cell = rows["centre"].to_numpy(), rows["cell"].to_numpy()
            whole = int(np.flatnonzero((centre != centre[-1]) | (cell != cell[-1])).max(initial=-1)) + 1
            if whole:  # the last star may go on in the next batch
                yield star_links(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
                size = sum(b.column("text").nbytes for b in held)
        if held:
            yield star_links(pa.Table.from_batches(held))

    return stars.mapInArrow(run, "node long, other long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (node, other): (node, component), the smallest node.

    Every round ties each node to its smallest neighbour, in turn among its
    larger and its smaller ones; the number of rounds grows with the logarithm
    of the longest chain.
    """
    both = lambda e: e.union(e.select("other", "node"))
    edges = links.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct().checkpoint()
    state = None
    while True:
        around = both(edges)
        least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = around.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.where("node <> other").distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = small.union(least.select("node", F.col("least").alias("other"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component"))
        state = now


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text",
                 common: int = 1_000_000) -> DataFrame:
    """Group documents by links of at least `percent` Jaccard similarity.

    One row per row of `docs`: doc_id, n_shingles (distinct runs of `width`
    words; a shorter text is one run) and component_id, the smallest id that
    links lead to.  Texts without words link with nothing, and neither do rows
    without an id, whose component is null.  Sets are compared by 52-bit hashes
    of their shingles.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    path = scratch_path(spark, "signatures")
    _signatures(docs, width, percent, _common(docs, width, common)).write.parquet(path)
    signed = spark.read.parquet(path)
    nodes = signed.where("node <> 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    ties = _stars(signed.where("doc_id is not null").select("node", F.explode("keys").alias("key"))).checkpoint()
    sizes = nodes.select("node", F.col("n").alias("n_node")), nodes.select(F.col("node").alias("centre"), F.col("n").alias("n_centre"))
    open_ = (ties.where(F.col("weight") < _SURE).join(sizes[0], "node").join(sizes[1], "centre")
             .where(_can_link("n_node", "n_centre", "weight", percent)))
    open_ = _leave_out_unlike(open_, signed, nodes, percent)
    members = open_.union(open_.select("centre", "centre")).distinct().join(nodes, "node")
    cells = members.groupBy("centre").agg(F.greatest(F.ceil(F.count("*") / _STAR_SETS), F.ceil(F.sum("n") / _STAR_SHINGLES)).cast("int").alias("cells"))
    block = F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")
    mine = F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda k: F.least(block, k) * F.col("cells") + F.greatest(block, k))
    every = F.sequence(F.lit(0), F.col("cells") * F.col("cells") - 1)  # a centre goes to all cells
    placed = members.join(cells, "centre").select("doc_id", "node", "centre", F.explode(F.when(F.col("node") == F.col("centre"), every).otherwise(mine)).alias("cell"))
    placed = placed.checkpoint()
    if placed.count() <= _BROADCAST:  # then only the texts of star members are shuffled
        placed = F.broadcast(placed)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stars = (placed.join(docs, "doc_id").select("centre", "cell", "node", "text")
             .repartition(parts, "centre", "cell").sortWithinPartitions("centre", "cell"))
    found = components(ties.where(F.col("weight") >= _SURE).select("node", F.col("centre").alias("other")).union(_links(stars, width, percent)))
    grouped = found.union(found.select("component", "component")).distinct()
    owned = nodes.join(grouped, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = owned.groupBy("component").agg(F.min("doc_id").alias("least"))
    heads = owned.join(least, "component").select("node", "least")
    return signed.join(heads, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))


def keep_first(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One document of each group: the one whose id names it; rows without an id stay.

    Of rows that share an id, one stays.
    """
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    left = docs.join(gone, doc_id, "left_anti")
    repeated = groups.where("doc_id is not null").groupBy(F.col("doc_id").alias(doc_id)).count().where("count > 1").select(doc_id).checkpoint()
    if repeated.isEmpty():
        return left
    return left.join(repeated, doc_id, "left_anti").unionByName(left.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id]))
