"""Prove that rows belong to a dataset, with a Merkle manifest of one root hash.

Every row is a leaf.  The leaves of a group (say, a source) stand in order; 16
neighbours make a node, 16 nodes the next one, up to the group's root, and the
groups' roots make the root of the whole dataset in the same way.

Builders work on aligned runs of 256 leaves, so no group is too large for them,
and write their nodes in the order in which these are complete: 16 leaves, their
node, the next 16 leaves, and so on.  In such a log a node's place follows from
the sizes of the subtrees before it, so a proof picks its siblings by arithmetic,
without links or searches.  The roots of the runs are the leaves of the next band.

All hashes are SHA-256 as lower-case hexadecimal text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Children of a node, and leaves of an aligned run (two levels of nodes).
FAN = 16
RUN = FAN * FAN


def row_digest(*columns: Column | str) -> Column:
    """Hash of a row's values: each ``-`` if null, else its UTF-8 length, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _number(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add `_place`, a leaf's place in its group from 0, and `_total`, the group's leaves.

    Rows are dealt in order and kept by a checkpoint; a partition then only needs
    to know how many leaves of a group the partitions before it hold.
    """
    dealt = leaves.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order).checkpoint()
    at = dealt.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    parts = at.groupBy("_group", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_held"))
    group = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_held").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("_group").alias("_g"), F.col("_part").alias("_p"), (before - F.col("_first")).alias("_shift"), F.sum("_held").over(group).alias("_total"))
    joined = at.join(parts, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
    return joined.withColumn("_place", F.col("_at") + F.col("_shift")).drop("_g", "_p", "_part", "_at", "_shift")


def _above(nodes: Column) -> Column:
    """The nodes over a list of nodes: one for every 16, the last for what remains."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN))
    return F.transform(starts, lambda at: F.sha2(F.array_join(F.slice(nodes, at, F.lit(FAN)), ""), 256))


def place_in_log(level: int, index: Column, leaves: Column) -> Column:
    """Place, from 0, of a node in the log of a run with so many leaves.

    A node is complete with its last leaf: before it stand all leaves up to that
    one, the nodes that earlier leaves completed, and the lower nodes it completes.
    """
    last = F.least((index + 1) * FAN**level, leaves) - 1
    return (last + F.floor(last / FAN) + F.floor(last / RUN) + level).cast("int")


def _write_runs(leaves: DataFrame) -> DataFrame:
    """One row per aligned run: its leaves' rows and its log of nodes in order of completion."""
    rows = F.transform(F.array_sort(F.collect_list(F.struct("_place", "_leaf", "_row"))), lambda r: F.struct(r["_leaf"], r["_row"]))
    runs = leaves.groupBy("_group", "_total", F.floor(F.col("_place") / RUN).alias("_run")).agg(rows.alias("_rows"))
    runs = runs.withColumn("_size", F.size("_rows")).withColumn("_low", F.col("_rows._leaf"))
    none = F.array().cast("array<string>")
    runs = runs.withColumn("_mid", F.when(F.col("_total") > 1, _above(F.col("_low"))).otherwise(none))
    runs = runs.withColumn("_top", F.when(F.col("_total") > FAN, _above(F.col("_mid"))).otherwise(none))

    def placed(level: int, nodes: str) -> Column:
        return F.transform(nodes, lambda digest, i: F.struct(place_in_log(level, i, F.col("_size")), digest.alias("digest")))

    log = F.transform(F.array_sort(F.concat(placed(0, "_low"), placed(1, "_mid"), placed(2, "_top"))), lambda n: n["digest"])
    return runs.select("_group", "_total", "_run", "_size", log.alias("_log"), F.col("_rows._row").alias("_rows"))


def _siblings(level: int, leaf: Column) -> Column:
    """The nodes before and after a leaf's ancestor of `level` under their common parent."""
    own = F.floor(leaf / FAN**level).cast("int")
    first = own - own % FAN
    count = F.least(first + FAN, F.ceil(F.col("_size") / FAN**level).cast("int"))

    def digests(start: Column, end: Column) -> Column:
        picked = F.transform(F.sequence(start, end - 1), lambda i: F.get("_log", place_in_log(level, i, F.col("_size"))))
        return F.when(start < end, F.array_join(picked, "")).otherwise("")

    return F.struct(digests(first, own).alias("before"), digests(own + 1, count).alias("after"))


def _prove(leaves: DataFrame, order: list[str], groups: bool) -> DataFrame:
    """`_row`, `subroot` (the root of its group), `root` and `_proof` of every leaf.

    With `groups`, the groups' roots get a tree of their own; else they are roots.
    """
    none = F.array().cast("array<struct<before:string,after:string>>")
    bands, leaves = [], _number(leaves, order)
    while True:
        runs = _write_runs(leaves).checkpoint()
        bands.append(runs)
        if (runs.agg(F.max("_total")).first()[0] or 0) <= RUN:
            break
        # A run's root is the last node of its log, and a leaf of the next band.
        leaves = runs.where(F.col("_total") > RUN).select(
            "_group", F.ceil(F.col("_total") / RUN).alias("_total"), F.col("_run").alias("_place"),
            F.element_at("_log", -1).alias("_leaf"), F.struct("_run").alias("_row"))
    # A group ends in the band where one run holds all of it.
    tops = reduce(DataFrame.union, [runs.where(F.col("_total") <= RUN).select(
        "_group", "_run", F.lit(band).alias("_band"), F.element_at("_log", -1).alias("subroot")) for band, runs in enumerate(bands)])
    if groups:
        tops = _prove(tops.select(F.lit(0).alias("_group"), F.col("_group").alias("_by0"), F.col("subroot").alias("_leaf"),
                                  F.struct(*tops.columns).alias("_row")), ["_by0"], False).select("_row.*", "root", "_proof")
    else:
        tops = tops.select("*", F.col("subroot").alias("root"), none.alias("_proof"))
    known = None
    for band, runs in reversed(list(enumerate(bands))):
        over = tops.where(F.col("_band") == band).drop("_band")
        over = (over if known is None else over.unionByName(known)).withColumnsRenamed({"_group": "_g", "_run": "_r", "_proof": "_rest"})
        runs = runs.join(over, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_run") == F.col("_r")))
        proofs = F.transform("_rows", lambda row, i: F.struct(row.alias("_row"), F.when(F.col("_total") > FAN, F.array(_siblings(0, i), _siblings(1, i)))
                             .when(F.col("_total") > 1, F.array(_siblings(0, i))).otherwise(none).alias("_own")))
        known = runs.select("_group", "subroot", "root", "_rest", F.inline(proofs))
        known = known.select("_group", "_row", "subroot", "root", F.concat("_own", "_rest").alias("_proof"))
        if band:
            known = known.select("_group", "_row._run", "subroot", "root", "_proof")
    return known


def prove(rows: DataFrame, leaf: str, group: str, order: list[str]) -> DataFrame:
    """`rows` with `subroot` (the root of its group), `root` and `proof`.

    `leaf` names the column with a row's digest (see `row_digest`), `group` the
    column whose values have trees of their own, ordered bytewise with null
    first, and `order` the columns that order a group's leaves, null first;
    rows equal in these go by digest, so repeated rows are leaves of their own.
    `proof` lists, from the leaf up to the root, the digests before and after a
    node under its parent, each side as one string.  An empty table has no rows
    and no root.  Columns named like the new ones are replaced.  All columns are
    shuffled, so leave out texts that the result need not show.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    by = {f"_by{k}": F.col(f"`{c}`") for k, c in enumerate(order)}
    leaves = rows.select(F.col(f"`{group}`").alias("_group"), *[c.alias(name) for name, c in by.items()],
                         F.col(f"`{leaf}`").alias("_leaf"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"))
    return _prove(leaves, [*by, "_leaf"], True).select("_row.*", "subroot", "root", F.col("_proof").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; equals `root` only for the row as it was."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One hash of all siblings in a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["before"], side["after"])), ""), 256)
