"""Manifests against trees built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from spamsift.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    tree = [nodes]
    while len(tree[-1]) > 1:
        tree.append([digest(*tree[-1][k : k + 16]) for k in range(0, len(tree[-1]), 16)])
    return tree


def siblings(tree, at):
    found = []
    for level in tree[:-1]:
        first = at // 16 * 16
        found.append(("".join(level[first:at]), "".join(level[at + 1 : first + 16])))
        at //= 16
    return found


def expected(rows):
    """(source, id, subroot, root, siblings) of (source, id, text) rows."""
    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(((row[1] is not None, row[1] or 0), leaf(row), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([g[1] for g in sorted(groups[n], key=lambda g: g[:2])]) for n in names]
    top = levels([t[-1][0] for t in trees])
    for k, name in enumerate(names):
        for at, (_, _, row) in enumerate(sorted(groups[name], key=lambda g: g[:2])):
            yield (row[0], row[1], trees[k][-1][0], top[-1][0], siblings(trees[k], at) + siblings(top, k))


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "c": 256, "d": 257, "é": 4097, "z": 2}
    made = [(source, k, f"text é {k}") for source, n in sizes.items() for k in range(n)]
    return [*made, ("z", 0, "text é 0"), ("z", None, None), *[(f"s{k}", k, "") for k in range(20)]]


def test_proofs_equal_plain_trees(spark, rows):
    docs = spark.createDataFrame(rows, "source string, id long, text string")
    leaves = docs.select("source", "id", manifest.row_digest("source", "id", "text").alias("leaf"), F.lit("replaced").alias("root"))
    proved = manifest.prove(leaves, "leaf", "source", ["id"]).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    got = [(r.source, r.id, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in proved]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    assert all(r.folded == r.root for r in proved)


def test_a_changed_row_fails(spark, rows):
    docs = spark.createDataFrame(rows[:40], "source string, id long, text string")
    changed = F.when(F.col("id") == 2, F.lit("other")).otherwise(F.col("text"))
    leaves = docs.select("id", "source", manifest.row_digest("source", "id", "text").alias("leaf"), manifest.row_digest("source", "id", changed).alias("received"))
    checked = manifest.prove(leaves, "leaf", "source", ["id"]).select("id", manifest.fold(F.col("received"), F.col("proof")) == F.col("root")).collect()
    assert {r[0] for r in checked if not r[1]} == {2}


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "source string, id long, leaf string")
    assert manifest.prove(leaves, "leaf", "source", ["id"]).collect() == []
