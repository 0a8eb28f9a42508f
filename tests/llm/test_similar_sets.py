"""The similarity join against a comparison of all pairs."""

import random
import re

import pytest

from spamsift.llm import similar_sets


def brute(rows, width, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                x, y = sorted((find(i), find(j)), key=lambda k: rows[k][0])
                group[y] = x
    return {rows[i][0]: (len(sets[i]), rows[find(i)][0]) for i in range(len(rows))}


def corpus(seed):
    """Made-up word lists: families of edited copies of many lengths, and a passage that many share."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    passage, rows = [draw.choice(words) for _ in range(30)], []
    for family in range(25):
        base = [draw.choice(words) for _ in range(draw.choice([3, 6, 9, 14, 17, 20, 40, 90, 200]))]
        for _ in range(draw.choice([1, 2, 5, 30])):
            text = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
                at = draw.randrange(len(text))
                text[at : at + draw.choice([0, 1])] = [draw.choice(words)]
            rows.append(" ".join(text + (passage if family % 3 == 0 else [])))
    rows += [None, "", "  ", "one", "One", "two words"]
    return list(enumerate(rows))


@pytest.mark.parametrize(("seed", "width", "percent"), [(1, 4, 85), (2, 5, 80), (3, 1, 60), (4, 4, 97), (5, 4, 100)])
def test_components_equal_all_pairs(spark, seed, width, percent):
    rows = corpus(seed)
    got = similar_sets.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, width, percent)


def test_a_row_without_an_id_hides_no_link(spark):
    words = [f"w{k}" for k in range(200)]
    near = " ".join([*words[:-1], "other"])
    rows = [(None, " ".join(words)), (1, " ".join(words)), (2, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = similar_sets.join_similar(docs)
    assert {r.doc_id: r.component_id for r in got.collect()} == {None: None, 1: 1, 2: 1}
    twice = docs.union(docs.where("doc_id = 1"))
    assert sorted(str(r.doc_id) for r in similar_sets.keep_first(twice, similar_sets.join_similar(twice)).collect()) == ["1", "None"]


def test_odd_rows(spark):
    rows = [(1, "a b c d e f g", 0), (1, "a b c d e f g", 0), (2, "a b c d e f g", 0), (None, "a b c d e f g", 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = sorted(((r.doc_id, r.component_id) for r in similar_sets.join_similar(docs).collect()), key=str)
    assert got == [(1, 1), (1, 1), (2, 1), (3, 3), (None, None)]
    assert similar_sets.join_similar(docs.limit(0)).collect() == []


def test_texts_that_share_little_are_not_compared(spark, monkeypatch):
    # Made-up words: two texts share one passage, two others differ in a single word.
    passage = [f"p{k}" for k in range(40)]
    texts = [[f"a{k}" for k in range(160)] + passage, [f"b{k}" for k in range(132)] + passage,
             [f"c{k}" for k in range(200)], [f"c{k}" for k in range(199)] + ["other"]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    compared, links = [], similar_sets._links

    def watched(stars, *rest):
        compared.extend(sorted(r.text[0] for r in stars.select("text").distinct().collect()))
        return links(stars, *rest)

    monkeypatch.setattr(similar_sets, "_links", watched)
    got = {r.doc_id: r.component_id for r in similar_sets.join_similar(docs, width=4, percent=85).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 2}
    assert compared == ["c", "c"]
