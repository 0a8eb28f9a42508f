"""Removal of repeated text against a search of every string, and the suffix order against sorting."""

import random

import numpy as np
import pytest

from spamsift.llm import repeats


def brute(texts, length):
    """Per text, its removed runs and the bytes that stay."""
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for text in raw:
        for k in range(len(text) - length + 1):
            seen[text[k : k + length]] = seen.get(text[k : k + length], 0) + 1
    for text in raw:
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        edges = [k for k in range(len(text) + 1) if (k > 0 and gone[k - 1]) != (k < len(text) and gone[k])]
        yield list(zip(edges[::2], edges[1::2], strict=True)), bytes(b for b, g in zip(text, gone, strict=True) if not g)


def corpus():
    """Made-up texts that share passages of many lengths, around the limit and far above it."""
    draw = random.Random(4)
    said = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    common, long = said(120), said(900)
    texts = [said(draw.randrange(300)) + common + said(draw.randrange(300)) for _ in range(60)]
    texts += [said(draw.randrange(200)) + long[k * 20 : k * 20 + draw.choice([79, 99, 100, 101, 400])] + said(50) for k in range(30)]
    return [*texts, long, long, "x" * 700, "ab" * 300, None, "", "short", said(99), said(20_000) + common]


@pytest.mark.parametrize("block", [400, 2])
def test_removal_equals_search_of_all_strings(spark, block):
    texts = corpus()
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, anchor string")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs.repartition(3), 100, block).collect()}
    for k, (removed, kept) in enumerate(brute(texts, 100)):
        assert ([tuple(s) for s in got[k].removed], bytes(got[k].kept), got[k].anchor) == (removed, kept, "kept"), k


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "q" * 50 + "w" * 70), (1, "q" * 50 + "w" * 70), (None, "e" * 99), (None, None)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeats.remove_repeats(docs, 100).collect()) == [0, 0, 0, 99]
    assert repeats.remove_repeats(docs.limit(0), 100).collect() == []


def test_suffix_order():
    draw = np.random.default_rng(5)
    for size in (1, 2, 30, 2000):
        for letters in (1, 2, 5):
            data = draw.integers(0, letters, size).astype(np.uint8)
            raw = data.tobytes()
            assert repeats.sort_suffixes(data, size).tolist() == sorted(range(size), key=lambda k: raw[k:])
