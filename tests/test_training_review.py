"""Word ratings and feature drift, which tell when terms and models need a review."""

import os
import re

import pytest

from spamsift.operators.keywords import rate_words
from spamsift.operators.stats import distribution_drift
from spamsift.plans import batch


def plain_ratings(posts, terms):
    words, every = {}, {}
    for post, text, flagged in posts:
        every[post] = max(every.get(post, 0), flagged)
        for word in re.findall(r"\w+", (text or "").lower()):
            own = words.setdefault(word, {})
            own[post] = max(own.get(post, 0), flagged)
    usual = sum(every.values()) / len(every) if every else 0
    terms = {t.strip(" ").lower() for t in terms} - {""}
    return {w: (len(p), sum(p.values()), w in terms, sum(p.values()) / len(p) / usual if p and usual else None)
            for w, p in ({t: {} for t in terms} | words).items()}


POSTS = [("1", "Free free PRIZE", 1), ("1", "free prize again", 0), ("2", "a prize, a day", 0), ("3", "", 1), ("4", None, 0), ("2", "a prize, a day", 0)]


@pytest.mark.parametrize("posts", [POSTS, POSTS[2:3], []], ids=["some spam", "no spam", "no posts"])
def test_word_ratings(spark, posts):
    terms = [" Prize ", "prize", "unseen", ""]
    got = rate_words(spark.createDataFrame(posts, "id_str string, text string, flagged int"), spark.createDataFrame([(t,) for t in terms], "term string"))
    assert {r.word: tuple(r)[1:] for r in got.collect()} == plain_ratings(posts, terms)


def test_ratings_of_the_tables_count_every_post(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    posts = {r.id_str: r.flagged for r in batch.scored_posts(spark, data_dir).selectExpr("id_str", "int(score > 0.85) flagged").collect() if r.flagged is not None}
    got = {r.word: r for r in batch.rate_keywords(spark, data_dir).collect()}
    assert max(r.posts for r in got.values()) <= len(posts) and sum(r.tracked for r in got.values()) == 87
    word, best = max(got.items(), key=lambda item: item[1].posts)
    texts = {r.id_str for r in batch.scored_posts(spark, data_dir).where("score is not null").select("id_str", "text").collect() if word in re.findall(r"\w+", r.text.lower())}
    assert best.posts == len(texts) and best.spam_posts == sum(posts[p] for p in texts)


def test_drift_is_the_largest_gap_of_the_shares(spark):
    rows = [("a", v) for v in (1, 2, 3, 4)] + [("b", v) for v in (3, 4, 5, 6, 6, 5, 4, 3)] + [("c", 9), ("c", None), ("d", None)]
    own = spark.createDataFrame(rows, "day string, x int")
    base = spark.createDataFrame([(v,) for v in (3, 4, 5, 6, None)], "x int")
    got = {r.day: tuple(r)[2:] for r in distribution_drift(own, base, ["x"], "day").collect()}
    assert got == {"a": (4, 2.5, 4.5, 0.5), "b": (8, 4.5, 4.5, 0.0), "c": (1, 9.0, 4.5, 1.0)}
    without = distribution_drift(own, base.limit(0), ["x"], "day").collect()
    assert {(r.day, r.rows, r.base_mean, r.distance) for r in without} == {("a", 4, None, None), ("b", 8, None, None), ("c", 1, None, None)}
