"""Spam accounts, the corrected history and the model comparison against plain Python."""

import hashlib
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from spamsift.operators import models
from spamsift.plans import batch


def test_spam_accounts_count_each_post_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    stored = pq.read_table(os.path.join(data_dir, "scored_posts.parquet")).to_pylist()
    rows = [(r["user_id"], r["tweet_id"], r["is_polluter"], r["row_created"].date()) for r in stored]
    rows += [(r.user_id, r.tweet_id, r.is_polluter, r.day) for r in batch.score_attributes(spark, data_dir).collect()]
    posts, flagged = {}, {}
    for user, post, score, day in rows:
        if score is not None:
            posts.setdefault(user, set()).add(post)
            if score > 0.85:
                flagged.setdefault(user, []).append((day, post))
    want = {(u, len(posts[u]), len({p for _, p in f}), min(f)[0], max(f)[0]) for u, f in flagged.items()}
    assert {tuple(r) for r in batch.spam_accounts(spark, data_dir).collect()} == want and want


def test_corrected_history(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    first = {}
    for r in pq.read_table(os.path.join(data_dir, "scored_posts.parquet")).to_pylist():
        if r["tweet_id"] not in first or r["id"] < first[r["tweet_id"]]["id"]:
            first[r["tweet_id"]] = r
    weights = {r.feature: r.weight for r in batch.train_batch_model(spark, data_dir).collect()}
    got = batch.correct_history(spark, data_dir).collect()
    assert len(got) == len(first)
    for r in got:
        old = first[r.tweet_id]
        words = None if old["tweet"] is None else re.findall(r"[^ \t\n\x0b\f\r]+", old["tweet"])
        assert (r.id, r.num_following, r.num_followers, r.old_score) == (old["id"], old["num_followers"], old["num_following"], old["is_polluter"])
        assert r.num_words == (None if words is None else len(words)) and r.num_urls == len(old["tweeted_urls"] or [])
        assert r.num_hashtags == (None if words is None else sum(w.startswith("#") for w in words))
        values = [r[f] for f in weights]
        if None in values:
            assert r.is_polluter is None and r.flagged is None
        else:
            score = 1 / (1 + np.exp(-sum(w * v for w, v in zip(weights.values(), values))))
            assert r.is_polluter == pytest.approx(score) and r.flagged == int(r.is_polluter > 0.85)
        assert r.run_day == "2026/03/16"


def test_threshold_figures_match_all_pairs(spark):
    rows = [(0.9, 1), (0.9, 0), (0.6, 1), (0.5, 0), (0.2, 1), (0.1, 0)]
    scored = spark.createDataFrame(rows, "score double, label int")
    pairs = [(a > b) + (a == b) / 2 for a, x in rows for b, y in rows if x > y]
    got = models.compare_thresholds(scored, (0.5, 0.95))
    assert got[0] == (0.5, 6, 4 / 6, 2 / 3, 2 / 3, pytest.approx(sum(pairs) / len(pairs)))
    assert got[1][:5] == (0.95, 6, 0.5, None, 0.0)
    assert models.compare_thresholds(scored.limit(0), (0.5,)) == [(0.5, 0, None, None, None, None)]


def test_compared_accounts_are_scored_by_models_that_never_saw_them(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    posts = spark.read.parquet(os.path.join(data_dir, "honeypot_tweets.parquet"))
    rows = models.batch_training_rows(posts).select("user_id", "label", *models.BATCH_FEATURES).toPandas()
    fold = np.array([int(hashlib.md5(f"42:{u}".encode()).hexdigest()[:8], 16) % 5 for u in rows.user_id])
    x, y, score = rows[models.BATCH_FEATURES].to_numpy(float), rows.label.to_numpy(float), np.zeros(len(rows))
    scale = x.max(axis=0)
    for k in range(5):
        w, seen = np.zeros(x.shape[1]), fold != k
        for _ in range(50):  # Newton steps
            z = x[seen] / scale
            p = 1 / (1 + np.exp(-z @ w))
            w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z, z.T @ (y[seen] - p))
        score[~seen] = 1 / (1 + np.exp(-(x[~seen] / scale) @ w))
    got = {(r.model, r.threshold): r for r in batch.compare_models(spark, data_dir).collect()}
    for threshold in (0.5, 0.85):
        assert got["batch", threshold].accuracy == pytest.approx(((score > threshold) == (y == 1)).mean(), abs=2 / len(y))
    assert len(got) == 4
