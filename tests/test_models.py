"""Model fits checked against NumPy Newton and gradient iterations."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spamsift.operators import models
from spamsift.plans import dashboard


def _honeypot(root, sf):
    t = pq.read_table(os.path.join(root, sf, "honeypot_tweets.parquet")).to_pandas()
    t = t[t.tweet.notna() & t.num_following.notna() & t.num_followers.notna() & t.num_tweets.notna()]
    return t[t.source_file.isin(["polluter_data", "legit_data"])]


def _newton(X, y, iters=100):
    w = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ w))
        H = (X * (p * (1 - p))[:, None]).T @ X
        step = np.linalg.solve(H, X.T @ (y - p))
        w += step
        if np.abs(step).max() < 1e-15:
            break
    p = 1 / (1 + np.exp(-X @ w))
    H = (X * (p * (1 - p))[:, None]).T @ X
    return w, np.sqrt(np.diag(np.linalg.inv(H))), p


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_batch_model_is_maximum_likelihood(spark, data_root, sf):
    t = _honeypot(data_root, sf)
    words = t.tweet.str.count(r"[^ \t\n\r\f\v]+")
    X = np.column_stack([t.num_following, t.num_followers, t.num_tweets, words]).astype(float)
    y = (t.source_file == "polluter_data").astype(float).values
    w, se, _ = _newton(X, y)
    m = models.train_batch_model(spark.read.parquet(os.path.join(data_root, sf, "honeypot_tweets.parquet")),
                                 summary=True)
    assert np.allclose(m.weights, w, rtol=1e-7, atol=1e-12)
    assert np.allclose(m.std_errors, se, rtol=1e-6)
    z = w / se
    p = [math.erfc(abs(v) / math.sqrt(2)) for v in z]
    assert np.allclose(m.extra["z"], z, rtol=1e-6)
    assert np.allclose(m.extra["p"], p, rtol=1e-5, atol=1e-12)


def test_stream_models(spark, data_root):
    t = _honeypot(data_root, "sf0.01")
    X = np.column_stack([t.num_following, t.num_followers, t.num_tweets, t.screen_name_length,
                         t.description_length, t.tweet.str.split(" ").str.len()]).astype(float)
    ok = ~np.isnan(X).any(axis=1)
    X, y = X[ok], (t.source_file == "polluter_data").astype(float).values[ok]
    w = np.zeros(6)
    for step in range(1, 11):
        g = ((1 / (1 + np.exp(-X @ w)) - y)[:, None] * X).mean(axis=0)
        w = w - g / math.sqrt(step)
    honeypot = spark.read.parquet(os.path.join(data_root, "sf0.01", "honeypot_tweets.parquet"))
    assert np.allclose(models.train_stream_model(honeypot).weights, w, rtol=1e-9)
    wc, _, _ = _newton(X, y)
    assert np.allclose(models.train_stream_model_converged(honeypot).weights, wc, rtol=1e-7)


def test_univariate_logit(spark, data_root):
    sp = pq.read_table(os.path.join(data_root, "sf0.01", "scored_posts.parquet")).to_pandas()
    sp = sp[sp.is_polluter.notna()]
    y = (sp.is_polluter > 0.85).astype(float).values
    got = {r.predictor: r for r in dashboard.univariate_logit(spark, os.path.join(data_root, "sf0.01")).collect()}
    for name in ("num_words", "num_tweets"):
        x = sp[name].astype(float).values
        keep = ~np.isnan(x)
        X = np.column_stack([np.ones(keep.sum()), x[keep]])
        w, se, p = _newton(X, y[keep])
        ll = float(np.sum(y[keep] * np.log(p) + (1 - y[keep]) * np.log(1 - p)))
        r = got[name]
        assert np.allclose([r.intercept, r.slope], w, rtol=1e-6)
        assert np.allclose([r.intercept_se, r.slope_se], se, rtol=1e-5)
        assert r.n == keep.sum()
        assert math.isclose(r.log_likelihood, ll, rel_tol=1e-9)
        assert math.isclose(r.aic, 4 - 2 * ll, rel_tol=1e-9)


def test_separable_univariate_gives_nulls(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (1, 3.0), (1, 4.0)], "cohort INT, x DOUBLE")
    r = models.univariate_logit(df, "cohort", "x")
    assert r["slope"] is None and r["intercept"] is None and r["n"] == 4


def test_flag_threshold_and_nulls(spark):
    df = spark.createDataFrame([(0.85,), (0.8500001,), (None,), (0.1,)], "s DOUBLE")
    assert [r[0] for r in df.select(models.flag(F.col("s"))).collect()] == [0, 1, None, 0]


def test_score_is_sigmoid_of_weights(spark):
    m = models.LogitModel(["a", "b"], [0.5, -0.25])
    df = spark.createDataFrame([(2.0, 4.0), (None, 1.0)], "a DOUBLE, b DOUBLE")
    got = [r[0] for r in df.select(m.probability()).collect()]
    assert math.isclose(got[0], 0.5) and got[1] is None


def test_training_set_labels_and_evaluate(spark):
    legit = spark.createDataFrame([(1.0,)], "x DOUBLE")
    bad = spark.createDataFrame([(2.0, "extra")], "x DOUBLE, note STRING")
    rows = sorted((r.x, r.label, r.note) for r in models.training_set(legit, bad).collect())
    assert rows == [(1.0, 0, None), (2.0, 1, "extra")]
    preds = spark.createDataFrame([(1, 1), (0, 1), (1, 1), (0, 0)], "label INT, prediction INT")
    assert models.evaluate(preds) == (4, 3, 0.75)
