"""Jobs without reference SQL against plain-Python computations."""

import hashlib
import json
import os
from decimal import Decimal
from urllib.parse import urldefrag, urljoin

import numpy as np
import pyarrow.parquet as pq
import pytest

from spamsift.plans import batch, links, reference_sql, streams
from tests.oracle import duck_rows
from tests.test_links import brute_links
from tests.test_models import _honeypot, _newton


def _lines(data_root, folder, channel):
    t = pq.read_table(os.path.join(data_root, folder, "stream_lines.parquet")).to_pandas()
    return t[t.channel == channel]


def _obj(value):
    try:
        v = json.loads(value)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_landed_posts(spark, data_root, folder):
    want = {}
    for lid, ts, value in _lines(data_root, folder, "agent")[["line_id", "arrived_at", "value"]].itertuples(index=False):
        o = _obj(value)
        post = o if o is not None and o.get("id_str") is not None else None
        user = (post or {}).get("user") or {}
        want[int(lid)] = (ts.strftime("%Y/%m/%d"), post and post.get("id_str"), post and post.get("created_at"),
                          user.get("id_str") if post else None, user.get("screen_name") if post else None,
                          post and post.get("text"), o is None, post is not None)
    got = {r.line_id: (r.day, r.id_str, r.created_at, r.user_id, r.screen_name, r.text, r.corrupt, r.is_post)
           for r in streams.read_landed_posts(spark, os.path.join(data_root, folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_client_posts(spark, data_root, folder):
    want = {}
    for lid, value in _lines(data_root, folder, "client")[["line_id", "value"]].itertuples(index=False):
        o = _obj(value)
        if o is None:
            want[int(lid)] = (None,) * 8 + (True,)
            continue
        u = o.get("user") or {}
        ents = o.get("urlEntities")
        urls = None if ents is None else tuple((e.get("url"), e.get("expandedURL")) for e in ents)
        pid = o.get("id")
        want[int(lid)] = (None if pid is None else str(pid), o.get("text"), u.get("screenName"),
                          u.get("followersCount"), u.get("friendsCount"), u.get("statusesCount"),
                          u.get("description"), urls, False)
    got = {}
    for r in streams.decode_client_posts(spark, os.path.join(data_root, folder)).collect():
        urls = None if r.urls is None else tuple((x.url, x.expanded_url) for x in r.urls)
        got[r.line_id] = (r.id_str, r.text, r.screen_name, r.followers_count, r.friends_count,
                          r.statuses_count, r.description, urls, r.corrupt)
    assert got == want


def test_resolve_relative_links(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    pages = pq.read_table(os.path.join(data_dir, "web_pages.parquet")).to_pandas()
    want = set()
    for pid, base, html in zip(pages.page_id, pages.url, pages.html):
        for i, h in enumerate(brute_links(html)):
            if h[:1].isalpha() and ":" in h and all(c.isalnum() or c in "+.-" for c in h.split(":", 1)[0]):
                url = h
            elif h == "":
                url = urldefrag(base)[0]
            else:
                url = urljoin(base, h)
            want.add((int(pid), i, h, url.replace("\\", "").rstrip("\r\n ")))
    got = {tuple(r) for r in links.resolve_relative_links(spark, data_dir).collect()}
    assert got == want


def test_stream_model_accuracy(spark, data_root):
    t = _honeypot(data_root, "sf0.01")
    X = np.column_stack([t.num_following, t.num_followers, t.num_tweets, t.screen_name_length,
                         t.description_length, t.tweet.str.split(" ").str.len()]).astype(float)
    ok = ~np.isnan(X).any(axis=1)
    X, y, ids = X[ok], (t.source_file == "polluter_data").astype(float).values[ok], t.tweet_id.values[ok]
    u = np.array([int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 for i in ids])
    w = _newton(X[u < 0.7], y[u < 0.7])[0]
    pred = (1 / (1 + np.exp(-X[u >= 0.7] @ w)) > 0.5).astype(float)
    r = streams.stream_model_accuracy(spark, os.path.join(data_root, "sf0.01")).first()
    assert r.test_rows == (u >= 0.7).sum() and r.correct == int((pred == y[u >= 0.7]).sum())


def test_append_scored_history(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    cols, rows = duck_rows(data_dir, reference_sql("daily_attributes"))
    ix = {c: i for i, c in enumerate(cols)}
    first_day = {}
    for r in rows:
        t = r[ix["tweet_id"]]
        first_day[t] = min(first_day.get(t, r[ix["day"]]), r[ix["day"]])
    stored = set(pq.read_table(os.path.join(data_dir, "scored_posts.parquet"), columns=["tweet_id"])
                 .to_pandas().tweet_id)
    start = pq.read_table(os.path.join(data_dir, "scored_posts.parquet"), columns=["id"]).to_pandas().id.max() + 1
    want = sorted((r[ix["day"]], Decimal(r[ix["tweet_id"]]), r[ix["tweet_id"]]) for r in rows
                  if r[ix["tweet_id"]] not in stored and first_day[r[ix["tweet_id"]]] == r[ix["day"]])
    out = str(tmp_path / "history")
    got = sorted((r["id"], r["index"], r["tweet_id"]) for r in
                 batch.append_scored_history(spark, data_dir, out=out).collect())
    assert [g[0] for g in got] == list(range(start, start + len(want)))
    assert [g[2] for g in got] == [w[2] for w in want]
    day_index = {}
    for (day, _, _), (_, index, _) in zip(want, got):
        assert index == day_index.get(day, 0)
        day_index[day] = index + 1
    assert batch.append_scored_history(spark, data_dir, out=out).count() == 0


def test_attach_predictions(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    preds = {(r.tweet_id, r.is_polluter) for r in streams.classify_stream(spark, data_dir).collect()
             if r.is_polluter is not None}
    posts = set()
    for value in _lines(data_root, "odd", "client").value:
        o = _obj(value)
        if o is None or not isinstance(o.get("id"), int):
            continue
        uid = (o.get("user") or {}).get("id")
        posts.add((str(o["id"]), None if uid is None else str(uid), o.get("text")))
    want = sorted((t, u, x, p, "spam" if p == 1.0 else "ham") for t, u, x in posts for t2, p in preds if t == t2)
    got = sorted(tuple(r) for r in streams.attach_predictions(spark, data_dir).collect())
    assert got == want and got


def test_classify_stream_compat(spark, data_root):
    import math

    t = _honeypot(data_root, "sf0.01")
    X = np.column_stack([t.num_following, t.num_followers, t.num_tweets, t.screen_name_length,
                         t.description_length, t.tweet.str.split(" ").str.len()]).astype(float)
    ok = ~np.isnan(X).any(axis=1)
    X, y = X[ok], (t.source_file == "polluter_data").astype(float).values[ok]
    w = np.zeros(6)
    with np.errstate(over="ignore"):
        for step in range(1, 11):
            w = w - ((1 / (1 + np.exp(-X @ w)) - y)[:, None] * X).mean(axis=0) / math.sqrt(step)
    want = {}
    for lid, value in _lines(data_root, "sf0.01", "client")[["line_id", "value"]].itertuples(index=False):
        o = _obj(value)
        if o is None or not isinstance(o.get("id"), int):
            continue
        u = o.get("user") or {}
        x = [u.get("followersCount"), u.get("friendsCount"), u.get("statusesCount"),
             len(u.get("screenName") or ""), len(u.get("description") or ""),
             None if o.get("text") is None else len(o["text"].split(" "))]
        if any(v is None for v in x):
            want[int(lid)] = None
            continue
        with np.errstate(over="ignore"):
            p = 1 / (1 + np.exp(-float(np.dot(w, np.array(x, dtype=float)))))
        want[int(lid)] = 1.0 if p > 0.5 else 0.0
    got = {r.line_id: r.is_polluter for r in streams.classify_stream_compat(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got == want and got
