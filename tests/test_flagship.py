"""The flagship job against a plain-Python pipeline: attribute rows from the
reference SQL, weights from NumPy Newton, then threshold, link sets and seeds."""

import os
import re

import numpy as np
import pytest

from spamsift.plans import batch, reference_sql
from tests.oracle import duck_rows
from tests.test_models import _honeypot, _newton


def _weights(data_root, sf):
    t = _honeypot(data_root, sf)
    words = t.tweet.str.count(r"[^ \t\n\r\f\v]+")
    X = np.column_stack([t.num_following, t.num_followers, t.num_tweets, words]).astype(float)
    y = (t.source_file == "polluter_data").astype(float).values
    return _newton(X, y)[0]


def _seeds(rows, cols, w):
    ix = {c: i for i, c in enumerate(cols)}
    sets = set()
    for r in rows:
        x = [r[ix[c]] for c in ("num_following", "num_followers", "num_tweets", "num_words")]
        if any(v is None for v in x):
            continue
        if 1 / (1 + np.exp(-np.dot(w, np.array(x, dtype=float)))) > 0.85:
            urls = r[ix["tweeted_urls"]]
            key = None if urls is None else (tuple(u["url"] for u in urls),
                                              tuple(u["expanded_url"] for u in urls))
            sets.add(key)
    seeds = set()
    for s in sets:
        if s is not None and len(s[1]) > 0 and s[1][0] is not None:
            u = s[1][0].replace("\\", "").rstrip("\r\n")
            if u:
                seeds.add(u)
    return sets, seeds


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("compat", [False, True])
def test_suspicious_links_match_plain_python(spark, data_root, sf, compat):
    data_dir = os.path.join(data_root, sf)
    cols, rows = duck_rows(data_dir, reference_sql("daily_attributes_compat" if compat else "daily_attributes"))
    sets, want = _seeds(rows, cols, _weights(data_root, sf))
    got = {r.url for r in batch.suspicious_links(spark, data_dir, compat=compat).collect()}
    assert got == want and len(got) > 0
    if not compat:
        link_sets = {None if r.url is None else (tuple(r.url), tuple(r.expanded_url))
                     for r in batch.distinct_link_sets_job(spark, data_dir).collect()}
        assert link_sets == sets


def test_polluter_link_hosts_and_daily_counts(spark, data_root):
    from urllib.parse import urlsplit

    data_dir = os.path.join(data_root, "odd")
    cols, rows = duck_rows(data_dir, reference_sql("daily_attributes"))
    ix = {c: i for i, c in enumerate(cols)}
    w = _weights(data_root, "odd")
    hosts, daily = {}, {}
    for r in rows:
        x = [r[ix[c]] for c in ("num_following", "num_followers", "num_tweets", "num_words")]
        if any(v is None for v in x):
            continue
        flagged = int(1 / (1 + np.exp(-np.dot(w, np.array(x, dtype=float)))) > 0.85)
        d = daily.setdefault((r[ix["day"]], flagged), [0, set()])
        d[0] += 1
        d[1].add(r[ix["user_id"]])
    # Attribute rows merge posts that repeat each other; hosts are counted over all posts.
    for post in spark.read.parquet(os.path.join(data_dir, "tweets.parquet")).collect():
        x = [post.user.friends_count, post.user.followers_count, post.user.statuses_count, None if post.text is None else len(re.findall(r"[^ \t\n\r\f\v]+", post.text))]
        if post.user.verified is not False or post.retweeted_status is not None or any(v is None for v in x):
            continue
        if 1 / (1 + np.exp(-np.dot(w, np.array(x, dtype=float)))) > 0.85:
            for link in (post.entities and post.entities.urls) or []:
                host = urlsplit(link.expanded_url).hostname if link.expanded_url else None
                if host:
                    for seen, value in zip(hosts.setdefault(host, [set(), set(), set()]), (post.id_str, post.user.id_str, link.expanded_url), strict=True):
                        seen.add(value)
    got = {r.host: (r.posts, r.accounts, r.links) for r in batch.polluter_link_hosts(spark, data_dir).collect()}
    assert got == {h: tuple(len(s) for s in v) for h, v in hosts.items()} and got
    got_daily = {(r.day, r.cohort): (r.rows, r.accounts)
                 for r in batch.cohort_daily_counts(spark, data_dir).collect()}
    assert got_daily == {k: (v[0], len(v[1])) for k, v in daily.items()}
