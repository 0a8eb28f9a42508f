"""Reports on blocked links and the accounts behind them, against plain Python."""

import os

import pytest

from spamsift.plans import batch, links, streams
from spamsift.sources.documents import read_url_log


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    rows = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()
    shares = {}
    for r in rows("blocklist"):
        own = shares.setdefault(r.link, [0, set()])
        own[0] += 1
        own[1].add(r.tco)
    scores = {}
    for r in batch.scored_posts(spark, folder).select("id_str", "user.id_str", "text", "user.friends_count", "user.followers_count",
                                                      "user.statuses_count", "score").collect():
        scores[tuple(r)[:6]] = r.score

    def score(p):
        if p.user.verified is not False or p.retweeted_status is not None:
            return None
        return scores[p.id_str, p.user.id_str, p.text, p.user.friends_count, p.user.followers_count, p.user.statuses_count]

    posts = [(p, score(p), {link for u in (p.entities and p.entities.urls) or [] for link, (_, short) in shares.items()
                            if u.expanded_url == link or u.url is not None and u.url in short}) for p in rows("tweets")]
    return folder, shares, posts


def test_audit_counts_posts_and_accounts_of_every_blocked_link(spark, data):
    folder, shares, posts = data
    want = {link: [n, *(set() for _ in range(5))] for link, (n, _) in shares.items()}
    for p, score, shared in posts:
        spam = score is not None and score > 0.85
        for link in shared:
            for k, (use, value) in enumerate([(True, p.id_str), (True, p.user.id_str), (spam, p.id_str), (spam, p.user.id_str), (p.user.verified, p.user.id_str)]):
                if use and value is not None:
                    want[link][k + 1].add(value)
    got = {r.link: tuple(r)[1:] for r in batch.audit_blocklist(spark, folder).collect()}
    assert got == {link: (n, *map(len, sets)) for link, (n, *sets) in want.items()}
    assert any(row[1] for row in got.values())


def test_missed_accounts_share_blocked_links_but_were_never_flagged(spark, data):
    folder, _, posts = data
    known = {r.user_id for r in batch.spam_accounts(spark, folder).collect()}
    want = {}
    for p, score, shared in posts:
        if p.user.verified is False and p.retweeted_status is None and p.user.id_str not in known and p.user.id_str is not None:
            own = want.setdefault(p.user.id_str, [set(), set(), set(), []])
            own[0].add(p.id_str)
            own[1].update([p.id_str] if shared else [])
            own[2].update(shared)
            own[3] += [] if score is None else [score]
    got = {r.user_id: tuple(r)[1:] for r in batch.missed_spam_accounts(spark, folder).collect()}
    assert got == {a: (len(p), len(b), len(s), max(t, default=None)) for a, (p, b, s, t) in want.items() if b}


def test_extended_blocklist_lacks_nothing_of_the_log(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    clean = lambda link: (link or "").replace("\\", "").rstrip("\r\n ")
    first = links.extend_blocklist(spark, folder, out).collect()
    listed = {r.link for r in spark.read.parquet(f"{folder}/blocklist.parquet").collect()}
    entries = [clean(r.link) for r in read_url_log(spark, f"{out}/url_log").collect()]
    assert {r.link: r.log_entries for r in first} == {e: entries.count(e) for e in set(entries) - listed - {""}}
    reached = {clean(r.url) for r in links.crawl_links(spark, folder, max_pages=None).collect()}
    assert {r.link for r in first if r.crawled} == reached - listed - {""}
    assert {r.link for r in spark.read.parquet(f"{out}/master").collect()} == listed | {r.link for r in first}


def test_one_alert_per_unknown_spammer_also_after_a_restart(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "alerts")
    first = sorted(map(tuple, streams.alert_new_spammers(spark, folder, out).collect()))
    assert first and len({r[0] for r in first}) == len(first) and all(r[4] > 0.85 for r in first)
    known = {r.screen_name for r in batch.correct_history(spark, folder).where("flagged = 1").collect()}
    assert not known & {r[0] for r in first}
    assert sorted(map(tuple, streams.alert_new_spammers(spark, folder, out).collect())) == first
