"""Shortest chains and shares of visits against plain versions."""

import os
import random

import numpy as np
import pytest

from spamsift.operators import links, link_graph
from spamsift.plans import batch
from spamsift.plans import links as plans


def plain_chains(seeds, out):
    level = {s: [s] for s in seeds if s is not None}
    reached = dict(level)
    while level:
        found = {}
        for url, path in level.items():
            for dst in out.get(url.split("#")[0], ()):
                if dst not in reached:
                    found[dst] = min(found.get(dst, path + [dst]), path + [dst])
        reached |= found
        level = found
    return reached


def plain_shares(seeds, out):
    urls = sorted(plain_chains(seeds, out))
    at = {u: i for i, u in enumerate(urls)}
    start = np.array([float(u in seeds) for u in urls])
    move = np.zeros((len(urls), len(urls)))
    for u in urls:
        dsts = out.get(u.split("#")[0], ())
        for dst in dsts:
            move[at[dst], at[u]] += 0.85 / len(dsts)
    visits = np.linalg.solve(np.eye(len(urls)) - move, start)
    return dict(zip(urls, visits / visits.sum()))


def grouped(edges):
    out = {}
    for key, dst in edges:
        out.setdefault(key, set()).add(dst)
    return out


def random_graph():
    rng = random.Random(7)
    edges = {(f"p{rng.randrange(40)}", f"p{rng.randrange(60)}" + rng.choice(["", "", "#a"])) for _ in range(90)}
    return ["p1", "p2#top", "p3", "nowhere"], edges


CASES = {
    "random": random_graph(),
    "ring": (["r0"], {(f"r{i}", f"r{(i + 1) % 11}") for i in range(11)}),
    "chain": (["c00"], {(f"c{i:02}", f"c{i + 1:02}") for i in range(23)}),
    "self": (["s"], {("s", "s"), ("s", "s#x"), ("s", "t")}),
    "no page": (["a", "b"], {("c", "a")}),
}


@pytest.mark.parametrize("case", CASES)
def test_small_graphs(spark, case):
    seeds, edges = CASES[case]
    start = spark.createDataFrame([(s,) for s in seeds + seeds[:1] + [None]], "url string")
    table = spark.createDataFrame(sorted(edges), "key string, dst string")
    assert {r.url: r.path for r in link_graph.shortest_chains(start, table).collect()} == plain_chains(seeds, grouped(edges))
    got = {r.url: r.score for r in link_graph.visit_shares(start, table).collect()}
    assert got == pytest.approx(plain_shares(seeds, grouped(edges)), rel=1e-3) and sum(got.values()) == pytest.approx(1)


def test_without_seeds_nothing_is_reached(spark):
    none = spark.createDataFrame([], "url string")
    edges = spark.createDataFrame([("a", "b")], "key string, dst string")
    assert link_graph.shortest_chains(none, edges).collect() == link_graph.visit_shares(none, edges).collect() == []


def test_blocked_links_and_ranks_of_the_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    seeds = [r.url for r in batch.suspicious_links(spark, data_dir).collect()]
    pages = spark.read.parquet(os.path.join(data_dir, "web_pages.parquet"))
    out = grouped(map(tuple, links.crawl_edges(links.extract_page_links(pages)).collect()))
    chains = plain_chains(seeds, out)
    got = plans.explain_blocked_links(spark, data_dir).collect()
    assert {r.link for r in got} == {r.link for r in plans.merge_blocklist(spark, data_dir).collect()} and len(got) == len({r.link for r in got})
    for r in got:
        assert r.path == chains.get(r.link) and r.depth == (len(r.path) - 1 if r.path else None)
    assert {r.url: r.score for r in plans.rank_spam_urls(spark, data_dir).collect()} == pytest.approx(plain_shares(seeds, out), rel=1e-3)
