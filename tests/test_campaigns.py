"""Campaigns of accounts with common links against a plain-Python version."""

import os
import random
from itertools import combinations

import pytest

from spamsift.operators.campaigns import campaigns
from spamsift.operators.components import components
from spamsift.plans import batch


def plain_campaigns(shares, min_shared):
    links = {}
    for user, link in shares:
        if user is not None and link is not None:
            links.setdefault(user, set()).add(link)
    group = {u: {u} for u in links}
    for a, b in combinations(links, 2):
        if len(links[a] & links[b]) >= min_shared and group[a] is not group[b]:
            group[a] |= group[b]
            for u in group[b]:
                group[u] = group[a]
    return {(u, min(g), len(g), len(links[u] & set().union(*(links[v] for v in g if v != u)))) for u, g in group.items() if len(g) > 1}


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_campaigns_match_all_pairs(spark, min_shared):
    rng = random.Random(min_shared)
    shares = [(f"{rng.randrange(60)}", f"l{rng.randrange(150)}") for _ in range(260)]
    shares += [(f"bot{i}", f"b{j}") for i in range(12) for j in range(5)]  # same links
    shares += [(f"many{i}", f"m{j}") for i in range(3) for j in range(i * 68, i * 68 + 70)]  # two in common with the next
    shares += [("late", "m100"), ("late", "m101"), ("late", "m102")]
    shares += [("solo", "one"), ("twin", "one"), ("solo", None), (None, "b1"), (None, "b2"), (None, None)] + shares[:50]
    got = {tuple(r) for r in campaigns(spark.createDataFrame(shares, "user_id string, link string"), min_shared).collect()}
    assert got == plain_campaigns(shares, min_shared)


def test_no_shares_and_no_minimum(spark):
    none = spark.createDataFrame([], "user_id string, link string")
    assert campaigns(none).collect() == []
    with pytest.raises(ValueError):
        campaigns(none, 0)


def test_long_chains_are_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    ties = list(zip(order, order[1:])) + [(1000, 1001), (1001, 1000), (2000, 2000)]
    got = {r.node: r.component for r in components(spark.createDataFrame(ties, "node long, other long")).collect()}
    assert got == {n: 0 for n in range(300)} | {1000: 1000, 1001: 1000}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spam_campaigns_of_the_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    history = batch.correct_history(spark, data_dir).where("flagged = 1").select("user_id", "tweeted_urls").collect()
    landed = batch.scored_attributes(spark, data_dir).where("flagged = 1").select("user_id", "tweeted_urls").collect()
    shares = [(r.user_id, u.expanded_url) for r in history + landed for u in r.tweeted_urls or []]
    assert {tuple(r) for r in batch.spam_campaigns(spark, data_dir).collect()} == plain_campaigns(shares, 2)
