"""Spam campaigns: accounts that post the same links."""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.operators.components import components

MOST_SUBSETS = 2000  # link subsets listed for one account; those with more links are counted instead


def _subsets(links: str, size: int) -> Column:
    """All subsets of ``size`` elements of a sorted array."""
    found = F.transform(links, lambda x, i: F.struct(i.alias("last"), F.array(x).alias("members")))
    for _ in range(size - 1):
        found = F.flatten(F.transform(found, lambda s: F.transform(
            F.slice(links, s["last"] + 2, F.size(links)),
            lambda x, i: F.struct((s["last"] + 1 + i).alias("last"), F.concat(s["members"], F.array(x)).alias("members")))))
    return F.transform(found, lambda s: s["members"])


def shared_link_ties(shares: DataFrame, min_shared: int = 2) -> DataFrame:
    """Ties ``(node, other)`` that connect all accounts with ``min_shared``
    common links in ``shares (user_id, link)``, whose rows are distinct.

    Accounts with the same links are tied to the first of them, which stands for
    all.  Of an account with few links every subset of ``min_shared`` links is
    listed, and accounts with a common subset are tied to the first that has it.
    For an account with many links, common links are counted with every account
    that shares one.  So a link that very many accounts post makes no pairs
    among them.
    """
    most = min_shared
    while comb(most + 1, min_shared) <= MOST_SUBSETS:
        most += 1
    keyed = shares.select("user_id", F.unhex(F.md5("link")).alias("link"))
    common = keyed.groupBy("link").count().where("count > 1").select("link")
    keyed = keyed.join(common, "link", "left_semi").checkpoint()
    sizes = keyed.groupBy("user_id").count().where(F.col("count") >= min_shared)
    few = (keyed.join(sizes.where(F.col("count") <= most), "user_id", "left_semi")
                .groupBy("user_id").agg(F.array_sort(F.collect_list("link")).alias("links")))
    first = few.groupBy("links").agg(F.min("user_id").alias("first")).checkpoint()
    same = few.join(first, "links").select(F.col("user_id").alias("node"), F.col("first").alias("other"))

    listed = first.select("first", F.explode(_subsets("links", min_shared)).alias("subset"))
    owner = listed.groupBy("subset").agg(F.min("first").alias("other"), F.max("first").alias("_max")).where("other < _max")
    alike = listed.join(owner, "subset").select(F.col("first").alias("node"), "other")

    many = keyed.join(sizes.where(F.col("count") > most), "user_id", "left_semi").withColumnRenamed("user_id", "node")
    counted = (many.join(keyed.withColumnRenamed("user_id", "other"), "link").where("node <> other")
                   .groupBy("node", "other").count().where(F.col("count") >= min_shared).select("node", "other"))
    return same.unionByName(alike).unionByName(counted).where("node <> other").distinct()


def campaigns(shares: DataFrame, min_shared: int = 2) -> DataFrame:
    """Accounts joined by chains of ties of ``min_shared`` common links:
    ``(user_id, campaign, accounts, shared_links)``.

    ``shares`` has a ``user_id`` and a ``link`` per posted link; repeats and nulls
    change nothing.  Accounts without a tie are left out.  A campaign is named by
    its smallest account; ``shared_links`` are an account's links that others of
    its campaign post too.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    shares = shares.select("user_id", "link").dropna().distinct().checkpoint()
    members = (components(shared_link_ties(shares, min_shared))
               .select(F.col("node").alias("user_id"), F.col("component").alias("campaign")).checkpoint())
    posted = shares.join(members, "user_id")
    common = posted.groupBy("campaign", "link").count().where("count > 1")
    links = (posted.join(common, ["campaign", "link"], "left_semi")
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("shared_links")))
    accounts = members.groupBy("campaign").agg(F.count(F.lit(1)).alias("accounts"))
    return members.join(accounts, "campaign").join(links, "user_id").select("user_id", "campaign", "accounts", "shared_links")
