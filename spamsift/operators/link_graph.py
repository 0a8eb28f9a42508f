"""Walks along the links of stored pages, from the links of spam posts.

``edges (key, dst)`` are those of :func:`spamsift.operators.links.crawl_edges`:
a page's URL without fragment, and each distinct link on it.  URLs keep their
fragments, which only matter when a page is looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions.urls import without_fragment


def shortest_chains(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """``(url, path)`` of every URL that ``seeds (url)`` lead to, themselves
    included: the URLs of the shortest chain of links, and of equally short ones
    the smallest, compared URL by URL.

    Each level extends the paths of the last one.  All paths of a level are equally
    long, so the smallest path to a URL extends the smallest path to some page.
    """
    level = seeds.select("url").dropna().distinct().withColumn("path", F.array("url")).checkpoint()
    reached, depth = level, 0
    while not level.isEmpty():
        pages = level.groupBy(without_fragment("url").alias("key")).agg(F.min("path").alias("path"))
        level = (edges.join(pages, "key").groupBy(F.col("dst").alias("url")).agg(F.min("path").alias("path"))
                      .join(reached.select("url"), "url", "left_anti")
                      .select("url", F.concat("path", F.array("url")).alias("path")).checkpoint())
        reached, depth = reached.unionByName(level), depth + 1
        if depth % 10 == 0:  # keeps the union short on long chains
            reached = reached.checkpoint()
    return reached


def visit_shares(seeds: DataFrame, edges: DataFrame, follow: float = 0.85, tolerance: float = 5e-4,
                 steps: int = 4) -> DataFrame:
    """``(url, score)``: each URL's share of the visits of an endless walk.

    The walk starts at one of ``seeds (url)``, all equally likely.  From a page with
    links it follows one of them with probability ``follow``; otherwise, and from any
    other URL, it starts again.  URLs that it can't reach are left out.

    Visits between two starts are summed step by step, for pages with links only;
    one last step gives those of all URLs.  After every ``steps`` steps the sum's
    growth is compared with the one before.  If it shrank everywhere at least by a
    factor, so will all later ones, which bounds what is still missing at each page;
    otherwise the bound for all pages together decides.  The sum ends when less than
    ``tolerance`` of any page's visits can be missing.
    """
    seeds = seeds.select("url").dropna().distinct().checkpoint()
    degree = edges.groupBy("key").agg(F.count(F.lit(1)).alias("links"))
    moves = (edges.select("key", without_fragment("dst").alias("next"))
                  .groupBy("key", "next").agg(F.count(F.lit(1)).alias("n"))
                  .join(degree.select(F.col("key").alias("next")), "next", "left_semi")
                  .join(degree, "key")
                  .select("key", "next", (F.lit(follow) * F.col("n") / F.col("links")).alias("chance"))
                  .repartition(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key").persist())
    start = (seeds.groupBy(without_fragment("url").alias("key")).agg(F.count(F.lit(1)).cast("double").alias("visits"))
                  .join(degree, "key", "left_semi").select("key", "visits", F.lit(0.0).alias("growth")).checkpoint())
    pages = start.withColumn("growth", F.col("visits"))
    known, kept = 0, follow ** steps
    while True:
        later = pages
        for _ in range(steps if known else steps - 1):
            moved = later.join(moves, "key").select(F.col("next").alias("key"), *((F.col(c) * F.col("chance")).alias(c) for c in ("visits", "growth")))
            later = start.unionByName(moved).groupBy("key").agg(F.sum("visits").alias("visits"), F.sum("growth").alias("growth"))
        if not known:  # so far everything is growth
            later = later.withColumn("growth", F.col("visits"))
        later = later.checkpoint()
        before = pages.select("key", F.col("growth").alias("before"))
        shrunk, share, total, least, found = later.join(before, "key", "left").agg(
            F.max(F.when(F.col("growth") > 0, F.coalesce(F.try_divide("growth", "before"), F.lit(float("inf")))).otherwise(0.0)),
            F.max(F.col("growth") / F.col("visits")), F.sum("growth"), F.min("visits"), F.count(F.lit(1))).first()
        pages = later
        if not found or known and (shrunk < 1 and share * shrunk / (1 - shrunk) <= tolerance
                                   or found == known and total * kept / (1 - kept) <= tolerance * least):
            break
        known = found
    passed_on = pages.join(degree, "key").select("key", (F.lit(follow) * F.col("visits") / F.col("links")).alias("visits"))
    visits = (edges.join(passed_on, "key").select(F.col("dst").alias("url"), "visits")
                   .unionByName(seeds.withColumn("visits", F.lit(1.0)))
                   .groupBy("url").agg(F.sum("visits").alias("visits")).checkpoint())
    moves.unpersist()
    total = visits.agg(F.sum("visits")).first()[0]
    return visits.select("url", (F.col("visits") / F.lit(total)).alias("score"))
