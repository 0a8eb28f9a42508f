"""Links: seed sets from flagged posts, links of stored pages, breadth-first
expansion through those pages, and matching against the blocklist.

Stored pages stand in for HTTP responses, so the crawl is a graph traversal
over the ``(page, link)`` edge table: each level is a join of the frontier
with the edges and an anti-join with what was already reached.  Only level
sizes reach the driver; every level is checkpointed to cut lineage.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamsift.functions.html import has_href, href_value, link_tags
from spamsift.functions.urls import clean_url, resolve_url, web_host, without_fragment

log = logging.getLogger(__name__)

CRAWL_PREFIXES = ("http", "file", "ssh", "ftp", "ssl")


def distinct_link_sets(flagged: DataFrame) -> DataFrame:
    """Distinct (short URL array, expanded URL array) pairs of flagged rows.

    Arrays compare element by element in order; the empty pair is kept and
    a missing URL list gives one pair of nulls.
    """
    return (flagged.select(F.col("tweeted_urls.url").alias("url"),
                           F.col("tweeted_urls.expanded_url").alias("expanded_url"))
                   .dropDuplicates(["url", "expanded_url"]))


def seed_urls(link_sets: DataFrame) -> DataFrame:
    """The cleaned first expanded URL of each non-empty link set, distinct."""
    first = F.get(F.col("expanded_url"), 0)
    return (link_sets.filter(F.size("expanded_url") > 0)
                     .select(clean_url(first, strip_spaces=False).alias("url"))
                     .filter(F.col("url").isNotNull() & (F.col("url") != ""))
                     .distinct())


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Every ``<a>``/``<area>`` href of each page in document order:
    ``(page_id, page_url, pos, href)``, ``pos`` 0-based among the page's links."""
    # Tags without an href are dropped inside the array, so positions count
    # links only and no shuffle is needed to number them.
    tags = F.filter(link_tags("html"), lambda t: has_href(t))
    return (pages.select("page_id", F.col("url").alias("page_url"), F.posexplode(tags).alias("pos", "tag"))
                 .select("page_id", "page_url", F.col("pos").cast("int"), href_value("tag").alias("href")))


def is_crawlable(href) -> "F.Column":
    """True when the href starts with one of the crawled prefixes (case-sensitive)."""
    c = F.col(href) if isinstance(href, str) else href
    cond = None
    for p in CRAWL_PREFIXES:
        cond = c.startswith(p) if cond is None else (cond | c.startswith(p))
    return cond


def crawlable_links(page_links: DataFrame) -> DataFrame:
    """Links whose href starts with http, file, ssh, ftp or ssl (bare,
    case-sensitive prefix, so relative links are dropped)."""
    return page_links.filter(is_crawlable("href"))


def resolved_links(page_links: DataFrame) -> DataFrame:
    """Each link resolved against its page URL, then cleaned."""
    return page_links.withColumn("url", clean_url(resolve_url("page_url", "href")))


def crawl_edges(page_links: DataFrame, resolve_relative: bool = False) -> DataFrame:
    """Distinct ``(key, dst)`` edges: a page's fragment-less URL to each
    cleaned crawlable link.  Pages whose URLs differ only by fragment pool
    their links under one key.  With ``resolve_relative``, links are first
    resolved against their page, so relative ones are followed too.

    Edges are dealt by page, so once they are cached, a level of the crawl
    shuffles its frontier to them and never the edges."""
    if resolve_relative:
        links = resolved_links(page_links).filter(is_crawlable("url")).withColumnRenamed("url", "dst")
    else:
        links = crawlable_links(page_links).withColumn("dst", clean_url("href", strip_spaces=False))
    parts = int(page_links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.select(without_fragment("page_url").alias("key"), "dst").repartition(parts, "key").distinct()


def crawl(spark, seeds: DataFrame, pages: DataFrame, page_links: DataFrame,
          max_depth: int | None = 5, max_pages: int | None = 1000) -> DataFrame:
    """Reached URLs of :func:`expand`: ``(url, depth)``."""
    edges = crawl_edges(page_links).persist(StorageLevel.MEMORY_AND_DISK)
    reached, _ = expand(spark, seeds, pages, edges, max_depth, max_pages)
    edges.unpersist()
    return reached


def expand(spark, seeds: DataFrame, pages: DataFrame, edges: DataFrame, max_depth: int | None = 5,
           max_pages: int | None = 1000, include_seeds: bool = False):
    """Breadth-first expansion of seed URLs through stored pages.

    Seeds have depth 0.  Pages (fragment-less URLs with a stored page) are
    expanded at depths 0..``max_depth``, each once, at most ``max_pages`` in
    total, spending the budget in (depth, URL) order; None lifts a limit.
    Every URL reached as a link is returned once, fragment kept, with its least
    depth (1 to ``max_depth + 1``).  Seeds appear at depth 0 with
    ``include_seeds``, otherwise only when some page links to them.

    Returns ``(reached, expanded)``: reached ``(url, depth)`` and expanded
    page keys ``(key, depth)``.
    """
    page_keys = (pages.select(without_fragment("url").alias("key")).distinct()
                      .persist(StorageLevel.MEMORY_AND_DISK))
    frontier = seeds.select("url").distinct()
    reached = spark.createDataFrame([], "url STRING, depth INT")
    if include_seeds:
        reached = frontier.withColumn("depth", F.lit(0)).checkpoint()
    expanded = spark.createDataFrame([], "key STRING, depth INT")
    spent = depth = 0
    # Each level's candidates and new links are checkpointed; the running
    # unions are unions of checkpointed levels, so their lineage stays flat.
    while max_depth is None or depth <= max_depth:
        candidates = (frontier.select(without_fragment("url").alias("key")).distinct()
                              .join(page_keys, "key", "left_semi")
                              .join(expanded.select("key"), "key", "left_anti")
                              .checkpoint())
        n = candidates.count()
        if max_pages is not None and n > max_pages - spent:
            # The budget binds: keep the first pages in URL order only.
            log.warning("page budget of %d leaves out %d pages at depth %d", max_pages, n - max_pages + spent, depth)
            n = max_pages - spent
            candidates = candidates.orderBy("key").limit(n).checkpoint()
        if n == 0:
            break
        spent += n
        expanded = expanded.unionByName(candidates.withColumn("depth", F.lit(depth)))
        new_links = (edges.join(candidates, "key", "left_semi").select(F.col("dst").alias("url"))
                          .distinct()
                          .join(reached.select("url"), "url", "left_anti"))
        depth += 1
        level = new_links.withColumn("depth", F.lit(depth)).checkpoint()
        reached = reached.unionByName(level)
        frontier = level.select("url")
        if depth % 10 == 0:  # keeps the unions short in a deep crawl
            reached, expanded = reached.checkpoint(), expanded.checkpoint()
    page_keys.unpersist()
    return reached, expanded


def crawl_log(spark, seeds: DataFrame, pages: DataFrame, page_links: DataFrame,
              max_depth: int = 5, max_pages: int | None = 1000) -> DataFrame:
    """The raw crawl log: every crawlable link of every expanded page, with
    repeats, in request order ``(depth, page key, page_id, pos)``."""
    edges = crawl_edges(page_links).persist(StorageLevel.MEMORY_AND_DISK)
    _, expanded = expand(spark, seeds, pages, edges, max_depth, max_pages)
    edges.unpersist()
    return (crawlable_links(page_links).withColumn("key", without_fragment("page_url"))
            .join(expanded, "key")
            .select("depth", F.col("key").alias("page_url"), "page_id", "pos",
                    clean_url("href", strip_spaces=False).alias("url")))


def host_links(page_links: DataFrame) -> DataFrame:
    """Per ordered pair of web hosts, the distinct (page, URL) links from one to
    the other, the pages among them, and the links that lead back."""
    links = (resolved_links(page_links)
             .select(web_host("page_url").alias("from_host"), web_host("url").alias("to_host"),
                     without_fragment("page_url").alias("page"), without_fragment("url").alias("url"))
             .filter((F.col("from_host") != "") & (F.col("to_host") != "") & (F.col("from_host") != F.col("to_host")))
             .distinct())
    # First per page, so that a much linked pair of hosts is counted in parts.
    pairs = (links.groupBy("from_host", "to_host", "page").agg(F.count(F.lit(1)).alias("links"))
                  .groupBy("from_host", "to_host").agg(F.sum("links").alias("links"), F.count(F.lit(1)).alias("pages")))
    both_ways = Window.partitionBy(F.least("from_host", "to_host"), F.greatest("from_host", "to_host"))
    return pairs.withColumn("links_back", F.sum("links").over(both_ways) - F.col("links"))


def match_blocklist(page_links: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Page links equal to a blocklist entry's long link or short link.

    Both keys are unpivoted into one ``(key, matched_on)`` table so the
    match is a single equi-join (an OR condition would force a nested loop).
    """
    keys = (blocklist.select(F.col("link").alias("key"), F.lit("link").alias("matched_on"))
            .unionByName(blocklist.select(F.col("tco").alias("key"), F.lit("tco").alias("matched_on")))
            .filter(F.col("key").isNotNull())
            .distinct())
    hrefs = page_links.select("page_id", "href").distinct()
    return (hrefs.join(keys, hrefs["href"] == keys["key"])
                 .select("page_id", "href", "matched_on"))
