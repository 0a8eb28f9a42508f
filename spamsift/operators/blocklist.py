"""Blocklist maintenance: merge crawled URLs in, re-seed the crawl from it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions.urls import clean_url
from spamsift.sources.documents import url_log_entries, url_log_entries_compat

log = logging.getLogger(__name__)


def merge_blocklist(old: DataFrame, url_log: DataFrame) -> DataFrame:
    """Distinct (link, tco) of the old entries and the cleaned log lines.

    Strings compare exactly; null ``tco`` values compare equal.  Merging the
    same log again changes nothing.
    """
    new = url_log_entries(url_log)
    return old.select("link", "tco").unionByName(new).dropDuplicates(["link", "tco"])


def with_short_links(entries: DataFrame, shared: DataFrame) -> DataFrame:
    """Distinct (link, tco) of ``entries``, each link with every short link that
    entries or ``shared`` give it; null only where there is none."""
    short = entries.unionByName(shared).filter(F.col("tco").isNotNull()).distinct()
    return entries.select("link").distinct().join(short, "link", "left")


def merge_blocklist_compat(old: DataFrame, url_log: DataFrame) -> DataFrame:
    """The original uploader: old rows plus every log line, repeats kept."""
    return old.select("link", "tco").unionByName(url_log_entries_compat(url_log))


def merge_report(old: DataFrame, merged: DataFrame) -> dict:
    """Entry counts before and after a merge (two small aggregations)."""
    before, after = old.count(), merged.count()
    log.info("blocklist entries: %d before merge, %d after", before, after)
    return {"before": before, "after": after}


def sharing_posts(blocklist: DataFrame, posts: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``link`` of the blocklist with ``columns`` of each post that shares it.

    A post shares a link by its long form, or by a short link that the blocklist
    lists for it.  Both forms are put into one column, so that one join finds them;
    posts that repeat the same links collapse before it.
    """
    def keyed(long, short):
        return F.explode(F.array(F.struct(F.lit("long").alias("form"), long.alias("url")),
                                 F.struct(F.lit("short").alias("form"), short.alias("url")))).alias("key")

    listed = blocklist.select("link", keyed(F.col("link"), F.col("tco"))).filter("key.url is not null").distinct()
    shared = posts.select(*columns, F.explode("entities.urls").alias("u")).select(*columns, keyed(F.col("u.expanded_url"), F.col("u.url")))
    return shared.filter("key.url is not null").distinct().join(listed, "key").select("link", *columns).distinct()


def unlisted_links(url_log: DataFrame, crawled: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Cleaned links of the log that the blocklist lacks: ``(link, log_entries, crawled)``."""
    counts = url_log_entries(url_log).groupBy("link").agg(F.count(F.lit(1)).alias("log_entries"))
    found = url_log_entries(crawled).select("link", F.lit(True).alias("crawled")).distinct()
    return (counts.join(blocklist.select("link"), "link", "left_anti").join(found, "link", "left")
                  .fillna(False, ["crawled"]))


def reseed_lines(blocklist: DataFrame) -> DataFrame:
    """Blocklist links cleaned back into URL-log lines; repeats stay."""
    return (blocklist.filter(F.col("link").isNotNull())
                     .select(clean_url("link").alias("link"))
                     .filter(F.col("link") != ""))
