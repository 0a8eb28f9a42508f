"""Link jobs: page links, crawl expansion, blocklist merge, match and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.operators import blocklist as bl
from spamsift.operators import link_graph, links
from spamsift.plans.batch import suspicious_links
from spamsift.session import scratch_path
from spamsift.sources.documents import (read_blocklist_document, read_url_log,
                                        write_blocklist_document, write_url_log)
from spamsift.sources.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor and area href of each stored page, in document order."""
    return links.extract_page_links(_pages(spark, data_dir)).select("page_id", "pos", "href")


def crawlable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page links the crawl follows."""
    return links.crawlable_links(extract_page_links(spark, data_dir))


def resolve_relative_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page link resolved against its page URL and cleaned."""
    return links.resolved_links(links.extract_page_links(_pages(spark, data_dir))).select(
        "page_id", "pos", "href", "url")


def crawl_links(spark: SparkSession, data_dir: str, max_depth: int = 5,
                max_pages: int | None = 1000, url_log: str | None = None) -> DataFrame:
    """Expand the suspicious seed URLs through the stored pages, append the
    reached URLs to the URL log and return them with their depths."""
    pages = _pages(spark, data_dir)
    seeds = suspicious_links(spark, data_dir)
    reached = links.crawl(spark, seeds, pages, links.extract_page_links(pages),
                          max_depth=max_depth, max_pages=max_pages)
    write_url_log(reached.select("url"), url_log or scratch_path(spark, "url-log"), mode="append")
    return reached


def crawl_log_compat(spark: SparkSession, data_dir: str, max_depth: int = 5,
                     max_pages: int | None = 1000) -> DataFrame:
    """The original crawler's log: every link of every expanded page, with
    repeats, ordered by request (depth, page, position)."""
    pages = _pages(spark, data_dir)
    seeds = suspicious_links(spark, data_dir)
    logged = links.crawl_log(spark, seeds, pages, links.extract_page_links(pages),
                             max_depth=max_depth, max_pages=max_pages)
    return logged.orderBy("depth", "page_url", "page_id", "pos")


def _publish(spark: SparkSession, old: DataFrame, new: DataFrame, out: str) -> DataFrame:
    """Keep ``new`` as the master table, publish it and report the counts."""
    new.write.mode("overwrite").parquet(f"{out}/master")
    master = spark.read.parquet(f"{out}/master")
    bl.merge_report(old, master)
    write_blocklist_document(master, f"{out}/published")
    return master


def merge_blocklist(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the URL log into the blocklist, keep the result as the master
    Parquet table, publish it as a JSON document and report the counts."""
    old = read_table(spark, data_dir, "blocklist")
    merged = bl.merge_blocklist(old, read_table(spark, data_dir, "url_log"))
    return _publish(spark, old, merged, out or scratch_path(spark, "blocklist"))


def merge_blocklist_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original uploader's merge: every log line appended, repeats kept."""
    return bl.merge_blocklist_compat(read_table(spark, data_dir, "blocklist"),
                                     read_table(spark, data_dir, "url_log"))


def reseed_from_blocklist(spark: SparkSession, data_dir: str, url_log: str | None = None) -> DataFrame:
    """Overwrite the URL log with the blocklist's cleaned links."""
    path = url_log or scratch_path(spark, "url-log")
    write_url_log(bl.reseed_lines(read_table(spark, data_dir, "blocklist")), path, mode="overwrite")
    return read_url_log(spark, path)


def match_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page links equal to a blocklist entry's long or short link."""
    pages = _pages(spark, data_dir)
    return links.match_blocklist(links.extract_page_links(pages),
                                 read_table(spark, data_dir, "blocklist"))


def blocklist_document_roundtrip(spark: SparkSession, data_dir: str,
                                 out: str | None = None) -> DataFrame:
    """Publish the merged blocklist as one JSON document and read it back."""
    out = out or scratch_path(spark, "blocklist-doc")
    merge_blocklist(spark, data_dir, out)
    return read_blocklist_document(spark, f"{out}/published")


def publish_browser_blocklist(spark: SparkSession, data_dir: str, out: str | None = None,
                              hand_links=("//hand.example.com/", "https://hand.example.com/offers")) -> DataFrame:
    """The blocklist that a browser matches pages against: stored, crawled and
    hand-listed links, each with the short links that entries and posts give it."""
    out = out or scratch_path(spark, "browser-blocklist")
    old = read_table(spark, data_dir, "blocklist")
    by_hand = spark.createDataFrame([(link, None) for link in hand_links], "link STRING, tco STRING")
    urls = read_table(spark, data_dir, "tweets").select(F.explode("entities.urls").alias("u"))
    listed = bl.with_short_links(
        bl.merge_blocklist(old, read_table(spark, data_dir, "url_log")).unionByName(by_hand),
        urls.select(F.col("u.expanded_url").alias("link"), F.col("u.url").alias("tco")))
    return _publish(spark, old, listed, out)


def recrawl_blocklist(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every URL that the blocklist's links lead to through stored pages,
    relative links included: its least distance and the pages that link to it.
    URLs that are not on the list are appended to the URL log."""
    out = out or scratch_path(spark, "recrawl")
    pages = _pages(spark, data_dir)
    seeds = bl.reseed_lines(read_table(spark, data_dir, "blocklist")).withColumnRenamed("link", "url")
    edges = links.crawl_edges(links.extract_page_links(pages), resolve_relative=True).persist()
    reached, expanded = links.expand(spark, seeds, pages, edges, max_depth=None, max_pages=None, include_seeds=True)
    linking = (edges.join(expanded, "key", "left_semi").groupBy(F.col("dst").alias("url"))
                    .agg(F.count(F.lit(1)).alias("linking_pages")))
    (reached.join(linking, "url", "left").fillna(0, ["linking_pages"])
            .write.mode("overwrite").parquet(f"{out}/reached"))
    edges.unpersist()
    found = spark.read.parquet(f"{out}/reached")
    write_url_log(found.filter(F.col("depth") > 0).select("url"), f"{out}/url_log", mode="append")
    return found


def extend_blocklist(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Crawl from the current spam links, append what is found to the URL log, and
    add the log's links to the blocklist; returns those that it lacked.

    ``out`` keeps the log, which starts with the table ``url_log``, and the
    extended and published blocklist.
    """
    out = out or scratch_path(spark, "extended-blocklist")
    write_url_log(read_table(spark, data_dir, "url_log"), f"{out}/url_log", mode="ignore")
    reached = crawl_links(spark, data_dir, max_pages=None, url_log=f"{out}/url_log").select(F.col("url").alias("link"))
    old = read_table(spark, data_dir, "blocklist")
    found = bl.unlisted_links(read_url_log(spark, f"{out}/url_log"), reached, old)
    found.write.mode("overwrite").parquet(f"{out}/added")
    added = spark.read.parquet(f"{out}/added")
    _publish(spark, old, old.select("link", "tco").unionByName(added.select("link", F.lit(None).cast("string").alias("tco"))), out)
    return added


def crawl_host_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links from pages of one host to URLs of another, per pair of hosts, with
    the links that lead back, to spot link farms."""
    return links.host_links(links.extract_page_links(_pages(spark, data_dir)))


def explain_blocked_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blocked link, the shortest chain of page links that leads to it from a
    link in a spam post; null for links that none leads to."""
    blocked = bl.merge_blocklist(read_table(spark, data_dir, "blocklist"), read_table(spark, data_dir, "url_log"))
    edges = links.crawl_edges(links.extract_page_links(_pages(spark, data_dir))).persist()
    chains = link_graph.shortest_chains(suspicious_links(spark, data_dir), edges)
    edges.unpersist()
    found = blocked.select("link").distinct().join(chains.withColumnRenamed("url", "link"), "link", "left")
    return found.select("link", (F.size("path") - 1).alias("depth"), "path")


def rank_spam_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs that the links of spam posts lead to, by how often someone who follows
    links from there arrives at them."""
    edges = links.crawl_edges(links.extract_page_links(_pages(spark, data_dir))).persist()
    ranked = link_graph.visit_shares(suspicious_links(spark, data_dir), edges)
    edges.unpersist()
    return ranked
