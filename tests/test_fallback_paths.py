"""Large term lists and crawls without a page budget."""

import os

from spamsift.operators import keywords, links


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_twenty_thousand_more_terms_add_no_match(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    lines = spark.read.parquet(os.path.join(data_dir, "stream_lines.parquet"))
    terms = spark.read.parquet(os.path.join(data_dir, "tracked_terms.parquet")).select("term")
    # Made-up terms that no post contains.
    more = terms.union(spark.range(20_000).selectExpr("concat('zzterm', id) AS term"))
    few, many = (_rows(keywords.track_keywords(lines, t)) for t in (terms, more))
    assert few == many and few


def test_crawl_without_page_budget(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pages = spark.read.parquet(os.path.join(data_dir, "web_pages.parquet"))
    seeds = pages.orderBy("page_id").select("url").limit(3)
    page_links = links.extract_page_links(pages)
    budgeted = _rows(links.crawl(spark, seeds, pages, page_links, max_pages=10_000))
    unbounded = _rows(links.crawl(spark, seeds, pages, page_links, max_pages=None))
    assert budgeted == unbounded and budgeted
