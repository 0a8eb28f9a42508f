"""The daily run's outputs agree with the standalone jobs it chains."""

import os

from pyspark.sql import functions as F

from spamsift.operators import blocklist as bl
from spamsift.operators.links import distinct_link_sets, seed_urls
from spamsift.plans import batch, daily, links
from spamsift.sources.documents import read_blocklist_document, read_seed_links, read_url_log


def test_daily_run_outputs(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "run")
    master = daily.daily_run(spark, data_dir, out=out)
    attrs = spark.read.parquet(f"{out}/attributes")
    assert attrs.count() == batch.daily_attributes_compat(spark, data_dir).count()
    seeds = {r.url for r in seed_urls(read_seed_links(spark, f"{out}/seed_links")).collect()}
    assert seeds == {r.url for r in batch.suspicious_links(spark, data_dir).collect()}
    crawled = {r.link for r in read_url_log(spark, f"{out}/url_log").collect()}
    assert crawled == {r.url for r in links.crawl_links(spark, data_dir).collect()}
    history = spark.read.parquet(f"{out}/history")
    assert history.count() == batch.append_scored_history(spark, data_dir, out=str(tmp_path / "h")).count()
    old = spark.read.parquet(os.path.join(data_dir, "blocklist.parquet"))
    log = spark.read.parquet(os.path.join(data_dir, "url_log.parquet")).unionByName(
        read_url_log(spark, f"{out}/url_log"))
    want = bl.merge_blocklist(old, log)
    assert master.exceptAll(want).count() == 0 and want.exceptAll(master).count() == 0
    published = read_blocklist_document(spark, f"{out}/blocklist_published")
    assert published.exceptAll(master).count() == 0 and master.exceptAll(published).count() == 0


def test_link_sets_keep_order_and_empty_pairs(spark):
    rows = [[("s1", "a"), ("s2", "b")], [("s2", "b"), ("s1", "a")], [("s1", "a"), ("s2", "b")], [], None]
    df = spark.createDataFrame([(r,) for r in rows], "tweeted_urls ARRAY<STRUCT<url: STRING, expanded_url: STRING>>")
    sets = distinct_link_sets(df)
    assert sets.count() == 4
    assert {r.url for r in seed_urls(sets).collect()} == {"a", "b"}
    assert sets.filter(F.col("url").isNull()).count() == 1
