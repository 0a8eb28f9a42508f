"""Physical-plan shape: filters reach the scan, the hot paths stay in the JVM,
and the flagship and bigram jobs shuffle once."""

import os

from spamsift.operators import links
from spamsift.operators.attributes import daily_attributes
from spamsift.plans import batch
from spamsift.plans import links as link_jobs


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def tree(plan):
    """The operator tree at the top of a formatted plan."""
    return plan.split("\n\n", 1)[0]


def test_flagship_plan(spark, data_root, capsys):
    plan = plan_text(batch.flagged_link_sets(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "EvalPython" not in plan
    assert tree(plan).count("Exchange") == 1
    assert "IsNull(retweeted_status)" in plan and "user.verified" in plan


def test_attribute_scan_prunes_and_pushes(spark, data_root, capsys):
    tweets = spark.read.parquet(os.path.join(data_root, "sf0.001", "tweets.parquet"))
    plan = plan_text(daily_attributes(tweets, "2026-03-16T12:00:00Z"), capsys)
    assert "PushedFilters: [IsNotNull(user.verified)" in plan
    read_schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "favorite_count" not in read_schema and "scopes" not in read_schema


def test_link_extraction_and_match_stay_in_the_jvm(spark, data_root, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    pages = spark.read.parquet(os.path.join(data_dir, "web_pages.parquet"))
    extract = plan_text(links.extract_page_links(pages), capsys)
    assert "EvalPython" not in extract and "Exchange" not in tree(extract)
    match = plan_text(link_jobs.match_blocklist(spark, data_dir), capsys)
    assert "EvalPython" not in match


def test_bigram_counts_reuse_the_distinct_partitioning(spark, data_root, capsys):
    plan = plan_text(batch.bigram_features(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert tree(plan).count("Exchange") == 1


def test_a_crawl_level_shuffles_its_frontier_only(spark, capsys):
    pages = spark.createDataFrame([(f"http://p{k}.example/", f"http://p{k + 1}.example/") for k in range(50)], "page_url STRING, href STRING")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = links.crawl_edges(pages).persist()
    try:
        edges.count()
        frontier = spark.createDataFrame([("http://p3.example/",)], "key STRING")
        plan = tree(plan_text(edges.join(frontier, "key", "left_semi"), capsys))
    finally:
        edges.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The join reads the cached edges as they lie; only the other side is exchanged.
    own, other = plan.split("InMemoryTableScan")[0], plan.splitlines()[-3:]
    assert "SortMergeJoin" in own and "Exchange" not in own and any("Exchange" in line for line in other)
