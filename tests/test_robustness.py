"""Inputs that once broke or distorted a result.  All rows are made up."""

from pyspark.sql import functions as F

from spamsift.functions.html import link_tags
from spamsift.functions.urls import resolve_url
from spamsift.plans import daily


def test_comment_mark_in_a_script_hides_no_links(spark):
    html = "<script>var s='<!--';</script><a href='/a'>a</a><!-- <script> <a href='/no'> --><a href='/b'>b</a>"
    tags = spark.createDataFrame([(html,)], "html STRING").select(link_tags("html")).first()[0]
    assert tags == ["<a href='/a'>", "<a href='/b'>"]


def test_malformed_link_stays_as_it_is(spark):
    df = spark.createDataFrame([("http://a.example/x", "//[bad"), ("http://a.example/x", "y")], "base STRING, href STRING")
    assert [r[0] for r in df.select(resolve_url("base", "href")).collect()] == ["//[bad", "http://a.example/y"]


def test_second_daily_run_appends_nothing(spark, sf001, tmp_path):
    out, days = str(tmp_path / "daily"), ["2026-03-05", "2031-01-01"]  # nothing landed on the second day
    daily.daily_run(spark, sf001, out, days=days)
    first = spark.read.parquet(f"{out}/history").count()
    daily.daily_run(spark, sf001, out, days=days)
    again = spark.read.parquet(f"{out}/history")
    assert first > 0
    assert again.agg(F.count("*"), F.count_distinct("id")).first() == (first, first)
