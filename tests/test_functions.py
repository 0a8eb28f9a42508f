"""Column functions on hand-built values, including odd ones."""

import hashlib

from pyspark.sql import functions as F

from spamsift.functions.hashing import uniform
from spamsift.functions.text import prefixed_token_count, space_pieces, starts_with_any, token_count
from spamsift.functions.times import parse_day, parse_post_time
from spamsift.functions.urls import clean_url, resolve_url, without_fragment


def _one(spark, values, expr, ddl="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_word_counts(spark):
    values = ["a  b ", "", None, "\ttab\nnew\x0bline\x0cff\rcr", "zero​width no break"]
    assert _one(spark, values, token_count("v")) == [2, 0, None, 5, 2]
    assert _one(spark, values, space_pieces("v")) == [4, 1, None, 1, 2]


def test_entity_token_counts(spark):
    values = ["#a #b", "x #b", "@u http://x www.y wwwz #", None, ""]
    assert _one(spark, values, prefixed_token_count("v", "#")) == [2, 1, 1, None, 0]
    assert _one(spark, values, prefixed_token_count("v", "http", "www")) == [0, 0, 3, None, 0]
    assert _one(spark, values, prefixed_token_count("v", "@")) == [0, 0, 1, None, 0]
    assert _one(spark, values, starts_with_any("v", "#")) == [1, 0, 0, None, 0]


def test_days_and_post_times(spark):
    days = ["2026/03/05", "2026/3/5", "2026/12/31", "junk", None]
    got = _one(spark, days, parse_day("v"))
    assert [str(d) if d else None for d in got] == ["2026-03-05", "2026-03-05", "2026-12-31", None, None]
    times = ["Mon Mar 02 05:41:11 +0000 2026", "2026-03-02 05:41:11", "Mon Mar 02 05:41:11 +0100 2026"]
    got = _one(spark, times, F.date_format(parse_post_time("v"), "yyyy-MM-dd HH:mm:ss"))
    assert got == ["2026-03-02 05:41:11", None, None]


def test_url_cleaning(spark):
    values = ["http:\\/\\/h\\/x\r\n", "http://h/x \n", "http://h/x#frag", None]
    assert _one(spark, values, clean_url("v")) == ["http://h/x", "http://h/x", "http://h/x#frag", None]
    assert _one(spark, values, clean_url("v", strip_spaces=False))[1] == "http://h/x "
    assert _one(spark, values, without_fragment("v"))[2] == "http://h/x"


def test_relative_resolution(spark):
    rows = [("http://a/b/c/d;p?q", "g"), ("http://a/b/c/d;p?q", "../g"), ("http://a/b/c/d;p?q", "//g"),
            ("http://a/b/c/d;p?q", "#s"), ("http://a/b/c/d;p?q", "mailto:x"), ("http://a/b#f", ""),
            ("http://a/b", "HTTP://H/x")]
    df = spark.createDataFrame(rows, "base STRING, href STRING")
    got = [r[0] for r in df.select(resolve_url("base", "href")).collect()]
    assert got == ["http://a/b/c/g", "http://a/b/g", "http://g", "http://a/b/c/d;p?q#s", "mailto:x",
                   "http://a/b", "HTTP://H/x"]


def test_uniform_matches_md5(spark):
    got = _one(spark, [1, 2, 12345], uniform(42, "v", 15), "v BIGINT")
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:15], 16) / 16 ** 15 for k in (1, 2, 12345)]
    assert got == want
