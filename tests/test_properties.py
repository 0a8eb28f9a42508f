"""Property tests: column functions against plain-Python definitions on
random text, including whitespace, accents, emoji and entities."""

import html
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spamsift.functions.html import decode_entities
from spamsift.functions.text import prefixed_token_count, space_pieces, token_count
from spamsift.functions.urls import clean_url

PIECES = st.sampled_from(list("ab #@wh t") + [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\u00a0",
                                              "\u200b", "e\u0301", "\u00e9", "\U0001F600", "\\", "&", ";",
                                              "http", "www"])
TEXT = st.lists(PIECES, max_size=20).map("".join)
TEXTS = st.lists(TEXT | st.none(), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    return [r[0] for r in df.select(expr).collect()]


@SETTINGS
@given(TEXTS)
def test_word_counts(spark, values):
    tokens = [None if v is None else re.findall(r"[^ \t\n\r\f\v]+", v) for v in values]
    assert _column(spark, values, token_count("v")) == [None if t is None else len(t) for t in tokens]
    assert _column(spark, values, space_pieces("v")) == [None if v is None else len(v.split(" ")) for v in values]
    want = [None if t is None else sum(1 for x in t if x.startswith(("http", "www"))) for t in tokens]
    assert _column(spark, values, prefixed_token_count("v", "http", "www")) == want


@SETTINGS
@given(TEXTS)
def test_url_cleaning(spark, values):
    want = [None if v is None else v.replace("\\", "").rstrip("\r\n ") for v in values]
    assert _column(spark, values, clean_url("v")) == want


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["&amp;", "&lt;", "&#38;", "&#x41;", "&copy;", "a", "&", ";", "#",
                                          "&eacute;", "x=1"]), max_size=12).map("".join),
                min_size=1, max_size=20))
def test_entity_decoding_matches_unescape_for_terminated_references(spark, values):
    assert _column(spark, values, decode_entities("v")) == [html.unescape(v) if ";" in v or "&" not in v
                                                            else _col_no_legacy(v) for v in values]


def _col_no_legacy(v):
    # Without a semicolon only numeric references are decoded.
    return re.sub(r"&#(x[0-9a-fA-F]+|X[0-9a-fA-F]+|[0-9]+)", lambda m: html.unescape(m.group(0)), v)
