"""Counts of posts per word."""

import re

from spamsift.operators import keywords
from spamsift.operators.keywords import word_counts


def test_words_of_a_post_are_counted_once_and_not_gathered_by_post(spark):
    # Made-up posts; the first was landed three times, edited once.
    rows = [("1", "Buy buy now", 0), ("1", "Buy buy now", 0), ("1", "now free", 1), ("2", "now", 0), ("3", None, 0)]
    counts = word_counts(spark.createDataFrame(rows, "id_str string, text string, flagged int"))
    assert {tuple(r) for r in counts.collect()} == {("", 3, 1), ("buy", 1, 0), ("now", 2, 1), ("free", 1, 1)}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"keys=\[id_str#\d+\]", plan) and not re.search(r"keys=\[id_str#\d+, ", plan)


def test_more_posts_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(keywords, "POSTS_PER_TASK", 20)
    counts = word_counts(spark.range(400).selectExpr("string(id % 200) id_str", "concat('word ', id % 2) text", "int(id % 2) flagged"))
    assert {tuple(r) for r in counts.collect()} == {("", 200, 100), ("word", 200, 100), ("0", 100, 0), ("1", 100, 100)}
    assert re.search(r"hashpartitioning\(id_str#\d+, 20\)", counts._jdf.queryExecution().executedPlan().toString())
