"""Repeatable samples and splits."""

import os

import pytest

from spamsift.operators import sampling
from spamsift.plans import dashboard
from tests.oracle import assert_same

SAMPLE_EXACT_SQL = """
SELECT * FROM scored_posts
ORDER BY CAST(CAST('0x' || SUBSTR(MD5('42:' || CAST(id AS VARCHAR)), 1, 15) AS BIGINT) AS DOUBLE)
         / 1152921504606846976.0, id
LIMIT 10000
"""


def test_sample_exact_matches_reference(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    assert_same(dashboard.sample_exact(spark, data_dir), data_dir, SAMPLE_EXACT_SQL)


def test_sample_exact_fails_on_small_tables(spark):
    df = spark.range(5)
    with pytest.raises(ValueError):
        sampling.sample_exact(df, 6)
    assert sampling.sample_exact(df, 5).count() == 5


def test_split_keeps_copies_together(spark, data_root):
    out = dashboard.split_train_test(spark, os.path.join(data_root, "odd"))
    per_id = out.groupBy("tweet_id").agg({"split": "count"})
    assert out.select("tweet_id", "split").distinct().count() == per_id.count()
    fractions = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert set(fractions) == {"train", "test"}


def test_latest_rows_orders_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, "2026-03-01 00:00:00"), (3, "2026-03-01 00:00:00")],
                               "id BIGINT, created_ts STRING").selectExpr("id", "CAST(created_ts AS TIMESTAMP) created_ts")
    assert [r.id for r in sampling.latest_rows(df, 3).collect()] == [3, 2, 1]


def test_sample_exact_sorts_little_more_than_the_sample(spark):
    df = spark.range(40_000)
    everything = df.withColumn("u", sampling.uniform(42, "id", 15)).orderBy("u", "id").limit(500)
    assert {r.id for r in sampling.sample_exact(df, 500).collect()} == {r.id for r in everything.collect()}
    few = sampling.sample_exact(df.selectExpr("id div 20000 AS id"), 25_000)  # two ids: no threshold parts them
    assert few.groupBy("id").count().count() == 2 and few.count() == 25_000
