"""Appending to the scored history: dense ids, per-run index, no repeats."""

import datetime as dt

from pyspark.sql import functions as F

from spamsift.operators.history import append_scored
from spamsift.schemas import ATTRIBUTE_COLUMNS


def new_rows(spark):
    rows = []
    for day, ids in (("2026-03-02", ["30", "100", "9", "9"]), ("2026-03-03", ["5", "100", "7"])):
        for t in ids:
            rows.append((day, t))
    df = spark.createDataFrame(rows, "day STRING, tweet_id STRING").withColumn("day", F.col("day").cast("date"))
    for c in ATTRIBUTE_COLUMNS:
        if c != "tweet_id":
            df = df.withColumn(c, F.lit(None).cast("string" if c not in (
                "num_words", "retweet_count") else "int"))
    return (df.withColumn("num_following", F.lit(1).cast("bigint"))
              .withColumn("created_ts", F.lit(None).cast("timestamp"))
              .withColumn("tweeted_urls", F.lit(None).cast("array<struct<url:string,expanded_url:string>>"))
              .withColumn("retweeted", F.lit(None).cast("boolean"))
              .withColumn("num_followers", F.lit(None).cast("bigint"))
              .withColumn("num_tweets", F.lit(None).cast("bigint"))
              .withColumn("num_urls", F.lit(None).cast("bigint"))
              .withColumn("num_mentions", F.lit(None).cast("bigint"))
              .withColumn("num_hashtags", F.lit(None).cast("bigint"))
              .withColumn("is_polluter", F.lit(0.5)))


def test_dense_ids_runs_and_rerun(spark, tmp_path):
    history = spark.createDataFrame([(40, "7")], "id BIGINT, tweet_id STRING")
    out = str(tmp_path / "history")
    got = append_scored(spark, new_rows(spark), history, out, "2026-03-16T12:00:00Z", partitions=3).collect()
    rows = sorted((r["id"], r["index"], r["tweet_id"]) for r in got)
    # Day 1 in numeric id order (9 twice), then day 2 without 100 (seen on day 1) and 7 (in history).
    assert [r[0] for r in rows] == list(range(41, 46))
    assert [(r[1], r[2]) for r in rows[:4]] == [(0, "9"), (1, "9"), (2, "30"), (3, "100")]
    assert rows[4] == (45, 0, "5")
    assert all(r.row_created == dt.datetime(2026, 3, 16, 12) for r in got)
    again_history = history.unionByName(spark.read.parquet(out).select("id", "tweet_id"))
    assert append_scored(spark, new_rows(spark), again_history, out, "2026-03-16T12:00:00Z").count() == 0
    assert spark.read.parquet(out).count() == 5
