"""Stream jobs over the raw stream table, replayed as a file stream.

The stored ``stream_lines`` table stands in for the live feed: it is read
with the file-stream source, so the same code serves a live source.  Each
job writes through a checkpointed sink and returns what the sink committed.
Given an ``out`` folder, a job resumes there; otherwise it takes a fresh one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.operators import keywords, models, sampling
from spamsift.plans.batch import correct_history
from spamsift.session import scratch_path
from spamsift.sources import posts as post_io
from spamsift.sources.tables import read_table, stream_table
from spamsift.streaming import classify as stream_classify
from spamsift.streaming import collect, landing
from spamsift.streaming.sink import start_table


def _lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "stream_lines")


def _honeypot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "honeypot_tweets")


def land(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Land the agent lines of the stream by day; returns the landing root."""
    base = root or scratch_path(spark, "landing")
    query = landing.start_landing(_lines_stream(spark, data_dir), f"{base}/lines",
                                  f"{base}/_checkpoint")
    query.awaitTermination()
    return f"{base}/lines"


def land_raw_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landed agent lines ``(line_id, day, value)``, values byte for byte."""
    return landing.read_landed(spark, land(spark, data_dir, out))


def read_landed_posts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Land the agent lines, declare the landed table partitioned by day,
    attach every day folder (idempotently), and parse its lines against the
    fixed wire schema, marking corrupt lines and notices."""
    root = land(spark, data_dir)
    table = table or "landed_lines_" + uuid.uuid4().hex[:12]
    # The table's own folder stays empty: day folders are attached by location.
    post_io.declare_landed_table(spark, table, root + "_table")
    for day in landing.read_landed(spark, root).select("day").distinct().collect():
        post_io.attach_day(spark, table, day["day"], f"{root}/day_folder={day['day'].replace('/', '-')}")
    parsed = post_io.parse_wire_posts(spark.table(table))
    # The table's lines, corrupt ones kept whole in their own column, are
    # queryable as ``<table>_parsed``.
    parsed.select("line_id", "day", "value", "corrupt", "is_post", "post",
                  F.when(F.col("corrupt"), F.col("value")).alias(post_io.CORRUPT_COLUMN)
                  ).createOrReplaceTempView(f"{table}_parsed")
    return parsed.select(
        "line_id", "day", F.col("post.id_str").alias("id_str"),
        F.col("post.created_at").alias("created_at"),
        F.col("post.user.id_str").alias("user_id"),
        F.col("post.user.screen_name").alias("screen_name"),
        F.col("post.text").alias("text"), "corrupt", "is_post")


def decode_client_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-dialect stream lines decoded into wire-dialect post fields."""
    lines = read_table(spark, data_dir, "stream_lines").filter(F.col("channel") == "client")
    return post_io.decode_client_posts(lines.select("line_id", "value"))


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six stream features per client post line."""
    return stream_classify.stream_features(read_table(spark, data_dir, "stream_lines"))


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines whose text contains a tracked term, with the terms matched."""
    return keywords.track_keywords(read_table(spark, data_dir, "stream_lines"),
                                   read_table(spark, data_dir, "tracked_terms"))


def _save_and_load(spark: SparkSession, model: models.LogitModel, name: str) -> models.LogitModel:
    path = scratch_path(spark, name)
    models.save_model(spark, model, path)
    return models.load_model(spark, path, model.features)


def train_stream_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten gradient steps; the weights are saved for the stream classifier."""
    m = _save_and_load(spark, models.train_stream_model(_honeypot(spark, data_dir)), "stream-model")
    return m.to_frame(spark)


def train_stream_model_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-feature stream model fitted to the optimum; weights saved and reloaded."""
    m = _save_and_load(spark, models.train_stream_model_converged(_honeypot(spark, data_dir)),
                       "stream-model")
    return m.to_frame(spark)


def stream_model_accuracy(spark: SparkSession, data_dir: str, seed: int = 42,
                          train_fraction: float = 0.7) -> DataFrame:
    """Hold-out accuracy of the converged six-feature model on a seeded split."""
    rows = sampling.split_labels(models.stream_training_rows(_honeypot(spark, data_dir)),
                                 train_fraction, seed).select(
        *models.STREAM_FEATURES, "label", "split").persist()
    try:
        model = models.fit_logit(rows.filter(F.col("split") == "train"), models.STREAM_FEATURES,
                                 summary=False)
        test = rows.filter(F.col("split") == "test").withColumn(
            "prediction", (model.probability() > 0.5).cast("int"))
        result = models.evaluate(test)
    finally:
        rows.unpersist()
    return spark.createDataFrame([result], "test_rows BIGINT, correct BIGINT, accuracy DOUBLE")


def _classify(spark: SparkSession, data_dir: str, model: models.LogitModel,
              swapped: bool, out: str | None = None) -> DataFrame:
    base = out or scratch_path(spark, "classified")
    query = stream_classify.start_classifier(_lines_stream(spark, data_dir), model,
                                             f"{base}/sink", f"{base}/_checkpoint",
                                             swapped=swapped)
    query.awaitTermination()
    return stream_classify.read_classified(spark, f"{base}/sink")


def classify_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Classify client posts with the saved converged six-feature model."""
    model = _save_and_load(spark, models.train_stream_model_converged(_honeypot(spark, data_dir)),
                           "stream-model")
    return _classify(spark, data_dir, model, swapped=False, out=out)


def classify_stream_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original classifier: ten-step weights and swapped follow counts."""
    model = _save_and_load(spark, models.train_stream_model(_honeypot(spark, data_dir)),
                           "stream-model")
    return _classify(spark, data_dir, model, swapped=True)


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stream classes to their posts and label them spam or ham."""
    preds = classify_stream(spark, data_dir).select("tweet_id", "is_polluter").distinct()
    posts = stream_classify.client_posts(read_table(spark, data_dir, "stream_lines")).select(
        F.col("client.id").cast("string").alias("tweet_id"),
        F.col("client.user.id").cast("string").alias("user_id"),
        F.col("client.text").alias("text")).distinct()
    joined = preds.filter(F.col("is_polluter").isNotNull()).join(posts, "tweet_id")
    return joined.select("tweet_id", "user_id", "text", "is_polluter",
                         F.when(F.col("is_polluter") == 1.0, "spam").otherwise("ham").alias("kind"))


def collect_stream_batches(spark: SparkSession, data_dir: str, seconds: int = 300,
                           out: str | None = None) -> DataFrame:
    """Collect client lines into one folder per five-minute batch; report the batches."""
    base = out or scratch_path(spark, "collected")
    return collect.collect_batches(spark, _lines_stream(spark, data_dir), f"{base}/batches", f"{base}/_state",
                                   seconds=seconds).select("batch_start", "day", "lines")


def collect_until_target(spark: SparkSession, data_dir: str, target: int = 100_000,
                         seconds: int = 300, out: str | None = None) -> DataFrame:
    """Collect client batches until the running total first exceeds ``target``."""
    base = out or scratch_path(spark, "collected")
    return collect.collect_batches(spark, _lines_stream(spark, data_dir), f"{base}/batches", f"{base}/_state",
                                   target, seconds).select("batch_start", "lines", "running_total")


def stream_spam_links(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The links that spam posts on the stream carry, with how many posts and
    accounts spread them and when.  ``out`` keeps the table and the stream's
    position: a later start with it reads only new lines."""
    base = out or scratch_path(spark, "spam-links")
    model = _save_and_load(spark, models.train_stream_model_converged(_honeypot(spark, data_dir)),
                           "stream-model")
    start_table(_lines_stream(spark, data_dir), lambda lines: stream_classify.spam_link_rows(lines, model),
                f"{base}/links", f"{base}/_checkpoint").awaitTermination()
    return stream_classify.read_spam_links(spark, f"{base}/links")


def alert_new_spammers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One alert for every account that posts spam on the stream and that the
    corrected history doesn't know as a spammer.  ``out`` keeps the alerts and the
    stream's position: a later start with it reads only new lines."""
    base = out or scratch_path(spark, "alerts")
    known = correct_history(spark, data_dir, scratch_path(spark, "known-spammers")).filter("flagged = 1").select("screen_name").distinct()
    model = _save_and_load(spark, models.train_stream_model_converged(_honeypot(spark, data_dir)),
                           "stream-model")
    start_table(_lines_stream(spark, data_dir), lambda lines: stream_classify.alert_rows(lines, model, known),
                f"{base}/alerts", f"{base}/_checkpoint").awaitTermination()
    return stream_classify.read_alerts(spark, f"{base}/alerts")


def stream_class_counts(spark: SparkSession, data_dir: str, window: str = "5 minutes",
                        out: str | None = None) -> DataFrame:
    """Spam and ham counts of classified client posts per arrival window, kept
    live as a table that every micro-batch adds its own counts to."""
    model = _save_and_load(spark, models.train_stream_model_converged(_honeypot(spark, data_dir)),
                           "stream-model")
    base = out or scratch_path(spark, "class-counts")
    start_table(_lines_stream(spark, data_dir), lambda lines: stream_classify.class_count_rows(lines, model, window),
                f"{base}/sink", f"{base}/_checkpoint").awaitTermination()
    return stream_classify.read_class_counts(spark, f"{base}/sink")
