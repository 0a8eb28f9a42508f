"""Batch jobs: attributes, models, scoring and suspicious links.

The flagship job, :func:`suspicious_links`, answers "which links are likely
spammers posting?": it builds the attribute table from landed posts, fits
the batch model on labelled posts, scores every attribute row, keeps rows
above the 0.85 threshold, publishes their distinct link sets for the crawl
and returns the distinct seed URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions.times import utc_date
from spamsift.operators import attributes as attrs
from spamsift.operators import models
from spamsift.operators.blocklist import sharing_posts
from spamsift.operators.links import distinct_link_sets, seed_urls
from spamsift.schemas import LINK_SET_DDL
from spamsift.session import scratch_path
from spamsift.sources.documents import read_document, read_seed_links, write_document, write_seed_links
from spamsift.sources.tables import read_table

# Processing time stamped on attribute rows when the caller gives none:
# noon UTC the day after the landed data ends.
DEFAULT_RUN_TS = "2026-03-16T12:00:00Z"


def write_attributes(df: DataFrame, path: str, days=None) -> None:
    """Write attribute rows partitioned by day, replacing only the days processed.

    These are the days present and, of ``days``, also those that have no rows
    (any more): such a day gets one row without values, which
    :func:`read_attributes` leaves out.
    """
    if days is not None:
        wanted = df.sparkSession.createDataFrame([(str(d),) for d in days], "day STRING").select(F.col("day").cast("date"))
        df = df.unionByName(wanted.join(df.select("day").distinct(), "day", "left_anti"), allowMissingColumns=True)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("day").parquet(path))


def read_attributes(spark: SparkSession, path: str, days=None) -> DataFrame:
    """The stored attribute table, restricted to ``days`` when given."""
    df = spark.read.parquet(path).filter(F.col("tweet_id").isNotNull())
    if days is not None:
        df = df.filter(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    return df


def daily_attributes(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS,
                     days=None, out: str | None = None) -> DataFrame:
    """Build the attribute table, write it partitioned by day (other days
    kept) and return the processed days as written."""
    out = out or scratch_path(spark, "attributes")
    built = attrs.daily_attributes(read_table(spark, data_dir, "tweets"), run_ts, days=days)
    write_attributes(built, out, days)
    stored = read_attributes(spark, out, days)
    return stored.select(*built.columns)


def daily_attributes_compat(spark: SparkSession, data_dir: str,
                            run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The attribute table with the original job's counting and mapping."""
    return attrs.daily_attributes(read_table(spark, data_dir, "tweets"), run_ts, compat=True)


def extended_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed post: true entity counts, likes, list count, scope and withheld flags."""
    return attrs.extended_attributes(read_table(spark, data_dir, "tweets"))


def post_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expanded URL of each post, its author's profile and description."""
    return attrs.post_urls(read_table(spark, data_dir, "tweets"))


def first_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first (short, expanded) link pairs over all landed posts."""
    return attrs.first_links(read_table(spark, data_dir, "tweets"))


def batch_model(spark: SparkSession, data_dir: str) -> models.LogitModel:
    """Fit the four-feature batch model on the labelled posts."""
    return models.train_batch_model(read_table(spark, data_dir, "honeypot_tweets"))


def train_batch_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit the batch model, save its weights and return (feature, weight)."""
    out = out or scratch_path(spark, "batch-model")
    models.save_model(spark, batch_model(spark, data_dir), out)
    return spark.read.parquet(out)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch model's weights with standard errors, z, p values and odds ratios."""
    model = models.train_batch_model(read_table(spark, data_dir, "honeypot_tweets"), summary=True)
    return models.model_report(spark, model)


def scored_attributes(spark: SparkSession, data_dir: str, compat: bool = False,
                      run_ts: str = DEFAULT_RUN_TS,
                      model: models.LogitModel | None = None) -> DataFrame:
    """Attribute rows of all days with ``is_polluter`` and ``flagged``.

    The model is always the batch model fitted on token counts with the
    correct mapping; ``compat`` only changes how the attribute rows are
    built, reproducing the original job's swapped and single-space inputs.
    """
    model = model or batch_model(spark, data_dir)
    rows = attrs.daily_attributes(read_table(spark, data_dir, "tweets"), run_ts, compat=compat)
    return models.score_rows(rows, model)


def score_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag every attribute row: (day, tweet_id, user_id, is_polluter, flagged)."""
    return scored_attributes(spark, data_dir).select(
        "day", "tweet_id", "user_id", "is_polluter", "flagged")


def score_attributes_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the original job's literal attribute rows (swapped counts, space pieces)."""
    return scored_attributes(spark, data_dir, compat=True).select(
        "day", "tweet_id", "user_id", "is_polluter", "flagged")


def flagged_link_sets(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Distinct link sets of the attribute rows the batch model flags.

    Every model feature is part of the attribute table's grouping key, so a
    group's score is the score of each of its posts, and its link set is each
    post's link list.  The flagged link sets are therefore taken from the
    eligible posts directly - score, filter, distinct - without first
    collapsing all eligible posts (and their texts) through a shuffle; only
    the distinct link sets of flagged posts are shuffled.
    """
    model = batch_model(spark, data_dir)
    posts = attrs.eligible_posts(read_table(spark, data_dir, "tweets"))
    score = model.probability(attrs.post_features(compat))
    flagged = posts.filter(models.flag(score) == 1).select(F.col("entities.urls").alias("tweeted_urls"))
    return distinct_link_sets(flagged)


def distinct_link_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (short URLs, expanded URLs) arrays of flagged posts."""
    return flagged_link_sets(spark, data_dir)


def suspicious_links(spark: SparkSession, data_dir: str, out: str | None = None,
                     compat: bool = False) -> DataFrame:
    """Distinct seed URLs of flagged posts; the link sets are published as
    JSON records under ``out`` for the crawl, and the seeds are read
    back from that publication."""
    out = out or scratch_path(spark, "seed-links")
    write_seed_links(flagged_link_sets(spark, data_dir, compat=compat), out)
    return seed_urls(read_seed_links(spark, out))


def suspicious_links_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed URLs of posts flagged under the original job's literal scoring."""
    return suspicious_links(spark, data_dir, compat=True)


def seed_links_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the flagged link sets as one JSON array document and read them back."""
    out = out or scratch_path(spark, "seed-links")
    write_seed_links(flagged_link_sets(spark, data_dir), f"{out}/records")
    write_document(read_seed_links(spark, f"{out}/records"), f"{out}/document")
    return read_document(spark, f"{out}/document", LINK_SET_DDL)


def text_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, hashtag, URL and mention counts of labelled posts, counted over
    tokens and in the original start-anchored form."""
    from spamsift.functions.text import prefixed_token_count, starts_with_any, token_count

    rows = models.labelled(read_table(spark, data_dir, "honeypot_tweets"))
    t = F.col("tweet")
    return rows.select(
        "tweet_id", "label", token_count(t).alias("num_words"),
        prefixed_token_count(t, "#").alias("num_hashtags"),
        prefixed_token_count(t, "http", "www").alias("num_urls"),
        prefixed_token_count(t, "@").alias("num_mentions"),
        starts_with_any(t, "#").alias("hashtag_anchored"),
        starts_with_any(t, "http", "www").alias("url_anchored"),
        starts_with_any(t, "@").alias("mention_anchored"))


def append_scored_history(spark: SparkSession, data_dir: str, out: str | None = None,
                          run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Append newly scored attribute rows to the history; returns them.

    The stored ``scored_posts`` table is the history so far and ``out`` the
    folder appended to; rows whose post id is already in either are skipped.
    """
    from spamsift.operators.history import append_scored, read_history

    out = out or scratch_path(spark, "scored-history")
    history = read_table(spark, data_dir, "scored_posts").select("id", "tweet_id")
    appended = read_history(spark, out)
    if appended is not None:
        history = history.unionByName(appended.select("id", "tweet_id"))
    scored = scored_attributes(spark, data_dir, run_ts=run_ts)
    return append_scored(spark, scored, history, out, run_ts)


def bigram_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of overlapping character bigrams per distinct post text."""
    from spamsift.operators.clustering import bigram_counts

    return bigram_counts(read_table(spark, data_dir, "tweets"))


def _clusters(spark: SparkSession, data_dir: str, out: str | None):
    from spamsift.operators.clustering import bigram_vectors, fit_clusters

    vectors = bigram_vectors(read_table(spark, data_dir, "tweets")).persist()
    model = fit_clusters(vectors)
    model.write().overwrite().save(out or scratch_path(spark, "clusters"))
    return model, vectors


def cluster_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """k-means (k=10, 20 iterations, seeded) over hashed bigram counts of
    distinct posts; the centres are saved under ``out``."""
    from spamsift.operators.clustering import assign_clusters

    model, vectors = _clusters(spark, data_dir, out)
    return assign_clusters(model, vectors).select("id_str", "text", "cluster")


def cluster_examples(spark: SparkSession, data_dir: str, cluster: int = 9, scan: int = 1000,
                     out: str | None = None) -> DataFrame:
    """Of the first ``scan`` distinct posts by numeric id, those in ``cluster``."""
    from spamsift.operators.clustering import assign_clusters

    model, vectors = _clusters(spark, data_dir, out)
    first = (vectors.withColumn("_n", F.col("id_str").try_cast("decimal(38,0)"))
                    .orderBy("_n", "id_str", "text").limit(scan).drop("_n"))
    return (assign_clusters(model, first).filter(F.col("cluster") == cluster)
                                         .select("id_str", "text", "cluster"))


def export_scored(spark: SparkSession, data_dir: str, url: str, table: str,
                  properties: dict | None = None) -> DataFrame:
    """Append the scored history to a database table and return the table's
    rows as stored (link arrays as JSON text)."""
    from spamsift.sources.jdbc import write_jdbc

    write_jdbc(read_table(spark, data_dir, "scored_posts"), url, table, properties)
    return spark.read.jdbc(url, table, properties=properties or {})


def read_scored(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                partitions: int | None = None) -> DataFrame:
    """Read scored history rows back from a database table in id ranges."""
    from spamsift.schemas import SCORED_COLUMNS
    from spamsift.sources.jdbc import read_jdbc

    return read_jdbc(spark, url, table, properties, partitions).select(*SCORED_COLUMNS)


def polluter_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host of the URLs in flagged posts: distinct flagged posts, distinct
    flagged accounts and distinct URLs linking to it, to rank domains for the
    blocklist.  Hosts are lower-cased; URLs without a host are left out."""
    # Attribute rows merge posts that repeat each other, so posts are counted themselves.
    posts = attrs.eligible_posts(read_table(spark, data_dir, "tweets"))
    score = batch_model(spark, data_dir).probability(attrs.post_features(False))
    urls = posts.filter(models.flag(score) == 1).select(
        F.col("id_str").alias("tweet_id"), F.col("user.id_str").alias("user_id"),
        F.explode(F.col("entities.urls.expanded_url")).alias("url"))
    hosts = urls.withColumn("host", F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))))
    return (hosts.filter(F.col("host").isNotNull() & (F.col("host") != ""))
                 .groupBy("host")
                 .agg(F.countDistinct("tweet_id").alias("posts"),
                      F.countDistinct("user_id").alias("accounts"),
                      F.countDistinct("url").alias("links")))


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible landed posts, each with the ``score`` of its attribute row."""
    posts = attrs.eligible_posts(read_table(spark, data_dir, "tweets"))
    return posts.withColumn("score", batch_model(spark, data_dir).probability(attrs.post_features(False)))


def audit_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blocked link, how often it is listed, and the posts and accounts that
    share it: all of them, those that are spam, and verified accounts, which hint
    at a link that was blocked by mistake."""
    listed = read_table(spark, data_dir, "blocklist")
    spam = scored_posts(spark, data_dir).filter(models.flag(F.col("score")) == 1)
    flags = {"spam": F.lit(False), "verified": F.coalesce(F.col("user.verified"), F.lit(False))}
    posts = read_table(spark, data_dir, "tweets").withColumns(flags).unionByName(spam.drop("score").withColumns(flags | {"spam": F.lit(True)}))
    ids = posts.select("entities", "spam", "verified", F.col("id_str").alias("post"), F.col("user.id_str").alias("account"))
    shared = sharing_posts(listed, ids, ["post", "account", "spam", "verified"])
    counts = shared.groupBy("link").agg(
        F.count_distinct("post").alias("posts"), F.count_distinct("account").alias("accounts"),
        F.count_distinct(F.when(F.col("spam"), F.col("post"))).alias("spam_posts"),
        F.count_distinct(F.when(F.col("spam"), F.col("account"))).alias("spam_accounts"),
        F.count_distinct(F.when(F.col("verified"), F.col("account"))).alias("verified_accounts"))
    entries = listed.groupBy("link").agg(F.count(F.lit(1)).alias("entries"))
    return entries.join(counts, "link", "left").fillna(0)


def missed_spam_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that share blocked links although no model run flagged them:
    candidates for review, and for new training data."""
    posts = scored_posts(spark, data_dir).select("entities", "score", F.col("id_str").alias("post"), F.col("user.id_str").alias("user_id"))
    posts = posts.filter(F.col("user_id").isNotNull())
    blocked = sharing_posts(read_table(spark, data_dir, "blocklist"), posts, ["user_id", "post"]).groupBy("user_id").agg(
        F.count_distinct("post").alias("blocked_posts"), F.count_distinct("link").alias("blocked_links"))
    suspects = blocked.join(spam_accounts(spark, data_dir).select("user_id"), "user_id", "left_anti")
    accounts = posts.groupBy("user_id").agg(F.count_distinct("post").alias("posts"), F.max("score").alias("top_score"))
    return suspects.join(accounts, "user_id").select("user_id", "posts", "blocked_posts", "blocked_links", "top_score")


def cohort_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day and cohort of the scored attribute rows: rows and
    distinct accounts, to follow polluter activity over time."""
    scored = scored_attributes(spark, data_dir).filter(F.col("flagged").isNotNull())
    return (scored.groupBy("day", F.col("flagged").alias("cohort"))
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.countDistinct("user_id").alias("accounts")))


def spam_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with a flagged post in the scored history or among the landed
    posts: distinct posts, flagged posts, first and last day flagged."""
    history = read_table(spark, data_dir, "scored_posts").withColumn("day", utc_date("row_created"))
    columns = ["user_id", "tweet_id", "is_polluter", "day"]
    rows = history.select(columns).unionByName(scored_attributes(spark, data_dir).select(columns))
    flagged_day = F.when(models.flag(F.col("is_polluter")) == 1, F.col("day"))
    posts = (rows.filter(F.col("is_polluter").isNotNull() & F.col("user_id").isNotNull())
                 .groupBy("user_id", "tweet_id")
                 .agg(F.min(flagged_day).alias("first"), F.max(flagged_day).alias("last")))
    return (posts.groupBy("user_id")
                 .agg(F.count("tweet_id").alias("posts"),
                      F.count(F.when(F.col("first").isNotNull(), F.col("tweet_id"))).alias("flagged_posts"),
                      F.min("first").alias("first_flagged"), F.max("last").alias("last_flagged"))
                 .filter(F.col("first_flagged").isNotNull()))


def correct_history(spark: SparkSession, data_dir: str, out: str | None = None,
                    run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The scored history corrected, written as a table of its own.

    Of each post the row with the least id stays.  The follow counts, which were
    stored swapped, are put right, the counts taken from the text and the links
    are taken anew, and the batch model scores every post again; the stored
    score stays as ``old_score``.
    """
    from spamsift.functions.text import prefixed_token_count, token_count

    out = out or scratch_path(spark, "corrected-history")
    stored = read_table(spark, data_dir, "scored_posts")
    first = Window.partitionBy("tweet_id").orderBy("id")
    counts = {"num_words": token_count("tweet"), "num_hashtags": prefixed_token_count("tweet", "#"),
              "num_mentions": prefixed_token_count("tweet", "@"),
              "num_urls": F.when(F.col("tweeted_urls").isNull(), 0).otherwise(F.size("tweeted_urls"))}
    fixed = (stored.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).drop("_n")
                   .withColumns({"num_following": F.col("num_followers"), "num_followers": F.col("num_following")})
                   .withColumns({name: count.cast(stored.schema[name].dataType) for name, count in counts.items()})
                   .withColumn("old_score", F.col("is_polluter")))
    scored = attrs.stamp_run(models.score_rows(fixed, batch_model(spark, data_dir)), run_ts, "rescored_at")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def compare_models(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 5) -> DataFrame:
    """Accuracy, precision, recall and area under the ROC curve of the batch
    and the stream model, at both thresholds in use.

    All rows of an account fall into one fold, and each fold is scored by a
    model fitted on the others.
    """
    posts = read_table(spark, data_dir, "honeypot_tweets")
    fold = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), "user_id")), 1, 8), 16, 10).cast("bigint") % folds
    results = []
    for name, rows, features in (("batch", models.batch_training_rows(posts), models.BATCH_FEATURES),
                                 ("stream", models.stream_training_rows(posts), models.STREAM_FEATURES)):
        rows = rows.select(*features, "label", fold.alias("fold")).persist()
        score = F.lit(None).cast("double")
        for k in range(folds):
            model = models.fit_logit(rows.filter(F.col("fold") != k), features, summary=False)
            score = F.when(F.col("fold") == k, model.probability()).otherwise(score)
        results += [(name, *r) for r in models.compare_thresholds(rows.withColumn("score", score), (0.5, 0.85))]
        rows.unpersist()
    return spark.createDataFrame(results, "model STRING, threshold DOUBLE, rows BIGINT, accuracy DOUBLE, "
                                          "precision DOUBLE, recall DOUBLE, auc DOUBLE")


def spam_campaigns(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    """Spam accounts of the corrected history and the landed posts, grouped into
    campaigns: accounts that post at least ``min_shared`` of the same links,
    directly or through others."""
    from spamsift.operators.campaigns import campaigns

    stored = correct_history(spark, data_dir).filter(F.col("flagged") == 1).select("user_id", "tweeted_urls")
    landed = scored_posts(spark, data_dir).filter(models.flag(F.col("score")) == 1).select(
        F.col("user.id_str").alias("user_id"), F.col("entities.urls").alias("tweeted_urls"))
    shares = [rows.select("user_id", F.explode("tweeted_urls.expanded_url").alias("link")) for rows in (stored, landed)]
    return campaigns(shares[0].unionByName(shares[1]), min_shared)


def rate_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the scored posts with its posts, those that are spam, and how
    much more spam that is than usual, to revise the tracked terms."""
    from spamsift.operators.keywords import rate_words

    posts = scored_posts(spark, data_dir).select("id_str", "text", models.flag(F.col("score")).alias("flagged"))
    return rate_words(posts.filter(F.col("flagged").isNotNull()), read_table(spark, data_dir, "tracked_terms"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day and feature of the batch model, how far the attribute rows'
    values are from those it was trained on; growing distances call for new
    training data."""
    from spamsift.operators.stats import distribution_drift

    rows = attrs.daily_attributes(read_table(spark, data_dir, "tweets"), DEFAULT_RUN_TS)
    trained = models.batch_training_rows(read_table(spark, data_dir, "honeypot_tweets"))
    drift = distribution_drift(rows, trained, models.BATCH_FEATURES, "day")
    return drift.select("day", F.col("measure").alias("feature"), "rows", "mean", F.col("base_mean").alias("training_mean"), "distance")
