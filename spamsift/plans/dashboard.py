"""Dashboard jobs over the scored history and the labelled profiles.

These are the numbers of the comparison dashboard: cohort sizes, summaries,
histograms, box plots, follow-count regressions, log-scale points, the
univariate logits and the id-drawn sample a session opens with.  All of them
run over the full history; sampling is available, never required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.operators import sampling, stats
from spamsift.operators.models import univariate_logit as fit_univariate
from spamsift.sources.tables import read_table

POLLUTER_CLASS = "content_polluters"
LEGIT_CLASS = "legitimate_users"
MEAN_COLUMNS = ["num_words", "num_following", "num_followers", "num_tweets", "retweet_count",
                "num_urls", "num_mentions", "num_hashtags", "is_polluter"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_posts")


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with every field present, with ``cohort`` from the class file."""
    return (profiles.dropna(how="any")
                    .withColumn("cohort", F.when(F.col("class_file") == POLLUTER_CLASS, 1)
                                .when(F.col("class_file") == LEGIT_CLASS, 0).cast("int")))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cohort of the scored history."""
    return stats.cohort_counts(_scored(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-number summaries of words, tweets, mentions and hashtags per cohort."""
    return stats.cohort_summary(_scored(spark, data_dir))


def cohort_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram bins per cohort for words, mentions, hashtags and tweets."""
    return stats.cohort_histogram(_scored(spark, data_dir))


def cohort_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey box-plot statistics of words and tweets per cohort."""
    return stats.cohort_boxplot(_scored(spark, data_dir))


def cohort_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared axis ranges of the dashboard plots."""
    return stats.cohort_bounds(_scored(spark, data_dir))


def follow_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Following on followers per cohort of the scored history."""
    return stats.follow_regression(stats.with_cohort(_scored(spark, data_dir)),
                                   y="num_following", x="num_followers")


def honeypot_follow_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers on following per class of the labelled profiles."""
    profiles = complete_profiles(read_table(spark, data_dir, "honeypot_profiles"))
    return stats.follow_regression(profiles, y="num_followers", x="num_following")


def log_follow_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural logs of followers and following per scored row, with its cohort."""
    return stats.with_cohort(_scored(spark, data_dir)).select(
        "id", "cohort", stats.positive_log("num_followers").alias("log_followers"),
        stats.positive_log("num_following").alias("log_following"))


def honeypot_log_follow_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural logs of followers and following per complete labelled profile."""
    profiles = complete_profiles(read_table(spark, data_dir, "honeypot_profiles"))
    return profiles.select(
        "user_id", "cohort", stats.positive_log("num_followers").alias("log_followers"),
        stats.positive_log("num_following").alias("log_following"))


def univariate_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits with intercept of the cohort flag on words and on tweets."""
    rows = stats.with_cohort(_scored(spark, data_dir)).select(
        "cohort", "num_words", "num_tweets").persist()
    try:
        out = []
        for predictor in ("num_words", "num_tweets"):
            r = fit_univariate(rows, "cohort", predictor)
            out.append((predictor, r["intercept"], r["slope"], r["intercept_se"], r["slope_se"],
                        r["n"], r["log_likelihood"], r["aic"]))
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        out, "predictor STRING, intercept DOUBLE, slope DOUBLE, intercept_se DOUBLE, "
             "slope_se DOUBLE, n BIGINT, log_likelihood DOUBLE, aic DOUBLE")


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: rows and the mean of each numeric column of the history."""
    return stats.user_means(_scored(spark, data_dir), MEAN_COLUMNS)


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and id range of the scored history."""
    return stats.table_stats(_scored(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The ``n`` newest rows of the scored history."""
    return sampling.latest_rows(_scored(spark, data_dir), n)


def sample_by_id(spark: SparkSession, data_dir: str, draws: int = 100_000,
                 limit: int = 100_000, seed: int = 42) -> DataFrame:
    """The dashboard's id-drawn sample of the scored history."""
    return sampling.sample_by_id(spark, _scored(spark, data_dir), draws, limit, seed)


def sample_exact(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` seeded random rows of the scored history."""
    return sampling.sample_exact(_scored(spark, data_dir), n, seed)


def sample_bernoulli(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                     seed: int = 42) -> DataFrame:
    """Each scored row kept independently with probability ``fraction``."""
    return sampling.sample_bernoulli(_scored(spark, data_dir), fraction, seed)


def split_train_test(spark: SparkSession, data_dir: str, train_fraction: float = 0.7,
                     seed: int = 42) -> DataFrame:
    """A seeded 70/30 split of the labelled posts by post id."""
    return sampling.split_labels(read_table(spark, data_dir, "honeypot_tweets"),
                                 train_fraction, seed).select("tweet_id", "user_id", "split")


def sampled_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort row counts over the default id-drawn sample."""
    return stats.cohort_counts(sample_by_id(spark, data_dir))


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def cohort_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of words and tweets per cohort."""
    return stats.approx_quantiles(_scored(spark, data_dir), ["num_words", "num_tweets"], DECILES)


def distinct_posters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts per cohort."""
    return stats.approx_distinct_posters(_scored(spark, data_dir))
