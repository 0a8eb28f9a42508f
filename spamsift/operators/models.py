"""Logistic spam models: training rows, fits, scoring and reports.

Two models exist.  The batch model uses four features (following,
followers, tweets, words as whitespace tokens); the stream model uses six
(adding screen-name and description lengths, with words as single-space
pieces).  Neither has an intercept, penalty or feature scaling.

Maximum-likelihood fits use Spark ML's ``GeneralizedLinearRegression``
(binomial family, IRLS): every iteration is one distributed pass that
aggregates a k-by-k normal-equation matrix, so the cost grows with the rows
and only k-sized results reach the driver.  The stream model's original
trainer, ten plain gradient steps, is reproduced as ten single-pass
aggregations.  Scoring is a column expression over the saved weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions.text import code_point_length, space_pieces, token_count

BATCH_FEATURES = ["num_following", "num_followers", "num_tweets", "num_words"]
STREAM_FEATURES = ["num_following", "num_followers", "num_tweets",
                   "screen_name_length", "description_length", "num_words"]
POLLUTER_SOURCE = "polluter_data"
LEGIT_SOURCE = "legit_data"


@dataclass
class LogitModel:
    """Weights of a logistic model, by feature name, with optional fit details."""

    features: list[str]
    weights: list[float]
    intercept: float = 0.0
    std_errors: list[float] | None = None
    extra: dict = field(default_factory=dict)

    def margin(self, columns: dict[str, Column] | None = None) -> Column:
        cols = columns or {}
        z = F.lit(self.intercept)
        for name, w in zip(self.features, self.weights):
            z = z + F.lit(float(w)) * cols.get(name, F.col(name)).cast("double")
        return z

    def probability(self, columns: dict[str, Column] | None = None) -> Column:
        """1 / (1 + exp(-w.x)); null when any feature is null."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(columns)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            list(zip(self.features, [float(w) for w in self.weights])),
            "feature STRING, weight DOUBLE")


def labelled(honeypot: DataFrame) -> DataFrame:
    """Adds ``label``: 1 for the polluter file, 0 for the legitimate file."""
    return honeypot.withColumn(
        "label",
        F.when(F.col("source_file") == POLLUTER_SOURCE, 1)
         .when(F.col("source_file") == LEGIT_SOURCE, 0).cast("int"))


def training_set(legit: DataFrame, polluters: DataFrame) -> DataFrame:
    """One labelled table from the two class tables: legitimate rows get
    label 0, polluter rows label 1; columns are matched by name."""
    return (legit.withColumn("label", F.lit(0))
                 .unionByName(polluters.withColumn("label", F.lit(1)), allowMissingColumns=True))


def united_classes(honeypot: DataFrame) -> DataFrame:
    """The rows of both class files as one training set; others are left out."""
    return training_set(*(honeypot.filter(F.col("source_file") == name) for name in (LEGIT_SOURCE, POLLUTER_SOURCE)))


def batch_training_rows(honeypot: DataFrame) -> DataFrame:
    """Labelled posts with the four batch features; incomplete rows dropped."""
    rows = united_classes(honeypot).withColumn("num_words", token_count("tweet"))
    return rows.filter(F.col("tweet").isNotNull() & F.col("label").isNotNull()).dropna(
        subset=BATCH_FEATURES)


def stream_training_rows(honeypot: DataFrame) -> DataFrame:
    """Labelled posts with the six stream features; incomplete rows dropped."""
    rows = united_classes(honeypot).withColumn("num_words", space_pieces("tweet"))
    return rows.filter(F.col("tweet").isNotNull() & F.col("label").isNotNull()).dropna(
        subset=STREAM_FEATURES)


def _assemble(df: DataFrame, features: list[str]) -> DataFrame:
    cast = df.select(*[F.col(f).cast("double").alias(f) for f in features],
                     F.col("label").cast("double").alias("label"))
    return VectorAssembler(inputCols=features, outputCol="features").transform(cast)


def fit_logit(df: DataFrame, features: list[str], intercept: bool = False,
              max_iter: int = 100, tol: float = 1e-12, summary: bool = True) -> LogitModel:
    """Maximum-likelihood logistic regression of ``label`` on ``features``.

    Returns weights and, with ``summary`` (extra passes over the data),
    standard errors (square roots of the diagonal of the inverse Fisher
    information), z and two-sided p values, and the log-likelihood at the fit.
    """
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", fitIntercept=intercept,
        maxIter=max_iter, tol=tol, regParam=0.0)
    rows = _assemble(df, features).persist(StorageLevel.MEMORY_AND_DISK)  # every iteration reads them
    model = glm.fit(rows)
    rows.unpersist()
    weights = [float(w) for w in model.coefficients]
    if not summary:
        return LogitModel(features=list(features), weights=weights,
                          intercept=float(model.intercept) if intercept else 0.0)
    summary = model.summary
    ses = [float(s) for s in summary.coefficientStandardErrors]
    zs = [float(z) for z in summary.tValues]
    ps = [float(p) for p in summary.pValues]
    # Spark lists the intercept's statistics last.
    extra = {
        "z": zs[:len(features)], "p": ps[:len(features)],
        "deviance": float(summary.deviance),
        "log_likelihood": -float(summary.deviance) / 2.0,
        "n": int(summary.numInstances),
    }
    if intercept:
        extra["intercept_se"] = ses[-1]
        extra["intercept_z"] = zs[-1]
    return LogitModel(features=list(features), weights=weights,
                      intercept=float(model.intercept) if intercept else 0.0,
                      std_errors=ses[:len(features)], extra=extra)


def fit_gradient_steps(df: DataFrame, features: list[str], steps: int = 10) -> LogitModel:
    """Logit by plain full-batch gradient descent from zero, step 1/sqrt(t).

    Each step is one aggregation over all rows computing the mean gradient
    (sigmoid(w.x) - label) * x; the input is persisted across the steps.
    """
    rows = df.select(*[F.col(f).cast("double").alias(f) for f in features],
                     F.col("label").cast("double").alias("label"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w = [0.0] * len(features)
        for t in range(1, steps + 1):
            model = LogitModel(features, w)
            err = model.probability() - F.col("label")
            grads = rows.agg(*[F.avg(err * F.col(f)).alias(f) for f in features]).first()
            rate = 1.0 / math.sqrt(t)
            w = [wi - rate * float(grads[f] or 0.0) for wi, f in zip(w, features)]
        return LogitModel(list(features), w)
    finally:
        rows.unpersist()


def train_batch_model(honeypot: DataFrame, summary: bool = False) -> LogitModel:
    """The four-feature batch model, fitted to the optimum (with its
    standard errors and tests when ``summary``)."""
    return fit_logit(batch_training_rows(honeypot), BATCH_FEATURES, summary=summary)


def train_stream_model(honeypot: DataFrame, steps: int = 10) -> LogitModel:
    """The six-feature stream model by the original ten gradient steps."""
    return fit_gradient_steps(stream_training_rows(honeypot), STREAM_FEATURES, steps)


def train_stream_model_converged(honeypot: DataFrame) -> LogitModel:
    """The six-feature stream model, fitted to the optimum."""
    return fit_logit(stream_training_rows(honeypot), STREAM_FEATURES, summary=False)


def model_report(spark: SparkSession, model: LogitModel) -> DataFrame:
    """Coefficients with standard errors, z, two-sided p values, odds ratios."""
    rows = [(f, w, se, z, p, math.exp(w)) for f, w, se, z, p in zip(
        model.features, model.weights, model.std_errors, model.extra["z"], model.extra["p"])]
    return spark.createDataFrame(
        rows, "feature STRING, weight DOUBLE, std_error DOUBLE, z DOUBLE, "
              "p_value DOUBLE, odds_ratio DOUBLE")


def save_model(spark: SparkSession, model: LogitModel, path: str) -> None:
    """Persist the weights as a small (feature, weight) Parquet table."""
    model.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str, features: list[str]) -> LogitModel:
    """Load weights saved by :func:`save_model`, in ``features`` order."""
    by_name = {r["feature"]: r["weight"] for r in spark.read.parquet(path).collect()}
    return LogitModel(list(features), [float(by_name[f]) for f in features])


def flag(score: Column, threshold: float = 0.85) -> Column:
    """1 when strictly above the threshold, 0 at or below, null for null."""
    return (score > F.lit(threshold)).cast("int")


def score_rows(df: DataFrame, model: LogitModel, threshold: float = 0.85) -> DataFrame:
    """Adds ``is_polluter`` (probability) and ``flagged`` to attribute rows."""
    return (df.withColumn("is_polluter", model.probability())
              .withColumn("flagged", flag(F.col("is_polluter"), threshold)))


def classify(model: LogitModel, columns: dict[str, Column] | None = None,
             threshold: float = 0.5) -> Column:
    """Hard class 1.0 / 0.0 at probability strictly above 0.5; null stays null."""
    p = model.probability(columns)
    return F.when(p > F.lit(threshold), F.lit(1.0)).when(p.isNotNull(), F.lit(0.0))


def stream_feature_columns(client: str = "client", swapped: bool = False) -> dict[str, Column]:
    """The six stream features of a parsed client-dialect post struct."""
    u = F.col(f"{client}.user")
    following = u["followersCount"] if swapped else u["friendsCount"]
    followers = u["friendsCount"] if swapped else u["followersCount"]
    return {
        "num_following": following.cast("bigint"),
        "num_followers": followers.cast("bigint"),
        "num_tweets": u["statusesCount"].cast("bigint"),
        "screen_name_length": code_point_length(u["screenName"]),
        "description_length": code_point_length(u["description"]),
        "num_words": space_pieces(F.col(f"{client}.text")),
    }


def evaluate(predictions: DataFrame, label: str = "label",
             prediction: str = "prediction") -> tuple[int, int, float | None]:
    """Hold-out ``(rows, correct, accuracy)`` of hard predictions (the share of
    rows whose prediction equals the label), from one aggregation."""
    r = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(prediction).cast("double") == F.col(label).cast("double")).cast("int")).alias("ok"),
    ).first()
    n, ok = int(r["n"]), int(r["ok"] or 0)
    return n, ok, (ok / n if n else None)


def compare_thresholds(scored: DataFrame, thresholds) -> list[tuple]:
    """``(threshold, rows, accuracy, precision, recall, auc)`` of the
    probabilities ``score`` against ``label``; undefined values are None.

    The area under the curve is the chance that a random row of class 1 scores
    above one of class 0, ties counting half.
    """
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("positive"), *[
        F.count(F.when((F.col("score") > t) & (F.col("label") == label), 1)).alias(f"above_{i}_{label}")
        for i, t in enumerate(thresholds) for label in (0, 1)]).first()
    n, positive = r["n"], r["positive"] or 0
    auc = None
    if 0 < positive < n:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(scored)
    out = []
    for i, t in enumerate(thresholds):
        false, true = r[f"above_{i}_0"], r[f"above_{i}_1"]
        right = true + (n - positive - false)
        out.append((float(t), n, right / n if n else None, true / (true + false) if true + false else None,
                    true / positive if positive else None, auc))
    return out


def univariate_logit(df: DataFrame, label: str, predictor: str) -> dict:
    """Logit with intercept of ``label`` on one predictor.

    Returns estimates, standard errors, n, log-likelihood and AIC.  When the
    classes are (quasi-)separable along the predictor, or only one class is
    present, the maximum-likelihood estimate does not exist and the
    estimates are null.
    """
    rows = df.filter(F.col(predictor).isNotNull() & F.col(label).isNotNull()).select(
        F.col(predictor).cast("double").alias("x"), F.col(label).cast("double").alias("label"))
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("label") == 0, F.col("x"))).alias("max0"),
        F.min(F.when(F.col("label") == 0, F.col("x"))).alias("min0"),
        F.max(F.when(F.col("label") == 1, F.col("x"))).alias("max1"),
        F.min(F.when(F.col("label") == 1, F.col("x"))).alias("min1"),
    ).first()
    n = int(s["n"])
    empty = {"intercept": None, "slope": None, "intercept_se": None, "slope_se": None,
             "n": n, "log_likelihood": None, "aic": None}
    if n == 0 or s["max0"] is None or s["max1"] is None:
        return empty
    if s["max0"] <= s["min1"] or s["max1"] <= s["min0"]:
        return empty
    m = fit_logit(rows.withColumnRenamed("x", predictor), [predictor], intercept=True)
    ll = m.extra["log_likelihood"]
    return {"intercept": m.intercept, "slope": m.weights[0],
            "intercept_se": m.extra["intercept_se"], "slope_se": m.std_errors[0],
            "n": n, "log_likelihood": ll, "aic": 4.0 - 2.0 * ll}
