"""Repeatable samples, splits and previews.

Randomness comes from :func:`spamsift.functions.hashing.uniform`, a pure
function of a seed and a row key, so a sample does not change when a
partition is recomputed after an executor is lost, and any engine with md5
can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions.hashing import uniform


def sample_by_id(spark: SparkSession, df: DataFrame, draws: int = 100_000,
                 limit: int | None = 100_000, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Draw ids ``1 + floor(u(seed, i) * max(id))`` for i = 1..draws (with
    replacement), keep the distinct ones that exist, each row once, then at
    most ``limit`` rows, smallest ids first."""
    max_id = df.agg(F.max(id_col)).first()[0]
    if max_id is None:
        return df.limit(0)
    drawn = (spark.range(1, draws + 1)
             .select((F.lit(1) + F.floor(uniform(seed, "id", 15) * F.lit(float(max_id))))
                     .cast("bigint").alias(id_col))
             .distinct())
    picked = df.join(drawn, id_col, "left_semi")
    if limit is not None:
        picked = picked.orderBy(id_col).limit(limit)
    return picked


def sample_exact(df: DataFrame, n: int = 10_000, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Exactly ``n`` rows: those with the smallest ``u(seed, id)``, ties by id.
    Fails when the table has fewer than ``n`` rows.

    The values are spread evenly, so a threshold that lets a little more than
    ``n`` rows through follows from the number of rows.  Only those are sorted;
    should they be too few, as with ids that repeat, all rows are."""
    total = df.count()
    if total < n:
        raise ValueError(f"cannot sample {n} rows from a table of {total}")
    drawn = df.withColumn("_u", uniform(seed, id_col, 15))
    few = drawn.filter(F.col("_u") < (n + 6 * n**0.5 + 10) / max(total, 1))
    if few.count() >= n:
        drawn = few
    return drawn.orderBy("_u", id_col).limit(n).drop("_u")


def sample_bernoulli(df: DataFrame, fraction: float = 0.1, seed: int = 42,
                     id_col: str = "id") -> DataFrame:
    """Keep each row independently when ``u(seed, id) < fraction``."""
    return df.filter(uniform(seed, id_col, 15) < F.lit(fraction))


def split_labels(df: DataFrame, train_fraction: float = 0.7, seed: int = 42,
                 key: str = "tweet_id") -> DataFrame:
    """Adds ``split``: 'train' when ``u(seed, key) < train_fraction`` (8 hex
    digits), else 'test'.  Rows with the same key fall together."""
    return df.withColumn("split", F.when(uniform(seed, key, 8) < F.lit(train_fraction),
                                         F.lit("train")).otherwise(F.lit("test")))


def latest_rows(df: DataFrame, n: int = 1, order_col: str = "created_ts",
                id_col: str = "id") -> DataFrame:
    """The ``n`` newest rows (nulls last), ties broken by the larger id."""
    return df.orderBy(F.col(order_col).desc_nulls_last(), F.col(id_col).desc()).limit(n)
