"""Prepare a document corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns the documents it keeps, in the columns it got; the last returns
their subword pieces.  ``run`` applies all of them to the table ``documents``
of a folder and writes every stage's result before the next one reads it, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm import benchmark_leaks, language, pieces, secret_scan, similar_sets
from spamsift.session import scratch_path
from spamsift.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in which no language is found; correct `lang` to what the text says."""
    found = language.identify(docs, language.fit(docs))
    kept = found.where(language.is_known(F.col("lang_pred")) & (F.col("score") >= 0.5))
    return kept.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return similar_sets.keep_first(docs, similar_sets.join_similar(docs)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    # A document without an id is told by its text.
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.xxhash64("text")))
    leaks = benchmark_leaks.find_leaks(keyed, read_table(spark, data_dir, "benchmark"), doc_id="_key")
    return benchmark_leaks.drop_leaks(keyed, leaks, "_key").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets, also encoded ones, in the texts; every document stays."""
    found = secret_scan.scan(docs)
    text = secret_scan.redact(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Subword pieces of every document."""
    return pieces.encode_texts(docs, pieces.load(pieces.model_path()), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language identification", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
