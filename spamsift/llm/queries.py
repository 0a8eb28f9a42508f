"""The operators applied to the whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document,
conversation or record, with production parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm import benchmark_leaks, language, pieces, quality, repeats, secret_scan, similar_sets
from spamsift.sources.tables import read_table


def _spans(column: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain ones and all spans."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    counts = [F.expr(f"cast(size(filter(plain_secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(_spans("plain_secrets"), 256).alias("base_sha256"), _spans("secrets").alias("spans"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword pieces of every document, and whether decoding them restores its text."""
    vocabulary = pieces.load(pieces.model_path())
    return pieces.encode_texts(read_table(spark, data_dir, "documents"), vocabulary, keep=["doc_id"])


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and how much of it."""
    return benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % similarity of their runs of four words."""
    return similar_sets.join_similar(read_table(spark, data_dir, "documents"), width=4, percent=85)


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that also stand elsewhere."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
