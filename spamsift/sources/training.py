"""Labelled training files: post CSVs with a header and profile TSVs.

Both are read by position against explicit schemas (never inferred).  Post
CSVs may hold commas, doubled quotes and newlines inside quoted fields, so
they are parsed in multi-line mode; records that do not parse are kept out
of the rows and returned, with their file and raw text, for quarantine.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.schemas import PROFILE_DDL, TRAINING_DDL, schema

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"
# Unquoted empty fields read as null and quoted empty fields ("") as ''.  The
# CSV parser hands back this marker only for unquoted empty fields, so it
# must be a character that never occurs in the files.
NULL_MARKER = "\u0000"


def read_training(spark: SparkSession, files: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Read labelled-post CSVs; ``files`` maps each path to its label.

    Returns ``(rows, quarantine)``: parsed rows with ``label`` and the
    unparseable records as ``(file, raw)``.
    """
    s = schema(TRAINING_DDL + f", {CORRUPT} STRING")
    rows, bad = None, None
    for path, label in files.items():
        df = (spark.read.schema(s).option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
              .option("nullValue", NULL_MARKER)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("columnNameOfCorruptRecord", CORRUPT).csv(path)
              .withColumn("label", F.lit(label).cast("int"))
              .withColumn("file", F.input_file_name()))
        # Spark refuses to scan raw CSV for the corrupt-record column alone;
        # the parsed records are persisted once and serve both outputs.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        good = df.filter(F.col(CORRUPT).isNull()).drop(CORRUPT, "file")
        broken = df.filter(F.col(CORRUPT).isNotNull()).select("file", F.col(CORRUPT).alias("raw"))
        rows = good if rows is None else rows.unionByName(good)
        bad = broken if bad is None else bad.unionByName(broken)
    return rows, bad


def quarantine(bad: DataFrame, path: str) -> int:
    """Write unparseable records to ``path`` and report how many there were."""
    bad.write.mode("append").parquet(path)
    n = bad.sparkSession.read.parquet(path).count()
    log.warning("%d unparseable training records quarantined under %s", n, path)
    return n


def read_profiles(spark: SparkSession, files: dict[str, int]) -> DataFrame:
    """Read headerless tab-separated profiles; ``files`` maps each path to
    its cohort (1 polluters, 0 legitimate).  Empty fields read as null."""
    out = None
    for path, cohort in files.items():
        df = (spark.read.schema(schema(PROFILE_DDL)).option("sep", "\t").option("header", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path).withColumn("cohort", F.lit(cohort).cast("int")))
        out = df if out is None else out.unionByName(df)
    return out
