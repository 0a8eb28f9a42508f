"""The append-only scored history: sequential ids, per-run index, run time.

New rows get ids continuing from the history's largest id, consecutive over
runs (one run per day, days ascending) and ordered by numeric post id within
a run.  Dense numbering is done without a global window: rows are
range-partitioned and sorted on (day, post id) and checkpointed, so their
partitioning is fixed; per-(partition, day) counts - a table of about
partitions + days rows - give every partition its starting id, index and
local position; each row's id is then its starting id plus its position in
the partition, all as column expressions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.schemas import SCORED_COLUMNS


def first_day_rows(rows: DataFrame) -> DataFrame:
    """Rows of each post id on the earliest day it appears."""
    first = F.min("day").over(Window.partitionBy("tweet_id"))
    return rows.withColumn("_first", first).filter(F.col("day") == F.col("_first")).drop("_first")


def number_runs(spark: SparkSession, rows: DataFrame, start_id: int,
                partitions: int | None = None) -> DataFrame:
    """Adds ``id`` (from ``start_id``) and ``index`` (0-based within a day)."""
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col("tweet_id").try_cast("decimal(38,0)")
    ordered = (rows.withColumn("_key", key)
                   .repartitionByRange(partitions, "day", "_key", "tweet_id")
                   .sortWithinPartitions("day", "_key", "tweet_id")
                   .checkpoint())
    pos = F.monotonically_increasing_id()
    placed = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", pos - (F.col("_pid").cast("bigint") * F.lit(1 << 33)))
    counts = sorted((r["_pid"], r["day"], r["n"], r["first"]) for r in placed.groupBy("_pid", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("_local").alias("first")).collect())
    counts.sort(key=lambda t: (t[1], t[0]))
    offsets, next_id, day_seen = [], start_id, {}
    for pid, day, n, first in counts:
        index_start = day_seen.get(day, 0)
        offsets.append((pid, day, next_id - first, index_start - first))
        day_seen[day] = index_start + n
        next_id += n
    table = spark.createDataFrame(offsets, "_pid INT, day DATE, _id_shift BIGINT, _index_shift BIGINT")
    return (placed.join(F.broadcast(table), ["_pid", "day"])
                  .withColumn("id", F.col("_local") + F.col("_id_shift"))
                  .withColumn("index", (F.col("_local") + F.col("_index_shift")).cast("int"))
                  .drop("_pid", "_local", "_id_shift", "_index_shift", "_key"))


def read_history(spark: SparkSession, out: str) -> DataFrame | None:
    """Rows that earlier runs appended to the folder ``out``; None before the first."""
    try:
        return spark.read.parquet(out)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_scored(spark: SparkSession, scored: DataFrame, history: DataFrame, out: str,
                  run_ts, partitions: int | None = None) -> DataFrame:
    """Append scored attribute rows not yet in ``history`` to the Parquet
    folder ``out``; returns the appended rows.  Existing rows are never
    rewritten and a re-run appends nothing."""
    fresh = first_day_rows(scored).join(history.select("tweet_id").distinct(), "tweet_id", "left_anti")
    start = (history.agg(F.max("id")).first()[0] or 0) + 1
    numbered = number_runs(spark, fresh, start, partitions).withColumn(
        "row_created", F.lit(run_ts).cast("timestamp"))
    numbered.select(*SCORED_COLUMNS).write.mode("append").parquet(out)
    # Every id of this run is at least ``start`` and every earlier id below it.
    return spark.read.parquet(out).filter(F.col("id") >= start).select(*SCORED_COLUMNS)
