"""Landing raw agent lines into day folders, exactly as received.

The landing uses Spark's file sink, which commits each micro-batch's files
atomically in its metadata log, so a restart neither loses nor repeats lines.
Every landed JSON line holds one received line as a string, ``value``, beside
its ``line_id``.  Lines are partitioned by the UTC day they arrived (one folder
per day) and files roll at ``max_records_per_file`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spamsift.functions.times import day_path, utc_date

AGENT = "agent"


def landing_rows(lines: DataFrame, channel: str = AGENT) -> DataFrame:
    """Lines of one channel with their UTC arrival ``day`` (yyyy/MM/dd)."""
    return (lines.filter(F.col("channel") == channel)
                 .select("line_id", "value", day_path("arrived_at").alias("day"),
                         F.date_format(utc_date("arrived_at"), "yyyy-MM-dd").alias("day_folder")))


def start_landing(lines: DataFrame, root: str, checkpoint: str,
                  max_records_per_file: int = 10_000, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start landing the agent channel of ``lines`` under ``root``."""
    writer = (landing_rows(lines).select("line_id", "value", "day_folder")
              .writeStream.format("json")
              .option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_records_per_file)
              .partitionBy("day_folder"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "300 seconds")
    return writer.start(root)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Committed landed lines: ``(line_id, day, value)`` with day as yyyy/MM/dd."""
    landed = spark.read.schema("line_id BIGINT, value STRING, day_folder STRING").json(root)
    return landed.select("line_id", F.regexp_replace("day_folder", "-", "/").alias("day"), "value")
