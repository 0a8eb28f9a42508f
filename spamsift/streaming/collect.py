"""Collecting client-stream lines into one folder and file per five-minute batch.

Batches are epoch-aligned intervals of arrival time.  A batch may arrive spread
over several micro-batches, so it is written whole once it has closed: when a
later batch has begun or the input has ended.  Until then its lines are kept in
the state folder, in two slots that micro-batches overwrite in turn, so a job that
runs for months keeps no more than its open batch.  Should lines of a written
batch still turn up, its file is replaced by the complete one.  The result is thus
the same however the stream is cut.

A file holds JSON lines with ``line_id`` and ``value``, so any value can be read
back, line breaks included.  What a micro-batch costs depends on its own lines
only; the log of written batches (one row each) is read when a job starts and
when it reports.
"""

from __future__ import annotations

import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions.times import interval_start, utc_date
from spamsift.streaming.sink import replace_batch, with_trigger

CLIENT = "client"
BATCH_SECONDS = 300

LINES = "line_id BIGINT, value STRING, batch BIGINT"
WRITTEN = "batch BIGINT, lines BIGINT, batch_id BIGINT"


def batch_rows(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Client lines with ``batch``, the epoch second at which their batch starts."""
    start = F.unix_seconds(interval_start("arrived_at", seconds))
    return lines.filter(F.col("channel") == CLIENT).select("line_id", "value", start.alias("batch"))


def _day_folder(batch) -> F.Column:
    return F.date_format(utc_date(F.timestamp_seconds(batch)), "yyyy-MM-dd")


def read_collected(spark: SparkSession, root: str, batches: list[int] | None = None) -> DataFrame:
    """Collected lines ``(line_id, value, batch)``; with ``batches`` only theirs,
    without listing any other folder."""
    paths = [root]
    if batches is not None:
        days = spark.createDataFrame([(b,) for b in batches], "batch BIGINT").select("batch", _day_folder("batch").alias("day"))
        paths = [f"{root}/day_folder={r.day}/batch={r.batch}" for r in days.collect()]
    return (spark.read.schema(f"{LINES}, day_folder STRING").option("basePath", root).json(paths)
                 .select("line_id", "value", "batch"))


class _Collector:
    """foreachBatch handler that writes the batches that have closed."""

    def __init__(self, spark: SparkSession, root: str, state: str, target: int | None, seconds: int):
        self.spark, self.root, self.state, self.target, self.seconds = spark, root, state, target, seconds
        self.log = f"{state}/written"
        self.reached = threading.Event()
        # An empty append creates the folder and leaves one that exists as it is.
        spark.createDataFrame([], WRITTEN).write.mode("append").partitionBy("batch_id").parquet(self.log)
        self.last = self._resume()

    def written_batches(self, before: int | None = None) -> DataFrame:
        """``(batch, lines)`` of each written batch, as last written."""
        log = self.spark.read.schema(WRITTEN).parquet(self.log)
        if before is not None:
            log = log.filter(F.col("batch_id") < before)
        return log.filter("batch is not null").groupBy("batch").agg(F.max_by("lines", "batch_id").alias("lines"))

    def _resume(self, before: int | None = None) -> int:
        """Take up the log as it was before a step; returns the last micro-batch in it."""
        known = self.written_batches(before).agg(F.max("batch"), F.sum("lines")).first()
        self.closed, self.total = known[0], known[1] or 0
        if self.target is not None and self.total > self.target:
            self.reached.set()
        return (self.spark.read.schema(WRITTEN).parquet(self.log).agg(F.max("batch_id")).first()[0] or 0) // 2

    def _open_lines(self, micro_batch: int) -> DataFrame | None:
        """Lines of the batch that was open after a micro-batch."""
        try:
            kept = self.spark.read.schema(LINES).parquet(f"{self.state}/open-{micro_batch % 2}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return kept if self.closed is None else kept.filter(F.col("batch") > self.closed)

    def __call__(self, lines: DataFrame, micro_batch: int) -> None:
        if micro_batch <= self.last:  # a replay: what it wrote before doesn't count
            self._resume(before=2 * micro_batch)
        self.last = micro_batch
        rows = batch_rows(lines, self.seconds)
        kept = self._open_lines(micro_batch - 1) if micro_batch else None
        rows = (rows if kept is None else rows.unionByName(kept)).persist()
        try:
            self._write_closed(rows, 2 * micro_batch)
            still_open = rows if self.closed is None else rows.filter(F.col("batch") > self.closed)
            still_open.write.mode("overwrite").parquet(f"{self.state}/open-{micro_batch % 2}")
        finally:
            rows.unpersist()

    def finish(self) -> None:
        """Write what is still open once the input has ended."""
        kept = self._open_lines(self.last)
        if kept is not None:
            self._write_closed(kept, 2 * self.last + 1, ended=True)

    def _write_closed(self, rows: DataFrame, step: int, ended: bool = False) -> None:
        """Write the closed batches among ``rows`` in time order, up to the target."""
        arrived = rows.groupBy("batch").agg(F.count(F.lit(1)).alias("lines")).orderBy("batch").collect()
        late = [r for r in arrived if self.closed is not None and r.batch <= self.closed]
        if late:
            rows, before = self._complete(rows, [r.batch for r in late], step)
            arrived = [Row(batch=r.batch, lines=r.lines + before.get(r.batch, 0)) for r in arrived]
            self.total -= sum(before.values())
        due = arrived if ended or len(late) == len(arrived) else arrived[:-1]
        for at, r in enumerate(due):
            self.total += r.lines
            if self.target is not None and self.total > self.target and at + 1 >= len(late):
                due = due[: at + 1]
                break
        if due:
            self._write(rows.filter(F.col("batch") <= due[-1].batch))
            self.closed = max(due[-1].batch, self.closed or due[-1].batch)
        if due or not ended:  # a row without a batch says that the micro-batch closed none
            entries = [(r.batch, r.lines) for r in due] or [(None, 0)]
            replace_batch(self.spark.createDataFrame(entries, "batch BIGINT, lines BIGINT").coalesce(1), step, self.log)
        if self.target is not None and self.total > self.target:
            self.reached.set()  # told only now, since the stream is stopped on it

    def _complete(self, rows: DataFrame, batches: list[int], step: int) -> tuple[DataFrame, dict[int, int]]:
        """Add the lines that written batches already hold, and count them.

        They are copied first: were the job lost while it replaces a file, the
        replay would find them there.
        """
        copy = f"{self.state}/late/step={step}"
        try:
            old = self.spark.read.schema(LINES).parquet(copy)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            known = self.written_batches(step).filter(F.col("batch").isin(batches)).select("batch").collect()
            if not known:
                return rows, {}
            read_collected(self.spark, self.root, [r.batch for r in known]).coalesce(1).write.parquet(copy)
            old = self.spark.read.schema(LINES).parquet(copy)
        return rows.unionByName(old), {r["batch"]: r["count"] for r in old.groupBy("batch").count().collect()}

    def _write(self, rows: DataFrame) -> None:
        # An explicit count of tasks keeps adaptive execution from merging small
        # batches into one writing task.
        writers = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.spark.sparkContext.defaultParallelism)
        (rows.withColumn("day_folder", _day_folder("batch")).repartition(writers, "batch")
             .sortWithinPartitions("day_folder", "batch", "line_id")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day_folder", "batch").json(self.root))


def collect_batches(spark: SparkSession, lines: DataFrame, root: str, state: str,
                    target: int | None = None, seconds: int = BATCH_SECONDS, available_now: bool = True,
                    processing_time: str = "300 seconds") -> DataFrame:
    """Collect ``lines`` under ``root`` until the input ends or, with a
    ``target``, until the running total of lines first exceeds it.

    ``state`` keeps the stream's position, the open batch and the log of written
    batches; starting again with it resumes the job.  Returns the written batches
    ``(batch_start, day, lines, running_total)``.  Without ``available_now`` the
    input never ends: the job runs until it is stopped or reaches its target.
    """
    collector = _Collector(spark, root, state, target, seconds)
    if not collector.reached.is_set():
        writer = lines.writeStream.foreachBatch(collector).option("checkpointLocation", f"{state}/checkpoint")
        query = with_trigger(writer, available_now, processing_time).start()
        try:
            while query.isActive and not collector.reached.is_set():
                query.awaitTermination(1)
        finally:
            if query.isActive:
                query.stop()
        if query.exception() is not None:
            raise query.exception()
        if available_now and not collector.reached.is_set():
            collector.finish()
    start = F.timestamp_seconds("batch")
    # One row per five minutes: small enough to be summed up in one task.
    total = F.sum("lines").over(Window.orderBy("batch"))
    return collector.written_batches().select(
        start.alias("batch_start"), F.date_format(utc_date(start), "yyyy/MM/dd").alias("day"),
        "lines", total.alias("running_total"))
