"""Streaming jobs: the same result in one micro-batch or many, and a restart
from the checkpoint neither loses nor repeats output."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from spamsift.operators.keywords import track_keywords
from spamsift.streaming import collect, landing


def split_stream(spark, data_root, tmp_path, parts=3):
    """The stream table cut into ``parts`` files by line id, in arrival order."""
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "stream_lines.parquet"))
    ids = sorted(r.line_id for r in lines.select("line_id").collect())
    cuts = [ids[len(ids) * i // parts] for i in range(parts)] + [ids[-1] + 1]
    src = tmp_path / "src"
    for i in range(parts):
        (lines.filter((F.col("line_id") >= cuts[i]) & (F.col("line_id") < cuts[i + 1])).coalesce(1)
              .write.parquet(str(src / f"part{i}")))
    return lines, src


def file_stream(spark, src, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src) + "/*")


def test_landing_many_batches_and_restart(spark, data_root, tmp_path):
    lines, src = split_stream(spark, data_root, tmp_path)
    root, ckpt = str(tmp_path / "land"), str(tmp_path / "ckpt")
    landing.start_landing(file_stream(spark, src, lines.schema), root, ckpt).awaitTermination()
    first = landing.read_landed(spark, root)
    landing.start_landing(file_stream(spark, src, lines.schema), root, ckpt).awaitTermination()
    again = landing.read_landed(spark, root)
    want = landing.landing_rows(lines).select("line_id", "day", "value")
    for got in (first, again):
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    days = {p.split("=")[1] for p in os.listdir(root) if p.startswith("day_folder=")}
    assert days == {r.day.replace("/", "-") for r in want.select("day").distinct().collect()}


def _client_lines(spark, sizes):
    base = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
    rows, n = [], 0
    for b, size in enumerate(sizes):
        for _ in range(size):
            rows.append((n, base + dt.timedelta(seconds=300 * b + 7), "client", f'{{"id": {n}}}'))
            n += 1
    return spark.createDataFrame(rows, "line_id BIGINT, arrived_at TIMESTAMP, channel STRING, value STRING")


def _cut(lines, src, sizes):
    """Write ``lines`` as consecutive files of the given sizes."""
    start = 0
    for i, size in enumerate(sizes):
        (lines.filter((F.col("line_id") >= start) & (F.col("line_id") < start + size)).coalesce(1)
              .write.parquet(str(src / f"part{i}")))
        start += size


def _files_by_batch(root):
    """Values of each written file, by batch folder."""
    found = {}
    for folder, _, files in os.walk(root):
        for name in files:
            if name.startswith("part-"):
                with open(os.path.join(folder, name), encoding="utf-8") as f:
                    found.setdefault(os.path.basename(folder), []).append([json.loads(line)["value"] for line in f])
    return found


@pytest.mark.parametrize("cuts", [[18], [2, 6, 3, 7], [1] * 18])
def test_batches_are_written_whole_however_the_stream_is_cut(spark, tmp_path, cuts):
    lines = _client_lines(spark, [5, 0, 6, 7])
    _cut(lines, tmp_path / "src", cuts)
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    for _ in range(2):  # the second run finds nothing new
        got = collect.collect_batches(spark, file_stream(spark, tmp_path / "src", lines.schema), out, state)
        assert sorted((r.lines, r.running_total) for r in got.collect()) == [(5, 5), (6, 11), (7, 18)]
        files = _files_by_batch(out)
        assert all(len(f) == 1 for f in files.values())
        assert [json.loads(v)["id"] for name in sorted(files) for v in files[name][0]] == list(range(18))


@pytest.mark.parametrize("cuts", [[20], [7, 6, 7]])
def test_collecting_stops_after_the_batch_that_crosses_the_target(spark, tmp_path, cuts):
    lines = _client_lines(spark, [5, 0, 5, 5, 5])
    _cut(lines, tmp_path / "src", cuts)
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    for _ in range(2):
        got = collect.collect_batches(spark, file_stream(spark, tmp_path / "src", lines.schema), out, state, target=10)
        assert sorted((r.lines, r.running_total) for r in got.collect()) == [(5, 5), (5, 10), (5, 15)]
        assert spark.read.text(out).count() == 15


def test_a_batch_that_grows_after_the_input_ended_is_completed(spark, tmp_path):
    lines = _client_lines(spark, [4, 6])
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    _cut(lines, tmp_path / "src", [7])
    collect.collect_batches(spark, file_stream(spark, tmp_path / "src", lines.schema), out, state)
    lines.filter("line_id >= 7").coalesce(1).write.parquet(str(tmp_path / "src" / "later"))
    got = collect.collect_batches(spark, file_stream(spark, tmp_path / "src", lines.schema), out, state)
    assert sorted(r.lines for r in got.collect()) == [4, 6]
    assert sorted(len(f[0]) for f in _files_by_batch(out).values()) == [4, 6]


def test_collected_values_come_back_whole_and_closed_batches_leave_the_state(spark, tmp_path):
    # Made-up values: line breaks of all kinds inside.
    lines = _client_lines(spark, [3, 3, 3, 3]).withColumn("value", F.concat("value", F.lit("\nb\r\nc\u2028"), F.col("line_id")))
    _cut(lines, tmp_path / "src", [3, 3, 2, 4])
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    collect.collect_batches(spark, file_stream(spark, tmp_path / "src", lines.schema), out, state)
    want = {(r.line_id, r.value) for r in lines.collect()}
    assert {(r.line_id, r.value) for r in collect.read_collected(spark, out).collect()} == want
    kept = [spark.read.parquet(f"{state}/open-{k}") for k in (0, 1)]
    assert [len({r.batch for r in k.collect()}) for k in kept] == [1, 1]


def test_a_replayed_micro_batch_writes_the_same(spark, tmp_path):
    lines = _client_lines(spark, [4, 4, 4])
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    parts = [lines.filter(c) for c in ("line_id < 6", "line_id in (6, 7, 8, 9)", "line_id >= 10")]
    collector = collect._Collector(spark, out, state, None, 300)
    for k in (0, 1):
        collector(parts[k], k)
    late = _client_lines(spark, [1]).withColumn("line_id", F.lit(99).cast("bigint"))
    for _ in range(2):  # the job is lost before the stream notes the micro-batch, and starts again
        collector = collect._Collector(spark, out, state, None, 300)
        collector(parts[2].union(late), 2)
    collector.finish()
    assert sorted((r.batch % 900, r.lines) for r in collector.written_batches().collect()) == [(0, 5), (300, 4), (600, 4)]
    assert sorted(r.line_id for r in collect.read_collected(spark, out).collect()) == [*range(12), 99]


def test_landing_rolls_files_at_the_line_cap(spark, data_root, tmp_path):
    lines, src = split_stream(spark, data_root, tmp_path, parts=1)
    root = str(tmp_path / "land")
    landing.start_landing(file_stream(spark, src, lines.schema), root, str(tmp_path / "ckpt"),
                          max_records_per_file=5).awaitTermination()
    sizes = []
    for folder, _, files in os.walk(root):
        for f in files:
            if f.startswith("part-") and not f.endswith(".crc"):
                with open(os.path.join(folder, f), encoding="utf-8") as fh:
                    sizes.append(sum(1 for _ in fh))
    assert sizes and max(sizes) <= 5
    assert sum(sizes) == lines.filter(F.col("channel") == "agent").count()
