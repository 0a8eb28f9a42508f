"""The command-line runner."""

import os

from spamsift.__main__ import JOBS, main


def test_list_and_run(spark, data_root, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert "suspicious_links" in capsys.readouterr().out
    out = str(tmp_path / "counts")
    assert main(["cohort_counts", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 2
    assert len(JOBS) >= 60
