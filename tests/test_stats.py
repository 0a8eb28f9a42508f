"""Dashboard statistics on hand-built values, and the approximate ones
against exact answers."""

import os

import numpy as np
import pyarrow.parquet as pq

from spamsift.operators import stats
from spamsift.plans import dashboard


def scored(spark, words, score=0.9):
    rows = [(i, w, w, score, f"u{i % 3}") for i, w in enumerate(words)]
    return spark.createDataFrame(rows, "id BIGINT, num_words INT, num_tweets BIGINT, is_polluter DOUBLE, "
                                       "user_id STRING").withColumn("num_mentions", stats.F.lit(1)) \
        .withColumn("num_hashtags", stats.F.lit(None).cast("bigint"))


def test_summary_quartiles(spark):
    out = {r.measure: r for r in stats.cohort_summary(scored(spark, [1, 2, 3, 4, 5, 20])).collect()}
    r = out["num_words"]
    assert (r.min, r.q1, r.median, r.q3, r.max) == (1, 2.25, 3.5, 4.75, 20)
    assert abs(r.mean - 35 / 6) < 1e-12
    assert "num_hashtags" not in out


def test_boxplot_tukey(spark):
    r = {x.measure: x for x in stats.cohort_boxplot(scored(spark, [1, 2, 3, 4, 5, 20])).collect()}["num_words"]
    assert (r.lower_hinge, r.median, r.upper_hinge) == (2, 3.5, 5)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1, 5, 1)
    odd = {x.measure: x for x in stats.cohort_boxplot(scored(spark, [1, 2, 3, 4, 5])).collect()}["num_words"]
    assert (odd.lower_hinge, odd.median, odd.upper_hinge) == (2, 3, 4)


def test_histogram_edges_go_to_lower_bin(spark):
    out = [r for r in stats.cohort_histogram(scored(spark, [0, 10, 20, 30]), {"num_words": 3}).collect()]
    bins = sorted((r.bin_low, r.bin_high, r.rows) for r in out)
    assert bins == [(0, 10, 2), (10, 20, 1), (20, 30, 1)]
    small = sorted((r.bin_low, r.bin_high, r.rows) for r in stats.cohort_histogram(
        scored(spark, [0, 1, 3]), {"num_words": 30}).collect())
    assert len(small) == 30 and small[0] == (0.0, 0.1, 1) and sum(b[2] for b in small) == 3
    assert (0.9, 1.0, 1) in [(round(a, 9), round(b, 9), n) for a, b, n in small]


def test_null_scores_are_in_no_cohort(spark):
    df = spark.createDataFrame([(0.85,), (0.86,), (None,)], "is_polluter DOUBLE")
    assert sorted(map(tuple, stats.cohort_counts(df).collect())) == [(0, 1), (1, 1)]


def test_approximate_quantiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    sp = pq.read_table(os.path.join(data_dir, "scored_posts.parquet")).to_pandas()
    sp = sp[sp.is_polluter.notna()]
    sp["cohort"] = (sp.is_polluter > 0.85).astype(int)
    got = dashboard.cohort_quantiles_approx(spark, data_dir).collect()
    assert len(got) == 2 * 2 * 9
    for r in got:
        v = np.sort(sp[sp.cohort == r.cohort][r.measure].dropna().to_numpy(dtype=float))
        n = len(v)
        lo = np.searchsorted(v, r.value, "left") + 1
        hi = np.searchsorted(v, r.value, "right")
        assert lo <= hi, "value must occur in the data"
        target = r.p * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n


def test_approximate_distinct_posters(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    sp = pq.read_table(os.path.join(data_dir, "scored_posts.parquet")).to_pandas()
    sp = sp[sp.is_polluter.notna()]
    exact = sp.groupby(sp.is_polluter > 0.85).user_id.nunique()
    for r in dashboard.distinct_posters_approx(spark, data_dir).collect():
        e = exact[bool(r.cohort)]
        assert abs(r.posters - e) <= 0.05 * e


def test_running_counts_span_partitions(spark):
    rows = [("a", v, c) for v, c in [(1.0, 2), (2.0, 1), (5.0, 3), (7.0, 1), (9.0, 4)]] + [("b", 3.0, 5)]
    df = spark.createDataFrame(rows, "g STRING, value DOUBLE, cnt BIGINT")
    got = sorted((r.g, r.value, r.lo, r.hi) for r in stats.running_counts(df, ["g"], partitions=4).collect())
    assert got == [("a", 1.0, 1, 2), ("a", 2.0, 3, 3), ("a", 5.0, 4, 6), ("a", 7.0, 7, 7),
                   ("a", 9.0, 8, 11), ("b", 3.0, 1, 5)]
