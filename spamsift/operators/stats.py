"""Statistics that compare polluters with legitimate users.

A row's cohort is 1 when its score is strictly above the threshold (0.85),
0 at or below it; rows without a score are in neither cohort.

Exact order statistics are computed from value counts: each measure is first
reduced to ``(cohort, measure, value, count)`` with map-side partial
aggregation, so the work after the shuffle grows with the number of distinct
values, not with rows, and a hot account or a hot value never concentrates
raw rows in one task.  Rank ranges come from prefix sums over the
range-partitioned counts (:func:`running_counts`), so even a measure with many
distinct values is spread over all tasks.  Values at given ranks are then
found by a join with the few target ranks, whose table has one row per
(cohort, measure, rank) and is therefore broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.85


def with_cohort(df: DataFrame, score: str = "is_polluter", threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``cohort`` and drops rows with a null score."""
    return (df.filter(F.col(score).isNotNull())
              .withColumn("cohort", (F.col(score) > F.lit(threshold)).cast("int")))


def cohort_counts(df: DataFrame) -> DataFrame:
    """Rows (not accounts) per cohort."""
    return with_cohort(df).groupBy("cohort").agg(F.count(F.lit(1)).alias("rows"))


def long_values(df: DataFrame, measures: list[str], group: str = "cohort") -> DataFrame:
    """Unpivot measures into ``(group, measure, value)``; nulls dropped."""
    stacked = df.select(group, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("mv"))
    return stacked.select(group, "mv.measure", "mv.value").filter(F.col("value").isNotNull())


def running_counts(counts: DataFrame, keys: list[str], value: str = "value",
                   count: str = "cnt", partitions: int | None = None) -> DataFrame:
    """Adds ``hi``, the number of rows with a value up to this one within its
    key group, and ``lo`` = ``hi - cnt + 1``: the 1-based rank range of the value.

    The counts are range-partitioned on (keys, value) and checkpointed, so a
    group may span several partitions and no task holds more than one range.
    One total per (partition, group) - a table of about partitions + groups
    rows - gives each partition's starting offset; the running sum inside a
    partition is a window over that partition's slice only.
    """
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (counts.repartitionByRange(n, *keys, value)
                     .withColumn("_pid", F.spark_partition_id())
                     .checkpoint())
    totals = ordered.groupBy("_pid", *keys).agg(F.sum(count).alias("_t")).collect()
    running, offsets = {}, []
    for r in sorted(totals, key=lambda r: r["_pid"]):
        k = tuple(r[c] for c in keys)
        offsets.append((r["_pid"], *k, running.get(k, 0)))
        running[k] = running.get(k, 0) + r["_t"]
    schema = ", ".join(["_pid INT"] + [f"{c} {t}" for c, t in counts.select(*keys).dtypes] + ["_off BIGINT"])
    offset_table = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ordered.join(F.broadcast(offset_table), ["_pid", *keys])
                   .withColumn("hi", F.sum(count).over(w) + F.col("_off"))
                   .withColumn("lo", F.col("hi") - F.col(count) + 1)
                   .drop("_pid", "_off"))


def value_counts(df: DataFrame, measures: list[str], group: str = "cohort") -> DataFrame:
    """``(group, measure, value, cnt)`` with running rank bounds ``lo``..``hi``."""
    counts = (long_values(df, measures, group)
              .groupBy(group, "measure", "value").agg(F.count(F.lit(1)).alias("cnt")))
    return running_counts(counts, [group, "measure"])


def group_sizes(vc: DataFrame, group: str = "cohort") -> DataFrame:
    """Per (group, measure): value count, min, max and mean from value counts."""
    return vc.groupBy(group, "measure").agg(
        F.sum("cnt").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"))


def _value_at(vc: DataFrame, targets: DataFrame, rank: str, out: str,
              group: str = "cohort") -> DataFrame:
    """Adds ``out``: the value at 1-based rank ``targets[rank]`` in sorted order.

    ``targets`` has a handful of rows per (group, measure), so it is
    broadcast and each value-count row is probed against its rank range.
    """
    v = vc.select(F.col(group).alias("_g"), F.col("measure").alias("_m"), "lo", "hi",
                  F.col("value").alias(out))
    cond = ((F.col(group) == F.col("_g")) & (F.col("measure") == F.col("_m"))
            & (F.col(rank) >= F.col("lo")) & (F.col(rank) <= F.col("hi")))
    return F.broadcast(targets).join(v, cond).drop("_g", "_m", "lo", "hi")


def _interpolated(vc: DataFrame, sizes: DataFrame, positions: dict[str, Column],
                  group: str = "cohort") -> DataFrame:
    """Values at fractional 1-based positions, interpolating linearly between
    the neighbouring ranks.  ``positions`` maps an output name to an
    expression of ``n``; returns one row per (group, measure)."""
    targets = None
    for name, pos in positions.items():
        t = sizes.select(group, "measure", F.lit(name).alias("name"), pos.alias("pos"))
        targets = t if targets is None else targets.unionByName(t)
    targets = targets.select(group, "measure", "name", F.floor("pos").alias("r_lo"),
                             F.ceil("pos").alias("r_hi"),
                             (F.col("pos") - F.floor("pos")).alias("frac"))
    at = _value_at(vc, _value_at(vc, targets, "r_lo", "v_lo", group), "r_hi", "v_hi", group)
    at = at.withColumn("v", F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
    return at.groupBy(group, "measure").agg(
        *[F.max(F.when(F.col("name") == name, F.col("v"))).alias(name) for name in positions])


def quantile_position(p: float) -> Column:
    """1-based position of the p-quantile with linear interpolation."""
    return F.lit(1.0) + (F.col("n") - 1) * F.lit(p)


SUMMARY_MEASURES = ["num_words", "num_tweets", "num_mentions", "num_hashtags"]


def cohort_summary(df: DataFrame, measures: list[str] = SUMMARY_MEASURES) -> DataFrame:
    """Min, lower quartile, median, mean, upper quartile and max per cohort
    and measure; quartiles interpolate at position 1 + (n-1)p."""
    vc = value_counts(with_cohort(df), measures).checkpoint()
    sizes = group_sizes(vc)
    q = _interpolated(vc, sizes, {"q1": quantile_position(0.25), "median": quantile_position(0.5),
                                  "q3": quantile_position(0.75)})
    return (sizes.join(q, ["cohort", "measure"])
                 .select("cohort", "measure", "min", "q1", "median", "mean", "q3", "max"))


def cohort_boxplot(df: DataFrame, measures: list[str] = ("num_words", "num_tweets")) -> DataFrame:
    """Tukey box-plot statistics: hinges at rank floor((n+3)/2)/2 from each
    end, whiskers at the most extreme values within 1.5 hinge spreads, and
    the number of values beyond the whiskers."""
    vc = value_counts(with_cohort(df), list(measures)).checkpoint()
    sizes = group_sizes(vc)
    h = F.floor((F.col("n") + 3) / 2) / 2
    q = _interpolated(vc, sizes, {"lower_hinge": h, "median": quantile_position(0.5),
                                  "upper_hinge": F.col("n") + 1 - h})
    spread = F.col("upper_hinge") - F.col("lower_hinge")
    fences = q.select("cohort", "measure", "lower_hinge", "median", "upper_hinge",
                      (F.col("lower_hinge") - 1.5 * spread).alias("lf"),
                      (F.col("upper_hinge") + 1.5 * spread).alias("uf"))
    joined = vc.join(F.broadcast(fences), ["cohort", "measure"])
    whiskers = joined.groupBy("cohort", "measure").agg(
        F.min(F.when(F.col("value") >= F.col("lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("uf"), F.col("value"))).alias("upper_whisker"))
    counted = (vc.join(F.broadcast(whiskers), ["cohort", "measure"])
                 .groupBy("cohort", "measure").agg(F.sum(F.when(
                     (F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker")),
                     F.col("cnt")).otherwise(0)).cast("bigint").alias("outliers")))
    return (fences.join(whiskers, ["cohort", "measure"]).join(counted, ["cohort", "measure"])
                  .select("cohort", "measure", "lower_whisker", "lower_hinge", "median",
                          "upper_hinge", "upper_whisker", "outliers"))


HISTOGRAM_HINTS = {"num_words": 30, "num_mentions": 30, "num_hashtags": 30, "num_tweets": 600}


def _pretty_width(lo: Column, hi: Column, hint: Column) -> Column:
    """Bin width from the range and a break hint: (hi - lo) / hint written as
    m * 10^e, rounded up to 1, 2, 5 or 10 times 10^e (at m > 1.4, 2.8, 7)."""
    d = (hi - lo) / hint
    e = F.floor(F.log10(d))
    m = F.round(d / F.pow(F.lit(10.0), e), 9)  # 84 / 600 is 0.14 exactly, not a little more
    step = (F.when(m > 7, 10).when(m > 2.8, 5).when(m > 1.4, 2).otherwise(1))
    width = F.round(step * F.pow(F.lit(10.0), e), 12)
    return F.when(hi == lo, F.lit(1.0)).otherwise(width)


def cohort_histogram(df: DataFrame, hints: dict[str, int] = HISTOGRAM_HINTS) -> DataFrame:
    """Bin counts per cohort and measure, every bin listed (empty ones as 0).

    Bins are right-closed ``(low, high]`` with the lowest also including its
    low edge.  Bin indices are computed in exact decimal arithmetic so a
    value on an edge always falls in the lower bin.
    """
    measures = list(hints)
    vc = (long_values(with_cohort(df), measures)
          .groupBy("cohort", "measure", "value").agg(F.count(F.lit(1)).alias("cnt")))
    hint_rows = F.create_map(*[x for m in measures for x in (F.lit(m), F.lit(float(hints[m])))])
    dec = "decimal(38,12)"
    ranges = (vc.groupBy("cohort", "measure").agg(F.min("value").alias("a"), F.max("value").alias("b"))
                .withColumn("width", _pretty_width(F.col("a"), F.col("b"), hint_rows[F.col("measure")]))
                .withColumn("w", F.col("width").cast(dec))
                .withColumn("origin", F.floor(F.col("a").cast(dec) / F.col("w")) * F.col("w"))
                .withColumn("bins", F.greatest(F.ceil((F.col("b").cast(dec) - F.col("origin")) / F.col("w")),
                                               F.lit(1)).cast("int")))
    idx = F.greatest(F.ceil((F.col("value").cast(dec) - F.col("origin")) / F.col("w")), F.lit(1)).cast("int")
    binned = (vc.join(F.broadcast(ranges.select("cohort", "measure", "origin", "w")), ["cohort", "measure"])
                .groupBy("cohort", "measure", idx.alias("k")).agg(F.sum("cnt").alias("rows")))
    every = ranges.select("cohort", "measure", "origin", "w",
                          F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("k"))
    return (every.join(binned, ["cohort", "measure", "k"], "left")
                 .select("cohort", "measure",
                         (F.col("origin") + (F.col("k") - 1) * F.col("w")).cast("double").alias("bin_low"),
                         (F.col("origin") + F.col("k") * F.col("w")).cast("double").alias("bin_high"),
                         F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def cohort_bounds(df: DataFrame) -> DataFrame:
    """Shared dashboard axis ranges from the cohort summaries."""
    s = cohort_summary(df, ["num_words", "num_hashtags", "num_tweets"])
    return s.agg(
        F.max(F.when(F.col("measure") == "num_words", F.col("max"))).alias("max_words"),
        F.max(F.when(F.col("measure") == "num_hashtags", F.col("max"))).alias("max_hashtags"),
        F.max(F.when(F.col("measure") == "num_tweets", F.col("q3"))).alias("tweets_q3"),
        (F.max(F.when((F.col("measure") == "num_tweets") & (F.col("cohort") == 1), F.col("q3")))
         * 2).alias("polluter_tweets_q3_x2"))


def follow_regression(df: DataFrame, y: str, x: str, group: str = "cohort") -> DataFrame:
    """Per-group least squares ``y = intercept + slope * x`` with r2 and n;
    slope, intercept and r2 are null when x does not vary."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return rows.groupBy(group).agg(
        F.regr_slope(yd, xd).alias("slope"), F.regr_intercept(yd, xd).alias("intercept"),
        F.regr_r2(yd, xd).alias("r2"), F.count(F.lit(1)).alias("n"),
        F.var_pop(xd).alias("_vx"),
    ).select(group,
             *[F.when(F.col("_vx") > 0, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")],
             F.col("n").cast("bigint"))


def positive_log(c: str) -> Column:
    """Natural log when the value is above 0, else null."""
    return F.when(F.col(c) > 0, F.log(F.col(c).cast("double")))


def user_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per account: rows and the mean of each numeric column (nulls ignored)."""
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in columns])


def table_stats(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Row count, smallest and largest id, and the id span."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.min(id_col).alias("min_id"),
                  F.max(id_col).alias("max_id")).withColumn(
        "id_span", F.col("max_id") - F.col("min_id") + 1)


def approx_quantiles(df: DataFrame, measures: list[str], probabilities: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per cohort and measure (rank error about 1/accuracy),
    from mergeable sketches built on every map task."""
    lv = long_values(with_cohort(df), measures)
    return (lv.groupBy("cohort", "measure")
              .agg(F.percentile_approx("value", probabilities, accuracy).alias("qs"))
              .select("cohort", "measure", F.posexplode("qs").alias("i", "value"))
              .select("cohort", "measure",
                      F.element_at(F.array(*[F.lit(p) for p in probabilities]), F.col("i") + 1).alias("p"),
                      "value"))


def approx_distinct_posters(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per cohort (HyperLogLog++ sketches)."""
    return with_cohort(df).groupBy("cohort").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("posters"))


def distribution_drift(df: DataFrame, base: DataFrame, measures: list[str], group: str) -> DataFrame:
    """Per group and measure, how far its values are from those of ``base``:
    ``(group, measure, rows, mean, base_mean, distance)``.

    ``distance`` is the largest gap between the shares of values up to any number
    (the Kolmogorov-Smirnov statistic).  Between two values of a group its own share
    stands still, so the gap is largest at one of them or just below it, and base
    values are ranked once, at the values of all groups.  Nulls are left out; without
    base values, ``base_mean`` and ``distance`` are null.
    """
    own = value_counts(df.filter(F.col(group).isNotNull()), measures, group).checkpoint()
    base_counts = (long_values(base.select(F.lit(0).alias("_base"), *measures), measures, "_base")
                   .groupBy("measure", "value").agg(F.count(F.lit(1)).alias("cnt")))
    points = (base_counts.unionByName(own.select("measure", "value", F.lit(0).cast("bigint").alias("cnt")))
                         .groupBy("measure", "value").agg(F.sum("cnt").alias("cnt")))
    ranked = running_counts(points, ["measure"]).select(
        "measure", "value", F.col("hi").alias("base_hi"), (F.col("lo") - 1).alias("base_below"), F.col("cnt").alias("base_cnt"))
    base_sizes = ranked.groupBy("measure").agg(
        F.sum("base_cnt").alias("base_n"),
        F.try_divide(F.sum(F.col("value") * F.col("base_cnt")), F.sum("base_cnt")).alias("base_mean"))
    sizes = group_sizes(own, group).select(group, "measure", "n", "mean").join(F.broadcast(base_sizes), "measure")
    upto = F.abs(F.col("hi") / F.col("n") - F.try_divide("base_hi", "base_n"))
    below = F.abs((F.col("lo") - 1) / F.col("n") - F.try_divide("base_below", "base_n"))
    return (own.join(ranked, ["measure", "value"]).join(F.broadcast(sizes), [group, "measure"])
               .groupBy(group, "measure")
               .agg(F.first("n").alias("rows"), F.first("mean").alias("mean"), F.first("base_mean").alias("base_mean"),
                    F.max(F.greatest(upto, below)).alias("distance")))
