"""Run one job from the command line.

    python -m spamsift JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is a job name (``python -m spamsift --list`` prints them); DATA_DIR holds
one ``<table>.parquet`` per table.  The result is written as Parquet to
``--out`` when given, and its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import sys

from spamsift.plans import batch, daily, dashboard, links, streams

JOBS = {
    **{name: getattr(batch, name) for name in (
        "suspicious_links", "suspicious_links_compat", "daily_attributes", "daily_attributes_compat",
        "extended_attributes", "post_urls", "first_links", "train_batch_model", "model_report",
        "score_attributes", "score_attributes_compat", "seed_links_roundtrip", "text_entity_counts",
        "append_scored_history", "bigram_features", "cluster_posts", "cluster_examples",
        "polluter_link_hosts", "cohort_daily_counts", "spam_accounts", "correct_history",
        "compare_models", "audit_blocklist", "missed_spam_accounts", "spam_campaigns", "rate_keywords",
        "feature_drift")},
    "distinct_link_sets": batch.distinct_link_sets_job,
    "daily_run": daily.daily_run,
    **{name: getattr(dashboard, name) for name in (
        "cohort_counts", "cohort_summary", "cohort_histogram", "cohort_boxplot", "cohort_bounds",
        "follow_regression", "honeypot_follow_regression", "log_follow_points",
        "honeypot_log_follow_points", "univariate_logit", "user_means", "table_stats", "latest_rows",
        "sample_by_id", "sample_exact", "sample_bernoulli", "split_train_test",
        "sampled_cohort_counts", "cohort_quantiles_approx", "distinct_posters_approx")},
    **{name: getattr(links, name) for name in (
        "extract_page_links", "crawlable_links", "resolve_relative_links", "crawl_links",
        "crawl_log_compat", "merge_blocklist", "merge_blocklist_compat", "reseed_from_blocklist",
        "match_blocklist", "blocklist_document_roundtrip", "publish_browser_blocklist",
        "recrawl_blocklist", "crawl_host_links", "extend_blocklist", "explain_blocked_links",
        "rank_spam_urls")},
    **{name: getattr(streams, name) for name in (
        "land_raw_posts", "read_landed_posts", "decode_client_posts", "stream_features",
        "track_keywords", "train_stream_model", "train_stream_model_converged",
        "stream_model_accuracy", "classify_stream", "classify_stream_compat", "attach_predictions",
        "collect_stream_batches", "collect_until_target", "stream_class_counts",
        "stream_spam_links", "alert_new_spammers")},
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="spamsift", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--master", default="local[*]", help="Spark master URL")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    from spamsift.session import build_session

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
