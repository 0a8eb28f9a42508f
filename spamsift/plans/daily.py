"""The daily job: one Spark application from landed posts to a published
blocklist.

1. build the day's attribute table and write it partitioned by day;
2. fit the batch model on the labelled posts and score every attribute row;
3. append the new scored rows to the history;
4. publish the flagged posts' link sets and derive seed URLs from them;
5. expand the seeds through the stored pages and append them to the URL log;
6. merge the URL log into the blocklist, keep it as the master table and
   publish it as a JSON document.

Only model weights, crawl level sizes and the blocklist counts reach the
driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.operators import blocklist as bl
from spamsift.operators import links, models
from spamsift.operators.history import append_scored, read_history
from spamsift.plans.batch import DEFAULT_RUN_TS, batch_model, read_attributes, write_attributes
from spamsift.operators import attributes as attrs
from spamsift.session import scratch_path
from spamsift.sources.documents import (read_seed_links, read_url_log, write_blocklist_document,
                                        write_seed_links, write_url_log)
from spamsift.sources.tables import read_table


def daily_run(spark: SparkSession, data_dir: str, out: str | None = None,
              run_ts: str = DEFAULT_RUN_TS, days=None, max_depth: int = 5,
              max_pages: int | None = None) -> DataFrame:
    """Run the whole daily job for ``days`` (all landed days when None) and
    return the merged blocklist master table."""
    out = out or scratch_path(spark, "daily-run")
    built = attrs.daily_attributes(read_table(spark, data_dir, "tweets"), run_ts, days=days)
    write_attributes(built, f"{out}/attributes", days)
    day_rows = read_attributes(spark, f"{out}/attributes", days)

    model = batch_model(spark, data_dir)
    models.save_model(spark, model, f"{out}/model")
    scored = models.score_rows(day_rows, model).persist(StorageLevel.MEMORY_AND_DISK)

    history = read_table(spark, data_dir, "scored_posts").select("id", "tweet_id")
    if (appended := read_history(spark, f"{out}/history")) is not None:
        history = history.unionByName(appended.select("id", "tweet_id"))
    append_scored(spark, scored.drop("flagged"), history, f"{out}/history", run_ts)

    write_seed_links(links.distinct_link_sets(scored.filter(F.col("flagged") == 1)),
                     f"{out}/seed_links")
    seeds = links.seed_urls(read_seed_links(spark, f"{out}/seed_links"))

    pages = read_table(spark, data_dir, "web_pages")
    reached = links.crawl(spark, seeds, pages, links.extract_page_links(pages),
                          max_depth=max_depth, max_pages=max_pages)
    write_url_log(reached.select("url"), f"{out}/url_log", mode="append")
    scored.unpersist()

    old = read_table(spark, data_dir, "blocklist")
    log_lines = read_table(spark, data_dir, "url_log").unionByName(read_url_log(spark, f"{out}/url_log"))
    bl.merge_blocklist(old, log_lines).write.mode("overwrite").parquet(f"{out}/blocklist")
    master = spark.read.parquet(f"{out}/blocklist")
    bl.merge_report(old, master)
    write_blocklist_document(master, f"{out}/blocklist_published")
    return master
