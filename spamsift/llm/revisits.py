"""Resolve web-archive records that only say "not modified".

Such a revisit stands for the latest earlier full response of the same
canonical URL, provided that their validators agree.  The match is an as-of
join: records are ordered by time per URL and slice of time, and each slice
also gets the last response before it, so that the history of a frequent URL
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields with which a "not modified" answer replaces those of the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
_ROWS_PER_SLICE = 100_000


def canonical_url(url: Column) -> Column:
    """The URL with scheme and host in lower case, and without fragment, default port or empty path."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1)
    rest = F.substring(bare, F.length(host) + 1, F.length(bare))
    lower = F.regexp_replace(F.regexp_replace(F.lower(host), r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.when(host == "", bare).otherwise(F.concat(lower, F.when(rest.startswith("/"), "").otherwise("/"), rest))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _agree(revisit: Column, full: Column) -> Column:
    """Whether the entity tags agree (weakly), or without a pair of tags the modification dates."""
    bare = lambda headers: F.regexp_replace(_header(headers, "etag"), "^W/", "")
    dates = _header(revisit, "last-modified") == _header(full, "last-modified")
    return F.coalesce(bare(revisit) == bare(full), dates, F.lit(False))


def resolve(records: DataFrame) -> DataFrame:
    """One row per record of (record_id, url, fetched_at, status, headers, digest).

    `headers` is an array of (name, value).  A record with status 304 is a
    revisit, one with status 200 a full response; others pass as they are.
    Returned: record_id, url (canonical), fetched_at, outcome (full, other,
    resolved, changed where validators disagree, missing without an earlier
    response), source_id and digest of the content that the record stands for,
    and headers: the stored ones, updated with those that a revisit may change.
    A response at the revisit's own time is not earlier.  Records with a null
    URL or time match nothing.
    """
    rows = records.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "fetched_at", "status", F.coalesce("headers", F.array().cast(records.schema["headers"].dataType)).alias("headers"), "digest")
    low, high, count = rows.agg(F.min("fetched_at").cast("double"), F.max("fetched_at").cast("double"), F.count("*")).first()
    width = max(((high or 0) - (low or 0)) / (count // _ROWS_PER_SLICE + 1), 1.0)
    full = F.when((F.col("status") == 200) & F.col("url").isNotNull() & F.col("fetched_at").isNotNull(), F.struct("record_id", "headers", "digest"))
    # Records without URL or time are spread by id: nothing precedes them.
    rows = rows.select("*", F.coalesce(F.floor((F.col("fetched_at").cast("double") - (low or 0)) / width), F.lit(0)).alias("slice"), full.alias("full"),
                       F.coalesce("url", F.concat(F.lit("\x00"), F.col("record_id").cast("string")), F.lit("")).alias("key"))
    order = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    closing = rows.groupBy("key", "slice").agg(F.expr(
        "max_by(full, struct(fetched_at, record_id)) filter (where full is not null)").alias("closing"))
    before = closing.select("key", "slice", F.last("closing", True).over(order).alias("before")).where("before is not null")
    inside = Window.partitionBy("key", "slice").orderBy("fetched_at", F.col("full").isNotNull(), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (rows.withColumn("inside", F.last("full", True).over(inside)).join(before, ["key", "slice"], "left")
             .withColumn("stored", F.when(F.col("fetched_at").isNotNull(), F.coalesce("inside", "before"))))
    outcome = (F.when(F.coalesce(F.col("status") == 200, F.lit(False)), "full").when(F.coalesce(F.col("status") != 304, F.lit(True)), "other")
               .when(F.col("stored").isNull(), "missing").when(_agree(F.col("headers"), F.col("stored.headers")), "resolved").otherwise("changed"))
    updates = F.filter("headers", lambda h: F.lower(h["name"]).isin(*UPDATED_HEADERS))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("stored.headers", lambda h: ~F.array_contains(names, F.lower(h["name"]))), updates)
    done = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "outcome",
        F.when(done, F.col("stored.record_id")).when(F.col("outcome") == "full", F.col("record_id")).alias("source_id"),
        F.when(done, F.col("stored.digest")).when(F.col("outcome") == "full", F.col("digest")).alias("digest"),
        F.when(done, merged).otherwise(F.col("headers")).alias("headers"))
