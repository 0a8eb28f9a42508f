"""Seed-link records, the blocklist document and the URL log.

A JSON document is written in parallel: the part files, joined in name order,
form the document, and each of its elements is a line of its own, so readers can
also take the parts line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions.urls import clean_url, strip_trailing_newlines
from spamsift.schemas import BLOCKLIST_DDL, LINK_SET_DDL, schema

#: What stands for a newline and a carriage return inside a line of the URL log.
LINE_BREAKS = "\x1e\x1f"
BLOCKLIST_OPENING = '{"links": ['


def write_document(elements: DataFrame, path: str, opening: str = "[", closing: str = "]") -> None:
    """Write the rows as the elements of one JSON array between ``opening`` and
    ``closing``.  They are a set: one that is repeated is written once."""
    records = elements.select(F.to_json(F.struct(*elements.columns)).alias("value")).distinct()
    # The least record opens the array, so that all others follow a comma.
    first = records.agg(F.min("value")).first()[0]

    def line(text: str) -> DataFrame:
        return elements.sparkSession.range(0, 1, 1, 1).select(F.lit(text).alias("value"))

    rest = records.filter(F.col("value") != F.lit(first)).select(F.concat(F.lit(", "), "value").alias("value"))
    (line(opening + (first or "")).unionByName(rest).unionByName(line(closing))
        .write.mode("overwrite").text(path))


def read_document(spark: SparkSession, path: str, ddl: str, opening: str = "[") -> DataFrame:
    """The elements of a document that :func:`write_document` wrote, read in parallel."""
    text = F.col("value")
    record = (F.when(text.startswith(opening), F.substring(text, len(opening) + 1, 1 << 30))
               .when(text.startswith(", "), F.substring(text, 3, 1 << 30)))
    return (spark.read.text(path).select(record.alias("record")).filter(F.col("record") != "")
                 .select(F.from_json("record", schema(ddl)).alias("element")).select("element.*"))


def write_seed_links(link_sets: DataFrame, path: str) -> None:
    """Publish link sets as JSON records ``{url: [...], expanded_url: [...]}``, one a line."""
    link_sets.select("url", "expanded_url").write.mode("overwrite").json(path)


def read_seed_links(spark: SparkSession, path: str) -> DataFrame:
    """Seed records ``(url ARRAY<STRING>, expanded_url ARRAY<STRING>)``."""
    return spark.read.schema(schema(LINK_SET_DDL)).json(path)


def write_blocklist_document(blocklist: DataFrame, path: str) -> None:
    """Publish one document ``{"links": [{"link": ..., "tco": ...}, ...]}``
    (``tco`` omitted when null)."""
    write_document(blocklist.select("link", "tco"), path, BLOCKLIST_OPENING, "]}")


def read_blocklist_document(spark: SparkSession, path: str) -> DataFrame:
    """The entries ``(link, tco)`` of a published blocklist document."""
    return read_document(spark, path, BLOCKLIST_DDL, BLOCKLIST_OPENING)


def write_url_log(links: DataFrame, path: str, mode: str = "append") -> None:
    """One URL per line: the crawl appends, re-seeding overwrites.

    Line breaks inside a URL are written as separator characters, which no URL
    has, so that every entry stays on a line; :func:`read_url_log` restores them."""
    links.select(F.translate(links.columns[0], "\n\r", LINE_BREAKS).alias("value")).write.mode(mode).text(path)


def read_url_log(spark: SparkSession, path: str) -> DataFrame:
    """URL-log lines as ``link``, one row per line, line breaks inside them restored."""
    return spark.read.text(path).select(F.translate("value", LINE_BREAKS, "\n\r").alias("link"))


def url_log_entries(url_log: DataFrame) -> DataFrame:
    """URL-log lines cleaned into blocklist entries; empty lines dropped."""
    link = clean_url("link")
    return (url_log.select(link.alias("link"), F.lit(None).cast("string").alias("tco"))
                   .filter(F.col("link").isNotNull() & (F.col("link") != "")))


def url_log_entries_compat(url_log: DataFrame) -> DataFrame:
    """URL-log lines as the original uploader appended them: only trailing
    CR/LF removed, nothing dropped."""
    return url_log.select(strip_trailing_newlines("link").alias("link"),
                          F.lit(None).cast("string").alias("tco"))
