"""Parsing of the text timestamps and day keys found in landed posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post times look like "Mon Mar 02 05:41:11 +0000 2026".  Spark cannot parse
# the day-of-week field, so it is skipped; the offset must be literally +0000
# (checked by the shape test) and is parsed, so the instant is UTC whatever
# the session time zone.
POST_TIME_FORMAT = "MMM dd HH:mm:ss xx yyyy"


def parse_post_time(s) -> Column:
    """UTC timestamp of a wire-dialect ``created_at``; null when unreadable."""
    c = F.col(s) if isinstance(s, str) else s
    wellformed = c.rlike(r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$")
    return F.when(wellformed, F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit(POST_TIME_FORMAT)))


def parse_day(s) -> Column:
    """DATE of a landing-folder day ``yyyy/MM/dd``; zero padding optional."""
    c = F.col(s) if isinstance(s, str) else s
    return F.to_date(F.try_to_timestamp(c, F.lit("yyyy/M/d")))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def day_path(ts) -> Column:
    """Zero-padded ``yyyy/MM/dd`` UTC day key of a timestamp."""
    return F.date_format(utc_date(ts), "yyyy/MM/dd")


def interval_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / seconds) * seconds)
