"""Repeatable pseudo-random numbers derived from md5 of a seed and a key.

``u(seed, key)`` is the first ``digits`` hex digits of ``md5(seed:key)`` read
as an integer and divided by ``16**digits``.  It is a pure function of its
inputs, so samples and splits are the same on every run and on every
engine that has md5, and recomputing a lost partition gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed, key, digits: int = 15) -> Column:
    """A number in [0, 1) from md5 of ``seed || ':' || key``."""
    seed_c = F.lit(str(seed)) if not isinstance(seed, Column) else seed
    key_c = F.col(key) if isinstance(key, str) else key
    text = F.concat(seed_c.cast("string"), F.lit(":"), key_c.cast("string"))
    head = F.substring(F.md5(text), 1, digits)
    as_int = F.conv(head, 16, 10).cast("bigint")
    return as_int.cast("double") / F.lit(float(16 ** digits))
