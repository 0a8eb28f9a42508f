"""URL cleaning and resolution."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_url(url, strip_spaces: bool = True) -> Column:
    """Remove every backslash, then trailing CR/LF (and spaces by default)."""
    no_backslash = F.regexp_replace(_col(url), r"\\", "")
    tail = r"[\r\n ]+$" if strip_spaces else r"[\r\n]+$"
    return F.regexp_replace(no_backslash, tail, "")


def strip_trailing_newlines(url) -> Column:
    """Remove trailing carriage returns and newlines only."""
    return F.regexp_replace(_col(url), r"[\r\n]+$", "")


def without_fragment(url) -> Column:
    """The URL with any ``#fragment`` removed."""
    return F.regexp_replace(_col(url), r"(?s)#.*$", "")


def web_host(url) -> Column:
    """The lower-cased host of an http or https URL, without user and port;
    empty for other URLs."""
    authority = F.regexp_extract(_col(url), r"(?i)^https?://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*$", ""))


def has_scheme(url) -> Column:
    """True when the string starts with an RFC 3986 scheme and a colon."""
    return _col(url).rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


def _resolve_one(base, href):
    from urllib.parse import urldefrag, urljoin

    if href is None or base is None:
        return None
    try:
        return urljoin(base, href) if href else urldefrag(base)[0]
    except ValueError:  # no valid reference, such as an unclosed IPv6 host
        return href


@pandas_udf(StringType())
def _resolve_udf(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([_resolve_one(b, h) for b, h in zip(base, href)], dtype=object)


def resolve_url(base, href) -> Column:
    """Resolve ``href`` against ``base`` by RFC 3986 reference resolution.

    Absolute references (any scheme) are returned unchanged.  Only relative
    references are handed to ``urllib.parse.urljoin``; absolute ones reach the
    Arrow-batched helper as nulls, so it does no work for them.
    """
    h = _col(href)
    relative = F.when(~has_scheme(h), h)
    return F.when(h.isNull(), None).when(has_scheme(h), h).otherwise(_resolve_udf(_col(base), relative))
