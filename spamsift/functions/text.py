"""Word and entity counts over post text.

Two word counts exist because the original jobs used both:

* :func:`token_count` counts runs of non-whitespace, where whitespace is the
  six ASCII characters space, tab, newline, carriage return, form feed and
  vertical tab (Java's ``\\s``).  ``'a  b '`` has 2 tokens and ``''`` has 0.
* :func:`space_pieces` counts the pieces left after splitting on single
  spaces, so ``'a  b '`` gives 4 and ``''`` gives 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters other than space, \t, \n, \x0B, \f, \r.
TOKEN_PATTERN = r"\S+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_count(text) -> Column:
    """Number of maximal runs of non-whitespace; null for null text."""
    return F.regexp_count(_col(text), F.lit(TOKEN_PATTERN)).cast("int")


def space_pieces(text) -> Column:
    """Pieces after splitting on single spaces; null for null text (also in
    sessions where ``size(NULL)`` is -1)."""
    t = _col(text)
    return F.when(t.isNotNull(), F.size(F.split(t, " "))).cast("int")


def prefixed_token_count(text, *prefixes: str) -> Column:
    """Tokens that start with any of ``prefixes`` (case-sensitive)."""
    alternatives = "|".join(_regex_escape(p) for p in prefixes)
    pattern = rf"(?<!\S)(?:{alternatives})\S*"
    return F.regexp_count(_col(text), F.lit(pattern)).cast("int")


def starts_with_any(text, *prefixes: str) -> Column:
    """1 when the whole text starts with any prefix, else 0; null for null."""
    t = _col(text)
    cond = None
    for p in prefixes:
        c = t.startswith(p)
        cond = c if cond is None else (cond | c)
    return F.when(t.isNull(), None).otherwise(cond.cast("int"))


def code_point_length(text) -> Column:
    """Characters (code points) of a string; null or absent counts 0."""
    return F.coalesce(F.length(_col(text)), F.lit(0)).cast("int")


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
