"""Link extraction from stored HTML pages, as JVM-side regular expressions.

Pages are not well-formed XML (unclosed tags, upper-case names, unquoted
attributes), so Spark's ``xpath`` cannot be used.  Instead the page is
reduced in three steps that all run inside Spark's code generation:

1. comments and the bodies of ``script`` and ``style`` elements are blanked
   (an unclosed comment or element runs to the end of the page);
2. every ``<a>`` and ``<area>`` start tag is extracted, in document order;
3. the ``href`` attribute is read from each tag by walking its attributes in
   order, so text inside another attribute's quoted value never counts.

Character references are decoded JVM-side too: a value is cut into pieces
(references and plain runs), numeric references become characters through
their UTF-32 bytes, and named references are looked up in the HTML5 named
character table of Python's standard library, folded into the plan as one
constant map.  As in browsers, a named reference needs its semicolon, so
query strings such as ``?a=1&copy=2`` are left alone.
"""

from __future__ import annotations

import json
from functools import lru_cache
from html.entities import html5 as _HTML5_NAMED

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|$)"
RAW_TEXT_PATTERN = r"(?is)<(script|style)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)"
LINK_TAG_PATTERN = (
    r"(?i)<(?:a|area)(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>"
)
_VALUE = r"(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)"
_OTHER_ATTR = r"(?!href(?:[\s=/>]|$))[^\s=/>]+(?:\s*=\s*" + _VALUE + r")?"
HREF_PATTERN = (
    r"(?is)^<(?:a|area)(?:[\s/]+" + _OTHER_ATTR + r")*?[\s/]+href"
    r"(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?(?=[\s/>])"
)
_EDGE_SPACE = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def visible_markup(html) -> Column:
    """The page with comments and script/style bodies blanked out."""
    # One alternation: whichever opens first hides the other's opening.
    return F.regexp_replace(_col(html), f"(?:{COMMENT_PATTERN})|(?:{RAW_TEXT_PATTERN})", " ")


def link_tags(html) -> Column:
    """Array of ``<a ...>`` and ``<area ...>`` start tags in document order."""
    return F.regexp_extract_all(visible_markup(html), F.lit(LINK_TAG_PATTERN), 0)


def has_href(tag) -> Column:
    """True when the tag carries an href attribute (possibly empty)."""
    return _col(tag).rlike(HREF_PATTERN)


def raw_href(tag) -> Column:
    """The href value as written (quotes removed, entities not decoded)."""
    t = _col(tag)
    return F.concat(*(F.regexp_extract(t, HREF_PATTERN, g) for g in (1, 2, 3)))


REFERENCE_PIECES = r"&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&"


@lru_cache(maxsize=1)
def _named_reference_json() -> str:
    return json.dumps({"&" + name: text for name, text in sorted(_HTML5_NAMED.items())
                       if name.endswith(";")})


def _named_references() -> Column:
    """The named-reference table as one constant map: a single JSON literal
    that the optimizer parses once per plan."""
    return F.from_json(F.lit(_named_reference_json()), "map<string,string>")


def _code_point_text(cp: Column) -> Column:
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    safe = F.when(valid, cp).otherwise(F.lit(0xFFFD))
    return F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32")


def _decode_piece(p: Column) -> Column:
    dec = F.regexp_extract(p, r"^&#([0-9]+);?$", 1)
    hexd = F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]+);?$", 1)
    big = F.lit(0x110000)
    dec_cp = F.when(F.length(dec) > 7, big).otherwise(dec.try_cast("bigint"))
    hex_cp = F.when(F.length(hexd) > 6, big).otherwise(F.conv(hexd, 16, 10).try_cast("bigint"))
    return (F.when(dec != "", _code_point_text(dec_cp))
             .when(hexd != "", _code_point_text(hex_cp))
             .when(p.startswith("&") & p.endswith(";"),
                   F.coalesce(F.element_at(_named_references(), p), p))
             .otherwise(p))


def decode_entities(value) -> Column:
    """Decode HTML character references, JVM-side; values without ``&`` pass as they are."""
    v = _col(value)
    pieces = F.regexp_extract_all(v, F.lit(REFERENCE_PIECES), 0)
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(v.contains("&"), decoded).otherwise(v)


def trim_html_space(value) -> Column:
    """Strip leading and trailing HTML white space (space, tab, CR, LF, FF)."""
    return F.regexp_replace(_col(value), _EDGE_SPACE, "")


def href_value(tag) -> Column:
    """The cleaned href: entities decoded, surrounding white space trimmed."""
    return trim_html_space(decode_entities(raw_href(tag)))
