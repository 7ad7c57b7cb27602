"""Extract the markup that text cleaning removes: repost markers, links and hashtags."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from refrain.functions.text import REPOST_MARKER_PATTERN, WHITESPACE_RANGES

LINK_PATTERN = rf'(?:https?://|www\.)[^{WHITESPACE_RANGES}"]+'
HASHTAG_PATTERN = r"#([\p{L}\p{M}\p{N}_]+)"


def is_repost(raw: Column) -> Column:
    """Check whether the raw text contains a repost marker."""
    return raw.contains("RT:") & raw.rlike(REPOST_MARKER_PATTERN)


def may_have_link(raw: Column) -> Column:
    """Check for link substrings, as a cheap prefilter that lets most rows skip the regex."""
    return raw.contains("://") | raw.contains("www.")


def links(raw: Column) -> Column:
    """Extract sorted, distinct links, preserving case and trailing punctuation."""
    return _sorted_distinct_when(
        may_have_link(raw), F.regexp_extract_all(raw, F.lit(LINK_PATTERN), 0)
    )


def extract_hashtags(raw: Column) -> Column:
    """Extract sorted, distinct, lowercased hashtags. A link's ``#fragment`` is not a hashtag."""
    without_links = F.when(
        may_have_link(raw), F.regexp_replace(raw, LINK_PATTERN, " ")
    ).otherwise(raw)
    tags = F.regexp_extract_all(without_links, F.lit(HASHTAG_PATTERN), 1)
    return _sorted_distinct_when(
        raw.contains("#"), F.transform(tags, lambda tag: F.lower(tag))
    )


def extract_link_host(link: Column) -> Column:
    """Extract the link's host without scheme, port or leading ``www.``, or an empty string if it has no host."""
    authority = F.regexp_extract(link, r"\A(?:https?://)?([^/?#:]*)", 1)
    return F.regexp_replace(
        F.translate(authority, ascii_uppercase, ascii_lowercase), r"\Awww\.", ""
    )


def _sorted_distinct_when(condition: Column, matches: Column) -> Column:
    return F.when(condition, F.sort_array(F.array_distinct(matches))).otherwise(
        F.array()
    )
