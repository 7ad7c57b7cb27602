"""Clean and hash message text."""

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters treated as whitespace. Java's \s and Spark's trim cover only a subset.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters for use in a regex character class. Java matches ranges much faster than a long list.
WHITESPACE_RANGES = r"\t-\r\x1c-\x20\x85\p{Z}"

# A letter, number or underscore. U+10000 is already a letter, but listing it explicitly makes Java's lookbehind
# operate on code points instead of UTF-16 code units.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"

# 'RT:' at the start of a word. The literal comes first so that the lookbehind runs only after it matches.
REPOST_MARKER_PATTERN = f"RT:(?<!{WORD_CHARACTER}RT:)"

# Anything that starts like a link, even in the middle of a word.
LOOSE_LINK_PATTERN = rf"(?:http|www[^\n])[^{WHITESPACE_RANGES}]+"


def strip_repost_markers(text: Column) -> Column:
    """Remove every ``RT:`` that starts a word."""
    return _remove_matches(text, REPOST_MARKER_PATTERN, where=text.contains("RT:"))


def strip_hash_signs(text: Column) -> Column:
    """Remove every ``#``, keeping the hashtag text."""
    return F.replace(text, F.lit("#"))


def strip_links(text: Column) -> Column:
    """Remove links starting with ``http`` or ``www``, up to the next whitespace."""
    return _remove_matches(
        text, LOOSE_LINK_PATTERN, where=text.contains("http") | text.contains("www")
    )


def strip_quotes(text: Column) -> Column:
    """Remove ASCII double quotes."""
    return F.replace(text, F.lit('"'))


def strip_line_feeds(text: Column) -> Column:
    """Remove line feeds without replacing them with spaces."""
    return F.replace(text, F.lit("\n"))


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


# Order matters: a pass may expose text that an earlier pass would have removed.
CLEANING_PASSES = (
    strip_repost_markers,
    strip_hash_signs,
    strip_links,
    strip_quotes,
    strip_line_feeds,
    trim_white_space,
)


def clean_text(text: Column) -> Column:
    """Apply each cleaning pass once, preserving case, internal spacing and Unicode normalization form."""
    return reduce(
        lambda cleaned, cleaning_pass: cleaning_pass(cleaned), CLEANING_PASSES, text
    )


def content_hash(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the text, which is stable across machines and runs."""
    return F.sha2(text, 256)


def contains_word(text: Column, term: str) -> Column:
    """Check whether the text contains ``term`` as a whole word, ignoring ASCII case."""
    escaped = re.escape(term)
    return text.rlike(
        f"(?i){escaped}(?<!{WORD_CHARACTER}{escaped})(?!{WORD_CHARACTER})"
    )


def _remove_matches(text: Column, pattern: str, where: Column) -> Column:
    """Remove all matches. ``where`` is a substring prefilter that lets most rows skip the much slower regex."""
    return F.when(where, F.regexp_replace(text, pattern, "")).otherwise(text)
