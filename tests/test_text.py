import hashlib
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refrain.functions import markup, text
from tests.awkward_tables import LINE_PARTS
from tests.helpers import apply, assert_column_results


def test_clean_text(spark):
    cases = {
        "It's fine.\n": "It's fine.",
        "RT: good #morning": "good morning",
        "a RT: b": "a  b",
        "START: rt: go": "START: rt: go",
        "two# big # dogs": "two big  dogs",
        '"Why?" I asked. http://example.com\n': "Why? I asked.",
        "see www.example.org/#x, ok": "see  ok",
        "httpd is up": "is up",
        "http and HTTP://X": "http and HTTP://X",
        "awwww so cute": "aw cute",
        "RT: #": "",
        None: None,
    }
    assert_column_results(spark, text.clean_text, cases)


def test_cleaning_passes_run_once_and_in_order(spark):
    cases = {
        "ht#tp://x y": "y",
        'ht"tp://x': "http://x",
        "R#T: x": "RT: x",
        "a\nb": "ab",
        "see http://a\nb": "see b",
    }
    assert_column_results(spark, text.clean_text, cases)


def test_clean_text_handles_unicode(spark):
    cases = {
        "\t a\rb \r\n": "a\rb",
        "http://a\u00a0b": "b",
        "www\rx y": "y",
        "www😷 y": "www😷 y",
        "\u00e9RT: \u00b2RT: \U0001d400RT:": "\u00e9RT: \u00b2RT: \U0001d400RT:",
        "e\u0301RT:x😷RT:": "e\u0301x😷",
        "\u3000\u201cx\u201d\u001f": "\u201cx\u201d",
    }
    assert_column_results(spark, text.clean_text, cases)


def test_whitespace_constants_match_unicode_whitespace(spark):
    characters = [chr(code_point) for code_point in range(0x3100)] + ["\ufeff"]
    matches = apply(
        spark, lambda column: column.rlike(f"[{text.WHITESPACE_RANGES}]"), characters
    )
    assert (
        "".join(
            character for character, is_match in zip(characters, matches) if is_match
        )
        == text.WHITESPACE
    )
    assert "".join(filter(str.isspace, characters)) == text.WHITESPACE


def strip_markers(raw):
    parts = raw.split("RT:")
    cleaned = parts[0]
    for before, after in zip(parts, parts[1:]):
        inside_word = before and (
            before[-1] == "_" or unicodedata.category(before[-1])[0] in "LN"
        )
        cleaned += ("RT:" if inside_word else "") + after
    return cleaned


def strip_links(raw):
    cleaned = ""
    while raw:
        has_link_prefix = raw.startswith("http") or (
            raw.startswith("www") and raw[3:4] != "\n"
        )
        if has_link_prefix and raw[4:5].strip():
            raw = raw[4 + len(raw[4:].split()[0]) :]
        else:
            cleaned, raw = cleaned + raw[0], raw[1:]
    return cleaned


@pytest.mark.parametrize(
    ("cleaning_pass", "by_hand"),
    [(text.strip_repost_markers, strip_markers), (text.strip_links, strip_links)],
)
@settings(max_examples=8, deadline=None, database=None)
@given(
    lines=st.lists(
        st.lists(st.sampled_from([*LINE_PARTS, "w", "www"]), max_size=8).map("".join),
        min_size=40,
    )
)
def test_regex_passes_match_reference_implementations(
    spark, cleaning_pass, by_hand, lines
):
    assert apply(spark, cleaning_pass, lines) == list(map(by_hand, lines))


def test_content_hash_is_sha256_of_utf8(spark):
    assert_column_results(
        spark,
        text.content_hash,
        {value: hashlib.sha256(value.encode()).hexdigest() for value in ("", "é😷")},
    )


def test_terms_match_whole_words_and_ignore_only_ascii_case(spark):
    cases = {
        "MASK!": True,
        "anti-mask": True,
        "masks": False,
        "_mask": False,
        "émask": False,
        "mas\u212a": False,
    }
    assert_column_results(
        spark, lambda column: text.contains_word(column, "mask"), cases
    )
    assert_column_results(
        spark,
        lambda column: text.contains_word(column, "c++ (x)"),
        {"C++ (X).": True, "cc x": False},
    )


def test_links_preserve_case_and_punctuation(spark):
    cases = {
        'xwww.B.c, "http://a" http://a': ["http://a", "www.B.c,"],
        "http:// HTTP://a www": [],
        "plain": [],
    }
    assert_column_results(spark, markup.links, cases)


def test_hashtags_are_lowercased_and_exclude_url_fragments(spark):
    cases = {
        "#B#a_1 #b # http://x#no": ["a_1", "b"],
        "#ΟΔΟΣ #İ": ["i\u0307", "οδος"],
        "#abwww.x": ["ab"],
        "plain": [],
    }
    assert_column_results(spark, markup.extract_hashtags, cases)


def test_extract_link_host(spark):
    cases = {
        "https://WWW.www.Ä.Org:80/x": "www.Ä.org",
        "www.a?b": "a",
        "http:///x": "",
        "http://a#b": "a",
    }
    assert_column_results(spark, markup.extract_link_host, cases)
