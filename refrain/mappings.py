"""Built-in typed mappings for the four streaming sources and sinks. They also serve as examples for custom mappings.

Reference one in the settings, e.g. ``mappings.store_sink = "refrain.mappings:DOCUMENT_SUMMARY"``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.lists import size_or_zero
from refrain.functions.times import parse_timestamp, utc_day
from refrain.operators.user_code import TypedMapping


def _replace_line_feeds(lines: DataFrame) -> dict[str, Column]:
    return {"value": F.translate(lines["value"], "\n", " ")}


def _prefix_hashes(events: DataFrame) -> dict[str, Column]:
    return {"tweet_hash": F.concat(F.lit("sha256:"), events["tweet_hash"])}


def _empty_as_null(events: DataFrame) -> dict[str, Column]:
    return {"tweet": F.when(events["tweet"] != "", events["tweet"])}


def _summarize_documents(documents: DataFrame) -> dict[str, Column]:
    first_ts = parse_timestamp(documents["timestamp"])
    return {
        "hash": documents["hash"],
        "event_day": utc_day(first_ts),
        "first_ts": first_ts,
        "tweet": F.get(documents["content"], 0),
        "copies": size_or_zero(documents["content"]),
        "total_cases_count": documents["total_cases_count"],
    }


# Line source: replace line feeds with spaces. Cleaning would otherwise remove them and concatenate adjacent words.
SPACED_LINES = TypedMapping(_replace_line_feeds, "value string")

# Topic sink: prefix content hashes so consumers of a shared topic can distinguish them from other producers' hashes.
LABELLED_HASHES = TypedMapping(_prefix_hashes, "tweet_hash string")

# Topic source: a message that is empty after cleaning is still counted, but its text is set to null.
EMPTY_AS_NULL = TypedMapping(_empty_as_null, "tweet string")

# Store sink: replace each document's array of texts with the first text and the number of copies.
DOCUMENT_SUMMARY = TypedMapping(
    _summarize_documents,
    "hash string, event_day date, first_ts timestamp, tweet string, copies bigint, total_cases_count bigint",
)
