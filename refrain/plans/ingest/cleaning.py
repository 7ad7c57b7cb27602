"""Jobs that run the full text cleaning pipeline, or a single pass of it, on raw lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions import text
from refrain.operators.events import with_clean_text, with_markup
from refrain.reports.lines import summarize_cleaning_passes, find_raw_variants
from refrain.sources.tables import read_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's cleaned text and the content hash used to identify duplicate messages."""
    return with_clean_text(read_table(spark, data_dir, "raw_lines")).select(
        "line_id", "tweet", "tweet_hash"
    )


def extract_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's repost marker, hashtags and links, which would be lost during cleaning."""
    lines = (
        read_table(spark, data_dir, "raw_lines").select("line_id", "value").distinct()
    )
    return with_markup(lines).select(
        "line_id", "tweet_hash", "is_repost", "hashtags", "links"
    )


def cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each cleaning pass removes per day, to detect drift in the input."""
    return summarize_cleaning_passes(read_table(spark, data_dir, "raw_lines"))


def raw_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw variants that normalize to the same message, to check that cleaning merges the right ones."""
    return find_raw_variants(read_table(spark, data_dir, "raw_lines"))


def strip_retweet_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ``RT:`` markers from each raw line."""
    return _apply_cleaning_pass(spark, data_dir, text.strip_repost_markers)


def strip_hash_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hash signs from each raw line."""
    return _apply_cleaning_pass(spark, data_dir, text.strip_hash_signs)


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs from each raw line."""
    return _apply_cleaning_pass(spark, data_dir, text.strip_links)


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove double quotes from each raw line."""
    return _apply_cleaning_pass(spark, data_dir, text.strip_quotes)


def strip_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line feeds from each raw line."""
    return _apply_cleaning_pass(spark, data_dir, text.strip_line_feeds)


def trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each raw line."""
    return _apply_cleaning_pass(spark, data_dir, text.trim_white_space)


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived event's stable content hash alongside its producer-assigned hash."""
    events = read_table(spark, data_dir, "message_events")
    return events.select(
        "event_id", "tweet_hash", text.content_hash("tweet").alias("content_hash")
    )


def _apply_cleaning_pass(
    spark: SparkSession, data_dir: str, cleaning_pass: Callable[[Column], Column]
) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines").select(
        "line_id", cleaning_pass(F.col("value")).alias("text")
    )
