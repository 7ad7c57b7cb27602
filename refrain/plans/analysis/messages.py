"""Analysis jobs for message identity, relationships and repetition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.operators.sketches import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    probe_bloom_filter,
)
from refrain.plans.inputs import read_archived_events
from refrain.reports import lines, messages
from refrain.sinks.batches import BatchTable
from refrain.sources.tables import read_table
from refrain.storage import job_folder


def hash_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producer hashes that are unreliable keys: texts with multiple hashes, and hash collisions."""
    return messages.find_ambiguous_hashes(read_table(spark, data_dir, "message_events"))


def hash_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one canonical ID to all hashes that different producers generated for the same message."""
    return messages.find_alias_groups(read_table(spark, data_dir, "message_events"))


def top_repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most repeated messages per hour, which are also that hour's hot keys."""
    return messages.rank_hourly_messages(read_table(spark, data_dir, "message_events"))


def message_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's lifetime across windows and the number of its copies overwritten in the store."""
    return messages.compute_message_lifetimes(
        read_table(spark, data_dir, "message_events")
    )


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily link volume by host, including how much comes from reposts."""
    return lines.summarize_link_hosts(read_table(spark, data_dir, "raw_lines"))


def link_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns: groups of messages with different text that are connected by shared links."""
    return lines.find_link_campaigns(read_table(spark, data_dir, "raw_lines"))


def hashtag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's PageRank in the co-occurrence graph."""
    return lines.compute_hashtag_pagerank(read_table(spark, data_dir, "raw_lines"))


def approx_store_membership(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag possibly stored messages using a persisted Bloom filter, so new messages can skip the store lookup."""
    filter_table = BatchTable(
        job_folder(spark, "membership", out_dir) / "key_filters", BLOOM_FILTER_SCHEMA
    )
    filter_table.append(
        build_bloom_filter(read_table(spark, data_dir, "stored_documents"), "hash")
    )
    message_counts = (
        read_archived_events(spark, data_dir)
        .groupBy("tweet_hash")
        .agg(F.count("*").alias("copies"))
    )
    return probe_bloom_filter(
        message_counts, "tweet_hash", filter_table.read_last(), "maybe_stored"
    )
