"""Batch window aggregations over archived events. No events are dropped as late, and the final window is included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.operators.events import with_clean_text
from refrain.operators.user_code import Accumulator, accumulate_windows
from refrain.operators.windows import (
    WINDOW_GROUP_KEYS,
    TWENTY_SECONDS,
    first_by_order,
    merge_partial_results,
)
from refrain.plans.inputs import read_archived_events
from refrain.reports.lateness import compute_losses_by_delay
from refrain.schemas import EVENT_ORDER
from refrain.sources.tables import read_table


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each message's copies per 20-second window in arrival order, with the first copy's event time."""
    window_texts = TWENTY_SECONDS.list_texts(
        read_archived_events(spark, data_dir), EVENT_ORDER, F.count("*").alias("copies")
    )
    return window_texts.select(
        *WINDOW_GROUP_KEYS, "window_end", "tweets", "copies", "event_time"
    )


def key_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines per content hash to measure key skew."""
    cleaned = with_clean_text(
        read_table(spark, data_dir, "raw_lines").filter("value IS NOT NULL")
    )
    return cleaned.groupBy("tweet_hash").agg(F.count("*").alias("copies"))


def collect_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect texts per message and window in arrival order, including duplicates."""
    return TWENTY_SECONDS.list_texts(
        read_archived_events(spark, data_dir), EVENT_ORDER
    ).select(*WINDOW_GROUP_KEYS, "tweets")


def first_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's first-arriving event time string and its earliest timestamp, which can differ."""
    aggregations = [
        first_by_order("event_time", EVENT_ORDER),
        F.min("event_ts").alias("earliest_ts"),
    ]
    return TWENTY_SECONDS.aggregate(
        read_archived_events(spark, data_dir), *aggregations
    ).drop("window_end")


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge saved partial aggregates into complete window results."""
    return merge_partial_results(read_table(spark, data_dir, "window_partials"))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate watermark delays by how much of the recorded traffic each would have dropped."""
    return compute_losses_by_delay(read_table(spark, data_dir, "message_events"))


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order events and text changes per message and window with an order-sensitive accumulator."""
    events = read_archived_events(spark, data_dir).withColumn(
        "event_us", F.unix_micros("event_ts")
    )
    return accumulate_windows(events, DISORDER_ACCUMULATOR, EVENT_ORDER)


def _update_disorder_state(state: tuple, event) -> tuple:
    copies, text_changes, out_of_order, last_tweet, max_event_us = state
    if not copies:
        return 1, 0, 0, event.tweet, event.event_us
    return (
        copies + 1,
        text_changes + (event.tweet != last_tweet),
        out_of_order + (event.event_us < max_event_us),
        event.tweet,
        max(max_event_us, event.event_us),
    )


DISORDER_ACCUMULATOR = Accumulator(
    inputs=["tweet", "event_us"],
    state_type="copies bigint, text_changes bigint, out_of_order bigint, last_tweet string, newest_us bigint",
    result_type="copies bigint, text_changes bigint, out_of_order bigint, last_tweet string",
    start=lambda: (0, 0, 0, None, None),
    add=_update_disorder_state,
    finish=lambda states: states,
)
