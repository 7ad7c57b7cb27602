"""Aggregate tables maintained incrementally from an event stream, without dropping late events.

Each is a single streaming aggregation in update mode. Events are pre-aggregated map-side, Spark keeps the
running aggregates in its state store, and each micro-batch writes only the rows that it changed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.operators.windows import (
    WINDOW_GROUP_KEYS,
    TWENTY_SECONDS,
    TumblingWindows,
    counts_with_previous,
    sliding_counts,
)
from refrain.sinks.keyed import KeyedTable
from refrain.storage import Folder
from refrain.streaming.runner import StreamRunner


def start_sliding_repeats(
    events: DataFrame,
    folder: Folder,
    runner: StreamRunner,
    window_seconds: int = 60,
    slide_seconds: int = 20,
) -> KeyedTable:
    """Maintain a table of the sliding windows in which a message occurs more than once."""
    repeats = sliding_counts(events, window_seconds, slide_seconds).filter("copies > 1")
    return _start_upsert_query("sliding", repeats, WINDOW_GROUP_KEYS, folder, runner)


def start_totals(
    events: DataFrame, order_by: Sequence[str], folder: Folder, runner: StreamRunner
) -> KeyedTable:
    """Maintain each message's total count, first and last event time, and last non-null text by ``order_by``."""
    totals = events.groupBy("tweet_hash").agg(
        F.count("*").alias("copies"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.max_by("tweet", F.when(F.isnotnull("tweet"), F.struct(*order_by))).alias(
            "last_tweet"
        ),
    )
    return _start_upsert_query("totals", totals, ["tweet_hash"], folder, runner)


def start_burst_alerts(
    events: DataFrame,
    folder: Folder,
    runner: StreamRunner,
    min_copies: int = 5,
    growth_factor: int = 3,
    windows: TumblingWindows = TWENTY_SECONDS,
) -> KeyedTable:
    """Maintain alerts for windows with at least ``min_copies`` and ``growth_factor`` times the previous count.

    Late events in the previous window can retract an alert.
    """
    candidates = counts_with_previous(events, windows).filter(
        F.col("copies") >= min_copies
    )
    return _start_upsert_query(
        "bursts",
        candidates,
        WINDOW_GROUP_KEYS,
        folder,
        runner,
        F.col("copies") < growth_factor * F.col("previous_copies"),
    )


def _start_upsert_query(
    name: str,
    updates: DataFrame,
    keys: Sequence[str],
    folder: Folder,
    runner: StreamRunner,
    delete_condition: Column | bool = False,
) -> KeyedTable:
    table = KeyedTable(folder, updates.schema, keys)
    runner.each_batch(
        name,
        updates,
        lambda batch, token: table.upsert(batch, token, remove=delete_condition),
        mode="update",
    )
    return table
