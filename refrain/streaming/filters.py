"""Streaming deduplication and throttling filters. Micro-batches must be in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.operators import throttle
from refrain.operators.redeliveries import RETRY_SECONDS, drop_retries, get_retry_state
from refrain.session import run_concurrently
from refrain.sinks.batches import BatchTable
from refrain.storage import Folder, cached
from refrain.streaming.runner import StreamRunner


def start_retry_filter(
    records: DataFrame,
    folder: Folder,
    runner: StreamRunner,
    retry_seconds: int = RETRY_SECONDS,
) -> BatchTable:
    """Drop retries and append the remaining records. State retains only IDs seen in the last ``retry_seconds``."""
    output_table = BatchTable(folder, records.schema)
    state_table = runner.carried_state(
        "sightings", "source_id bigint, appended_at timestamp"
    )

    def deduplicate_batch(batch_df: DataFrame, batch_token: str) -> None:
        previous_state = state_table.read_last(before=batch_token)
        run_concurrently(
            runner.spark,
            lambda: output_table.append(
                drop_retries(batch_df, previous_state, retry_seconds), batch_token
            ),
            lambda: state_table.append(
                get_retry_state(batch_df, previous_state, retry_seconds), batch_token
            ),
        )

    runner.each_batch("retries", records, deduplicate_batch, reused=True)
    return output_table


def start_first_seen(
    events: DataFrame,
    order_cols: Sequence[str],
    known_hashes: DataFrame,
    folder: Folder,
    runner: StreamRunner,
) -> BatchTable:
    """Append the first event for each ``tweet_hash`` not yet seen in the ``known_hashes`` stream.

    Both streams feed one aggregation, so duplicates are combined before the shuffle and hashes are looked up in
    Spark's state store. A hash is new if all its rows have the same micro-batch timestamp.
    """
    output_table = BatchTable(folder, events.schema)
    occurrences = events.select(
        "tweet_hash",
        F.struct(*order_cols).alias("arrival"),
        F.struct("*").alias("event"),
    )
    occurrences = occurrences.unionByName(
        known_hashes.select("tweet_hash"), allowMissingColumns=True
    )
    hashes = (
        occurrences.withColumn("batch_ts", F.current_timestamp())
        .groupBy("tweet_hash")
        .agg(
            F.min_by("event", "arrival").alias("event"),
            F.expr(
                "bool_and(event IS NOT NULL) AND min(batch_ts) = max(batch_ts)"
            ).alias("is_new"),
        )
    )
    runner.each_batch(
        "first-seen",
        hashes.filter("is_new").select("event.*"),
        output_table.append,
        mode="update",
    )
    return output_table


def start_throttle(
    events: DataFrame, folder: Folder, runner: StreamRunner, cooldown_seconds: int = 20
) -> BatchTable:
    """Append one event per message, then suppress its duplicates for ``cooldown_seconds`` of arrival time.

    State retains only cooldowns that are still active or have suppressed events.
    """
    output_table = BatchTable(
        folder,
        "event_id bigint, tweet_hash string, arrived_at timestamp, suppressed_before bigint",
    )
    state_table = runner.carried_state("pauses", throttle.THROTTLE_STATE_SCHEMA)

    def throttle_batch(batch_df: DataFrame, batch_token: str) -> None:
        with cached(
            throttle.throttle(
                batch_df, state_table.read_last(before=batch_token), cooldown_seconds
            )
        ) as throttled:
            output_table.append(throttle.get_emitted_events(throttled), batch_token)
            state_table.append(
                throttle.prune_throttle_state(
                    throttle.get_throttle_state(throttled), cooldown_seconds
                ),
                batch_token,
            )

    runner.each_batch(
        "throttle",
        events.select("tweet_hash", "event_id", "arrived_at"),
        throttle_batch,
    )
    return output_table
