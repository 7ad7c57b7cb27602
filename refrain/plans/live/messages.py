"""Streaming jobs that track individual messages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.operators.events import filter_usable_events
from refrain.plans.inputs import create_ordered_replay, stream_archived_events
from refrain.schemas import EVENT_ORDER, TABLE_SCHEMAS
from refrain.sources.tables import table_source
from refrain.storage import job_folder
from refrain.streaming.filters import start_first_seen, start_throttle
from refrain.streaming.reposts import start_repost_matching
from refrain.streaming.runner import StreamRunner
from refrain.streaming.sessions import start_sessions
from refrain.streaming.tallies import (
    start_burst_alerts,
    start_sliding_repeats,
    start_totals,
)


def sliding_repeat_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count occurrences of each repeated message in one-minute windows that slide every 20 seconds."""
    folder = job_folder(spark, "sliding", out_dir)
    with StreamRunner(folder / "progress") as runner:
        counts = start_sliding_repeats(
            stream_archived_events(spark, data_dir), folder / "counts", runner
        )
    return counts.read()


def burst_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect windows in which a message's count spikes relative to the previous window."""
    folder = job_folder(spark, "bursts", out_dir)
    with StreamRunner(folder / "progress") as runner:
        alerts = start_burst_alerts(
            stream_archived_events(spark, data_dir), folder / "alerts", runner
        )
    return alerts.read()


def running_message_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain lifetime totals per message, since the store retains only each message's latest window."""
    folder = job_folder(spark, "totals", out_dir)
    replay = create_ordered_replay(data_dir, "message_events", folder)
    with replay, StreamRunner(folder / "progress") as runner:
        totals = start_totals(
            filter_usable_events(replay.stream()),
            EVENT_ORDER,
            folder / "totals",
            runner,
        )
        replay.play(runner.drain)
    return totals.read()


def message_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each message's events using a one-minute inactivity gap instead of fixed window boundaries."""
    folder = job_folder(spark, "sessions", out_dir)
    replay = create_ordered_replay(
        data_dir, "message_events", folder, without=["tweet"]
    )
    with replay, StreamRunner(folder / "progress") as runner:
        sessions = start_sessions(
            filter_usable_events(replay.stream()),
            EVENT_ORDER,
            folder / "sessions",
            runner,
        )
        replay.play(runner.drain)
    return (
        sessions.read()
        .withColumn("first_event_id", F.col("first_arrival.event_id"))
        .drop("first_arrival")
    )


def first_seen_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the first occurrence of each message that is not already in the store."""
    folder = job_folder(spark, "first-seen", out_dir)
    replay = create_ordered_replay(data_dir, "message_events", folder)
    # Remove the micro-batch size limit so the entire store is loaded before the first event.
    store_source = replace(table_source(data_dir, "stored_documents"), options={})
    stored_hashes = store_source.stream(
        spark, TABLE_SCHEMAS["stored_documents"]
    ).selectExpr("hash AS tweet_hash")
    events = filter_usable_events(replay.stream()).select(
        "tweet_hash", "event_id", "arrived_at", "tweet", "event_time"
    )
    with replay, StreamRunner(folder / "progress") as runner:
        first_seen = start_first_seen(
            events, EVENT_ORDER, stored_hashes, folder / "messages", runner
        )
        replay.play(runner.drain)
    return first_seen.read()


def suppress_repeats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Throttle messages for downstream consumers, suppressing duplicates for 20 seconds after each emitted event."""
    folder = job_folder(spark, "throttle", out_dir)
    replay = create_ordered_replay(
        data_dir, "message_events", folder, without=["tweet"]
    )
    with replay, StreamRunner(folder / "progress") as runner:
        emitted_events = start_throttle(
            filter_usable_events(replay.stream()), folder / "passed", runner
        )
        replay.play(runner.drain)
    return emitted_events.read()


def repost_origins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each repost to the latest original post of the same message in the preceding ten minutes."""
    folder = job_folder(spark, "reposts", out_dir)
    replay = create_ordered_replay(data_dir, "raw_lines", folder)
    with replay, StreamRunner(folder / "progress") as runner:
        matches = start_repost_matching(replay.stream(), folder / "matches", runner)
        replay.play(runner.drain)
    return matches.read()
