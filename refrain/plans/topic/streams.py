"""Streaming jobs that read or write a topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.endpoint import Endpoint
from refrain.functions.lists import size_or_zero
from refrain.functions.text import content_hash
from refrain.operators.events import (
    get_valid_events,
    decode_records,
    repair_bad_records,
)
from refrain.plans.inputs import create_ordered_replay
from refrain.reports.topic import summarize_archive
from refrain.schemas import EVENT, EVENT_FIELDS
from refrain.sinks.topic import publish
from refrain.sources.tables import read_table, stream_table, table_source
from refrain.sources.topic import read_events, read_published, read_records
from refrain.storage import job_folder
from refrain.streaming.consumers import start_archive, resume_consumer_group
from refrain.streaming.filters import start_retry_filter
from refrain.streaming.runner import StreamRunner

_REHASHED_EVENT_SCHEMA = "record_id bigint, old_hash string, tweet_hash string, tweet string, event_ts timestamp"
_DOCUMENT_SUMMARY_SCHEMA = f"{EVENT}, copies bigint, total_cases_count bigint"


def topic_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mirror the topic's raw values, partitions and offsets into a table, starting from the earliest offset."""
    folder = job_folder(spark, "mirror", out_dir)
    records = read_records(spark, table_source(data_dir, "topic_records"))
    with StreamRunner(folder / "progress") as runner:
        values_with_offsets = records.select("topic_partition", "topic_offset", "value")
        mirror = runner.to_files("mirror", values_with_offsets, folder / "records")
    return mirror.read()


def topic_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the archived events to a new topic and return its contents."""
    folder = job_folder(spark, "republish", out_dir)
    topic = Endpoint("text", (folder / "topic").path)
    with StreamRunner(folder / "progress") as runner:
        publish(
            stream_table(spark, data_dir, "message_events").select(*EVENT_FIELDS),
            topic,
            runner,
        )
    return read_published(spark, topic, EVENT)


def source_translate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the topic through a typed mapping that replaces unstable producer hashes with content hashes."""
    folder = job_folder(spark, "rehash", out_dir)
    events = read_events(
        spark,
        table_source(data_dir, "topic_records"),
        _rehash_events,
        _REHASHED_EVENT_SCHEMA,
    )
    with StreamRunner(folder / "progress") as runner:
        rehashed = runner.to_files("rehash", events, folder / "events")
    return rehashed.read()


def sink_translate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored documents to a topic through a typed mapping that converts each to a summary event."""
    folder = job_folder(spark, "export", out_dir)
    topic = Endpoint("text", (folder / "topic").path)
    with StreamRunner(folder / "progress") as runner:
        publish(
            stream_table(spark, data_dir, "stored_documents"),
            topic,
            runner,
            _summarize_documents,
            _DOCUMENT_SUMMARY_SCHEMA,
        )
    return read_published(spark, topic, _DOCUMENT_SUMMARY_SCHEMA)


def resume_from_offsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group: str = "c0",
    start: str = "committed",
) -> DataFrame:
    """Resume reading the topic from a consumer group's last committed offsets and decode every record."""
    records = stream_table(spark, data_dir, "topic_records")
    commits = read_table(spark, data_dir, "offset_commits")
    return resume_consumer_group(
        records, commits, group, job_folder(spark, "take-over", out_dir), start
    ).read()


def dedupe_redeliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicates caused by producer retries. Separate sends of the same message are preserved."""
    folder = job_folder(spark, "retries", out_dir)
    replay = create_ordered_replay(
        data_dir, "topic_records", folder, without=["topic_partition", "topic_offset"]
    )
    with replay, StreamRunner(folder / "progress") as runner:
        deduplicated = start_retry_filter(replay.stream(), folder / "records", runner)
        replay.play(runner.drain)
    return deduplicated.read().select("record_id", "source_id", "appended_at", "value")


def salvage_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair and republish records that the jobs quarantine for an unsupported timestamp format or a missing hash."""
    folder = job_folder(spark, "salvage", out_dir)
    topic = Endpoint("text", (folder / "topic").path)
    decoded = decode_records(stream_table(spark, data_dir, "topic_records"))
    events = repair_bad_records(decoded).select("record_id", "status", *EVENT_FIELDS)
    with StreamRunner(folder / "progress") as runner:
        publish(events, topic, runner)
    return read_published(spark, topic, events.schema)


def archive_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the topic by event day and hour for later replays, and return an hourly summary."""
    folder = job_folder(spark, "archive", out_dir)
    records = stream_table(spark, data_dir, "topic_records")
    with StreamRunner(folder / "progress") as runner:
        archive = start_archive(records, folder / "archive", runner)
    return summarize_archive(get_valid_events(archive.read()))


def _rehash_events(events: DataFrame) -> dict[str, Column]:
    return {
        "record_id": events["record_id"],
        "old_hash": events["tweet_hash"],
        "tweet_hash": content_hash(events["tweet"]),
        "tweet": events["tweet"],
        "event_ts": events["event_ts"],
    }


def _summarize_documents(documents: DataFrame) -> dict[str, Column]:
    return {
        "tweet_hash": documents["hash"],
        "tweet": F.get(documents["content"], 0),
        "event_time": documents["timestamp"],
        "copies": size_or_zero(documents["content"]),
        "total_cases_count": documents["total_cases_count"],
    }
