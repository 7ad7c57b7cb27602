"""Jobs that build events, encode and decode their JSON, and parse their timestamps."""

import unicodedata

from pyspark.sql import DataFrame, SparkSession

from refrain.functions.json_values import encode_object
from refrain.functions.times import format_timestamp
from refrain.operators.events import (
    decode_records,
    event_time_of,
    lines_to_events,
    get_rejected_records,
    with_event_time,
)
from refrain.operators.user_code import make_arrow_udf
from refrain.schemas import EVENT_FIELDS
from refrain.sinks.keyed import KeyedTable
from refrain.sources.tables import read_table
from refrain.storage import job_folder, materialize


def event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each readable line to an event with a hash, cleaned text and timestamp string."""
    return lines_to_events(read_table(spark, data_dir, "raw_lines"), "line_id")


def ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the processing-time string that each line falls back to when its own timestamp is not provided."""
    lines = read_table(spark, data_dir, "raw_lines").select("line_id", "value")
    return lines.select("*", event_time_of(lines))


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's ``received_at`` timestamp as an event-time string."""
    return read_table(spark, data_dir, "raw_lines").select(
        "line_id", format_timestamp("received_at").alias("event_time")
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived event-time string with its parsed timestamp, which is null if parsing fails."""
    return with_event_time(read_table(spark, data_dir, "message_events")).select(
        "event_id", "event_time", "event_ts"
    )


def epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived event's timestamp in whole milliseconds since the Unix epoch."""
    return assign_event_time(spark, data_dir).select("event_id", "epoch_ms")


def assign_event_time(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse archived event times and flag events that can be windowed. With ``strict``, fail on an invalid timestamp."""
    return with_event_time(
        read_table(spark, data_dir, "message_events"), strict
    ).selectExpr(
        "event_id",
        "event_ts",
        "unix_millis(event_ts) AS epoch_ms",
        "event_ts IS NOT NULL AND tweet_hash IS NOT NULL AS usable",
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived event as the JSON value of a topic record."""
    return read_table(spark, data_dir, "message_events").select(
        "event_id", encode_object(*EVENT_FIELDS).alias("value")
    )


def json_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Decode each topic record into an event and status. Quarantine invalid records or, with ``strict``, fail."""
    decoded = decode_records(read_table(spark, data_dir, "topic_records"), strict)
    if not strict:
        decoded = materialize(decoded)
        rejected = get_rejected_records(decoded)
        KeyedTable(
            job_folder(spark, "decode", out_dir) / "quarantine",
            rejected.schema,
            ["record_id"],
        ).upsert(rejected)
    return decoded.select("record_id", "status", *EVENT_FIELDS, "event_ts")


def custom_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-fold each event's text for case-insensitive comparison, using a Python UDF with a declared return type."""
    fold_case_udf = make_arrow_udf(fold_case, "folded string, folded_length bigint")
    events = read_table(spark, data_dir, "message_events")
    return events.select("event_id", fold_case_udf("tweet").alias("result")).select(
        "event_id", "result.*"
    )


def fold_case(tweet: str | None) -> tuple[str | None, int | None]:
    """Return the NFKC-normalized, fully case-folded text and its length. Spark has no built-in for either transform."""
    if tweet is None:
        return None, None
    folded = unicodedata.normalize("NFKC", tweet).casefold()
    return folded, len(folded)
