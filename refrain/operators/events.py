"""Convert raw lines to events, and decode topic records back into events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions import markup
from refrain.functions.json_values import parse_string_fields
from refrain.functions.text import clean_text, content_hash
from refrain.functions.times import (
    format_timestamp,
    parse_external_timestamp,
    parse_timestamp,
)
from refrain.operators.rows import assert_rows, with_expensive_column
from refrain.operators.user_code import TypedMapping
from refrain.schemas import EVENT_FIELDS


def with_clean_text(lines: DataFrame) -> DataFrame:
    """Add the cleaned ``value`` as ``tweet`` and its hash as ``tweet_hash``."""
    return with_expensive_column(lines, "tweet", clean_text(F.col("value"))).withColumn(
        "tweet_hash", content_hash("tweet")
    )


def with_markup(lines: DataFrame) -> DataFrame:
    """Drop null lines and add the cleaned text, its hash, ``is_repost``, ``hashtags`` and ``links``."""
    raw = F.col("value")
    markup_columns = {
        "is_repost": markup.is_repost(raw),
        "hashtags": markup.extract_hashtags(raw),
        "links": markup.links(raw),
    }
    return with_clean_text(lines.filter(raw.isNotNull())).withColumns(markup_columns)


def event_time_of(lines: DataFrame) -> Column:
    """Format ``received_at`` as ``event_time``, using the current timestamp if that column is missing."""
    return format_timestamp(
        "received_at" if "received_at" in lines.columns else F.current_timestamp()
    ).alias("event_time")


def lines_to_events(lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Convert each non-null line to an event, placing ``keep_columns`` before the event fields."""
    return with_clean_text(lines.filter("value IS NOT NULL")).select(
        *keep_columns, "tweet_hash", "tweet", event_time_of(lines)
    )


def decode_records(
    records: DataFrame, strict: bool = False, mapping: TypedMapping | None = None
) -> DataFrame:
    """Parse each record's JSON ``value`` and add the event fields, ``event_ts`` and a validation ``status``.

    The status is ``bad_json``, ``no_hash``, ``bad_time`` or ``ok``. Only invalid records keep their raw
    ``value``. With ``strict``, they fail the job. ``mapping`` is applied before validation, so it can
    also repair events.
    """
    parsed = with_expensive_column(
        records, "_event", parse_string_fields(F.col("value"), EVENT_FIELDS)
    )
    flattened = parsed.select("*", *[f"_event.{name}" for name in EVENT_FIELDS])
    if mapping:
        flattened = mapping.overlay(flattened)
    has_hash = F.isnotnull("_event") & F.isnotnull("tweet_hash")
    timestamped = with_expensive_column(
        flattened, "event_ts", F.when(has_hash, parse_timestamp("event_time"))
    )
    status = (
        F.when(F.isnull("_event"), "bad_json")
        .when(F.isnull("tweet_hash"), "no_hash")
        .when(F.isnull("event_ts"), "bad_time")
        .otherwise("ok")
    )
    rejected_value = F.when(F.isnull("event_ts"), F.col("value"))
    decoded = timestamped.withColumns({"status": status, "value": rejected_value}).drop(
        "_event"
    )
    if strict:
        error_message = F.format_string("bad topic record (%s): %s", "status", "value")
        return assert_rows(decoded, F.col("status") == "ok", error_message)
    return decoded


def get_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the events from records that passed validation."""
    return decoded.filter("status = 'ok'").drop("status", "value")


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, with ``status`` as the rejection reason."""
    return decoded.filter("status != 'ok'").drop(*EVENT_FIELDS, "event_ts")


def repair_bad_records(decoded: DataFrame) -> DataFrame:
    """Convert records with an unambiguous fix to valid events, keeping their original ``status``.

    Timestamps in an external format are normalized, and a missing hash is recomputed from the text.
    """
    repaired_columns = {
        "tweet_hash": F.coalesce("tweet_hash", content_hash("tweet")),
        "event_time": format_timestamp(parse_external_timestamp(F.col("event_time"))),
    }
    candidates = decoded.filter("status IN ('no_hash', 'bad_time')").drop(
        "value", "event_ts"
    )
    return candidates.withColumns(repaired_columns).dropna(
        subset=list(repaired_columns)
    )


def with_event_time(events: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``event_time`` into ``event_ts``. With ``strict``, an unparseable value fails the job."""
    timestamped = with_expensive_column(
        events, "event_ts", parse_timestamp("event_time")
    )
    if strict:
        return assert_rows(
            timestamped,
            F.isnotnull("event_ts"),
            F.format_string("unreadable event time: %s", "event_time"),
        )
    return timestamped


def filter_usable_events(events: DataFrame) -> DataFrame:
    """Add ``event_ts`` and keep the events that have the hash and valid timestamp required for windowing."""
    return with_event_time(events.filter("tweet_hash IS NOT NULL")).filter(
        "event_ts IS NOT NULL"
    )
