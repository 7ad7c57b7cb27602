"""The collect job: converts raw lines to JSON events."""

from pyspark.sql import DataFrame

from refrain.endpoint import Endpoint
from refrain.operators.events import lines_to_events
from refrain.operators.user_code import TypedMapping
from refrain.sinks.topic import publish
from refrain.streaming.runner import StreamRunner


def start_collect(
    lines: DataFrame,
    topic: Endpoint,
    runner: StreamRunner,
    exactly_once: bool = False,
    source_mapping: TypedMapping | None = None,
    sink_mapping: TypedMapping | None = None,
) -> None:
    """Clean, hash, timestamp and publish each line. By default this is stateless and needs no shuffle.

    With ``exactly_once``, events include their ``line_id`` and are deduplicated on it. Spark's state store retains
    every ID indefinitely, so a file sink receives each ID exactly once. Spark's Kafka sink is not transactional,
    so consumers must deduplicate after a crash, as the aggregate job does with its ``identity`` option.
    Identical texts with different IDs are never deduplicated.

    ``source_mapping`` sets fields on each line before cleaning. ``sink_mapping`` sets fields on each event before
    publishing.
    """
    if source_mapping:
        lines = source_mapping.overlay(lines)
    if not exactly_once:
        events = lines_to_events(lines)
    elif "line_id" not in lines.columns:
        raise ValueError("publishing exactly once needs landed lines with a line_id")
    else:
        deduplicated = lines.filter("value IS NOT NULL").dropDuplicates(["line_id"])
        events = lines_to_events(deduplicated, "line_id")
    publish(sink_mapping.overlay(events) if sink_mapping else events, topic, runner)
