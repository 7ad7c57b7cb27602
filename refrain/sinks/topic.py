"""Publish rows to a topic as JSON objects with no message key."""

from pyspark.sql import DataFrame

from refrain.endpoint import Endpoint
from refrain.functions.json_values import encode_object
from refrain.operators.user_code import RecordMapping, apply_mapping
from refrain.schemas import Schema
from refrain.streaming.runner import StreamRunner


def to_json_values(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in the ``value`` column."""
    return df.select(encode_object("*").alias("value"))


def publish(
    df: DataFrame,
    topic: Endpoint,
    runner: StreamRunner,
    mapping: RecordMapping | None = None,
    schema: Schema | None = None,
) -> None:
    """Publish every row of a stream after applying the optional user-defined mapping.

    Delivery is at-least-once for Kafka, which may get duplicates after a crash, and exactly-once for file sinks.
    """
    json_df = to_json_values(apply_mapping(df, mapping, schema))
    runner.start(
        "publish",
        json_df.writeStream.format(topic.format).options(**topic.options),
        topic.path,
    )
