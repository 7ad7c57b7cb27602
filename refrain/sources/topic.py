"""Readers for topics of unkeyed JSON values.

A topic is a Kafka topic (``kafka``), a directory of files with one value per line (``text``), or captured
records with their partitions and offsets (any other file format).
"""

from pyspark.sql import DataFrame, SparkSession

from refrain.endpoint import Endpoint
from refrain.operators.events import get_valid_events, decode_records
from refrain.operators.user_code import RecordMapping, apply_mapping
from refrain.schemas import RECORD_ORDER, TABLE_SCHEMAS, Schema

_ARRIVAL_ORDERS = {
    "kafka": ("appended_at", "topic_partition", "topic_offset"),
    "text": ("event_ts",),
}


def read_records(spark: SparkSession, topic: Endpoint) -> DataFrame:
    """Stream the topic's raw records from the earliest offset. Offsets are tracked in the checkpoint."""
    if topic.format == "kafka":
        return from_kafka_rows(topic.stream(spark, startingOffsets="earliest"))
    if topic.format == "text":
        return topic.stream(spark, recursiveFileLookup=True)
    return topic.stream(spark, TABLE_SCHEMAS["topic_records"])


def read_events(
    spark: SparkSession,
    topic: Endpoint,
    mapping: RecordMapping | None = None,
    schema: Schema | None = None,
) -> DataFrame:
    """Stream the topic's valid events, applying the typed mapping if one is given."""
    return apply_mapping(
        get_valid_events(decode_records(read_records(spark, topic))), mapping, schema
    )


def read_published(spark: SparkSession, topic: Endpoint, schema: Schema) -> DataFrame:
    """Read and parse the current contents of a topic directory, failing on any malformed value."""
    return spark.read.json(
        topic.path, schema, mode="FAILFAST", recursiveFileLookup=True
    )


def arrival_order(topic: Endpoint) -> tuple[str, ...]:
    """Return the columns that define arrival order. Text topics can only be ordered by event time."""
    return _ARRIVAL_ORDERS.get(topic.format, RECORD_ORDER)


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the topic record schema."""
    return kafka_df.selectExpr(
        "CAST(partition AS bigint) AS topic_partition",
        "offset AS topic_offset",
        "timestamp AS appended_at",
        "CAST(value AS string) AS value",
    )
