"""Streaming sources for raw message lines."""

from pyspark.sql import DataFrame, SparkSession

from refrain.endpoint import Endpoint
from refrain.operators.user_code import RecordMapping, apply_mapping
from refrain.schemas import TABLE_SCHEMAS, Schema

# Plain text lines get their micro-batch's timestamp. This limit keeps a backlog from becoming one huge window.
PLAIN_BATCH_BYTES = 64 * 2**20

_STRIP_TRAILING_CR_SQL = (
    "if(endswith(value, chr(13)), left(value, length(value) - 1), value)"
)


def read_lines(
    spark: SparkSession,
    source: Endpoint,
    mapping: RecordMapping | None = None,
    schema: Schema | None = None,
) -> DataFrame:
    """Read a stream with one line per row in ``value`` and apply the optional user-defined mapping.

    ``text`` reads a folder of plain text files, with LF as the only line separator. ``socket`` reads a single TCP
    connection, which cannot be distributed across executors or replayed, so it is for testing only. Any other
    format holds previously ingested lines, which also have ``line_id``, ``feed_id`` and ``received_at`` columns.
    """
    if source.format == "text":
        lines = source.stream(spark, lineSep="\n", maxBytesPerTrigger=PLAIN_BATCH_BYTES)
        lines = lines.selectExpr(f"{_STRIP_TRAILING_CR_SQL} AS value")
    elif source.format == "socket":
        lines = source.stream(spark, includeTimestamp=True).withColumnRenamed(
            "timestamp", "received_at"
        )
    else:
        lines = source.stream(spark, TABLE_SCHEMAS["raw_lines"])
    return apply_mapping(lines, mapping, schema)
