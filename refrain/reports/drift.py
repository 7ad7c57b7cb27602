"""Schema drift in the fields and JSON types that producers send, including those that decoding ignores or coerces."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.json_values import get_field_types
from refrain.functions.times import utc_day
from refrain.operators.events import decode_records
from refrain.schemas import EVENT_FIELDS, RECORD_ORDER


def summarize_daily_field_types(records: DataFrame) -> DataFrame:
    """Return the record count, rejected count and first record ID per UTC day, top-level field and JSON type.

    Only values that are JSON objects are included. Missing event fields are reported with the type ``absent``.
    ``first_day`` is the day on which the field was first seen with that type.
    """
    decoded = decode_records(
        records.select(*RECORD_ORDER, "value", F.col("value").alias("sent"))
    )
    fields = decoded.filter("status != 'bad_json'").select(
        *RECORD_ORDER,
        "status",
        F.explode(get_field_types("sent", EVENT_FIELDS)).alias(
            "field_name", "json_type"
        ),
    )
    is_declared = F.col("field_name").isin(*EVENT_FIELDS).alias("declared")
    daily_stats = fields.groupBy(
        utc_day("appended_at").alias("appended_day"),
        "field_name",
        "json_type",
        is_declared,
    ).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("status") != "ok").alias("rejected_count"),
        F.min_by("record_id", _arrival_rank()).alias("first_record_id"),
    )
    return daily_stats.withColumn(
        "first_day",
        F.min("appended_day").over(Window.partitionBy("field_name", "json_type")),
    )


def _arrival_rank() -> Column:
    """Encode arrival order as a single number. Unlike a struct, this allows hash aggregation and avoids a sort."""
    return F.expr(
        f"CAST(unix_micros(appended_at) AS decimal(18, 0)) * {2**64} + record_id"
    )
