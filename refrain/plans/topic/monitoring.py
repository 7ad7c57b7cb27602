"""Health monitoring for the topic and its consumers."""

from pyspark.sql import DataFrame, SparkSession

from refrain.reports.drift import summarize_daily_field_types
from refrain.reports.fates import classify_record_outcomes
from refrain.reports.topic import (
    estimate_arrival_delays,
    compute_hourly_partition_load,
    compute_lag_at_commits,
    count_retries_by_limit,
)
from refrain.sources.tables import read_table


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load, bad records, offset gaps and idle periods for each partition."""
    return compute_hourly_partition_load(read_table(spark, data_dir, "topic_records"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer group lag at each commit and flag offset rewinds."""
    return compute_lag_at_commits(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "topic_records"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate arrival delay quantiles and the maximum delay per partition and day."""
    return estimate_arrival_delays(read_table(spark, data_dir, "topic_records"))


def retry_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate deduplication TTLs by the number of producer retries each would catch and miss."""
    return count_retries_by_limit(read_table(spark, data_dir, "topic_records"))


def trace_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the aggregate job stores each topic record, or why the record is not in the store."""
    return classify_record_outcomes(read_table(spark, data_dir, "topic_records"))


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send each day, and when each first appeared."""
    return summarize_daily_field_types(read_table(spark, data_dir, "topic_records"))
