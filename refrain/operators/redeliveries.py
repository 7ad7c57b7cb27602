"""Deduplicate producer retries while keeping messages that were intentionally resent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
    add_seconds,
)
from refrain.schemas import RECORD_ORDER

RETRY_SECONDS = 10 * MINUTE


def drop_retries(
    records: DataFrame,
    previous_state: DataFrame | None = None,
    retry_seconds: int = RETRY_SECONDS,
) -> DataFrame:
    """Drop each record that follows another with the same ``source_id`` within ``retry_seconds``.

    ``previous_state`` holds the ``source_id`` and ``appended_at`` of records that precede this entire batch.
    Only an id's first record in each period of ``retry_seconds`` can be kept, so each period is reduced to
    its first record and last timestamp before the shuffle, however often the id is retried.
    """
    deliveries = records.filter("source_id IS NOT NULL").select(
        "source_id", *RECORD_ORDER, F.struct("*").alias("record")
    )
    if previous_state is not None:
        deliveries = deliveries.unionByName(previous_state, allowMissingColumns=True)
    periods = deliveries.groupBy(
        "source_id", period_index("appended_at", retry_seconds).alias("period")
    ).agg(
        F.min_by("record", F.struct(*RECORD_ORDER)).alias("record"),
        F.max("appended_at").alias("last_at"),
    )
    previous_attempt_at = F.lag("last_at").over(
        Window.partitionBy("source_id").orderBy("period")
    )
    gap_us = micros_between(previous_attempt_at, "record.appended_at")
    first_attempts = periods.withColumn("pause_us", gap_us).filter(
        f"record IS NOT NULL AND (pause_us IS NULL OR pause_us > {retry_seconds * MICROS_PER_SECOND})"
    )
    return first_attempts.select("record.*").unionByName(
        records.filter("source_id IS NULL")
    )


def get_retry_state(
    records: DataFrame, previous_state: DataFrame, retry_seconds: int = RETRY_SECONDS
) -> DataFrame:
    """Return the latest ``appended_at`` for each ``source_id`` that is still within the retry window."""
    deliveries = (
        records.select("source_id", "appended_at")
        .filter("source_id IS NOT NULL")
        .unionByName(previous_state)
    )
    cutoff = deliveries.select(
        add_seconds(F.max("appended_at"), -retry_seconds)
    ).scalar()
    recent = deliveries.filter(F.col("appended_at") >= cutoff)
    return recent.groupBy("source_id").agg(F.max("appended_at").alias("appended_at"))
