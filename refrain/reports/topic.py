"""Operational reports on the topic. A topic partition is too large for one task, so it is processed in slices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
    period_start,
    utc_day,
)
from refrain.operators.events import get_valid_events, decode_records
from refrain.operators.groups import aggregate_cases
from refrain.operators.ordered import (
    SLICE,
    max_before,
    lag_value,
    with_ordered_measures,
    with_quantile_slices,
)
from refrain.schemas import RECORD_ORDER

CANDIDATE_RETRY_SECONDS = (1, 10, 60, 600, 3_600, 86_400)

_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}

# A KLL sketch of this size uses about 100 KB, retains actual input values, and has a rank error below 0.1%.
_SKETCH_SIZE = 4_096


def compute_hourly_partition_load(
    records: DataFrame, idle_seconds: int = 5
) -> DataFrame:
    """Count records, bad records, skipped offsets and idle periods between consecutive records per partition and hour."""
    hour = period_start("appended_at", HOUR).alias("hour_start")
    load = (
        decode_records(records)
        .groupBy("topic_partition", hour)
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("status") != "ok").alias("bad_records"),
        )
    )

    # The sort uses only offsets and timestamps, so it never reads the record payloads.
    order_cols = ["topic_offset", "appended_at"]
    sliced = with_quantile_slices(records, "topic_offset")
    with_previous_record = with_ordered_measures(
        sliced, ["topic_partition"], order_cols, before=lag_value(F.struct(*order_cols))
    )
    gap_us = F.greatest(micros_between("before.appended_at", "appended_at"), F.lit(0))
    gaps = with_previous_record.groupBy("topic_partition", hour).agg(
        F.expr(
            "sum(greatest(topic_offset - before.topic_offset - 1, 0)) AS skipped_offsets"
        ),
        F.count_if(gap_us > idle_seconds * MICROS_PER_SECOND).alias("idle_spells"),
        F.max(gap_us).alias("longest_silence_us"),
    )
    return load.join(gaps, ["topic_partition", "hour_start"])


def compute_lag_at_commits(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each commit's lag behind the partition's end offset at commit time, and flag offset rewinds."""
    with_previous_offset = with_ordered_measures(
        commits.withColumn(SLICE, period_index("committed_at", MINUTE)),
        ["group_name", "topic_partition"],
        ["committed_at", "commit_id"],
        previous_offset=lag_value(F.col("next_offset")),
    )
    # Union commits and records into one timeline. Records have a null commit_id, so they sort first on timestamp ties.
    timeline = with_previous_offset.withColumn("at", F.col("committed_at")).unionByName(
        records.groupBy("topic_partition", F.col("appended_at").alias("at")).agg(
            F.max("topic_offset").alias("offset")
        ),
        allowMissingColumns=True,
    )
    with_last_offset = with_ordered_measures(
        timeline.withColumn(SLICE, period_index("at", MINUTE)),
        ["topic_partition"],
        ["at", "commit_id"],
        last_offset=max_before(F.col("offset")),
    )
    return with_last_offset.filter("commit_id IS NOT NULL").selectExpr(
        "commit_id",
        "group_name",
        "topic_partition",
        "committed_at",
        "last_offset + 1 AS end_offset",
        "if(last_offset < next_offset, 0, last_offset + 1 - next_offset) AS offset_lag",
        "coalesce(next_offset < previous_offset, false) AS rewound",
    )


def estimate_arrival_delays(records: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of the event-to-append delay per partition and day."""
    delay_us = micros_between("event_ts", "appended_at")
    by_partition_day = get_valid_events(decode_records(records)).groupBy(
        "topic_partition", utc_day("appended_at").alias("appended_day")
    )
    sketches = by_partition_day.agg(
        F.count("*").alias("record_count"),
        F.kll_sketch_agg_bigint(delay_us, _SKETCH_SIZE).alias("sketch"),
        F.max(delay_us).alias("max_us"),
    )
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
        for name, q in _QUANTILES.items()
    ]
    return sketches.select(
        "topic_partition", "appended_day", "record_count", *estimates, "max_us"
    )


def count_retries_by_limit(
    records: DataFrame, limits: Sequence[int] = CANDIDATE_RETRY_SECONDS
) -> DataFrame:
    """Count retries within and beyond each limit, in seconds since the previous record with the same ``source_id``."""
    keyed_records = records.filter("source_id IS NOT NULL").select(
        "source_id", *RECORD_ORDER
    )
    sliced = with_quantile_slices(keyed_records, *RECORD_ORDER)
    with_previous_attempt = with_ordered_measures(
        sliced, ["source_id"], RECORD_ORDER, tried_at=lag_value(F.col("appended_at"))
    )
    metric_exprs = [
        f"""{limit}L AS retry_seconds,
            count_if(pause_us <= {limit * MICROS_PER_SECOND}) AS caught_retries,
            count_if(pause_us > {limit * MICROS_PER_SECOND}) AS missed_retries"""
        for limit in limits
    ]
    return aggregate_cases(
        with_previous_attempt.withColumn(
            "pause_us", micros_between("tried_at", "appended_at")
        ),
        [],
        metric_exprs,
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return the archive's record count, distinct message count and event time range per day and hour."""
    return archive.groupBy("event_day", "event_hour").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("tweet_hash").alias("message_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
