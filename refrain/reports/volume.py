"""Message volume reports over time, with and without the case counters."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from refrain.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
    period_start,
    add_seconds,
)
from refrain.operators.enrich import Snapshots
from refrain.operators.events import filter_usable_events
from refrain.operators.windows import TWENTY_SECONDS
from refrain.storage import materialize

GRAINS = {"window": TWENTY_SECONDS.seconds, "minute": MINUTE, "hour": HOUR, "day": DAY}
HOURLY_SKETCH_SCHEMA = "hour_start timestamp, event_count bigint, sketch binary"

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_SKETCH_BITS = 14


def compute_volume_by_grain(events: DataFrame) -> DataFrame:
    """Compute the event count, exact distinct message count and duplicate rate per window, minute, hour and day.

    A message is flagged as new in a period if it appears in no earlier window of that period. Summing these
    flags gives the distinct count at every grain, so events are grouped by hash once rather than four times.
    """
    hash_counts = TWENTY_SECONDS.count(
        filter_usable_events(events),
        F.expr("count_if(coalesce(tweet, '') = '') AS empties"),
    )
    hash_day_window = Window.partitionBy(
        "tweet_hash", period_index("window_start", DAY)
    ).orderBy("window_start")
    period_starts = {
        grain: period_start("window_start", seconds)
        for grain, seconds in GRAINS.items()
    }
    is_new = {
        grain: F.isnull("seen_at") | (start > F.col("seen_at"))
        for grain, start in period_starts.items()
    }
    window_counts = (
        hash_counts.withColumn("seen_at", F.lag("window_start").over(hash_day_window))
        .groupBy("window_start")
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("empties").alias("empties"),
            *[F.count_if(is_new[grain]).alias(grain) for grain in GRAINS],
        )
    )
    period_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            start.alias("period_start"),
            F.col(grain).alias("newcomers"),
        )
        for grain, start in period_starts.items()
    ]
    return (
        window_counts.select("copies", "empties", F.inline(F.array(*period_structs)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("copies").alias("event_count"),
            F.sum("newcomers").alias("message_count"),
            F.sum("empties").alias("empty_count"),
        )
        .withColumn(
            "repeat_share", F.expr("(event_count - message_count) / event_count")
        )
    )


def compute_hourly_volume_with_counters(
    events: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Compute the volume, end-of-hour case and death totals, and their deltas for each hour with events."""
    hourly = _group_by_hour(events).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("tweet_hash").alias("message_count"),
    )
    with_start_totals = snapshots.attach_as_of(hourly, "hour_start").selectExpr(
        *hourly.columns,
        "total_cases_count AS cases_before",
        "total_deaths_count AS deaths_before",
    )
    return snapshots.attach_as_of(
        with_start_totals, add_seconds("hour_start", HOUR)
    ).selectExpr(
        *hourly.columns,
        "total_cases_count",
        "total_deaths_count",
        "try_subtract(total_cases_count, cases_before) AS cases_added",
        "try_subtract(total_deaths_count, deaths_before) AS deaths_added",
    )


def compute_hourly_counter_staleness(
    events: DataFrame, snapshots: Snapshots, stale_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Per hour, count events with a missing or stale snapshot at window end and report the maximum snapshot age."""
    window_counts = (
        filter_usable_events(events)
        .groupBy(TWENTY_SECONDS.start().alias("window_start"))
        .count()
    )
    window_end = TWENTY_SECONDS.end("window_start")
    with_age = snapshots.attach_as_of(window_counts, window_end).withColumn(
        "age_us", micros_between("snapshot_ts", window_end)
    )
    return with_age.groupBy(period_start("window_start", HOUR).alias("hour_start")).agg(
        F.sum("count").alias("event_count"),
        F.expr("sum(if(age_us IS NULL, count, 0)) AS bare_events"),
        F.expr(
            f"sum(if(age_us > {stale_seconds * MICROS_PER_SECOND}, count, 0)) AS stale_events"
        ),
        F.max("age_us").alias("greatest_age_us"),
    )


def compute_lagged_correlation(hourly: DataFrame, max_lag_hours: int = 6) -> DataFrame:
    """For each lag, compute the Pearson correlation of ``event_count`` with ``cases_added`` that many hours earlier."""
    metrics = materialize(hourly.select("hour_start", "event_count", "cases_added"))
    lags = F.explode(F.sequence(F.lit(-max_lag_hours), F.lit(max_lag_hours))).alias(
        "lag_hours"
    )
    case_deltas = metrics.filter("cases_added IS NOT NULL").select(
        "hour_start", "cases_added", lags
    )
    shifted = case_deltas.withColumn(
        "hour_start", add_seconds("hour_start", F.col("lag_hours") * HOUR)
    )
    pairs = shifted.join(metrics.drop("cases_added"), "hour_start").selectExpr(
        "lag_hours", "event_count AS x", "cases_added AS y"
    )
    # Add a row of nulls per lag so that lags with no pairs still appear in the result.
    padded = pairs.unionByName(
        metrics.sparkSession.range(1).select(lags), allowMissingColumns=True
    )
    # Spark's built-in corr fails on a constant column instead of returning null.
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return padded.groupBy("lag_hours").agg(
        F.count("x").alias("pair_count"),
        F.expr(
            f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS correlation"
        ),
    )


def build_hourly_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of the message hashes for each hour."""
    # Hash the value first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("tweet_hash"), _SKETCH_BITS)
    return _group_by_hour(events).agg(
        F.count("*").alias("event_count"), sketch.alias("sketch")
    )


def estimate_distinct_messages(sketches: DataFrame, period_seconds: int) -> DataFrame:
    """Roll up hourly sketches into event counts and approximate distinct message counts per period of whole hours."""
    return sketches.groupBy(
        period_start("hour_start", period_seconds).alias("period_start")
    ).agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("message_estimate"),
    )


def _group_by_hour(events: DataFrame) -> GroupedData:
    return filter_usable_events(events).groupBy(
        period_start("event_ts", HOUR).alias("hour_start")
    )
