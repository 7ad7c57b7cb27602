"""Analysis jobs for message volume and its correlation with the case counters."""

from pyspark.sql import DataFrame, SparkSession

from refrain.plans.inputs import load_snapshots
from refrain.reports import volume
from refrain.sinks.keyed import KeyedTable
from refrain.sources.tables import read_table
from refrain.storage import job_folder


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and the share of repeats per window, minute, hour and day."""
    return volume.compute_volume_by_grain(read_table(spark, data_dir, "message_events"))


def volume_with_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume enriched with total cases, total deaths and their growth."""
    events = read_table(spark, data_dir, "message_events")
    return volume.compute_hourly_volume_with_counters(
        events, load_snapshots(spark, data_dir)
    )


def volume_case_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation of volume and case growth. A peak at a positive lag means volume lags cases."""
    return volume.compute_lagged_correlation(volume_with_counters(spark, data_dir))


def approx_distinct_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist compact hourly sketches and estimate hourly and daily distinct message counts from them alone."""
    sketches = KeyedTable(
        job_folder(spark, "distinct", out_dir) / "sketches",
        volume.HOURLY_SKETCH_SCHEMA,
        ["hour_start"],
    )
    sketches.upsert(
        volume.build_hourly_sketches(read_table(spark, data_dir, "message_events"))
    )
    hourly_estimates, daily_estimates = (
        volume.estimate_distinct_messages(
            sketches.read(), volume.GRAINS[grain]
        ).selectExpr(f"'{grain}' AS grain", "*")
        for grain in ("hour", "day")
    )
    return hourly_estimates.unionByName(daily_estimates)
