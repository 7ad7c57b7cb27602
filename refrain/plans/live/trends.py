"""Streaming jobs that track trends across all messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refrain.operators.sketches import get_frequent_items
from refrain.plans.inputs import stream_archived_events
from refrain.sources.snapshots import open_snapshots
from refrain.sources.tables import stream_table, table_source
from refrain.storage import job_folder
from refrain.streaming.runner import StreamRunner
from refrain.streaming.trends import (
    HEALTH_TERMS,
    start_heavy_hitters,
    start_term_watch,
    start_trending_hashtags,
)


def trending_hashtags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the top ten hashtags per hour, using raw lines because cleaning strips hash signs."""
    folder = job_folder(spark, "hashtags", out_dir)
    with StreamRunner(folder / "progress") as runner:
        ranking = start_trending_hashtags(
            stream_table(spark, data_dir, "raw_lines"), folder / "ranking", runner
        )
    return ranking.read()


def watch_term_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    terms: Sequence[str] = HEALTH_TERMS,
) -> DataFrame:
    """Count hourly mentions of each watched term, enriched with the daily new case count as of that time."""
    folder = job_folder(spark, "terms", out_dir)
    snapshots = open_snapshots(spark, table_source(data_dir, "stat_snapshots"))
    with StreamRunner(folder / "progress") as runner:
        counts = start_term_watch(
            stream_archived_events(spark, data_dir),
            snapshots,
            folder / "counts",
            runner,
            terms,
        )
    return counts.read()


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the most frequent messages in the stream using a fixed-size sketch.

    Counts are underestimated by at most 0.05% of all events, so a 0.45% threshold retains every message
    with a true share of at least 0.5%.
    """
    folder = job_folder(spark, "heavy-hitters", out_dir)
    with StreamRunner(folder / "progress") as runner:
        summaries = start_heavy_hitters(
            stream_archived_events(spark, data_dir),
            folder / "summaries",
            runner,
            capacity=2_000,
        )
    heavy_hitters = get_frequent_items(summaries.read_last(), min_share=0.0045)
    return heavy_hitters.toDF("tweet_hash", "copies_estimate", "total_events")
