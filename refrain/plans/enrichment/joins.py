"""Jobs that enrich window results with counters."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from refrain.functions.lists import size_or_zero
from refrain.operators.events import filter_usable_events
from refrain.operators.user_code import with_service_response
from refrain.operators.windows import TWENTY_SECONDS
from refrain.plans.inputs import (
    read_archived_events,
    create_daily_replay,
    load_snapshots,
)
from refrain.reports.volume import compute_hourly_counter_staleness
from refrain.schemas import COUNTERS, SNAPSHOT_SCHEMA
from refrain.sinks.batches import BatchTable
from refrain.sources.snapshots import open_snapshots
from refrain.sources.tables import read_table
from refrain.storage import job_folder
from refrain.streaming.runner import StreamRunner


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical window to the counters as of its end time, as a live run would have seen them."""
    window_counts = TWENTY_SECONDS.count(read_archived_events(spark, data_dir)).select(
        "tweet_hash", "window_end", "copies"
    )
    return load_snapshots(spark, data_dir).attach_as_of(window_counts, "window_end")


def counter_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume with missing or stale (over 30 minutes old) counters due to failed snapshots."""
    return compute_hourly_counter_staleness(
        read_table(spark, data_dir, "message_events"), load_snapshots(spark, data_dir)
    )


def enrich_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each window with the latest snapshot available when it closes, while new snapshots keep arriving."""
    folder = job_folder(spark, "enrich", out_dir)
    event_replay = create_daily_replay(
        data_dir, "message_events", folder, without=["tweet"]
    )
    snapshot_replay = create_daily_replay(data_dir, "stat_snapshots", folder)
    snapshots = open_snapshots(spark, snapshot_replay.source)
    sink = BatchTable(
        folder / "windows",
        f"tweet_hash string, window_start timestamp, copies bigint, {SNAPSHOT_SCHEMA}",
    )

    def write_batch(closed_windows: DataFrame, batch_token: str) -> None:
        sink.append(snapshots.current().attach_newest(closed_windows), batch_token)

    with event_replay, StreamRunner(folder / "progress") as runner:
        runner.each_batch(
            "windows",
            TWENTY_SECONDS.count(filter_usable_events(event_replay.stream())),
            write_batch,
        )
        event_replay.play(runner.drain, alongside=snapshot_replay)
    return sink.read()


@dataclass(frozen=True)
class StaticCountersClient:
    """Offline service client that always returns the snapshot it was initialized with."""

    newest: dict[str, int | None]

    def get(self) -> dict[str, int | None]:
        return {
            "snapshot_ts": self.newest["snapshot_us"],
            **{name: self.newest[name] for name in COUNTERS},
        }


def custom_service_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each partial window result with the current counters from a pluggable service client."""
    partials = read_table(spark, data_dir, "window_partials")
    counts = partials.select(
        "partial_id", "tweet_hash", size_or_zero("tweets").alias("copies")
    )
    return with_service_response(
        counts,
        partial(StaticCountersClient, load_snapshots(spark, data_dir).newest),
        SNAPSHOT_SCHEMA,
    )
