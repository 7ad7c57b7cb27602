"""Window aggregations over a replayed stream. Windows close as event time advances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.times import utc_day
from refrain.operators.events import filter_usable_events
from refrain.operators.windows import TWENTY_SECONDS, TumblingWindows, first_by_order
from refrain.plans.inputs import read_archived_events, create_daily_replay
from refrain.schemas import EVENT_ORDER
from refrain.sinks.batches import BatchTable
from refrain.sources.topic import read_events
from refrain.storage import Folder, job_folder
from refrain.streaming.gate import WindowBuffer
from refrain.streaming.late_events import (
    WindowTables,
    repair_history,
    start_windows_with_late_events,
)
from refrain.streaming.runner import FileTable, StreamRunner


def watermark_closed_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_seconds: int = 20,
    delay_seconds: int = 600,
) -> DataFrame:
    """Emit each message's window once, with a watermark delay of ``delay_seconds`` for out-of-order events."""
    folder = job_folder(spark, "closed-windows", out_dir)
    replay = create_daily_replay(data_dir, "message_events", folder, without=["tweet"])
    windows = TumblingWindows(window_seconds, delay_seconds)
    window_counts = windows.count(
        filter_usable_events(replay.stream()), first_by_order("event_time", EVENT_ORDER)
    )
    with replay, StreamRunner(folder / "progress") as runner:
        closed_windows = runner.to_files(
            "windows", window_counts.drop("window_end"), folder / "windows"
        )
        replay.play(runner.drain)
    return closed_windows.read()


def checkpoint_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the windowed aggregation once per day, restoring open window state from the checkpoint."""
    folder = job_folder(spark, "daily-runs", out_dir)
    replay = create_daily_replay(data_dir, "message_events", folder)
    window_texts = TWENTY_SECONDS.list_texts(
        filter_usable_events(replay.stream()), EVENT_ORDER
    ).drop("window_end")

    def with_run_day(day: int) -> DataFrame:
        return window_texts.withColumn("run_day", F.date_from_unix_date(F.lit(day)))

    closed_windows = FileTable((folder / "windows").create(), with_run_day(0).schema)
    with replay:
        for day in replay.deliveries():
            with StreamRunner(folder / "progress") as runner:
                runner.to_files("windows", with_run_day(day), closed_windows.folder)
    return closed_windows.read()


def idle_partition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    idle_seconds: float = 5,
) -> DataFrame:
    """Close windows using the watermark of the slowest active partition.

    Lagging partitions lose no events, and idle partitions do not block progress.
    """
    folder = job_folder(spark, "partition-clocks", out_dir)
    replay = create_daily_replay(data_dir, "topic_records", folder)
    events = read_events(spark, replay.source).select(
        "tweet_hash", "event_ts", "topic_partition", "appended_at"
    )
    closed_windows = BatchTable(
        folder / "windows",
        "tweet_hash string, window_start timestamp, copies bigint, closed_day date",
    )

    def write_batch(batch: DataFrame, batch_token: str) -> None:
        closed_windows.append(
            TWENTY_SECONDS.count(
                batch, utc_day(F.max("closed_at")).alias("closed_day")
            ),
            batch_token,
        )

    with replay, StreamRunner(folder / "progress") as runner:
        WindowBuffer(idle_seconds=idle_seconds).start(events, write_batch, runner)
        replay.play(runner.drain)
    return closed_windows.read()


def late_data_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return events that arrived after their window closed, routing them to a side table instead of dropping them."""
    late_events = _run_windows_with_late_events(
        data_dir, job_folder(spark, "late-events", out_dir)
    ).late.read()
    return late_events.select(
        "event_id", "tweet_hash", "tweet", "window_end", "watermark_ts"
    )


def repair_late_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late events into the window history and return the updated windows."""
    tables = _run_windows_with_late_events(
        data_dir, job_folder(spark, "repair", out_dir)
    )
    return repair_history(tables, read_archived_events(spark, data_dir), EVENT_ORDER)


def _run_windows_with_late_events(data_dir: str, folder: Folder) -> WindowTables:
    replay = create_daily_replay(data_dir, "message_events", folder)
    with replay, StreamRunner(folder / "progress") as runner:
        tables = start_windows_with_late_events(
            filter_usable_events(replay.stream()), EVENT_ORDER, folder, runner
        )
        replay.play(runner.drain)
    return tables
