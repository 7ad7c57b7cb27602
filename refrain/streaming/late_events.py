"""Capture events that arrive after their window closes and backfill them into the history table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refrain.functions.lists import size_or_zero
from refrain.operators.windows import WINDOW_GROUP_KEYS, TWENTY_SECONDS, TumblingWindows
from refrain.schemas import as_struct
from refrain.sinks.batches import BatchTable
from refrain.sinks.keyed import KeyedTable
from refrain.storage import Folder
from refrain.streaming.gate import WindowBuffer
from refrain.streaming.runner import StreamRunner

_HISTORY_SCHEMA = "tweet_hash string, window_start timestamp, tweets array<string>, event_time string, late_copies bigint"


class WindowTables(NamedTuple):
    """Output tables for closed windows and late events."""

    history: KeyedTable
    late: BatchTable


def start_windows_with_late_events(
    events: DataFrame,
    order_cols: Sequence[str],
    folder: Folder,
    runner: StreamRunner,
    windows: TumblingWindows = TWENTY_SECONDS,
) -> WindowTables:
    """Write closed windows to a history table and route late events to a separate table."""
    late_schema = StructType(
        [*events.schema, *as_struct("window_end timestamp, watermark_ts timestamp")]
    )
    tables = WindowTables(
        KeyedTable(folder / "history", _HISTORY_SCHEMA, WINDOW_GROUP_KEYS),
        BatchTable(folder / "late", late_schema),
    )

    def upsert_closed_windows(closed: DataFrame, batch_token: str) -> None:
        tables.history.upsert(
            windows.list_texts(closed, order_cols).withColumn("late_copies", F.lit(0)),
            batch_token,
        )

    WindowBuffer(windows).start(
        events, upsert_closed_windows, runner, on_late=tables.late.append
    )
    return tables


def repair_history(
    tables: WindowTables,
    events: DataFrame,
    order_cols: Sequence[str],
    windows: TumblingWindows = TWENTY_SECONDS,
) -> DataFrame:
    """Recompute windows that had late events from the archived ``events`` and return the updated history rows.

    This is idempotent because each affected group is overwritten rather than appended to.
    """
    late_counts = windows.count(tables.late.read()).select(
        *WINDOW_GROUP_KEYS, F.col("copies").alias("late_copies")
    )
    affected_events = events.withColumn("window_start", windows.start()).join(
        late_counts, list(WINDOW_GROUP_KEYS)
    )
    tables.history.upsert(
        windows.list_texts(
            affected_events, order_cols, F.max("late_copies").alias("late_copies")
        )
    )
    emitted_copies = (size_or_zero("tweets") - F.col("late_copies")).alias(
        "emitted_copies"
    )
    return tables.history.matching(late_counts).select(
        *WINDOW_GROUP_KEYS, "tweets", "event_time", emitted_copies, "late_copies"
    )
