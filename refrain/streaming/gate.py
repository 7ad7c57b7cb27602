"""Window buffering with a custom watermark, for cases Spark's built-in watermark does not support.

Spark tracks the maximum event time across all partitions and silently drops late events. ``WindowBuffer`` can
track the slowest active partition instead, and routes late events and rows with no event time to handlers.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from refrain.functions.times import MICROS_PER_SECOND
from refrain.operators.windows import TWENTY_SECONDS, TumblingWindows
from refrain.session import run_concurrently
from refrain.streaming.runner import BatchHandler, StreamRunner

_WATERMARK_STATE_SCHEMA = "lane bigint, newest_us bigint, heard_us bigint, previous_us bigint, watermark_us bigint"


def _discard_events(_events: DataFrame, _token: str) -> None:
    """Discard the events (default no-op handler)."""


@dataclass(frozen=True)
class WindowBuffer:
    """Buffers events until their window closes, then emits all of the window's events together.

    Without ``idle_seconds``, the watermark follows the maximum event time. With it, the watermark follows the
    lowest maximum event time among active partitions. A ``topic_partition`` is active if its latest ``appended_at``
    is within ``idle_seconds`` of the latest overall. In both cases the watermark lags by the window delay and
    never decreases.
    """

    windows: TumblingWindows = TWENTY_SECONDS
    idle_seconds: float | None = None

    def start(
        self,
        events: DataFrame,
        on_closed: BatchHandler,
        runner: StreamRunner,
        on_late: BatchHandler = _discard_events,
        on_untimed: BatchHandler = _discard_events,
    ) -> None:
        """Call ``on_closed`` with a static DataFrame of the events whose windows close in each micro-batch.

        ``closed_at`` is the stream time at closing: the latest append time or, without partition tracking, the
        maximum event time. ``on_late`` receives events whose window had already closed, with their ``window_end``
        and the ``watermark_ts`` they missed. ``on_untimed`` receives rows with a null ``event_ts``, which do not
        affect the watermark state.
        """
        events = events.withColumn("window_end", self.windows.end())
        watermark_state = runner.carried_state("clocks", _WATERMARK_STATE_SCHEMA)
        event_buffer = runner.carried_state("waiting", events.schema)

        def route_batch(batch_df: DataFrame, batch_token: str) -> None:
            timed = batch_df.where("event_ts IS NOT NULL")
            untimed = batch_df.where("event_ts IS NULL").drop("window_end")
            new_state = self._advance(
                watermark_state.read_last(before=batch_token), timed
            )
            prev_watermark, watermark, stream_time = _max_timestamp_literals(
                new_state, "previous_us", "watermark_us", "heard_us"
            )
            late = timed.where(_is_window_closed(prev_watermark)).withColumn(
                "watermark_ts", prev_watermark
            )
            on_time = timed.where(~_is_window_closed(prev_watermark)).unionByName(
                event_buffer.read_last(before=batch_token)
            )
            closed = (
                on_time.where(_is_window_closed(watermark))
                .drop("window_end")
                .withColumn("closed_at", stream_time)
            )
            run_concurrently(
                runner.spark,
                lambda: on_closed(closed, batch_token),
                lambda: on_late(late, batch_token),
                lambda: on_untimed(untimed, batch_token),
                lambda: event_buffer.append(
                    on_time.where(~_is_window_closed(watermark)), batch_token
                ),
                lambda: watermark_state.append(
                    runner.spark.createDataFrame(new_state).coalesce(1), batch_token
                ),
            )

        runner.each_batch("gate", events, route_batch, reused=True)

    def _advance(self, state_df: DataFrame, batch_df: DataFrame) -> pa.Table:
        """Return the state after ``batch_df``: one row per topic partition, with the previous and new watermarks."""
        partition_expr, activity_col = (
            ("0L", "event_ts")
            if self.idle_seconds is None
            else ("topic_partition", "appended_at")
        )
        timestamps = batch_df.selectExpr(
            f"{partition_expr} AS lane",
            "unix_micros(event_ts) AS newest_us",
            f"unix_micros({activity_col}) AS heard_us",
        )
        max_exprs = [
            F.max(name).alias(name)
            for name in ("newest_us", "heard_us", "watermark_us")
        ]
        partitions = (
            timestamps.unionByName(state_df, allowMissingColumns=True)
            .groupBy("lane")
            .agg(*max_exprs)
            .collect()
        )

        prev_watermark = watermark = max(
            (row.watermark_us for row in partitions if row.watermark_us is not None),
            default=None,
        )
        if partitions:
            idle_cutoff = max(row.heard_us for row in partitions) - int(
                (self.idle_seconds or 0) * MICROS_PER_SECOND
            )
            min_active_time = min(
                row.newest_us for row in partitions if row.heard_us >= idle_cutoff
            )
            candidate = min_active_time - self.windows.delay_seconds * MICROS_PER_SECOND
            watermark = (
                candidate if prev_watermark is None else max(prev_watermark, candidate)
            )
        watermarks = {"previous_us": prev_watermark, "watermark_us": watermark}
        return pa.Table.from_pylist(
            [row.asDict() | watermarks for row in partitions],
            to_arrow_schema(state_df.schema),
        )


def _max_timestamp_literals(state: pa.Table, *columns: str) -> list[Column]:
    """Return the maximum of each column as a timestamp literal."""
    return [
        F.timestamp_micros(F.lit(pc.max(state[name]).as_py()).cast("bigint"))
        for name in columns
    ]


def _is_window_closed(watermark: Column) -> Column:
    """Return whether an event's window is closed. Always false if the watermark is null."""
    return (F.col("window_end") <= watermark).eqNullSafe(True)
