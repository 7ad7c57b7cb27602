"""Sessionization of repeated messages by inactivity gap.

Spark's session windows emit a session only after the watermark has passed it. Here a session accepts
arbitrarily late events, which may extend it or merge it with the next session.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    add_seconds,
)
from refrain.operators.rows import get_column_bounds
from refrain.sinks.keyed import KeyedTable
from refrain.storage import Folder, cached
from refrain.streaming.runner import StreamRunner


def start_sessions(
    events: DataFrame,
    order_by: Sequence[str],
    folder: Folder,
    runner: StreamRunner,
    gap_seconds: int = 60,
) -> KeyedTable:
    """Maintain a table of sessions in which consecutive events are at most ``gap_seconds`` apart.

    ``first_arrival`` holds the ``order_by`` columns of the session's first event in that order.
    """
    sessions = KeyedTable(
        folder,
        _build_partial_sessions(events, order_by, gap_seconds).schema,
        ["tweet_hash", "first_ts"],
    )

    def upsert_sessions(batch: DataFrame, token: str) -> None:
        with cached(_build_partial_sessions(batch, order_by, gap_seconds)) as partials:
            earliest_ts, _ = get_column_bounds(partials, "first_ts")
            within_gap = F.col("last_ts") >= add_seconds(earliest_ts, -gap_seconds)
            existing = sessions.matching(
                partials, ["tweet_hash"], before=token, where=within_gap
            )
            sessions.upsert(
                _merge_sessions(partials, existing, gap_seconds),
                token,
                remove=F.col("superseded"),
            )

    runner.each_batch(
        "sessions", events.select("tweet_hash", "event_ts", *order_by), upsert_sessions
    )
    return sessions


def _build_partial_sessions(
    events: DataFrame, order_by: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Pre-aggregate events per message and ``gap_seconds`` time bucket, which cannot contain a session break.

    This bounds the rows per message by its time span rather than by its event count.
    """
    partials = events.groupBy(
        "tweet_hash", period_index("event_ts", gap_seconds).alias("period")
    ).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count("*").alias("copies"),
        F.min(F.struct(*order_by)).alias("first_arrival"),
    )
    return partials.drop("period")


def _merge_sessions(
    partials: DataFrame, existing: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return new and updated sessions, plus ``superseded`` rows for existing keys that a merge replaces."""
    combined = partials.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )
    by_time = Window.partitionBy("tweet_hash").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        by_time.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        micros_between(previous_end, "first_ts") <= gap_seconds * MICROS_PER_SECOND,
        None,
    ).otherwise(F.col("first_ts"))
    merged = (
        combined.withColumn("opens", session_start)
        .withColumn("session_ts", F.max("opens").over(by_time))
        .groupBy("tweet_hash", "session_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("copies").alias("copies"),
            F.min("first_arrival").alias("first_arrival"),
            F.bool_or("is_new").alias("changed"),
            F.collect_list(F.when(~F.col("is_new"), F.col("first_ts"))).alias(
                "stored_keys"
            ),
        )
    )
    keys = F.explode(F.array_union(F.array("session_ts"), "stored_keys"))
    return (
        merged.filter("changed")
        .withColumn("first_ts", keys)
        .selectExpr("*", "first_ts != session_ts AS superseded")
    )
