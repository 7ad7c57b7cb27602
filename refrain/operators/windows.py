"""Event-time windows per message. Events must have a ``tweet_hash`` and an ``event_ts``.

The window is part of every shuffle key, so a hot message is distributed over as many tasks as it has
windows, and every aggregate is partially computed map-side.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.lists import size_or_zero
from refrain.functions.times import (
    format_timestamp,
    period_end,
    period_start,
    add_seconds,
)

WINDOW_GROUP_KEYS = ("tweet_hash", "window_start")


@dataclass(frozen=True)
class TumblingWindows:
    """Epoch-aligned windows ``[window_start, window_end)``.

    On a table every window counts. On a stream a window is emitted once, when the newest event time has
    passed its end by ``delay_seconds``, and events that come after that are dropped.
    """

    seconds: int = 20
    delay_seconds: int = 0

    def __post_init__(self):
        if self.seconds <= 0 or self.delay_seconds < 0:
            raise ValueError(
                f"a window needs a positive length and no negative delay: {self}"
            )

    def start(self, timestamp: Column | str = "event_ts") -> Column:
        return period_start(timestamp, self.seconds)

    def end(self, timestamp: Column | str = "event_ts") -> Column:
        return period_end(timestamp, self.seconds)

    def aggregate(
        self,
        events: DataFrame,
        *aggregates: Column,
        by: Sequence[str] = ("tweet_hash",),
    ) -> DataFrame:
        """Return one row per key and window, with the window bounds and the given aggregates.

        An existing ``window_start`` column is reused, which preserves the partitioning of an upstream join.
        """
        if "window_start" not in events.columns:
            events = self._place(events)
        grouped = (
            events.groupBy(*by, *_window_keys(events)).agg(*aggregates).drop("window")
        )
        return grouped.withColumn(
            "window_end", add_seconds("window_start", self.seconds)
        )

    def once_each(self, events: DataFrame, id_column: str) -> DataFrame:
        """Deduplicate events by ``id_column`` within each window, keeping all events with a null id.

        Streaming queries evict a window's state when it closes, since later duplicates are dropped as late data.
        """
        windowed = self._place(events)
        deduplicated = windowed.filter(F.isnotnull(id_column)).dropDuplicates(
            [id_column, *_window_keys(windowed)]
        )
        return deduplicated.unionByName(windowed.filter(F.isnull(id_column)))

    def count(self, events: DataFrame, *aggregates: Column) -> DataFrame:
        """Count ``copies`` per hash and window, along with any additional aggregates."""
        return self.aggregate(events, F.count("*").alias("copies"), *aggregates)

    def list_texts(
        self, events: DataFrame, order: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Collect ``tweets`` in arrival ``order`` per hash and window, with the first event's ``event_time``."""
        sorted_events = F.sort_array(F.collect_list(F.struct(*order, "tweet")))
        return self.aggregate(
            events,
            sorted_events["tweet"].alias("tweets"),
            first_by_order("event_time", order),
            *aggregates,
        )

    def count_texts(self, events: DataFrame) -> DataFrame:
        """Count ``copies`` per ``tweet`` and window, with the earliest ``event_time``, for events from the collect job.

        Texts within a group are identical, so no list is needed in the shuffle or state. See ``expand_copies``.
        """
        first_event_time = format_timestamp(F.min("event_ts")).alias("event_time")
        return self.aggregate(
            events,
            F.count("*").alias("copies"),
            first_event_time,
            by=("tweet_hash", "tweet"),
        )

    def _place(self, events: DataFrame) -> DataFrame:
        windowed = events.withColumn("window_start", self.start())
        if not events.isStreaming:
            return windowed
        # Spark's watermark starts at the Unix epoch and would drop pre-1970 events even from the first batch.
        return (
            windowed.withColumn(
                "_clock", F.greatest("event_ts", F.timestamp_seconds(F.lit(0)))
            )
            .withWatermark("_clock", f"{self.delay_seconds} seconds")
            .withColumn("window", F.window("_clock", f"{self.seconds} seconds"))
        )


TWENTY_SECONDS = TumblingWindows()


def _window_keys(events: DataFrame) -> list[str]:
    """Return the window grouping keys. Streams also need Spark's ``window`` so the watermark can evict state."""
    return ["window_start", "window"] if events.isStreaming else ["window_start"]


def first_by_order(column: str, order: Sequence[str]) -> Column:
    """Return an aggregate that selects ``column`` from the group's first row by ``order``, even if it is null."""
    return F.min_by(column, F.struct(*order)).alias(column)


def filter_latest_window(df: DataFrame) -> DataFrame:
    """Return the rows with the latest ``window_start`` for each hash.

    The latest window is computed from the keys alone, so a hot key's texts are never all shuffled to one task.
    """
    latest_windows = df.groupBy("tweet_hash").agg(
        F.max("window_start").alias("window_start")
    )
    return df.join(latest_windows, list(WINDOW_GROUP_KEYS), "left_semi")


def expand_copies(groups: DataFrame) -> DataFrame:
    """Replace ``tweet`` and ``copies`` with a ``tweets`` array that repeats the text once per copy."""
    tweets = F.array_repeat("tweet", F.col("copies").cast("int"))
    return groups.withColumn("tweets", tweets).drop("tweet", "copies")


def merge_partial_results(partials: DataFrame) -> DataFrame:
    """Concatenate each group's partial lists in ``partial_id`` order, keeping the first partial's ``event_time``.

    Partials that were written more than once are deduplicated.
    """
    tweets = F.coalesce("tweets", F.array().cast("array<string>")).alias("tweets")
    sorted_partials = F.sort_array(
        F.collect_set(F.struct("partial_id", "event_time", tweets))
    )
    merged = partials.groupBy(*WINDOW_GROUP_KEYS).agg(sorted_partials.alias("pieces"))
    return merged.select(
        *WINDOW_GROUP_KEYS,
        F.flatten("pieces.tweets").alias("tweets"),
        F.col("pieces")[0]["event_time"].alias("event_time"),
        size_or_zero("pieces").alias("partial_count"),
    ).withColumn("copies", size_or_zero("tweets"))


def sliding_counts(
    events: DataFrame, window_seconds: int = 60, slide_seconds: int = 20
) -> DataFrame:
    """Return the count and first and last timestamps per hash, in windows that start every ``slide_seconds``."""
    counts = events.groupBy(
        "tweet_hash",
        F.window("event_ts", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
    ).agg(
        F.count("*").alias("copies"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return counts.select(
        "tweet_hash",
        F.col("window.start").alias("window_start"),
        "copies",
        "first_ts",
        "last_ts",
    )


def counts_with_previous(
    events: DataFrame, windows: TumblingWindows = TWENTY_SECONDS
) -> DataFrame:
    """Count ``copies`` per hash and window, with the preceding window's count as ``previous_copies``.

    Each event is exploded into its own window and the next, so a single aggregation replaces a self-join.
    """
    exploded = events.select(
        "tweet_hash", "event_ts", F.explode(F.lit([0, windows.seconds])).alias("ahead")
    )
    window_start = add_seconds(windows.start(), F.col("ahead")).alias("window_start")
    counts = exploded.groupBy("tweet_hash", window_start).agg(
        F.count_if(F.col("ahead") == 0).alias("copies"),
        F.count_if(F.col("ahead") > 0).alias("previous_copies"),
    )
    return counts.filter("copies > 0")
