"""Message-level reports: hash consistency, popularity and lifetime across windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.times import HOUR, period_index, period_start
from refrain.operators.components import connected_components, node_id
from refrain.operators.events import filter_usable_events
from refrain.operators.groups import (
    filter_duplicate_keys,
    top_per_group,
    with_group_totals,
)
from refrain.operators.windows import TWENTY_SECONDS, TumblingWindows, first_by_order
from refrain.schemas import EVENT_ORDER
from refrain.storage import materialize


def find_ambiguous_hashes(events: DataFrame) -> DataFrame:
    """Return hash-text pairs where the text has multiple hashes or the hash has multiple texts."""
    pairs = materialize(_count_hash_text_pairs(events.filter("tweet IS NOT NULL")))
    count_agg = (F.sum, F.lit(1))
    by_hash = with_group_totals(
        pairs, "tweet_hash", spread_by="tweet", texts_of_hash=count_agg
    )
    by_text = with_group_totals(
        materialize(by_hash), "tweet", spread_by="tweet_hash", hashes_of_text=count_agg
    )
    return by_text.filter("hashes_of_text > 1 OR texts_of_hash > 1").select(
        "tweet_hash", "tweet", "event_count", "hashes_of_text", "texts_of_hash"
    )


def find_alias_groups(events: DataFrame) -> DataFrame:
    """Assign each hash to an alias group: its connected component in the hash-text graph.

    Most texts have a single hash and cannot connect it to another, so they are excluded from the graph.
    """
    pairs = materialize(
        _count_hash_text_pairs(events).select(
            "tweet_hash", "event_count", node_id("text", "tweet").alias("b")
        )
    )
    hash_node = node_id("hash", "tweet_hash")
    components = connected_components(
        filter_duplicate_keys(pairs, "b").withColumn("a", hash_node)
    )
    hashes = (
        pairs.groupBy("tweet_hash")
        .agg(F.sum("event_count").alias("event_count"))
        .withColumn("node", hash_node)
    )
    with_component = hashes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    with_component_stats = with_group_totals(
        materialize(with_component.drop("node")),
        "component",
        spread_by="tweet_hash",
        canonical_hash=(F.min, "tweet_hash"),
        hash_count=(F.sum, F.lit(1)),
        group_events=(F.sum, "event_count"),
    )
    return with_component_stats.select(
        "tweet_hash", "canonical_hash", "hash_count", "group_events"
    )


def rank_hourly_messages(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most repeated messages per hour, with their share of that hour's events."""
    hourly_events = filter_usable_events(events).withColumn(
        "hour_start", period_start("event_ts", HOUR)
    )
    counts = hourly_events.groupBy("hour_start", "tweet_hash").agg(
        first_by_order("tweet", EVENT_ORDER), F.count("*").alias("copies")
    )
    top_messages = top_per_group(
        counts, ["hour_start"], [F.desc("copies"), "tweet_hash"], top_n
    )
    return top_messages.join(
        hourly_events.groupBy("hour_start").count(), "hour_start"
    ).selectExpr(
        "hour_start",
        "place",
        "tweet_hash",
        "tweet",
        "copies",
        "copies / count AS traffic_share",
    )


def compute_message_lifetimes(
    events: DataFrame, windows: TumblingWindows = TWENTY_SECONDS
) -> DataFrame:
    """Compute each message's window range, peak, longest consecutive streak and copy count before its last window.

    Events are pre-aggregated by window, so each message has at most one row per time window.
    """
    window_spec = Window.partitionBy("tweet_hash").orderBy("window_start")
    window_index = period_index("window_start", windows.seconds)
    streaks = (
        windows.count(filter_usable_events(events))
        .withColumn(
            "run_start",
            F.when(
                ~F.lag("window_end")
                .over(window_spec)
                .eqNullSafe(F.col("window_start")),
                window_index,
            ),
        )
        .withColumn("streak", window_index - F.max("run_start").over(window_spec) + 1)
    )
    return streaks.groupBy("tweet_hash").agg(
        F.count("*").alias("window_count"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.expr("min_by(window_start, struct(-copies, window_start)) AS peak_window"),
        F.max("copies").alias("peak_copies"),
        F.max("streak").alias("longest_streak"),
        F.expr("sum(copies) - max_by(copies, window_start) AS overwritten_copies"),
    )


def _count_hash_text_pairs(events: DataFrame) -> DataFrame:
    return (
        events.filter("tweet_hash IS NOT NULL")
        .groupBy("tweet_hash", "tweet")
        .agg(F.count("*").alias("event_count"))
    )
