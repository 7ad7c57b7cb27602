"""Streaming trend detection: top hashtags, monitored terms and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.markup import extract_hashtags
from refrain.functions.text import contains_word
from refrain.functions.times import HOUR, period_start, add_seconds
from refrain.operators.groups import top_per_group
from refrain.operators.sketches import FREQUENT_ITEMS_SCHEMA, update_frequent_items
from refrain.sinks.batches import BatchStateTable
from refrain.sinks.keyed import KeyedTable
from refrain.sources.snapshots import SnapshotFeed, TableWithCounters
from refrain.storage import Folder
from refrain.streaming.runner import StreamRunner

HEALTH_TERMS = ("fever", "mask", "vaccine")

_RANKING_SCHEMA = "hour_start timestamp, place int, hashtag string, line_count bigint"
_TERM_COUNTS_SCHEMA = (
    "hour_start timestamp, term string, event_count bigint, message_count bigint"
)


def start_trending_hashtags(
    lines: DataFrame, folder: Folder, runner: StreamRunner, top_n: int = 10
) -> KeyedTable:
    """Maintain the ``top_n`` hashtags per hour, deduplicating lines by ``line_id``.

    Spark's state store holds the IDs and counts. Counts never decrease, so an hour's new top N can be computed
    from its previous top N and the hashtags updated in the current micro-batch.
    """
    ranking = KeyedTable(folder, _RANKING_SCHEMA, ["hour_start", "place"])
    tagged_lines = lines.filter(F.col("value").contains("#")).select(
        "line_id",
        period_start("received_at", HOUR).alias("hour_start"),
        extract_hashtags(F.col("value")).alias("hashtags"),
    )
    occurrences = tagged_lines.dropDuplicates(["line_id"]).select(
        "hour_start", F.explode("hashtags").alias("hashtag")
    )
    counts = occurrences.groupBy(*occurrences.columns).agg(
        F.count("*").alias("line_count")
    )

    def upsert_ranking(updates: DataFrame, token: str) -> None:
        previous_top = ranking.matching(updates, ["hour_start"], before=token).drop(
            "place"
        )
        candidates = (
            updates.unionByName(previous_top)
            .groupBy(*occurrences.columns)
            .agg(F.max("line_count").alias("line_count"))
        )
        ranking.upsert(
            top_per_group(
                candidates, ["hour_start"], [F.desc("line_count"), "hashtag"], top_n
            ),
            token,
        )

    runner.each_batch("hashtags", counts, upsert_ranking, mode="update", reused=True)
    return ranking


def start_term_watch(
    events: DataFrame,
    snapshots: SnapshotFeed,
    folder: Folder,
    runner: StreamRunner,
    terms: Sequence[str] = HEALTH_TERMS,
) -> TableWithCounters:
    """Maintain hourly event and distinct message counts per term, with new cases as of the end of the hour.

    Each mention is counted twice in Spark's state store: under its message hash, and under a null hash for the
    hourly total. A message is new for the hour if all its mentions have the same micro-batch timestamp.
    """
    results = KeyedTable(folder, _TERM_COUNTS_SCHEMA, ["hour_start", "term"])
    matched_terms = F.array(
        *[
            F.when(contains_word(F.col("tweet"), term), term)
            for term in dict.fromkeys(terms)
        ]
    )
    mentions = events.select(
        period_start("event_ts", HOUR).alias("hour_start"),
        F.explode(matched_terms.cast("array<string>")).alias("term"),
        "tweet_hash",
        F.current_timestamp().alias("batch_ts"),
    ).filter("term IS NOT NULL")
    with_rollup_rows = mentions.withColumn(
        "tweet_hash", F.expr("explode(array(tweet_hash, NULL))")
    )
    updates = with_rollup_rows.groupBy(*results.keys, "tweet_hash").agg(
        F.count("*").alias("event_count"),
        F.expr("min(batch_ts) = max(batch_ts)").alias("is_new"),
    )

    def upsert_term_counts(batch: DataFrame, token: str) -> None:
        batch_counts = batch.selectExpr(
            *results.keys,
            "event_count",
            "bigint(tweet_hash IS NOT NULL) AS message_count",
        )
        grouped = batch_counts.unionByName(
            results.matching(batch_counts, before=token)
        ).groupBy(*results.keys)
        results.upsert(
            grouped.agg(F.max("event_count"), F.sum("message_count")).toDF(
                *results.schema.names
            ),
            token,
        )

    runner.each_batch(
        "terms",
        updates.filter("tweet_hash IS NULL OR is_new"),
        upsert_term_counts,
        mode="update",
        reused=True,
    )
    return TableWithCounters(
        results, snapshots, add_seconds("hour_start", HOUR), ("new_cases_count",)
    )


def start_heavy_hitters(
    events: DataFrame, folder: Folder, runner: StreamRunner, capacity: int = 2_000
) -> BatchStateTable:
    """Maintain a sketch of up to ``capacity`` hashes, each undercounted by at most 1/capacity of all events.

    The table's latest write is the current sketch; read it with ``sketches.get_frequent_items``.
    """
    sketch_table = BatchStateTable(folder, FREQUENT_ITEMS_SCHEMA)

    def update_sketch(batch: DataFrame, token: str) -> None:
        sketch_table.append(
            update_frequent_items(
                batch, sketch_table.read_last(before=token), capacity
            ),
            token,
        )

    runner.each_batch(
        "heavy-hitters", events.select(F.col("tweet_hash").alias("item")), update_sketch
    )
    return sketch_table
