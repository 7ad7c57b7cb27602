"""Match reposts to their likely original posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    add_seconds,
)
from refrain.operators.events import with_markup
from refrain.operators.groups import last_per_key
from refrain.operators.ordered import (
    max_before,
    with_ordered_measures,
    with_quantile_slices,
)
from refrain.session import run_concurrently
from refrain.sinks.keyed import KeyedTable
from refrain.storage import Folder, cached
from refrain.streaming.runner import StreamRunner

_MATCH_SCHEMA = (
    "line_id bigint, tweet_hash string, origin_line_id bigint, delay_us bigint"
)


def start_repost_matching(
    lines: DataFrame,
    folder: Folder,
    runner: StreamRunner,
    lookback_seconds: int = 10 * MINUTE,
) -> KeyedTable:
    """Upsert one row per repost with its original post, if any. The stream must be in ``received_at`` order."""
    posts = (
        with_markup(lines)
        .filter("tweet != ''")
        .select("line_id", "tweet_hash", "is_repost", "received_at")
    )
    matches = KeyedTable(folder, _MATCH_SCHEMA, ["line_id"])
    state_table = runner.carried_state("recent", posts.schema)

    def match_batch(batch_df: DataFrame, batch_token: str) -> None:
        with cached(
            batch_df.unionByName(state_table.read_last(before=batch_token)).distinct()
        ) as recent_posts:
            run_concurrently(
                runner.spark,
                lambda: matches.upsert(
                    match_reposts(recent_posts, lookback_seconds), batch_token
                ),
                lambda: state_table.append(
                    _prune_posting_state(recent_posts, lookback_seconds), batch_token
                ),
            )

    runner.each_batch("reposts", posts, match_batch)
    return matches


def match_reposts(posts: DataFrame, lookback_seconds: int) -> DataFrame:
    """Match each repost to the latest original post of the same message within ``lookback_seconds``.

    The latest original is forward-filled per message in time order, which avoids a self-join.
    """
    original_post = F.when(~F.col("is_repost"), F.struct("received_at", "line_id"))
    sliced = with_quantile_slices(posts, "received_at")
    with_origin = with_ordered_measures(
        sliced,
        ["tweet_hash"],
        ["received_at", "is_repost"],
        origin=max_before(original_post),
    )
    delay_us = micros_between("origin.received_at", "received_at")
    within_lookback = delay_us <= lookback_seconds * MICROS_PER_SECOND
    return with_origin.filter("is_repost").select(
        "line_id",
        "tweet_hash",
        F.when(within_lookback, F.col("origin.line_id")).alias("origin_line_id"),
        F.when(within_lookback, delay_us).alias("delay_us"),
    )


def _prune_posting_state(posts: DataFrame, lookback_seconds: int) -> DataFrame:
    """Keep each message's latest original post within the lookback period, plus pending reposts.

    Reposts at the latest timestamp are pending because more posts with that timestamp may still arrive.
    """
    with_max_ts = posts.withColumn(
        "newest", posts.select(F.max("received_at")).scalar()
    )
    original_posts = with_max_ts.filter(
        ~F.col("is_repost")
        & (F.col("received_at") >= add_seconds("newest", -lookback_seconds))
    )
    pending_reposts = with_max_ts.filter("is_repost AND received_at = newest")
    return last_per_key(
        original_posts, ["tweet_hash"], ["received_at", "line_id"]
    ).unionByName(pending_reposts)
