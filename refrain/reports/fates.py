"""Per-record outcomes of the aggregate job, derived from the topic alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.times import DAY, period_index, utc_day
from refrain.operators.events import decode_records
from refrain.operators.groups import with_group_totals
from refrain.operators.ordered import (
    SLICE,
    count_before,
    min_before,
    with_ordered_measures,
    with_quantile_slices,
)
from refrain.operators.windows import TWENTY_SECONDS, TumblingWindows
from refrain.schemas import RECORD_ORDER
from refrain.storage import materialize, release_materialized


def classify_record_outcomes(
    records: DataFrame, windows: TumblingWindows = TWENTY_SECONDS
) -> DataFrame:
    """Return each record's window, the window's ``closed_day`` and the outcome (``fate``), assuming daily batches.

    Invalid records are ``quarantined``. Valid records are ``open`` if their window never closes, or ``late`` if it
    closed before the day they arrived. Of the rest, those in their hash's latest window are ``stored`` with a 1-based
    ``content_position``, and the others are ``overwritten``. The JSON is parsed once, and no text is shuffled.
    """
    sliced = with_quantile_slices(records.select(*RECORD_ORDER, "value"), *RECORD_ORDER)
    decoded = materialize(
        decode_records(sliced).select(*RECORD_ORDER, SLICE, "tweet_hash", "event_ts")
    )
    events = decoded.filter("event_ts IS NOT NULL").withColumns(
        {"window_end": windows.end(), "day": utc_day("appended_at")}
    )
    with_close_day = events.join(
        _get_window_close_days(events).hint("rebalance"), "window_end"
    )
    on_time_window_end = F.when(
        F.col("closed_day") >= F.col("day"), F.col("window_end")
    )
    with_last_window = with_group_totals(
        with_close_day,
        "tweet_hash",
        "record_id",
        last_window=(F.max, on_time_window_end),
    )
    outcome = (
        F.when(F.isnull("closed_day"), "open")
        .when(F.col("closed_day") < F.col("day"), "late")
        .when(F.col("window_end") < F.col("last_window"), "overwritten")
        .otherwise("stored")
    )
    quarantined = decoded.filter("event_ts IS NULL").withColumn(
        "fate", F.lit("quarantined")
    )
    all_records = with_last_window.withColumn("fate", outcome).unionByName(
        quarantined, allowMissingColumns=True
    )
    classified = materialize(all_records.drop("event_ts", "day", "last_window"))
    release_materialized(decoded)

    columns = "record_id", "tweet_hash", "window_end", "closed_day", "fate"
    stored = with_ordered_measures(
        classified.filter("fate = 'stored'"),
        ["tweet_hash"],
        RECORD_ORDER,
        earlier=count_before(),
    )
    with_position = stored.select(
        *columns, (F.col("earlier") + 1).alias("content_position")
    )
    return with_position.unionByName(
        classified.filter("fate != 'stored'").select(*columns), allowMissingColumns=True
    )


def _get_window_close_days(events: DataFrame) -> DataFrame:
    """For each ``window_end``, return the earliest arrival day of an event timestamped at or after it.

    Daily maximum event times and window ends are unioned and sorted by descending time, so each window's close day
    is the running minimum of the preceding days. This avoids a range join between days and windows.
    """
    daily_max_times = events.groupBy("day").agg(F.max("event_ts").alias("time"))
    window_ends = events.select(F.col("window_end").alias("time")).distinct()
    timeline = daily_max_times.unionByName(
        window_ends, allowMissingColumns=True
    ).withColumns(
        {
            "age": -F.unix_micros("time"),
            "is_window": F.isnull("day"),
            SLICE: -period_index("time", DAY),
        }
    )
    with_close_day = with_ordered_measures(
        timeline, [], ["age", "is_window"], closed_day=min_before(F.col("day"))
    )
    return with_close_day.filter("is_window").select(
        F.col("time").alias("window_end"), "closed_day"
    )
