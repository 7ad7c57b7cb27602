"""Build and maintain stored documents: one per message, with its latest window and the counters as of that time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.lists import first_non_null, size_or_zero
from refrain.functions.text import clean_text, content_hash
from refrain.functions.times import (
    format_timestamp,
    parse_timestamp,
    add_seconds,
    utc_day,
)
from refrain.operators.enrich import Snapshots, with_counters
from refrain.operators.groups import last_per_key
from refrain.operators.ordered import (
    SLICE,
    count_before,
    lead_value,
    max_before,
    with_ordered_measures,
    with_quantile_slices,
)
from refrain.operators.windows import (
    TWENTY_SECONDS,
    TumblingWindows,
    filter_latest_window,
    expand_copies,
)
from refrain.schemas import COUNTERS, DOCUMENT_FIELDS
from refrain.storage import materialize

# Maps window result columns to stored document columns.
STORED_COLUMN_NAMES = {
    "tweet_hash": "hash",
    "tweets": "content",
    "event_time": "timestamp",
}


def to_documents(results: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert window results enriched with counters to the document schema, with ``extra_columns`` first."""
    return results.withColumnsRenamed(STORED_COLUMN_NAMES).select(
        *extra_columns, *DOCUMENT_FIELDS
    )


def documents_from_lines(
    lines: DataFrame, snapshots: Snapshots, windows: TumblingWindows = TWENTY_SECONDS
) -> DataFrame:
    """Build one document per message from raw lines, with the counters as of the end of its latest window.

    Duplicates are shuffled as a count, and only the latest window is hashed and expanded into an array of texts.
    """
    window_counts = (
        lines.filter("value IS NOT NULL")
        .groupBy(
            clean_text(F.col("value")).alias("tweet"),
            windows.end("received_at").alias("window_end"),
        )
        .agg(F.count("*").alias("copies"), F.min("received_at").alias("first_ts"))
    )
    latest = last_per_key(window_counts, ["tweet"], ["window_end"]).withColumns(
        {
            "tweet_hash": content_hash("tweet"),
            "event_time": format_timestamp("first_ts"),
        }
    )
    return to_documents(expand_copies(snapshots.attach_as_of(latest, "window_end")))


def documents_from_events(
    events: DataFrame,
    order_by: Sequence[str],
    snapshots: Snapshots,
    windows: TumblingWindows = TWENTY_SECONDS,
) -> DataFrame:
    """Build one document per hash from all its events, with the counters as of the end of its latest window."""
    latest = windows.list_texts(
        filter_latest_window(events.withColumn("window_start", windows.start())),
        order_by,
    )
    return to_documents(snapshots.attach_as_of(latest, "window_end"))


def with_content_hash(documents: DataFrame) -> DataFrame:
    """Copy ``hash`` to ``old_hash`` and recompute it from the first non-null text, or set it to null without one."""
    return documents.withColumns(
        {"old_hash": F.col("hash"), "hash": content_hash(first_non_null("content"))}
    )


def deduplicate_rekeyed(rekeyed: DataFrame) -> DataFrame:
    """Keep the latest document per new hash, with the number of documents sharing that hash in ``merged_count``."""
    recency = F.struct(parse_timestamp("timestamp"), "old_hash")
    latest_document = F.max_by(F.struct(*DOCUMENT_FIELDS[1:], "old_hash"), "recency")
    merged = (
        rekeyed.withColumn("recency", recency)
        .groupBy("hash")
        .agg(latest_document.alias("winner"), F.count("*").alias("merged_count"))
    )
    return merged.select("hash", "winner.*", "merged_count")


def backfill_counters(
    documents: DataFrame,
    snapshots: Snapshots,
    windows: TumblingWindows = TWENTY_SECONDS,
) -> DataFrame:
    """Backfill documents whose counters are all null.

    Only documents with a matching snapshot are returned, with the snapshot timestamp in ``filled_from``.
    """
    missing_counters = documents.filter(
        " AND ".join(f"{name} IS NULL" for name in COUNTERS)
    ).drop(*COUNTERS)
    backfilled = snapshots.attach_as_of(
        missing_counters, windows.end(parse_timestamp("timestamp"))
    )
    return backfilled.filter("snapshot_ts IS NOT NULL").select(
        *DOCUMENT_FIELDS, F.col("snapshot_ts").alias("filled_from")
    )


def find_expired_documents(documents: DataFrame, retention_seconds: int) -> DataFrame:
    """Return documents more than ``retention_seconds`` older than the latest one, with their ``archive_day``."""
    timestamp = parse_timestamp("timestamp")
    cutoff = documents.select(
        add_seconds(F.max(timestamp), -retention_seconds)
    ).scalar()
    return documents.filter(timestamp < cutoff).withColumn(
        "archive_day", utc_day(timestamp)
    )


def build_version_history(writes: DataFrame) -> DataFrame:
    """Assign version numbers to each hash's valid writes, link each to its successor, and flag out-of-order windows."""
    valid_writes = with_counters(with_quantile_slices(writes, "write_id")).filter("ok")
    projected = valid_writes.select(
        "write_id",
        F.col("tweet_hash").alias("hash"),
        "window_end",
        size_or_zero("tweets").alias("copies"),
        "total_cases_count",
        SLICE,
    )
    history = with_ordered_measures(
        materialize(projected.distinct()),
        ["hash"],
        ["write_id"],
        earlier=count_before(),
        replaced_by=lead_value(F.col("write_id")),
        newest_window=max_before(F.col("window_end")),
    )
    return history.selectExpr(
        "write_id",
        "hash",
        "earlier + 1 AS version_no",
        "replaced_by",
        "window_end",
        "coalesce(window_end < newest_window, false) AS went_back",
        "copies",
        "total_cases_count",
    )
