"""The aggregate job: aggregates topic records into one document per message."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.text import content_hash
from refrain.operators.documents import STORED_COLUMN_NAMES, to_documents
from refrain.operators.events import (
    get_valid_events,
    decode_records,
    get_rejected_records,
)
from refrain.operators.groups import last_per_key
from refrain.operators.rows import assert_rows
from refrain.operators.user_code import TypedMapping
from refrain.operators.windows import (
    TWENTY_SECONDS,
    TumblingWindows,
    filter_latest_window,
    expand_copies,
)
from refrain.schemas import COUNTERS
from refrain.session import run_concurrently
from refrain.sinks.batches import BatchTable
from refrain.sinks.keyed import KeyedTable
from refrain.sinks.store import Store, has_null_key
from refrain.sources.snapshots import SnapshotFeed, TableWithCounters
from refrain.storage import Folder, cached
from refrain.streaming.gate import WindowBuffer
from refrain.streaming.runner import StreamRunner

_CLOSING_ORDER = "_closing_order"
_HISTORY_SCHEMA = (
    "window_end timestamp, hash string, content array<string>, timestamp string"
)


@dataclass(frozen=True)
class AggregateOptions:
    """Options controlling how the aggregate job groups events.

    Attributes:
        window_seconds: Window duration.
        delay_seconds: Watermark delay allowed for out-of-order events.
        idle_seconds: If set, the watermark follows the slowest partition active within this timeout.
        content_hashes: Whether events come from the collect job, so open windows can store a count instead of a list.
            If enabled, an event whose hash does not match its text fails the job.
        identity: If set, the JSON field used to deduplicate redelivered events.
        strict: Fail on invalid records instead of quarantining them.
    """

    window_seconds: int = 20
    delay_seconds: int = 0
    idle_seconds: float | None = None
    content_hashes: bool = False
    identity: str | None = None
    strict: bool = False


def start_aggregate(
    records: DataFrame,
    order_cols: Sequence[str],
    snapshots: SnapshotFeed,
    store: Store,
    quarantine: Folder,
    runner: StreamRunner,
    options: AggregateOptions = AggregateOptions(),
    source_mapping: TypedMapping | None = None,
    sink_mapping: TypedMapping | None = None,
) -> None:
    """Upsert documents as their windows close, enriched with the latest counters available at that time.

    ``order_cols`` defines the records' arrival order. Invalid records are written to ``quarantine``.
    ``source_mapping`` sets fields on each event during decoding. ``sink_mapping`` converts each document to a
    store row; mapped rows with a null key are written to the ``<quarantine>-documents`` directory.
    """
    windows = TumblingWindows(options.window_seconds, options.delay_seconds)
    if options.identity:
        records = records.withColumn(
            "identity", F.get_json_object("value", f"$['{options.identity}']")
        )
    decoded = decode_records(records, options.strict, source_mapping)
    if options.content_hashes:
        error_msg = F.format_string(
            "%s is no content hash; turn content_hashes off", "tweet_hash"
        )
        decoded = assert_rows(
            decoded,
            F.isnull("event_ts") | (content_hash("tweet") == F.col("tweet_hash")),
            error_msg,
        )
    # Only in this case is a hash's latest window guaranteed to overwrite all its earlier windows.
    keyed_by_hash = list(store.keys) == ["hash"] and not sink_mapping

    def aggregate_events(events: DataFrame) -> DataFrame:
        if options.identity:
            events = windows.once_each(events, "identity")
        return (
            windows.count_texts(events)
            if options.content_hashes
            else windows.list_texts(events, order_cols)
        )

    def quarantine_null_keys(df: DataFrame, batch_token: str) -> DataFrame:
        null_key_rows = df.filter(has_null_key(store))
        if not null_key_rows.isEmpty():
            BatchTable(
                Folder(runner.spark, f"{quarantine.path}-documents"),
                sink_mapping.schema,
            ).append(null_key_rows, batch_token)
        return df.filter(~has_null_key(store))

    def upsert_documents(aggregates: DataFrame, batch_token: str) -> None:
        expanded = expand_copies(aggregates) if options.content_hashes else aggregates
        with_sort_key = expanded.withColumn(
            _CLOSING_ORDER, F.struct("window_start", "tweet_hash")
        )
        documents = to_documents(
            snapshots.current().attach_newest(with_sort_key), _CLOSING_ORDER
        )
        if sink_mapping:
            documents = quarantine_null_keys(
                sink_mapping.replace(documents, _CLOSING_ORDER), batch_token
            )
        store.upsert(
            documents, batch_token, order=() if keyed_by_hash else (_CLOSING_ORDER,)
        )

    def get_latest_per_hash(aggregates: DataFrame) -> DataFrame:
        if options.content_hashes:
            return last_per_key(aggregates, ["tweet_hash"], ["window_start"])
        return filter_latest_window(aggregates)

    def write_aggregates(aggregates: DataFrame, batch_token: str) -> None:
        with cached(aggregates):
            if aggregates.count():
                upsert_documents(
                    get_latest_per_hash(aggregates) if keyed_by_hash else aggregates,
                    batch_token,
                )

    def aggregate_and_write(events: DataFrame, batch_token: str) -> None:
        if not keyed_by_hash:
            write_aggregates(aggregate_events(events), batch_token)
        elif not events.isEmpty():
            upsert_documents(
                aggregate_events(
                    filter_latest_window(
                        events.withColumn("window_start", windows.start())
                    )
                ),
                batch_token,
            )

    if options.strict and options.idle_seconds is None:
        runner.each_batch(
            "aggregate", aggregate_events(get_valid_events(decoded)), write_aggregates
        )
    else:
        # Invalid records have no event time, so Spark's windows drop them. WindowBuffer quarantines them in the same pass.
        quarantine_table = BatchTable(quarantine, get_rejected_records(decoded).schema)
        WindowBuffer(windows, options.idle_seconds).start(
            decoded, aggregate_and_write, runner, on_untimed=quarantine_table.append
        )


def start_window_history(
    records: DataFrame,
    order_cols: Sequence[str],
    snapshots: SnapshotFeed,
    folder: Folder,
    quarantine: Folder,
    runner: StreamRunner,
    windows: TumblingWindows = TWENTY_SECONDS,
) -> TableWithCounters:
    """Maintain one document per hash and window, merging in new events as they arrive.

    Windows never close, so the store itself serves as the state. Each micro-batch reads only the time ranges
    it affects. Micro-batches must be in arrival order.
    """
    history = KeyedTable(folder, _HISTORY_SCHEMA, ["window_end", "hash"])
    decoded = decode_records(records)
    quarantine_table = BatchTable(quarantine, get_rejected_records(decoded).schema)
    is_new = F.isnull("stored.content")
    merge_exprs = {
        "content": F.when(is_new, F.col("content")).otherwise(
            F.concat("stored.content", "content")
        ),
        "timestamp": F.when(is_new, F.col("timestamp")).otherwise(
            F.col("stored.timestamp")
        ),
    }

    def merge_batch(batch_df: DataFrame, batch_token: str) -> None:
        updates = windows.list_texts(
            get_valid_events(batch_df), order_cols
        ).withColumnsRenamed(STORED_COLUMN_NAMES)
        affected_keys = get_valid_events(batch_df).select(
            windows.end().alias("window_end"), F.col("tweet_hash").alias("hash")
        )
        stored = history.matching(affected_keys, before=batch_token)
        stored_values = stored.select(
            *history.keys, F.struct("content", "timestamp").alias("stored")
        )
        merged = updates.join(stored_values, history.keys, "left").withColumns(
            merge_exprs
        )
        run_concurrently(
            runner.spark,
            lambda: history.upsert(merged, batch_token),
            lambda: quarantine_table.append(
                get_rejected_records(batch_df), batch_token
            ),
        )

    runner.each_batch("history", decoded, merge_batch, reused=True)
    return TableWithCounters(history, snapshots, "window_end", tuple(COUNTERS))
