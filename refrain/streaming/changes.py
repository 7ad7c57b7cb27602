"""Change data feed for the document store, so consumers can refresh incrementally without a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.json_values import encode_object
from refrain.operators.ordered import (
    lag_value,
    with_ordered_measures,
    with_quantile_slices,
)
from refrain.schemas import DOCUMENT_SCHEMA, DOCUMENT_FIELDS
from refrain.session import run_concurrently
from refrain.sinks.batches import BatchTable
from refrain.sinks.keyed import KeyedTable
from refrain.sinks.topic import to_json_values
from refrain.storage import Folder, cached
from refrain.streaming.runner import StreamRunner

CHANGE_SCHEMA = f"write_id bigint, operation string, changed_fields array<string>, previous_timestamp string, {DOCUMENT_SCHEMA}"

_DIGEST_COLUMN = "content_digest"
# Maps each mutable field to the column used to detect changes to it.
_COMPARISON_COLUMNS = {
    name: _DIGEST_COLUMN if name == "content" else name for name in DOCUMENT_FIELDS[1:]
}


def open_tracked_store(folder: Folder, initial_documents: DataFrame) -> KeyedTable:
    """Open a document store with a content digest column, seeding it with ``initial_documents`` if it is new.

    The digest allows change detection without reading or shuffling the stored text.
    """
    store = KeyedTable(folder, f"{DOCUMENT_SCHEMA}, {_DIGEST_COLUMN} binary", ["hash"])
    if store.is_new():
        store.upsert(with_digest(initial_documents))
    return store


def with_digest(documents: DataFrame) -> DataFrame:
    """Add the SHA-256 of ``content`` as JSON, which is sensitive to order, null elements, and null vs. empty arrays."""
    return documents.withColumn(
        _DIGEST_COLUMN, F.unhex(F.sha2(encode_object("content"), 256))
    )


def find_changes(writes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return writes that differ from the previous write by ``write_id`` or, if there is none, the stored document.

    Both inputs must have digests. Adds the ``operation``, ``changed_fields`` and ``previous_timestamp`` columns.
    Comparisons are null-safe, and a repeated write produces no change. Each hash's writes are compared in
    quantile slices.
    """
    version = F.struct(*_COMPARISON_COLUMNS.values())
    with_previous = with_ordered_measures(
        with_quantile_slices(writes, "write_id"),
        ["hash"],
        ["write_id"],
        written=lag_value(version),
    )
    joined = with_previous.join(
        stored.select("hash", version.alias("stored")).hint("rebalance"), "hash", "left"
    )
    previous = F.coalesce("written", "stored")

    def get_name_if_changed(name: str, column: str) -> Column:
        return F.when(
            previous.isNull() | ~previous[column].eqNullSafe(F.col(column)), name
        )

    return joined.select(
        *writes.columns,
        F.when(previous.isNull(), "insert").otherwise("update").alias("operation"),
        F.array_compact(
            F.array(
                *map(
                    get_name_if_changed,
                    _COMPARISON_COLUMNS,
                    _COMPARISON_COLUMNS.values(),
                )
            )
        ).alias("changed_fields"),
        previous["timestamp"].alias("previous_timestamp"),
    ).filter(F.size("changed_fields") > 0)


def start_change_feed(
    writes: DataFrame,
    is_valid: Column,
    store: KeyedTable,
    topic: Folder,
    quarantine: Folder,
    runner: StreamRunner,
) -> None:
    """Upsert documents into a tracked store and publish each change as a JSON line matching ``CHANGE_SCHEMA``.

    Micro-batches must be in ``write_id`` order. Writes that fail ``is_valid`` go to ``quarantine``.
    A retried micro-batch is compared against the same store version as its first attempt, so no change is lost
    or duplicated. Changes are published only after they are visible in the store.
    """
    feed = BatchTable(topic, "value string", file_format="text")
    quarantine_table = BatchTable(quarantine, writes.schema)
    is_valid = is_valid.eqNullSafe(True)

    def upsert_and_publish(documents: DataFrame, batch_token: str) -> None:
        with cached(
            find_changes(documents, store.matching(documents, before=batch_token))
        ) as changes:
            store.upsert(changes, batch_token, order=["write_id"])
            events = changes.select(
                "write_id",
                "operation",
                "changed_fields",
                "previous_timestamp",
                *DOCUMENT_FIELDS,
            )
            feed.append(to_json_values(events), batch_token)

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        run_concurrently(
            runner.spark,
            lambda: upsert_and_publish(
                batch_df.filter(is_valid).select("write_id", *store.schema.names),
                batch_token,
            ),
            lambda: quarantine_table.append(batch_df.filter(~is_valid), batch_token),
        )

    runner.each_batch("changes", with_digest(writes), process_batch, reused=True)
