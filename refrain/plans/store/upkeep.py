"""Store validation and maintenance jobs: backfill, retention and rekeying."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.times import HOUR
from refrain.operators import documents
from refrain.operators.events import get_valid_events, decode_records
from refrain.plans.inputs import load_snapshots, open_seeded_store
from refrain.reports.store import (
    find_rule_violations,
    compare_with_topic,
    rank_documents_by_copies,
)
from refrain.schemas import DOCUMENT_SCHEMA
from refrain.session import run_concurrently
from refrain.sinks.keyed import KeyedTable
from refrain.sources.tables import read_table
from refrain.storage import cached, job_folder


def rekey_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rekey the store from producer hashes to content hashes, deduplicating to one document per message.

    Also writes an old-to-new hash mapping table and quarantines documents that have no text.
    """
    folder = job_folder(spark, "rekey", out_dir)
    store = KeyedTable(
        folder / "store",
        f"{DOCUMENT_SCHEMA}, old_hash string, merged_count bigint",
        ["hash"],
    )
    hash_mapping = KeyedTable(
        folder / "moves", "old_hash string, hash string", ["old_hash"]
    )
    quarantine = KeyedTable(folder / "quarantine", DOCUMENT_SCHEMA, ["hash"])
    rekeyed = documents.with_content_hash(
        read_table(spark, data_dir, "stored_documents")
    )
    valid_documents = rekeyed.filter("hash IS NOT NULL")
    run_concurrently(
        spark,
        lambda: store.upsert(documents.deduplicate_rekeyed(valid_documents)),
        lambda: hash_mapping.upsert(valid_documents),
        lambda: quarantine.upsert(
            rekeyed.filter("hash IS NULL").withColumn("hash", F.col("old_hash"))
        ),
    )
    return store.read()


def fill_missing_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill counters as of the window end for documents whose enrichment failed, and record the source snapshot."""
    folder = job_folder(spark, "fill", out_dir)
    store = open_seeded_store(data_dir, folder)
    backfill_log = KeyedTable(
        folder / "fills",
        "hash string, timestamp string, filled_from timestamp",
        ["hash", "timestamp"],
    )
    with cached(
        documents.backfill_counters(store.read(), load_snapshots(spark, data_dir))
    ) as backfilled:
        backfill_log.upsert(backfilled)
        store.upsert(backfilled)
    return (
        store.read()
        .join(backfill_log.read(), backfill_log.keys, "left")
        .select(*store.schema.names, "filled_from")
    )


def expire_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_hours: int = 72
) -> DataFrame:
    """Move messages not seen for ``keep_hours`` to an archive partitioned by day, and return rows from both tables.

    The archive is upserted before rows are deleted from the store, so an interrupted run is safe to retry.
    """
    folder = job_folder(spark, "expire", out_dir)
    store = open_seeded_store(data_dir, folder)
    archive = KeyedTable(
        folder / "archive",
        f"{DOCUMENT_SCHEMA}, archive_day date",
        ["archive_day", "hash", "timestamp"],
        ["archive_day"],
    )
    with cached(
        documents.find_expired_documents(store.read(), keep_hours * HOUR)
    ) as expired:
        archive.upsert(expired)
        store.upsert(expired, remove=True)
    retained = store.read().selectExpr(
        "hash",
        "'store' AS kept_in",
        "date(NULL) AS archive_day",
        "content",
        "timestamp",
    )
    return retained.union(
        archive.read().selectExpr(
            "hash", "'archive'", "archive_day", "content", "timestamp"
        )
    )


def document_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a history table from the write log to recover overwritten document versions."""
    versions = documents.build_version_history(
        read_table(spark, data_dir, "enriched_windows")
    )
    history = KeyedTable(
        job_folder(spark, "versions", out_dir) / "versions",
        versions.schema,
        ["write_id"],
    )
    history.upsert(versions)
    return history.read()


def validate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations per stored document: missing or mixed texts, invalid timestamps and invalid counters."""
    return find_rule_violations(read_table(spark, data_dir, "stored_documents"))


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store against the topic to find missing, stale or miscounted messages."""
    events = get_valid_events(
        decode_records(read_table(spark, data_dir, "topic_records"))
    )
    return compare_with_topic(read_table(spark, data_dir, "stored_documents"), events)


def top_stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 stored messages with the most copies in their latest window."""
    return rank_documents_by_copies(read_table(spark, data_dir, "stored_documents"))
