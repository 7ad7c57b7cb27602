"""Jobs that write to and read from sink tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.endpoint import Endpoint
from refrain.functions.lists import entries_to_map
from refrain.operators.documents import to_documents
from refrain.operators.enrich import with_counters
from refrain.plans.inputs import create_ordered_replay, open_seeded_store
from refrain.schemas import DOCUMENT_SCHEMA, DOCUMENT_FIELDS, TABLE_SCHEMAS
from refrain.sinks.catalog import declare_external_table, job_table_name, table_name_for
from refrain.sinks.keyed import KeyedTable
from refrain.sinks.store import AppendOnlyTable, insert_stream, upsert_stream
from refrain.sources.tables import read_table, stream_table
from refrain.sources.topic import read_published
from refrain.storage import job_folder
from refrain.streaming.changes import (
    CHANGE_SCHEMA,
    open_tracked_store,
    start_change_feed,
)
from refrain.streaming.runner import StreamRunner


def upsert_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert enriched window results into the existing store and report the outcome for each hash."""
    folder = job_folder(spark, "upsert", out_dir)
    seed_documents = read_table(spark, data_dir, "stored_documents")
    store = KeyedTable(
        folder / "store", f"{DOCUMENT_SCHEMA}, write_id bigint", ["hash"]
    )
    if store.is_new():
        store.upsert(seed_documents.withColumn("write_id", F.lit(None)))
    replay = create_ordered_replay(data_dir, "enriched_windows", folder)
    documents = to_documents(with_counters(replay.stream()), "write_id", "ok", "stats")
    with replay, StreamRunner(folder / "progress") as runner:
        upsert_stream(
            documents,
            store,
            ["write_id"],
            folder / "quarantine",
            runner,
            valid=F.col("ok"),
        )
        replay.play(runner.drain)

    outcome_expr = "CASE WHEN write_id IS NULL THEN 'untouched' WHEN was_stored THEN 'replaced' ELSE 'inserted' END"
    joined = store.read().join(
        seed_documents.selectExpr("hash", "true AS was_stored"), "hash", "left"
    )
    return joined.select(*DOCUMENT_FIELDS, F.expr(outcome_expr).alias("outcome"))


def store_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert enriched window results into the existing store, and publish and return the resulting change feed.

    Each change record contains the changed field names and the full new document. No-op writes emit no record.
    """
    folder = job_folder(spark, "change-feed", out_dir)
    store = open_tracked_store(
        folder / "store", read_table(spark, data_dir, "stored_documents")
    )
    topic = (folder / "changes").create()
    replay = create_ordered_replay(data_dir, "enriched_windows", folder)
    documents = to_documents(with_counters(replay.stream()), "write_id", "ok", "stats")
    with replay, StreamRunner(folder / "progress") as runner:
        start_change_feed(
            documents, F.col("ok"), store, topic, folder / "quarantine", runner
        )
        replay.play(runner.drain)
    return read_published(spark, Endpoint("text", topic.path), CHANGE_SCHEMA)


def upsert_composite_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert typed records on the composite key of name and day, and return the latest record per key."""
    folder = job_folder(spark, "composite-key", out_dir)
    table = KeyedTable(
        folder / "records", TABLE_SCHEMAS["typed_records"], ["s", "on_day"]
    )
    replay = create_ordered_replay(data_dir, "typed_records", folder)
    with replay, StreamRunner(folder / "progress") as runner:
        upsert_stream(
            replay.stream(), table, ["typed_id"], folder / "quarantine", runner
        )
        replay.play(runner.drain)
    return table.read().select(
        "s", "on_day", "typed_id", "i64", "amount", "instant", "xs"
    )


def append_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert every valid window result into an append-only table via a temporary view, so none is overwritten."""
    folder = job_folder(spark, "append", out_dir)
    store = AppendOnlyTable(folder / "documents", DOCUMENT_SCHEMA)
    table_name = table_name_for(folder, "all_documents")
    store.declare(table_name)
    results = with_counters(stream_table(spark, data_dir, "enriched_windows"))
    to_documents(
        results, "write_id", "window_end", "ok", "stats"
    ).createOrReplaceTempView(f"{table_name}_incoming")
    with StreamRunner(folder / "progress") as runner:
        upsert_stream(
            spark.table(f"{table_name}_incoming"),
            store,
            (),
            folder / "quarantine",
            runner,
            valid=F.col("ok"),
        )
    return spark.table(table_name)


def view_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the stream of partial window results as a view and insert it unchanged into an external table."""
    folder = job_folder(spark, "view-insert", out_dir)
    with job_table_name(folder, "partials") as table_name:
        declare_external_table(
            table_name, TABLE_SCHEMAS["window_partials"], folder / "partials"
        )
        with StreamRunner(folder / "progress") as runner:
            insert_stream(
                stream_table(spark, data_dir, "window_partials"),
                f"{table_name}_incoming",
                table_name,
                runner,
            )
        spark.catalog.refreshTable(table_name)
        return spark.table(table_name)


def declare_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create and populate an external table with every supported type, recreate it, and return the retained rows."""
    folder = job_folder(spark, "typed-table", out_dir)
    records = read_table(spark, data_dir, "typed_records")
    records_with_map = records.withColumn("m", entries_to_map("m", "k", "v"))
    with job_table_name(folder, "typed_records") as table_name:
        declare_external_table(table_name, records_with_map.schema, folder / "records")
        records_with_map.join(
            spark.table(table_name), "typed_id", "left_anti"
        ).write.insertInto(table_name)
        declare_external_table(
            table_name, records_with_map.schema, folder / "records", recreate=True
        )
        return spark.table(table_name).withColumn(
            "m", F.sort_array(F.map_entries("m")).cast(records.schema["m"].dataType)
        )


def result_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the store in the catalog and query all documents with SQL. Rerun to pick up later writes."""
    folder = job_folder(spark, "scan", out_dir)
    table_name = table_name_for(folder, "messages")
    open_seeded_store(data_dir, folder).declare(table_name)
    return spark.sql(f"SELECT {', '.join(DOCUMENT_FIELDS)} FROM {table_name}")
