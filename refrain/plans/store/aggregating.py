"""Streaming and batch jobs that aggregate messages into stored documents."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain import mappings
from refrain.app import open_document_store, run_streaming_jobs
from refrain.operators.documents import documents_from_events, documents_from_lines
from refrain.operators.events import (
    get_valid_events,
    decode_records,
    get_rejected_records,
)
from refrain.operators.redeliveries import drop_retries
from refrain.plans.inputs import (
    create_daily_replay,
    load_snapshots,
    create_ordered_replay,
    open_seeded_store,
)
from refrain.schemas import DOCUMENT_SCHEMA, DOCUMENT_FIELDS, RECORD_ORDER
from refrain.session import run_concurrently
from refrain.settings import build_folder_settings
from refrain.sinks.catalog import job_table_name
from refrain.sinks.keyed import KeyedTable
from refrain.sources.snapshots import open_snapshots
from refrain.sources.tables import read_table, table_source
from refrain.storage import job_folder, materialize, release_materialized
from refrain.streaming.aggregate import start_window_history
from refrain.streaming.runner import StreamRunner

_STORE_KEYS = {"daily": ["hash", "event_day"], "log": []}


def aggregate_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic day by day through the aggregate job into the existing store, and return its contents."""
    folder = job_folder(spark, "aggregate", out_dir)
    store, replay = run_concurrently(
        spark,
        lambda: open_seeded_store(data_dir, folder),
        lambda: create_daily_replay(data_dir, "topic_records", folder),
    )
    settings = build_folder_settings(
        folder, topic=replay.source, snapshots=table_source(data_dir, "stat_snapshots")
    )
    with replay, run_streaming_jobs(spark, settings, "aggregate") as jobs:
        replay.play(jobs.drain)
    return store.read()


def end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay raw lines through the collect job, a topic and the aggregate job, and return the resulting store.

    The collect job is the topic's only producer, so no quarantine is needed and windows can just count duplicates.
    """
    folder = job_folder(spark, "both-jobs", out_dir)
    replay = create_ordered_replay(data_dir, "raw_lines", folder)
    settings = build_folder_settings(
        folder,
        lines=replay.source,
        snapshots=table_source(data_dir, "stat_snapshots"),
        aggregate={"content_hashes": True, "strict": True},
    )
    with replay, run_streaming_jobs(spark, settings) as jobs:
        replay.play(jobs.drain)
    return open_document_store(spark, settings).read()


def configured_jobs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run both jobs with typed source and sink mappings, writing to a composite-key store and an append-only store.

    One collect job feeds one aggregate job per store. ``daily`` keeps each message's latest window per day, and
    ``log`` keeps every closed window. Both are read back through their SQL views.
    """
    folder = job_folder(spark, "configured", out_dir)
    replay = create_ordered_replay(data_dir, "raw_lines", folder)
    collect_settings = build_folder_settings(
        folder,
        lines=replay.source,
        mappings={
            "line_source": mappings.SPACED_LINES,
            "topic_sink": mappings.LABELLED_HASHES,
        },
    )
    with replay, run_streaming_jobs(
        spark, collect_settings, "collect"
    ) as collect_job, ExitStack() as stack:
        table_names, aggregate_jobs = {}, []
        for name, key_columns in _STORE_KEYS.items():
            table_names[name] = stack.enter_context(
                job_table_name(folder, name, "VIEW")
            )
            aggregate_settings = build_folder_settings(
                folder / name,
                topic=collect_settings.topic,
                snapshots=table_source(data_dir, "stat_snapshots"),
                aggregate={"strict": True},
                mappings={
                    "topic_source": mappings.EMPTY_AS_NULL,
                    "store_sink": mappings.DOCUMENT_SUMMARY,
                },
                store_key=key_columns,
                table_name=table_names[name],
            )
            aggregate_jobs.append(
                stack.enter_context(
                    run_streaming_jobs(spark, aggregate_settings, "aggregate")
                )
            )

        def drain_jobs() -> None:
            collect_job.drain()
            run_concurrently(spark, *(job.drain for job in aggregate_jobs))

        replay.play(drain_jobs)
        stores = [
            spark.table(table).select(F.lit(name).alias("store_name"), "*")
            for name, table in table_names.items()
        ]
        return reduce(DataFrame.unionByName, stores)


def window_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert one document per message and window, updating it when late events arrive."""
    folder = job_folder(spark, "history", out_dir)
    replay = create_ordered_replay(data_dir, "topic_records", folder)
    snapshots = open_snapshots(spark, table_source(data_dir, "stat_snapshots"))
    with replay, StreamRunner(folder / "progress") as runner:
        history = start_window_history(
            replay.stream(),
            RECORD_ORDER,
            snapshots,
            folder / "history",
            folder / "quarantine",
            runner,
        )
        replay.play(runner.drain)
    return history.read().select("hash", "window_end", *DOCUMENT_FIELDS[1:])


def backfill_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the store from raw lines in a single batch run, using point-in-time counters for each window."""
    store = KeyedTable(
        job_folder(spark, "backfill", out_dir) / "store", DOCUMENT_SCHEMA, ["hash"]
    )
    store.upsert(
        documents_from_lines(
            read_table(spark, data_dir, "raw_lines"), load_snapshots(spark, data_dir)
        )
    )
    return store.read()


def rebuild_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and atomically commit a new store from the full topic, deduplicating retries and keeping all late events."""
    folder = job_folder(spark, "rebuild", out_dir)
    store = KeyedTable(folder / "store", DOCUMENT_SCHEMA, ["hash"])
    if not store.is_new():
        raise FileExistsError(
            f"{store.folder.path} holds a store already; rebuild into another folder"
        )
    records = drop_retries(
        read_table(spark, data_dir, "topic_records").drop(
            "topic_partition", "topic_offset"
        )
    )
    decoded = materialize(decode_records(records.drop("source_id")))
    rejected = get_rejected_records(decoded)
    KeyedTable(folder / "quarantine", rejected.schema, ["record_id"]).upsert(rejected)
    store.upsert(
        documents_from_events(
            get_valid_events(decoded), RECORD_ORDER, load_snapshots(spark, data_dir)
        )
    )
    release_materialized(decoded)
    return store.read()
