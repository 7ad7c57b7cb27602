"""Wire the collect and aggregate jobs to the configured sources and sinks."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from refrain.schemas import DOCUMENT_SCHEMA
from refrain.settings import Settings
from refrain.sinks.store import Store, open_store
from refrain.sources.lines import read_lines
from refrain.sources.snapshots import open_snapshots
from refrain.sources.topic import arrival_order, read_records
from refrain.storage import Folder
from refrain.streaming.aggregate import start_aggregate
from refrain.streaming.collect import start_collect
from refrain.streaming.runner import StreamRunner

JOBS = ("collect", "aggregate", "all")


@dataclass(frozen=True)
class StreamingJobs:
    """Running jobs keyed by name, upstream first. Each tracks its own progress and can be stopped independently."""

    runners: dict[str, StreamRunner]

    def drain(self) -> None:
        """Block until every job has processed all available input."""
        for runner in self.runners.values():
            runner.drain()


def open_document_store(spark: SparkSession, settings: Settings) -> Store:
    """Open the document store, using the sink mapping's schema if one is configured."""
    mapping = settings.mappings.store_sink
    return open_store(
        spark,
        settings.store,
        mapping.schema if mapping else DOCUMENT_SCHEMA,
        settings.store_key,
    )


@contextmanager
def run_streaming_jobs(
    spark: SparkSession, settings: Settings, job: str = "all"
) -> Iterator[StreamingJobs]:
    """Start ``collect``, ``aggregate`` or ``all``, resuming from checkpoints, and stop the jobs on exit."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; choose from {', '.join(JOBS)}")
    if not settings.work_dir:
        raise ValueError(
            "set work_dir to a lasting folder that every executor can reach"
        )
    work = Folder(spark, settings.work_dir)
    if settings.topic.format == "text":
        Folder(spark, settings.topic.path).create()
    jobs = StreamingJobs({})
    with ExitStack() as stack:
        for name, start in (
            ("collect", _start_collect),
            ("aggregate", _start_aggregate),
        ):
            if job in (name, "all"):
                runner = jobs.runners[name] = StreamRunner(
                    work / name, settings.trigger_seconds
                )
                stack.callback(runner.stop)
                start(settings, work, runner)
        yield jobs


def _start_collect(settings: Settings, _work: Folder, runner: StreamRunner) -> None:
    start_collect(
        read_lines(runner.spark, settings.lines),
        settings.topic,
        runner,
        settings.collect.exactly_once,
        settings.mappings.line_source,
        settings.mappings.topic_sink,
    )


def _start_aggregate(settings: Settings, work: Folder, runner: StreamRunner) -> None:
    store = open_document_store(runner.spark, settings)
    if settings.table_name:
        store.declare(settings.table_name, recreate=True)
    start_aggregate(
        read_records(runner.spark, settings.topic),
        arrival_order(settings.topic),
        open_snapshots(runner.spark, settings.snapshots),
        store,
        work / "quarantine",
        runner,
        settings.aggregate,
        settings.mappings.topic_source,
        settings.mappings.store_sink,
    )
