"""Run the collect job on ingested raw lines, publishing to a file-based topic."""

from pyspark.sql import DataFrame, SparkSession

from refrain.app import run_streaming_jobs
from refrain.endpoint import Endpoint
from refrain.reports.lines import find_feed_outages
from refrain.schemas import EVENT
from refrain.settings import build_folder_settings
from refrain.sources.tables import read_table, table_source
from refrain.sources.topic import read_published
from refrain.storage import job_folder


def collect_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every readable line as a JSON event and return the topic's contents."""
    return read_published(
        spark, _run_collect_job(spark, data_dir, out_dir, exactly_once=False), EVENT
    )


def topic_exactly_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each line ID exactly once, despite re-ingested lines and retries, and return the topic's contents."""
    return read_published(
        spark,
        _run_collect_job(spark, data_dir, out_dir, exactly_once=True),
        f"line_id bigint, {EVENT}",
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a connection delivered no data. Lines missed during an outage cannot be backfilled."""
    return find_feed_outages(read_table(spark, data_dir, "raw_lines"))


def _run_collect_job(
    spark: SparkSession, data_dir: str, out_dir: str | None, exactly_once: bool
) -> Endpoint:
    settings = build_folder_settings(
        job_folder(spark, "collect", out_dir),
        lines=table_source(data_dir, "raw_lines"),
        collect={"exactly_once": exactly_once},
    )
    with run_streaming_jobs(spark, settings, "collect") as jobs:
        jobs.drain()
    return settings.topic
