"""Statistics snapshot sources for running jobs, backed by files or a service."""

import json
import time
from dataclasses import dataclass
from pkgutil import resolve_name
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.endpoint import Endpoint
from refrain.operators.enrich import Snapshots
from refrain.operators.user_code import ServiceClient
from refrain.schemas import TABLE_SCHEMAS
from refrain.sinks.keyed import KeyedTable


class SnapshotFeed(Protocol):
    """A source of the snapshots available when each micro-batch runs."""

    def current(self) -> Snapshots: ...


@dataclass(frozen=True)
class TableWithCounters:
    """A live table as-of joined to the counters on ``time`` at each read, so late-arriving snapshots are reflected."""

    table: KeyedTable
    snapshots: SnapshotFeed
    time: Column | str
    counters: tuple[str, ...]

    def read(self) -> DataFrame:
        df = self.table.read()
        return (
            self.snapshots.current()
            .attach_as_of(df, self.time)
            .select(*df.columns, *self.counters)
        )


def open_snapshots(spark: SparkSession, source: Endpoint) -> SnapshotFeed:
    """Open the feed at ``source``. For the ``service`` format, the ``client`` option names a ``module:factory``."""
    if source.format == "service":
        options = dict(source.options)
        return ServiceSnapshotFeed(
            spark, resolve_name(options.pop("client"))(**options)
        )
    return FileSnapshotFeed(spark, source)


class FileSnapshotFeed:
    """A feed that reads and caches snapshot files written by a fetcher while the jobs run.

    The cache is refreshed when the file listing changes, and after ``max_age_seconds`` in case a file was rewritten.
    """

    def __init__(
        self, spark: SparkSession, source: Endpoint, max_age_seconds: float = 60
    ):
        self._spark = spark
        self._source = source
        self._max_age_seconds = max_age_seconds
        self._files = None
        self._snapshots = None
        self._stale_at = 0.0

    def current(self) -> Snapshots:
        snapshots_df = self._source.read(self._spark, TABLE_SCHEMAS["stat_snapshots"])
        files = set(snapshots_df.inputFiles())
        if files != self._files or time.monotonic() >= self._stale_at:
            self._files, self._snapshots = files, Snapshots(snapshots_df)
            self._stale_at = time.monotonic() + self._max_age_seconds
        return self._snapshots


class ServiceSnapshotFeed:
    """A feed that fetches the current statistics record from a service once per micro-batch rather than per row."""

    def __init__(self, spark: SparkSession, client: ServiceClient):
        self._spark, self._client = spark, client

    def current(self) -> Snapshots:
        snapshot_df = self._spark.sql(
            "SELECT 0L AS entry_id, current_timestamp() AS snapshot_ts, 0 AS row_pos"
        )
        return Snapshots(
            snapshot_df.withColumn("stats", F.lit(json.dumps(dict(self._client.get()))))
        )
