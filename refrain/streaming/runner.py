"""Start, drain and stop a job's streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from refrain.schemas import Schema
from refrain.session import default_options, is_local
from refrain.sinks.batches import BatchStateTable
from refrain.storage import Folder, cached

# Receives a micro-batch and an idempotency token that is stable across retries of that batch.
BatchHandler = Callable[[DataFrame, str], None]

_STREAMING = "org.apache.spark.sql.execution.streaming"
_STREAM_OPTIONS = {
    # Keep state on executor disks instead of the heap, and upload only the changelog on commit.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This encoding is needed for the Parquet statistics that enable data skipping on time ranges.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_MOUNTED_OPTIONS = {
    # Renames are atomic on mounted file systems, where the default manager spawns a process per rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop already writes and verifies a checksum for every file on these file systems.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class FileTable:
    """A table written by a streaming file sink. Readers see only committed micro-batches, each exactly once."""

    folder: Folder
    schema: StructType

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)


class StreamRunner:
    """Manages a job's streaming queries and their checkpoint directory, from which a new runner can resume.

    Exiting a ``with`` block processes all available input and then stops the queries.
    """

    def __init__(self, checkpoint_dir: Folder, interval_seconds: float = 0):
        self.spark = checkpoint_dir.spark
        self.progress = checkpoint_dir
        self.interval_seconds = interval_seconds
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamRunner:
        return self

    def __exit__(self, exc_type, _exc_value, _traceback) -> None:
        try:
            if exc_type is None:
                self.drain()
        finally:
            self.stop()

    def drain(self) -> None:
        """Wait for each query, in start order, to process all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        while self.queries:
            self.queries.pop().stop()

    def start(
        self, name: str, writer: DataStreamWriter, path: str | None = None
    ) -> None:
        """Start a query that checkpoints under ``name``."""
        self._launch(
            name, writer, lambda configured_writer: configured_writer.start(path)
        )

    def to_table(self, name: str, df: DataFrame, table: str) -> None:
        """Append a stream to a catalog table."""
        self._launch(
            name,
            df.writeStream,
            lambda configured_writer: configured_writer.toTable(table),
        )

    def to_files(
        self, name: str, df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
    ) -> FileTable:
        """Append a stream to a directory of Parquet files."""
        self.start(
            name,
            df.writeStream.format("parquet").partitionBy(*partition_by),
            folder.path,
        )
        return FileTable(folder, df.schema)

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        reused: bool = False,
    ) -> None:
        """Call ``handler`` on each micro-batch. Set ``reused`` to cache the batch if it is read more than once."""
        may_be_retry = (self.progress / name).exists()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_retry
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with cached(batch_df) if reused else nullcontext():
                if may_be_retry:
                    # Handlers skip already committed writes, but Spark must still evaluate the batch to update its state.
                    batch_df.count()
                    may_be_retry = False
                handler(batch_df, f"{query_id}-{batch_id}")

        self.start(name, df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def carried_state(self, name: str, schema: Schema) -> BatchStateTable:
        """Return a table in the checkpoint directory for passing state between micro-batches."""
        return BatchStateTable(self.progress / "tables" / name, schema)

    def _launch(
        self,
        name: str,
        writer: DataStreamWriter,
        start_query: Callable[[DataStreamWriter], StreamingQuery],
    ) -> None:
        options = dict(_STREAM_OPTIONS)
        if self.progress.uri.startswith("file:"):
            options |= _MOUNTED_OPTIONS
        if is_local(self.spark):
            options["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        configured_writer = writer.option(
            "checkpointLocation", (self.progress / name).path
        )
        with default_options(self.spark, options):
            self.queries.append(
                start_query(
                    configured_writer.trigger(
                        processingTime=f"{self.interval_seconds} seconds"
                    )
                )
            )
