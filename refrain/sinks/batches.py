"""An append-only table stored as a folder with one subfolder per write."""

import uuid
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from refrain.operators.rows import empty_dataframe
from refrain.schemas import Schema, as_struct
from refrain.storage import Folder

BATCH_COLUMN = "write_batch"


class BatchTable:
    """Rows in subfolders named ``write_batch=<number>-<token>``, which any Spark reader can load.

    A write goes to a hidden folder and is renamed when it is complete, so readers never see half of it.
    The token names the write: repeating it does nothing, and reading ``before`` it shows the table as that
    write found it. Together these make a retried micro-batch harmless. Nothing is ever overwritten.
    A table has one writer at a time.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.schema = as_struct(schema).toNullable()
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._written: dict[str, Folder] = {}

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append the table's columns from ``df``, unless a write with this ``token`` is already committed."""
        token = token or uuid.uuid4().hex
        batches = self.batches()
        if token not in map(_get_batch_token, batches):
            batch_number = get_batch_number(batches[-1]) + 1 if batches else 0
            self.publish(df, f"{batch_number:010d}-{token}")

    def read(self, before: str | None = None) -> DataFrame:
        """Read all rows, or only those committed before the write whose token is ``before``."""
        return self.load(self.batches(before)).drop(BATCH_COLUMN)

    def read_last(self, before: str | None = None) -> DataFrame:
        """Read only the rows of the latest batch."""
        return self.load(self.batches(before)[-1:]).drop(BATCH_COLUMN)

    def batches(self, before: str | None = None) -> list[str]:
        """List the names of the committed batches, oldest first."""
        names = [
            name.removeprefix(f"{BATCH_COLUMN}=")
            for name in self.folder.names(f"{BATCH_COLUMN}=")
        ]
        return list(takewhile(lambda name: _get_batch_token(name) != before, names))

    def load(self, batches: Sequence[str]) -> DataFrame:
        """Load the given batches, with each row's batch name in ``BATCH_COLUMN``."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, StringType())])
        if not batches:
            return empty_dataframe(self.folder.spark, schema)
        paths = [f"{self.folder.path}/{BATCH_COLUMN}={name}" for name in batches]
        df = self.folder.spark.read.load(
            paths, self.file_format, schema, basePath=self.folder.path
        )
        return df.select(*schema.names) if self.partition_by else df

    def publish(self, df: DataFrame, name: str) -> None:
        """Write ``df`` to a staging folder, then commit it as the batch ``name``."""
        if missing := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"rows for {self.folder.path} lack the columns {sorted(missing)}"
            )
        df = df.to(self.schema)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        with self.folder.building(f"{BATCH_COLUMN}={name}") as batch_folder:
            df.write.save(
                batch_folder.path, self.file_format, partitionBy=self.partition_by
            )
        self._written[name] = batch_folder

    def size(self, batch: str) -> int:
        """Return the batch's size on disk in bytes."""
        return (self.folder / f"{BATCH_COLUMN}={batch}").size()

    def discard(self, batches: Sequence[str]) -> None:
        """Delete the given batches if this instance wrote them. Batches from earlier runs are kept."""
        for name in batches:
            if name in self._written:
                self._written.pop(name).discard()


class BatchStateTable(BatchTable):
    """State carried between micro-batches. Retains the last two writes; the older one is needed for retries."""

    def append(self, df: DataFrame, token: str | None = None) -> None:
        super().append(df, token)
        self.discard(self.batches()[:-2])


def get_batch_number(batch: str) -> int:
    """Return the batch's zero-based write sequence number."""
    return int(batch.partition("-")[0])


def _get_batch_token(batch: str) -> str:
    return batch.partition("-")[2].partition(".")[0]
