"""Write streams to tables, with or without a primary key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.endpoint import Endpoint
from refrain.operators.rows import empty_dataframe
from refrain.operators.user_code import RecordMapping, apply_mapping
from refrain.schemas import Schema
from refrain.session import run_concurrently
from refrain.sinks.batches import BatchTable
from refrain.sinks.catalog import validate_sink_schema, declare_view, quote_identifier
from refrain.sinks.keyed import KeyedTable
from refrain.sinks.mongodb import MongoCollection
from refrain.storage import Folder
from refrain.streaming.runner import StreamRunner


class Store(Protocol):
    """The table interface used by the streaming jobs. A store with no ``keys`` is append-only."""

    keys: list[str]

    def upsert(
        self, df: DataFrame, token: str | None = None, order: Sequence[str] = ()
    ) -> None: ...

    def read(self) -> DataFrame: ...

    def declare(self, name: str, recreate: bool = False) -> None: ...


class AppendOnlyTable(BatchTable):
    """A store that keeps every row. Retried writes are detected by their idempotency token and skipped."""

    def __init__(
        self, folder: Folder, schema: Schema, partition_by: Sequence[str] = ()
    ):
        super().__init__(folder, schema, partition_by)
        self.keys: list[str] = []

    def upsert(
        self, df: DataFrame, token: str | None = None, order: Sequence[str] = ()
    ) -> None:
        self.append(df, token)

    def declare(self, name: str, recreate: bool = False) -> None:
        """Register the table as the SQL view ``name``. See ``KeyedTable.declare``."""
        columns = ", ".join(
            map(quote_identifier, validate_sink_schema(self.schema).names)
        )
        if not self.batches():
            self.append(empty_dataframe(self.folder.spark, self.schema))
        declare_view(
            name,
            f"SELECT {columns} FROM {quote_identifier('parquet', self.folder.uri)}",
            self.folder,
            recreate,
        )


def has_null_key(store: Store) -> Column:
    """Return a predicate that is true when any of the store's key columns is null."""
    return reduce(or_, map(F.isnull, store.keys), F.lit(False))


def open_store(
    spark: SparkSession, location: Endpoint, schema: Schema, keys: Sequence[str]
) -> Store:
    """Open the ``parquet`` folder or ``mongodb`` collection at ``location`` as a store. ``keys`` may be empty."""
    if location.format == "parquet" and not keys:
        return AppendOnlyTable(Folder(spark, location.path), schema, **location.options)
    if location.format == "parquet":
        return KeyedTable(
            Folder(spark, location.path), schema, keys, **location.options
        )
    if location.format == "mongodb":
        return MongoCollection(spark, location, schema, keys)
    raise ValueError(f"a store is kept as parquet or mongodb, not as {location.format}")


def upsert_stream(
    df: DataFrame,
    store: Store,
    order: Sequence[str],
    quarantine: Folder,
    runner: StreamRunner,
    valid: Column | bool = True,
    mapping: RecordMapping | None = None,
    schema: Schema | None = None,
) -> BatchTable:
    """Upsert a stream into ``store`` after applying the optional user-defined mapping.

    Within a micro-batch, the row with the highest ``order`` per key is kept. Rows that are not ``valid`` or
    have a null key column are written to the quarantine table, which is returned.
    """
    df = apply_mapping(df, mapping, schema)
    rejection_reason = F.when(~F.lit(valid).eqNullSafe(True), "invalid")
    for key in store.keys:
        rejection_reason = rejection_reason.when(F.isnull(key), "null_key")
    flagged_df = df.withColumn("rejected_as", rejection_reason)
    quarantine_table = BatchTable(quarantine, flagged_df.schema)

    def write_batch(batch_df: DataFrame, token: str) -> None:
        run_concurrently(
            runner.spark,
            lambda: store.upsert(batch_df.filter("rejected_as IS NULL"), token, order),
            lambda: quarantine_table.append(
                batch_df.filter("rejected_as IS NOT NULL"), token
            ),
        )

    runner.each_batch("upsert", flagged_df, write_batch, reused=True)
    return quarantine_table


def insert_stream(
    df: DataFrame,
    view: str,
    table: str,
    runner: StreamRunner,
    mapping: RecordMapping | None = None,
    schema: Schema | None = None,
) -> None:
    """Register a stream as the temporary ``view`` and insert its rows into an existing catalog ``table``."""
    apply_mapping(df, mapping, schema).createOrReplaceTempView(view)
    runner.to_table("insert", runner.spark.table(view), table)
