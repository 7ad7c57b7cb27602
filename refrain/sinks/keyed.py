"""Merge-on-read upserts on plain Parquet: every write is appended, and readers take the latest row per key."""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from refrain.operators.groups import last_per_key
from refrain.operators.rows import build_range_filter, empty_dataframe
from refrain.schemas import Schema, as_struct
from refrain.sinks.batches import BATCH_COLUMN, BatchTable, get_batch_number
from refrain.sinks.catalog import validate_sink_schema, declare_view, quote_identifier
from refrain.storage import Folder

_TOMBSTONE_COLUMN = "_removed"

# A batch combining several writes is named after the last one, plus the first one's number or the compacted suffix.
_MERGED = ".merged-from-"
_COMPACTED = ".compacted"
_IS_BASE = (
    f"({BATCH_COLUMN} LIKE '0000000000-%' OR {BATCH_COLUMN} LIKE '%{_COMPACTED}')"
)


class KeyedTable:
    """A last-write-wins table with a primary key of one or more non-null columns.

    Data is stored as a base batch plus change batches. Once there are more than ``merge_after`` change batches,
    the small ones are merged. The base is rewritten only when the changes reach ``rewrite_share`` of its size,
    so write cost is proportional to the changed data. Batches written by this instance are deleted once they
    have been superseded for ``grace_seconds``, which should cover the longest-running query. Idempotency tokens
    work as in ``BatchTable``, but only for the latest write.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        merge_after: int = 24,
        rewrite_share: float = 0.5,
        grace_seconds: float = 600,
    ):
        self.folder = folder
        self.schema = as_struct(schema)
        self.keys = list(keys)
        if not self.keys or not set(self.keys) <= set(self.schema.names):
            raise ValueError(
                f"the key {self.keys} must name some of the columns {self.schema.names}"
            )
        self.merge_after = max(merge_after, 1)
        self.rewrite_share = rewrite_share
        self.grace_seconds = grace_seconds
        self._log = BatchTable(
            folder,
            StructType([*self.schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]),
            partition_by,
        )
        self._superseded_at: dict[str, float] = {}

    def upsert(
        self,
        df: DataFrame,
        token: str | None = None,
        order: Sequence[str] = (),
        remove: Column | bool = False,
    ) -> None:
        """Atomically upsert ``df``, deleting the keys of rows for which ``remove`` is true.

        Rows are deduplicated by key, keeping the highest ``order``. Without ``order``, keys must be unique.
        """
        if order:
            df = last_per_key(df, self.keys, order)
        self._log.append(
            df.withColumn(_TOMBSTONE_COLUMN, F.lit(remove).eqNullSafe(True)), token
        )
        batches = self._log.batches()
        base, *changes = _get_live_batches(batches)
        if len(changes) > self.merge_after:
            self._consolidate(base, changes)
            batches = self._log.batches()
        self._discard_expired(_get_superseded_batches(batches))

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self._log.batches()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current rows, or the table as it was before the write whose token is ``before``.

        Only the changes are sorted by key. The base is just anti-joined against them.
        """
        live_batches = _get_live_batches(self._log.batches(before))
        base_df = self._log.load(live_batches[:1])
        changes_df = self._log.load(live_batches[1:])
        latest_df = (
            changes_df
            if len(live_batches) <= 2
            else last_per_key(changes_df, self.keys, [BATCH_COLUMN])
        )
        return self._present(
            base_df.join(changes_df, self.keys, "left_anti").unionByName(latest_df)
        )

    def matching(
        self,
        df: DataFrame,
        on: Sequence[str] = (),
        before: str | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the current rows that match ``df`` on the primary key, or on the key columns listed in ``on``.

        ``where`` prunes the scan; if it keeps an old version of a row, it must keep the newer ones too.
        By default, a leading timestamp or bigint join key limits the scan to the ranges covered by ``df``.
        """
        on = list(on or self.keys)
        live_batches = _get_live_batches(self._log.batches(before))
        if not live_batches:
            return empty_dataframe(df.sparkSession, self.schema)
        if where is None:
            supports_range_filter = isinstance(
                self.schema[on[0]].dataType, LongType | TimestampType
            )
            where = (
                build_range_filter(df, on[0]) if supports_range_filter else F.lit(True)
            )
        matched_df = (
            self._log.load(live_batches)
            .filter(where)
            .join(df.select(*on).distinct(), on, "left_semi")
        )
        return self._present(
            matched_df
            if len(live_batches) == 1
            else last_per_key(matched_df, self.keys, [BATCH_COLUMN])
        )

    def compact(self) -> None:
        """Rewrite the current rows as a new base. It sorts right after the last write, so later writes override it."""
        live_batches = _get_live_batches(self._log.batches())
        if len(live_batches) > 1:
            # Add a tombstone row so the SQL view detects the new base even if the table is now empty.
            tombstone_df = self.folder.spark.sql(f"SELECT true AS {_TOMBSTONE_COLUMN}")
            base_df = (
                self.read()
                .withColumn(_TOMBSTONE_COLUMN, F.lit(False))
                .unionByName(tombstone_df, allowMissingColumns=True)
            )
            self._log.publish(base_df, _get_last_write(live_batches[-1]) + _COMPACTED)

    def superseded(self) -> list[str]:
        """List the folders no longer needed for reads or retries. Those from earlier runs must be deleted manually."""
        return [
            f"{self.folder.path}/{BATCH_COLUMN}={name}"
            for name in _get_superseded_batches(self._log.batches())
        ]

    def declare(self, name: str, recreate: bool = False) -> None:
        """Register the table as the SQL view ``name``. Each query sees all writes committed before it runs.

        An existing view is replaced only if ``recreate`` is set, which never modifies the data. A view over a
        scratch folder is temporary and lasts only for the session.
        """
        validate_sink_schema(self.schema)
        if self.is_new():
            self.upsert(empty_dataframe(self.folder.spark, self.schema))
        source = quote_identifier("parquet", self.folder.uri)
        columns, keys = (
            ", ".join(map(quote_identifier, names))
            for names in (self.schema.names, self.keys)
        )
        base_name = f"(SELECT max({BATCH_COLUMN}) FROM stored WHERE {_IS_BASE})"
        query = f"""
            WITH stored AS (SELECT * FROM {source}),
                base AS (SELECT * FROM stored WHERE {_IS_BASE} AND {BATCH_COLUMN} = {base_name}),
                changes AS (SELECT * FROM stored WHERE NOT {_IS_BASE} AND {BATCH_COLUMN} > coalesce({base_name}, '')),
                ranked AS (
                    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {BATCH_COLUMN} DESC) AS _recency FROM changes)
            SELECT {columns} FROM base ANTI JOIN changes USING ({keys}) WHERE NOT {_TOMBSTONE_COLUMN}
            UNION ALL
            SELECT {columns} FROM ranked WHERE _recency = 1 AND NOT {_TOMBSTONE_COLUMN}
            """
        declare_view(name, query, self.folder, recreate)

    def _consolidate(self, base: str, changes: list[str]) -> None:
        sizes = list(map(self._log.size, changes))
        if sum(sizes) >= self.rewrite_share * self._log.size(base):
            self.compact()
            return
        # Merge a batch again only once later batches add up to its size, which keeps write amplification logarithmic.
        merge_start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes) - 2,
        )
        merged_df = last_per_key(
            self._log.load(changes[merge_start:]), self.keys, [BATCH_COLUMN]
        )
        self._log.publish(
            merged_df,
            f"{_get_last_write(changes[-1])}{_MERGED}{_get_first_write_number(changes[merge_start])}",
        )

    def _discard_expired(self, superseded: list[str]) -> None:
        now = time.monotonic()
        self._superseded_at = {
            name: self._superseded_at.get(name, now) for name in superseded
        }
        self._log.discard(
            [
                name
                for name, since in self._superseded_at.items()
                if now - since >= self.grace_seconds
            ]
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT {_TOMBSTONE_COLUMN}").select(*self.schema.names)


def _get_last_write(batch: str) -> str:
    return batch.partition(".")[0]


def _get_first_write_number(batch: str) -> int:
    """Return the sequence number of the first write that a batch covers."""
    return (
        0
        if batch.endswith(_COMPACTED)
        else int(batch.partition(_MERGED)[2] or get_batch_number(batch))
    )


def _get_live_batches(batches: list[str]) -> list[str]:
    """Return the minimal set of batches covering all writes, oldest first. The first is the base."""
    live_batches = []
    for batch in sorted(
        batches,
        key=lambda name: (-get_batch_number(name), _get_first_write_number(name)),
    ):
        if not live_batches or get_batch_number(batch) < _get_first_write_number(
            live_batches[-1]
        ):
            live_batches.append(batch)
    return live_batches[::-1]


def _get_superseded_batches(batches: list[str]) -> list[str]:
    """Return the batches no longer needed for reads or for a retry of the last write."""
    previous_batches = [
        batch
        for batch in batches
        if get_batch_number(batch) < get_batch_number(batches[-1])
    ]
    required_batches = {
        *_get_live_batches(batches),
        *_get_live_batches(previous_batches),
    }
    return [batch for batch in batches if batch not in required_batches]
