"""Replay recorded rows as a stream, for jobs whose results depend on arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.endpoint import Endpoint
from refrain.functions.times import DAY, period_index
from refrain.operators.ordered import SLICE, with_quantile_slices
from refrain.session import default_options
from refrain.storage import Folder

_DELIVERY_COLUMN = "delivery"
_ROWS_PER_DELIVERY = 2_000_000_000

# Small row groups let many tasks read a delivery in parallel even when it has only a few files.
_ROW_GROUP_BYTES = 2 * 2**20
_UNSORTED_WRITE_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class Replay:
    """Partition rows into numbered batches (deliveries) and move them one at a time into a stream's landing folder.

    Partitioning takes a single pass with no shuffle. Each delivery is moved by one rename, so it produces exactly
    one micro-batch regardless of its file count. A replay over the same folder resumes where the last one stopped.
    """

    def __init__(self, rows: DataFrame, delivery_number: Column, folder: Folder):
        self._waiting = folder / "waiting"
        self._landed = (folder / "landed").create()
        numbered_df = rows.withColumn(_DELIVERY_COLUMN, delivery_number).drop(SLICE)
        self._schema = numbered_df.drop(_DELIVERY_COLUMN).schema
        if not self._waiting.exists():
            with folder.building("waiting") as staging, default_options(
                folder.spark, _UNSORTED_WRITE_OPTIONS
            ):
                numbered_df.write.option(
                    "parquet.block.size", _ROW_GROUP_BYTES
                ).parquet(staging.path, partitionBy=_DELIVERY_COLUMN)

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *_exc_info) -> None:
        """Delete the landing folder if it is a scratch folder. Streams reading the replay must already be stopped."""
        if self._landed.made_by_this_run:
            self._landed.discard()

    @classmethod
    def by_day(cls, rows: DataFrame, time_column: str, folder: Folder) -> Replay:
        """Create a replay with one delivery per UTC day of ``time_column``, numbered by days since the epoch."""
        return cls(rows, period_index(time_column, DAY), folder)

    @classmethod
    def in_order(cls, rows: DataFrame, order_column: str, folder: Folder) -> Replay:
        """Create two or more deliveries of similar, bounded size, ascending by a timestamp or numeric column."""
        num_deliveries = max(2, math.ceil(rows.count() / _ROWS_PER_DELIVERY))
        return cls(
            with_quantile_slices(rows, order_column, count=num_deliveries),
            F.col(SLICE),
            folder,
        )

    @property
    def source(self) -> Endpoint:
        """The endpoint for reading the deliveries in the landing folder."""
        return Endpoint("parquet", self._landed.path, {"recursiveFileLookup": True})

    def stream(self) -> DataFrame:
        return self.source.stream(self._landed.spark, self._schema)

    def deliveries(self, alongside: Replay | None = None) -> Iterator[int]:
        """Land each delivery and yield its number. Deliveries of ``alongside`` up to that number are landed first.

        On resume, the last landed delivery is yielded first, since its processing may have been interrupted.
        """
        yield from _list_delivery_numbers(self._landed)[-1:]
        for number in _list_delivery_numbers(self._waiting):
            if alongside:
                alongside._land_through(number)
            self._land(number)
            yield number

    def play(
        self, process: Callable[[], None], alongside: Replay | None = None
    ) -> None:
        """Move all deliveries into the landing folder, calling ``process`` after each."""
        for _ in self.deliveries(alongside):
            process()

    def _land_through(self, max_number: int) -> None:
        for number in _list_delivery_numbers(self._waiting):
            if number <= max_number:
                self._land(number)

    def _land(self, number: int) -> None:
        partition_name = f"{_DELIVERY_COLUMN}={number}"
        (self._waiting / partition_name).move_to(self._landed / partition_name)


def _list_delivery_numbers(folder: Folder) -> list[int]:
    return sorted(
        int(name.partition("=")[2]) for name in folder.names(f"{_DELIVERY_COLUMN}=")
    )
