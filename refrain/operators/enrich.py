"""Parse statistics snapshots and enrich rows with their counters."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.counters import parse_counters
from refrain.functions.times import DAY, MICROS_PER_SECOND, period_index
from refrain.operators import groups
from refrain.operators.ordered import SLICE, lead_value, with_ordered_measures
from refrain.operators.rows import assert_rows, with_expensive_column
from refrain.schemas import COUNTERS

_CELLS_PER_SNAPSHOT = 4


def with_counters(df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each row's ``stats`` record into eight counter columns and an ``ok`` flag.

    A malformed record yields null counters and sets ``ok`` to false, or fails the job if ``strict`` is set.
    """
    parsed = with_expensive_column(df, "_counters", parse_counters("stats"))
    columns = [f"_counters[{index}] AS {name}" for index, name in enumerate(COUNTERS)]
    flattened = parsed.selectExpr("*", "_counters IS NOT NULL AS ok", *columns).drop(
        "_counters"
    )
    if strict:
        return assert_rows(
            flattened,
            F.col("ok"),
            F.format_string("malformed statistics record: %s", "stats"),
        )
    return flattened


def extract_first_records(overviews: DataFrame) -> DataFrame:
    """Return each overview's first record, which covers all areas. If it was re-ingested, keep the latest entry."""
    return groups.last_per_key(
        overviews.filter("row_pos = 0"), ["snapshot_ts"], ["entry_id"]
    )


def validate_overviews(overviews: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per overview with its timestamp, ``ok`` flag and counters."""
    return with_counters(extract_first_records(overviews), strict).select(
        "snapshot_ts", "ok", *COUNTERS
    )


class Snapshots:
    """Valid snapshots from ingested overviews. Enriching a DataFrame with them never adds or drops rows."""

    def __init__(self, overviews: DataFrame):
        self.rows = validate_overviews(overviews).filter("ok").drop("ok")

    @cached_property
    def newest(self) -> dict[str, int | None]:
        """The latest snapshot's counters and timestamp (``snapshot_us``); all ``None`` if there are no snapshots."""
        latest_first = self.rows.orderBy(F.desc("snapshot_ts"))
        projected = latest_first.select(
            F.unix_micros("snapshot_ts").alias("snapshot_us"), *COUNTERS
        )
        row = projected.first()
        return row.asDict() if row else dict.fromkeys(projected.columns)

    def attach_newest(self, df: DataFrame) -> DataFrame:
        """Add the latest snapshot's timestamp and counters to every row as literal columns."""
        return df.withColumns(self._newest_columns)

    def attach_as_of(self, df: DataFrame, timestamp: Column | str) -> DataFrame:
        """Add the time and counters of the latest snapshot at or before ``timestamp``, or nulls if there is none.

        Time is divided into bins, and each snapshot is replicated to the bins its validity interval overlaps.
        This turns the range join into an equi-join, and ``df`` is not shuffled as long as the timeline's
        estimated row count is small enough to broadcast.
        """
        with_lookup_ts = df.withColumn(
            "_at", F.col(timestamp) if isinstance(timestamp, str) else timestamp
        )
        in_interval = F.expr("snapshot_ts <= _at AND (_until IS NULL OR _at < _until)")
        joined = with_lookup_ts.join(
            self._timeline, (self._cell("_at") == F.col("_cell")) & in_interval, "left"
        )
        return joined.drop("_at", "_until", "_cell")

    @cached_property
    def _newest_columns(self) -> dict[str, Column]:
        literals = {
            name: F.lit(value).cast("bigint") for name, value in self.newest.items()
        }
        return {
            "snapshot_ts": F.timestamp_micros(literals.pop("snapshot_us")),
            **literals,
        }

    @cached_property
    def _grid(self) -> tuple[int, int, int]:
        """The snapshot count, the bin size in seconds (chosen for a few bins per snapshot), and the last bin index."""
        micros = F.unix_micros("snapshot_ts")
        count, min_micros, max_micros = self.rows.select(
            F.count("*"), F.min(micros), F.max(micros)
        ).first()
        if not count:
            return 0, 1, 0
        bin_seconds = (max_micros - min_micros) // (
            MICROS_PER_SECOND * count * _CELLS_PER_SNAPSHOT
        ) + 1
        return count, bin_seconds, max_micros // (bin_seconds * MICROS_PER_SECOND)

    def _cell(self, timestamp: str) -> Column:
        """Return a timestamp's bin index, capped at the last snapshot's bin. Null (open-ended) maps to that bin too."""
        _, bin_seconds, last_bin = self._grid
        return F.least(period_index(timestamp, bin_seconds), F.lit(last_bin))

    @cached_property
    def _timeline(self) -> DataFrame:
        max_rows = self._grid[0] * (_CELLS_PER_SNAPSHOT + 2)
        if groups.is_broadcastable(max_rows):
            intervals = self.rows.withColumn(
                "_until", F.lead("snapshot_ts").over(Window.orderBy("snapshot_ts"))
            )
        else:
            by_day = self.rows.withColumn(SLICE, period_index("snapshot_ts", DAY))
            intervals = with_ordered_measures(
                by_day, [], ["snapshot_ts"], _until=lead_value(F.col("snapshot_ts"))
            )
        bins = F.explode(F.sequence(self._cell("snapshot_ts"), self._cell("_until")))
        return groups.broadcast_if_small(intervals.withColumn("_cell", bins), max_rows)
