"""Running aggregates and lag/lead values for keys too large for one task.

A plain window function sorts all rows of a key in one task. Here rows are range-partitioned into slices: each
key and slice is scanned independently, and one summary row per slice propagates results across slice boundaries.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from refrain.session import get_shuffle_partitions

SLICE = "_slice"

# Finer quantiles would make the quantile sketches too large to merge.
_MAX_SLICES = 4_096
_MIN_RELATIVE_ERROR = 1e-4


class Measure(NamedTuple):
    """A window calculation over the other rows with the same key."""

    value: Column
    summarize: Callable[[Column, Column], Column]
    look: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def max_before(value: Column) -> Measure:
    """Return a measure for the maximum ``value`` over all preceding rows, or null if there are none."""
    return _running_measure(value, F.max, F.greatest)


def min_before(value: Column) -> Measure:
    """Return a measure for the minimum ``value`` over all preceding rows, or null if there are none."""
    return _running_measure(value, F.min, F.least)


def count_before() -> Measure:
    """Return a measure for the number of preceding rows."""
    return _running_measure(
        F.lit(1),
        F.sum,
        lambda local_count, offset: F.zeroifnull(local_count) + F.zeroifnull(offset),
    )


def lag_value(value: Column) -> Measure:
    """Return a measure for the previous ``value``, or null for a key's first row. ``value`` must be non-null."""
    return Measure(
        value, F.max_by, lambda column, window: F.lag(column).over(window), F.coalesce
    )


def lead_value(value: Column) -> Measure:
    """Return a measure for the next ``value``, or null for a key's last row. ``value`` must be non-null."""
    return Measure(
        value, F.min_by, lambda column, window: F.lead(column).over(window), F.coalesce
    )


def _running_measure(
    value: Column, agg_func: Callable[[Column], Column], combine: Callable[..., Column]
) -> Measure:
    def aggregate_preceding(column: Column, window: WindowSpec) -> Column:
        return agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return Measure(
        value, lambda column, _sort_key: agg_func(column), aggregate_preceding, combine
    )


def with_quantile_slices(
    df: DataFrame, column: str, tiebreaker: str | None = None, count: int | None = None
) -> DataFrame:
    """Add ``SLICE`` by splitting a timestamp or numeric column at its quantiles into slices of similar size.

    A hot value that spans several quantiles is split further by ``tiebreaker``. Computing the quantiles
    scans the column, so call this before any expensive transformation.
    """
    count = count or min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SLICES)
    boundaries = _quantiles(df, column, count)
    sliced = _with_bucket(df, column, boundaries, SLICE)
    hot_values = [
        value for value, occurrences in Counter(boundaries).items() if occurrences > 1
    ]
    if not (tiebreaker and hot_values):
        return sliced
    # A hot value is itself a boundary, so its rows sort first in their slice.
    is_tied = F.col(column).cast("double").isin(hot_values)
    subdivided = _with_bucket(
        sliced, tiebreaker, _quantiles(df.filter(is_tied), tiebreaker, count), "_tie"
    )
    subslice = F.when(is_tied, F.col("_tie")).otherwise(count)
    return subdivided.withColumn(SLICE, F.col(SLICE) * (count + 1) + subslice).drop(
        "_tie"
    )


def _quantiles(df: DataFrame, column: str, count: int) -> list[float]:
    probabilities = [i / count for i in range(1, count)]
    relative_error = max(0.1 / count, _MIN_RELATIVE_ERROR)
    return (
        df.select(F.col(column).cast("double")).approxQuantile(
            column, probabilities, relative_error
        )
        if probabilities
        else []
    )


def _with_bucket(
    df: DataFrame, column: str, boundaries: list[float], output_column: str
) -> DataFrame:
    if not boundaries:
        return df.withColumn(output_column, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries)), math.inf],
        inputCol="_position",
        outputCol=output_column,
    )
    bucketed = bucketizer.transform(
        df.withColumn("_position", F.col(column).cast("double"))
    )
    return bucketed.withColumn(output_column, F.col(output_column).cast("int")).drop(
        "_position"
    )


def with_ordered_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, computed over each key's rows sorted by ``order``.

    ``df`` must have non-null keys and a ``SLICE`` column that is non-decreasing in ``order``.
    """
    slice_keys = [*keys, SLICE]
    within_slice = Window.partitionBy(*slice_keys).orderBy(*order)
    across_slices = Window.partitionBy(*keys).orderBy(SLICE)
    sort_key = F.struct(*order)

    summaries = df.groupBy(*slice_keys).agg(
        *[
            measure.summarize(measure.value, sort_key).alias(name)
            for name, measure in measures.items()
        ]
    )
    inter_slice = summaries.select(
        *slice_keys,
        *[
            measure.look(F.col(name), across_slices).alias(f"_far_{name}")
            for name, measure in measures.items()
        ],
    )
    intra_slice = df.withColumns(
        {
            name: measure.look(measure.value, within_slice)
            for name, measure in measures.items()
        }
    )
    combined = {
        name: measure.combine(F.col(name), F.col(f"_far_{name}"))
        for name, measure in measures.items()
    }
    return (
        intra_slice.join(inter_slice, slice_keys, "left")
        .withColumns(combined)
        .drop(*inter_slice.columns[len(keys) :])
    )
