"""Per-group operations that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrain.session import get_shuffle_partitions

# Maximum broadcast size, and a conservative size estimate for a row of up to a dozen numeric columns.
BROADCAST_BYTES = 64 * 2**20
_ROW_BYTES = 128


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit map-side, so a hot key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key, deduplicating map-side before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    )
    return (
        rows.withColumn("_recency", row_number).filter("_recency = 1").drop("_recency")
    )


def with_group_totals(
    rows: DataFrame,
    key: str,
    spread_by: str,
    **aggregates: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    Each aggregate is ``(function, column)`` with ``sum``, ``min`` or ``max``. Groups are salted by
    ``spread_by``; partial aggregates are merged and joined back on key and salt. ``key`` must be non-null.
    """
    num_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    subtotals = salted.groupBy(key, "_salt").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ]
    )
    group_window = Window.partitionBy(key)
    totals = subtotals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(totals, [key, "_salt"]).drop("_salt")


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is non-null and occurs more than once."""
    duplicate_keys = rows.groupBy(key).count().filter("count > 1").select(key)
    # AQE splits a skewed join only if each side reads directly from its own shuffle.
    return rows.join(duplicate_keys.hint("rebalance"), key, "left_semi")


def aggregate_cases(
    rows: DataFrame, keys: Sequence[str], cases: Sequence[str]
) -> DataFrame:
    """Return one row per group and case in a single pass. Cases are SQL aggregate lists with matching aliases."""
    results = F.array(*[F.expr(f"struct({case})") for case in cases])
    return (
        rows.groupBy(*keys)
        .agg(results.alias("_cases"))
        .select(*keys, F.inline("_cases"))
    )


def is_broadcastable(row_count: int, text_bytes: int = 0) -> bool:
    """Return whether ``row_count`` numeric rows plus ``text_bytes`` of text fit within the broadcast limit."""
    return row_count * _ROW_BYTES + text_bytes <= BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, row_count: int, text_bytes: int = 0
) -> DataFrame:
    """Hint a broadcast join if the measured size of ``rows`` allows it, otherwise a sort-merge join."""
    return (
        F.broadcast(rows)
        if is_broadcastable(row_count, text_bytes)
        else rows.hint("merge")
    )


def get_text_size_stats(rows: DataFrame, column: str) -> tuple[int, int]:
    """Return the row count and the total size of a string ``column`` in bytes."""
    return tuple(
        rows.select(F.count("*"), F.zeroifnull(F.sum(F.octet_length(column)))).first()
    )
