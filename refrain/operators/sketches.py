"""Data sketches, stored as DataFrames so that building and probing them is distributed."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.operators.groups import broadcast_if_small

# The row with a null item holds the exact total row count.
FREQUENT_ITEMS_SCHEMA = "item string, weight bigint"

# A blocked Bloom filter: 16 keys share a block of four words and set two bits in each word. That takes
# 2.5 bytes per key including the block index, with a false positive rate of about 0.15 percent.
_KEYS_PER_BLOCK = 16
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
BLOOM_FILTER_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("block", "block_count", *_WORD_COLUMNS)
)


def update_frequent_items(
    items: DataFrame, summary: DataFrame, capacity: int
) -> DataFrame:
    """Merge rows into a Misra-Gries summary of at most ``capacity`` items. ``item`` must be non-null.

    The weight of the heaviest evicted item is subtracted from all others. Regardless of merge order, a weight
    never overestimates, and underestimates by at most 1/(capacity + 1) of the total row count (Agarwal et al.,
    "Mergeable Summaries", 2012).
    """
    counts = items.rollup("item").agg(F.count("*").alias("weight"))
    merged = (
        counts.unionByName(summary).groupBy("item").agg(F.sum("weight").alias("weight"))
    )
    top_items = merged.orderBy(F.desc("weight"), "item").limit(capacity + 2)
    decrement_sql = f"if(count(*) OVER () = {capacity + 2}, min(weight) OVER (), 0)"
    return top_items.selectExpr(
        "item", f"weight - if(item IS NULL, 0, {decrement_sql}) AS weight"
    ).filter("weight > 0")


def get_frequent_items(summary: DataFrame, min_share: float) -> DataFrame:
    """Return the summary's items whose ``weight`` is at least ``min_share`` of the ``total``."""
    with_total = summary.withColumn("total", summary.select(F.max("weight")).scalar())
    return with_total.filter(
        F.isnotnull("item") & (F.col("weight") >= F.col("total") * min_share)
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on the ``key`` column, with one row per block, sized for the input row count."""
    block_count = max(1, math.ceil(df.count() / _KEYS_PER_BLOCK))
    words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return (
        df.groupBy(_block_index(key, block_count))
        .agg(*words)
        .withColumn("block_count", F.lit(block_count))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``, which is true for every key in the filter and for occasional false positives."""
    first_block = bloom_filter.select("block_count").first()
    block_count = first_block.block_count if first_block else 1
    all_bits_set = reduce(
        and_,
        [
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bit_masks(key).items()
        ],
    )
    blocks = broadcast_if_small(bloom_filter, block_count)
    joined = df.select("*", _block_index(key, block_count)).join(
        blocks, "block", "left"
    )
    return joined.select(
        *df.columns, all_bits_set.eqNullSafe(True).alias(output_column)
    )


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count)).alias("block")


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's two-bit mask for each word. Each bit position comes from six bits of a second hash."""

    def build_bit_sql(bit_index: int) -> str:
        return f"shiftleft(1L, CAST(shiftright(xxhash64(`{key}`, 1), {6 * bit_index}) & 63 AS int))"

    return {
        word: F.expr(f"{build_bit_sql(2 * i)} | {build_bit_sql(2 * i + 1)}")
        for i, word in enumerate(_WORD_COLUMNS)
    }
