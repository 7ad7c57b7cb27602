"""Column expressions and join helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.operators.groups import broadcast_if_small
from refrain.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def row_key(docs: DataFrame) -> Column:
    """Build a compact, non-null join key that distinguishes documents even if their IDs are null or duplicated.

    Rows with the same ID and text share a key, so they also share any result that is joined back.
    """
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's ``key`` and its ``text`` as UTF-8 bytes. Null text is treated as empty."""
    return docs.select(
        row_key(docs).alias("key"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )


def join_sorted_lists(
    texts: DataFrame, items: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Collect distinct ``items`` rows per ``key`` into the sorted array ``output_col`` and join it to ``texts``."""
    items_by_key = items.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct(*items.drop("key").columns))).alias(
            output_col
        )
    )
    # A separate shuffle on this side lets AQE split join partitions skewed by a heavily duplicated row.
    return texts.join(items_by_key.hint("rebalance"), "key", how)


def count_for_join(materialized_df: DataFrame) -> DataFrame:
    """Count the rows of a narrow DataFrame so that a join broadcasts it only if it is small.

    Otherwise both sides are read directly from a shuffle, which lets AQE split a skewed key.
    """
    return broadcast_if_small(materialized_df, materialized_df.count())


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, then apply ``count_for_join``."""
    return count_for_join(materialize(df))


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in the ``key`` column of ``keys``, preserving all columns."""
    keys = materialize_for_join(keys.select("key").distinct())
    return docs.join(keys, row_key(docs) == keys["key"], "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
