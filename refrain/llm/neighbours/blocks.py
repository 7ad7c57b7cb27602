"""Partition vectors into blocks of bounded size and convert blocks to matrices within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm import arrays


def assign_block(ids: Column, num_blocks: int) -> Column:
    """Hash each id to a block. The hash is salted so that ids sampled by hash are also evenly distributed."""
    return F.pmod(F.xxhash64(F.lit("block"), ids), F.lit(num_blocks)).cast("int")


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the valid ``(vec_id, embedding)`` rows as ``(id, vector)``.

    Drops null ids and vectors that are null, zero, or have a null or non-finite component. Rows are deduplicated
    by id, keeping the lexicographically greatest vector.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.max(vector).alias("vector")
    )


def get_list_lengths(table: pa.Table, col_name: str) -> np.ndarray:
    """Return the length of each list in a column."""
    return pc.list_value_length(table[col_name]).to_numpy()


def to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Convert the ``vector`` column to a matrix, truncating or zero-padding each vector to ``dim``."""
    (values,), lengths = arrays.flatten_list_columns(table, "vector"), get_list_lengths(
        table, "vector"
    )
    matrix = np.zeros((len(table), max(dim, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ascontiguousarray(matrix[:, :dim])


def pad_positions(positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Convert flattened position lists to a matrix with one row per list, padded with -1."""
    padded = np.full((len(lengths), lengths.max()), -1, np.int32)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = positions
    return padded


def scale_by_max_abs(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors into [-1, 1] by their maximum absolute value, globally or, with ``axis=1``, per vector."""
    max_abs = np.abs(vectors).max(axis=axis, keepdims=True)
    return vectors / np.where(max_abs > 0, max_abs, 1)


def descending_sort_key(bits: np.ndarray) -> np.ndarray:
    """Map float bit patterns to integer keys that sort the largest float first. The mapping is its own inverse."""
    return bits ^ ((bits >> 31) - 1) >> 1


def iter_chunks(rows: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    """Yield consecutive chunks of at most ``chunk_size`` rows."""
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )
