"""NumPy and Arrow helpers that run on executors. Ragged arrays are stored as flat values plus offsets."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

Batches = Iterable[pa.RecordBatch]

ROW_KEY = pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# SplitMix64 constants.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless already configured. Several copies of each batch are held off-heap.

    The setting cannot be restored afterwards, because Spark only reads it at execution time.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``mapInArrow`` with the output schema given as an Arrow schema."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def make_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from the given columns, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )


def columns_to_numpy(table: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding the last element, is at most ``target_weight``."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(weights) - weights) // target_weight)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split an array of texts into slices of about ``target_bytes`` bytes, keeping each text intact."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def iter_text_chunks(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


def iter_group_chunks(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole groups with about ``target_bytes`` bytes of ``text``. Input must be sorted by ``group``."""
    pending = []
    for chunk in iter_text_chunks(batches, target_bytes):
        groups = chunk["group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        if (
            last_group_start
            or pending
            and pending[-1]["group"][-1].as_py() != groups[0]
        ):
            yield pa.concat_batches([*pending, chunk[:last_group_start]])
            pending = []
        pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_columns(
    table: pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    """Flatten each named list column into a NumPy array."""
    return [
        pc.list_flatten(table[name]).to_numpy(zero_copy_only=False) for name in names
    ]


def pack_by_key(
    schema: pa.Schema, keys: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Collect values into one row of lists per key (a small non-negative int). Fewer, larger rows shuffle faster."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    offsets = np.append(group_starts, len(keys))
    lists = [
        make_list_array(column[order].ravel(), offsets * math.prod(column.shape[1:]))
        for column in columns
    ]
    return pa.record_batch([keys[order[group_starts]], *lists], schema=schema)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64) + _GOLDEN
    values ^= values >> np.uint64(30)
    values *= _FIRST_MIXER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MIXER
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    combined = left * _GOLDEN
    combined ^= combined >> np.uint64(29)
    combined += right
    combined *= _FIRST_MIXER
    return combined


def hash_windows(codes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` codes by repeatedly doubling the hashed length."""
    hashes = codes.astype(np.uint64, copy=False)
    hashed_length = 1
    while hashed_length < window_size:
        step = min(hashed_length, window_size - hashed_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        hashed_length += step
    return hashes
