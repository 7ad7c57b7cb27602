"""Remove flagged token ranges from documents."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from refrain.llm import arrays
from refrain.llm.arrays import Batches
from refrain.llm.documents import join_sorted_lists
from refrain.llm.tokens import Tokens

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_SPAN_LIST_TYPE = pa.list_(_SPAN_TYPE)
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("spans", _SPAN_LIST_TYPE),
        ("kept", pa.binary()),
    ]
)
_CHUNK_BYTES = 2**20


def remove_ranges(
    texts: DataFrame, ranges: DataFrame, tokenize: Callable[[pa.Array], Tokens]
) -> DataFrame:
    """Remove ``ranges`` from each text, returning ``doc_id``, ``n_tokens``, the merged ``spans`` and the ``kept`` bytes."""
    texts_with_ranges = join_sorted_lists(
        texts, ranges.select("key", "start", "length"), "ranges", "left"
    )
    return arrays.map_batches(
        texts_with_ranges,
        partial(_remove_ranges_from_batches, tokenize),
        _RESULT_SCHEMA,
    )


def _remove_ranges_from_batches(
    tokenize: Callable[[pa.Array], Tokens], batches: Batches
) -> Batches:
    for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
        tokens = tokenize(chunk["text"])
        doc_idx, token_starts, token_ends = _merge_ranges(
            chunk["ranges"], tokens.offsets
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(chunk) + 1))
        spans = pa.StructArray.from_arrays(
            [
                token_starts - tokens.offsets[doc_idx],
                token_ends - tokens.offsets[doc_idx],
            ],
            fields=list(_SPAN_TYPE),
        )

        byte_starts, byte_ends = tokens.byte_ranges(token_starts, token_ends)
        segment_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(tokens.data),
        )
        remaining_bytes = tokens.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        offsets = (
            tokens.byte_offsets
            - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        ).astype(np.int32)
        yield arrays.make_batch(
            _RESULT_SCHEMA,
            doc_id=chunk["key"].field("doc_id"),
            n_tokens=np.diff(tokens.offsets),
            spans=arrays.make_list_array(spans, span_offsets),
            kept=pa.Array.from_buffers(
                pa.binary(),
                len(chunk),
                [None, pa.py_buffer(offsets), pa.py_buffer(remaining_bytes)],
            ),
        )


def _merge_ranges(
    ranges: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping sorted ranges. Return each span's document index and token bounds in the chunk."""
    doc_idx, _ = arrays.explode_indices(
        pc.list_value_length(ranges).fill_null(0).to_numpy()
    )
    start, length = (field.to_numpy() for field in ranges.flatten().flatten())
    token_starts = offsets[doc_idx] + start
    running_max_end = np.maximum.accumulate(token_starts + length)
    run_starts = arrays.run_start_mask(doc_idx)
    run_starts[1:] |= token_starts[1:] > running_max_end[:-1]
    run_starts, run_lengths = arrays.run_lengths(run_starts)
    return (
        doc_idx[run_starts],
        token_starts[run_starts],
        running_max_end[run_starts + run_lengths - 1],
    )
