"""Byte-level substring deduplication using a depth-limited radix sort of the suffixes."""

import numpy as np
from pyspark.sql import DataFrame

from refrain.llm import arrays
from refrain.llm.documents import to_keyed_bytes
from refrain.llm.repeats.partitions import SuffixBatch, find_repeated_ranges
from refrain.llm.repeats.removal import remove_ranges
from refrain.llm.tokens import ByteTokens

_DIGIT_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, group_pieces: int = 4096
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs at two or more positions in the corpus.

    Suffixes are partitioned into buckets of up to about ``group_pieces`` pieces (see ``partitions``). Each
    bucket is sorted with an MSD radix sort limited to the first ``min_bytes`` bytes. The suffixes that remain
    tied are exactly the repeated substrings.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end
    exclusive) and the ``kept`` bytes, which are binary because a span boundary may split a multi-byte character.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Null text is treated as empty. Each row is a separate document, even if its id is null or
    the row is an exact duplicate. Only ``doc_id`` and ``text`` are read, and empty input gives an empty result.
    """
    texts = to_keyed_bytes(docs)
    ranges = find_repeated_ranges(
        texts, ByteTokens, min_bytes, _tied_suffixes, group_pieces
    )
    return remove_ranges(texts, ranges, ByteTokens).withColumnRenamed(
        "n_tokens", "n_bytes"
    )


def radix_rank_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank the suffixes of ``data`` at ``starts`` by bucket and then by their first ``depth`` bytes.

    A rank is the number of smaller suffixes, so equal suffixes share a rank. Each pass reads the next digit of the
    suffixes that are still tied and sorts the groups whose digits differ. Suffixes with no ties skip later passes.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(buckets, kind="stable")
    is_run_start = arrays.run_start_mask(buckets[order])
    tied = np.flatnonzero(~_singleton_mask(is_run_start))
    tied_starts = starts[order[tied]]
    tied_is_run_start = is_run_start[tied]

    for byte_offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[byte_offset:][tied_starts] >> np.uint64(
            8 * max(0, byte_offset + _DIGIT_BYTES - depth)
        )
        mismatches = np.flatnonzero(arrays.run_start_mask(digits) & ~tied_is_run_start)
        if not len(mismatches):
            continue
        run_starts, run_lengths = arrays.run_lengths(tied_is_run_start)
        runs_to_sort = np.searchsorted(run_starts, mismatches, "right") - 1
        runs_to_sort = runs_to_sort[arrays.run_start_mask(runs_to_sort)]
        run_idx, offset_in_run = arrays.explode_indices(run_lengths[runs_to_sort])
        slots = run_starts[runs_to_sort][run_idx] + offset_in_run
        sorted_slots = slots[np.lexsort((digits[slots], run_idx))]
        order[tied[slots]], tied_starts[slots] = (
            order[tied[sorted_slots]],
            tied_starts[sorted_slots],
        )
        is_run_start[tied[slots]] = tied_is_run_start[slots] = arrays.run_start_mask(
            run_idx, digits[sorted_slots]
        )
        still_tied = ~_singleton_mask(tied_is_run_start)
        tied = tied[still_tied]
        tied_starts = tied_starts[still_tied]
        tied_is_run_start = tied_is_run_start[still_tied]

    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(*arrays.run_lengths(is_run_start))
    return ranks


def _singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    return is_run_start & np.append(is_run_start[1:], True)


def _tied_suffixes(suffixes: SuffixBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the suffixes whose window is repeated and for one representative of each distinct window.

    Pieces with identical text are deduplicated before sorting, and all their suffixes are flagged as repeated.
    """
    text_ids = suffixes.texts.dictionary_encode().indices.to_numpy()
    _, first_idx, text_counts = np.unique(
        text_ids, return_index=True, return_counts=True
    )
    is_repeated = ((text_counts[text_ids] > 1) | (suffixes.echo > 0))[suffixes.piece]
    suffix_idx = np.flatnonzero(
        (first_idx[text_ids] == np.arange(len(text_ids)))[suffixes.piece]
    )

    layout = suffixes.layout
    buckets = (
        suffixes.group[suffixes.piece[suffix_idx]] * layout.reach
        + suffixes.lead[suffix_idx]
    )
    ranks = radix_rank_suffixes(
        suffixes.tokens.data, suffixes.start[suffix_idx], buckets, layout.window
    )
    is_repeated[suffix_idx] |= np.bincount(ranks)[ranks] > 1

    representative_by_rank = np.empty(len(suffix_idx), np.int64)
    representative_by_rank[ranks] = suffix_idx
    is_representative = np.zeros(len(is_repeated), bool)
    is_representative[representative_by_rank[ranks]] = True
    return is_repeated, is_representative
