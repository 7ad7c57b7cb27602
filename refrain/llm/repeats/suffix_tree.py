"""Deduplicate passages across documents using prefix-partitioned, word-level suffix trees."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm import arrays
from refrain.llm.documents import to_keyed_bytes
from refrain.llm.repeats.partitions import SuffixBatch, find_repeated_ranges
from refrain.llm.repeats.removal import remove_ranges
from refrain.llm.tokens import WordTokens


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, group_pieces: int = 4096
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    The corpus's sparse suffix tree is never built in full. It is partitioned into subtrees by prefix, with prefixes
    extended until each has at most about ``group_pieces`` leaves (see ``partitions``), and each task builds some of
    the subtrees. Leaves under a deep internal node share a passage; if enough preceding words also match, they form
    a duplicate of at least ``min_words`` words.

    Returns one row per input row: ``doc_id``, ``n_words``, the maximal removed ``spans`` (word positions,
    end exclusive) and the ``kept`` text, with its whitespace preserved.

    Words are split on ASCII whitespace and compared without normalization. Null text has no words, and null ids
    sort last. Matches within a document, or between rows with the same id, do not count as duplicates.
    Only ``doc_id`` and ``text`` are read, and empty input gives an empty result.
    """
    texts = to_keyed_bytes(docs)
    ranges = find_repeated_ranges(
        texts, WordTokens, min_words, _find_later_occurrences, group_pieces
    )
    return remove_ranges(texts, ranges, WordTokens).select(
        "doc_id",
        F.col("n_tokens").alias("n_words"),
        "spans",
        F.col("kept").cast("string").alias("kept"),
    )


class Subtrees:
    """Compacted tries over rows of symbols, one per group.

    Stored as the ``leaves`` in lexicographic order and ``branch_depths``, the longest common prefix (LCP)
    length of each pair of adjacent leaves.
    """

    def __init__(self, groups: np.ndarray, paths: np.ndarray):
        keys = np.column_stack([groups, paths]).astype(">u4", order="C")
        self.leaves = np.argsort(keys.view(f"S{keys.itemsize * keys.shape[1]}").ravel())
        sorted_keys = keys[self.leaves]
        self.branch_depths = (
            np.logical_and.accumulate(sorted_keys[1:] == sorted_keys[:-1], axis=1).sum(
                axis=1
            )
            - 1
        )

    def ancestors(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor at ``depth`` or deeper, falling back to the leaf itself."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = arrays.lengths_to_offsets(self.branch_depths < depth)
        return node_ids


def _find_later_occurrences(suffixes: SuffixBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for windows that also occur in a document with a smaller id, and for each window's first occurrence."""
    window_size = suffixes.layout.window
    num_offsets = suffixes.layout.reach
    offsets = suffixes.tokens.offsets
    symbols = suffixes.tokens.symbols() + 1

    def build_subtrees(relative_positions: np.ndarray) -> Subtrees:
        positions = suffixes.stem[:, None] + relative_positions
        in_bounds = (positions >= offsets[:-1, None]) & (positions < offsets[1:, None])
        return Subtrees(
            suffixes.group, symbols.take(positions, mode="clip") * in_bounds
        )

    forward = build_subtrees(np.arange(window_size))
    backward = build_subtrees(-np.arange(1, num_offsets))
    leaf_count = len(suffixes.stem)
    node_pairs = np.stack(
        [
            forward.ancestors(window_size - left_depth) * leaf_count
            + backward.ancestors(left_depth)
            for left_depth in range(num_offsets)
        ]
    )

    passage_id = node_pairs[suffixes.lead, suffixes.piece] * num_offsets + suffixes.lead
    doc_id = suffixes.doc_id[suffixes.piece]
    order = np.lexsort((doc_id, passage_id))
    run_starts, run_lengths = arrays.run_lengths(
        arrays.run_start_mask(passage_id[order])
    )
    first_occurrence = np.empty(len(order), np.int64)
    first_occurrence[order] = np.repeat(order[run_starts], run_lengths)
    return doc_id > doc_id[first_occurrence], first_occurrence == np.arange(len(order))
