"""Compute shingle sets and their PartEnum signatures for a chunk of documents within a task.

PartEnum is from Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from refrain.llm import arrays
from refrain.llm.tokens import WordTokens

# Each partition of the shingle domain has three cells, and each pair of cells produces one signature.
_CELLS, _CELLS_PER_SIGNATURE = 3, 2
_CELL_SUBSETS = tuple(combinations(range(_CELLS), _CELLS_PER_SIGNATURE))
_SIGNATURES_PER_CELL = len(_CELL_SUBSETS) * _CELLS_PER_SIGNATURE // _CELLS

# Number of leading hash bits used to index shingles with a high document frequency.
SLOT_BITS = 24


class ShingleSets:
    """Sorted, distinct shingle hashes per text, stored in one flat array with set boundaries in ``offsets``."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = WordTokens(texts, lower_ascii=True)
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        # Pad each text with zeros so that a text with too few words still yields one shingle.
        codes = np.insert(words.codes(), np.repeat(words.offsets[1:], shingle_words), 0)
        text_idx, positions = arrays.explode_indices(shingle_counts)
        starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
        shingles = arrays.mix_hash(
            arrays.hash_windows(codes, shingle_words)[starts[text_idx] + positions]
        )
        _sort_segments(shingles, arrays.lengths_to_offsets(shingle_counts))
        distinct_mask = arrays.run_start_mask(text_idx, shingles)
        self.owner = text_idx[distinct_mask]
        self.shingles = shingles[distinct_mask]
        self.sizes = np.bincount(self.owner, minlength=len(texts))
        self.offsets = arrays.lengths_to_offsets(self.sizes)

    def digests(self) -> np.ndarray:
        """Return two independent 64-bit hashes of each set."""
        prefix_sums = np.zeros((len(self.shingles) + 1, 2), np.uint64)
        np.cumsum(self.shingles, out=prefix_sums[1:, 0])
        np.cumsum(arrays.mix_hash(self.shingles), out=prefix_sums[1:, 1])
        return np.diff(prefix_sums[self.offsets], axis=0).view(np.int64)

    def slots(self) -> np.ndarray:
        """Return each shingle's slot in the lookup table of common shingles."""
        return (self.shingles >> np.uint64(64 - SLOT_BITS)).view(np.int64)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches documents whose ``shingle_words``-word shingle sets have at least ``percent`` % Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be above 0 and at most 100"
            )

    def links(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two matching sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def signatures(
        self, sets: ShingleSets, is_common: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and signatures such that any two matching sets share a signature.

        Set sizes are bucketed into bands that end at powers of two. A set emits signatures for its own band and each
        higher band that could contain a match. ``is_common`` flags shingles with a high document frequency; it
        affects which signatures are selected but never causes false negatives.
        """
        set_indices = [np.empty(0, np.int64)]
        signatures = [np.empty(0, np.uint64)]
        max_match_size = sets.sizes * 100 // self.percent
        band = 2 ** np.frexp(np.maximum(sets.sizes, 1) - 1)[1].astype(np.int64)
        while len(active_sets := np.flatnonzero(max_match_size > band // 2)):
            max_mismatches = (
                self.differences(sets.sizes, np.minimum(max_match_size, band))
                * _SIGNATURES_PER_CELL
            )
            values, offsets = self._all_signatures(
                sets, is_common, active_sets, band[active_sets]
            )
            # Prefix filter: matching sets differ in at most k = ``max_mismatches`` signatures, so share one of the first k + 1.
            _sort_segments(values, offsets)
            active_idx, positions = arrays.explode_indices(
                max_mismatches[active_sets] + 1
            )
            set_indices.append(active_sets[active_idx])
            signatures.append(values[offsets[active_idx] + positions])
            band = 2 * band
        return np.concatenate(set_indices), np.concatenate(signatures).view(np.int64)

    def _all_signatures(
        self,
        sets: ShingleSets,
        is_common: np.ndarray,
        active_sets: np.ndarray,
        band: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each active set's shingles in every cell subset. Signatures with more rare shingles sort first."""
        partition_counts = self.differences(band, band) + 1
        partition_offsets = arrays.lengths_to_offsets(partition_counts)
        active_idx, positions = arrays.explode_indices(sets.sizes[active_sets])
        shingle_idx = sets.offsets[active_sets][active_idx] + positions
        shingles = sets.shingles[shingle_idx]
        low_bits = shingles.view(np.int64) & 0xFFFFFFFF
        cell_idx = (_CELLS * partition_offsets)[active_idx] + (
            low_bits * (_CELLS * partition_counts)[active_idx] >> 32
        )

        cell_hashes = np.zeros(_CELLS * partition_offsets[-1], np.uint64)
        np.add.at(cell_hashes, cell_idx, shingles)
        sizes, rare_counts = (
            np.bincount(cells, minlength=len(cell_hashes))
            for cells in (cell_idx, cell_idx[~is_common[shingle_idx]])
        )
        active_idx, partition_idx = arrays.explode_indices(partition_counts)
        salt = (band[active_idx] << 32) + partition_idx * len(_CELL_SUBSETS)

        values = np.empty((len(partition_idx), len(_CELL_SUBSETS)), np.uint64)
        for subset_idx, subset in enumerate(_CELL_SUBSETS):
            subset_hash, size, rare_count = (
                sum(stat[cell_idx::_CELLS] for cell_idx in subset)
                for stat in (cell_hashes, sizes, rare_counts)
            )
            rank = (
                255 - 16 * np.minimum(rare_count, 15) - np.minimum(size, 15)
            ).astype(np.uint64)
            values[:, subset_idx] = rank << np.uint64(56) | (
                subset_hash + arrays.mix_hash(salt + subset_idx)
            ) >> np.uint64(8)
        return values.ravel(), len(_CELL_SUBSETS) * partition_offsets


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
