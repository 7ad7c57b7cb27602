"""Vectorized greedy beam search for a batch of queries over one block of a neighbour graph.

Each beam item is packed into one integer key, because integers sort fastest. From the most significant bit, a key holds
the query index (15 bits), the single-precision score (32), the node index (16), and a not-yet-expanded flag (1).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from refrain.llm import arrays
from refrain.llm.neighbours.blocks import descending_sort_key, iter_chunks

_SCORE_BITS, _NODE_BITS = 32, 17
_QUERY_SHIFT = _SCORE_BITS + _NODE_BITS
_QUERIES_PER_MERGE = 32
_VECTORS_PER_PRODUCT = 2048


class BeamSearch(NamedTuple):
    """Beam search for up to 2**15 ``queries`` over a block's ``vectors``.

    ``links`` holds the adjacency lists, padded with -1. Scores are relative to each query's baseline in ``bases``
    and are most precise near that baseline.
    """

    queries: np.ndarray
    bases: np.ndarray
    vectors: np.ndarray
    links: np.ndarray

    def beams(
        self, entry_points: np.ndarray, beam_width: int, nodes_per_step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes and scores of each query's final beam, best first and at most ``len(entry_points)`` long."""
        active_queries = np.arange(len(self.queries))
        entry_vectors = self.vectors[entry_points].T
        beams = np.empty(
            (len(active_queries), min(beam_width, len(entry_points))), np.uint64
        )
        for chunk in iter_chunks(active_queries, _QUERIES_PER_MERGE):
            scores = self.queries[chunk] @ entry_vectors - self.bases[chunk, None]
            beams[chunk] = np.sort(_pack_keys(chunk[:, None], scores, entry_points))[
                :, :beam_width
            ]
        while True:
            unexpanded = (beams[active_queries] & 1).astype(bool)
            row, column = np.nonzero(
                unexpanded
                & (unexpanded.cumsum(axis=1, dtype=np.int32) <= nodes_per_step)
            )
            if not len(row):
                return _unpack_nodes(beams), _unpack_scores(beams)
            query_idx = active_queries[row]
            active_queries = active_queries[unexpanded.any(axis=1)]
            beams[query_idx, column] ^= 1
            candidates = np.concatenate(
                [
                    *self._offers(
                        query_idx,
                        _unpack_nodes(beams[query_idx, column]),
                        _unpack_scores(beams[:, -1]),
                    )
                ]
            )
            candidates.sort()
            split_points = np.searchsorted(
                candidates,
                _query_start_keys(
                    active_queries[_QUERIES_PER_MERGE::_QUERIES_PER_MERGE]
                ),
            )
            for chunk, chunk_candidates in zip(
                iter_chunks(active_queries, _QUERIES_PER_MERGE),
                np.split(candidates, split_points),
            ):
                beams[chunk] = _merge_beams(chunk, beams[chunk], chunk_candidates)

    def _offers(
        self, query_idx: np.ndarray, nodes: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield packed candidate keys for the neighbours of ``nodes`` that meet their query's minimum score."""
        for query_groups, links in self._crowds(query_idx, nodes):
            scores = self.queries.take(query_groups, 0) @ self.vectors.take(
                links, 0
            ).transpose(0, 2, 1)
            scores -= self.bases.take(query_groups)[:, :, None]
            scores = scores.astype(np.float32, copy=False)
            accepted = np.flatnonzero(
                (scores >= min_scores.take(query_groups)[:, :, None])
                & (links >= 0)[:, None]
            )
            neighbours = links.repeat(query_groups.shape[1], axis=0).take(accepted)
            yield _pack_keys(
                query_groups.take(accepted // links.shape[1]),
                scores.take(accepted),
                neighbours,
            )

    def _crowds(
        self, query_idx: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group queries by the node they expand, yielding query and link matrices with one row per node.

        This fetches a node's neighbours once for all its queries. Nodes with the same query count are batched together.
        """
        degrees = (self.links >= 0).sum(axis=1)
        by_degree = np.argsort(degrees)
        expansion_keys = np.sort(
            np.bincount(nodes)[nodes] << 32
            | np.argsort(by_degree)[nodes] << 16
            | query_idx
        )
        for bucket in np.split(
            expansion_keys,
            np.flatnonzero(arrays.run_start_mask(expansion_keys >> 32))[1:],
        ):
            queries_per_node = bucket[0] >> 32
            for chunk in iter_chunks(
                bucket.reshape(-1, queries_per_node),
                _VECTORS_PER_PRODUCT // (queries_per_node + self.links.shape[1]) + 1,
            ):
                chunk_nodes = by_degree[chunk[:, 0] >> 16 & 0xFFFF]
                yield chunk & 0xFFFF, self.links[
                    chunk_nodes, : degrees[chunk_nodes[-1]]
                ]


def _merge_beams(
    query_idx: np.ndarray, beams: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Merge the best candidates into each query's beam, deduplicating by node. Expanded nodes stay expanded."""
    by_node = np.sort(
        _rotate_key_bits(np.concatenate([beams.ravel(), candidates]), _NODE_BITS)
    )
    ranked = np.sort(
        _rotate_key_bits(
            by_node.compress(arrays.run_start_mask(by_node >> _SCORE_BITS + 1)),
            _SCORE_BITS,
        )
    )
    return ranked.take(
        np.searchsorted(ranked, _query_start_keys(query_idx))[:, None]
        + np.arange(beams.shape[1])
    )


def _rotate_key_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    """Rotate the lowest ``bits`` to just below the query field, so they determine the sort order within a query."""
    payload = keys & (1 << _QUERY_SHIFT) - 1
    return (
        keys ^ payload
        | (payload & (1 << bits) - 1) << _QUERY_SHIFT - bits
        | payload >> bits
    )


def _query_start_keys(query_idx: np.ndarray) -> np.ndarray:
    return query_idx.astype(np.uint64) << _QUERY_SHIFT


def _pack_keys(
    query_idx: np.ndarray, scores: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    score_keys = descending_sort_key(
        scores.astype(np.float32, copy=False).view(np.uint32)
    ).astype(np.uint64)
    return (
        _query_start_keys(query_idx)
        | score_keys << _NODE_BITS
        | (nodes << 1 | 1).astype(np.uint64)
    )


def _unpack_nodes(keys: np.ndarray) -> np.ndarray:
    return (keys >> 1 & 0xFFFF).astype(np.int64)


def _unpack_scores(keys: np.ndarray) -> np.ndarray:
    return descending_sort_key((keys >> _NODE_BITS).astype(np.uint32)).view(np.float32)
