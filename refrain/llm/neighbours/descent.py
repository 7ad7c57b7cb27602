"""Build a neighbour graph with NN-descent, which treats neighbours of neighbours as likely candidates.

The method is from Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction" (2011).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm import arrays
from refrain.llm.neighbours.blocks import (
    assign_block,
    descending_sort_key,
    to_matrix,
    iter_chunks,
    scale_by_max_abs,
    pad_positions,
    select_valid_vectors,
)
from refrain.storage import materialize, release_materialized

_NODES_SCHEMA = "block int, id long, vector array<double>, original long, members array<long>, entry boolean"

# Approximate per-block limits on node count and vector bytes.
_BLOCK_NODES, _BLOCK_BYTES = 2**15, 2**26
# Small graphs are still split into up to ``_FEW_BLOCKS`` blocks of at least ``_FEW_NODES`` nodes.
_FEW_BLOCKS, _FEW_NODES = 4, 1024
_CIRCLES_PER_PRODUCT = 32
_CIRCLES_PER_MERGE = 8192
_CANDIDATES_PER_GROUP = 4


@dataclass(frozen=True)
class NeighbourGraph:
    """A neighbour graph with one ``(block, id, vector, original, members, entry)`` row per vector in ``nodes``.

    ``members`` is a node's adjacency list of ids, all in its own block, and searches start at the ``entry`` nodes.
    Duplicate vectors within a block are reached through their ``original``, the one with the smallest id.
    """

    nodes: DataFrame
    blocks: int
    width: int


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    max_iterations: int = 12,
    min_gain: float = 0.02,
) -> NeighbourGraph:
    """Link each valid vector bidirectionally to its approximate ``degree`` nearest neighbours within its block.

    Valid vectors (see ``select_valid_vectors``) are hash-partitioned into bounded blocks. Edges stay within a block,
    so a vector is shuffled to its block once regardless of the iteration count, and cost is linear in table size.

    A node's *join group* is the node plus its forward and reverse neighbours; the initial groups are random. Each
    iteration compares all pairs within each group and keeps every node's best candidates. It stops after
    ``max_iterations``, or when an iteration contributes at most a ``min_gain`` fraction of the total improvement.
    A hub's group includes only its ``degree`` nearest reverse neighbours, so high in-degree does not cause task skew.

    Shorter vectors are zero-padded. An empty table produces an empty graph.
    """
    vectors = materialize(select_valid_vectors(embeddings))
    count, dim = vectors.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    required_blocks = math.ceil(count * max(1 / _BLOCK_NODES, dim * 8 / _BLOCK_BYTES))
    num_blocks = max(1, min(_FEW_BLOCKS, count // _FEW_NODES), required_blocks)

    def build_block_graph(nodes: pa.Table) -> pa.Table:
        return _linked(nodes.sort_by("id"), dim, degree, max_iterations, min_gain)

    partitioned = vectors.select(
        assign_block(F.col("id"), num_blocks).alias("block"), "*"
    ).repartitionById(num_blocks, "block")
    graph = materialize(
        partitioned.groupBy("block").applyInArrow(build_block_graph, _NODES_SCHEMA)
    )
    release_materialized(vectors)
    return NeighbourGraph(graph, num_blocks, dim)


class _ScoredEdges(NamedTuple):
    """Directed edges from ``owner`` to ``other`` with a float32 ``score``. Nodes are indices within a block."""

    owner: np.ndarray
    other: np.ndarray
    score: np.ndarray

    def plus(self, *others: _ScoredEdges) -> _ScoredEdges:
        return _ScoredEdges(*map(np.concatenate, zip(self, *others)))

    def best(self, count: int) -> _ScoredEdges:
        """Return the top ``count`` distinct edges per ``owner``, sorted by ``owner``, descending score, then ``other``.

        Each edge is packed into one integer, with 16 bits per node, because integers sort fastest.
        """
        score_keys = descending_sort_key(self.score.view(np.uint32))
        keys = np.sort(
            self.owner.astype(np.uint64) << 48
            | self.other.astype(np.uint64) << 32
            | score_keys
        )
        keys = keys[arrays.run_start_mask(keys >> 32)]
        keys = np.sort(
            keys >> 48 << 48 | (keys & 0xFFFFFFFF) << 16 | keys >> 32 & 0xFFFF
        )
        keys = np.concatenate(
            [keys[:count], keys[count:][(keys[count:] ^ keys[:-count]) >> 48 > 0]]
        )
        score = descending_sort_key((keys >> 16).astype(np.uint32)).view(np.float32)
        return _ScoredEdges(
            (keys >> 48).astype(np.int32), (keys & 0xFFFF).astype(np.int32), score
        )

    def floors(self, num_nodes: int, degree: int) -> np.ndarray:
        """Given ranked edges, return each node's candidate threshold: its lowest score if its list is full, else -inf."""
        thresholds = np.full(num_nodes, -np.inf, np.float32)
        sizes = np.bincount(self.owner, minlength=num_nodes)
        thresholds[sizes == degree] = self.score[np.cumsum(sizes)[sizes == degree] - 1]
        return thresholds

    def circles(self, num_nodes: int, degree: int) -> np.ndarray:
        """Return each node's padded join group: itself, its neighbours and its ``degree`` nearest reverse neighbours."""
        node_idx = np.arange(num_nodes, dtype=np.int32)
        edges = self.plus(
            _ScoredEdges(self.other, self.owner, self.score).best(degree),
            _ScoredEdges(node_idx, node_idx, node_idx),
        )
        pairs = np.sort(
            edges.owner.astype(np.uint32) << 16 | edges.other.astype(np.uint32)
        )
        pairs = pairs[arrays.run_start_mask(pairs)]
        return pad_positions(pairs & 0xFFFF, np.bincount(pairs >> 16))


def _linked(
    nodes: pa.Table, dim: int, degree: int, max_iterations: int, min_gain: float
) -> pa.Table:
    """Build the neighbour graph for one block. ``nodes`` must be sorted by id."""
    ids = nodes["id"].to_numpy()
    vectors = to_matrix(nodes, dim)
    _, first_idx, inverse_idx = np.unique(
        vectors.view(f"V{8 * dim}").ravel(), return_index=True, return_inverse=True
    )
    unique_idx = np.sort(first_idx)
    edges = _nn_descent(vectors[unique_idx], degree, max_iterations, min_gain)
    adjacency = edges.circles(len(unique_idx), degree)

    # A node is an entry point if its id hash is lower than all its neighbours', so every connected component has one.
    id_hashes = arrays.mix_hash(ids[unique_idx])
    is_entry = np.zeros(len(ids), bool)
    sizes = np.zeros(len(ids), np.int64)
    is_entry[
        np.delete(
            unique_idx, edges.owner[id_hashes[edges.other] < id_hashes[edges.owner]]
        )
    ] = True
    sizes[unique_idx] = (adjacency >= 0).sum(axis=1)
    members = arrays.make_list_array(
        ids[unique_idx][adjacency[adjacency >= 0]], arrays.lengths_to_offsets(sizes)
    )
    passthrough_cols = {name: nodes[name] for name in ("block", "id", "vector")}
    return pa.table(
        {
            **passthrough_cols,
            "original": ids[first_idx[inverse_idx]],
            "members": members,
            "entry": is_entry,
        }
    )


def _nn_descent(
    vectors: np.ndarray, degree: int, max_iterations: int, min_gain: float
) -> _ScoredEdges:
    """Run NN-descent and return each vector's ranked neighbour list."""
    # Scaling a query vector does not change the ranking of its neighbours.
    num_nodes = len(vectors)
    query_vectors = scale_by_max_abs(vectors, axis=1)
    target_vectors = scale_by_max_abs(vectors)
    if num_nodes > 2**16:
        raise ValueError(
            f"{num_nodes} ids hash to one block, which is over twice its share"
        )
    edges = _ScoredEdges(
        np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32)
    )
    mean_min_scores = []
    for iteration in range(max_iterations):
        groups = (
            edges.circles(num_nodes, degree)
            if iteration
            else _random_join_groups(num_nodes, degree + 1)
        )
        max_candidates = _CANDIDATES_PER_GROUP if iteration else degree
        for start in range(0, len(groups), _CIRCLES_PER_MERGE):
            batch = groups[start : start + _CIRCLES_PER_MERGE]
            thresholds = edges.floors(num_nodes, degree)
            edges = edges.plus(
                *_local_join(
                    batch, query_vectors, target_vectors, thresholds, max_candidates
                )
            ).best(degree)
        starts, sizes = arrays.run_lengths(arrays.run_start_mask(edges.owner))
        mean_min_scores.append(
            edges.score[starts + sizes - 1].sum(dtype=np.float64) / num_nodes
        )
        if iteration and mean_min_scores[-1] - mean_min_scores[-2] <= min_gain * (
            mean_min_scores[-1] - min(mean_min_scores)
        ):
            break
    return edges


def _random_join_groups(num_nodes: int, size: int) -> np.ndarray:
    """Randomly partition the nodes into join groups twice. The two partitionings overlap, which connects the graph."""
    rng = np.random.default_rng(0)
    padding = np.full(-num_nodes % size, -1)
    partitionings = [
        np.append(rng.permutation(num_nodes), padding).reshape(size, -1).T
        for _ in range(2)
    ]
    return np.concatenate(partitionings).astype(np.int32)


def _local_join(
    groups: np.ndarray,
    query_vectors: np.ndarray,
    target_vectors: np.ndarray,
    thresholds: np.ndarray,
    max_candidates: int,
) -> Iterator[_ScoredEdges]:
    """Yield candidate edges from each node to its nearest group members whose scores meet the node's threshold.

    Scores are relative to the source node's self-score, so that float32 can distinguish near-duplicates.
    """
    sizes = (groups >= 0).sum(axis=1)
    self_scores = np.einsum("ij,ij->i", query_vectors, target_vectors)
    for group_idx in iter_chunks(
        np.argsort(sizes, kind="stable"), _CIRCLES_PER_PRODUCT
    ):
        size = sizes[group_idx[-1]]
        members = groups[group_idx, :size]
        scores = query_vectors.take(members, 0) @ target_vectors.take(
            members, 0
        ).transpose(0, 2, 1)
        scores.transpose(0, 2, 1)[members < 0] = -np.inf
        scores[:, np.arange(size), np.arange(size)] = -np.inf
        scores, members, active_idx = (
            scores.reshape(-1, size),
            members.ravel(),
            np.arange(members.size),
        )
        for _ in range(max_candidates):
            best_idx = scores.argmax(axis=1)
            src = members[active_idx]
            best_score = (
                scores[np.arange(len(best_idx)), best_idx] - self_scores.take(src)
            ).astype(np.float32)
            accepted = np.flatnonzero(
                (src >= 0)
                & (best_score > -np.inf)
                & (best_score >= thresholds.take(src))
            )
            scores = scores.take(accepted, 0)
            active_idx = active_idx[accepted]
            best_idx = best_idx[accepted]
            yield _ScoredEdges(
                src[accepted],
                members[active_idx // size * size + best_idx],
                best_score[accepted],
            )
            scores[np.arange(len(best_idx)), best_idx] = -np.inf
