"""Greedy beam search over a block-partitioned neighbour graph. No task loads the whole graph."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from refrain.llm import arrays
from refrain.llm.neighbours.blocks import (
    assign_block,
    get_list_lengths,
    to_matrix,
    iter_chunks,
    scale_by_max_abs,
    pad_positions,
    select_valid_vectors,
)
from refrain.llm.neighbours.descent import NeighbourGraph
from refrain.llm.neighbours.walks import BeamSearch
from refrain.operators.groups import top_per_group
from refrain.storage import materialize, release_materialized

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_QUERIES_PER_BLOCK = 512
_QUERIES_IN_STEP = 4096
_QUERIES_PER_RANKING = 8
# A query is rerun in double precision if its beam's single-precision scores are within this relative tolerance.
_ROUNDING_TOLERANCE = 1e-5


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 256,
    nodes_per_step: int = 64,
    batch_size: int = 50_000,
) -> DataFrame:
    """Find the approximate top ``k`` nodes by inner product for each valid query ``(vec_id, embedding)``.

    Each query searches every block, so recall does not drop as the graph grows, but cost scales with the number
    of blocks. The search starts at the block's entry points and keeps the best ``beam`` nodes seen. Each step
    scores the neighbours of the best ``nodes_per_step`` unexpanded nodes, until none remain. A wider beam improves
    recall at a higher cost. Queries run in batches of up to about ``batch_size``, and each task holds one batch
    and one block.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and the exact ``score``. A node
    with the same id as the query is excluded. The result is empty if there are no queries or no nodes.
    """
    beam, num_blocks, dim = max(beam, k + 1), graph.blocks, graph.width
    valid_queries = materialize(select_valid_vectors(queries))
    num_batches = (
        valid_queries.count() // min(batch_size, _QUERIES_PER_BLOCK * num_blocks) + 1
    )

    def replicate_and_partition(
        df: DataFrame, replica_column: str, num_replicas: int
    ) -> DataFrame:
        replicated = df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        keyed = replicated.withColumn(
            "meeting", F.col("wave") * num_blocks + F.col("block")
        )
        return keyed.repartitionById(num_batches * num_blocks, "meeting")

    def search_block(query_batch: pa.Table, nodes: pa.Table) -> pa.Table:
        if not len(query_batch) or not len(nodes):
            return _RESULT_SCHEMA.empty_table()
        return _BlockIndex.of(nodes.sort_by("id"), dim, beam).search(
            query_batch, k, beam, nodes_per_step
        )

    replicated_queries = replicate_and_partition(
        valid_queries.withColumn("wave", assign_block(F.col("id"), num_batches)),
        "block",
        num_blocks,
    )
    cogrouped = replicated_queries.groupBy("meeting").cogroup(
        replicate_and_partition(graph.nodes, "wave", num_batches).groupBy("meeting")
    )
    candidates = cogrouped.applyInArrow(search_block, from_arrow_schema(_RESULT_SCHEMA))
    top_k = materialize(
        top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    )
    release_materialized(valid_queries)
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


class _BlockIndex(NamedTuple):
    """In-memory search index over one block, with nodes addressed by position.

    The single-precision ``rough`` vectors guide the search, and the exact ``vectors`` rerank its candidates.
    ``copies`` holds node positions sorted by canonical node (``original``) and then by id. ``offsets`` gives the
    start of each canonical node's duplicates in that array.
    """

    ids: np.ndarray
    vectors: np.ndarray
    rough: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    copies: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, dim: int, beam: int) -> _BlockIndex:
        """Build the index from rows sorted by id, adding enough entry points to the flagged ones to fill a beam."""
        ids, canonical_ids, is_entry = arrays.columns_to_numpy(
            nodes, "id", "original", "entry"
        )
        get_positions = pd.Index(ids).get_indexer
        vectors = to_matrix(nodes, dim)
        links = pad_positions(
            get_positions(*arrays.flatten_list_columns(nodes, "members")),
            get_list_lengths(nodes, "members"),
        )
        entry_points = np.union1d(
            np.flatnonzero(is_entry), np.flatnonzero(ids == canonical_ids)[:beam]
        )
        offsets = arrays.lengths_to_offsets(
            np.bincount(get_positions(canonical_ids), minlength=len(ids))
        )
        copies = np.argsort(canonical_ids, kind="stable")
        return cls(
            ids,
            vectors,
            scale_by_max_abs(vectors).astype(np.float32),
            links,
            entry_points,
            copies,
            offsets,
        )

    def search(
        self, query_batch: pa.Table, k: int, beam: int, nodes_per_step: int
    ) -> pa.Table:
        """Return the top ``k`` matches in this block for each query."""
        ids = query_batch["id"].to_numpy()
        vectors = to_matrix(query_batch, self.vectors.shape[1])
        results = []
        for query_idx in np.array_split(
            np.argsort(ids), math.ceil(len(ids) / _QUERIES_IN_STEP)
        ):
            beams = self._walk(
                scale_by_max_abs(vectors[query_idx], axis=1), k, beam, nodes_per_step
            )
            for chunk, candidates in zip(
                iter_chunks(query_idx, _QUERIES_PER_RANKING),
                iter_chunks(beams, _QUERIES_PER_RANKING),
            ):
                results.append(self._best(ids[chunk], vectors[chunk], candidates, k))
        return pa.table(list(map(np.concatenate, zip(*results))), _RESULT_SCHEMA)

    def _walk(
        self, queries: np.ndarray, k: int, beam: int, nodes_per_step: int
    ) -> np.ndarray:
        """Run the beam search and return the nodes in each query's final beam."""
        beam_search = BeamSearch(
            queries.astype(np.float32),
            np.zeros(len(queries), np.float32),
            self.rough,
            self.links,
        )
        candidates, scores = beam_search.beams(self.entries, beam, nodes_per_step)
        if (
            candidates.shape[1] > k
            and (
                needs_float64 := scores[:, k] - scores[:, -1]
                <= _ROUNDING_TOLERANCE * abs(scores[:, k])
            ).any()
        ):
            queries = queries[needs_float64]
            vectors = scale_by_max_abs(self.vectors)
            baselines = np.einsum(
                "ij,ij->i", queries, vectors[candidates[needs_float64, k]]
            )
            candidates[needs_float64], _ = BeamSearch(
                queries, baselines, vectors, self.links
            ).beams(self.entries, beam, nodes_per_step)
        return candidates

    def _best(
        self, query_ids: np.ndarray, queries: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Rerank ``candidates`` and their duplicates, returning query id, node id and exact score for each top ``k``."""
        scores = np.einsum("qij,qj->qi", self.vectors.take(candidates, 0), queries)
        min_scores = np.sort(scores)[:, -min(k + 1, candidates.shape[1])]
        query_idx, beam_idx = np.nonzero(~(scores < min_scores[:, None]))
        starts = self.offsets[candidates[query_idx, beam_idx]]
        ends = self.offsets[candidates[query_idx, beam_idx] + 1]
        candidate_idx, duplicate_idx = arrays.explode_indices(
            np.minimum(ends - starts, k + 1)
        )
        ids = self.ids[self.copies[starts[candidate_idx] + duplicate_idx]]
        query_idx, scores = (
            query_idx[candidate_idx],
            scores[query_idx, beam_idx][candidate_idx],
        )
        order = np.lexsort((ids, -scores, query_idx))
        order = order[ids[order] != query_ids[query_idx[order]]]
        order = order[arrays.explode_indices(np.bincount(query_idx[order]))[1] < k]
        return query_ids[query_idx[order]], ids[order], scores[order]
