"""Batched beam search matches single-query search and shares vector fetches across queries."""

import numpy as np
import pytest

from refrain.llm.neighbours.walks import BeamSearch

ENTRIES, BEAM, STRIDE = np.arange(20), 16, 4


@pytest.fixture(scope="module")
def graph():
    """Return vectors and random links of varying out-degree. Small integer values give exact scores and many ties."""
    rng = np.random.default_rng(1)
    links = rng.integers(500, size=(500, 9), dtype=np.int32)
    links[np.arange(9) >= rng.integers(1, 10, size=(500, 1))] = -1
    return rng.integers(-5, 6, size=(500, 8)).astype(np.float32), links


def reference_beam_search(query, vectors, links):
    scores = vectors @ query
    visited = set(ENTRIES)
    expanded = set()
    while True:
        beam = sorted(visited, key=lambda node: (-scores[node], node))[:BEAM]
        frontier = [node for node in beam if node not in expanded][:STRIDE]
        if not frontier:
            return beam
        expanded.update(frontier)
        visited.update(set(links[frontier].ravel()) - {-1})


def test_batched_search_matches_single_query_reference(graph):
    queries = np.random.default_rng(2).integers(-5, 6, size=(100, 8)).astype(np.float32)
    score_offsets = np.arange(100, dtype=np.float32) + 0.5
    nodes, scores = BeamSearch(queries, score_offsets, *graph).beams(
        ENTRIES, BEAM, STRIDE
    )
    assert nodes.tolist() == [reference_beam_search(query, *graph) for query in queries]
    assert np.array_equal(
        scores + score_offsets[:, None],
        np.einsum("qij,qj->qi", graph[0][nodes], queries),
    )


def test_identical_queries_share_vector_fetches(graph):
    def count_fetched_vectors(query_count):
        fetch_sizes = []

        class FetchCountingArray(np.ndarray):
            def take(self, nodes, axis):
                fetch_sizes.append(nodes.size)
                return np.asarray(self).take(nodes, axis)

        queries = np.ones((query_count, 8), np.float32)
        BeamSearch(
            queries, queries[:, 0], graph[0].view(FetchCountingArray), graph[1]
        ).beams(ENTRIES, BEAM, STRIDE)
        return sum(fetch_sizes)

    assert count_fetched_vectors(200) == count_fetched_vectors(1) > 0
