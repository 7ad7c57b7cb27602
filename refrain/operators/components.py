"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.storage import materialize, release_materialized

EDGES_PER_CHUNK = 500_000


def node_id(kind: str, value: Column | str) -> Column:
    """Hash a string of any length to a fixed-size id, namespaced by ``kind`` to avoid collisions across kinds."""
    return F.unhex(F.sha2(F.concat(F.lit(f"{kind}:"), value), 256))


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, identified by a representative node.

    Each task contracts bounded chunks of edges into stars centred on their smallest nodes. A node that belongs
    to several stars connects their centres, and those edges form the next level's graph, which has fewer
    nodes and never more edges. With randomly ordered ids, such as those from ``node_id``, even a long chain
    shrinks by a constant factor per level. Any partitioning of the edges is valid, so a high-degree node's edges
    can be spread across tasks. Contraction stops once the graph fits in a single chunk. Nodes may be of any
    orderable type, and the result is materialized.
    """
    node_type = edges.schema["a"].dataType.simpleString()

    def contract(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_contract_to_stars, edges_per_chunk),
            f"node {node_type}, centre {node_type}",
        )

    graph = materialize(edges.select("a", "b"))
    levels = []
    while graph.count() > edges_per_chunk:
        levels.append(materialize(contract(graph.hint("rebalance", "b"))))
        release_materialized(graph)
        centre_edges = (
            levels[-1]
            .join(_select_parents(levels[-1]), "node")
            .filter("centre != parent")
        )
        graph = materialize(
            centre_edges.selectExpr("centre AS a", "parent AS b").distinct()
        )

    labels = materialize(contract(graph.coalesce(1)).toDF("node", "component"))
    release_materialized(graph)
    for stars in reversed(levels):
        parent_labels = labels
        inherited = _select_parents(stars).join(
            labels.toDF("parent", "component"), "parent", "left"
        )
        labels = materialize(
            inherited.selectExpr("node", "coalesce(component, parent) AS component")
        )
        release_materialized(parent_labels, stars)
    return labels


def _select_parents(stars: DataFrame) -> DataFrame:
    return stars.groupBy("node").agg(F.min("centre").alias("parent"))


def _contract_to_stars(
    edges_per_chunk: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, edges_per_chunk):
        endpoints = pa.concat_arrays(chunk["a"].chunks + chunk["b"].chunks)
        nodes = endpoints.unique().sort()
        a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        yield pa.record_batch(
            {
                "node": nodes,
                "centre": nodes.take(find_component_roots(a, b, len(nodes))),
            }
        )


def _iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def find_component_roots(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component. Nodes are numbered from 0."""
    root = np.arange(node_count)
    while not np.array_equal(root_a := root[a], root_b := root[b]):
        np.minimum.at(root, np.maximum(root_a, root_b), np.minimum(root_a, root_b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root
