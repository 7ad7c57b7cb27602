"""PageRank over the tag co-occurrence graph.

The edge weight between two tags is the number of messages with a tag set containing both. Small sets are exploded
into a bounded number of pairs per tag. Large sets are never expanded pairwise. Instead, tags that appear in exactly
the same sets of a message form an equivalence class. Scores are summed per class, propagated to all classes that
share a set, and distributed to the member tags. Each tag then subtracts its own contribution.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.operators.groups import (
    broadcast_if_small,
    is_broadcastable,
    get_text_size_stats,
    with_group_totals,
)
from refrain.storage import materialize, release_materialized

MAX_PAIRWISE_SET_SIZE = 8


class TagGraph(NamedTuple):
    """Edges to tags or classes in ``links`` (tag, target, weight), and further hops in ``relays`` (target, member)."""

    links: DataFrame
    relays: tuple[DataFrame, ...] = ()

    def gather(self, contributions: DataFrame) -> DataFrame:
        """Sum ``amount`` per tag over contributions whose ``target`` is the tag or reaches it through the relays."""
        totals = contributions.groupBy("target").agg(F.sum("amount").alias("amount"))
        for relay in self.relays:
            propagated = totals.join(relay, "target", "left")
            by_target = propagated.groupBy(
                F.coalesce("member", "target").alias("target")
            )
            totals = by_target.agg(F.sum("amount").alias("amount"))
        return totals.withColumnRenamed("target", "tag")


def rank_tags(
    tag_sets: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    short_set: int = MAX_PAIRWISE_SET_SIZE,
) -> DataFrame:
    """Compute the ``strength`` (weighted degree) and PageRank ``score`` of every ``tag`` that has a neighbour.

    Each row of ``tag_sets`` has a ``message`` and its sorted, distinct ``tags``. Tags must not contain ``#``.
    """
    tag_sets = materialize(tag_sets.filter("size(tags) > 1").distinct())
    graph = build_tag_graph(tag_sets, short_set)
    weights = graph.gather(graph.links.withColumnRenamed("weight", "amount"))
    strengths = materialize(weights.withColumnRenamed("amount", "strength"))
    tag_count, tag_bytes = get_text_size_stats(strengths, "tag")
    uniform_score = 1 / max(tag_count, 1)

    def join_tag_values(edges: DataFrame, tag_values: DataFrame) -> DataFrame:
        return edges.join(broadcast_if_small(tag_values, tag_count, tag_bytes), "tag")

    transitions = materialize(
        join_tag_values(graph.links, strengths).selectExpr(
            "tag", "target", "weight / strength AS share"
        )
    )
    scores = strengths.select("tag", F.lit(uniform_score).alias("score"))
    new_score = ((1 - damping) * uniform_score + damping * F.col("amount")).alias(
        "score"
    )
    # Materialize every iteration if scores are too large to broadcast, so AQE can split the skewed join on hub tags.
    checkpoint_interval = 4 if is_broadcastable(tag_count, tag_bytes) else 1
    last_checkpoint = tag_sets
    for iteration in range(1, iterations + 1):
        contributions = join_tag_values(transitions, scores).selectExpr(
            "target", "share * score AS amount"
        )
        scores = graph.gather(contributions).select("tag", new_score)
        if iteration % checkpoint_interval == 0 and iteration < iterations:
            scores = materialize(scores)
            release_materialized(last_checkpoint)
            last_checkpoint = scores
    ranked = materialize(strengths.join(scores, "tag"))
    release_materialized(last_checkpoint, transitions, strengths, *graph.relays)
    return ranked


def build_tag_graph(
    tag_sets: DataFrame, short_set: int = MAX_PAIRWISE_SET_SIZE
) -> TagGraph:
    """Build the score propagation graph from deduplicated ``tag_sets``."""
    large_set_messages = (
        tag_sets.filter(F.size("tags") > short_set).select("message").distinct()
    )
    if large_set_messages.isEmpty():
        return TagGraph(_build_pairwise_links(tag_sets))
    relay_graph = _build_relay_graph(
        tag_sets.join(large_set_messages, "message", "left_semi")
    )
    return TagGraph(
        _build_pairwise_links(
            tag_sets.join(large_set_messages, "message", "left_anti")
        ).unionByName(relay_graph.links),
        relay_graph.relays,
    )


def _build_pairwise_links(small_sets: DataFrame) -> DataFrame:
    pairs = small_sets.withColumn("tag", F.explode("tags")).select(
        "message", "tag", F.explode("tags").alias("target")
    )
    return (
        pairs.filter("tag != target")
        .groupBy("tag", "target")
        .agg(F.count_distinct("message").alias("weight"))
    )


def _build_relay_graph(tag_sets: DataFrame) -> TagGraph:
    """Build a graph that propagates scores through equivalence classes of tags.

    A class id is the sum of its sets' 96-bit digests, so the number of classes is bounded for a fixed number of sets.
    """
    digest = "CAST(xxhash64(message, tags) AS decimal(38, 0)) * 4294967296 + hash(message, tags)"
    occurrences = tag_sets.selectExpr(
        "message", f"{digest} AS set_id", "tags"
    ).selectExpr("message", "set_id", "explode(tags) AS tag")
    keyed = occurrences.withColumn("use", F.struct("message", "tag"))
    with_class_ids = with_group_totals(
        keyed, "use", spread_by="set_id", sets=(F.sum, "set_id")
    )
    assignments = materialize(
        with_class_ids.selectExpr("set_id", "tag", "concat('#', sets) AS target")
    )

    members = materialize(assignments.selectExpr("target", "tag AS member").distinct())
    classes = assignments.select("set_id", "target").distinct()
    neighbours = classes.join(classes.withColumnRenamed("target", "member"), "set_id")
    class_edges = materialize(neighbours.select("target", "member").distinct())
    release_materialized(assignments)
    tag_to_class_edges = members.selectExpr("member AS tag", "target", "1L AS weight")
    self_corrections = (
        members.groupBy("member")
        .count()
        .selectExpr("member AS tag", "member AS target", "-count AS weight")
    )
    return TagGraph(
        tag_to_class_edges.unionByName(self_corrections), (class_edges, members)
    )
