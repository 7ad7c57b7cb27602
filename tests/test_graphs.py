import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from refrain.operators import components
from refrain.operators.centrality import rank_tags, build_tag_graph


def collect_components(spark, edges, edges_per_chunk):
    edges_df = spark.createDataFrame(edges, "x string, y string")
    edge_ids_df = edges_df.select(
        components.node_id("n", "x").alias("a"), components.node_id("n", "y").alias("b")
    )
    nodes_df = edges_df.selectExpr("explode(array(x, y)) AS name").withColumn(
        "node", components.node_id("n", "name")
    )
    labelled_df = nodes_df.join(
        components.connected_components(edge_ids_df, edges_per_chunk), "node"
    )
    return {
        frozenset(row[1])
        for row in labelled_df.groupBy("component").agg(F.collect_set("name")).collect()
    }


def test_connected_components_handles_hubs_cycles_and_self_loops_in_small_chunks(spark):
    rng = random.Random(5)
    edges = [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(300)]
    edges += [(f"leaf{n}", "hub") for n in range(200)] + [("loop", "loop")] + edges[:20]
    expected = set()
    for edge in edges:
        overlapping = {
            component for component in expected if not component.isdisjoint(edge)
        }
        expected = expected - overlapping | {frozenset(edge).union(*overlapping)}
    assert collect_components(spark, edges, edges_per_chunk=25) == expected


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: calls.append(1) or original_materialize(df),
    )
    chain = [(str(n), str(n + 1)) for n in random.Random(1).sample(range(5_000), 5_000)]
    assert list(map(len, collect_components(spark, chain, edges_per_chunk=100))) == [
        5_001
    ]
    assert len(calls) <= 3 * 14


def compute_expected_ranks(tag_sets, iterations):
    pairs = {
        (message, pair) for message, tags in tag_sets for pair in permutations(tags, 2)
    }
    weights = Counter(pair for _, pair in pairs)
    strengths = Counter()
    for (tag, _), weight in weights.items():
        strengths[tag] += weight
    scores = dict.fromkeys(strengths, 1 / len(strengths))
    for _ in range(iterations):
        contributions = defaultdict(float)
        for (tag, neighbour), weight in weights.items():
            contributions[neighbour] += scores[tag] * weight / strengths[tag]
        scores = {
            tag: 0.15 / len(strengths) + 0.85 * contribution
            for tag, contribution in contributions.items()
        }
    return {
        tag: (strengths[tag], pytest.approx(scores[tag], rel=1e-9)) for tag in strengths
    }


@pytest.mark.parametrize("short_set", [0, 4, 100])
def test_ranks_with_relay_nodes_match_pairwise_pagerank(spark, short_set):
    rng = random.Random(2)
    tag_sets = [
        (
            f"m{rng.randrange(25)}",
            sorted(rng.sample("abcdefghijklmnop", rng.randrange(8))),
        )
        for _ in range(70)
    ]
    ranked_df = rank_tags(
        spark.createDataFrame(tag_sets, "message string, tags array<string>"),
        5,
        short_set=short_set,
    )
    assert {
        row.tag: (row.strength, row.score) for row in ranked_df.collect()
    } == compute_expected_ranks(tag_sets, 5)


def test_graph_size_grows_linearly_for_large_overlapping_tag_sets(spark):
    def get_graph_size(tag_count):
        rng = random.Random(1)
        tag_sets = [
            ("spam", sorted(f"t{n}" for n in range(tag_count) if rng.random() < 0.5))
            for _ in range(6)
        ]
        graph = build_tag_graph(
            spark.createDataFrame(tag_sets, "message string, tags array<string>")
        )
        return graph.links.count() + sum(relay.count() for relay in graph.relays)

    assert get_graph_size(4_000) - get_graph_size(1_000) <= 3 * 3_000


def test_large_tag_set_is_not_expanded_into_pairs(spark):
    tags = sorted(f"t{n}" for n in range(30_000))
    ranked_df = rank_tags(
        spark.createDataFrame([("spam", tags)], "message string, tags array<string>"), 2
    )
    summary = ranked_df.select(F.count("*"), F.min("strength"), F.sum("score")).first()
    assert tuple(summary) == (30_000, 29_999, pytest.approx(1))
