"""Tests that source mixes meet targets computed by iteratively redistributing the excess from capped sources."""

import random
from collections import Counter

import pytest

from refrain.llm.mixing import cycling_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import to_multiset, table, split_words

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        size_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = [
            source
            for source, weight in uncapped_weights.items()
            if weight * size_per_weight > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * size_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 9 + ["Z", "a", "a", "b", "b", "b", "～", "😷", "", None, None]
    rows = [
        (doc_id, "w w\t" * rng.randrange(60), rng.choice(sources))
        for doc_id in range(900)
    ]
    rows += [
        *[rows[0]] * 5,
        (None, "no id", "a"),
        (1, None, "silent"),
        (2, " \n", "a"),
        (3, "long " * 20_000, "hot"),
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)

    plan = plan_mix(
        table(spark, rows, DOCUMENT_SCHEMA), cycling_weights((5, 2, 1))
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, size in sizes.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(targets[source]))
            for row in source_rows
        )
        assert all(
            (
                abs(row.copies - targets[source] / size) < 1
                if row.size
                else row.copies == 0
            )
            for row in source_rows
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - targets[source]
        ) <= max(row.size for row in source_rows)

    repartitioned_plan = plan_mix(
        table(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(5),
        cycling_weights((5, 2, 1)),
    )
    assert to_multiset(repartitioned_plan) == Counter(map(tuple, plan))


def test_mix_upsamples_whole_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d e f", None),
        (3, "g h i j k l m n", "unwanted"),
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    mixed = mix_sources(
        docs, named_weights({"x": 3, None: 1}), volume=1.0, max_epochs=4
    )
    assert mixed.columns == docs.columns
    assert to_multiset(mixed.select("doc_id", "text", "source")) == {
        rows[0]: 6,
        rows[2]: 1,
    }


def test_empty_table(spark):
    assert (
        mix_sources(table(spark, [], DOCUMENT_SCHEMA), cycling_weights((1,))).collect()
        == []
    )
