"""Tests that the Jaccard join finds the same near-duplicate groups as a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from refrain.llm.jaccard import join, meetings
from refrain.llm.jaccard.join import (
    count_links,
    deduplicate_by_similarity,
    find_near_duplicate_groups,
)
from refrain.llm.jaccard.signatures import ShingleSets, JaccardSimilarity
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    prose,
    table,
    split_words,
)


def build_shingles(text, width):
    words = tuple(word.lower() for word in split_words(text))
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def compute_expected_edges(texts, similarity):
    sets = [build_shingles(text, similarity.shingle_words) for text in texts]
    pairs = combinations([index for index, shingles in enumerate(sets) if shingles], 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b])
    ]


def compute_expected_groups(rows, similarity):
    components = [{index} for index in range(len(rows))]
    for a, b in compute_expected_edges([text for _, text in rows], similarity):
        merged = components[a] | components[b]
        for index in merged:
            components[index] = merged
    for (doc_id, text), members in zip(rows, components):
        component_id = min(
            (rows[index][0] for index in members if rows[index][0] is not None),
            default=None,
        )
        yield doc_id, len(build_shingles(text, similarity.shingle_words)), component_id


def generate_similar_texts(rng):
    """Generate prefixes spanning the size bands, sliding windows, and near duplicates above and below the threshold."""
    words = prose(rng, 70)
    chain = prose(rng, 200)
    original = prose(rng, 150)
    variants = [words[:length] for length in range(1, 70)] + [
        chain[start : start + 60] for start in range(0, 140, 3)
    ]
    variants += [
        replace_random_words(rng, original, rng.choice([0, 1, 1, 1, 2, 3, 5]))
        for _ in range(60)
    ]
    return [" ".join(variant) for variant in variants]


def make_edge_case_documents():
    rng = random.Random(3)
    texts = [
        *generate_similar_texts(rng),
        None,
        "",
        " \n",
        "Two WORDS",
        "two\twords",
        "É",
        "é",
    ]
    texts += ["la " * 100_000, "la la la la la"]
    rows = list(zip(rng.sample(range(-9, 999), len(texts)), texts))
    return [
        *rows,
        rows[80],
        (rows[80][0], "another text"),
        (None, "two words"),
        (None, "nameless"),
        (None, "NAMELESS"),
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        JaccardSimilarity(3, 90),
        JaccardSimilarity(5, 80),
        JaccardSimilarity(1, 30),
        JaccardSimilarity(2, 100),
    ],
)
@pytest.mark.parametrize("common_share", [0, 0.5, 1])
def test_similar_sets_share_a_signature(similarity, common_share):
    texts = generate_similar_texts(random.Random(similarity.percent))
    sets = ShingleSets(pa.array(texts), similarity.shingle_words)
    set_indices, signatures = similarity.signatures(
        sets, sets.slots() % 100 < 100 * common_share
    )
    signatures_by_set = [
        set(signatures[set_indices == index].tolist()) for index in range(len(texts))
    ]
    assert all(
        signatures_by_set[a] & signatures_by_set[b]
        for a, b in compute_expected_edges(texts, similarity)
    )


def test_shared_passage_marked_as_common_produces_no_candidates():
    rng = random.Random(1)
    passage = prose(rng, 100)
    sets = ShingleSets(
        pa.array([" ".join(prose(rng, 100) + passage) for _ in range(300)]), 3
    )
    shingles, doc_frequencies = np.unique(sets.shingles, return_counts=True)
    _, signatures = JaccardSimilarity(3, 90).signatures(
        sets, np.isin(sets.shingles, shingles[doc_frequencies > 2])
    )
    assert len(set(signatures.tolist())) == len(signatures)


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(JaccardSimilarity(3, 90), 1024), (JaccardSimilarity(5, 80), 9)],
)
def test_groups_match_brute_force(spark, similarity, block_sets):
    rows = make_edge_case_documents()
    assert to_multiset(
        find_near_duplicate_groups(table(spark, rows), similarity, block_sets)
    ) == Counter(compute_expected_groups(rows, similarity))


def test_connects_long_chain_with_two_dense_clusters_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    words = prose(rng, 3_060)
    texts = [
        words[start : start + 60] for start in range(0, 3_000, 5) if start != 1_500
    ]
    texts += [texts[index] + prose(rng, 1) for index in (7, 9) for _ in range(300)]
    rows = list(enumerate(map(" ".join, texts)))
    scheduled_counts = []

    def spy_missing_meetings(*args):
        scheduled = meetings.missing_meetings(*args)
        scheduled_counts.append(scheduled.count())
        return scheduled

    monkeypatch.setattr(join, "missing_meetings", spy_missing_meetings)
    groups = {
        row.doc_id: row.component_id
        for row in find_near_duplicate_groups(
            table(spark, rows), block_sets=4
        ).collect()
    }
    assert groups == {doc_id: 300 if 300 <= doc_id < 599 else 0 for doc_id, _ in rows}
    assert 0 < scheduled_counts[0] < 12 * len(rows)


@pytest.mark.parametrize("block_sets", [1024, 9])
def test_link_counts_match_brute_force(spark, block_sets):
    rows = make_edge_case_documents()
    degrees = Counter(
        index
        for edge in compute_expected_edges(
            [text for _, text in rows], JaccardSimilarity()
        )
        for index in edge
    )
    expected = Counter(
        (doc_id, degrees[index]) for index, (doc_id, _) in enumerate(rows)
    )
    assert (
        to_multiset(count_links(table(spark, rows), block_sets=block_sets)) == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(prose(random.Random(2), 100))
    rows = [(5, text), (5, text), (None, text), (7, f"{text} more")]
    rows += [(8, "other"), (None, "alone"), (9, None), (9, None)]
    docs = table(spark, rows)
    deduplicated = deduplicate_by_similarity(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == Counter(
        [rows[0], *rows[4:]]
    )


@pytest.mark.parametrize("operator", [find_near_duplicate_groups, count_links])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).collect() == []
