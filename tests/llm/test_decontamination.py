"""Tests that spaced seeds find the same benchmark overlaps as a brute-force sliding-window comparison."""

import random
import re
from itertools import combinations

import pytest

from refrain.llm.decontamination import SpacedSeeds, drop_contaminated, find_overlaps
from refrain.operators import groups
from tests.llm.corpus import to_multiset, replace_random_words, prose, table

ITEM_SCHEMA = "item_id long, text string"


def compute_expected_overlap(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    width, max_mismatches = (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    return width >= 6 and any(
        sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + width], item_words[item_start:]
            )
        )
        <= max_mismatches
        for item_start in range(len(item_words) - width + 1)
        for doc_start in range(len(doc_words) - width + 1)
    )


@pytest.mark.parametrize("broadcast_bytes", [groups.BROADCAST_BYTES, 0])
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    long, exact, short, tiny = (prose(rng, count) for count in (30, 13, 8, 5))
    items = [
        (1, " ".join(long)),
        (1, " ".join(long)),
        (None, " ".join(exact)),
        (3, " ".join(short)),
    ]
    items += [(4, " ".join(tiny)), (5, None), (6, "")]

    index_pairs = combinations(range(13), 2)
    passages = [
        ["changed" if index in pair else word for index, word in enumerate(exact)]
        for pair in index_pairs
    ]
    passages += [
        replace_random_words(rng, long, num_changes) for num_changes in range(12)
    ]
    passages += [
        replace_random_words(rng, exact, 3),
        short,
        replace_random_words(rng, short, 1),
        tiny,
    ]
    texts = [
        " ".join(prose(rng, rng.randrange(9)) + passage + prose(rng, rng.randrange(9)))
        for passage in passages
    ]
    texts += [
        None,
        "",
        "?!",
        " ".join(long[:12]),
        " ".join(long[17:]),
        ",\n".join(long).upper(),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[-1])]

    actual = find_overlaps(table(spark, rows), table(spark, items, ITEM_SCHEMA)).select(
        "doc_id", "item_id"
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item in items
        if compute_expected_overlap(text, item)
    ]
    assert to_multiset(actual) == dict.fromkeys(expected, 1)


def test_locates_overlap_at_end_of_long_text_and_drops_document(spark):
    item = prose(random.Random(2), 20)
    contaminated_text = "filler " * 200_000 + " ".join(
        [*item[:9], "changed", *item[10:]]
    )
    docs = table(spark, [(1, contaminated_text), (1, "clean"), (None, None)])
    benchmark = table(spark, [(7, " ".join(item))], ITEM_SCHEMA)
    assert to_multiset(find_overlaps(docs, benchmark)) == {
        (1, 7, 20, 19, 200_000, 200_020): 1
    }
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        docs.filter("text IS NULL OR text = 'clean'")
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=("111111",))


def test_empty_tables(spark):
    rows = [(1, "one two three four five six seven")]
    assert (
        find_overlaps(table(spark, []), table(spark, rows, ITEM_SCHEMA)).collect() == []
    )
    assert (
        drop_contaminated(table(spark, rows), table(spark, [], ITEM_SCHEMA)).count()
        == 1
    )
