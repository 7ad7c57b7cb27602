"""Byte-level and passage-level deduplication match brute-force sliding-window reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refrain.llm.repeats import suffix_array
from refrain.llm.repeats.suffix_array import radix_rank_suffixes, remove_repeated_bytes
from refrain.llm.repeats.suffix_tree import Subtrees, remove_repeated_passages
from refrain.llm.tokens import WordTokens
from tests.llm.corpus import replace_random_words, prose, table, split_words


def make_edge_case_documents(passage_length):
    rng = random.Random(passage_length)
    passage = prose(rng, passage_length)
    original = prose(rng, 4 * passage_length)
    texts = [
        None,
        "",
        " \n\t",
        "short",
        "a" * 3_000,
        "ab" * 900,
        "to be " * 400,
        "to be " * 90 + "or not",
    ]
    texts += [
        " ".join(
            prose(rng, rng.randrange(90)) + passage + prose(rng, rng.randrange(90))
        )
        for _ in range(14)
    ]
    texts += [
        " ".join(replace_random_words(rng, original, n_edits))
        for n_edits in (0, 0, 1, 1, 2, 3, 9)
    ]
    texts += [
        "\t\r\n ".join(original),
        " ".join(original),
        " ".join(prose(rng, passage_length) * 2),
    ]
    texts += [
        " ".join(passage[: passage_length // 2]),
        " " + " ".join(passage[passage_length // 2 :]),
    ]
    texts += [" ".join(rng.choices(["a", "b"], k=300)) for _ in range(2)]
    doc_ids = rng.sample(range(-5, 500), len(texts))
    duplicate_text, null_id_text = (
        " ".join(prose(rng, passage_length)) for _ in range(2)
    )
    return [
        *zip(doc_ids, texts),
        (700, duplicate_text),
        (700, duplicate_text),
        (700, texts[9]),
        (None, null_id_text),
        (None, null_id_text + " z"),
    ]


def positions_to_spans(positions):
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return tuple((run[0][1], run[-1][1] + 1) for run in runs)


def compute_expected_byte_dedup(rows, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[pos : pos + window]
        for _, text in encoded_docs
        for pos in range(len(text) - window + 1)
    )
    for doc_id, text in encoded_docs:
        starts = [
            pos
            for pos in range(len(text) - window + 1)
            if window_counts[text[pos : pos + window]] > 1
        ]
        ends = [
            min(pos + window, next_start)
            for pos, next_start in zip(starts, [*starts[1:], len(text)])
        ]
        removed_positions = set().union(*map(range, starts, ends))
        yield doc_id, len(text), positions_to_spans(removed_positions), bytes(
            byte for pos, byte in enumerate(text) if pos not in removed_positions
        )


def compute_expected_passage_dedup(rows, window):
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    doc_keys_by_window = defaultdict(list)
    for doc_id, words in tokenized_docs:
        for pos in range(len(words) - window + 1):
            doc_keys_by_window[words[pos : pos + window]].append(
                (doc_id is None, doc_id or 0)
            )
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            pos
            for pos in starts
            if min(doc_keys_by_window[words[pos : pos + window]])
            < (doc_id is None, doc_id or 0)
        ]
        removed_positions = set().union(
            *(range(pos, pos + window) for pos in duplicate_starts)
        )
        yield doc_id, len(words), positions_to_spans(removed_positions), tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def collect_results(result_df, convert_kept):
    return Counter(
        (row[0], row[1], tuple(map(tuple, row.spans)), convert_kept(row.kept))
        for row in result_df.collect()
    )


@pytest.mark.parametrize(("window", "group_pieces"), [(400, 4096), (21, 6)])
def test_removes_all_occurrences_of_repeated_bytes(spark, window, group_pieces):
    rows = make_edge_case_documents(window // 4)
    result_df = remove_repeated_bytes(table(spark, rows), window, group_pieces)
    assert collect_results(result_df, bytes) == Counter(
        compute_expected_byte_dedup(rows, window)
    )


@pytest.mark.parametrize(("window", "group_pieces"), [(50, 4096), (50, 4), (1, 4096)])
def test_keeps_repeated_passages_only_in_first_document(spark, window, group_pieces):
    rows = make_edge_case_documents(window + 20)
    result_df = remove_repeated_passages(table(spark, rows), window, group_pieces)
    assert collect_results(result_df, lambda text: tuple(split_words(text))) == Counter(
        compute_expected_passage_dedup(rows, window)
    )


def test_duplicate_rows_do_not_create_oversized_groups(spark, monkeypatch):
    original_search = suffix_array._tied_suffixes

    def search_with_size_limit(suffixes):
        if np.bincount(suffixes.group).max() > 200:
            raise MemoryError("a group outgrew its bound")
        return original_search(suffixes)

    monkeypatch.setattr(suffix_array, "_tied_suffixes", search_with_size_limit)
    text = " ".join(prose(random.Random(5), 30))
    rows = [(None, text)] * 3_000 + [
        (1, f"{text[:90]} and an ending of its own"),
        (2, text[::-1]),
    ]
    result_df = remove_repeated_bytes(table(spark, rows), 40, group_pieces=50)
    assert collect_results(result_df, bytes) == Counter(
        compute_expected_byte_dedup(rows, 40)
    )


def test_byte_threshold_is_exact_at_large_offsets(spark):
    rng = random.Random(1)
    long_text = rng.randbytes(600_000).hex()
    rows = [
        (1, long_text),
        (2, f"<{long_text[65_300:65_700]}>{long_text[1_100_000:1_100_399]}<"),
        (3, "z" * 3_000_000),
    ]
    span_rows = (
        remove_repeated_bytes(table(spark, rows)).select("doc_id", "spans").collect()
    )
    assert {row.doc_id: list(map(tuple, row.spans)) for row in span_rows} == {
        1: [(65_300, 65_700)],
        2: [(1, 401)],
        3: [(0, 3_000_000)],
    }


def test_removes_only_repeated_passages_from_long_documents(spark):
    words = [f"w{i}" for i in range(200_000)]
    rows = [
        (1, " ".join(words[65_500:65_550] + ["|"] + words[:49])),
        (2, "\n".join(words)),
    ]
    rows += [(3, "la " * 60), (4, "la " * 10**6)]
    span_rows = (
        remove_repeated_passages(table(spark, rows)).select("doc_id", "spans").collect()
    )
    expected = {1: [], 2: [(65_500, 65_550)], 3: [], 4: [(0, 10**6)]}
    assert {row.doc_id: list(map(tuple, row.spans)) for row in span_rows} == expected


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table(spark, remove):
    assert remove(table(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=30, max_size=120).map(bytes),
    st.integers(1, 20),
)
def test_radix_rank_equals_number_of_smaller_suffixes(data, depth):
    data *= 2
    starts = np.arange(len(data) - depth + 1)
    sort_keys = [(start % 2, data[start : start + depth]) for start in starts]
    ranks = radix_rank_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth
    )
    assert ranks.tolist() == list(map(sorted(sort_keys).index, sort_keys))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 256]), min_size=5, max_size=5), min_size=1
    ),
    st.integers(0, 4),
)
def test_leaves_share_ancestor_iff_prefixes_match(rows, depth):
    ancestors = (
        Subtrees(np.array(rows)[:, 0], np.array(rows)[:, 1:]).ancestors(depth).tolist()
    )
    prefixes = [tuple(row[: depth + 1]) for row in rows]
    assert (
        len(set(ancestors)) == len(set(prefixes)) == len(set(zip(ancestors, prefixes)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaaab\0é \n\x0b\x1c", max_size=60), min_size=1))
def test_token_ids_match_iff_words_match(texts):
    tokens = WordTokens(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert np.diff(tokens.offsets).tolist() == [
        len(split_words(text)) for text in texts
    ]
    for token_ids in (tokens.codes().tolist(), tokens.symbols().tolist()):
        assert (
            len(set(token_ids))
            == len(set(expected))
            == len(set(zip(token_ids, expected, strict=True)))
        )
