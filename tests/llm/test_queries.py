"""Query results on the recorded tables match pure-Python reference implementations."""

import html
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from refrain.llm import queries
from refrain.llm.jaccard.signatures import JaccardSimilarity
from tests.llm.corpus import to_multiset, prose
from tests.llm.test_jaccard import compute_expected_groups
from tests.llm.test_repeats import (
    compute_expected_byte_dedup,
    compute_expected_passage_dedup,
)


def read_parquet_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_data_dir(texts, data_dir):
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "n_chars": [len(text or "") for text in texts],
    }
    label_columns = dict.fromkeys(["lang", "source"], ["any"] * len(texts))
    pq.write_table(pa.table(columns | label_columns), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def documents(small_data):
    return read_parquet_rows(small_data, "documents", "doc_id", "text")


def test_suffix_array_dedup(spark, small_data, documents):
    assert to_multiset(queries.suffix_array_dedup(spark, small_data)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in compute_expected_byte_dedup(
            documents, 400
        )
    )


def test_suffix_array_dedup_threshold_counts_bytes_not_words(spark, tmp_path):
    rng = random.Random(1)
    # Synthetic 80-word passages of 399 and 400 bytes.
    short, long = (
        " ".join(rng.randbytes(2).hex() for _ in range(80)) + suffix
        for suffix in ("", ".")
    )
    data_dir = write_data_dir(
        [f"({short})", f"[{short}]", f"({long})", f"[{long}]"], tmp_path
    )
    result_df = queries.suffix_array_dedup(spark, data_dir).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert to_multiset(result_df) == Counter(
        [(0, 401, 0), (1, 401, 0), (2, 402, 400), (3, 402, 400)]
    )


def test_substring_dedup(spark, small_data, documents):
    assert to_multiset(queries.substring_dedup(spark, small_data)) == Counter(
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            sha256(b" ".join(kept_words)).hexdigest(),
        )
        for doc_id, n_words, _, kept_words in compute_expected_passage_dedup(
            documents, 50
        )
    )


def test_jaccard_join(spark, small_data, documents):
    assert to_multiset(queries.jaccard_join(spark, small_data)) == Counter(
        compute_expected_groups(documents, JaccardSimilarity(3, 90))
    )


def test_html_extraction(spark, medium_data):
    expected = Counter()
    for page_id, url, page_html in read_parquet_rows(
        medium_data, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected[page_id, url, text, len(text)] += 1
    assert to_multiset(queries.html_extraction(spark, medium_data)) == expected
