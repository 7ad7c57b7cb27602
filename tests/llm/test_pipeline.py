"""The pipeline handles injected bad documents and leaves clean ones unchanged. The test credential is fake."""

import random

import pytest

import corpus_pipeline
from refrain.llm.tables import TABLE_COLUMNS
from tests.awkward_tables import write_rows
from tests.llm.corpus import replace_random_words, prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(data_dir, documents, benchmark):
    write_rows(data_dir / "documents.parquet", DOCUMENT_SCHEMA, documents)
    write_rows(data_dir / "benchmark.parquet", "item_id long, text string", benchmark)
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [
        prose(rng, 120, alphabet) for alphabet in ("ghij", "mnop", "uvwx") * 6
    ]
    benchmark_item = prose(rng, 20, "ghij")
    bad_docs = [
        clean_docs[0],
        replace_random_words(rng, clean_docs[1], 1),
        prose(rng, 50, "ghij") + replace_random_words(rng, benchmark_item, 1),
    ]
    bad_docs += [["1", "2"], ["漢字"]]
    texts = [
        " ".join(words)
        for words in [
            *clean_docs,
            ["ghij", "hig", "jig", "password=ghij1234"],
            *bad_docs,
        ]
    ] + [None]
    rows = [
        (n, text, "abc"[n % 3] if n < 18 else None, None, text and len(text))
        for n, text in enumerate(texts)
    ]

    result_df = corpus_pipeline.run(
        spark,
        write_data_dir(tmp_path, [*rows, rows[2]], [(1, " ".join(benchmark_item))]),
    )
    assert tuple(result_df.columns) == TABLE_COLUMNS["documents"]
    result_rows = result_df.collect()
    assert set(map(tuple, result_rows)) == {
        *rows[:18],
        (18, "ghij hig jig password=<REDACTED>", None, None, 32),
    }
    assert len(result_rows) == pytest.approx(1.5 * 19, abs=1)
