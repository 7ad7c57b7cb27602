"""Tests for language identification on unseen texts."""

import random
import zlib

from refrain.llm.language import filter_by_language_score, fit_language_model
from refrain.llm.queries import language_id
from refrain.llm.tables import read_corpus
from tests.llm.corpus import to_multiset, prose, table

LABELLED_TEXT_SCHEMA = "lang string, text string"


def test_predicts_language_of_held_out_documents(spark, medium_data):
    labels = read_corpus(spark, medium_data, "documents").select("doc_id", "lang")
    rows = language_id(spark, medium_data).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark):
    rng = random.Random(1)
    # Synthetic languages. "abcabcabcab" uses the alphabet of "one" but is only in the vocabulary of "two".
    labelled = [("one", " ".join(prose(rng, 500, "abc")))]
    labelled += [("two", " ".join(prose(rng, 500, "жzé") + ["abcabcabcab"] * 9))]
    labelled += [
        ("three", " ".join(prose(rng, 500, "mno"))),
        labelled[0],
        (None, "abc"),
        ("none", None),
        ("none", ""),
    ]
    model = fit_language_model(table(spark, labelled, LABELLED_TEXT_SCHEMA))
    assert model.languages == ["one", "three", "two"]

    expected = {
        "ABCABCABCAB!": "two",
        "ccbbaaccbbaa": "one",
        "ЖZÉЖZÉЖ": "two",
        "qqqqmqqqq": "three",
        "ab " * 1_000 + "mn " * 300_000: "three",
        "漢字": "one",
        **dict.fromkeys([None, "", "12 + 3 = 15 😷", "́"], "und"),
    }
    docs = table(spark, [(None, text) for text in expected])
    predictions = dict(docs.select("text", model.identify(docs["text"])).collect())
    assert [predictions[text].lang for text in expected] == list(expected.values())
    assert (predictions["漢字"].score, predictions[None].score) == (1 / 3, 0)
    filtered = filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns and {
        row.text for row in filtered.collect()
    } == set(list(expected)[:5])


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    model = fit_language_model(table(spark, [], LABELLED_TEXT_SCHEMA))
    docs = table(spark, [(1, "text"), (1, "text"), (2, "42")])
    assert to_multiset(docs.select(model.identify(docs["text"])["lang"])) == {
        ("und",): 3
    }
    assert to_multiset(filter_by_language_score(docs, model).select("doc_id")) == {
        (1,): 2
    }
    assert filter_by_language_score(table(spark, []), model).collect() == []
