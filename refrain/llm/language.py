"""Language identification that scores known words first and backs off to progressively shorter character n-grams.

The method is that of Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method" (2016).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from refrain.llm import arrays
from refrain.llm.arrays import Batches
from refrain.operators.groups import broadcast_if_small, top_per_group
from refrain.session import get_shuffle_partitions
from refrain.storage import materialize, release_materialized

UNDETERMINED = "und"

_WHOLE_WORD_ORDER = 0
_COUNTS_SCHEMA = pa.schema(
    [
        ("language", pa.int64()),
        ("order", pa.int64()),
        ("feature", pa.int64()),
        ("count", pa.int64()),
    ]
)
_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("has_letter", pa.bool_())]
)
_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """Stores ``(feature, language, gain)`` arrays per order (0 for whole words, otherwise the n-gram length).

    The arrays are sorted by feature. Gain is a feature's log frequency in a language minus that of an unseen feature.
    """

    languages: list[str]
    longest_gram: int
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    def identify(self, text: Column) -> Column:
        """Predict the language of each whole text as a ``(lang, score, has_letter)`` struct.

        ``score`` ranges from 0 to 1 and is the top language's posterior, tempered by the square root of the word
        count. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
        Ties, such as for an unknown script, go to the language that sorts first.
        """

        @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _LanguageScorer(self)
            for texts in batches:
                predictions = [
                    scorer.guess(texts[chunk])
                    for chunk in arrays.slice_by_bytes(texts, _CHUNK_BYTES)
                ]
                yield pa.chunked_array(predictions, _PREDICTION_TYPE).combine_chunks()

        arrays.limit_arrow_batch_size(SparkSession.active())
        return identify_language(text.cast("binary"))


def fit_language_model(
    labelled_docs: DataFrame,
    docs_per_language: int = 2000,
    max_features: int = 1_000_000,
    longest_gram: int = 5,
    unseen_frequency: float = 1e-7,
) -> LanguageModel:
    """Fit word and n-gram frequencies per language from ``(text, lang)`` rows, skipping nulls and empty texts.

    The model is fitted on whole texts, at most ``docs_per_language`` distinct ones, sampled by hash. It keeps
    the most frequent features of each language and order, up to ``max_features`` in total, which bounds the data
    sent to executors. A feature missing from a language is treated as having ``unseen_frequency``.
    """
    hashed_docs = labelled_docs.where("lang IS NOT NULL AND text != ''").select(
        "lang", "text", F.xxhash64("text").alias("draw")
    )
    sampled_keys = materialize(
        top_per_group(
            hashed_docs.select("lang", "draw").distinct(),
            ["lang"],
            ["draw"],
            docs_per_language,
        )
    )
    features_per_order = max_features // (longest_gram + 1)
    languages = sorted(
        row.lang for row in sampled_keys.where("place = 1").take(features_per_order + 1)
    )
    if len(languages) > features_per_order:
        raise ValueError(f"{max_features} features are too few for so many languages")
    if not languages:
        return LanguageModel([], longest_gram, {})

    sample = hashed_docs.join(
        broadcast_if_small(sampled_keys, docs_per_language * len(languages)),
        ["lang", "draw"],
        "left_semi",
    )
    sample = sample.dropDuplicates(["lang", "draw"]).repartition(
        get_shuffle_partitions(sample.sparkSession), "draw"
    )
    sample = sample.sortWithinPartitions("lang")
    language_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
    sample = sample.select(language_idx.alias("language"), F.col("text").cast("binary"))

    counts = arrays.map_batches(
        sample, partial(_count_features, longest_gram), _COUNTS_SCHEMA
    )
    counts = materialize(
        counts.groupBy("language", "order", "feature").agg(
            F.sum("count").alias("count")
        )
    )
    totals = counts.groupBy("language", "order").agg(F.sum("count").alias("total"))
    top_features = top_per_group(
        counts,
        ["language", "order"],
        [F.desc("count"), "feature"],
        features_per_order // len(languages),
    )
    top_features = top_features.join(
        broadcast_if_small(totals, len(languages) * (longest_gram + 1)),
        ["language", "order"],
    )
    gain = F.greatest(
        F.log(F.col("count") / F.col("total") / unseen_frequency), F.lit(0.0)
    )
    table = top_features.select(
        "order",
        "feature",
        F.col("language").cast("int"),
        gain.cast("float").alias("gain"),
    ).toArrow()
    release_materialized(sampled_keys, counts)

    table = table.sort_by([("feature", "ascending"), ("language", "ascending")])
    orders, *columns = arrays.columns_to_numpy(
        table, "order", "feature", "language", "gain"
    )
    tables = {
        order: tuple(column[orders == order] for column in columns)
        for order in np.unique(orders).tolist()
    }
    return LanguageModel(languages, longest_gram, tables)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that contain a letter and have a language score of at least ``min_score``, preserving all columns.

    An empty model rejects only documents without letters.
    """
    prediction = model.identify(docs["text"])
    return docs.where(
        prediction["has_letter"]
        & (prediction["score"] >= (min_score if model.languages else 0.0))
    )


class _TokenizedTexts:
    """Texts tokenized into lowercase words, where a word is a run of Unicode letters and marks."""

    def __init__(self, texts: pa.Array):
        strings = [(text or b"").decode(errors="replace") for text in texts.to_pylist()]
        code_points = np.frombuffer(
            f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32
        )
        alphabet = np.flatnonzero(np.bincount(code_points))
        lowercase_map = np.zeros(alphabet[-1] + 1, np.uint32)
        is_letter = np.zeros(alphabet[-1] + 1, bool)
        for code_point in alphabet.tolist():
            category = unicodedata.category(chr(code_point))[0]
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]) * (category in "LM"),
                category == "L",
            )

        self._points = lowercase_map[code_points]
        in_word = self._points != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        text_starts = arrays.lengths_to_offsets([len(string) + 1 for string in strings])
        self.per_text = np.diff(np.searchsorted(self._starts, text_starts))
        self.text = np.repeat(np.arange(len(strings)), self.per_text)
        self.has_letter = np.logical_or.reduceat(
            is_letter[code_points], text_starts[:-1]
        )

    def features(
        self, order: int, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of the given words or their space-padded n-grams, and each hash's index into ``word_ids``."""
        if order == _WHOLE_WORD_ORDER:
            word_idx, positions = arrays.explode_indices(self._lengths[word_ids])
            char_hashes = arrays.mix_hash(
                self._points[self._starts[word_ids][word_idx] + positions]
                + (positions << 21)
            )
            hashes = np.add.reduceat(
                char_hashes, arrays.lengths_to_offsets(self._lengths[word_ids])[:-1]
            )
            return hashes.view(np.int64), np.arange(len(word_ids))
        word_idx, positions = arrays.explode_indices(
            np.maximum(self._lengths[word_ids] + 3 - order, 0)
        )
        ngram_starts = self._starts[word_ids][word_idx] - 1 + positions
        hashes = self._points[ngram_starts].astype(np.uint64)
        for offset in range(1, order):
            hashes = arrays.combine_hashes(hashes, self._points[ngram_starts + offset])
        is_nonzero = hashes != 0
        return hashes[is_nonzero].view(np.int64), word_idx[is_nonzero]


def _count_features(longest_gram: int, batches: Batches) -> Batches:
    for chunk in arrays.iter_text_chunks(batches, 4 * _CHUNK_BYTES):
        languages = chunk["language"].to_numpy()
        for language in np.unique(languages):
            words = _TokenizedTexts(chunk["text"].filter(languages == language))
            hashes, _ = words.features(_WHOLE_WORD_ORDER, np.arange(len(words.text)))
            _, distinct_word_ids, word_counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            for order in range(longest_gram + 1):
                hashes, word_idx = words.features(order, distinct_word_ids)
                features, feature_idx = np.unique(hashes, return_inverse=True)
                counts = np.bincount(feature_idx, word_counts[word_idx]).astype(
                    np.int64
                )
                labels = {
                    "language": np.full(len(counts), language),
                    "order": np.full(len(counts), order),
                }
                yield arrays.make_batch(
                    _COUNTS_SCHEMA, feature=features, count=counts, **labels
                )


class _LanguageScorer:
    """Scores texts against a model whose features are indexed for lookup."""

    def __init__(self, model: LanguageModel):
        self._names = np.array(model.languages or [UNDETERMINED])
        self._learned = bool(model.languages)
        self._tables = []
        for order in (_WHOLE_WORD_ORDER, *range(model.longest_gram, 0, -1)):
            if order in model.tables:
                features, languages, gains = model.tables[order]
                starts, counts = arrays.run_lengths(arrays.run_start_mask(features))
                self._tables.append(
                    (
                        order,
                        pd.Index(features[starts]),
                        starts,
                        counts,
                        languages,
                        gains,
                    )
                )

    def guess(self, texts: pa.Array) -> pa.StructArray:
        words = _TokenizedTexts(texts)
        logits = (
            self._summed_gains(words) / np.sqrt(np.maximum(words.per_text, 1))[:, None]
        )
        score = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_prediction = words.has_letter & self._learned
        lang = np.where(
            has_prediction, self._names[logits.argmax(axis=1)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [lang, score * has_prediction, words.has_letter],
            fields=list(_PREDICTION_TYPE),
        )

    def _summed_gains(self, words: _TokenizedTexts) -> np.ndarray:
        """Sum gains per text and language. Each word adds its known features' mean gain at the first matching order."""
        num_languages = len(self._names)
        sums = np.zeros(len(words.per_text) * num_languages)
        unscored = np.arange(len(words.text))
        for order, index, starts, counts, languages, gains in self._tables:
            hashes, word_idx = words.features(order, unscored)
            feature_idx = index.get_indexer(hashes)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            match_idx, positions = arrays.explode_indices(counts[feature_idx])
            entry_idx = starts[feature_idx][match_idx] + positions
            entry_word_idx = word_idx[match_idx]
            flat_idx = (
                words.text[unscored][entry_word_idx] * num_languages
                + languages[entry_idx]
            )
            sums += np.bincount(
                flat_idx, gains[entry_idx] / match_counts[entry_word_idx], len(sums)
            )
            unscored = unscored[match_counts == 0]
        return sums.reshape(-1, num_languages)
