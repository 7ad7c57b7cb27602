"""Unsupervised topic modeling to discover message themes.

Short texts are too sparse to cluster directly, so messages are first embedded using the top singular vectors
of the bipartite message-word graph and then clustered (regularized spectral clustering). The cluster labels
train a naive Bayes model, which assigns the themes. The vocabulary stays in a DataFrame, so it can be of any
size: the most frequent words use a broadcast join, and only occurrences of the remaining words are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refrain.functions.text import clean_text
from refrain.functions.times import HOUR, period_start, add_seconds
from refrain.operators.enrich import Snapshots
from refrain.operators.events import filter_usable_events
from refrain.operators.groups import BROADCAST_BYTES, top_per_group
from refrain.session import get_shuffle_partitions
from refrain.storage import cached, materialize, release_materialized

_WORD_PATTERN = r"[\p{L}\p{M}]{2,}"
_SVD_OVERSAMPLES = 4
_STEPS_PER_ROUND = 4
_SMOOTHING = 0.1
_OCCURRENCES_PER_TASK = 2**20
# Estimated overhead in bytes per broadcast word, excluding its numeric columns.
_WORD_BYTES = 64


@dataclass(frozen=True)
class ThemeOptions:
    """Hyperparameters for the theme model.

    Attributes:
        fewest_messages: Minimum document frequency of a vocabulary word, as a number of messages.
        greatest_share: Maximum document frequency of a vocabulary word, as a fraction of messages.
        spectral_rounds: Number of randomized SVD rounds, each with four power iterations.
        cluster_rounds: Maximum number of k-means iterations.
        seed: Random seed. The same messages and seed produce the same themes.
    """

    fewest_messages: int = 3
    greatest_share: float = 0.1
    spectral_rounds: int = 3
    cluster_rounds: int = 12
    seed: int = 1


@dataclass(frozen=True)
class ThemeModel:
    """A fitted theme model. ``counts`` holds the message ``count`` per vocabulary ``word`` and ``theme``."""

    counts: DataFrame

    def save(self, path: str) -> None:
        self.counts.write.parquet(path)

    @classmethod
    def load(cls, path: str) -> ThemeModel:
        return cls(SparkSession.active().read.parquet(path))


def count_hourly_messages(events: DataFrame) -> DataFrame:
    """Count the ``copies`` of each cleaned ``message`` per hour. Null text is treated as an empty message."""
    raw_counts = (
        filter_usable_events(events)
        .groupBy(period_start("event_ts", HOUR).alias("hour_start"), "tweet")
        .count()
    )
    message = clean_text(F.coalesce("tweet", F.lit(""))).alias("message")
    return raw_counts.groupBy("hour_start", message).agg(F.sum("count").alias("copies"))


def fit_theme_model(
    messages: DataFrame, themes: int = 16, options: ThemeOptions = ThemeOptions()
) -> ThemeModel | None:
    """Fit up to ``themes`` themes on distinct ``message`` values, so that heavily repeated messages count once.

    Return ``None`` if the messages share too few words to form themes.
    """
    message_count = messages.select(F.xxhash64("message")).distinct().count()
    max_doc_freq = max(options.fewest_messages, message_count * options.greatest_share)
    all_occurrences = materialize(_explode_words(messages.select("message").distinct()))
    doc_freqs = all_occurrences.groupBy("word").agg(F.count("*").alias("of_word"))
    vocabulary = materialize(
        doc_freqs.filter(
            F.col("of_word").between(options.fewest_messages, max_doc_freq)
        )
    )
    word_count, edge_count = vocabulary.select(F.count("*"), F.sum("of_word")).first()
    if word_count < 2:
        release_materialized(all_occurrences, vocabulary)
        return None
    broadcast_words = _select_broadcast_words(
        vocabulary, "of_word", themes + _SVD_OVERSAMPLES
    )
    occurrences = _join_words(all_occurrences, vocabulary, broadcast_words)
    text_count = occurrences.select("text").distinct().count()

    # Regularize both sides by their mean degree so that small components do not dominate the top singular vectors.
    weight = f"pow((of_word + {edge_count / word_count}D) * (of_text + {edge_count / text_count}D), -0.5) AS weight"
    num_partitions = max(
        messages.sparkSession.sparkContext.defaultParallelism,
        edge_count // _OCCURRENCES_PER_TASK,
    )
    word_hash = F.xxhash64("word").alias("word")
    edges = occurrences.select("text", word_hash, "of_word").repartition(
        num_partitions, "text"
    )
    text_degree = F.count("*").over(Window.partitionBy("text"))
    edges = edges.withColumn("of_text", text_degree).selectExpr("text", "word", weight)
    with cached(edges):
        # Populate the cache so that the planner knows the edges are partitioned by text and avoids reshuffling them.
        edges.count()
        embeddings = _randomized_svd(
            edges,
            broadcast_words and broadcast_words.select(word_hash),
            num_partitions,
            themes,
            options,
        )

    # Deterministic partitioning and row order make the seeded clustering reproducible.
    embeddings = embeddings.repartition(
        get_shuffle_partitions(messages.sparkSession), "text"
    ).sortWithinPartitions("text")
    vectors = VectorAssembler(
        inputCols=embeddings.columns[1:], outputCol="place"
    ).transform(embeddings)
    features = (
        Normalizer(inputCol="place", outputCol="features")
        .transform(vectors)
        .select("text", "features")
    )
    kmeans = KMeans(
        k=themes,
        seed=options.seed,
        maxIter=options.cluster_rounds,
        predictionCol="theme",
    )
    with cached(features):
        kmeans_model = kmeans.fit(features)
        counts = materialize(
            occurrences.join(kmeans_model.transform(features), "text")
            .groupBy("word", "theme")
            .count()
        )
    release_materialized(all_occurrences, vocabulary)
    return ThemeModel(counts)


def with_theme(
    messages: DataFrame, model: ThemeModel | None, keyword_count: int = 8
) -> DataFrame:
    """Add each message's ``theme`` and that theme's ``keywords``, or nulls if all its words are out of vocabulary.

    Keywords are a theme's most distinctive words: frequent within the theme and rare elsewhere.
    """
    if model is None:
        return messages.withColumns(
            {"theme": F.lit(None).cast("int"), "keywords": F.lit(None).cast("string")}
        )
    totals = dict(model.counts.groupBy("theme").sum("count").collect())
    count_exprs = {
        theme: f"sum(if(theme = {theme}, count, 0)) AS in_{theme}" for theme in totals
    }
    words = model.counts.groupBy("word").agg(
        F.sum("count").alias("overall"), *map(F.expr, count_exprs.values())
    )
    words = materialize(words)
    smoothing_total = _SMOOTHING * words.count()

    def build_score_expr(theme: int, total: int) -> str:
        return f"ln({total}) + sum(ln((in_{theme} + {_SMOOTHING}D) / {total + smoothing_total}D))"

    scores = ", ".join(
        f"struct({build_score_expr(theme, total)} AS fit, {theme} AS theme)"
        for theme, total in totals.items()
    )
    broadcast_words = _select_broadcast_words(words, "overall", len(totals) + 1)
    occurrences = _join_words(
        _explode_words(messages.select("message").distinct()), words, broadcast_words
    )
    assignments = occurrences.groupBy("text").agg(
        F.expr(f"array_max(array({scores})).theme").alias("theme")
    )

    word_prob = F.col("count") / F.get(
        F.lit([totals.get(theme, 1) for theme in range(max(totals) + 1)]), "theme"
    )
    relevance = word_prob * F.log(word_prob * sum(totals.values()) / F.col("overall"))
    top_words = top_per_group(
        model.counts.join(words, "word"),
        ["theme"],
        [F.desc(relevance), "word"],
        keyword_count,
    )
    keywords = [[] for _ in range(max(totals) + 1)]
    for theme, _, word in sorted(top_words.select("theme", "place", "word").collect()):
        keywords[theme].append(word)

    labeled_messages = (
        messages.withColumn("text", F.xxhash64("message"))
        .join(assignments, "text", "left")
        .drop("text")
    )
    return labeled_messages.withColumn(
        "keywords", F.get(F.lit(list(map(" ".join, keywords))), "theme")
    )


def aggregate_hourly_theme_volume(
    labeled_messages: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Count events and distinct messages per hour and theme, and attach the case counters as of the hour's end."""
    volume = labeled_messages.groupBy("hour_start", "theme", "keywords").agg(
        F.sum("copies").alias("event_count"), F.count("*").alias("message_count")
    )
    enriched = snapshots.attach_as_of(volume, add_seconds("hour_start", HOUR))
    return enriched.select(*volume.columns, "total_cases_count", "new_cases_count")


def _explode_words(messages: DataFrame) -> DataFrame:
    """Tokenize each message into one row per distinct ``word``, keyed by the message hash in ``text``."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("message"), F.lit(_WORD_PATTERN), 0)
    )
    return messages.select(
        F.xxhash64("message").alias("text"), F.explode(words).alias("word")
    )


def _select_broadcast_words(
    words: DataFrame, frequency_col: str, values_per_word: int
) -> DataFrame | None:
    """Select the most frequent words that fit in a broadcast along with their numeric values, or ``None`` if all fit."""
    size_bytes = F.sum(F.octet_length("word") + _WORD_BYTES + 8 * values_per_word)
    remaining_bytes = BROADCAST_BYTES
    # Safe to collect: there are fewer than sqrt(2 * total occurrences) distinct frequencies.
    for frequency, required_bytes in sorted(
        words.groupBy(frequency_col).agg(size_bytes).collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - required_bytes) < 0:
            return words.filter(F.col(frequency_col) > frequency).select("word")
    return None


def _join_words(
    occurrences: DataFrame,
    words: DataFrame,
    broadcast_words: DataFrame | None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join occurrences to words, avoiding a shuffle for ``broadcast_words`` (see ``_select_broadcast_words``).

    If the occurrences are partitioned by text, pass ``num_partitions`` to restore that partitioning for shuffled rows.
    """
    if broadcast_words is None:
        return occurrences.join(F.broadcast(words), "word")
    broadcast_joined = occurrences.join(
        F.broadcast(words.join(F.broadcast(broadcast_words), "word", "left_semi")),
        "word",
    )
    shuffle_joined = occurrences.join(
        F.broadcast(broadcast_words), "word", "left_anti"
    ).join(words.hint("rebalance"), "word")
    return broadcast_joined.unionByName(
        shuffle_joined.repartition(num_partitions, "text")
        if num_partitions
        else shuffle_joined
    )


def _randomized_svd(
    edges: DataFrame,
    broadcast_words: DataFrame | None,
    num_partitions: int,
    count: int,
    options: ThemeOptions,
) -> DataFrame:
    """Embed each ``text`` using the top singular vectors of the sparse ``(text, word, weight)`` matrix.

    Run power iterations on random word vectors, orthonormalizing after each round. The edges are split into
    ``num_partitions`` partitions by text, so each iteration moves only the word vectors, not the text vectors.
    """

    def build_weighted_sums(vectors: DataFrame) -> list[Column]:
        return [F.expr(f"sum(weight * {dim}) AS {dim}") for dim in vectors.columns[1:]]

    def project_to_texts(word_vectors: DataFrame) -> DataFrame:
        return (
            _join_words(edges, word_vectors, broadcast_words, num_partitions)
            .groupBy("text")
            .agg(*build_weighted_sums(word_vectors))
        )

    def project_to_words(text_vectors: DataFrame) -> DataFrame:
        return (
            edges.join(text_vectors.hint("shuffle_hash"), "text")
            .groupBy("word")
            .agg(*build_weighted_sums(text_vectors))
        )

    init_exprs = (
        f"hash(word, {options.seed}, {dim}) / 2e9 AS x{dim}"
        for dim in range(count + _SVD_OVERSAMPLES)
    )
    word_vectors, materialized = (
        edges.select("word").distinct().selectExpr("word", *init_exprs),
        [],
    )
    for _ in range(options.spectral_rounds):
        for _ in range(_STEPS_PER_ROUND):
            word_vectors = materialize(project_to_words(project_to_texts(word_vectors)))
            release_materialized(*materialized)
            materialized = [word_vectors]
        word_vectors = _orthonormalize(word_vectors, count + _SVD_OVERSAMPLES)
    text_vectors = materialize(project_to_texts(word_vectors))
    release_materialized(*materialized)
    return _orthonormalize(text_vectors, count)


def _orthonormalize(vectors: DataFrame, count: int) -> DataFrame:
    """Orthonormalize the columns after the key, keeping up to ``count`` components by descending singular value."""
    key, *dims = vectors.columns
    exploded = vectors.select(
        *dims, F.posexplode(F.array(*dims)).alias("row", "factor")
    )
    gram_matrix = exploded.groupBy("row").agg(
        *(F.expr(f"sum(factor * {dim})") for dim in dims)
    )
    eigvals, eigvecs = np.linalg.eigh(np.array(sorted(gram_matrix.collect()))[:, 1:])
    top_idx = np.flatnonzero(eigvals > 1e-10 * eigvals[-1])[::-1][:count]
    # Eigenvector signs are arbitrary, so normalize them for deterministic output.
    projection = (
        eigvecs[:, top_idx]
        * np.where(eigvecs[:, top_idx].sum(axis=0) < 0, -1, 1)
        / np.sqrt(eigvals[top_idx])
    ).T
    component_exprs = (
        " + ".join(f"{dim} * {coef:.17e}" for dim, coef in zip(dims, coefs))
        for coefs in projection
    )
    return vectors.selectExpr(
        key, *(f"{expr} AS x{dim}" for dim, expr in enumerate(component_exprs))
    )
