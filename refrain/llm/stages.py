"""Pipeline stages that turn raw documents into a training mix.

Each stage takes a Spark session, the previous stage's output and the data directory. It returns documents with
all input columns preserved, including extra ones. Empty input gives an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from refrain.llm.credentials.scan import label_examples, learn_formats, redact_secrets
from refrain.llm.decontamination import drop_contaminated
from refrain.llm.jaccard.join import deduplicate_by_similarity
from refrain.llm.jaccard.signatures import JaccardSimilarity
from refrain.llm.language import filter_by_language_score, fit_language_model
from refrain.llm.mixing import cycling_weights, mix_sources
from refrain.llm.queries import SOURCE_WEIGHTS
from refrain.llm.tables import read_corpus


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the labelled documents."""
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of exact and near duplicates. Documents with no words are always kept."""
    return deduplicate_by_similarity(
        docs, JaccardSimilarity(shingle_words=5, percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Documents with null text are kept."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for changed texts. No documents are dropped."""
    return redact_secrets(
        docs, learn_formats(label_examples(docs)), length_column="n_chars"
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Documents with no words are dropped."""
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS))
