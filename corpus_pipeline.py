"""Training corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and mixing."""

from pyspark.sql import DataFrame, SparkSession

from refrain.llm import stages
from refrain.llm.tables import read_corpus
from refrain.storage import materialize, release_materialized

STAGES = [
    ("language_id", stages.filter_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.decontaminate),
    ("secret_scan", stages.redact),
    ("source_mix", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*materialized)
        materialized = [docs]
    return docs
