"""Queries that run each operator on a full table in a data directory, replacing long outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm import chat
from refrain.llm.decontamination import find_overlaps
from refrain.llm.jaccard.join import find_near_duplicate_groups
from refrain.llm.jaccard.signatures import JaccardSimilarity
from refrain.llm.language import fit_language_model
from refrain.llm.mixing import cycling_weights, plan_mix
from refrain.llm.neighbours.descent import build_graph
from refrain.llm.neighbours.search import find_nearest_neighbours
from refrain.llm.repeats.suffix_array import remove_repeated_bytes
from refrain.llm.repeats.suffix_tree import remove_repeated_passages
from refrain.llm.tables import read_corpus
from refrain.llm.web.extraction import extract_articles, induce_wrappers

SOURCE_WEIGHTS = (5, 2, 1)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations, then hash the turns and the loss text parsed back from the output."""
    parsed = chat.assemble_conversations(chat.format_segments(turns)).withColumns(
        {
            "turns": chat.parse_turns(F.col("formatted")),
            "loss": chat.extract_loss_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains a passage from the item."""
    return find_overlaps(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, using each source at most twice."""
    plan = plan_mix(
        read_corpus(spark, data_dir, "documents"), cycling_weights(SOURCE_WEIGHTS)
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", held_out)
    prediction = fit_language_model(docs.filter("NOT held_out")).identify(F.col("text"))
    return docs.withColumn("guess", prediction).selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once and summarize the result per document."""
    return remove_repeated_bytes(
        read_corpus(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 50-word sequences that occur in an earlier document and summarize the result per document."""
    single_spaced = F.trim(
        F.regexp_replace("kept", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(
        read_corpus(spark, data_dir, "documents"), min_words=50
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words=3, percent=90),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding self-matches."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each page."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_articles(pages, induce_wrappers(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
