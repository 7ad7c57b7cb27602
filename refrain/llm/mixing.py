"""Mix sources to target weights by systematic sampling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refrain.llm.documents import WORD_PATTERN, materialize_for_join, unique_column_name
from refrain.storage import materialize, release_materialized

# Adds a ``weight`` column to ``(source, source_size)`` rows.
WeightFunction = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so the sample does not depend on partition boundaries.
_COPIES_TYPE = "decimal(20,12)"


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_prefix_sum(
            sources, F.lit(1), [F.asc_nulls_last("source")]
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("before") % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("before")

    return add_weights


def named_weights(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up each source's weight by name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``volume`` times the corpus word count is split among sources by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed by weight. A document's expected copy count is
    ``target / source_size``. These counts are accumulated per source from one random offset, and a document is
    sampled once for each integer the running sum crosses. Documents are sorted by size, so a source deviates from
    its target by no more than its longest document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (word count, split on ASCII whitespace),
    ``source_size``, ``target``, ``copies`` and ``row_hash``. The result is deterministic for given rows and ``seed``.

    Null is treated as a regular source. A document with no words or a null text has size 0 and no copies.
    Each row is counted separately, including duplicates and rows with null ids. Other columns are ignored.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _row_hash(docs).alias("row_hash"),
        )
    )
    sources = weight_fn(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize_for_join(
        compute_source_targets(sources, volume, max_epochs).withColumnRenamed(
            "source", "of_source"
        )
    )

    rate = (
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0)
        .cast(_COPIES_TYPE)
    )
    with_rates = doc_sizes.join(
        targets, F.col("source").eqNullSafe(F.col("of_source"))
    ).withColumn("expected", rate)
    cumulative = with_exclusive_prefix_sum(
        with_rates, F.col("expected"), ["size", "row_hash", "doc_id"], within=["source"]
    )
    release_materialized(doc_sizes)

    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    interval_start = F.col("before") + offset
    copies = (
        F.floor(interval_start + F.col("expected")) - F.floor(interval_start)
    ).cast("long")
    return cumulative.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "row_hash",
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to ``plan_mix``, returning one row per copy with all input columns.

    Rows with the same id, source and text are sampled separately, but all their copies come from just one of them.
    """
    key_col = unique_column_name(docs, "key")
    copy_col = unique_column_name(docs, "copy")
    plan = plan_mix(docs, weight_fn, volume, max_epochs, seed).filter("copies > 0")
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    sampled_keys = plan.select(
        F.struct("doc_id", "row_hash").alias(key_col), copy_number.alias(copy_col)
    )
    keyed_docs = docs.withColumn(
        key_col, F.struct("doc_id", _row_hash(docs).alias("row_hash"))
    ).dropDuplicates([key_col])
    return keyed_docs.join(sampled_keys, key_col).drop(key_col, copy_col)


def compute_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` word count from ``(source, source_size, weight)`` rows.

    Uses water-filling: sources reach their cap in order of size-to-weight ratio. Assuming all sources before a given
    one are capped yields a candidate share per unit weight for the rest; the actual share is the largest candidate.
    """
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    total_words = sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    weighted = sources.filter("weight > 0").withColumn(
        "fills_at", F.col("source_size") / F.col("weight")
    )
    exact_weight = F.col("weight").cast("decimal(28,15)")

    capped_sizes = with_exclusive_prefix_sum(
        weighted, F.col("source_size"), ["fills_at", "source"]
    ).withColumnRenamed("before", "full")
    remaining_weights = with_exclusive_prefix_sum(
        capped_sizes, exact_weight, [F.desc("fills_at"), F.desc("source")]
    )
    candidate_share = F.try_divide(
        volume * total_words - max_epochs * F.col("full"),
        F.col("before").cast("double") + F.col("weight"),
    )
    share = remaining_weights.agg(F.zeroifnull(F.max(candidate_share))).first()[0]
    target = F.least(F.col("weight") * share, F.col("source_size") * float(max_epochs))
    return sources.select("source", "source_size", target.alias("target"))


def with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding rows of the same group.

    Rows are range-partitioned evenly, regardless of skew in group sizes. Each partition is summed independently,
    and only the partition totals pass through a group-wide window.
    """
    partitioned = df.repartitionByRange(*within, *order_by)
    sliced = materialize(
        partitioned.withColumn(
            "slice", F.struct(F.spark_partition_id().alias("number"), *within)
        )
    )
    group_window = Window.partitionBy(*(f"slice.{name}" for name in within)).orderBy(
        "slice.number"
    )
    totals = sliced.groupBy("slice").agg(F.sum(value).alias("total"))
    slice_offsets = totals.select(
        "slice", (F.sum("total").over(group_window) - F.col("total")).alias("carried")
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.col("carried") + F.sum(value).over(running_window) - value
    return sliced.join(slice_offsets, "slice").select(
        *df.columns, prefix_sum.alias("before")
    )


def _row_hash(docs: DataFrame) -> Column:
    # Hash each field separately, because a multi-column hash skips nulls and cannot distinguish which field was null.
    return F.xxhash64(
        F.xxhash64(docs["doc_id"]), F.xxhash64(docs["source"]), F.xxhash64(docs["text"])
    )
