"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions."""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.lists import evaluate_once
from refrain.llm.documents import row_key, anti_join_keys
from refrain.operators.groups import broadcast_if_small
from refrain.storage import materialize

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mask_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    Each mask hashes the words at its 1 positions and ignores the rest. The masks are validated to be lossless:
    for any placement of substitutions, some mask fits in the window with no substitution at a 1 position.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(mismatches) for positions in placements):
                raise ValueError(f"no mask survives substitutions at {mismatches}")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping document and benchmark item. Uncontaminated documents produce no rows.

    Both sides are hashed with every mask at every position and joined on the hashes. Each hit aligns an item
    with a document, and that alignment is then verified word by word. Words are lowercased runs of letters and
    digits, so case, punctuation and whitespace are ignored.

    Returns ``doc_id``, ``item_id``, ``item_words`` and, for the best alignment, ``matched_words`` and the span
    of document words from ``first_word`` to ``end_word`` (exclusive) that contains its overlaps.

    Items shorter than the window must match exactly and in full. Items shorter than every mask are
    indistinguishable from chance and never match; neither do null texts. IDs may be null, duplicate rows
    count once, other columns are ignored, and the result is empty if either input is empty.
    """
    best_overlaps = (
        _find_verified_overlaps(docs, benchmark, seeds)
        .groupBy("key", "item")
        .agg(F.max("overlap").alias("overlap"))
    )
    return best_overlaps.select("key.doc_id", "item.item_id", "overlap.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents matched by ``find_overlaps``, preserving all columns."""
    return anti_join_keys(docs, _find_verified_overlaps(docs, benchmark, seeds))


def _find_verified_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the verified alignments as ``(key, item, overlap)`` rows."""
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    items = materialize(
        benchmark.select(
            item_key.alias("item"), _tokenize("text").alias("words")
        ).distinct()
    )
    num_item_words = items.agg(F.zeroifnull(F.sum(F.size("words") + 1))).first()[0]
    item_seeds = _explode_seed_hashes(items, seeds).selectExpr(
        "seed", "item", "size(words) AS length", "position AS in_item"
    )

    texts = docs.select(row_key(docs).alias("key"), "text")
    doc_seeds = _explode_seed_hashes(
        texts.select("key", _tokenize("text").alias("words")), seeds
    ).drop("words")
    hits = doc_seeds.join(
        broadcast_if_small(item_seeds, num_item_words * len(seeds.masks)), "seed"
    )
    alignments = materialize(
        hits.selectExpr(
            "key", "item", "length", "position - in_item AS shift"
        ).distinct()
    )

    alignments_by_doc = alignments.groupBy("key").agg(
        F.collect_list(F.struct("item", "length", "shift")).alias("alignments")
    )
    candidate_docs = texts.join(
        broadcast_if_small(alignments_by_doc, alignments.count()), "key"
    )
    aligned_words = evaluate_once(
        _tokenize("text"),
        lambda words: F.transform(
            "alignments", lambda x: _with_aligned_words(words, x)
        ),
    )
    candidate_pairs = candidate_docs.select("key", F.inline(aligned_words)).join(
        broadcast_if_small(items, num_item_words), "item"
    )
    match_flags = F.zip_with(
        "words",
        "facing",
        lambda expected, actual: expected.eqNullSafe(actual).cast("int"),
    )
    overlaps = evaluate_once(match_flags, lambda flags: _verify_alignment(flags, seeds))
    return candidate_pairs.select("key", "item", F.explode(overlaps).alias("overlap"))


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )


def _explode_seed_hashes(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode ``words`` to one row per mask and ``position``. ``seed`` is the hash, or null if the mask does not fit."""
    position = F.col("position")

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected_words = (
            F.get("words", position + offset) for offset in _mask_positions(mask)
        )
        return F.when(
            position + len(mask) <= F.size("words"),
            F.xxhash64(F.lit(mask_index), *selected_words),
        )

    # posexplode_outer prevents Spark from inferring a filter that would tokenize every text a second time.
    exploded = df.select("*", F.posexplode_outer("words").alias("position", "word"))
    hashes = F.array(*(hash_seed(i, mask) for i, mask in enumerate(seeds.masks)))
    return exploded.select(*df.columns, "position", F.explode(hashes).alias("seed"))


def _with_aligned_words(words: Column, alignment: Column) -> Column:
    """Add the document words aligned with the item's words, using null for out-of-bounds positions."""
    positions = F.sequence(
        alignment["shift"], alignment["shift"] + alignment["length"] - 1
    )
    return alignment.withField(
        "facing", F.transform(positions, lambda position: F.get(words, position))
    )


def _verify_alignment(match_flags: Column, seeds: SpacedSeeds) -> Column:
    """Given an alignment's per-word 0/1 match flags, return a one-element array with its overlap, or null if none."""
    length = F.size(match_flags)
    window_size = F.least(length, F.lit(seeds.window))
    min_matches = F.when(length < seeds.window, length).otherwise(
        seeds.window - seeds.substitutions
    )

    def count_matches(start: Column) -> Column:
        return reduce(
            add,
            (
                F.coalesce(F.get(match_flags, start + offset), F.lit(0))
                for offset in range(seeds.window)
            ),
        )

    def build_overlap(starts: Column) -> Column:
        overlap = F.struct(
            length.alias("item_words"),
            F.aggregate(match_flags, F.lit(0), lambda acc, flag: acc + flag).alias(
                "matched_words"
            ),
            F.greatest(F.col("shift") + F.array_min(starts), F.lit(0)).alias(
                "first_word"
            ),
            (F.col("shift") + F.array_max(starts) + window_size).alias("end_word"),
        )
        return F.when(F.size(starts) > 0, F.array(overlap))

    def is_overlap(start: Column) -> Column:
        in_bounds = (
            F.get("facing", start).isNotNull()
            & F.get("facing", start + window_size - 1).isNotNull()
        )
        return in_bounds & (count_matches(start) >= min_matches)

    return evaluate_once(
        F.filter(F.sequence(F.lit(0), length - window_size), is_overlap), build_overlap
    )
