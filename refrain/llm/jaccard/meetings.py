"""Partition shingle sets into blocks of bounded size and select the block pairs to compare.

A *member* is a row with a set's ``digest``, ``node``, ``size``, ``family`` and ``text``. A *comparison group* contains
sets from at most two blocks, and its rows share a ``group`` key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm.documents import materialize_for_join
from refrain.storage import materialize, release_materialized

# Maps member rows to ``(digest, signature)`` rows.
SignatureFunction = Callable[[DataFrame], DataFrame]

# A set uses one unit of block capacity per this many shingles, rounded up.
_SHINGLES_PER_SIZE_UNIT = 1024
# Up to this many blocks, replicating a set to all of them is cheaper than looking up which contain its candidates.
_MAX_ALL_PAIRS_BLOCKS = 16


def explode_range(count: Column) -> Column:
    """Generate one row for each integer in ``[0, count)``."""
    return F.explode(F.sequence(F.lit(0), count - 1))


def assign_blocks(members: DataFrame, key_col: str, sets_per_block: int) -> DataFrame:
    """Split each ``key_col`` group into bounded blocks, adding the block count ``blocks`` and the index ``block``."""
    block_counts = members.groupBy(key_col).agg(
        F.ceil(_total_size_units() / sets_per_block).alias("blocks")
    )
    with_counts = members.join(
        materialize_for_join(block_counts.filter("blocks > 1")), key_col, "left"
    ).fillna({"blocks": 1})
    return with_counts.withColumn("block", F.pmod("node", "blocks"))


def find_fragmented_families(
    members: DataFrame, sets_per_block: int
) -> DataFrame | None:
    """Return families with over ``_MAX_ALL_PAIRS_BLOCKS`` blocks outside their largest ``component``, or None."""
    component_sizes = members.groupBy("family", "component").agg(
        _total_size_units().alias("places")
    )
    size_outside_largest = F.sum("places") - F.max(
        F.when(F.isnull("component"), 0).otherwise(F.col("places"))
    )
    families = (
        component_sizes.groupBy("family")
        .agg(size_outside_largest.alias("outside"))
        .filter(F.col("outside") > _MAX_ALL_PAIRS_BLOCKS * sets_per_block)
    )
    return (
        None if families.isEmpty() else materialize_for_join(families.select("family"))
    )


def build_pivot_comparisons(
    members: DataFrame, signature_fn: SignatureFunction, sets_per_block: int
) -> DataFrame:
    """Return ``(group, digest, text)`` rows that group each set with its pivot.

    A set's pivot is the set with the smallest digest among those sharing its most frequent signature. This connects
    every dense cluster of a family in linear time, regardless of the number of clusters.
    """
    signatures = materialize(signature_fn(members))
    signature_stats = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("digest").alias("pivot")
    )
    candidates = signatures.join(
        signature_stats.filter("holders > 1").hint("rebalance"), "signature"
    ).filter("pivot != digest")
    pivots = materialize_for_join(
        candidates.groupBy("digest").agg(
            F.max(F.struct("holders", "pivot"))["pivot"].alias("pivot")
        )
    )
    release_materialized(signatures)
    blocked_members = assign_blocks(
        members.join(pivots, "digest"), "pivot", sets_per_block
    )
    assignments = blocked_members.select(
        F.xxhash64("pivot", "block").alias("group"),
        F.explode(F.array("digest", "pivot")),
    )
    assignments = materialize_for_join(assignments.toDF("group", "digest").distinct())
    return members.join(assignments, "digest").select("group", "digest", "text")


def missing_meetings(
    members: DataFrame,
    fragmented_families: DataFrame | None,
    signature_fn: SignatureFunction,
    sets_per_block: int,
) -> DataFrame:
    """Return ``(group, digest, text)`` rows covering every similar pair not already in the same ``component``.

    A component that fills a block is a *core*, a unit whose blocks need no comparison with each other. The rest of a
    family forms one non-core unit. In ``fragmented_families``, such as long chains, each set is replicated only to
    the blocks containing its candidates. Other families use all-pairs block comparison.
    """
    cores = (
        members.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(_total_size_units().alias("places"))
    )
    cores = cores.filter(F.col("places") >= sets_per_block).select(
        "component", F.col("component").alias("core")
    )
    with_units = members.join(
        materialize_for_join(cores), "component", "left"
    ).withColumn("unit", F.struct("family", "core"))
    blocked_members = assign_blocks(with_units, "unit", sets_per_block)

    units = blocked_members.select("family", "unit", "blocks").distinct()
    if fragmented_families is None:
        return _build_all_pairs_comparisons(blocked_members, units)
    fragmented_members = blocked_members.join(
        fragmented_families, "family", "left_semi"
    ).withColumn("home", F.xxhash64("unit", "block"))
    candidate_comparisons = build_candidate_comparisons(
        fragmented_members, signature_fn
    ).select("group", "digest", "text")
    return _build_all_pairs_comparisons(
        blocked_members, units.join(fragmented_families, "family", "left_anti")
    ).union(candidate_comparisons)


def build_candidate_comparisons(
    members: DataFrame, signature_fn: SignatureFunction
) -> DataFrame:
    """Replicate each member for every ``other`` block sharing one of its signatures, adding the block pair's ``group``.

    Members must also have ``home``, their block's id, and the nullable columns ``component`` and ``core``.
    Signatures confined to one component are skipped, as are block pairs within one core. Signatures are
    deduplicated per block before the join, so a frequent signature never expands into pairs of sets.
    """
    label = F.coalesce("component", "digest").alias("label")
    side = F.struct("core").alias("side")
    signatures = materialize(
        signature_fn(members).join(
            members.select("digest", "home", label, side), "digest"
        )
    )
    cross_component = (
        signatures.groupBy("signature")
        .agg((F.min("label") != F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    signature_blocks = (
        signatures.select("signature", "side", "home")
        .distinct()
        .join(cross_component, "signature", "left_semi")
    )
    candidate_blocks = (
        signature_blocks.drop("home")
        .distinct()
        .join(signature_blocks.toDF("signature", "other_side", "other"), "signature")
        .filter("side != other_side OR side.core IS NULL")
    )
    assignments = signatures.join(
        candidate_blocks.hint("rebalance"), ["signature", "side"]
    ).select("digest", "other")
    assignments = materialize_for_join(assignments.distinct())
    release_materialized(signatures)
    group_key = F.xxhash64(F.least("home", "other"), F.greatest("home", "other"))
    return members.join(assignments, "digest").withColumn("group", group_key)


def _build_all_pairs_comparisons(
    blocked_members: DataFrame, units: DataFrame
) -> DataFrame:
    """Build a comparison group for every block pair in a family's ``units``, except pairs within one core."""
    other_units = units.selectExpr(
        "family", "unit AS other_unit", "blocks AS other_blocks"
    )
    block_pairs = (
        units.join(other_units, "family")
        .filter("unit < other_unit OR unit = other_unit AND unit.core IS NULL")
        .withColumn("block", explode_range(F.col("blocks")))
        .withColumn("other_block", explode_range(F.col("other_blocks")))
        .filter("unit < other_unit OR block < other_block OR blocks = 1")
    )
    block_keys = F.array(
        F.struct("unit", "block"),
        F.expr("struct(other_unit AS unit, other_block AS block)"),
    )
    assignments = block_pairs.select(
        F.xxhash64(block_keys).alias("group"), F.inline(block_keys)
    )
    return blocked_members.join(
        materialize_for_join(assignments), ["unit", "block"]
    ).select("group", "digest", "text")


def _total_size_units() -> Column:
    return F.sum(F.ceil(F.col("size") / _SHINGLES_PER_SIZE_UNIT))
