"""An exact Jaccard self-join that returns connected components without enumerating the pairs within them.

1. Deduplicate identical shingle sets and record the shingles that occur in many documents.
2. For each of its signatures, connect a set to one other set with that signature. Each connected component of this
   candidate graph is a *family*, and every link (a pair that meets the similarity threshold) lies within a family.
3. Verify families in blocks of bounded size. Two blocks of a family are compared only if they contain sets that are
   not yet connected, so a huge group of near-duplicates takes linear time. In a fragmented family the blocks must
   also share a signature, so a long chain takes linear time too (see ``meetings``).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from refrain.llm import arrays
from refrain.llm.arrays import ROW_KEY, Batches
from refrain.llm.documents import (
    count_for_join,
    to_keyed_bytes,
    row_key,
    materialize_for_join,
    unique_column_name,
)
from refrain.llm.jaccard.meetings import (
    SignatureFunction,
    build_candidate_comparisons,
    explode_range,
    assign_blocks,
    missing_meetings,
    build_pivot_comparisons,
    find_fragmented_families,
)
from refrain.llm.jaccard.signatures import SLOT_BITS, ShingleSets, JaccardSimilarity
from refrain.operators.components import connected_components, find_component_roots
from refrain.session import get_shuffle_partitions
from refrain.storage import materialize, release_materialized

_SETS_SCHEMA = pa.schema(
    [
        ("key", ROW_KEY),
        ("size", pa.int64()),
        ("node", pa.int64()),
        ("digest", pa.binary()),
        ("slot", pa.int64()),
    ]
)
_SIGNATURES_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("signature", pa.list_(pa.int64())),
        ("node", pa.list_(pa.int64())),
    ]
)
_CANDIDATE_EDGES_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("holder", pa.list_(pa.int64())),
        ("further", pa.list_(pa.int64())),
    ]
)
_LINKS_SCHEMA = pa.schema([("a", pa.binary()), ("b", pa.binary())])
_SET_SIGNATURES_SCHEMA = pa.schema([("digest", pa.binary()), ("signature", pa.int64())])
_LINK_COUNTS_SCHEMA = pa.schema([("digest", pa.binary()), ("links", pa.int64())])

_CHUNK_BYTES = 2**20
_COMMON_SLOTS = 2**20
_SHINGLES_PER_BUCKET = 2**20
_CELLS_PER_PRODUCT = 2**22
_NUM_PIVOTS = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID in its component) for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle yields one shingle of
    all its words. A null text, or one without words, has no shingles and matches nothing. Rows with null or
    duplicate IDs are processed normally; ``component_id`` is null if every ID in the group is null. Only
    ``doc_id`` and ``text`` are read, and empty input gives an empty result. Each task verifies two blocks of
    about ``block_sets`` sets at a time.
    """
    return _assign_representatives(docs, similarity, block_sets).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    )


def deduplicate_by_similarity(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = 512,
) -> DataFrame:
    """Keep one row with the smallest ID from each ``find_near_duplicate_groups`` group, preserving all columns."""
    status_col = unique_column_name(docs, "fate")
    assignments = _assign_representatives(docs, similarity, block_sets).where(
        "size > 0"
    )
    key_counts = assignments.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicates = materialize_for_join(
        key_counts.where("NOT leads OR count > 1").select(
            F.struct("key", "leads").alias(status_col)
        )
    )
    flagged_docs = docs.join(
        duplicates, row_key(docs) == duplicates[status_col]["key"], "left"
    )
    deduplicated_representatives = flagged_docs.where(
        F.col(status_col)["leads"]
    ).dropDuplicates([status_col])
    return (
        flagged_docs.where(F.col(status_col).isNull())
        .unionByName(deduplicated_representatives)
        .drop(status_col)
    )


def count_links(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_sets: int = 512,
) -> DataFrame:
    """Return ``doc_id`` and ``n_links`` (the number of other similar rows, including exact duplicates) for each row.

    Texts, nulls and duplicate rows are handled as in ``find_near_duplicate_groups``. Identical sets are compared once
    and pairs are never materialized as rows, but every candidate must be verified, so the cost is quadratic in the
    number of distinct near-duplicates.
    """
    sets, members, signature_fn = _find_candidates(docs, similarity)
    duplicate_counts = (
        sets.where("size > 0").groupBy("digest").agg(F.count("*").alias("copies"))
    )
    duplicate_counts = materialize_for_join(duplicate_counts.where("copies > 1"))
    null_digest = F.lit(None).cast("binary")
    blocks = (
        assign_blocks(members, "family", block_sets)
        .join(duplicate_counts, "digest", "left")
        .fillna({"copies": 1})
    )
    keyed_blocks = blocks.withColumns(
        {
            "home": F.xxhash64("family", "block"),
            "component": null_digest,
            "core": null_digest,
        }
    )
    single_block = keyed_blocks.where("blocks = 1").withColumns(
        {"other": F.col("home"), "group": F.col("home")}
    )
    comparisons = single_block.unionByName(
        build_candidate_comparisons(keyed_blocks.where("blocks > 1"), signature_fn)
    )
    partitioned = _repartition_by_group(comparisons, "home", "other", "copies")
    partial_counts = arrays.map_batches(
        partitioned, partial(_count, similarity), _LINK_COUNTS_SCHEMA
    )
    link_counts = materialize_for_join(
        partial_counts.groupBy("digest").agg(F.sum("links").alias("links"))
    )
    release_materialized(members)
    sets_with_counts = sets.join(duplicate_counts, "digest", "left").join(
        link_counts, "digest", "left"
    )
    return sets_with_counts.selectExpr(
        "key.doc_id", "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"
    )


def _assign_representatives(
    docs: DataFrame, similarity: JaccardSimilarity, block_sets: int
) -> DataFrame:
    """Return each row's ``key``, its shingle set ``size``, and the key of its group's representative (``leader``)."""
    sets, members, signature_fn = _find_candidates(docs, similarity)
    verified = _find_verified_components(members, signature_fn, similarity, block_sets)
    components = count_for_join(verified.toDF("digest", "component"))
    release_materialized(members)

    group_key = F.when(F.col("size") > 0, F.coalesce("component", "digest")).alias(
        "group"
    )
    grouped = sets.join(components, "digest", "left").select("key", "size", group_key)
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"].alias(
        "leader"
    )
    representatives = (
        grouped.groupBy("group")
        .agg(min_key, F.count("*").alias("rows"))
        .where("rows > 1")
    )
    assignments = grouped.join(materialize_for_join(representatives), "group", "left")
    return assignments.selectExpr("key", "size", "coalesce(leader, key) AS leader")


def _find_candidates(
    docs: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame, SignatureFunction]:
    """Return per-row set summaries, one member per distinct set in a family, and a function to recompute signatures."""
    texts = to_keyed_bytes(docs)
    summaries = materialize(
        arrays.map_batches(texts, partial(_summarize_sets, similarity), _SETS_SCHEMA)
    )
    sets = summaries.where("slot IS NULL").drop("slot")
    slot_counts = (
        summaries.where("slot IS NOT NULL")
        .groupBy("slot")
        .agg(F.sum("size").alias("holders"))
    )
    top_slots = slot_counts.orderBy(F.desc("holders"), "slot").limit(_COMMON_SLOTS)
    (common_slots,) = arrays.columns_to_numpy(
        top_slots.select(F.col("slot").cast("int")).toArrow(), "slot"
    )

    def compute_signatures(members: DataFrame) -> DataFrame:
        return arrays.map_batches(
            members.select("digest", "text"),
            partial(_emit_set_signatures, similarity, common_slots),
            _SET_SIGNATURES_SCHEMA,
        )

    families = count_for_join(
        _find_candidate_components(texts, sets, similarity, common_slots).toDF(
            "node", "family"
        )
    )
    member_keys = (
        sets.join(families, "node")
        .groupBy("digest", "node", "size", "family")
        .agg(F.min("key").alias("key"))
    )
    return (
        sets,
        materialize(
            texts.join(materialize_for_join(member_keys), "key")
            .drop("key")
            .dropDuplicates(["digest"])
        ),
        compute_signatures,
    )


def _find_candidate_components(
    texts: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
    common_slots: np.ndarray,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares a signature with another node."""
    num_shingles = sets.agg(F.zeroifnull(F.sum("size"))).first()[0]
    buckets = max(
        num_shingles // _SHINGLES_PER_BUCKET, get_shuffle_partitions(texts.sparkSession)
    )
    emit_signatures = partial(
        _emit_bucketed_signatures, similarity, common_slots, buckets
    )
    signatures = arrays.map_batches(
        texts.drop("key"), emit_signatures, _SIGNATURES_SCHEMA
    )
    edges = signatures.groupBy("bucket").applyInArrow(
        lambda table: _build_candidate_edges(buckets, table),
        from_arrow_schema(_CANDIDATE_EDGES_SCHEMA),
    )
    return connected_components(
        edges.groupBy("bucket").applyInArrow(_deduplicate_edges, "a long, b long")
    )


def _find_verified_components(
    members: DataFrame,
    signature_fn: SignatureFunction,
    similarity: JaccardSimilarity,
    block_sets: int,
) -> DataFrame:
    """Return the ``component`` of each digest (as ``node``) that has a verified link."""

    def find_links(groups: DataFrame) -> DataFrame:
        return arrays.map_batches(
            _repartition_by_group(groups),
            partial(_verify_candidates, similarity),
            _LINKS_SCHEMA,
        )

    blocks = assign_blocks(members, "family", block_sets)
    multi_block = blocks.where("blocks > 1")
    if multi_block.isEmpty():
        return connected_components(
            find_links(blocks.withColumnRenamed("family", "group"))
        )

    # Replicate a few pivot sets to every block of their family, which connects a dense family's blocks in one pass.
    pivot_buckets = multi_block.groupBy(
        "family", "blocks", F.pmod("node", F.lit(_NUM_PIVOTS))
    )
    pivots = pivot_buckets.agg(F.min(F.struct("digest", "text")).alias("pivot"))
    replicated_pivots = pivots.select(
        "family", "pivot.*", explode_range(F.col("blocks")).alias("block")
    )
    blocks_with_pivots = blocks.select(*replicated_pivots.columns).union(
        replicated_pivots
    )
    verified = connected_components(
        find_links(
            blocks_with_pivots.withColumn("group", F.xxhash64("family", "block"))
        )
    )
    multi_block = multi_block.drop("block", "blocks")

    def label_members(components: DataFrame) -> DataFrame:
        return multi_block.join(
            count_for_join(components.toDF("digest", "component")), "digest", "left"
        )

    def extend_components(components: DataFrame, comparisons: DataFrame) -> DataFrame:
        return connected_components(
            find_links(comparisons).union(components.select("component", "node"))
        )

    labelled = label_members(verified)
    fragmented = find_fragmented_families(labelled, block_sets)
    if fragmented is not None:
        verified = extend_components(
            verified,
            build_pivot_comparisons(
                multi_block.join(fragmented, "family", "left_semi"),
                signature_fn,
                block_sets,
            ),
        )
        labelled = label_members(verified)
    return extend_components(
        verified, missing_meetings(labelled, fragmented, signature_fn, block_sets)
    )


def _repartition_by_group(comparisons: DataFrame, *columns: str) -> DataFrame:
    return (
        comparisons.select("group", "digest", "text", *columns)
        .repartition("group")
        .sortWithinPartitions("group")
    )


def _summarize_sets(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    """Yield a row per document, plus the ``slot`` and count of each shingle in over two distinct sets of a chunk."""
    for chunk in arrays.iter_text_chunks(batches, 4 * _CHUNK_BYTES):
        sets = ShingleSets(chunk["text"], similarity.shingle_words)
        digests = sets.digests()
        digest_bytes = [digest.tobytes() for digest in digests]
        yield arrays.make_batch(
            _SETS_SCHEMA,
            key=chunk["key"],
            size=sets.sizes,
            node=digests[:, 0],
            digest=digest_bytes,
        )

        is_first_occurrence = np.zeros(len(chunk), bool)
        is_first_occurrence[np.unique(digests[:, 0], return_index=True)[1]] = True
        shingles = np.sort(sets.shingles[is_first_occurrence[sets.owner]])
        starts, counts = arrays.run_lengths(arrays.run_start_mask(shingles))
        slots = (shingles[starts[counts > 2]] >> np.uint64(64 - SLOT_BITS)).view(
            np.int64
        )
        yield arrays.make_batch(_SETS_SCHEMA, slot=slots, size=counts[counts > 2])


def _emit_bucketed_signatures(
    similarity: JaccardSimilarity,
    common_slots: np.ndarray,
    buckets: int,
    batches: Batches,
) -> Batches:
    """Yield signatures by bucket, deduplicated per chunk so that a frequent signature does not skew its bucket.

    Each other node in the chunk with that signature is connected to the smallest by using its own ID as a signature.
    """
    for _, sets, set_indices, signature in _iter_chunk_signatures(
        similarity, common_slots, batches
    ):
        node = sets.digests()[set_indices, 0]
        is_min_node, (src, dst) = _find_min_nodes_per_signature(signature, node)
        signature = np.concatenate([signature[is_min_node], dst, dst])
        node = np.concatenate([node[is_min_node], dst, src])
        yield arrays.pack_by_key(
            _SIGNATURES_SCHEMA, signature % buckets, signature, node
        )


def _emit_set_signatures(
    similarity: JaccardSimilarity, common_slots: np.ndarray, batches: Batches
) -> Batches:
    for chunk, _, set_indices, signature in _iter_chunk_signatures(
        similarity, common_slots, batches
    ):
        yield arrays.make_batch(
            _SET_SIGNATURES_SCHEMA,
            digest=chunk["digest"].take(set_indices),
            signature=signature,
        )


def _iter_chunk_signatures(
    similarity: JaccardSimilarity, common_slots: np.ndarray, batches: Batches
) -> Iterator[tuple]:
    """Yield each chunk with its shingle sets, and the set index and value of each signature."""
    is_common = np.zeros(2**SLOT_BITS, bool)
    is_common[common_slots] = True
    for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
        sets = ShingleSets(chunk["text"], similarity.shingle_words)
        yield chunk, sets, *similarity.signatures(sets, is_common[sets.slots()])


def _find_min_nodes_per_signature(
    signature: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each signature's smallest node, and the distinct edges from it to the signature's other nodes."""
    order = np.argsort(signature)
    _, counts = arrays.run_lengths(arrays.run_start_mask(signature[order]))
    shared_rows = order[np.repeat(counts > 1, counts)]
    shared_rows = shared_rows[np.lexsort((node[shared_rows], signature[shared_rows]))]
    is_run_start = arrays.run_start_mask(signature[shared_rows])
    is_min_node = np.ones(len(node), bool)
    is_min_node[shared_rows] = is_run_start
    return is_min_node, _distinct_pairs(
        np.repeat(node[shared_rows[is_run_start]], counts[counts > 1]),
        node[shared_rows],
    )


def _distinct_pairs(node: np.ndarray, other: np.ndarray) -> np.ndarray:
    pairs = np.stack([node, other])[:, node != other]
    pairs = pairs[:, np.lexsort(pairs)]
    return pairs[:, arrays.run_start_mask(*pairs)]


def _build_candidate_edges(buckets: int, signatures: pa.Table) -> pa.Table:
    """Build candidate edges by bucket. Near-duplicates share many signatures, so edges stay packed until deduplicated."""
    _, (src, dst) = _find_min_nodes_per_signature(
        *arrays.flatten_list_columns(signatures, "signature", "node")
    )
    return pa.table(
        arrays.pack_by_key(_CANDIDATE_EDGES_SCHEMA, dst % buckets, src, dst)
    )


def _deduplicate_edges(ties: pa.Table) -> pa.Table:
    return pa.table(
        list(_distinct_pairs(*arrays.flatten_list_columns(ties, "holder", "further"))),
        ["a", "b"],
    )


def _verify_candidates(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    """Verify each group's pairs and yield a minimal set of edges that preserves its connected components."""
    for chunk in arrays.iter_group_chunks(batches, _CHUNK_BYTES):
        roots = np.arange(len(chunk))
        for rows, adjacency in _iter_adjacency_matrices(similarity, chunk):
            roots[rows] = rows.start + find_component_roots(
                *np.nonzero(np.triu(adjacency)), len(adjacency)
            )
        non_roots = np.flatnonzero(roots != np.arange(len(chunk)))
        yield arrays.make_batch(
            _LINKS_SCHEMA,
            a=chunk["digest"].take(roots[non_roots]),
            b=chunk["digest"].take(non_roots),
        )


def _count(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    """For each set in a comparison group, yield the number of similar documents in the ``other`` block."""
    for chunk in arrays.iter_group_chunks(batches, _CHUNK_BYTES):
        source_block, target_block, duplicate_counts = arrays.columns_to_numpy(
            chunk, "home", "other", "copies"
        )
        link_counts = np.zeros(len(chunk), np.int64)
        for rows, adjacency in _iter_adjacency_matrices(similarity, chunk):
            link_counts[rows] = (
                adjacency & (target_block[rows, None] == source_block[rows])
            ) @ duplicate_counts[rows]
        yield arrays.make_batch(
            _LINK_COUNTS_SCHEMA, digest=chunk["digest"], links=link_counts
        ).filter(link_counts > 0)


def _iter_adjacency_matrices(
    similarity: JaccardSimilarity, chunk: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each group's row slice and the adjacency matrix of its similar pairs, excluding self-loops."""
    sets = ShingleSets(chunk["text"], similarity.shingle_words)
    for start, count in zip(
        *arrays.run_lengths(arrays.run_start_mask(chunk["group"].to_numpy()))
    ):
        shingle_slice = slice(*sets.offsets[[start, start + count]])
        sizes = sets.sizes[start : start + count]
        intersections = _intersection_sizes(
            sets.owner[shingle_slice] - start, sets.shingles[shingle_slice], count
        )
        adjacency = similarity.links(intersections, sizes[:, None], sizes)
        np.fill_diagonal(adjacency, False)
        yield slice(start, start + count), adjacency


def _intersection_sizes(
    set_indices: np.ndarray, shingles: np.ndarray, count: int
) -> np.ndarray:
    """Compute pairwise intersection sizes of ``count`` sets using incidence matrix products over shared shingles."""
    order = np.argsort(shingles)
    _, frequencies = arrays.run_lengths(arrays.run_start_mask(shingles[order]))
    row_idx = set_indices[order[np.repeat(frequencies > 1, frequencies)]]
    col_idx, _ = arrays.explode_indices(frequencies[frequencies > 1])
    intersections = np.zeros((count, count), np.int64)
    for start, length in zip(
        *arrays.run_lengths(
            arrays.run_start_mask(col_idx // (_CELLS_PER_PRODUCT // count + 1))
        )
    ):
        rows = row_idx[start : start + length]
        columns = col_idx[start : start + length] - col_idx[start]
        incidence = np.zeros((count, columns[-1] + 1), np.float32)
        incidence[rows, columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
