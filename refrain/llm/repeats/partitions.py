"""Partition a corpus's suffixes into groups that fit in memory, co-locating identical windows.

A *window* is a fixed number of tokens at the start of a suffix. Shuffling every window would multiply the corpus
size by that length, so consecutive suffixes are packed into a *piece* that stores their text once. All windows in
a piece share a *minimizer* (``stem``), the n-gram with the smallest hash in each window. The piece is keyed by its
minimizer, which is the ``prefix`` of the suffix that starts there. Identical windows have identical minimizers, so:

* a piece with a unique minimizer contains no duplicates, and its text is never shuffled;
* every duplicate can be found within a single minimizer's group.

Oversized groups are salted and searched in parts. Unresolved pieces are then rekeyed by longer prefixes, until
every group fits. Hashes are only used for partitioning; the search functions compare the actual tokens.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm import arrays
from refrain.llm.arrays import ROW_KEY, Batches
from refrain.llm.documents import join_sorted_lists
from refrain.llm.tokens import Tokens, extract_token_ranges
from refrain.storage import materialize, release_materialized

# A piece starts at token ``start`` of its document and has ``length`` tokens, ``lead`` of them before the minimizer.
# In periodic text it also represents its consecutive repetitions, which extend for another ``echo`` tokens.
_LOCATION_FIELDS = ("prefix", "start", "length", "lead", "echo")
_PIECES_SCHEMA = pa.schema(
    [
        ("key", ROW_KEY),
        *((name, pa.int64()) for name in _LOCATION_FIELDS),
        ("text", pa.binary()),
    ]
)

_CHUNK_BYTES = 2**20
_WINDOWS_PER_SLAB = 2**16
_FAN_OUT = 4
_KEYS_IN_MEMORY = 2**16


@dataclass(frozen=True)
class WindowLayout:
    """Window settings: each window has ``window`` tokens, and its minimizer starts within the first ``reach``."""

    tokenize: Callable[[pa.Array], Tokens]
    window: int
    reach: int

    @property
    def stem(self) -> int:
        return self.window - self.reach + 1


class SuffixBatch:
    """An in-memory batch of complete groups of pieces.

    Per piece: ``group`` (0-based), ``doc_id`` (nulls last) and ``stem``, the minimizer's position in ``tokens``.
    Per suffix: its ``piece`` index, its ``start`` in ``tokens``, and ``lead``, the token count before the minimizer.
    """

    def __init__(self, layout: WindowLayout, pieces: pa.RecordBatch):
        group, minimizer_offset, self.echo = arrays.columns_to_numpy(
            pieces, "group", "lead", "echo"
        )
        self.layout, self.texts = layout, pieces["text"]
        self.tokens = layout.tokenize(self.texts)
        self.group = np.cumsum(arrays.run_start_mask(group)) - 1
        self.doc_id = (
            pieces["key"].field("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        )
        self.stem = self.tokens.offsets[:-1] + minimizer_offset
        self.piece, suffix_offset = arrays.explode_indices(
            np.diff(self.tokens.offsets) - layout.window + 1
        )
        self.start = self.tokens.offsets[self.piece] + suffix_offset
        self.lead = minimizer_offset[self.piece] - suffix_offset


# Returns two flags per suffix: whether to remove its window, and whether it represents its duplicates in later rounds.
SearchFunction = Callable[[SuffixBatch], tuple[np.ndarray, np.ndarray]]


def find_repeated_ranges(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], Tokens],
    window_size: int,
    search: SearchFunction,
    group_pieces: int,
) -> DataFrame:
    """Return the token ranges ``(key, start, length)`` that ``search`` flags in ``texts``. Ranges may overlap.

    Each search receives up to about ``group_pieces`` pieces per prefix.
    """
    if window_size < 1 or group_pieces < 4:
        raise ValueError("a window needs a token and a group needs four pieces")
    layout = WindowLayout(tokenize, window_size, reach=max(1, window_size * 16 // 25))
    piece_locations = materialize(
        arrays.map_batches(
            texts, partial(_split_documents, layout), _PIECES_SCHEMA
        ).drop("text")
    )
    candidate_docs = join_sorted_lists(
        texts, _group_by_prefix(piece_locations, group_pieces), "at", "inner"
    )
    pieces = arrays.map_batches(
        candidate_docs,
        partial(_extract_piece_texts, layout),
        _with_parts_field(_PIECES_SCHEMA),
    )

    ranges_by_round = []
    while True:
        # Any split of a group is valid. Salting with the partition id spreads duplicate rows and is stable across retries.
        salt = F.pmod(
            F.xxhash64(
                "key", "start", F.lit(len(ranges_by_round)), F.spark_partition_id()
            ),
            F.col("parts"),
        )
        grouped = pieces.withColumn("group", F.xxhash64("prefix", salt)).repartition(
            "group"
        )
        search_results = materialize(
            arrays.map_batches(
                grouped.sortWithinPartitions("group"),
                partial(_search_groups, layout, search),
                _PIECES_SCHEMA,
            )
        )
        ranges_by_round.append(
            search_results.filter("prefix IS NULL").select("key", "start", "length")
        )
        unresolved = search_results.filter("prefix IS NOT NULL")
        if unresolved.isEmpty():
            release_materialized(piece_locations)
            return reduce(DataFrame.union, ranges_by_round)
        layout = _with_longer_prefixes(layout)
        pieces = _group_by_prefix(unresolved, group_pieces)


def _with_parts_field(schema: pa.Schema) -> pa.Schema:
    return schema.append(pa.field("parts", pa.int64()))


def _with_longer_prefixes(layout: WindowLayout) -> WindowLayout:
    return replace(layout, reach=max(1, layout.reach // _FAN_OUT))


def _group_by_prefix(pieces: DataFrame, group_pieces: int) -> DataFrame:
    """Keep pieces with a repeated prefix and add the number of ``parts`` their group needs to fit in memory."""
    group_sizes = pieces.groupBy("prefix").agg(
        (F.count("*") + F.count_if(F.col("echo") > 0)).alias("size")
    )
    repeated_prefixes = group_sizes.filter("size > 1").select(
        "prefix", F.ceil(F.col("size") / group_pieces).alias("parts")
    )
    # A separate shuffle on this side lets adaptive query execution split the join on a skewed prefix.
    return pieces.join(repeated_prefixes.hint("rebalance"), "prefix")


def _split_documents(layout: WindowLayout, batches: Batches) -> Batches:
    for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
        tokens = layout.tokenize(chunk["text"])
        if slabs := list(_iter_pieces_by_slab(layout, tokens)):
            doc_idx, *location_columns = map(np.concatenate, zip(*slabs))
            yield arrays.make_batch(
                _PIECES_SCHEMA,
                key=chunk["key"].take(doc_idx),
                **dict(zip(_LOCATION_FIELDS, location_columns)),
            )


def _iter_pieces_by_slab(
    layout: WindowLayout, tokens: Tokens
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each piece's document index and location fields, computed in slabs that fit in the CPU cache."""
    all_codes = tokens.codes()
    offsets = tokens.offsets
    boundaries = np.concatenate([offsets, offsets - layout.window + 1])
    for base in range(0, len(all_codes) - layout.window + 1, _WINDOWS_PER_SLAB):
        codes = all_codes[base : base + _WINDOWS_PER_SLAB + layout.window - 1]
        hashes = arrays.hash_windows(codes, layout.stem)
        minimizer_pos = _sliding_argmin(hashes, layout.reach)
        is_piece_start = arrays.run_start_mask(minimizer_pos)
        is_piece_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(is_piece_start))]
            - base
        ] = True
        piece_starts, window_counts = arrays.run_lengths(is_piece_start)
        doc_idx = np.searchsorted(offsets, base + piece_starts, "right") - 1
        in_bounds = base + piece_starts + layout.window <= offsets[doc_idx + 1]
        piece_starts = piece_starts[in_bounds]
        window_counts = window_counts[in_bounds]
        doc_idx = doc_idx[in_bounds]
        prefix = hashes[minimizer_pos[piece_starts]].view(np.int64)
        minimizer_offset = minimizer_pos[piece_starts] - piece_starts
        is_candidate = ~arrays.run_start_mask(
            doc_idx, prefix, minimizer_offset, window_counts
        )
        run_starts, run_lengths = arrays.run_lengths(
            ~_find_consecutive_duplicates(
                codes, piece_starts, window_counts, is_candidate, layout.window
            )
        )
        start = base + piece_starts - offsets[doc_idx]
        length = window_counts + layout.window - 1
        yield doc_idx[run_starts], prefix[run_starts], start[run_starts], length[
            run_starts
        ], minimizer_offset[run_starts], (run_lengths - 1) * window_counts[run_starts]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes, taking the leftmost on ties."""
    position_mask = np.uint64(2**32 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & position_mask).view(np.int64)


def _find_consecutive_duplicates(
    codes: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    is_candidate: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return a mask of the candidate pieces whose tokens exactly match those of the previous piece."""
    is_duplicate = is_candidate.copy()
    for period in np.unique(window_counts[is_candidate]):
        candidates = np.flatnonzero(is_candidate & (window_counts == period))
        mismatch_cumsum = arrays.lengths_to_offsets(codes[period:] != codes[:-period])
        is_duplicate[candidates] = (
            mismatch_cumsum[starts[candidates] + window_size - 1]
            == mismatch_cumsum[starts[candidates] - period]
        )
    return is_duplicate


def _cap_duplicate_rows(batches: Batches) -> Batches:
    """Drop excess duplicate rows. Two copies suffice to detect every repeat, and all get their ranges via the join key."""
    key_counts = Counter()
    for batch in batches:
        if len(key_counts) > _KEYS_IN_MEMORY:
            key_counts.clear()
        keep_mask = np.empty(len(batch), bool)
        for row, key in enumerate(
            zip(*(field.to_pylist() for field in batch["key"].flatten()))
        ):
            key_counts[key] += 1
            keep_mask[row] = key_counts[key] <= 2
        yield batch if keep_mask.all() else batch.filter(keep_mask)


def _extract_piece_texts(layout: WindowLayout, batches: Batches) -> Batches:
    for chunk in arrays.iter_text_chunks(_cap_duplicate_rows(batches), _CHUNK_BYTES):
        tokens = layout.tokenize(chunk["text"])
        doc_idx, _ = arrays.explode_indices(
            pc.list_value_length(chunk["at"]).to_numpy()
        )
        locations = pa.RecordBatch.from_struct_array(chunk["at"].flatten())
        start, length = arrays.columns_to_numpy(locations, "start", "length")
        token_starts = tokens.offsets[doc_idx] + start
        yield arrays.make_batch(
            _with_parts_field(_PIECES_SCHEMA),
            key=chunk["key"].take(doc_idx),
            text=extract_token_ranges(tokens, token_starts, token_starts + length),
            **dict(zip(locations.column_names, locations.columns)),
        )


def _search_groups(
    layout: WindowLayout, search: SearchFunction, batches: Batches
) -> Batches:
    """Yield the ranges flagged for removal (with a null prefix) and the pieces that need another round."""
    next_layout = _with_longer_prefixes(layout)
    for pieces in arrays.iter_group_chunks(batches, _CHUNK_BYTES):
        suffixes = SuffixBatch(layout, pieces)
        is_repeated, is_representative = search(suffixes)
        _, ranges = _find_suffix_runs(pieces, suffixes, is_repeated)
        yield arrays.make_batch(
            _PIECES_SCHEMA, **ranges | {"length": ranges["length"] + ranges["echo"]}
        )

        is_unresolved = (
            is_representative & (pieces["parts"].to_numpy() > 1)[suffixes.piece]
        )
        if is_unresolved.any():
            run_starts, locations = _find_suffix_runs(
                pieces, suffixes, is_unresolved, suffixes.lead // next_layout.reach
            )
            token_starts = suffixes.start[run_starts]
            minimizer_offset = suffixes.lead[run_starts] % next_layout.reach
            prefix = arrays.hash_windows(suffixes.tokens.codes(), next_layout.stem)[
                token_starts + minimizer_offset
            ].view(np.int64)
            text = extract_token_ranges(
                suffixes.tokens, token_starts, token_starts + locations["length"]
            )
            yield arrays.make_batch(
                _PIECES_SCHEMA,
                prefix=prefix,
                lead=minimizer_offset,
                text=text,
                **locations,
            )


def _find_suffix_runs(
    pieces: pa.RecordBatch,
    suffixes: SuffixBatch,
    mask: np.ndarray,
    *split_keys: np.ndarray,
) -> tuple[np.ndarray, dict]:
    """Return the first index and location of each run of suffixes in ``mask`` with the same piece and ``split_keys``."""
    run_starts, run_lengths = arrays.run_lengths(
        arrays.run_start_mask(suffixes.piece, mask, *split_keys)
    )
    run_starts, run_lengths = (
        run_starts[mask[run_starts]],
        run_lengths[mask[run_starts]],
    )
    piece_idx = suffixes.piece[run_starts]
    return run_starts, {
        "key": pieces["key"].take(piece_idx),
        "start": pieces["start"].to_numpy()[piece_idx]
        + suffixes.start[run_starts]
        - suffixes.tokens.offsets[piece_idx],
        "length": run_lengths + suffixes.layout.window - 1,
        "echo": suffixes.echo[piece_idx],
    }
