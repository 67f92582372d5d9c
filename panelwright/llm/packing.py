"""Best-two-fit bin packing of tokenised documents into fixed-capacity sequences.

Only documents longer than a sequence are split. A sequence is filled greedily with the longest pieces that fit; then
its shortest piece is replaced with two unpacked pieces if that leaves less unused space.

Pieces of equal length are interchangeable, so the algorithm runs on the length histogram. It has at most ``capacity``
entries regardless of corpus size, and the packing is as tight as a single-machine run over all pieces. Spark then ranks
the pieces within each length and joins them to their placements by rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from panelwright.functions.columns import as_column
from panelwright.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    iter_chunks,
    concat_ranges,
)
from panelwright.llm.frames import (
    prepare_workers,
    rank_within_key,
    unique_column_name,
    utf8,
)
from panelwright.llm.tokens import encoder_for, read_tokenizer
from panelwright.scratch import materialise

SEQUENCE_LENGTH = 2048

_CHUNK_BYTES = 2 << 20
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, and return ``key, piece, start, length, ids`` per piece.

    Long documents are split into pieces of ``capacity`` tokens, of which the first may be shorter. ``ids`` holds
    little-endian unsigned 32-bit integers. A null or empty text produces only ``end_id``. Null and duplicate keys are
    passed through unchanged, and other columns are dropped. Empty input returns no rows.
    """
    definition = prepare_workers(docs.sparkSession).sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    texts = docs.select(as_column(key).alias("key"), utf8(text).alias("text"))
    schema = StructType(
        [
            texts.schema["key"],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )
    tokenize_fn = partial(
        _tokenize_batches, definition=definition, capacity=capacity, end_id=end_id
    )
    return texts.mapInArrow(tokenize_fn, schema).withColumnRenamed("key", key)


def pack_pieces(
    pieces: DataFrame, *, key: str = "doc_id", capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, both 0-based and without gaps.

    Pieces of equal length are assigned in order of a hash of ``key`` and ``piece``, so the result is deterministic.
    Duplicate rows are placed separately, empty input gives no sequences, and existing result columns are overwritten.
    """
    materialised = materialise(pieces.drop("sequence_id", "offset"))
    # There are at most `capacity` valid lengths, so one extra row is enough to detect an out-of-range length.
    histogram = dict(materialised.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    rank_col = unique_column_name(materialised, "rank")
    placement_col = unique_column_name(materialised, "seat")
    # Each layout at least halves the remaining count of some length, so capacity alone bounds the placement table size.
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(best_two_fit(histogram, capacity))
    )
    placements = F.broadcast(placements.select(F.struct("*").alias(placement_col)))
    run = F.col(placement_col)

    tiebreakers = [
        as_column(field.name)
        for field in materialised.schema
        if isinstance(field.dataType, AtomicType)
    ]
    ranked = rank_within_key(
        materialised, "length", [as_column(key), F.col("piece")], rank_col, tiebreakers
    )
    join_cond = (
        (run.length == F.col("length"))
        & (run.first_rank <= F.col(rank_col))
        & (F.col(rank_col) < run.end_rank)
    )
    rank_in_run = F.col(rank_col) - run.first_rank
    result_cols = {
        "sequence_id": run.first_sequence
        + F.call_function("div", rank_in_run, run.per_sequence),
        "offset": run.offset + rank_in_run % run.per_sequence * run.length,
    }
    return (
        ranked.join(placements, join_cond)
        .withColumns(result_cols)
        .drop(rank_col, placement_col)
    )


def assemble_sequences(packed: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its unpadded token ``ids``, ``length`` and source ``pieces``."""
    piece_metadata = F.struct(as_column(key), "piece", "offset", "length").alias(
        "piece"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "ids", piece_metadata))
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["piece"].alias("pieces"),
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each sequence layout (piece counts by length) and the number of consecutive sequences that use it."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        layout, unpacked, free_space = Counter(), remaining.copy(), capacity
        while len(candidate_lengths := np.flatnonzero(unpacked[: free_space + 1])):
            length = int(candidate_lengths[-1])
            layout[length] = int(min(unpacked[length], free_space // length))
            unpacked[length] -= layout[length]
            free_space -= length * layout[length]
        shortest = min(layout)
        # Never replace the only piece in a sequence, since it would be no easier to place later.
        pair = Counter(
            _find_best_fit_pair(unpacked, shortest, shortest + free_space)
            if layout.total() > 1
            else ()
        )
        repeats = int(
            min(remaining[length] // count for length, count in (layout + pair).items())
        )
        if pair:
            layout = layout + pair - Counter([shortest])
        for length, count in layout.items():
            remaining[length] -= repeats * count
        yield layout, repeats


def _find_best_fit_pair(
    unpacked: np.ndarray, lower_bound: int, upper_bound: int
) -> tuple[int, ...]:
    """Return the two unpacked lengths with the largest sum in ``(lower_bound, upper_bound]``, or an empty tuple."""
    lengths = np.repeat(
        np.arange(upper_bound + 1), np.minimum(unpacked[: upper_bound + 1], 2)
    )
    complement_idx = np.searchsorted(lengths, upper_bound - lengths, side="right") - 1
    sums = np.where(
        complement_idx > np.arange(len(lengths)), lengths + lengths[complement_idx], 0
    )
    if sums.max(initial=0) <= lower_bound:
        return ()
    # Break ties with the most balanced pair to save short pieces for later gaps.
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return int(lengths[best_idx]), int(lengths[complement_idx[best_idx]])


def _build_placement_table(layouts: Iterator[tuple[Counter, int]]) -> pa.Table:
    """Build one row per layout and piece length, with its run of ranks and its starting sequence and offset."""
    runs, next_rank, next_sequence = [], Counter(), 0
    for layout, repeats in layouts:
        offset = 0
        for length, count in sorted(layout.items(), reverse=True):
            runs.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + repeats * count,
                    count,
                    next_sequence,
                    offset,
                )
            )
            next_rank[length] += repeats * count
            offset += count * length
        next_sequence += repeats
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoder = encoder_for(definition.value)
        row_offset = 0
        for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            ids, offsets = encoder.encode(texts)
            sizes = np.diff(offsets) + 1
            n_pieces = -(-sizes // capacity)
            text_idx = np.repeat(np.arange(len(texts)), n_pieces)
            piece_idx = concat_ranges(0 * n_pieces, n_pieces)
            ends = sizes[text_idx] - (n_pieces[text_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_offset + text_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], end_id), sizes_to_offsets(lengths)
                    ),
                }
            )
            row_offset += len(texts)
