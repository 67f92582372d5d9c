"""Detect and remove benchmark contamination in training documents, using one FM-index per shard.

A window is an n-gram of ``window`` words from a benchmark item, or the entire item if it is shorter. Each task splits
its documents into shards of whole texts, indexes one shard at a time, runs a backward search for every window, locates
the matches and merges them into spans. Words are compared exactly, not by hash, and the corpus is never shuffled.

The benchmark is broadcast in blocks of bounded size. Each additional block requires another pass over the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column, quoted
from panelwright.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    distinct,
    concat_ranges,
)
from panelwright.llm.fm_index import FmIndex
from panelwright.llm.frames import (
    nest_row_with_text,
    map_text_chunks,
    unique_column_name,
    flatten_struct,
    utf8,
)
from panelwright.llm.words import TokenizedTexts
from panelwright.scratch import materialise

WINDOW = 10
BLOCK_BYTES = 16 << 20

# The marker counts as a word, so the words on either side of a redacted span cannot form a new match.
REDACTION_MARKER = "\N{HORIZONTAL ELLIPSIS}"

_SPAN_FIELDS = ("first_word", "end_word", "start_byte", "end_byte")
_MATCH_SCHEMA = f"n_words long, items array<string>, spans array<struct<{', '.join(f'{f}: long' for f in _SPAN_FIELDS)}>>"
_SHARD_BYTES = 2 << 20


@dataclass(frozen=True)
class _Windows:
    """The windows of one benchmark block, each stored as an offset into ``codes``, a size and an ``items`` index."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    item_of: np.ndarray
    items: pa.Array

    @classmethod
    def of(cls, block: pa.Table, size: int) -> "_Windows":
        tokens = TokenizedTexts(block["text"].combine_chunks())
        items = block["item"].unique().drop_null().sort()
        starts = tokens.windows(size)
        item_idx = (
            pc.index_in(block["item"], items)
            .fill_null(-1)
            .to_numpy()[tokens.text_numbers[starts]]
        )
        return cls(
            tokens.vocabulary,
            tokens.codes,
            starts,
            np.minimum(tokens.remaining[starts], size),
            item_idx,
            items,
        )

    def find_in(self, shard: pa.Array) -> list:
        """Return the word count, matching benchmark items and merged spans for each text in the shard."""
        tokens = TokenizedTexts(shard)
        index = FmIndex(tokens.codes, tokens.bounds)
        codes = (
            pc.index_in(self.vocabulary, tokens.vocabulary)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )
        first_rows, counts = index.search(codes, self.starts, self.sizes)

        # Duplicate windows, within or across items, have the same row range and are located only once.
        matched = np.flatnonzero(counts)
        match_keys = np.stack(
            [first_rows[matched], counts[matched], self.sizes[matched]]
        )
        (first_rows, counts, sizes), window_phrases = np.unique(
            match_keys, axis=1, return_inverse=True
        )
        positions = index.locate(first_rows, counts)
        phrases = np.repeat(np.arange(len(counts)), counts)

        text_phrases = distinct(
            (np.searchsorted(tokens.bounds, positions, side="right") - 1) << 32
            | phrases
        )
        items = self._items_by_text(
            text_phrases, window_phrases, self.item_of[matched], len(shard)
        )
        return [
            tokens.counts,
            items,
            _merge_spans(tokens, positions, positions + sizes[phrases]),
        ]

    def _items_by_text(
        self,
        matches: np.ndarray,
        phrases: np.ndarray,
        items: np.ndarray,
        num_texts: int,
    ) -> pa.Array:
        """Join (text, phrase) matches to (phrase, item) pairs. Each pair is packed into an int64, 32 bits per value."""
        phrases, items = np.divmod(
            distinct(phrases[items >= 0] << 32 | items[items >= 0]), 1 << 32
        )
        text_idx, join_keys = np.divmod(matches, 1 << 32)
        starts, ends = np.searchsorted(phrases, [join_keys, join_keys + 1])
        pairs = distinct(
            np.repeat(text_idx, ends - starts) << 32
            | items[concat_ranges(starts, ends - starts)]
        )
        return to_list_array(
            self.items.take(pairs % (1 << 32)),
            sizes_to_offsets(np.bincount(pairs >> 32, minlength=num_texts)),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, the matching benchmark ``items``, the merged ``spans`` and the matched word count ``n_hit``.

    ``items`` holds sorted, distinct ids as strings. Benchmark rows that share an id are one item; rows with a null id
    still produce matches but are not listed. Each span has word and UTF-8 byte offsets, both zero-based and
    end-exclusive. Overlapping and adjacent spans are merged.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. Texts of any length are
    searched in full, duplicate rows get identical results, and output columns overwrite input columns with the same
    name. Empty ``docs`` produces no rows.
    """
    matches = nest_row_with_text(docs, text)
    items = benchmark.select(
        as_column(item).cast("string"), as_column(item_text).cast("string")
    ).toDF("item", "text")
    for block_idx, block in enumerate(_iter_benchmark_blocks(items, block_bytes)):
        if block_idx:
            matches = materialise(matches).withColumnsRenamed(
                {"items": "earlier_items", "spans": "earlier_spans"}
            )
        matches = _find_window_matches(matches, _Windows.of(block, window))
        if block_idx:
            matches = _merge_block_results(matches)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    results = F.struct("n_words", "items", "spans", n_hit.alias("n_hit"))
    return flatten_struct(
        matches.select(
            "row.*", results.alias(name := unique_column_name(docs, "results"))
        ),
        name,
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Replace each span from ``find_contamination`` with ``REDACTION_MARKER``, keeping the columns of ``docs``.

    Documents in which every word matches are dropped. Those with no match, including null and empty ones, are
    unchanged.
    """
    matches = find_contamination(nest_row_with_text(docs, text), benchmark, **options)
    retained = matches.where(
        (F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words"))
    )
    # Pass the text as a lambda argument so it is converted to bytes once rather than once per span.
    redacted = F.when(
        F.size("spans") > 0, F.transform(F.array(utf8("text")), _redact_spans)[0]
    )
    return retained.select(
        F.col("row").withField(quoted(text), F.coalesce(redacted, "text")).alias("row")
    ).select("row.*")


def _iter_benchmark_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Yield the benchmark items as one or more blocks, using recursive hash partitioning.

    A block is collected to the driver only once it is known to fit in ``block_bytes`` or to contain a single row.
    """
    row_bytes = F.octet_length(F.concat_ws(" ", "item", "text")) + 8
    total_bytes, num_rows = (
        items.distinct()
        .agg(F.coalesce(F.sum(row_bytes), F.lit(0)), F.count("*"))
        .first()
    )
    if total_bytes <= block_bytes or num_rows == 1:
        yield items.distinct().toArrow()
        return
    num_buckets = math.ceil(1.25 * total_bytes / block_bytes)
    for bucket in range(num_buckets):
        bucket_items = items.where(
            F.pmod(F.xxhash64("item", "text", F.lit(depth)), F.lit(num_buckets))
            == bucket
        )
        yield from filter(
            len, _iter_benchmark_blocks(bucket_items, block_bytes, depth + 1)
        )


def _find_window_matches(df: DataFrame, windows: _Windows) -> DataFrame:
    windows_bc = df.sparkSession.sparkContext.broadcast(windows)
    return map_text_chunks(
        df,
        "text",
        _MATCH_SCHEMA,
        lambda shard: windows_bc.value.find_in(shard),
        _SHARD_BYTES,
    )


def _merge_spans(
    tokens: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping and adjacent word intervals within each text.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    text_idx = np.searchsorted(tokens.bounds, starts, side="right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts, ends, text_idx = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        text_idx[is_span_start],
    )
    spans = [offsets - tokens.bounds[text_idx] for offsets in (starts, ends)]
    spans += [
        offsets - tokens.byte_bounds[text_idx]
        for offsets in (tokens.starts[starts], tokens.ends[ends - 1])
    ]
    list_offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(tokens.counts)))
    return to_list_array(pa.StructArray.from_arrays(spans, _SPAN_FIELDS), list_offsets)


def _merge_block_results(matches: DataFrame) -> DataFrame:
    """Merge the latest block's results with those of earlier blocks, using the same logic as ``_merge_spans``."""
    all_spans = F.concat("earlier_spans", "spans")
    starts = F.sort_array(
        F.transform(all_spans, lambda span: span.dropFields("end_word", "end_byte"))
    )
    ends = F.sort_array(
        F.transform(all_spans, lambda span: span.dropFields("first_word", "start_byte"))
    )
    merged_starts = F.filter(
        "firsts", lambda x, i: (i == 0) | (x.first_word > F.get("ends", i - 1).end_word)
    )
    merged_ends = F.filter(
        "ends",
        lambda x, i: F.coalesce(
            x.end_word < F.get("firsts", i + 1).first_word, F.lit(True)
        ),
    )
    spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.first_word, b.end_word, a.start_byte, b.end_byte),
    )
    items = F.sort_array(F.array_union("earlier_items", "items"))
    with_endpoints = matches.withColumns({"firsts": starts, "ends": ends})
    merged = with_endpoints.withColumns(
        {"spans": spans.cast(matches.schema["spans"].dataType), "items": items}
    )
    return merged.drop("earlier_items", "earlier_spans", "firsts", "ends")


def _redact_spans(content: Column) -> Column:
    """Decode the bytes outside the spans and join the resulting segments with ``REDACTION_MARKER``."""
    starts = F.array_prepend(F.col("spans.end_byte"), F.lit(0).cast("long"))
    ends = F.array_append(F.col("spans.start_byte"), F.length(content).cast("long"))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, REDACTION_MARKER)
