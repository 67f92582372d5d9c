"""Licence scanning by diagonal voting.

Every rolling word k-gram in a document is joined to its positions in the templates. A match at word ``i`` of the
document and word ``j`` of the template is a vote for the diagonal ``i - j``. A verbatim copy puts all its votes on one
diagonal, and each inserted or deleted word shifts later votes to an adjacent one, so nearby diagonals are merged into
a band. A band with enough votes is verified by aligning the surrounding document words with the template.

Only candidate texts that may contain such a band are shuffled for verification, and duplicates are verified once.
"""

import math
import tomllib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.llm.arrays import to_list_array, iter_chunks, concat_ranges
from panelwright.llm.frames import (
    CHUNK_BYTES,
    content_hash,
    left_join_lookup,
    map_text_chunks,
    prepare_workers,
    split_by_bloom_filter,
    utf8,
)
from panelwright.llm.words import TokenizedTexts
from panelwright.scratch import materialise

GRAM_SIZES = (1, 2, 4)
NOTICE_SIMILARITY = 0.75
MAX_TEMPLATE_WORDS = 1_000_000

_CHUNK_WORDS = 128
_SPAN_SCHEMA = "key binary, first_word long, end_word long, template string, label string, score double"


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text of a licence. A match must reach ``similarity`` and contain the phrase in ``requires``."""

    name: str
    label: str
    text: str
    similarity: float = 1.0
    requires: str = ""

    @cached_property
    def words(self) -> list[str]:
        return _split_words(self.text)

    @property
    def gram_size(self) -> int:
        return max(size for size in GRAM_SIZES if size <= len(self.words))

    @property
    def max_shift(self) -> int:
        """Maximum number of word insertions within the similarity threshold. The limit on deletions is lower."""
        return math.ceil(2 * len(self.words) * (1 - self.similarity) / self.similarity)

    def min_votes(self) -> int:
        """Return the vote threshold: all k-grams if verbatim, else half of those expected to survive random edits."""
        n_grams = len(self.words) - self.gram_size + 1
        return (
            n_grams
            if self.similarity == 1
            else math.ceil(n_grams * self.similarity**self.gram_size / 2)
        )

    def spans_in(self, hashes: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield the start, end and similarity of each match in the word hashes, keeping the best when they overlap."""
        pending_ranges = [(0, len(hashes))]
        while pending_ranges:
            range_start, range_end = pending_ranges.pop()
            if match := _find_best_span(
                hashes[range_start:range_end], self._hashes, self.similarity
            ):
                start = range_start + match[0]
                end = range_start + match[1]
                score = match[2]
                if not len(self._required) or _find_best_span(
                    hashes[start:end], self._required, 1
                ):
                    yield start, end, score
                pending_ranges += [(range_start, start), (end, range_end)]

    @cached_property
    def _hashes(self) -> np.ndarray:
        return TokenizedTexts(pa.array([self.text])).hashes

    @cached_property
    def _required(self) -> np.ndarray:
        return TokenizedTexts(pa.array([self.requires])).hashes


def load_standard_templates() -> list[LicenseTemplate]:
    """Load templates for common licence names and notices from ``license_templates.toml``."""
    config = tomllib.loads(
        files(__package__).joinpath("license_templates.toml").read_text()
    )
    names = [
        LicenseTemplate(name, label, name) for name, label in config["names"].items()
    ]
    return names + [
        LicenseTemplate(name, similarity=NOTICE_SIMILARITY, **fields)
        for name, fields in config["notices"].items()
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``: each span's word range (0-based, end-exclusive), template, label and score.

    Spans are sorted by position and may overlap, since a notice contains its licence's name. Null and empty texts have
    no words and no spans. Texts are never truncated, duplicate rows get the same result, and existing result columns
    are overwritten. Templates are broadcast, so exceeding ``MAX_TEMPLATE_WORDS`` words in total raises ``ValueError``.
    Empty input returns no rows.
    """
    templates = list(load_standard_templates() if templates is None else templates)
    if not templates or not all(template.words for template in templates):
        raise ValueError("Give at least one template, and none without words")
    if not all(0 < template.similarity <= 1 for template in templates):
        raise ValueError("A template's similarity must be above 0 and at most 1")
    if sum(len(template.words) for template in templates) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} template words at a time"
        )
    prepare_workers(docs.sparkSession)
    texts = docs.select(content_hash(utf8(text)).alias("key"), utf8(text).alias("text"))
    bands = materialise(_merge_diagonals(_match_kgrams(texts, templates)))

    candidates, _ = split_by_bloom_filter(texts, F.col("key"), bands.select("key"))
    verify_fn = partial(
        _verify_candidates,
        templates=templates,
        schema=to_arrow_schema(StructType.fromDDL(_SPAN_SCHEMA)),
    )
    spans = (
        candidates.distinct()
        .join(bands.hint("shuffle_hash"), "key")
        .mapInArrow(verify_fn, _SPAN_SCHEMA)
    )
    span = F.struct("first_word", "end_word", "template", "label", "score")
    licenses_by_key = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("licenses")
    )

    with_word_counts = map_text_chunks(
        docs, text, "n_words long", lambda chunk: [TokenizedTexts(chunk).counts]
    )
    scanned = left_join_lookup(
        with_word_counts, content_hash(utf8(text)), licenses_by_key, "key"
    )
    return scanned.withColumn("licenses", F.coalesce("licenses", F.array()))


def _match_kgrams(texts: DataFrame, templates: list[LicenseTemplate]) -> DataFrame:
    """Return one row per k-gram match, with its start position in the text (``word``) and template (``place``)."""
    sizes = sorted({template.gram_size for template in templates})
    chunks = texts.mapInArrow(
        partial(_iter_hash_chunks, sizes=sizes),
        "key binary, first long, grams array<long>",
    )
    grams = chunks.select("key", "first", F.posexplode("grams").alias("slot", "gram"))
    gram_index = texts.sparkSession.createDataFrame(
        pa.concat_tables(map(_index_template_kgrams, range(len(templates)), templates))
    )
    matched = grams.join(F.broadcast(gram_index), "gram")
    return matched.withColumn(
        "word", F.col("first") + F.floor(F.col("slot") / len(sizes))
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge each text's nearby diagonals into ``bands``, keeping those that match enough of a template's k-grams.

    Duplicate texts share a key, so their votes are deduplicated map-side before the first shuffle.
    """
    template_cols = ["number", "max_shift", "min_votes"]
    diagonal = (F.col("word") - F.col("place")).alias("diagonal")
    diagonals = votes.groupBy("key", *template_cols, diagonal).agg(
        F.collect_set("place").alias("places")
    )
    window = Window.partitionBy("key", "number").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_shift"
    )
    banded = diagonals.withColumn("band", F.count_if(is_new_band).over(window))
    bands = banded.groupBy("key", *template_cols, "band").agg(
        F.min("diagonal").alias("lowest"),
        F.max("diagonal").alias("highest"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"),
    )
    candidate_bands = bands.where(F.col("votes") >= F.col("min_votes"))
    return candidate_bands.groupBy("key").agg(
        F.collect_list(F.struct("number", "lowest", "highest")).alias("bands")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch],
    templates: list[LicenseTemplate],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Align templates against each text's candidate word ranges and yield batches of matching spans."""
    for batch in batches:
        rows = zip(batch["key"].to_pylist(), batch["bands"].to_pylist(), strict=True)
        for texts in iter_chunks(batch["text"], CHUNK_BYTES):
            words, spans = TokenizedTexts(texts), []
            for text_hashes in np.split(words.hashes, words.bounds[1:-1]):
                key, bands = next(rows)
                for template, range_start, range_end in _candidate_ranges(
                    bands, templates
                ):
                    for start, end, score in template.spans_in(
                        text_hashes[range_start:range_end]
                    ):
                        span = (
                            key,
                            range_start + start,
                            range_start + end,
                            template.name,
                            template.label,
                            score,
                        )
                        spans.append(dict(zip(schema.names, span, strict=True)))
            yield pa.RecordBatch.from_pylist(spans, schema)


def _candidate_ranges(
    bands: list[dict], templates: list[LicenseTemplate]
) -> list[tuple[LicenseTemplate, int, int]]:
    """Return the word range to search for each band, merging ranges that could produce the same span."""
    ranges = []
    for number, min_diag, max_diag in sorted(
        (band["number"], band["lowest"], band["highest"]) for band in bands
    ):
        shift = templates[number].max_shift
        start, end = (
            max(min_diag - shift, 0),
            max_diag + len(templates[number].words) + shift,
        )
        if shift and ranges and ranges[-1][0] == number and start < ranges[-1][2]:
            start = ranges.pop()[1]
        ranges.append((number, start, end))
    return [(templates[number], start, end) for number, start, end in ranges]


def _find_best_span(
    words: np.ndarray, pattern: np.ndarray, min_similarity: float
) -> tuple[int, int, float] | None:
    """Return the start, end and similarity of the best span, or None if it is below ``min_similarity``.

    Similarity is twice the number of aligned words divided by the combined length of the span and pattern. It is
    maximised by Dinkelbach's method: realign with the best ratio so far as the per-word cost until it stops improving.
    """
    if np.array_equal(words, pattern):
        return 0, len(words), 1.0
    if 2 * len(words) / (len(words) + len(pattern)) < min_similarity:
        return None
    # Store the ratio as cost / scale so that gains stay integers. It starts just below the similarity threshold.
    positions = np.arange(len(words) + 1)
    best = None
    scale = 2 * len(pattern)
    cost = max(math.floor(min_similarity * scale) - 1, 0)
    while cost < scale:
        # Complex numbers are ordered by their real part first, so the imaginary part can track the span's start.
        paths = positions * (cost + 1j)
        for word in pattern:
            if len(hits := np.flatnonzero(words == word)):
                paths[hits + 1] = np.maximum(paths[hits + 1], paths[hits] + 2 * scale)
                np.maximum.accumulate(paths, out=paths)
        gains = paths.real - positions * cost
        # Break ties with the middle span, which halves the remaining search when there are many consecutive matches.
        ends = np.flatnonzero(gains == gains.max())
        end = int(ends[(len(ends) - 1) // 2])
        start = int(paths[end].imag)
        aligned = (int(paths[end].real) - start * cost) // scale
        total = end - start + len(pattern)
        if aligned * scale <= cost * total:
            break
        best = (start, end, aligned / total)
        cost = aligned
        scale = total
    return best if best and best[2] >= min_similarity else None


def _index_template_kgrams(number: int, template: LicenseTemplate) -> pa.Table:
    words = TokenizedTexts(pa.array([template.text]))
    positions = words.windows(template.gram_size)
    columns = {
        "gram": words.run_hashes(template.gram_size)[positions].view(np.int64),
        "place": positions,
    }
    metadata = {
        "number": number,
        "max_shift": template.max_shift,
        "min_votes": template.min_votes(),
    }
    return pa.table(
        columns
        | {name: pa.repeat(value, len(positions)) for name, value in metadata.items()}
    )


def _iter_hash_chunks(
    batches: Iterator[pa.RecordBatch], sizes: list[int]
) -> Iterator[pa.RecordBatch]:
    """Split texts into short chunks, one per row, holding the k-gram hash of every size at each word position."""
    for batch in batches:
        row_offset = 0
        for texts in iter_chunks(batch["text"], CHUNK_BYTES):
            words = TokenizedTexts(texts)
            n_chunks = -(-words.counts // _CHUNK_WORDS)
            text_idx = np.repeat(np.arange(len(texts)), n_chunks)
            first_word = concat_ranges(0 * n_chunks, n_chunks) * _CHUNK_WORDS
            starts = words.bounds[text_idx] + first_word
            hashes = np.stack([words.run_hashes(size) for size in sizes], axis=1).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_offset + text_idx),
                    "first": first_word,
                    "grams": to_list_array(
                        hashes.ravel(), np.append(starts, len(words)) * len(sizes)
                    ),
                }
            )
            row_offset += len(texts)


def _split_words(text: str) -> list[str]:
    words = TokenizedTexts(pa.array([text]))
    return words.vocabulary.take(words.codes).cast(pa.string()).to_pylist()
