"""Language identification by prediction by partial matching (PPM): predict the language with the shortest code length.

Each language has a tree of byte contexts, from the empty context up to ``order`` bytes, with counts of the bytes that
followed them. A byte is encoded in the longest context in which it was observed, after an escape from each longer one.
Escapes follow method C, with exclusion: a context with ``t`` observations of ``d`` distinct bytes has escape
probability ``d / (t + d)``, and bytes excluded by a longer context get no probability mass in a shorter one. Below the
empty context, all remaining bytes are equally likely. The model is static: encoding a text does not update the counts.

The tree is stored as sorted integer keys. The key of a byte string is a 1 bit followed by those bytes, so the context
of an n-gram is its key shifted right by one byte.

No n-grams are pruned. Trees that are too large for one broadcast are stored in a table, split into additive parts that
sum to the same code lengths, and the texts are scanned once per block of parts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column
from panelwright.llm.arrays import (
    to_list_array,
    to_byte_buffer,
    find_sorted,
    iter_chunks,
    concat_ranges,
    row_sums,
)
from panelwright.llm.frames import (
    content_hash,
    left_join_lookup,
    map_text_chunks,
    prepare_workers,
    rank_within_key,
    flatten_struct,
    utf8,
)
from panelwright.scratch import materialise, scratch_path

UNDETERMINED = "und"
RESULT_SCHEMA = "lang_pred string, score double, code_bits double"
MAX_ORDER = 6

# Eight bytes of 0xFF. UTF-8 never uses that byte, so it is safe as padding before the start of a text.
_START_PADDING = -1
_CHUNK_BYTES = 2 << 20
_MAX_PENDING_COUNTS = 1 << 20


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language: the code length, in bits, of each n-gram in its context and of each escape."""

    order: int
    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, order: int, grams: np.ndarray, counts: np.ndarray
    ) -> "ContextTree":
        """Build the tree from sorted n-gram keys, which must include each n-gram's suffix without its first byte."""
        contexts, context_idx, n_distinct = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts)
        denoms = totals + n_distinct
        # Exclusion scales the parent's denominator by the same factor for every byte, so fold it into the escape cost.
        excluded_counts = np.bincount(
            context_idx, counts[find_sorted(grams, _drop_first_byte(grams))]
        )
        remaining = (
            1
            - excluded_counts
            / denoms[find_sorted(contexts, _drop_first_byte(contexts))]
        )
        remaining[0] = 1 - n_distinct[0] / 256
        gram_bits = np.log2(denoms[context_idx] / counts)
        escape_bits = np.log2(denoms / n_distinct * remaining)
        return cls(order, grams, gram_bits, contexts, escape_bits)

    def bits(self, full_grams: np.ndarray) -> np.ndarray:
        """Return the exact code length of the last byte of each n-gram of ``order + 1`` bytes."""
        bits = np.zeros(len(full_grams))
        pending = np.arange(len(full_grams))
        for size in range(self.order + 1, 0, -1):
            keys = _last_bytes(full_grams[pending], size)
            gram_idx = find_sorted(self.grams, keys)
            bits[pending[gram_idx >= 0]] += self.gram_bits[gram_idx[gram_idx >= 0]]
            pending = pending[gram_idx < 0]
            context_idx = find_sorted(self.contexts, keys[gram_idx < 0] >> 8)
            bits[pending[context_idx >= 0]] += self.escape_bits[
                context_idx[context_idx >= 0]
            ]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class TreePart:
    """A subset of a tree's additive terms. Summing ``bits`` over all parts gives ``ContextTree.bits``.

    Each byte incurs the escape cost of every known context preceding it. Each known n-gram ending in that byte then
    applies a correction: it subtracts its context's escape cost and the next shorter n-gram's cost, and adds its own.
    """

    order: int
    grams: np.ndarray
    corrections: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_terms(cls, order: int, terms: pa.Table) -> "TreePart":
        """Build the part from rows of ``_compute_tree_terms``, sorted by ``gram``."""
        escapes = terms.filter(terms["escape"].is_valid())
        contexts = escapes["gram"].to_numpy() >> 8
        escape_bits = escapes["escape"].to_numpy()
        return cls(
            order,
            terms["gram"].to_numpy(),
            terms["correction"].to_numpy(),
            contexts,
            escape_bits,
        )

    def bits(self, full_grams: np.ndarray) -> np.ndarray:
        """Return this part's contribution to the code length of the last byte of each ``order + 1``-byte n-gram."""
        bits = np.zeros(len(full_grams))
        for size in range(1, self.order + 2):
            keys = _last_bytes(full_grams, size)
            gram_idx = find_sorted(self.grams, keys)
            context_idx = find_sorted(self.contexts, keys >> 8)
            bits[gram_idx >= 0] += self.corrections[gram_idx[gram_idx >= 0]]
            bits[context_idx >= 0] += self.escape_bits[context_idx[context_idx >= 0]]
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """Models sent in a single broadcast: one context tree or tree part per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree] | dict[str, TreePart]
    observed: dict[str, int]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the bits per text (rows) and language (columns), deduplicating n-grams before lookup."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _iter_max_order_grams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            sort_idx = np.argsort(unique_grams)
            for column, tree in enumerate(self.trees.values()):
                bits = np.empty(len(unique_grams))
                bits[sort_idx] = tree.bits(unique_grams[sort_idx])
                lengths[:, column] += row_sums(bits[codes], offsets)
        return lengths

    def judge(self, texts: pa.Array) -> list:
        """Predict the language of each text and return the ``RESULT_SCHEMA`` columns."""
        if not self.trees:
            return [
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            ]
        return _predict_from_code_lengths(
            self.code_lengths(texts), _has_letter(texts), self.observed
        )


@dataclass(frozen=True)
class StoredLanguageModels:
    """Models exceeding ``max_grams`` n-grams in total, stored as numbered parts of terms plus per-language totals."""

    order: int
    terms: DataFrame
    observed: dict[str, int]
    sizes: dict[str, int]
    max_grams: int

    def blocks(self) -> Iterator[LanguageModels]:
        """Yield every tree part exactly once, in blocks of at most ``max_grams`` n-grams."""
        parts, remaining = {}, self.max_grams
        for name, size in self.sizes.items():
            for part, start in enumerate(range(0, size, self.max_grams)):
                part_size = min(size - start, self.max_grams)
                if part_size > remaining:
                    yield self._fetch(parts)
                    parts, remaining = {}, self.max_grams
                parts[name], remaining = part, remaining - part_size
        yield self._fetch(parts)

    def judge_distinct(self, docs: DataFrame, text: str) -> DataFrame:
        """Return the content hash ``key`` and ``RESULT_SCHEMA`` columns per distinct text, without shuffling texts."""
        spark, observed = docs.sparkSession, self.observed
        texts = docs.select(
            content_hash(utf8(text)).alias("key"), utf8(text).alias("text")
        )
        path = scratch_path(spark)
        lang_idx = {name: column for column, name in enumerate(observed)}
        for block in self.blocks():
            block_bc, columns = spark.sparkContext.broadcast(block), F.lit(
                [lang_idx[name] for name in block.trees]
            )
            score_fn = partial(_compute_block_code_lengths, block_bc)
            scored = map_text_chunks(
                texts,
                "text",
                "has_letter boolean, bits array<double>",
                score_fn,
                _CHUNK_BYTES,
            )
            block_sums = F.arrays_zip(columns.alias("column"), "bits").alias("sums")
            scored.select("key", "has_letter", block_sums).dropDuplicates(
                ["key"]
            ).write.mode("append").parquet(path)
            block_bc.destroy()

        def predict_language(sums: pa.Array, has_letter: pa.Array) -> pa.Array:
            lengths, (columns, bits) = (
                np.zeros((len(sums), len(observed))),
                sums.flatten().flatten(),
            )
            rows = np.repeat(np.arange(len(sums)), sums.value_lengths().to_numpy())
            np.add.at(lengths, (rows, columns.to_numpy()), bits.to_numpy())
            results = _predict_from_code_lengths(lengths, has_letter, observed)
            return pa.StructArray.from_arrays(
                results, ["lang_pred", "score", "code_bits"]
            )

        # Sort the partial sums so that floating-point rounding does not depend on row order.
        sums = F.sort_array(F.flatten(F.collect_list("sums"))).alias("sums")
        aggregated = spark.read.parquet(path).groupBy("key", "has_letter").agg(sums)
        prediction = F.arrow_udf(predict_language, RESULT_SCHEMA).asNondeterministic()(
            "sums", "has_letter"
        )
        return flatten_struct(
            aggregated.select("key", prediction.alias("judged")), "judged"
        )

    def _fetch(self, parts: dict[str, int]) -> LanguageModels:
        keys_df = self.terms.sparkSession.createDataFrame(
            pa.table({"language": [*parts], "part": [*parts.values()]})
        )
        terms = self.terms.join(F.broadcast(keys_df), ["language", "part"]).drop("part")
        trees = {
            name: TreePart.from_terms(self.order, table)
            for name, table in _iter_grams_by_language(terms)
        }
        return LanguageModels(
            self.order, trees, {name: self.observed[name] for name in trees}
        )


def train_language_models(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    order: int = 4,
    max_grams: int = 4_000_000,
) -> LanguageModels | StoredLanguageModels:
    """Train a PPM model per language on documents with non-null text and language. Duplicate rows all count.

    Rare n-grams are not pruned. ``max_grams`` only limits how many are collected and broadcast at once, and does not
    affect results beyond rounding. The models' ``observed`` field holds the number of training bytes per language.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        as_column(language).cast("string"), as_column(text).cast("string")
    ).toDF("language", "text")
    counts = labelled.dropna().mapInArrow(
        partial(_count_grams, order=order), "language string, gram long, n long"
    )
    full_grams = counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    suffixes = F.array(
        *(F.col("gram") % 256**size + 256**size for size in range(1, order + 2))
    )
    grams = (
        full_grams.withColumn("gram", F.explode(suffixes))
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    grams = materialise(grams)

    # Each byte is counted once per n-gram size.
    totals = sorted(grams.groupBy("language").agg(F.count("*"), F.sum("n")).collect())
    sizes = {name: size for name, size, _ in totals}
    observed = {name: n // (order + 1) for name, _, n in totals}
    if sum(sizes.values()) > max_grams:
        ranked = rank_within_key(
            materialise(_compute_tree_terms(grams, order)),
            "language",
            [F.col("gram")],
            "rank",
        )
        terms = ranked.withColumn("part", F.floor(F.col("rank") / max_grams)).drop(
            "rank"
        )
        return StoredLanguageModels(
            order, materialise(terms), observed, sizes, max_grams
        )
    trees = {
        name: ContextTree.from_counts(
            order, table["gram"].to_numpy(), table["n"].to_numpy()
        )
        for name, table in _iter_grams_by_language(grams)
    }
    return LanguageModels(order, trees, observed)


def identify_languages(
    docs: DataFrame,
    models: LanguageModels | StoredLanguageModels,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, and the code length in that language, ``code_bits``.

    Texts that are null or contain no letters get ``und`` with score 0 and null bits, as do all texts if no language was
    trained. Ties are broken by language name, ascending. Texts are never truncated, duplicate rows get the same
    prediction, and existing result columns are overwritten. Empty input returns no rows.
    """
    if isinstance(models, StoredLanguageModels):
        return left_join_lookup(
            docs, content_hash(utf8(text)), models.judge_distinct(docs, text), "key"
        )
    models_bc = docs.sparkSession.sparkContext.broadcast(models)
    return map_text_chunks(
        docs,
        text,
        RESULT_SCHEMA,
        lambda texts: models_bc.value.judge(texts),
        _CHUNK_BYTES,
    )


def _predict_from_code_lengths(
    lengths: np.ndarray, has_letter: pa.Array, observed: dict[str, int]
) -> list:
    """Compute the ``RESULT_SCHEMA`` columns from the code lengths per text (rows) and language (columns)."""
    # Apply a prior proportional to each language's training size.
    adjusted_lengths = lengths - np.log2(list(observed.values()))
    best_idx = adjusted_lengths.argmin(axis=1)
    posterior = 1 / np.exp2(
        adjusted_lengths.min(axis=1, keepdims=True) - adjusted_lengths
    ).sum(axis=1)
    return [
        pc.if_else(has_letter, pa.array(list(observed)).take(best_idx), UNDETERMINED),
        pc.if_else(has_letter, posterior, 0.0),
        pc.if_else(has_letter, lengths[np.arange(len(lengths)), best_idx], None),
    ]


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _compute_block_code_lengths(block: Broadcast, texts: pa.Array) -> list:
    lengths = block.value.code_lengths(texts)
    return [
        _has_letter(texts),
        to_list_array(lengths.ravel(), np.arange(len(texts) + 1) * lengths.shape[1]),
    ]


def _iter_grams_by_language(grams: DataFrame) -> Iterator[tuple[str, pa.Table]]:
    """Collect to the driver and yield each language's rows, sorted by ``gram``, in language name order."""
    table = grams.toArrow()
    for name in sorted(table["language"].unique().to_pylist()):
        yield name, table.filter(pc.equal(table["language"], name)).sort_by("gram")


def _compute_tree_terms(grams: DataFrame, order: int) -> DataFrame:
    """Compute ``TreePart`` terms: a ``correction`` per n-gram, and an ``escape`` on each context's first n-gram."""
    gram, n, n_distinct, denom = map(F.col, ("gram", "n", "kinds", "share"))
    # Skew is bounded: a context has at most 256 n-grams, and an n-gram has at most 256 children.
    window = Window.partitionBy("language", F.shiftright(gram, 8))
    counts = grams.withColumns(
        {"kinds": F.count("*").over(window), "share": F.sum(n + 1).over(window)}
    )
    parents = counts.select(
        "language",
        gram.alias("parent"),
        n.alias("parent_n"),
        denom.alias("parent_share"),
    )
    suffixes = (
        F.when(gram >= 256 ** (size + 1), gram % 256**size + 256**size)
        for size in range(order, -1, -1)
    )
    joined = counts.withColumn("parent", F.coalesce(*suffixes)).join(
        parents, ["language", "parent"], "left"
    )
    # The empty context has no parent; its escape cost includes the uniform choice among unseen bytes.
    remaining = F.coalesce(
        1 - F.sum("parent_n").over(window) / F.col("parent_share"),
        F.greatest(256 - n_distinct, F.lit(1)),
    )
    escape = F.log2(denom / n_distinct * remaining)
    parent_bits = F.log2(F.col("parent_share") / F.col("parent_n"))
    return joined.select(
        "language",
        "gram",
        (F.log2(denom / n) - escape - F.coalesce(parent_bits, F.lit(0.0))).alias(
            "correction"
        ),
        F.when(gram == F.min(gram).over(window), escape).alias("escape"),
    )


def _iter_max_order_grams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of n-grams (each byte plus the preceding ``order`` bytes) with per-chunk text offsets."""
    data, offsets = to_byte_buffer(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, offset=1, strides=(1,))
    prefix_sizes = np.minimum(np.diff(offsets), order)
    prefix_idx = concat_ranges(offsets[:-1], prefix_sizes)
    valid_bytes = concat_ranges(np.ones_like(prefix_sizes), prefix_sizes)
    for start in range(0, len(data), _CHUNK_BYTES):
        grams = byte_windows[start : start + _CHUNK_BYTES].astype(np.int64)
        in_chunk = (prefix_idx >= start) & (prefix_idx < start + len(grams))
        grams[prefix_idx[in_chunk] - start] |= (
            _START_PADDING << 8 * valid_bytes[in_chunk]
        )
        grams &= 256 ** (order + 1) - 1
        yield grams, np.clip(offsets - start, 0, len(grams))


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the highest-order n-grams, pre-aggregated map-side within a fixed memory budget."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(["language", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"}).to_batches()

    pending: list[pa.Table] = []
    for batch in batches:
        for name in batch["language"].unique():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["language"], name)), _CHUNK_BYTES
            ):
                for grams, _ in _iter_max_order_grams(texts, order):
                    grams, counts = np.unique(grams, return_counts=True)
                    pending.append(
                        pa.table(
                            {
                                "language": pa.repeat(name, len(grams)),
                                "gram": grams,
                                "n": counts,
                            }
                        )
                    )
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _last_bytes(grams: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    marker = 1 << 8 * size
    return grams & (marker - 1) | marker


def _drop_first_byte(keys: np.ndarray) -> np.ndarray:
    """Return the key of each byte string without its first byte. The empty string is unchanged."""
    sizes = np.searchsorted(256 ** np.arange(MAX_ORDER + 2), keys, side="right") - 1
    return _last_bytes(keys, np.maximum(sizes - 1, 0))
