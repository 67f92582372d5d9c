"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Only documents are labelled. Each sentence gets a probability from a logistic model of its words, and the document's
score is their noisy-or, ``1 - (1 - leak) * prod(1 - p)``. Fitting that score to the labels makes the sentences of a
toxic document compete to explain its label, so the model also learns to locate the offending ones.

Word weights are sparse and non-negative, and a sentence without weighted words has probability zero. Benign text
therefore neither lowers nor raises the score, regardless of its length. Duplicate sentences count once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column
from panelwright.llm.arrays import (
    to_list_array,
    distinct,
    find_sorted,
    iter_chunks,
    mix64,
)
from panelwright.llm.frames import CHUNK_BYTES, map_text_chunks
from panelwright.llm.words import TokenizedTexts, hash_values
from panelwright.scratch import materialise

THRESHOLD = 0.3
RESULT_SCHEMA = "score double, predicted int, offending array<struct<start: bigint, end: bigint, score: double>>"

# A word's features are the full word and its prefixes of these byte lengths, which its inflected forms share.
STEM_BYTES = (5, 6, 7)
# Intercept of the sentence-level logistic model, in log-odds.
SENTENCE_BIAS = -4.0
MAX_FEATURES = 20_000

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
_MIN_EVIDENCE = 4.5
_SPARSITY = 0.6
_STEPS = 300
_LEARNING_RATE = 0.3
# Sentence dropout rate, and the residual scale of dropped sentences so that benign words do not gain weight instead.
_DROPOUT, _FAINT = 0.5, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the leak: the baseline hazard of a document with no such features."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array, threshold: float) -> list:
        """Score a batch of texts and return the columns of ``RESULT_SCHEMA``."""
        words = TokenizedTexts(texts)
        bounds = _sentence_bounds(words)
        first_word = bounds[:-1]
        last_word = bounds[1:] - 1
        word_weights = np.append(self.weights, 0)[
            _lookup_feature_indices(self.features, _hash_features(words.vocabulary))
        ].sum(axis=1)
        hazards = _hazard(np.add.reduceat(word_weights[words.codes], first_word))
        text_idx = np.searchsorted(words.bounds, first_word, side="right") - 1
        scores = -np.expm1(
            -self.leak
            - np.bincount(
                text_idx, hazards * _first_occurrence_mask(words, bounds), len(texts)
            )
        )

        flagged = np.flatnonzero(
            -np.expm1(-self.leak - hazards) >= np.where(hazards > 0, threshold, np.inf)
        )
        spans = {
            "start": words.characters_before(
                words.starts[first_word[flagged]], text_idx[flagged]
            ),
            "end": words.characters_before(
                words.ends[last_word[flagged]], text_idx[flagged]
            ),
            "score": -np.expm1(-hazards[flagged]),
        }
        offending = pa.StructArray.from_arrays(list(spans.values()), list(spans))
        offsets = np.searchsorted(text_idx[flagged], np.arange(len(texts) + 1))
        return [
            scores,
            (scores >= threshold).astype(np.int32),
            to_list_array(offending, offsets),
        ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_documents: int = 5_000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit the model to the documents labelled 0 or 1 in ``labels``.

    Each class is sampled deterministically, up to ``max_documents`` full texts and ``max_bytes``, and reweighted to its
    original proportion. Null keys, texts and labels are ignored, duplicate texts count once, and a document with
    conflicting labels is treated as toxic. With no training examples, the model gives every text the same low score.
    """
    valid_labels = labels.select(
        as_column(key).alias("key"), as_column(label).try_cast("int").alias("label")
    )
    valid_labels = valid_labels.where(
        F.col("key").isNotNull() & F.col("label").isin(0, 1)
    )
    texts = docs.select(
        as_column(key).alias("key"), as_column(text).cast("string").alias("text")
    )
    doc_labels = (
        valid_labels.groupBy("key")
        .agg(F.max("label").alias("label"))
        .join(texts.select("key").distinct(), "key")
    )
    doc_labels = materialise(doc_labels)
    class_counts = dict(doc_labels.groupBy("label").count().collect())

    clean, toxic = (
        doc_labels.where(F.col("label") == c)
        .orderBy(F.xxhash64("key"))
        .limit(max_documents)
        for c in (0, 1)
    )
    examples = (
        texts.join(F.broadcast(clean.union(toxic)), "key")
        .select("text", "label")
        .dropna()
        .distinct()
    )
    sample = (
        _sample_within_limits(examples, max_documents, max_bytes)
        .toArrow()
        .sort_by("draw")
    )

    is_toxic = sample["label"].to_numpy() == 1
    sample_weights = (
        np.where(is_toxic, class_counts.get(1, 0), class_counts.get(0, 0))
        / np.bincount(is_toxic)[is_toxic.astype(int)]
    )
    return fit(
        sample["text"].combine_chunks(),
        is_toxic,
        sample_weights * len(sample) / max(sample_weights.sum(), 1),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 at or above ``threshold``) and the ``offending`` sentences of each full text.

    A sentence is offending if it would reach the threshold on its own; ``start`` and ``end`` are zero-based character
    offsets. Null and empty texts get the leak score, the rate of toxic documents that no word explains. Duplicate rows
    get the same score, and existing output columns are overwritten. The threshold is inclusive. Empty input returns no
    rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_chunks(
        docs,
        text,
        RESULT_SCHEMA,
        lambda texts: broadcast_model.value.judge(texts, threshold),
    )


def fit(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> ToxicityModel:
    """Maximise the weighted, L1-penalised noisy-or likelihood of the labels using projected Adam.

    Each step applies dropout to the sentences of toxic texts. Otherwise one known toxic term would explain a text's
    label, and the other terms in it would never be learned.
    """
    features = _select_features(texts, is_toxic)
    feature_idx, sentence_idx, text_idx = _find_feature_occurrences(texts, features)
    # The last parameter is the logarithm of the leak.
    parameters = np.append(np.zeros(len(features)), np.log(0.05))
    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    rng = np.random.default_rng(0)

    def compute_text_gradients(leak: float, hazards: np.ndarray) -> np.ndarray:
        total_hazard = leak + np.bincount(text_idx, hazards, len(texts))
        return sample_weights * np.where(
            is_toxic, np.exp(-total_hazard) / np.expm1(-total_hazard), 1
        )

    for step in range(1, _STEPS + 1):
        leak = np.exp(parameters[-1])
        weight_sums = np.bincount(sentence_idx, parameters[feature_idx], len(text_idx))
        hazards, is_dropped = (
            _hazard(weight_sums),
            rng.random(len(text_idx)) < _DROPOUT * is_toxic[text_idx],
        )
        dropout_scale = np.where(is_dropped, _FAINT, 1)
        sentence_grads = (
            dropout_scale
            * compute_text_gradients(leak, hazards * dropout_scale)[text_idx]
            / (1 + np.exp(-SENTENCE_BIAS - weight_sums))
        )
        feature_grads = (
            np.bincount(feature_idx, sentence_grads[sentence_idx], len(features))
            + _SPARSITY
        )
        # The prior on the leak is equivalent to pseudo-counts of 0.5 toxic and 10 clean documents.
        gradient = np.append(
            feature_grads,
            leak * (compute_text_gradients(leak, hazards).sum() + 10) - 0.5,
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.1 * (gradient**2 - variance)
        parameters -= (
            _LEARNING_RATE
            * min(1, 2 - 2 * step / _STEPS)
            * momentum
            / (np.sqrt(variance) + 1e-9)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    has_weight = parameters[:-1] > 0.01
    return ToxicityModel(
        features[has_weight], parameters[:-1][has_weight], float(np.exp(parameters[-1]))
    )


def _sample_within_limits(
    examples: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Take the first examples of each class in hash order, up to ``max_documents`` and ``max_bytes`` per class."""
    hashed = examples.withColumns(
        {"draw": F.xxhash64("text", "label"), "size": F.octet_length("text")}
    )
    hashed = materialise(hashed.where(F.col("size") <= max_bytes))
    in_sample = F.lit(False)
    for label in (0, 1):
        candidates = (
            hashed.where(F.col("label") == label)
            .select("draw", "size")
            .orderBy("draw")
            .take(max_documents)
        )
        if num_sampled := np.searchsorted(
            np.cumsum([size for _, size in candidates]), max_bytes, side="right"
        ):
            in_sample |= (F.col("label") == label) & (
                F.col("draw") <= candidates[num_sampled - 1].draw
            )
    return hashed.where(in_sample)


def _select_features(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Select features overrepresented in toxic documents, using a likelihood ratio adjusted for document length."""
    features, toxic_freq, num_toxic_words = _document_frequencies(
        texts.filter(is_toxic)
    )
    clean_features, clean_counts, num_clean_words = _document_frequencies(
        texts.filter(~is_toxic)
    )
    clean_freq = np.append(clean_counts, 0)[
        _lookup_feature_indices(clean_features, features)
    ]
    # Document frequency scales with word count for rare features, and with document count for common ones.
    expected = max(
        (num_toxic_words + 1) / (num_toxic_words + num_clean_words + 2),
        (is_toxic.sum() + 1) / (len(is_toxic) + 2),
    )
    observed = toxic_freq / (toxic_freq + clean_freq)
    log_ratio = toxic_freq * np.log(observed / expected) + clean_freq * np.log(
        np.maximum(1 - observed, 1e-12) / (1 - expected)
    )
    scores = np.where(observed > expected, log_ratio, 0)
    top_idx = np.argsort(-scores, kind="stable")[:MAX_FEATURES]
    return np.sort(features[top_idx[scores[top_idx] >= _MIN_EVIDENCE]])


def _document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the sorted feature hashes, their document frequencies, and the total word count."""
    features = np.zeros(0, np.uint64)
    counts = np.zeros(0)
    num_words = 0
    for words in map(TokenizedTexts, iter_chunks(texts, CHUNK_BYTES)):
        hashes, hash_idx = np.unique(
            _hash_features(words.vocabulary), return_inverse=True
        )
        distinct_per_text = distinct(
            words.text_numbers[:, None] << 32 | hash_idx[words.codes]
        ) % (1 << 32)
        features, merged_idx = np.unique(
            np.concatenate([features, hashes]), return_inverse=True
        )
        counts = np.bincount(
            merged_idx, np.concatenate([counts, np.bincount(distinct_per_text)])
        )
        num_words += len(words)
    return features, counts, num_words


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature and sentence index of each occurrence, and the text index of each sentence with a feature."""
    occurrences = [np.zeros((3, 0), np.int64)]
    text_offset = 0
    word_offset = 0
    for words in map(TokenizedTexts, iter_chunks(texts, CHUNK_BYTES)):
        word_features = _lookup_feature_indices(
            features, _hash_features(words.vocabulary)
        )[words.codes]
        bounds = _sentence_bounds(words)
        word_idx, feature_type = np.nonzero(
            (word_features >= 0)
            & np.repeat(_first_occurrence_mask(words, bounds), np.diff(bounds))[:, None]
        )
        sentence_id = np.searchsorted(bounds, word_idx, side="right") + word_offset
        occurrences.append(
            np.stack(
                [
                    word_features[word_idx, feature_type],
                    sentence_id,
                    words.text_numbers[word_idx] + text_offset,
                ]
            )
        )
        text_offset = text_offset + len(words.counts)
        word_offset = word_offset + len(words)
    feature_idx, sentence_ids, text_idx = np.hstack(occurrences)
    _, first_idx, sentence_idx = np.unique(
        sentence_ids, return_index=True, return_inverse=True
    )
    return feature_idx, sentence_idx, text_idx[first_idx]


def _sentence_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    sentence_starts = np.searchsorted(
        words.starts, np.flatnonzero(_ENDS_SENTENCE[words.data])
    )
    return distinct(np.concatenate([words.bounds, sentence_starts]))


def _first_occurrence_mask(
    words: TokenizedTexts, sentence_bounds: np.ndarray
) -> np.ndarray:
    """Return a mask that is False for each sentence with the same words as an earlier sentence in its text."""
    word_hashes = mix64(((words.text_numbers + 1) << 32 | words.codes).view(np.uint64))
    is_first = np.zeros(len(sentence_bounds) - 1, bool)
    is_first[
        np.unique(
            np.add.reduceat(word_hashes, sentence_bounds[:-1]), return_index=True
        )[1]
    ] = True
    return is_first


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of feature hashes per word. A stem longer than the word is 0, which never gets a weight."""
    lengths = pc.binary_length(vocabulary).to_numpy()
    columns = [hash_values(vocabulary)]
    for size in STEM_BYTES:
        stems = pc.binary_slice(vocabulary, 0, size).dictionary_encode()
        columns.append(
            mix64(hash_values(stems.dictionary))[stems.indices.to_numpy()]
            * (lengths >= size)
        )
    return np.stack(columns, axis=1)


def _lookup_feature_indices(
    known_features: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return np.where(features != 0, find_sorted(known_features, features), -1)


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for each sentence, which turns the noisy-or into a sum."""
    return np.logaddexp(0, SENTENCE_BIAS + weight_sums) - np.logaddexp(0, SENTENCE_BIAS)
