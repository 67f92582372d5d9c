"""Weighted shingles, their probability Jaccard similarity, and the ProbMinHash signatures that estimate it.

The probability Jaccard similarity (Moulton and Jiang, 2018) is a scale-invariant extension of the Jaccard index to
weighted sets. For equal weights it reduces to the Jaccard index. A shingle's weight is ``1 + ln(count)``, so repeated
lines affect the similarity without dominating it.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from panelwright.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    offsets_to_row_indices,
    mix64,
    run_start_mask,
)
from panelwright.llm.words import TokenizedTexts

# A register stores its earliest arrival time as a double, with the low bits reserved for the shingle ID.
_SHINGLE_ID_MASK = np.uint64((1 << 24) - 1)
_INFINITY_BITS = np.float64(np.inf).view(np.uint64)
_ARRIVAL_BATCH_SIZE = 1 << 15
_SHARED_SHINGLE_BATCH_SIZE = 2048


class Shingles(NamedTuple):
    """Sorted distinct shingle hashes for each text in a batch, with their occurrence counts and per-text offsets."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, size: int) -> "Shingles":
        """A text with fewer than ``size`` words is one shingle, and a text without words has none."""
        starts = words.windows(size)
        hashes = words.run_hashes(size)[starts]
        offsets = np.searchsorted(starts, words.bounds)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        run_starts = np.flatnonzero(
            run_start_mask(hashes, offsets_to_row_indices(offsets))
        )
        return cls(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            np.searchsorted(run_starts, offsets),
        )

    def weighted(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's shingle hashes and their weights, normalised to sum to 1."""
        text_slice = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        weights = 1 + np.log(self.counts[text_slice], dtype=np.float64)
        return self.hashes[text_slice], weights / weights.sum()


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute ``size`` registers per text. Two texts match in a register with probability equal to their similarity.

    Every shingle seeds a Poisson process whose rate is its weight, and each arrival goes to a random register, which
    keeps the earliest (Ertl, 2020). A shingle stops as soon as its next arrival would be later than all registers of
    its text. Most of a long text's shingles stop after one, so the cost is about ``n + size * ln(size)`` per text.
    """
    registers = np.full((len(shingles.bounds) - 1, size), _INFINITY_BITS)
    seeds, text_idx, mean_gaps = (
        shingles.hashes,
        offsets_to_row_indices(shingles.bounds),
        1 / (1 + np.log(shingles.counts)),
    )
    last_times, n_arrivals = np.zeros(len(seeds)), 0
    while len(seeds):
        # Short texts need many arrivals per shingle, so draw progressively more per iteration.
        n_draws = 1 + n_arrivals // 4
        steps = (
            np.arange(n_arrivals + 1, n_arrivals + n_draws + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        batch_size = max(1, _ARRIVAL_BATCH_SIZE // n_draws)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(seeds), batch_size)
        ):
            draws = mix64(seeds[batch] + steps)
            gaps = (
                np.log(((draws >> 32).view(np.int64) + 0.5) / 2**32) * -mean_gaps[batch]
            )
            times = last_times[batch] + (gaps.cumsum(axis=0) if n_draws > 1 else gaps)
            register_idx = text_idx[batch] * size + (
                (draws & 0xFFFFFFFF).view(np.int64) * size >> 32
            )
            packed_values = (
                times.view(np.uint64) & ~_SHINGLE_ID_MASK
                | seeds[batch] & _SHINGLE_ID_MASK
            )
            np.minimum.at(
                registers.ravel(), register_idx.ravel(), packed_values.ravel()
            )
            last_times[batch] = times[-1]
        active = np.flatnonzero(
            last_times.view(np.uint64)
            <= (registers.max(axis=1) | _SHINGLE_ID_MASK)[text_idx]
        )
        seeds, text_idx, mean_gaps, last_times = (
            seeds[active],
            text_idx[active],
            mean_gaps[active],
            last_times[active],
        )
        n_arrivals += n_draws
    return registers & _SHINGLE_ID_MASK


def compute_band_keys(registers: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of each signature. Different bands have different keys."""
    salted_hashes = mix64(
        registers + np.arange(1, registers.shape[1] + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted_hashes.reshape(len(registers), n_bands, -1).sum(axis=2).view(np.int64)


def similarity(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two weighted shingle sets.

    This is the sum, over shared shingles ``i``, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. When sorted by ``x / y``,
    the shingles before ``i`` contribute their ``y`` and the rest their ``x``.
    """
    (x_hashes, x), (y_hashes, y) = left, right
    y_idx = np.minimum(np.searchsorted(y_hashes, x_hashes), len(y) - 1)
    is_shared = y_hashes[y_idx] == x_hashes
    x, y = x[is_shared], y[y_idx[is_shared]]
    sort_idx = np.argsort(x / y)
    x, y = x[sort_idx], y[sort_idx]
    return float(
        np.sum(1 / ((1 - x.cumsum() + x) / x + (1 - y.sum() + y.cumsum() - y) / y))
    )


def similarity_upper_bounds(
    rows: Sequence[tuple], columns: Sequence[tuple]
) -> np.ndarray:
    """Return an upper bound on the similarity of each (row, column) pair of weighted texts, exact for equal weights.

    If the shared shingles have total weight ``a`` in one text and ``b`` in the other, the bound is
    ``1 / (1 / a + 1 / b - 1)``. Both totals come from matrix products over the shingles that occur on both sides.
    """
    texts = [*rows, *columns]
    hashes, weights = (np.concatenate(arrays) for arrays in zip(*texts, strict=True))
    sort_idx = np.argsort(hashes)
    text_idx = offsets_to_row_indices(
        sizes_to_offsets([len(text_hashes) for text_hashes, _ in texts])
    )[sort_idx]
    weights = weights[sort_idx]
    shingle_idx = run_start_mask(hashes[sort_idx]).cumsum() - 1
    row_counts = np.bincount(shingle_idx, text_idx < len(rows))
    total_counts = np.bincount(shingle_idx)
    is_shared = (row_counts > 0) & (row_counts < total_counts)
    mask = is_shared[shingle_idx]
    text_idx = text_idx[mask]
    weights = weights[mask]
    shingle_idx = (is_shared.cumsum() - 1)[shingle_idx[mask]]

    a, b = np.zeros((2, len(rows), len(columns)))
    for start in range(0, is_shared.sum(), _SHARED_SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(shingle_idx, [start, start + _SHARED_SHINGLE_BATCH_SIZE])
        )
        dense = np.zeros((len(texts), shingle_idx[batch][-1] - start + 1), np.float32)
        dense[text_idx[batch], shingle_idx[batch] - start] = weights[batch]
        x, y = dense[: len(rows)], dense[len(rows) :]
        a += x @ np.sign(y).T
        b += np.sign(x) @ y.T
    # Add a margin for rounding error in the single-precision sums.
    return a * b / np.maximum(a + b - a * b, 1e-12) + 1e-3
