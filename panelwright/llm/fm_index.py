"""A word-level FM-index over one shard of documents, with vectorised phrase search.

The index stores the Burrows-Wheeler transform (BWT) in a wavelet tree, along with a sampled suffix array.
"""

import numpy as np

from panelwright.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask

_END_MARKER = 0


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, a stable partition with zeros before ones."""
        ones = self.ones_before(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """Rank queries over an integer sequence. Nodes at each level share one bit vector, as in a wavelet matrix."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(1 << len(self._levels), np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the given position. Every symbol must occur in the sequence."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(positions, symbols >> level & 1)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bit_vector in enumerate(self._levels):
            bits = bit_vector[positions]
            symbols |= bits.astype(np.int64) << level
            positions = bit_vector.descend(positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """A phrase index over texts given as word codes and offsets (``bounds``). Matches never cross text boundaries."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, sample_every: int = 16):
        text = np.insert(codes + 1, bounds[1:], _END_MARKER)
        self._text_ends = bounds[1:] + np.arange(len(bounds) - 1)
        suffix_array = _build_suffix_array(text, self._text_ends)
        bwt = text[suffix_array - 1]
        self._tree = WaveletTree(bwt)
        self._first_rows = sizes_to_offsets(np.bincount(text))
        # Also sample the start of every text, so LF-mapping never crosses a text boundary.
        is_sampled = (suffix_array % sample_every == 0) | (bwt == _END_MARKER)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``codes[start:start + size]``, returning its first row and row count.

        The code -1 represents an out-of-vocabulary word.
        """
        ranges = np.repeat([[0], [self._first_rows[-1]]], len(starts), axis=1)
        active = np.arange(len(starts))
        for num_matched in range(sizes.max(initial=0)):
            active = active[
                (sizes[active] > num_matched) & (ranges[0, active] < ranges[1, active])
            ]
            symbols = codes[starts[active] + sizes[active] - 1 - num_matched] + 1
            ranges[:, active[symbols == _END_MARKER]] = 0
            active = active[symbols != _END_MARKER]
            symbols = symbols[symbols != _END_MARKER]
            ranges[:, active] = self._first_rows[symbols] + self._tree.rank(
                symbols, ranges[:, active]
            )
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, first_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the word position of every row in the ranges by following the LF-mapping to a sampled suffix."""
        rows = concat_ranges(first_rows, counts)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            symbols, ranks = self._tree.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions - np.searchsorted(self._text_ends, positions)


def _build_suffix_array(text: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    End markers sort by position, so no comparison runs past the end of a text.
    """
    ranks = text.astype(np.int64) + len(text_ends)
    ranks[text_ends] = np.arange(len(text_ends))
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_len = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_len, mode="clip")
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_len = 2 * prefix_len
    return suffix_array
