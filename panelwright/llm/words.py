"""Word tokenization and n-gram hashing for batches of texts.

A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. This rule can be
applied directly to UTF-8 bytes and is locale-independent.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from panelwright.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    offsets_to_row_indices,
    mix64,
)

# Maps word bytes to lowercase and all other bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value that is stable across processes."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


class TokenizedTexts:
    """A batch of texts tokenized into one flat sequence of words. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``bounds[t]:bounds[t + 1]`` and bytes
    ``byte_bounds[t]:byte_bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = to_byte_buffer(texts)
        self._folded = np.frombuffer(
            self.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        is_word_byte = self._folded != 0
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        word_bytes = np.frombuffer(
            self._folded.tobytes().translate(None, b"\0"), np.uint8
        )
        return to_binary_array(
            word_bytes, sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as binary values."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_row_indices(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_values(self.vocabulary)[self.codes]

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a rolling hash of the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for step in range(1, ngram_size):
            extended = ngram_hashes[:-step] * GOLDEN_GAMMA + self.hashes[step:]
            np.copyto(
                ngram_hashes[:-step], extended, where=self.remaining[:-step] > step
            )
        return mix64(ngram_hashes)

    def windows(self, ngram_size: int) -> np.ndarray:
        """Return the start index of each n-gram. A non-empty text shorter than ``ngram_size`` counts as one n-gram."""
        is_start = self.remaining >= ngram_size
        is_start[self.bounds[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start)

    def characters_before(
        self, offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to zero-based character offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.byte_bounds[text_indices]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )
