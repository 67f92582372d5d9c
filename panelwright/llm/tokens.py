"""Encode full texts to exactly the same token ids as the ``tokenizers`` library, at a fraction of the cost.

A byte-level BPE pre-tokenizes text with a fixed regex and never merges across the splits. Splitting a batch where that
regex is guaranteed to split produces short chunks, most of which repeat, so each distinct chunk is encoded once. Other
tokenizer types receive unsplit texts.
"""

import json
import os
import re
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelwright.llm.arrays import to_binary_array, to_byte_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 20 << 20
_LONGEST_REMEMBERED = 40
_SPACE, _NEWLINE = b" \n"
# UTF-8 lead byte of the Latin-1 letters, and the continuation bytes of the two non-letter symbols that share it.
_LATIN_LEAD, _SIGN_TAILS = 0xC3, (0x97, 0xB7)
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[^\x97\xb7])+")
# A byte-level vocabulary maps printable bytes to themselves, and the rest to consecutive code points from U+0100.
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + n
    for n, byte in enumerate(
        b for b in range(256) if not chr(b).isprintable() or b == _SPACE
    )
}


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition from ``path``, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Encodes texts without adding special tokens, and keeps a bounded cache of encoded chunks between calls."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["model"].get("dropout")
            )
        )
        self._added = "|".join(
            rf"\Q{token['content']}\E" for token in config["added_tokens"]
        )
        self._has_added_words = any(
            token["content"].strip().isalpha() for token in config["added_tokens"]
        )
        self._known_chunks = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. A null text has no tokens."""
        data, bounds = to_byte_buffer(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if self._is_byte_level:
            split_mask[:-1] = _safe_split_mask(data)
            if self._added:
                # Added tokens are matched before pre-tokenization, so a text that contains one is not split.
                has_added_token = pc.match_substring_regex(
                    texts, self._added
                ).fill_null(False)
                split_mask[:-1] &= ~np.repeat(
                    has_added_token.to_numpy(zero_copy_only=False), np.diff(bounds)
                )
            # Drop splits next to text boundaries, where the surrounding bytes belong to different texts.
            split_mask[np.clip([bounds - 1, bounds + 1], 0, len(data))] = False
        split_mask[bounds] = True
        split_offsets = np.flatnonzero(split_mask)
        chunks = to_binary_array(data, split_offsets).dictionary_encode()
        packed, chunk_bounds = to_byte_buffer(
            self._recall_or_encode(chunks.dictionary).take(chunks.indices)
        )
        return (
            packed.view(TOKEN_ID_DTYPE),
            chunk_bounds[np.searchsorted(split_offsets, bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _recall_or_encode(self, chunks: pa.Array) -> pa.Array:
        """Return packed ids for distinct chunks. Caching in two Arrow arrays takes a quarter of a dict's memory."""
        chunk_indices = pc.index_in(self._known_chunks, chunks)
        cache_hits = chunk_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(chunks)), cache_hits)
        new_chunks = chunks.take(cache_misses)
        new_ids = pa.array(
            map(self._encode_chunk, new_chunks.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        ids = pa.concat_arrays(
            [self._known_ids.filter(chunk_indices.is_valid()), new_ids]
        )
        if self._known_chunks.nbytes + self._known_ids.nbytes < _REMEMBERED_BYTES:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_chunks), _LONGEST_REMEMBERED
            )
            self._known_chunks = pa.concat_arrays(
                [self._known_chunks, new_chunks.filter(is_cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_cacheable)]
            )
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if (
            self._is_byte_level
            and _PLAIN_WORD.fullmatch(chunk)
            and not self._has_added_words
        ):
            ids = [
                token.id
                for token in self._model.tokenize(
                    chunk.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
            ]
        else:
            ids = self._tokenizer.encode(
                chunk.decode(errors="replace"), add_special_tokens=False
            ).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex always splits, regardless of the wider context.

    These are a space before a visible character, an ASCII non-letter after a letter, and a visible character after a
    single newline. Trailing whitespace in a chunk is then matched the same way as in the full text.
    """
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    is_visible = (padded - 0x21 < 0x5E) | (padded == _LATIN_LEAD)
    is_letter = (padded | 0x20) - ord("a") < 26
    follows_letter = is_letter[1:-2] | (padded[:-3] == _LATIN_LEAD) & ~np.isin(
        padded[1:-2], _SIGN_TAILS, kind="sort"
    )
    before_word = (data == _SPACE) & is_visible[3:]
    after_word = follows_letter & (data < 0x80) & ~is_letter[2:-1]
    after_newline = is_visible[:-3] & (padded[1:-2] == _NEWLINE) & is_visible[2:-1]
    return before_word | after_word | after_newline
