"""Text chunking and caching, so expensive work runs once per distinct word, not per occurrence.

Texts are split into chunks, typically a word with its leading space. Boundaries never fall inside a
run of letters or a pre-token of the standard byte-level split pattern, and that pattern produces
the same pre-tokens for a chunk in isolation as it does within the full text.
"""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.batches import BATCH_BYTES, as_binary_array, get_bytes_and_offsets

# Larger batches deduplicate better, but chunking uses about 10x the batch size in memory.
CHUNKED_BATCH_BYTES = BATCH_BYTES
CHUNK_CACHE_BYTES = 32 * 1024**2


class Chunks(NamedTuple):
    """Dictionary-encoded chunks for a batch of texts.

    ``codes[offsets[t]:offsets[t + 1]]`` holds the indices into ``distinct`` for text ``t``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_into_chunks(texts: pa.Array, protected_strings: Iterable[str] = ()) -> Chunks:
    """Split non-null texts into chunks, keeping occurrences of ``protected_strings`` intact."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _word_boundary_mask(data)
    for string in protected_strings:
        for match in re.finditer(re.escape(string.encode()), data):
            is_boundary[match.start() + 1 : match.end()] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = as_binary_array(data, boundaries).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string())
    return Chunks(
        distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def as_single_chunks(texts: pa.Array) -> Chunks:
    """Dictionary-encode non-null texts, treating each text as a single chunk."""
    encoded = texts.cast(pa.string()).dictionary_encode()
    return Chunks(
        encoded.dictionary, encoded.indices.to_numpy(), np.arange(len(texts) + 1)
    )


class ChunkCache:
    """Size-bounded cache for a function that maps an array of distinct chunks to their values.

    When the cache exceeds ``max_bytes``, it evicts all chunks except those from the latest call.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        max_bytes: int = CHUNK_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.string())
        self._values = compute(self._chunks)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        values = self._values.take(cache_indices)
        if self._chunks.nbytes + self._values.nbytes > self._max_bytes:
            self._chunks, self._values = chunks, values
        return values


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the chunk boundaries between adjacent UTF-8 bytes.

    A boundary falls between an ASCII letter and a following ASCII non-letter, and before a space or
    line feed that follows a character known not to be whitespace.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    ends_non_whitespace = (data > 0x20) & (data < 0x7F)
    # Non-ASCII whitespace always has a lead byte of C2, E1, E2 or E3.
    ends_non_whitespace[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    ends_non_whitespace[2:] |= (data[:-2] == 0xE0) | (data[:-2] > 0xE3)
    next_bytes = data[1:]
    before_space = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    ends_letter_run = is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
    return ends_letter_run | (ends_non_whitespace[:-1] & before_space)
