"""Vectorized, case-insensitive hashing of words and word n-grams over batches of text."""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from ledgerlake.llm.batches import lengths_to_offsets, get_list_indices

# Word splitting uses about 30 times as much memory as the input text.
WORDS_BATCH_BYTES = 768 * 1024

# Odd multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

Normalizer = Callable[[np.ndarray], np.ndarray]


class Words(NamedTuple):
    """Word boundaries and hashes for a batch of texts.

    Text ``t`` begins at ``codes[origins[t]]`` and contains words ``offsets[t]:offsets[t + 1]``.
    Word ``w`` is ``codes[starts[w]:ends[w]]``.
    """

    codes: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def between_spaces(codes: np.ndarray) -> np.ndarray:
    """Lowercase code points and map whitespace to 0."""
    return _character_tables().visible.take(codes)


def normalize_alphanumeric(codes: np.ndarray) -> np.ndarray:
    """Keep letters, marks and digits, lowercased, and map all other code points to 0."""
    return _character_tables().alphanumeric.take(codes)


def is_capital(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that differ from their lowercase form."""
    return _character_tables().lower.take(codes) != codes


def split_words(texts: Sequence[str], normalizer: Normalizer = between_spaces) -> Words:
    """Split texts into hashed words, delimited by code points that ``normalizer`` maps to 0."""
    codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    normalized = normalizer(codes)
    is_word_char = normalized != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    # Polynomial hash over all code points; inverse powers make each word's hash position-independent.
    powers, inverse_powers = _hash_power_tables(
        max(len(codes), WORDS_BATCH_BYTES).bit_length()
    )
    hashes = mix64(
        np.add.reduceat(normalized * powers[: len(codes)], starts)
        * inverse_powers[starts]
    )
    return Words(
        codes, text_starts, np.searchsorted(starts, text_starts), starts, ends, hashes
    )


class Windows(NamedTuple):
    """Per-word window hash, text index, position in the text and words remaining (inclusive)."""

    hashes: np.ndarray
    texts: np.ndarray
    positions: np.ndarray
    remaining: np.ndarray


def hash_word_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> Windows:
    """Hash each sliding window of ``width`` words. Windows are truncated at the end of a text."""
    lengths = np.diff(offsets)
    text_indices, positions = get_list_indices(lengths)
    padded_indices = np.arange(len(hashes)) + text_indices * width
    size = len(hashes) + len(lengths) * width
    padded_hashes = np.zeros(size + width, np.uint64)
    window_hashes = np.zeros(size, np.uint64)
    padded_hashes[padded_indices] = hashes
    for shift in range(width):
        window_hashes *= _MIX_MULTIPLIERS[0]
        window_hashes += padded_hashes[shift : shift + size]
    return Windows(
        mix64(window_hashes[padded_indices]),
        text_indices,
        positions,
        lengths[text_indices] - positions,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection where each bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class _CharacterTables(NamedTuple):
    lower: np.ndarray
    visible: np.ndarray
    alphanumeric: np.ndarray


@cache
def _character_tables() -> _CharacterTables:
    lower = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = lower.copy().view("<U1")
    for code in np.flatnonzero(np.char.istitle(characters)).tolist():
        lower[code] = ord(chr(code).lower()[0])
    is_word_char = np.char.isalnum(characters)
    is_word_char[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = True
    return _CharacterTables(
        lower, lower * ~np.char.isspace(characters), lower * is_word_char
    )


@lru_cache(maxsize=1)
def _hash_power_tables(n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.full(2**n_bits, base, np.uint64).cumprod() for base in bases)
