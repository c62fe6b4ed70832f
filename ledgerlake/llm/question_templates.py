"""Convert texts to templates by replacing numbers, names and units with typed slots."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from ledgerlake.llm.words import (
    Words,
    is_capital,
    normalize_alphanumeric,
    mix64,
    split_words,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
# Units of length, mass, volume, time, currency, etc. Plurals ending in "s" also match.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee peso
    degree watt volt joule newton calorie acre hectare""".split()
# Unit abbreviations and units without a regular plural.
UNIT_SYMBOLS = """
    mm cm m km inch inches ft foot feet yd mi mph kph mg g kg oz lb lbs ml l gal ms sec min mins h
    hr hrs usd eur gbp yen percent celsius fahrenheit""".split()
# English words that often start a sentence and must not be classified as names.
COMMON_WORDS = """
    a after all also an and any are as assume at be because before both but by calculate can compute
    consider determine did do does during each every explain find for from given had has have he her
    his how i if in is it its let my no not now of on or our she since so solve some suppose that
    the their then there these they this those to was we were what when where which while who why
    will with would you your""".split()

_PLACEHOLDER_HASHES = mix64(np.arange(4, dtype=np.uint64))


class Tokens(NamedTuple):
    """Flattened tokens for a batch; text ``t`` has tokens ``offsets[t]:offsets[t + 1]``.

    For a slot, ``hashes`` holds its type's placeholder and ``values`` holds a hash of its words.
    A literal's value is 0. Token ``i`` spans the words ``word_bounds[i]:word_bounds[i + 1]``,
    indexed across all texts.
    """

    hashes: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    word_bounds: np.ndarray


def tokenize_literal_and_template(texts: Sequence[str]) -> tuple[Tokens, Tokens]:
    """Return literal and template tokens for the texts. Both ignore case and punctuation.

    A number starts with a digit or is a number word. A name is capitalised, not all uppercase and
    not a common word. Adjacent words of one type share a slot, like "Mary Ann" or "twenty-five".
    """
    words = split_words(texts, _normalize_keeping_number_separators)
    n_words = len(words.hashes)
    literal_tokens = Tokens(
        words.hashes,
        np.zeros(n_words, np.uint64),
        words.offsets,
        np.arange(n_words + 1),
    )

    kinds = _classify_words(words)
    is_token_start = np.ones(n_words + 1, bool)
    has_gap = words.starts[1:] - words.ends[:-1] > 1
    is_token_start[1:-1] = (kinds[1:] == LITERAL) | (kinds[1:] != kinds[:-1]) | has_gap
    is_token_start[words.offsets] = True
    bounds = np.flatnonzero(is_token_start)
    kinds = kinds[bounds[:-1]]
    hash_sums = np.add.reduceat(words.hashes, bounds[:-1])
    is_slot = kinds != LITERAL
    hashes = np.where(is_slot, _PLACEHOLDER_HASHES[kinds], hash_sums)
    return literal_tokens, Tokens(
        hashes, hash_sums * is_slot, np.searchsorted(bounds, words.offsets), bounds
    )


def _normalize_keeping_number_separators(codes: np.ndarray) -> np.ndarray:
    """Normalize to letters and digits, keeping separators in numbers like 1,200.50, 3/4, 10:30."""
    normalized = normalize_alphanumeric(codes)
    digit_indices = np.flatnonzero(_is_digit(codes))
    separator_indices = digit_indices[:-1][np.diff(digit_indices) == 2] + 1
    separator_indices = separator_indices[
        np.isin(codes[separator_indices], [ord(separator) for separator in ",./:"])
    ]
    normalized[separator_indices] = codes[separator_indices]
    return normalized


def _is_digit(codes: np.ndarray) -> np.ndarray:
    return codes - np.uint32(ord("0")) < 10


def _classify_words(words: Words) -> np.ndarray:
    first_codes = words.codes[words.starts]
    last_codes = words.codes[words.ends - 1]
    kinds = np.where(
        is_capital(first_codes) & ~is_capital(last_codes),
        np.uint8(NAME),
        np.uint8(LITERAL),
    )
    kinds[_is_digit(first_codes)] = NUMBER
    lookup = _word_kind_lookup()
    lookup_indices = lookup.index.get_indexer(words.hashes)
    kinds[lookup_indices >= 0] = lookup.to_numpy()[lookup_indices[lookup_indices >= 0]]
    return kinds


@cache
def _word_kind_lookup() -> pd.Series:
    units = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS]
    kinds = {
        **dict.fromkeys(COMMON_WORDS, LITERAL),
        **dict.fromkeys(NUMBER_WORDS, NUMBER),
        **dict.fromkeys(units, UNIT),
    }
    return pd.Series(list(kinds.values()), split_words(list(kinds)).hashes, np.uint8)
