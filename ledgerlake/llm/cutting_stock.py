"""Column generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each length are packed into one sequence. A linear program
(LP) chooses how often to use each pattern so that all pieces fit in the fewest sequences. The size
of the LP depends only on the capacity, not on the number of pieces.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

MAX_PRICINGS = 80

_STEPS_PER_PRICING = 300
# Balances primal (usage) against dual (price) step sizes. Scaled by the mean demand per length.
_PRIMAL_WEIGHT = 10
# Unused patterns are pruned when their total dual price falls below this fraction of a sequence.
_MIN_PATTERN_VALUE = 0.999

Pieces = tuple[tuple[int, int], ...]


class Pattern(NamedTuple):
    """Packing pattern with ``pieces[length]`` pieces of each length, used ``n_sequences`` times."""

    pieces: dict[int, int]
    n_sequences: float

    @property
    def n_tokens(self) -> int:
        """Number of tokens per sequence, excluding padding."""
        return sum(length * n for length, n in self.pieces.items())


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, tolerance: float
) -> list[Pattern]:
    """Return patterns with integer counts that pack exactly the pieces in ``histogram``.

    The LP solution is rounded down, then rounded up where enough pieces remain, largest fractional
    part first. The few leftover pieces are packed longest first.
    """
    relaxed = solve_lp_relaxation(histogram, capacity, tolerance)
    remaining = dict(histogram)
    planned = []
    for pieces, usage in relaxed:
        planned += _apply_pattern(remaining, pieces, math.floor(usage))
    for pieces, usage in sorted(
        relaxed, key=lambda pattern: -(pattern.n_sequences % 1)
    ):
        if usage % 1 >= 0.5 and all(
            remaining[length] >= n for length, n in pieces.items()
        ):
            planned += _apply_pattern(remaining, pieces, 1)
    return planned + _pack_longest_first(remaining, capacity)


def split_patterns_by_padding(
    patterns: list[Pattern], capacity: int, max_padding: float
) -> tuple[list[Pattern], list[Pattern]]:
    """Split patterns into those within the padding budget, fullest first, and the remainder.

    The budget is ``max_padding`` times the total token count. If the remainder's total padding is
    less than one sequence, all patterns are kept in their original order.
    """
    budget = max_padding * sum(
        pattern.n_tokens * pattern.n_sequences for pattern in patterns
    )
    fullest_first = sorted(patterns, key=lambda pattern: -pattern.n_tokens)
    paddings = [
        (capacity - pattern.n_tokens) * pattern.n_sequences for pattern in fullest_first
    ]
    n_within_budget = bisect_right(list(accumulate(paddings)), budget)
    if sum(paddings[n_within_budget:]) < capacity:
        return patterns, []
    return fullest_first[:n_within_budget], fullest_first[n_within_budget:]


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int, tolerance: float
) -> list[Pattern]:
    """Return near-optimal patterns with fractional counts that cover the demand in ``histogram``.

    Starts from a greedy solution and generates columns until the relative optimality gap is within
    ``tolerance``. After ``MAX_PRICINGS`` pricing rounds, returns the best solution found.
    """
    if any(n and not 1 <= length <= capacity for length, n in histogram.items()):
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long.")
    if not (best := _pack_longest_first(histogram, capacity)):
        return []
    demand = np.array(
        [histogram.get(length, 0) for length in range(capacity + 1)], float
    )
    master_lp = _MasterProgram(demand, best)
    lower_bound = demand @ master_lp.prices
    for _ in range(MAX_PRICINGS):
        master_lp.improve()
        best = min(best, master_lp.solution(), key=_count_sequences)
        max_value, columns = _price_columns(demand, master_lp.prices)
        # Scaling prices so no pattern's value exceeds 1 makes them dual feasible, giving a bound.
        lower_bound = max(lower_bound, demand @ master_lp.prices / max(max_value, 1))
        if _count_sequences(best) <= lower_bound * (1 + tolerance + 1e-12):
            break
        master_lp.exchange_columns(columns)
    return best


class _MasterProgram:
    """Restricted master LP over the patterns generated so far, with a dual price per length.

    Solved with a primal-dual method (Pock and Chambolle, ICCV 2011), which needs no basis matrix.
    With a thousand lengths, the basis is too ill-conditioned for simplex in double precision.
    """

    def __init__(self, demand: np.ndarray, start: list[Pattern]) -> None:
        self._demand, self._usage = demand, Counter()
        for pieces, usage in start:
            self._usage[tuple(sorted(pieces.items()))] += usage
        self.prices = np.linspace(0, 1, len(demand))

    def improve(self) -> None:
        """Run one round of primal-dual iterations and store the averaged usage and prices.

        Usage increases for patterns valued above 1, and prices rise for lengths with unmet demand.
        """
        entries = [
            (col, *piece) for col, pieces in enumerate(self._usage) for piece in pieces
        ]
        columns, lengths, counts = np.array(entries).T.copy()
        counts = counts.astype(float)
        size = len(self._demand)
        weight = _PRIMAL_WEIGHT * self._demand[self._demand > 0].mean()
        usage_steps = weight / np.bincount(columns, counts)
        price_steps = 1 / weight / np.maximum(np.bincount(lengths, counts, size), 1)

        usage = np.array(list(self._usage.values()), float)
        prices = self.prices
        usage_sum = np.zeros_like(usage)
        price_sum = np.zeros_like(prices)
        for _ in range(_STEPS_PER_PRICING):
            pattern_values = np.bincount(columns, counts * prices[lengths])
            prev_usage = usage
            usage = np.maximum(usage + usage_steps * (pattern_values - 1), 0)
            supply = np.bincount(
                lengths, counts * (2 * usage - prev_usage)[columns], size
            )
            prices = prices + price_steps * (self._demand - supply)
            usage_sum += usage
            price_sum += prices
        self._usage = dict(zip(self._usage, (usage_sum / _STEPS_PER_PRICING).tolist()))
        self.prices = price_sum / _STEPS_PER_PRICING

    def solution(self) -> list[Pattern]:
        """Return the active patterns, plus single-length patterns to cover any unmet demand."""
        patterns = [
            Pattern(dict(pieces), usage)
            for pieces, usage in self._usage.items()
            if usage
        ]
        unmet_demand = self._demand.tolist()
        capacity = len(self._demand) - 1
        for pieces, usage in patterns:
            for length, n in pieces.items():
                unmet_demand[length] -= n * usage
        return patterns + [
            Pattern({length: capacity // length}, n / (capacity // length))
            for length, n in enumerate(unmet_demand)
            if n > 0
        ]

    def exchange_columns(self, new_columns: list[Pieces]) -> None:
        """Prune unused patterns valued below ``_MIN_PATTERN_VALUE`` and add ``new_columns``."""
        retained_columns = {
            pieces: usage
            for pieces, usage in self._usage.items()
            if usage
            or sum(self.prices[length] * n for length, n in pieces)
            >= _MIN_PATTERN_VALUE
        }
        self._usage = dict.fromkeys(new_columns, 0.0) | retained_columns


def _price_columns(
    demand: np.ndarray, prices: np.ndarray
) -> tuple[float, list[Pieces]]:
    """Solve the pricing subproblem as an unbounded knapsack.

    Returns the maximum pattern value and the improving columns: for each length, the best pattern
    containing it, if that pattern's value exceeds 1.
    """
    lengths = np.flatnonzero(demand)
    capacity = len(demand) - 1
    values = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for space in range(lengths[0], capacity + 1):
        feasible_lengths = lengths[: np.searchsorted(lengths, space, side="right")]
        candidates = prices[feasible_lengths] + values[space - feasible_lengths]
        best = candidates.argmax()
        if candidates[best] > 0:
            values[space], last_length[space] = candidates[best], int(
                feasible_lengths[best]
            )

    def reconstruct_pattern(length: int) -> Pieces:
        pieces, free_space = Counter(), capacity
        while length:
            pieces[length] += 1
            free_space -= length
            length = last_length[free_space]
        return tuple(sorted(pieces.items()))

    improving_lengths = lengths[prices[lengths] + values[capacity - lengths] > 1]
    return values[capacity], list(map(reconstruct_pattern, improving_lengths.tolist()))


def _count_sequences(patterns: list[Pattern]) -> float:
    return sum(usage for _, usage in patterns)


def _apply_pattern(
    remaining: dict[int, int], pieces: dict[int, int], n_sequences: int
) -> Iterator[Pattern]:
    """Apply a pattern up to ``n_sequences`` times, decrementing ``remaining`` in place.

    Yields reduced patterns when there are too few pieces of a length left.
    """
    while n_sequences and (
        pieces := {
            size: min(n, remaining[size])
            for size, n in pieces.items()
            if remaining[size]
        }
    ):
        repeats = min(
            n_sequences, *(remaining[length] // n for length, n in pieces.items())
        )
        for length, n in pieces.items():
            remaining[length] -= repeats * n
        n_sequences -= repeats
        yield Pattern(pieces, repeats)


def _pack_longest_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces greedily, longest first, repeating each pattern while enough pieces remain."""
    remaining, patterns = dict(histogram), []
    lengths = sorted(length for length, n in histogram.items() if n)
    while lengths:
        pieces, free_space, n_feasible = {}, capacity, len(lengths)
        while n_feasible := bisect_right(lengths, free_space, hi=n_feasible):
            n_feasible -= 1
            length = lengths[n_feasible]
            pieces[length] = min(free_space // length, remaining[length])
            free_space -= length * pieces[length]
        repeats = min(remaining[length] // n for length, n in pieces.items())
        patterns += _apply_pattern(remaining, pieces, repeats)
        lengths = [length for length in lengths if remaining[length]]
    return patterns
