"""Collinear chaining of the exact matches between two texts (Abouelhoda and Ohlebusch, 2005)."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from typing import NamedTuple


class Match(NamedTuple):
    """Exact match of ``length`` words at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """Exclusive end position of the match in the text."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """Exclusive end position of the match in the source."""
        return self.source_start + self.length


class MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries over ``(value, index)`` entries."""

    def __init__(self, size: int) -> None:
        self._best = [(-math.inf, -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Store ``entry`` at ``position`` if it is greater than the current entry."""
        node = position + 1
        while node < len(self._best) and entry > self._best[node]:
            self._best[node] = entry
            node += node & -node

    def best_before(self, position: int) -> tuple[float, int]:
        """Return the maximum entry before ``position``, or ``(-inf, -1)`` if there is none."""
        best = self._best[0]
        while position:
            best = max(best, self._best[position])
            position &= position - 1
        return best


def merge_seeds(seeds: Iterable[tuple[int, int]], width: int) -> list[Match]:
    """Merge overlapping or adjacent seeds on the same diagonal into matches.

    ``seeds`` must be ``(start, source_start)`` pairs in ascending order.
    """
    matches, last_by_diagonal = [], {}
    for start, source_start in seeds:
        match = last_by_diagonal.get(start - source_start)
        if match and start <= match[0] + match[2]:
            match[2] = start + width - match[0]
        else:
            last_by_diagonal[start - source_start] = match = [
                start,
                source_start,
                width,
            ]
            matches.append(match)
    return [Match(*match) for match in matches]


def find_best_chains(
    matches: list[Match], gap_cost: float, max_gap: int
) -> list[list[Match]]:
    """Partition matches, sorted by start, into chains whose positions increase in both texts.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    Chains are extracted greedily in descending score order, using each match once. A chain is split
    at any gap longer than ``max_gap`` words.
    """
    scores, predecessors = _find_best_predecessors(matches, gap_cost)
    chains, is_assigned = [], [False] * len(matches)
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and not is_assigned[index]:
            match = matches[index]
            if chain and _gap(match, chain[-1]) > max_gap:
                break
            chain.append(match)
            is_assigned[index] = True
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def _find_best_predecessors(
    matches: list[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match and its predecessor's index (-1 if none).

    The gap cost separates into one term for each of the two matches. This allows a sweep line over
    the text: each match is inserted into a Fenwick tree once it has ended, keyed by its source end,
    and the best predecessor is found with a prefix-maximum query.
    """
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(
        range(len(matches)), key=lambda index: matches[index].end, reverse=True
    )
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            candidate = matches[index]
            value = scores[index] + gap_cost * (candidate.end + candidate.source_end)
            tree.offer(bisect_left(source_ends, candidate.source_end), (value, index))
        value, index = tree.best_before(bisect_right(source_ends, match.source_start))
        gain = value - gap_cost * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def _gap(earlier: Match, later: Match) -> int:
    return max(later.start - earlier.end, later.source_start - earlier.source_end)
