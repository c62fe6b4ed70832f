"""Align two word sequences along a chain of exact matches."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from ledgerlake.llm.chaining import Match


class Alignment(NamedTuple):
    """A word span ``start:end`` of a text that aligns to its source with ``n_edits`` edits."""

    start: int
    end: int
    n_edits: int


class Extension(NamedTuple):
    """The length and edit count of the best-scoring extension.

    ``n_edits_through`` is the end-to-end edit count, or None if the extension does not reach the
    end of both sequences.
    """

    n_words: int
    n_edits: int
    n_edits_through: int | None


class Aligner(NamedTuple):
    """A seed-and-extend aligner that allows at most ``max_error`` edits per word.

    Extension stops after ``max_burst`` consecutive edits and searches up to ``reach`` words beyond
    the first and last matches of a chain.
    """

    max_error: float
    max_burst: int
    reach: int

    def along(
        self, chain: Sequence[Match], text: list[int], source: list[int]
    ) -> Iterator[Alignment]:
        """Yield alignments by filling gaps between matches, splitting where edits exceed limits."""
        current = None
        for match, next_match in zip(chain, [*chain[1:], None]):
            if current is None:
                left_extension = self.extend(
                    text[max(0, match.start - self.reach) : match.start][::-1],
                    source[
                        max(0, match.source_start - self.reach) : match.source_start
                    ][::-1],
                )
                current = Alignment(
                    match.start - left_extension.n_words,
                    match.end,
                    left_extension.n_edits,
                )
            if next_match:
                gap = self.extend(
                    text[match.end : next_match.start],
                    source[match.source_end : next_match.source_start],
                )
                edit_budget = (
                    self.max_error * (next_match.end - current.start) - current.n_edits
                )
                if (
                    gap.n_edits_through is not None
                    and gap.n_edits_through <= edit_budget
                ):
                    n_edits = current.n_edits + gap.n_edits_through
                    current = Alignment(current.start, next_match.end, n_edits)
                    continue
            right_extension = self.extend(
                text[match.end : match.end + self.reach],
                source[match.source_end : match.source_end + self.reach],
            )
            n_edits = current.n_edits + right_extension.n_edits
            yield Alignment(current.start, match.end + right_extension.n_words, n_edits)
            current = None

    def extend(self, text: list[int], source: list[int]) -> Extension:
        """Align two sequences from the start, tracking the furthest point on each diagonal.

        Each word scores 1 and each edit costs ``1 / max_error``. A diagonal is pruned when it
        trails the best score by more than the net cost of ``max_burst`` edits (X-drop; Zhang et
        al., 2000).
        """
        n_text = len(text)
        n_source = len(source)
        edit_cost = 1 / self.max_error
        best_score = 0.0
        best_extension = (0, 0)
        n_edits = 0
        frontier = {0: 0}
        while frontier:
            min_position = (
                best_score + edit_cost * n_edits - self.max_burst * (edit_cost - 1)
            )
            next_frontier, reached_end = {}, False
            for diagonal, position in frontier.items():
                max_position = min(n_text, n_source - diagonal)
                if position > max_position:
                    continue
                while (
                    position < max_position
                    and text[position] == source[position + diagonal]
                ):
                    position += 1
                if position < min_position:
                    continue
                if position - edit_cost * n_edits > best_score:
                    best_score = position - edit_cost * n_edits
                    best_extension = (position, n_edits)
                reached_end |= position == n_text and position + diagonal == n_source
                for diagonal_step, text_step in ((-1, 1), (0, 1), (1, 0)):
                    next_position = position + text_step
                    if (
                        next_frontier.get(diagonal + diagonal_step, -1)
                        < next_position
                        <= n_text
                    ):
                        next_frontier[diagonal + diagonal_step] = next_position
            if reached_end:
                return Extension(*best_extension, n_edits)
            frontier, n_edits = next_frontier, n_edits + 1
        return Extension(*best_extension, None)
