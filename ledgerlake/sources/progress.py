"""Batch state tracking for each feed, to distinguish missing batches from empty ones."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from ledgerlake.sources.filesystem import Location

# Batch states: responses being overwritten, responses stored, responses flattened into rows,
# and rows supplied directly.
LANDING = "landing"
LANDED = "landed"
REFINED = "refined"
ADOPTED = "adopted"
STAGES_WITH_RESPONSES = (LANDED, REFINED)
STAGES_WITH_ROWS = (REFINED, ADOPTED)


class MissingBatchError(ValueError):
    """Raised before any write when the upstream job has not completed a requested date."""


@dataclass(frozen=True)
class ProgressTracker:
    """A marker file per processing date of one feed. A date without responses has one too."""

    spark: SparkSession
    root: str
    source: str

    def state(self, day: date) -> str | None:
        """Return the last recorded state for the date, if any."""
        marker = self._marker(day)
        return marker.read_text() if marker.exists() else None

    def dates_in(self, states: Collection[str], dates: Iterable[date]) -> list[date]:
        """Return the dates whose state is in ``states``."""
        return [day for day in dates if self.state(day) in states]

    def require(self, states: Collection[str], dates: Iterable[date]) -> None:
        """Raise ``MissingBatchError`` unless every date's state is in ``states``."""
        if missing := [str(day) for day in dates if self.state(day) not in states]:
            raise MissingBatchError(
                f"{self.source} is not {' or '.join(states)}: {', '.join(missing)}."
            )

    def record(self, state: str, dates: Iterable[date]) -> None:
        """Record ``state`` for each date."""
        for day in dates:
            self._marker(day).write_text(state)

    def fall_back(self, state: str, dates: Iterable[date]) -> None:
        """Reset already tracked dates to ``state``. Call before overwriting their outputs."""
        self.record(
            state, [day for day in dates if self.state(day) not in (None, state)]
        )

    def _marker(self, day: date) -> Location:
        return Location(self.spark, f"{self.root}/{self.source}/{day}")
