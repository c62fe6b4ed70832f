"""Resumable backfill over a date range. A restart refines only the unfinished dates."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from ledgerlake.jobs.refine import refine_feed
from ledgerlake.sources.feeds import Feed
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.progress import LANDED


@dataclass(frozen=True)
class Backfill:
    """Refines a feed one processing date at a time."""

    lake: Lake
    feed: Feed

    def run(self, dates: Iterable[date]) -> list[date]:
        """Refine the ingested dates that are pending refinement, oldest first, and return them."""
        pending_dates = self.lake.progress(self.feed).dates_in([LANDED], sorted(dates))
        for processing_date in pending_dates:
            self.redo(processing_date)
        return pending_dates

    def redo(self, processing_date: date) -> None:
        """Reprocess an ingested date. It is pending until silver and dead letters are written."""
        refine_feed(self.lake, self.feed, [processing_date])
