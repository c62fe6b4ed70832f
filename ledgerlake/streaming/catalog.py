"""Registry of streaming jobs, keyed by name."""

from ledgerlake.streaming.filing_register import FilingRegister
from ledgerlake.streaming.ingest import FeedIngestion
from ledgerlake.streaming.latest_bars import LatestBars
from ledgerlake.streaming.new_facts import NewFacts
from ledgerlake.streaming.response_pairs import ResponsePairs
from ledgerlake.streaming.ticker_history import TickerHistory

STREAM_JOBS = {
    job.name: job
    for job in (
        FeedIngestion,
        NewFacts,
        LatestBars,
        FilingRegister,
        TickerHistory,
        ResponsePairs,
    )
}
