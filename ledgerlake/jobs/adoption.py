"""Bootstrap a lake by importing existing tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.jobs.dimensions import DimensionStore
from ledgerlake.jobs.refine import write_silver
from ledgerlake.operators.frames import processing_dates
from ledgerlake.operators.snapshots import Dimension
from ledgerlake.runtime import run_in_parallel
from ledgerlake.sources.feeds import TICKERS, Feed
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.progress import ADOPTED, LANDING


def import_batches(lake: Lake, batches: Mapping[Feed, DataFrame]) -> None:
    """Import flat batches under their original processing dates, validating them like new data."""

    def import_feed(feed: Feed, df: DataFrame) -> None:
        dates = processing_dates(df)
        lake.progress(feed).fall_back(LANDING, dates)
        if feed == TICKERS:
            lake.staging.replace(df, processing_date=dates)
        else:
            write_silver(lake, feed, df, dates)
        lake.progress(feed).record(ADOPTED, dates)

    run_in_parallel(
        lake.spark, [partial(import_feed, feed, df) for feed, df in batches.items()]
    )


def import_dimensions(lake: Lake, histories: Mapping[Dimension, DataFrame]) -> None:
    """Take over histories with their ids. A dimension that already has versions is left alone."""
    for dimension, history_df in histories.items():
        store = DimensionStore(lake, dimension)
        if not store.table.latest().folders:
            store.adopt(history_df)
