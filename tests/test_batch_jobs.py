"""Tests for reruns, restarts and input validation in the bronze, silver and price history jobs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerlake.jobs.backfill import Backfill
from ledgerlake.jobs.drills import InjectedFailure, FaultInjectingBackfill
from ledgerlake.jobs.ingest import ingest_documents, ingest_prices, ingest_tickers
from ledgerlake.jobs.price_history import INVALID_PRICE_REASON, PriceHistory
from ledgerlake.jobs.refine import reconcile_row_counts, refine_feed, run_refinement
from ledgerlake.sources.feeds import FACTS, PRICES
from ledgerlake.sources.lake import Lake
from tests.comparing import collect_sorted_rows
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    bar,
    make_fact_body,
    frame,
    make_price_document,
    responses,
)

# One valid and one invalid bar.
PARTIALLY_VALID_PRICE_DOCUMENT = make_price_document(
    "AAA", {"2026-01-02": "2", "2026-01-05": "n/a"}
)


def land_prices(lake, day, *bodies):
    ingest_documents(
        lake, PRICES, responses(lake.spark, *bodies, key="AAA", day=day), [day]
    )


def test_raw_bodies_are_preserved_in_bronze_and_dlq(spark, lake):
    valid_body = ' {\n "facts": {}, "name": "\\u017b"}\r\n'
    truncated_body = '{"facts": {'
    ingest_documents(lake, FACTS, responses(spark, valid_body, truncated_body), [DAY_1])
    assert collect_sorted_rows(lake.bronze(FACTS), "body") == [(valid_body,)]
    assert collect_sorted_rows(
        lake.ingestion_dead_letters(), "source", "reason_error", "raw_data"
    ) == [("company_facts", "INVALID_JSON", truncated_body)]


def test_empty_rerun_overwrites_only_its_feed_and_date(spark, lake):
    ingest_documents(
        lake, FACTS, responses(spark, make_fact_body("1"), "<html>"), [DAY_1]
    )
    for day in (DAY_1, DAY_2):
        land_prices(lake, day, PARTIALLY_VALID_PRICE_DOCUMENT, "<html>")
    land_prices(lake, DAY_1)
    assert collect_sorted_rows(
        lake.landing.read(), "source", "processing_date", "route"
    ) == [
        ("company_facts", DAY_1, "bronze"),
        ("company_facts", DAY_1, "dlq"),
        ("daily_prices", DAY_2, "bronze"),
        ("daily_prices", DAY_2, "dlq"),
    ]


def test_prices_are_filtered_by_ticker_directory_for_same_date(spark, lake):
    def make_page(ticker, day):
        return responses(
            spark, {"fields": ["cik", "ticker"], "data": [[7, ticker]] * 2}, day=day
        )

    dates = [DAY_1, DAY_2]
    watchlist_df = frame(spark, "watchlist", [("0000000007", None)])
    worklist_df = ingest_tickers(
        lake,
        make_page("AAA", DAY_1).union(make_page("BBB", DAY_2)),
        watchlist_df,
        dates,
    )
    day_1_df, day_2_df = (
        responses(spark, PARTIALLY_VALID_PRICE_DOCUMENT, key="AAA", day=day)
        for day in dates
    )
    ingest_prices(lake, day_1_df.union(day_2_df), worklist_df, dates)
    assert collect_sorted_rows(worklist_df) == [(DAY_1, "AAA"), (DAY_2, "BBB")]
    assert collect_sorted_rows(lake.bronze(PRICES), "processing_date") == [(DAY_1,)]


def test_refinement_rerun_leaves_no_stale_or_duplicate_rows(lake):
    processed_at = datetime(2026, 1, 8, 6, 30)
    for day in (DAY_1, DAY_2):
        land_prices(lake, day, PARTIALLY_VALID_PRICE_DOCUMENT)
    refine_feed(lake, PRICES, [DAY_1, DAY_2], processed_at=processed_at)
    land_prices(lake, DAY_2, make_price_document("AAA", {"2026-01-02": "3"}))
    refine_feed(lake, PRICES, [DAY_2], processed_at=processed_at)

    silver_rows = collect_sorted_rows(
        lake.silver(PRICES), "processing_date", "close_price", "processed_at"
    )
    assert silver_rows == [(DAY_1, 2.0, processed_at), (DAY_2, 3.0, processed_at)]
    assert collect_sorted_rows(lake.dead_letters(PRICES), "processing_date") == [
        (DAY_1,)
    ]


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_lake_supports_other_file_formats(spark, tmp_path, file_format):
    lake = Lake(spark, str(tmp_path), file_format)
    land_prices(lake, DAY_1, PARTIALLY_VALID_PRICE_DOCUMENT)
    refine_feed(lake, PRICES, [DAY_1])
    assert collect_sorted_rows(lake.silver(PRICES), "symbol", "close_price") == [
        ("AAA", 2.0)
    ]
    assert all(path.endswith(file_format) for path in lake.silver(PRICES).inputFiles())


def test_reconciliation_reports_zero_counts_for_empty_feeds(lake):
    land_prices(
        lake, DAY_1, PARTIALLY_VALID_PRICE_DOCUMENT, make_price_document("AAA", {})
    )
    run_refinement(lake, "2026-01-05")
    assert collect_sorted_rows(
        reconcile_row_counts(lake, [DAY_1]).drop("processing_date")
    ) == [
        ("company_facts", 0, 0, 0),
        ("company_forms", 0, 0, 0),
        ("daily_prices", 2, 1, 1),
    ]


def test_invalid_date_is_rejected_before_any_write(lake):
    with pytest.raises(ValueError, match="no real day"):
        run_refinement(lake, ["2026-01-05", "2026-02-30"])
    assert not Path(lake.root).exists()


def test_restarted_backfill_processes_only_incomplete_dates(lake):
    dates = [DAY_1, DAY_2, DAY_3]
    for day in dates:
        land_prices(lake, day, PARTIALLY_VALID_PRICE_DOCUMENT)
    with pytest.raises(InjectedFailure):
        FaultInjectingBackfill(lake, PRICES, stop_on=DAY_2).run(dates)
    assert (lake.silver(PRICES).count(), lake.dead_letters(PRICES).count()) == (2, 1)

    assert Backfill(lake, PRICES).run(dates) == [DAY_2, DAY_3]
    stored_rows = collect_sorted_rows(
        lake.refined(PRICES).read(), "processing_date", "route"
    )
    assert stored_rows == [(day, route) for day in dates for route in ("dlq", "silver")]


def test_price_merge_is_order_independent_and_idempotent(spark, lake):
    old_trade_date = date(2025, 9, 30)
    new_trade_date = date(2026, 1, 2)
    rows = [
        bar(trade_date=old_trade_date, close=1.0),
        bar(trade_date=new_trade_date, close=5.0),
        bar(trade_date=new_trade_date, close=2.0, day=DAY_2),
        bar(trade_date=new_trade_date, close=-1.0, day=DAY_3),
    ]
    history = PriceHistory(lake)
    for day in (DAY_2, DAY_1, DAY_3, DAY_1):
        history.merge(frame(spark, "price_rows", rows), [day])

    columns = ("trade_date", "close_price", "processing_date", "first_processing_date")
    assert collect_sorted_rows(history.table.read(), *columns) == [
        (old_trade_date, 1.0, DAY_1, DAY_1),
        (new_trade_date, 2.0, DAY_2, DAY_1),
    ]
    assert collect_sorted_rows(
        history.quarantine.read(), "close_price", "error_reason"
    ) == [(-1.0, INVALID_PRICE_REASON)]
