"""Test queries on small synthetic datasets against hand-calculated results."""

import json
import statistics
from datetime import date, datetime, timedelta
from math import log

import pytest
from pytest import approx

from ledgerlake.functions.dates import OPEN_END_DATE
from ledgerlake.plans.catalog import discover_queries
from tests.comparing import collect_sorted_rows
from tests.odd_tables import write_empty_tables
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    bar,
    fact,
    make_fact_body,
    filing,
    make_price_document,
    write_rows,
)

NOON = datetime(2026, 1, 5, 12)
JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        input_dir = write_empty_tables(tmp_path)
        for table, rows in tables.items():
            write_rows(input_dir, table, rows)
        return collect_sorted_rows(discover_queries()[query_name](spark, input_dir))

    return run_query


def closes(symbol, *prices):
    return [
        bar(symbol, DAY_1 + timedelta(n), float(price))
        for n, price in enumerate(prices)
    ]


def listing(cik, ticker):
    return str(cik), "Alder Co", ticker, "North", DAY_1


def make_responses_from_attempts(*attempts):
    """Build response rows from ``(request key, seconds after noon, body)`` tuples."""
    return [
        (response_id, key, DAY_1, NOON + timedelta(seconds=seconds), body)
        for response_id, (key, seconds, body) in enumerate(attempts)
    ]


def test_overdue_reports_handles_week_based_fiscal_calendars(run):
    def make_filings(cik, year_end, quarter_end, last_seen):
        periods = {"10-K": year_end, "10-Q": quarter_end}
        return [
            filing(cik, form, form, period=end, day=last_seen)
            for form, end in periods.items()
        ]

    late_march = date(2023, 3, 25)
    early_april = date(2023, 4, 5)
    rows = [
        *make_filings("1", "2022-01-01", "2022-10-01", late_march),
        *make_filings("2", "2022-01-01", "2022-10-01", early_april),
        *make_filings("3", "2022-06-25", "2022-09-24", late_march),
    ]
    assert run("overdue_reports", filing_rows=rows) == [
        (2, "10-K", date(2022, 12, 31), date(2023, 3, 31), early_april, 5),
        (3, "10-Q", date(2022, 12, 31), date(2023, 2, 14), late_march, 39),
    ]


def test_max_drawdowns_ignores_stock_splits(run):
    prices = closes("AAA", 100, 120, 90, 108) + closes("BBB", 100, 50, 45)
    assert run("max_drawdowns", price_rows=prices) == [
        ("AAA", 4, 0.25, DAY_3, 0.1),
        ("BBB", 3, 0.1, DAY_3, 0.1),
    ]


def test_post_filing_drift_accumulates_excess_returns(run):
    # AAA returns 10%, 20% and -10% while BBB is flat, so the market return is half of AAA's.
    actual = run(
        "post_filing_drift",
        price_rows=closes("AAA", 100, 110, 132, 118.8) + closes("BBB", 5, 5, 5, 5),
        listing_rows=[listing(7, "AAA")],
        filing_rows=[filing(filed=DAY_3)],
    )
    assert actual == [
        ("10-K", -1, 1, approx(0.05), approx(0.05)),
        ("10-K", 0, 1, approx(0.1), approx(0.15)),
        ("10-K", 1, 1, approx(-0.05), approx(0.1)),
    ]


def test_industry_returns_compound_and_exclude_stock_splits(run):
    profiles = (
        (cik, 0, json.dumps({"cik": cik, "sic": "10", "filings": {}})) for cik in "78"
    )
    actual = run(
        "industry_returns",
        price_rows=closes("AAA", 100, 110, 121) + closes("BBB", 100, 50, 49.5),
        listing_rows=[listing(7, "AAA"), listing(8, "BBB")],
        filing_responses=make_responses_from_attempts(*profiles),
    )
    assert actual == [("10", JANUARY, 2, approx(0.1), approx(0.11))]


def test_retry_outcomes(run):
    valid_body = make_fact_body("1")
    invalid_body = "<html>"
    attempts = make_responses_from_attempts(
        *[("at once", 0, valid_body), ("at once", 5, valid_body)],
        *[("quick", 0, invalid_body), ("quick", 10, valid_body)],
        *[("slow", 0, None), ("slow", 20, invalid_body), ("slow", 50, valid_body)],
        ("never", 0, invalid_body),
    )
    actual = run("retry_outcomes", fact_responses=attempts)
    assert actual == [("company_facts", DAY_1, 1, 2, 1, 30.0, 1)]


def test_empty_documents_reports_well_formed_documents_with_no_rows(run):
    fact_attempts = [
        ("full", 0, make_fact_body("1")),
        ("no values", 0, make_fact_body()),
        ("cut off", 0, "{"),
    ]
    actual = run(
        "empty_documents",
        fact_responses=make_responses_from_attempts(*fact_attempts),
        filing_responses=make_responses_from_attempts(
            ("no filings", 0, '{"filings": {"recent": {"form": []}}}')
        ),
        price_responses=make_responses_from_attempts(
            ("AAA", 0, json.dumps(make_price_document("AAA", {"no day": None})))
        ),
    )
    assert actual == [
        ("company_facts", DAY_1, "no values", 1),
        ("company_forms", DAY_1, "no filings", 0),
    ]


def test_churn_ignores_empty_intervals(run):
    intervals = [(DAY_1, DAY_2), (DAY_1, DAY_3), (DAY_2, OPEN_END_DATE), (DAY_2, DAY_2)]
    versions = [
        (n, NOON, n, None, *interval, interval[1] == OPEN_END_DATE)
        for n, interval in enumerate(intervals)
    ]
    assert run("dimension_churn", dim_company=versions) == [
        ("company", DAY_1, 2, 0, 2),
        ("company", DAY_2, 1, 1, 2),
        ("company", DAY_3, 0, 1, 1),
    ]


def test_symbol_date_grid_forward_fills_closes_without_backfilling(run):
    prices = [bar("AAA", DAY_1, 1.0), bar("AAA", DAY_3, -1.0), bar("BBB", DAY_2, 5.0)]
    assert [row[1:] for row in run("symbol_date_grid", price_rows=prices)] == [
        ("AAA", DAY_1, 1.0, 1.0),
        ("AAA", DAY_2, None, 1.0),
        ("AAA", DAY_3, None, 1.0),
        ("BBB", DAY_1, None, None),
        ("BBB", DAY_2, 5.0, 5.0),
        ("BBB", DAY_3, None, 5.0),
    ]


def test_dead_letters_are_resolved_only_by_same_or_later_batch(run):
    rejected_rows = [
        bar(symbol, volume=None, day=DAY_2)
        for symbol in (None, "A", "B", "C", "D", "D")
    ]
    valid_rows = [
        bar("A", day=DAY_1),
        bar("B", day=DAY_2),
        bar("C", day=DAY_3),
        bar("D", DAY_3),
    ]
    actual = run("resolve_dead_letters", price_rows=rejected_rows + valid_rows)
    assert [(entity, status, n_rows) for _, _, entity, _, status, n_rows in actual] == [
        (None, "untraceable", 1),
        ("A", "known_earlier", 1),
        ("B", "replaced", 1),
        ("C", "replaced", 1),
        ("D", "lost", 2),
    ]


def test_backtest_uses_earnings_only_from_month_after_filing(run):
    def make_eps_fact(cik, val, filed):
        return fact(
            cik,
            concept="EarningsPerShareBasic",
            val=val,
            unit="USD/shares",
            filed=filed,
        )

    prices = {"AAA": (10.0, 11.0, 11.0), "BBB": (10.0, 9.0, 10.8)}
    months = JANUARY, FEBRUARY, MARCH
    actual = run(
        "backtest_earnings_yield",
        price_rows=[
            bar(symbol, *month_and_close)
            for symbol in prices
            for month_and_close in zip(months, prices[symbol])
        ],
        listing_rows=[listing(7, "AAA"), listing(8, "BBB")],
        fact_rows=[
            make_eps_fact(7, 1, "2026-01-20"),
            make_eps_fact(8, 2, "2026-01-31"),
            make_eps_fact(7, 9, "2026-02-01"),
        ],
    )
    assert actual == [
        (FEBRUARY, 1, 1, approx(0.1), approx(1.1)),
        (FEBRUARY, 3, 1, approx(-0.1), approx(0.9)),
        (MARCH, 1, 1, approx(0.2), approx(1.32)),
        (MARCH, 3, 1, 0.0, approx(0.9)),
    ]


def test_forecasts_capture_trend_and_seasonality_without_target_leakage(run):
    def make_quarter(index, factor=1):
        end = date(2020, 12, 31) + timedelta(round(91.3 * index))
        revenue = round(1000 * 1.02**index * (1.5 if index % 4 == 0 else 1) * factor)
        dates = {"start": end - timedelta(90), "end": end, "filed": end + timedelta(30)}
        return fact(val=revenue, **{name: str(day) for name, day in dates.items()})

    history = [make_quarter(index, 1000 if index == 17 else 1) for index in range(19)]
    baseline, perturbed = (
        run(
            "forecast_quarterly_revenue",
            fact_rows=[*history, make_quarter(19, factor), make_quarter(20, factor)],
        )
        for factor in (1, 7)
    )
    assert [row[-1] for row in baseline] == [
        approx(float(row[-2]), rel=0.05) for row in baseline
    ]
    assert [row[-1] for row in baseline] == [row[-1] for row in perturbed] and len(
        baseline
    ) == 2


def test_forecasts_outperform_naive_last_quarter_baseline(spark, large_tables):
    rows = discover_queries()["forecast_quarterly_revenue"](
        spark, large_tables
    ).collect()
    forecast_error, naive_error = (
        statistics.median(
            abs(log(float(row[column]) / float(row.actual))) for row in rows
        )
        for column in ("forecast", "last_known")
    )
    assert len(rows) >= 80 and forecast_error <= 0.85 * naive_error
