"""Tests for SCD Type 2 loads: change handling, idempotent reloads and failure recovery."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from ledgerlake.analytics.dimension_audits import (
    find_interval_violations,
    repair_history,
)
from ledgerlake.functions.dates import OPEN_END_DATE
from ledgerlake.jobs.dimensions import (
    LOADS_PER_PASS,
    DimensionStore,
    OutOfOrderLoadError,
)
from ledgerlake.jobs.drills import InjectedFailure, FaultInjectingDimensionStore
from ledgerlake.operators.frames import empty_frame
from ledgerlake.operators.scd2 import close_versions, scd2_merge
from ledgerlake.operators.snapshots import COMPANY, FILING, TICKER
from ledgerlake.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.rows import DAY_1, DAY_2, DAY_3, fact, frame

DATES = [DAY_1, DAY_2, DAY_3]
VERSION_COLUMNS = ("cik", "ticker", "exchange_name", "valid_from_date", "valid_to_date")


def make_listings(spark, *rows):
    """Build a listings DataFrame from ``(cik, ticker, exchange, date)`` tuples."""
    return frame(
        spark, "listing_rows", [(cik, "Alder Co", *rest) for cik, *rest in rows]
    )


def compute_expected_history(rows, dates):
    """Return the SCD2 versions expected from loading the listings one date at a time."""
    current, closed = {}, []
    for day in dates:
        exchanges_by_key = defaultdict(set)
        for cik, ticker, exchange, batch_date in rows:
            if batch_date == day and ticker is not None:
                exchanges_by_key[int(cik), ticker].add(exchange)
        for key, (exchange, valid_from) in list(current.items()):
            if len(exchanges_by_key.get(key, ())) < 2 and exchanges_by_key.get(key) != {
                exchange
            }:
                closed.append((*key, exchange, valid_from, day))
                del current[key]
        for key, exchanges in exchanges_by_key.items():
            if len(exchanges) == 1:
                current.setdefault(key, (*exchanges, day))
    return {
        *closed,
        *((*key, *version, OPEN_END_DATE) for key, version in current.items()),
    }


def test_scd2_load_handles_each_change_type(spark, lake):
    listings_df = make_listings(
        spark,
        *(("1", "SAME", None, day) for day in DATES),
        *(("01", "SAME", None, day) for day in DATES),
        ("2", "MOVED", "North", DAY_1),
        ("2", "MOVED", None, DAY_2),
        ("2", "MOVED", None, DAY_3),
        ("3", "BACK", "North", DAY_1),
        ("3", "BACK", "North", DAY_3),
        ("4", "TORN", "North", DAY_1),
        ("4", "TORN", "South", DAY_2),
        ("4", "TORN", "West", DAY_2),
        ("n/a", "LOST", "North", DAY_2),
    )
    store = DimensionStore(lake, TICKER)
    store.catch_up(listings_df, DATES)
    assert collect_sorted_rows(
        store.read(), "ticker_id", *VERSION_COLUMNS, "is_current"
    ) == [
        (1, 1, "SAME", None, DAY_1, OPEN_END_DATE, True),
        (2, 2, "MOVED", "North", DAY_1, DAY_2, False),
        (3, 3, "BACK", "North", DAY_1, DAY_2, False),
        (4, 4, "TORN", "North", DAY_1, DAY_3, False),
        (5, 2, "MOVED", None, DAY_2, OPEN_END_DATE, True),
        (6, 3, "BACK", "North", DAY_3, OPEN_END_DATE, True),
    ]
    assert collect_sorted_rows(
        store.snapshots.quarantine(), "ticker", "exchange_name", "verdict"
    ) == [
        ("LOST", "North", "null_key"),
        ("TORN", "South", "conflicting_key"),
        ("TORN", "West", "conflicting_key"),
    ]


def test_random_loads_match_reference_history(spark, lake):
    rng = random.Random(5)
    dates = [DAY_1 + timedelta(offset) for offset in range(5)]
    value_pools = (
        range(12),
        ["A", "a", "B", None],
        ["North"] * 4 + ["South", None],
        dates,
    )
    samples = [[rng.choice(pool) for pool in value_pools] for _ in range(300)]
    rows = [(str(cik), *rest) for cik, *rest in samples]
    expected = compute_expected_history(rows, dates)

    store = DimensionStore(lake, TICKER)
    store.catch_up(make_listings(spark, *rows), dates)
    assert set(collect_sorted_rows(store.read(), *VERSION_COLUMNS)) == expected
    assert collect_sorted_rows(store.read(), "ticker_id") == [
        (1 + n,) for n in range(len(expected))
    ]
    assert find_interval_violations(store.read(), TICKER).isEmpty()

    empty_df = empty_frame(spark, TICKER.schema)
    replayed_df = scd2_merge(
        empty_df, store.snapshots.read(dates), dates, TICKER
    ).opened
    assert (
        set(collect_sorted_rows(close_versions(replayed_df), *VERSION_COLUMNS))
        == expected
    )


def test_batched_loads_publish_one_table_version_per_date(spark, lake):
    rng = random.Random(6)
    dates = [DAY_1 + timedelta(offset) for offset in range(LOADS_PER_PASS + 2)]
    value_pools = (["1", "2", "3"], ["A", "B"], ["North"] * 4 + ["South", None], dates)
    rows = [tuple(rng.choice(pool) for pool in value_pools) for _ in range(110)]
    store = DimensionStore(lake, TICKER)
    store.catch_up(make_listings(spark, *rows), dates)
    for n_loads in range(1, len(dates) + 1):
        table_version = store.table.version(n_loads)
        versions = collect_sorted_rows(
            store.table.read(at=table_version),
            "ticker_id",
            *VERSION_COLUMNS,
            "is_current",
        )
        assert {version[1:-1] for version in versions} == compute_expected_history(
            rows, dates[:n_loads]
        )
        assert all(
            is_current == (valid_to == OPEN_END_DATE)
            for *_, valid_to, is_current in versions
        )
        assert table_version.notes["last_id"] == len(versions) == versions[-1][0]


def test_partial_snapshots_close_only_changed_versions(spark, lake):
    listings_df = make_listings(
        spark,
        ("1", "A", "North", DAY_1),
        ("2", "B", "North", DAY_1),
        ("2", "B", "South", DAY_2),
    )
    store = DimensionStore(lake, TICKER)
    store.catch_up(listings_df, [DAY_1, DAY_2], close_missing=False)
    assert collect_sorted_rows(store.current(), "ticker", "exchange_name") == [
        ("A", "North"),
        ("B", "South"),
    ]


def test_latest_date_reload_is_idempotent_and_older_date_is_rejected(spark, lake):
    facts_df = frame(spark, "fact_rows", [fact(), fact(name="Birch Co", day=DAY_2)])
    store = DimensionStore(lake, COMPANY)
    store.catch_up(facts_df, [DAY_1, DAY_2])
    initial_rows = collect_sorted_rows(store.read())
    store.catch_up(facts_df, [DAY_1, DAY_2])
    with pytest.raises(OutOfOrderLoadError):
        store.load(DAY_1)
    assert collect_sorted_rows(store.read()) == initial_rows


def test_no_op_load_does_not_rewrite_data(spark, lake):
    facts_df = frame(spark, "fact_rows", [fact(day=day) for day in DATES])
    store = DimensionStore(lake, COMPANY)
    store.catch_up(facts_df, DATES[:2])
    store.catch_up(facts_df, DATES[2:])
    assert (store.load_dates(), store.current().count()) == (DATES, 1)
    assert store.table.unused_folders() == []


def test_failed_load_is_not_visible_to_readers(spark, lake):
    facts_df = frame(spark, "fact_rows", [fact(), fact(name="Birch Co", day=DAY_2)])
    with pytest.raises(InjectedFailure):
        FaultInjectingDimensionStore(lake, COMPANY, stop_on=DAY_2).catch_up(
            facts_df, [DAY_1, DAY_2]
        )
    store = DimensionStore(lake, COMPANY)
    assert collect_sorted_rows(store.read(), "company_id", "company_name") == [
        (1, "Alder Co")
    ]
    assert store.table.unused_folders()

    store.resume([DAY_1, DAY_2])
    assert collect_sorted_rows(store.read(), "company_id", "company_name") == [
        (1, "Alder Co"),
        (2, "Birch Co"),
    ]


def test_empty_snapshot_load_can_be_rolled_back_before_reloading(spark, lake):
    facts_df = frame(spark, "fact_rows", [fact(), fact(name="Birch Co", day=DAY_2)])
    store = DimensionStore(lake, COMPANY)
    store.catch_up(facts_df, [DAY_1, DAY_3])
    assert store.current().isEmpty()

    store.rewind(DAY_3)
    store.catch_up(facts_df, [DAY_2])
    assert collect_sorted_rows(store.read(), "company_id", "valid_to_date") == [
        (1, DAY_2),
        (2, OPEN_END_DATE),
    ]
    store.rewind(DAY_1)
    assert (store.load_dates(), store.read().count()) == ([], 0)


def test_append_sets_created_at_and_is_idempotent(spark, lake):
    created_at = datetime(2026, 1, 5, 8)
    companies_df = frame(spark, COMPANY.values_schema, [(7, "Alder Co")])
    store = DimensionStore(lake, COMPANY)
    for _ in range(2):
        store.append(companies_df, DAY_1, created_at=created_at)
    assert collect_sorted_rows(store.read()) == [
        (1, created_at, 7, "Alder Co", DAY_1, OPEN_END_DATE, True)
    ]


def test_reset_truncates_dimension_and_restarts_surrogate_keys(spark, lake):
    store = DimensionStore(lake, COMPANY)
    store.append(frame(spark, COMPANY.values_schema, [(7, "Alder Co")]), DAY_2)
    with pytest.raises(ValueError, match="already has versions"):
        store.adopt(store.read())
    store.reset()
    store.append(frame(spark, COMPANY.values_schema, [(11, "Birch Co")]), DAY_1)
    assert collect_sorted_rows(store.read(), "company_id", "cik") == [(1, 11)]


def test_repaired_history_has_no_interval_violations(spark, odd_tables):
    versions_df = read_table(spark, odd_tables, "dim_filing")
    repaired_df = repair_history(versions_df, FILING).selectExpr("*", "0 AS filing_id")
    assert not find_interval_violations(versions_df, FILING).isEmpty()
    assert find_interval_violations(repaired_df, FILING).isEmpty()
