"""Tests for the CLI, run against the shared test Spark session."""

import json

import pyarrow.parquet as pq
import pytest

from ledgerlake.analytics.bars import get_daily_bars
from ledgerlake.cli import main, parse_arguments
from ledgerlake.jobs.archive import ResponseArchive
from ledgerlake.jobs.dead_letters import DeadLetterReview
from ledgerlake.jobs.dimensions import DimensionStore
from ledgerlake.jobs.price_history import PriceHistory
from ledgerlake.operators.snapshots import DIMENSIONS
from ledgerlake.sources.feeds import ENTITY_FEEDS, FACTS, PRICES, TICKERS
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.tables import read_table, list_response_dates
from ledgerlake.streaming.filing_register import FilingRegister
from tests.comparing import assert_matches_reference_sql, collect_sorted_rows
from tests.odd_tables import BATCH_DATES
from tests.rows import DAY_1, DAY_2, make_fact_body, make_price_document, write_rows


@pytest.fixture(scope="module")
def run(spark):
    def run_command(*arguments):
        options = parse_arguments([str(argument) for argument in arguments])
        options.run(spark, options)

    return run_command


@pytest.fixture(scope="module")
def daily_lake(spark, run, tmp_path_factory, odd_tables):
    """Return a lake populated by two daily runs and a rerun of the second."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("daily")))
    first_date, second_date = list_response_dates(spark, odd_tables, TICKERS)[:2]
    for day in (first_date, second_date, second_date):
        run(
            "daily",
            "--lake",
            lake.root,
            "--input",
            odd_tables,
            "--processing-date",
            day,
        )
    return lake


def collect_dimension_rows(lake):
    stores = (DimensionStore(lake, dimension) for dimension in DIMENSIONS)
    return [collect_sorted_rows(store.read().drop("created_at")) for store in stores]


@pytest.mark.parametrize("date_arguments", [[], ["--processing-date", "2026-02-30"]])
def test_missing_or_invalid_processing_date_fails_fast(
    date_arguments, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(["refine", "--lake", str(tmp_path / "lake"), *date_arguments])
    assert "--processing-date" in capsys.readouterr().err
    assert not (tmp_path / "lake").exists()


@pytest.mark.parametrize("setting", ["spark=1", "unheard=1", "cutoff=2025-02-30"])
def test_invalid_query_parameter_fails_fast(setting, tmp_path):
    with pytest.raises(SystemExit):
        main(
            ["query", "predict_amendments", "--input", str(tmp_path), "--set", setting]
        )


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "\nmissing_bars: The days of each batch" in capsys.readouterr().out


def test_daily_runs_with_rerun_match_multi_date_batch(
    run, lake, daily_lake, odd_tables
):
    dates = list_response_dates(lake.spark, odd_tables, TICKERS)[:2]
    for step in (["ingest", "--input", odd_tables], ["refine"], ["load"]):
        run(*step, "--lake", lake.root, "--processing-date", *dates)
    assert all(collect_dimension_rows(daily_lake))
    assert collect_dimension_rows(daily_lake) == collect_dimension_rows(lake)


def test_sql_exposes_dimension_and_dead_letter_views(spark, run, daily_lake, tmp_path):
    views = ("dim_filing", "rejected_responses", "rejected_price_rows")
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}" for view in views
    )
    run(
        "sql",
        f"SELECT {count_exprs}",
        "--lake",
        daily_lake.root,
        "--output",
        tmp_path / "counts",
    )
    stored_dfs = (
        daily_lake.dimension("filing").read(),
        daily_lake.ingestion_dead_letters(),
        daily_lake.dead_letters(PRICES),
    )
    expected = tuple(df.count() for df in stored_dfs)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts"))) == [
        expected
    ]


def test_status_reports_latest_load_and_superseded_folders(run, daily_lake, capsys):
    run("status", "--lake", daily_lake.root)
    stdout = capsys.readouterr().out
    assert "filing: 2 loads, newest 2026-03-29" in stdout
    assert "slice=current-2026-03-27" in stdout


def test_silver_bars_are_merged_into_price_history(spark, run, daily_lake, odd_tables):
    dates = list_response_dates(spark, odd_tables, TICKERS)
    run("merge-prices", "--lake", daily_lake.root, "--processing-date", *dates)
    expected_df = get_daily_bars(daily_lake.silver(PRICES))
    assert collect_sorted_rows(
        PriceHistory(daily_lake).table.read(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_archive_writes_only_requested_date(spark, run, lake, odd_tables):
    day = list_response_dates(spark, odd_tables, PRICES)[0]
    run("archive", "--lake", lake.root, "--input", odd_tables, "--processing-date", day)
    assert set(
        collect_sorted_rows(ResponseArchive(lake).table.read(), "processing_date")
    ) == {(day,)}


def test_adopt_preserves_ids_and_is_idempotent(spark, run, lake, odd_tables):
    for _ in range(2):
        run("adopt", "--lake", lake.root, "--input", odd_tables)
    for name in ("dim_company", "dim_ticker", "dim_filing", "listing_rows"):
        assert collect_sorted_rows(lake.table(name)) == collect_sorted_rows(
            read_table(spark, odd_tables, name)
        )
    n_bars = read_table(spark, odd_tables, "price_rows").count()
    assert 0 < lake.silver(PRICES).count() == n_bars - lake.dead_letters(PRICES).count()


def test_json_array_files_are_landed_and_backfilled_once(run, lake, tmp_path, capsys):
    documents = [
        make_price_document(symbol, {"2026-01-02": "2"}) for symbol in ("AAA", "BBB")
    ]
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "prices").write_text(
        json.dumps([*documents, {"Note": "made-up notice"}])
    )
    common_args = ["--lake", lake.root, "--feed", PRICES.source]
    run(
        "land",
        *common_args,
        "--files",
        input_dir,
        "--arrays",
        "--processing-date",
        DAY_1,
    )
    for _ in range(2):
        run("backfill", *common_args, "--first", "2026-01-04", "--last", DAY_1)

    assert capsys.readouterr().out == "Refined 1 of 2 dates.\nRefined 0 of 2 dates.\n"
    assert collect_sorted_rows(lake.silver(PRICES), "symbol") == [("AAA",), ("BBB",)]
    assert lake.ingestion_dead_letters().count() == 1


def test_staging_ticker_directory_requires_and_applies_watchlist(run, lake, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    ticker_directory = {"fields": ["cik", "ticker"], "data": [[7, "AAA"], [11, "BBB"]]}
    (input_dir / "directory.json").write_text(json.dumps(ticker_directory))
    write_rows(tmp_path, "watchlist", [("0000000007", None)])
    command = [
        "land",
        "--lake",
        lake.root,
        "--feed",
        TICKERS.source,
        "--files",
        input_dir,
    ]
    with pytest.raises(ValueError, match="watchlist"):
        run(*command, "--processing-date", DAY_1)
    run(
        *command,
        "--processing-date",
        DAY_1,
        "--watchlist",
        tmp_path / "watchlist.parquet",
    )
    assert collect_sorted_rows(lake.staging.read(), "ticker") == [("AAA",)]


def test_land_with_watchlist_then_load_and_append_single_dimension(run, lake, tmp_path):
    input_dir = tmp_path / "files"
    common_args = ["--lake", lake.root, "--processing-date"]
    input_dir.mkdir()
    for cik in (7, 11):
        (input_dir / f"{cik:010}.json").write_text(make_fact_body("1", cik=str(cik)))
    write_rows(
        tmp_path, "watchlist", [("0000000007", "Typed by hand"), ("20", "Birch Co")]
    )
    watchlist_path = tmp_path / "watchlist.parquet"
    feed_args = ["--feed", FACTS.source, "--files", input_dir]
    run("land", *feed_args, "--watchlist", watchlist_path, *common_args, DAY_1)
    run("refine", *common_args, DAY_1)
    run("load", "--dimension", "company", *common_args, DAY_1)
    run("append", "--companies", watchlist_path, *common_args, DAY_2)

    companies, *other_dimensions = collect_dimension_rows(lake)
    assert [row[:4] for row in companies] == [
        (1, 7, "Alder Co", DAY_1),
        (2, 20, "Birch Co", DAY_2),
    ]
    assert other_dimensions == [[], []]


def test_review_rerun_overwrites_previous_review(
    spark, run, lake, tmp_path, odd_tables
):
    run("adopt", "--lake", lake.root, "--input", odd_tables)
    for output_dir in (tmp_path / "first", tmp_path / "second"):
        run(
            "review",
            "--lake",
            lake.root,
            "--output",
            output_dir,
            "--processing-date",
            *BATCH_DATES,
        )
    counts_df = spark.read.parquet(str(output_dir))
    assert_matches_reference_sql(
        counts_df.toArrow(), "resolve_dead_letters", odd_tables
    )
    n_unresolved = sum(
        DeadLetterReview(lake, feed).still_open().count() for feed in ENTITY_FEEDS
    )
    assert (
        n_unresolved
        == counts_df.filter("status != 'replaced'").agg({"n_rows": "sum"}).first()[0]
    )


def test_stream_processes_all_available_input(run, lake, odd_tables):
    run("stream", "filing_register", "--lake", lake.root, "--input", odd_tables)
    register = FilingRegister(lake).result().toArrow()
    assert_matches_reference_sql(register, "stream_filing_register", odd_tables)


def test_query_writes_result_to_output_path(spark, run, tmp_path, odd_tables):
    run("query", "monthly_bars", "--input", odd_tables, "--output", tmp_path / "bars")
    actual = spark.read.parquet(str(tmp_path / "bars")).toArrow()
    assert_matches_reference_sql(actual, "monthly_bars", odd_tables)


def test_query_passes_parameters_and_rerun_overwrites_output(run, tmp_path, odd_tables):
    def compact_and_count_files(target_bytes):
        settings = [
            "--set",
            f"path={tmp_path}",
            "--set",
            f"target_bytes={target_bytes}",
        ]
        run("query", "compact_filing_rows", "--input", odd_tables, *settings)
        return len(list(tmp_path.glob("part-*")))

    assert compact_and_count_files(2000) > compact_and_count_files(10**9) == 1
