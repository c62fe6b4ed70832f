"""Queries that load, preview and audit the company, ticker and filing dimensions."""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from ledgerlake.analytics import dimension_audits
from ledgerlake.analytics.filing_activity import filter_keyed_filings
from ledgerlake.functions.identifiers import filing_key
from ledgerlake.jobs.adoption import import_batches, import_dimensions
from ledgerlake.jobs.daily import (
    DIMENSION_FEEDS,
    load_dimension_incrementally,
    load_dimension,
    run_batch,
)
from ledgerlake.jobs.dimensions import (
    DimensionStore,
    OutOfOrderLoadError,
    get_max_surrogate_id,
)
from ledgerlake.jobs.drills import InjectedFailure, FaultInjectingDimensionStore
from ledgerlake.operators.change_sets import INSERT, build_change_set
from ledgerlake.operators.frames import (
    latest_processing_date,
    processing_dates,
    union_all,
)
from ledgerlake.operators.scd2 import assign_new_key_ids, format_validity_dates
from ledgerlake.operators.snapshots import (
    ACCEPTED,
    COMPANY,
    DIMENSIONS,
    FILING,
    TICKER,
    Dimension,
    validate_snapshots,
    normalize_company_entries,
)
from ledgerlake.runtime import checkpoint, run_in_parallel
from ledgerlake.sources.feeds import ALL_FEEDS, FACTS
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.progress import MissingBatchError
from ledgerlake.sources.tables import (
    read_feeds,
    read_responses,
    read_table,
    read_tables,
    list_response_dates,
)


def load_company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fact batches into ``dim_company`` and return the SCD2 history of company names."""
    return _load_batches(spark, data_dir, COMPANY)


def load_ticker_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all listing batches into ``dim_ticker`` and return its SCD2 history."""
    return _load_batches(spark, data_dir, TICKER)


def load_filing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all filing batches into ``dim_filing`` and return its SCD2 history."""
    return _load_batches(spark, data_dir, FILING)


def load_filings_keep_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``load_filing_dimension``, but filings missing from a batch stay current."""
    return _load_batches(spark, data_dir, FILING, close_missing=False)


def append_company_rows(
    spark: SparkSession, data_dir: str, load_date: date = date(2026, 3, 2)
) -> DataFrame:
    """Append watchlist companies with no current version to ``dim_company`` and return it."""
    store = DimensionStore(Lake.fresh(spark), COMPANY)
    store.adopt(_read_versions(spark, data_dir, COMPANY))
    store.append(
        normalize_company_entries(read_table(spark, data_dir, "watchlist")), load_date
    )
    return _list_versions(store)


def resume_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery while building the company dimension from scratch.

    The last load fails after a partial write and is resumed. The latest date is then reloaded,
    which is a no-op, and a reload of the earliest date is rejected as out of order.
    """
    store = DimensionStore(Lake.fresh(spark), COMPANY)
    store.create()
    facts = read_table(spark, data_dir, "fact_rows")
    if dates := processing_dates(facts):
        with suppress(InjectedFailure):
            FaultInjectingDimensionStore(
                store.lake, COMPANY, stop_on=dates[-1]
            ).catch_up(facts, dates)
        store.resume(dates)
        store.load(dates[-1])
        with suppress(OutOfOrderLoadError):
            store.load(dates[0])
    return _list_versions(store)


def run_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build new dimensions from the raw responses for all dates and return all versions."""
    lake = Lake.fresh(spark)
    responses = read_feeds(spark, data_dir, ALL_FEEDS, by_date=True)
    watchlist = read_table(spark, data_dir, "watchlist")
    run_batch(
        lake, responses, watchlist, list_response_dates(spark, data_dir, *ALL_FEEDS)
    )
    return _summarise_all_versions(lake).drop("version_id")


def catch_up_dimensions(
    spark: SparkSession, data_dir: str, append_date: date = date(2026, 3, 2)
) -> DataFrame:
    """Incrementally update existing dimensions from flat batches, the watchlist and responses.

    Each dimension advances independently, based on its own feed. To simulate late-arriving data,
    the latest facts are ingested only after every dimension has attempted a load for that date.
    Those attempts must not close any versions.
    """
    lake = Lake.fresh(spark)
    watchlist = read_table(spark, data_dir, "watchlist")
    late_dates = list_response_dates(spark, data_dir, FACTS)[-1:]

    def load_from_responses(dimension: Dimension, dates: list[date]) -> None:
        responses = read_responses(
            spark, data_dir, DIMENSION_FEEDS[dimension], by_date=True
        )
        load_dimension_incrementally(lake, dimension, responses, watchlist, dates)

    def update_dimension(dimension: Dimension) -> None:
        feed = DIMENSION_FEEDS[dimension]
        batches = _read_batches(spark, data_dir, dimension)
        import_dimensions(lake, {dimension: _read_versions(spark, data_dir, dimension)})
        import_batches(lake, {feed: batches})
        load_dimension(lake, dimension, processing_dates(batches))
        dates = list_response_dates(spark, data_dir, feed)
        if dimension == COMPANY:
            companies = normalize_company_entries(watchlist)
            DimensionStore(lake, COMPANY).append(
                companies, append_date, may_backdate=True
            )
            dates = dates[:-1]
        load_from_responses(dimension, dates)
        with suppress(MissingBatchError, OutOfOrderLoadError):
            load_dimension(lake, dimension, late_dates)

    run_in_parallel(
        spark, [partial(update_dimension, dimension) for dimension in DIMENSIONS]
    )
    load_from_responses(COMPANY, late_dates)
    return _summarise_all_versions(lake)


def rejected_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and conflicting keys a load would quarantine, per dimension and batch."""

    def find_rejected_keys(dimension: Dimension) -> DataFrame:
        snapshots = dimension.snapshot(_read_batches(spark, data_dir, dimension))
        return (
            validate_snapshots(snapshots, dimension)
            .filter(col("verdict") != ACCEPTED)
            .groupBy(*_common_key(dimension), "processing_date", "verdict")
            .agg(count("*").alias("n_rows"))
        )

    return union_all(find_rejected_keys(dimension) for dimension in DIMENSIONS)


def filing_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes the latest batch would apply to ``dim_filing``."""
    filings, versions = read_tables(spark, data_dir, "filing_rows", "dim_filing")
    latest_batch = filings.filter(
        col("processing_date") == lit(latest_processing_date(filings))
    )
    snapshot = checkpoint(validate_snapshots(FILING.snapshot(latest_batch), FILING))
    merge_key = when(col("action") != INSERT, filing_key(*FILING.keys))
    changes = build_change_set(versions.filter("is_current"), snapshot, FILING)
    return changes.select("action", merge_key.alias("merge_key"), *FILING.values)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense, deterministic surrogate keys to all batch filings not yet in ``dim_filing``."""
    filings, versions = read_tables(spark, data_dir, "filing_rows", "dim_filing")
    max_id = get_max_surrogate_id(versions, FILING)
    return assign_new_key_ids(filter_keyed_filings(filings), versions, FILING, max_id)


def dimension_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions opened, closed and left active by each load, per dimension."""
    versions = {
        dimension: _read_versions(spark, data_dir, dimension)
        for dimension in DIMENSIONS
    }
    return dimension_audits.dimension_churn(versions)


def duplicate_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions in ``dim_filing`` that are duplicated under different surrogate keys."""
    versions = read_table(spark, data_dir, "dim_filing")
    return format_validity_dates(dimension_audits.find_duplicate_rows(versions, FILING))


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings with multiple rows in ``dim_filing`` and count their current rows."""
    return dimension_audits.find_duplicate_keys(
        read_table(spark, data_dir, "dim_filing"), FILING
    )


def dimension_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions in any dimension with a null key, invalid interval or wrong current flag."""
    return union_all(
        dimension_audits.find_interval_violations(
            _read_versions(spark, data_dir, dimension), dimension
        )
        for dimension in DIMENSIONS
    )


def repair_filing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a repaired copy of ``dim_filing``.

    Null keys, duplicates, overlaps and empty intervals are removed, and current flags corrected.
    """
    versions = read_table(spark, data_dir, "dim_filing")
    return format_validity_dates(dimension_audits.repair_history(versions, FILING))


def _common_key(dimension: Dimension) -> list[Column]:
    """Return the key as ``(dimension, cik, member)`` so that all dimensions can be unioned."""
    member = col(dimension.keys[1]) if dimension.keys[1:] else lit(None).cast("string")
    return [lit(dimension.name).alias("dimension"), col("cik"), member.alias("member")]


def _read_versions(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return read_table(spark, data_dir, dimension.table)


def _read_batches(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return read_table(spark, data_dir, DIMENSION_FEEDS[dimension].rows_table)


def _summarise_all_versions(lake: Lake) -> DataFrame:
    def summarize_dimension(dimension: Dimension) -> DataFrame:
        name_col, *key_cols = _common_key(dimension)
        version_id = col(dimension.id_column).alias("version_id")
        attribute = col(dimension.tracked[0]).alias("attribute")
        return _list_versions(DimensionStore(lake, dimension)).select(
            name_col,
            version_id,
            *key_cols,
            attribute,
            "valid_from_date",
            "valid_to_date",
            "is_current",
        )

    return union_all(summarize_dimension(dimension) for dimension in DIMENSIONS)


def _load_batches(
    spark: SparkSession, data_dir: str, dimension: Dimension, close_missing: bool = True
) -> DataFrame:
    store = DimensionStore(Lake.fresh(spark), dimension)
    batches = _read_batches(spark, data_dir, dimension)
    dates = processing_dates(batches)
    setup_tasks = [
        partial(store.adopt, _read_versions(spark, data_dir, dimension)),
        partial(store.snapshots.store, dimension.snapshot(batches), dates),
    ]
    run_in_parallel(spark, setup_tasks)
    store.resume(dates, close_missing)
    return _list_versions(store)


def _list_versions(store: DimensionStore) -> DataFrame:
    return format_validity_dates(store.read().drop("created_at"))
