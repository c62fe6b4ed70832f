"""Test that missing batches are distinguished from empty ones, whichever job ingests them."""

from pathlib import Path

import pytest

from ledgerlake.jobs.adoption import import_batches
from ledgerlake.jobs.backfill import Backfill
from ledgerlake.jobs.daily import load_dimension, run_dimension_loads
from ledgerlake.jobs.dimensions import DimensionStore
from ledgerlake.jobs.ingest import ingest_documents
from ledgerlake.jobs.refine import refine_feed, run_refinement
from ledgerlake.operators.snapshots import COMPANY
from ledgerlake.sources.feeds import FACTS, PRICES
from ledgerlake.sources.partitioned import PartitionedTable
from ledgerlake.sources.progress import MissingBatchError
from ledgerlake.streaming.ingest import FeedIngestion
from tests.comparing import collect_sorted_rows
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    bar,
    make_fact_body,
    frame,
    responses,
    write_rows,
)

DATES = [DAY_1, DAY_2, DAY_3]


def ingest_facts(lake, day, *bodies):
    ingest_documents(lake, FACTS, responses(lake.spark, *bodies, day=day), [day])


def get_file_mtimes(lake):
    return {path: path.stat().st_mtime_ns for path in Path(lake.root).rglob("*")}


def test_refinement_and_backfill_preserve_imported_rows(spark, lake):
    import_batches(lake, {PRICES: frame(spark, "price_rows", [bar()])})
    assert Backfill(lake, PRICES).run(DATES) == []
    with pytest.raises(MissingBatchError):
        run_refinement(lake, DAY_1)
    ingest_facts(lake, DAY_1, make_fact_body("1"))
    run_refinement(lake, DAY_1)
    assert (lake.silver(PRICES).count(), lake.silver(FACTS).count()) == (1, 1)


def test_backfill_refines_late_and_reingested_batches(lake):
    assert Backfill(lake, FACTS).run(DATES) == []
    for value in (1, 2):
        ingest_facts(lake, DAY_2, make_fact_body(str(value)))
        assert Backfill(lake, FACTS).run(DATES) == [DAY_2]
        assert collect_sorted_rows(lake.silver(FACTS), "val") == [(value,)]


def test_partially_ingested_batch_is_not_refined(lake, monkeypatch):
    ingest_facts(lake, DAY_1, make_fact_body("1"))
    monkeypatch.setattr(PartitionedTable, "overwrite_partitions", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ingest_facts(lake, DAY_1)
    with pytest.raises(MissingBatchError):
        refine_feed(lake, FACTS, [DAY_1])


def test_empty_batch_closes_all_versions_but_missing_batch_raises(lake):
    ingest_facts(lake, DAY_1, make_fact_body("1"))
    run_refinement(lake, DAY_1)
    ingest_facts(lake, DAY_2)
    mtimes_before = get_file_mtimes(lake)
    with pytest.raises(MissingBatchError, match="company_tickers"):
        run_dimension_loads(lake, DAY_1)
    for unrefined_date in (DAY_2, DAY_3):
        with pytest.raises(MissingBatchError, match=str(unrefined_date)):
            load_dimension(lake, COMPANY, [DAY_1, unrefined_date])
    assert get_file_mtimes(lake) == mtimes_before

    run_refinement(lake, DAY_2)
    load_dimension(lake, COMPANY, [DAY_1, DAY_2])
    assert collect_sorted_rows(
        DimensionStore(lake, COMPANY).read(), "cik", "valid_to_date"
    ) == [(7, DAY_2)]


def test_responses_ingested_by_both_stream_and_batch_are_refined_once(lake, tmp_path):
    bodies = make_fact_body("1"), make_fact_body("2")
    write_rows(
        tmp_path, "fact_responses", collect_sorted_rows(responses(lake.spark, *bodies))
    )
    FeedIngestion(lake).catch_up(str(tmp_path))
    for _ in range(2):
        run_refinement(lake, DAY_1)
        assert collect_sorted_rows(lake.silver(FACTS), "val") == [(1,), (2,)]
        ingest_facts(lake, DAY_1, bodies[0])
    with pytest.raises(ValueError, match="its own"):
        FeedIngestion(lake).catch_up(lake.root)
