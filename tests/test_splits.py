"""Test that task count, not task size, grows with flat table size. All data is synthetic."""

import pytest

from ledgerlake.jobs.adoption import import_batches
from ledgerlake.plans.catalog import discover_queries
from ledgerlake.sources import splits
from ledgerlake.sources.feeds import FACTS
from ledgerlake.sources.filesystem import estimate_stored_bytes
from ledgerlake.sources.tables import read_table
from tests.comparing import assert_tables_equal
from tests.rows import DAY_1, DAY_2, fact, write_rows
from tests.settings import session_settings
from tests.task_metrics import (
    max_mean_rows_per_scan_task,
    run_with_plan_nodes,
    get_shuffle_partition_counts,
)

N_FILES, ROWS_PER_FILE = 64, 50
REDUCING_QUERIES = [
    "condense_fact_batches",
    "restated_facts",
    "fact_value_history",
    "latest_reported_facts",
    "fact_batch_changes",
    "approx_value_quantiles",
    "export_filing_fact_documents",
]
SIZED_QUERIES = [
    "restated_facts",
    "build_financial_fact_table",
    "score_unusual_filings",
    "fact_value_history",
    "latest_reported_facts",
    "frame_leaders",
    "fact_batch_changes",
    "condense_fact_batches",
    "approx_value_quantiles",
    "export_filing_fact_documents",
]


def make_fact_rows_for_file(index):
    filing = {"concept": f"C{index // 4:02}", "accn": f"{index // 2:02}"}
    day = (DAY_1, DAY_2)[index % 2]
    return [
        fact(cik, val=cik + index // 2, day=day, **filing)
        for cik in range(ROWS_PER_FILE)
    ]


@pytest.fixture
def many_files(tmp_path, monkeypatch):
    """Write a multi-file table and size each input split to hold two files."""
    for index in range(N_FILES):
        write_rows(
            tmp_path / "many",
            "fact_rows",
            make_fact_rows_for_file(index),
            f"{index}.parquet",
        )
    max_file_bytes = max(
        file.stat().st_size for file in tmp_path.glob("many/*/*.parquet")
    )
    monkeypatch.setattr(splits, "SPLIT_BYTES", max_file_bytes * 5 // 2)
    return str(tmp_path / "many")


@pytest.mark.parametrize("name", REDUCING_QUERIES)
def test_each_scan_task_processes_one_small_split(spark, tmp_path, many_files, name):
    query = discover_queries()[name]
    facts = [row for n in range(N_FILES) for row in make_fact_rows_for_file(n)]
    write_rows(tmp_path / "one", "fact_rows", facts)
    expected = query(spark, str(tmp_path / "one")).toArrow()
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        write_spy = property(lambda df: written_dfs.append(df) or original_write(df))
        patch.setattr(df_class, "write", write_spy)
        result = query(spark, many_files)
    _, plan_nodes = run_with_plan_nodes(written_dfs[0] if written_dfs else result)
    assert max_mean_rows_per_scan_task(plan_nodes) <= 2 * ROWS_PER_FILE
    assert_tables_equal(result.toArrow(), expected)


def test_small_splits_preserve_session_and_file_metadata(spark, many_files):
    original_conf = spark.conf.getAll
    facts = read_table(spark, many_files, "fact_rows")
    assert facts.rdd.getNumPartitions() == N_FILES // 2
    assert facts.select("_metadata.file_name").distinct().count() == N_FILES
    assert (
        spark.sql("SELECT * FROM {facts}", facts=facts).count()
        == N_FILES * ROWS_PER_FILE
    )
    assert facts.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_smaller_session_max_partition_bytes_is_respected(spark, many_files):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            read_table(spark, many_files, "fact_rows").rdd.getNumPartitions() >= N_FILES
        )


def test_silver_table_is_read_in_small_splits(spark, lake, many_files):
    import_batches(lake, {FACTS: read_table(spark, many_files, "fact_rows")})
    silver, plan_nodes = run_with_plan_nodes(read_table(spark, lake.root, "fact_rows"))
    assert silver.num_rows == N_FILES * ROWS_PER_FILE
    assert max_mean_rows_per_scan_task(plan_nodes) <= 4 * ROWS_PER_FILE


@pytest.mark.parametrize("name", SIZED_QUERIES)
def test_shuffles_have_at_least_one_partition_per_split(
    spark, odd_tables, monkeypatch, name
):
    query = discover_queries()[name]
    original_conf = spark.conf.getAll
    expected = query(spark, odd_tables).toArrow()
    table_bytes = estimate_stored_bytes(read_table(spark, odd_tables, "fact_rows"))
    monkeypatch.setattr(splits, "SPLIT_BYTES", table_bytes // 12)
    executions, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    write_spy = property(
        lambda df: executions.append(run_with_plan_nodes(df)) or original_write(df)
    )
    monkeypatch.setattr(df_class, "write", write_spy)
    result = query(spark, odd_tables)
    _, plan_nodes = executions[-1] if executions else run_with_plan_nodes(result)
    assert min(get_shuffle_partition_counts(plan_nodes)) >= 12
    assert_tables_equal(result.toArrow(), expected)
    assert result.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_session_with_enough_shuffle_partitions_is_reused(spark, many_files):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(N_FILES)}):
        assert (
            splits.session_for_shuffle(read_table(spark, many_files, "fact_rows"))
            is spark
        )
