"""Tests for table storage, file layouts, JSON I/O and the shared directory."""

import os
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerlake import runtime
from ledgerlake.jobs.archive import ResponseArchive
from ledgerlake.jobs.dimensions import DimensionStore
from ledgerlake.jobs.ingest import ingest_documents
from ledgerlake.operators.facts import flatten_facts
from ledgerlake.operators.frames import processing_dates
from ledgerlake.operators.snapshots import FILING
from ledgerlake.sources import json_files, layout
from ledgerlake.sources.feeds import FACTS, PRICES
from ledgerlake.sources.filesystem import Location
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versioned import ConcurrentWriteError
from tests.comparing import collect_sorted_rows
from tests.rows import DAY_1, DAY_2, make_fact_body, frame, responses
from tests.settings import simulate_large_tables, session_settings


def collect_column_by_file(df, column):
    """Return a column's non-null values for each Parquet file, in stored order."""
    tables = (
        pq.ParquetFile(urlparse(path).path).read([column]) for path in df.inputFiles()
    )
    return [
        values for table in tables if (values := table[column].drop_null().to_pylist())
    ]


def assert_clustered(values_by_file):
    assert len(values_by_file) > 1
    assert all(values == sorted(values) for values in values_by_file)
    assert all(
        first[-1] <= second[0] for first, second in pairwise(sorted(values_by_file))
    )


def test_replace_requires_all_partition_columns_and_read_prunes_partitions(spark, lake):
    schema = "x int, kind string, processing_date date"
    table = lake.partitioned("table", schema, "kind", "processing_date")
    df = frame(spark, schema, [(1, "a", DAY_1), (2, "a", DAY_2), (3, "b", DAY_2)])
    with pytest.raises(ValueError, match="values to replace"):
        table.replace(df, kind=["a", "b"])
    table.replace(df, kind=["a", "b"], processing_date=[DAY_1, DAY_2])
    assert collect_sorted_rows(table.read(processing_date=[DAY_2]), "x") == [(2,), (3,)]
    (file,) = table.read(kind=["a"], processing_date=[DAY_2]).inputFiles()
    assert f"kind=a/processing_date={DAY_2}" in file


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    table = lake.versioned("table", "k string, x int")

    def upsert_rows(*rows):
        def sum_by_key(combined_df):
            return combined_df.groupBy("k").agg(F.sum("x").cast("int").alias("x"))

        table.upsert(frame(spark, table.schema, list(rows)), col("k"), sum_by_key)
        return table.latest().folders

    v1_folders = upsert_rows(("a", 1), ("b", 1))
    v2_folders = upsert_rows(("b", 2))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]
    assert v1_folders["a"] == v2_folders["a"]
    assert table.unused_folders() == [f"{table.root}/{v1_folders['b']}"]


def test_latest_returns_newest_version_as_history_grows(lake):
    table = lake.versioned("table", "x int")
    for expected_version in range(20):
        base = table.latest()
        assert base.number == expected_version
        table.publish(base, {})


def test_concurrent_write_from_same_base_version_is_rejected(lake):
    table = lake.versioned("table", "x int")
    base = table.latest()
    table.publish(base, {}, writer="first")
    with pytest.raises(ConcurrentWriteError):
        table.publish(base, {}, writer="second")
    assert table.latest().notes == {"writer": "first"}


def test_restore_fails_when_data_files_are_missing(lake):
    table = lake.versioned("table", "x int")
    first_version = table.publish(table.latest(), {"a": "data/gone"})
    with pytest.raises(FileNotFoundError, match="data/gone"):
        table.restore(table.publish(first_version, {}, replacing=["a"]), first_version)


def test_read_table_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="fact_rows.parquet"):
        read_table(spark, str(tmp_path), "fact_rows")


def test_body_column_has_no_dictionary_encoding_or_statistics(spark, lake):
    ingest_documents(
        lake, FACTS, responses(spark, *[make_fact_body("1")] * 9).coalesce(1), [DAY_1]
    )
    (path,) = lake.bronze(FACTS).inputFiles()
    parquet_file = pq.ParquetFile(urlparse(path).path)
    body_chunk = parquet_file.metadata.row_group(0).column(
        parquet_file.schema.names.index("body")
    )
    assert not body_chunk.has_dictionary_page
    assert not body_chunk.is_stats_set


def test_published_marker_cannot_be_overwritten(spark, tmp_path):
    marker = Location(spark, str(tmp_path / "marker"))
    marker.publish_text("first")
    with pytest.raises(FileExistsError):
        marker.publish_text("second")
    assert marker.read_text() == "first"


def test_rebalanced_write_overwrites_with_evenly_sized_files(spark, tmp_path):
    skewed_df = spark.range(9000, numPartitions=1).union(
        spark.range(30, numPartitions=3)
    )
    for target_bytes, n_files in [(100, 10), (300, 4)]:
        stored_df = layout.write_parquet_rebalanced(
            skewed_df, str(tmp_path), 1000, target_bytes
        )
        row_counts = [len(values) for values in collect_column_by_file(stored_df, "id")]
        assert (len(row_counts), sum(row_counts)) == (n_files, 9030)
        assert max(row_counts) - min(row_counts) <= 4


def test_write_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        layout.write_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_clustered_write_spreads_skewed_key_across_files(spark, tmp_path):
    skewed_df = spark.range(4000).withColumn("cik", expr("if(id % 3 = 0, id % 97, 50)"))
    with simulate_large_tables(spark):
        stored_df = layout.write_clustered(
            skewed_df, str(tmp_path), "cik", spread_by="id"
        )
    ciks_by_file = collect_column_by_file(stored_df, "cik")
    assert_clustered(ciks_by_file)
    assert sum(50 in values for values in ciks_by_file) > 1


@pytest.mark.parametrize("open_files", ["0", "4"])
def test_filing_dimension_stays_clustered_by_company(
    spark, lake, sample_tables, open_files
):
    store = DimensionStore(lake, FILING)
    filings_df = read_table(spark, sample_tables, "filing_rows")
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": open_files}
    with simulate_large_tables(spark), session_settings(spark, writer_conf):
        store.adopt(read_table(spark, sample_tables, "dim_filing"))
        assert_clustered(collect_column_by_file(store.current(), "cik"))
        first_date, *later_dates = processing_dates(filings_df)
        for dates in ([first_date], later_dates):
            store.catch_up(filings_df, dates)
            assert_clustered(collect_column_by_file(store.current(), "cik"))


def test_archive_fetch_matches_exact_key_and_prunes_files(spark, lake):
    keys = ["BB.B", "bb.b", "007", "7", "a/b", "Ż"]
    rows = [
        (n, key, DAY_1, datetime(2026, 1, 5), f"line\n{key}")
        for n, key in enumerate(keys)
    ]
    archive = ResponseArchive(lake)
    for _ in range(2):
        archive.store({PRICES: frame(spark, "price_responses", rows)}, [DAY_1])
    for key in keys:
        fetched_df = archive.fetch(PRICES, key)
        assert collect_sorted_rows(fetched_df, "request_key", "body") == [
            (key, f"line\n{key}")
        ]
        assert len(fetched_df.inputFiles()) < len(archive.table.read().inputFiles())


def test_scan_responses_reads_each_file_as_a_response(spark, tmp_path):
    (tmp_path / "BB.B.json").write_text('{\n"name": "Żółć"}', encoding="utf-8")
    modified_at = datetime(2026, 3, 8, 2, 30)
    os.utime(tmp_path / "BB.B.json", (0, modified_at.replace(tzinfo=UTC).timestamp()))
    responses_df = json_files.scan_responses(spark, str(tmp_path), DAY_1)
    assert collect_sorted_rows(responses_df.drop("response_id")) == [
        ("BB.B", DAY_1, modified_at, '{\n"name": "Żółć"}')
    ]


def test_scan_json_arrays_preserves_decimal_precision_and_corrupt_text(spark, tmp_path):
    amount = "12345678901234567890.123456789"
    file_contents = (
        f"[{make_fact_body(amount)},\n{make_fact_body('2')}]",
        "[]",
        '[{"cut":',
    )
    for index, text in enumerate(file_contents):
        (tmp_path / f"{index}.json").write_text(text)
    responses_df = json_files.scan_json_arrays(spark, str(tmp_path), DAY_1)
    assert responses_df.select("response_id").distinct().count() == 4
    assert {("[",), ('{"cut":',)} < set(collect_sorted_rows(responses_df, "body"))
    assert [
        str(val) for (val,) in collect_sorted_rows(flatten_facts(responses_df), "val")
    ] == ["2.000000000", amount]


def test_schema_inference_keeps_fields_present_in_only_some_partitions(spark, tmp_path):
    day_1_df = responses(spark, *({"id": n, "inner": {"a": [1]}} for n in range(20)))
    day_2_df = responses(spark, {"id": "x", "ID": "other", "desk": 4}, day=DAY_2)
    json_files.write_json_arrays(
        day_1_df.union(day_2_df), str(tmp_path), [DAY_1, DAY_2], 200
    )
    assert len(list(Path(tmp_path, f"processing_date={DAY_1}").glob("part-*"))) > 1

    field_paths = [("id",), ("desk",), ("inner", "a"), ("inner", "absent")]
    for requested_paths in (field_paths, None):
        df = json_files.scan_json_inferred(spark, str(tmp_path), requested_paths)
        actual = collect_sorted_rows(
            df.select(*(json_files.nested_field(df, p) for p in field_paths))
        )
        assert len(actual) == 21
        assert (actual[0], actual[-1]) == (
            ("0", None, '["1"]', None),
            ("x", "4", None, None),
        )


def test_explicit_schema_ignores_extra_fields_and_keeps_all_documents(spark, tmp_path):
    partition_dir = tmp_path / f"processing_date={DAY_1}"
    partition_dir.mkdir()
    (partition_dir / "array").write_text('[{"a": 1, "b": 2, "c": [7]},\n {"A": 3}]')
    # Simulate corruption with a truncated file.
    (partition_dir / "damaged").write_text('[{"a": 4},\n')
    parsed_df = json_files.scan_json_typed(
        spark, str(tmp_path), "struct<a: int, c: array<struct<>>>"
    )
    assert collect_sorted_rows(parsed_df, "document.a", "corrupt_text") == [
        (None, None),
        (None, "["),
        (1, None),
        (4, None),
    ]


def test_scan_json_lines_preserves_corrupt_text(spark, tmp_path):
    bodies = ['{\n"a": 1}', '[{"a": 2}, {"a": 3}]', '{"a":', "7", " ", None]
    json_files.write_json_lines(responses(spark, *bodies), str(tmp_path), [DAY_1])
    parsed_df = json_files.scan_json_lines(spark, str(tmp_path), "struct<a: int>")
    assert collect_sorted_rows(parsed_df, "document.a", "corrupt_text") == [
        (None, "7"),
        (None, '{"a":'),
        *((a, None) for a in (1, 2, 3)),
    ]


def test_checkpoint_writes_to_configured_directory(spark):
    shared_dir = Path(spark.conf.get(runtime.SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = runtime.checkpoint(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert runtime.new_shared_path(spark, "lake").startswith(str(shared_dir))


def test_cluster_requires_shared_directory_setting():
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.create_temp_folder("yarn")


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_cleanup_drops_intermediate_tables_and_keeps_result_until_scope_exit(spark):
    working_dir = Path(
        spark.conf.get(runtime.SHARED_FOLDER_SETTING), runtime.WORKING_FOLDER
    )
    existing_tables = set(working_dir.glob("table-*"))

    def compute():
        steps = [lambda: runtime.materialize(spark.range(3))] * 2
        first_df, second_df = runtime.run_in_parallel(spark, steps)
        return first_df.union(second_df)

    with runtime.working_tables(spark):
        result_df = runtime.materialize_and_clean_up(spark, compute)
        assert (
            result_df.count(),
            len(set(working_dir.glob("table-*")) - existing_tables),
        ) == (6, 1)
    assert set(working_dir.glob("table-*")) == existing_tables
