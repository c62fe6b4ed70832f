"""Tests for the corpus query CLI, run in the shared Spark session."""

import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.__main__ import QUERIES
from ledgerlake.llm.command_line import run_command
from tests.comparing import collect_sorted_rows


def test_writes_query_result_to_output_path(spark, sample_tables, tmp_path):
    output_path = str(tmp_path / "verdicts")
    run_command(
        QUERIES, ["url_verdicts", "--input", sample_tables, "--output", output_path]
    )
    expected_df = queries.url_verdicts(spark, sample_tables)
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        expected_df
    )


def test_exits_on_unknown_query(tmp_path):
    with pytest.raises(SystemExit):
        run_command(
            QUERIES, ["unheard", "--input", str(tmp_path), "--output", str(tmp_path)]
        )
