"""Tests that facts are grouped in one shuffle unless skew or duplicates require pre-aggregation.

All rows, including the invalid ones, are synthetic.
"""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from ledgerlake.analytics import figures, warehouse
from ledgerlake.operators import groups
from ledgerlake.sources.tables import read_tables
from tests.comparing import assert_matches_reference_sql, collect_sorted_rows
from tests.odd_tables import BATCH_DATES, EdgeCaseTableGenerator
from tests.rows import fact, write_rows
from tests.settings import simulate_large_tables
from tests.task_metrics import run_with_plan_nodes, count_shuffled_rows

ANALYSES = {
    "build_financial_fact_table": (
        warehouse.financial_fact_table,
        ["dim_company", "dim_filing"],
    ),
    "latest_reported_facts": (figures.latest_reported_facts, []),
    "fact_value_history": (figures.fact_value_history, []),
}
N_HOT_KEY_ROWS = 3000


def batch(day):
    return [
        fact(
            cik,
            concept=concept,
            val=cik % filing_number,
            accn=f"1-25-{filing_number}",
            day=day,
            filed=filed,
        )
        for cik in range(150)
        for concept in ("Assets", "Revenues")
        for filing_number, filed in ((2, "2026-01-02"), (3, "2026-02-02"))
    ]


def flag_explicit_repartitions(shuffles):
    return [
        node.shuffleOrigin().toString() == "REPARTITION_BY_NUM" for node in shuffles
    ]


@pytest.fixture
def fact_shuffles(spark, tmp_path):
    """Provide a runner that checks an analysis against its SQL and returns its fact shuffles."""

    def run_analysis(name, splits):
        generator, (analysis, dimensions) = (
            EdgeCaseTableGenerator(seed=1),
            ANALYSES[name],
        )
        for split_index, rows in enumerate(splits):
            write_rows(tmp_path, "fact_rows", rows, f"{split_index}.parquet")
        for dimension in dimensions:
            write_rows(tmp_path, dimension, getattr(generator, dimension)())
        with simulate_large_tables(spark):
            tables = read_tables(spark, str(tmp_path), "fact_rows", *dimensions)
            result, plan_nodes = run_with_plan_nodes(analysis(*tables))
        assert_matches_reference_sql(result, name, str(tmp_path))
        shuffles = (node for node in plan_nodes if node.nodeName() == "Exchange")
        return [node for node in shuffles if "fact_name" in node.schema().fieldNames()]

    return run_analysis


def test_fact_table_looks_up_filings_without_extra_shuffle(fact_shuffles):
    company_shuffle, *filing_shuffles = fact_shuffles(
        "build_financial_fact_table", map(batch, BATCH_DATES)
    )
    assert flag_explicit_repartitions(filing_shuffles) == [True]
    assert count_shuffled_rows([company_shuffle]) == len(batch(BATCH_DATES[0]))


def test_latest_reported_facts_uses_one_shuffle(fact_shuffles):
    (shuffle,) = fact_shuffles("latest_reported_facts", map(batch, BATCH_DATES))
    assert shuffle.numPartitions() == groups.PARTITIONS_PER_SPLIT * len(BATCH_DATES)
    assert "filed DATE" in shuffle.schema().toDDL()


def test_hot_key_filing_count_is_distributed_across_tasks(fact_shuffles):
    splits = [
        batch(day) + [fact(accn=str(n), day=day) for n in range(N_HOT_KEY_ROWS)]
        for day in BATCH_DATES
    ]
    group_shuffle, figure_shuffle, filing_shuffle = fact_shuffles(
        "latest_reported_facts", splits
    )
    assert "accn" in filing_shuffle.outputPartitioning().toString()
    assert count_shuffled_rows([group_shuffle, figure_shuffle]) < N_HOT_KEY_ROWS


def test_fact_value_history_uses_one_shuffle(fact_shuffles):
    assert flag_explicit_repartitions(
        fact_shuffles("fact_value_history", map(batch, BATCH_DATES))
    ) == [True]


def test_hot_key_history_shuffles_one_row_per_day_and_split(fact_shuffles):
    def make_hot_key_rows(day):
        return [
            fact(
                val=n % 5 // 2 % 2, accn=str(n), day=day, filed=f"2026-03-0{n % 5 + 1}"
            )
            for n in range(N_HOT_KEY_ROWS)
        ]

    shuffles = fact_shuffles(
        "fact_value_history",
        [batch(day) + make_hot_key_rows(day) for day in BATCH_DATES],
    )
    assert flag_explicit_repartitions(shuffles) == [True, False, False]
    assert count_shuffled_rows(shuffles) < N_HOT_KEY_ROWS


@pytest.mark.parametrize("name", ANALYSES)
@pytest.mark.parametrize("n_hot", [0, N_HOT_KEY_ROWS])
def test_repartitioning_handles_nulls_duplicates_and_invalid_dates(
    fact_shuffles, name, n_hot
):
    edge_case_rows = EdgeCaseTableGenerator(seed=2).fact_rows()
    null_rows = [
        fact(**{key: None})
        for key in ("cik", "concept", "unit", "start", "accn", "val")
    ]
    hot_key_rows = [fact(val=i % 3) for i in range(n_hot)]
    splits = [
        [*batch(day), *edge_case_rows[n::8], *null_rows, *null_rows, *hot_key_rows]
        for n, day in enumerate(BATCH_DATES)
    ]
    assert any(flag_explicit_repartitions(fact_shuffles(name, splits)))


@pytest.mark.parametrize("name", ANALYSES)
def test_rows_are_deduplicated_before_shuffle(fact_shuffles, name):
    splits = [batch(day) + [fact(day=day)] * N_HOT_KEY_ROWS for day in BATCH_DATES]
    assert (
        count_shuffled_rows(fact_shuffles(name, splits))
        < len(BATCH_DATES) * N_HOT_KEY_ROWS / 3
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_batches_in_same_split_are_aggregated_map_side(fact_shuffles, name):
    rows = [row for day in BATCH_DATES for row in batch(day)]
    splits_by_company = [
        [row for row in rows if row[0] % 4 == split_index] for split_index in range(4)
    ]
    assert count_shuffled_rows(fact_shuffles(name, splits_by_company)) < len(rows)


@pytest.mark.parametrize("name", ANALYSES)
def test_empty_splits_shuffle_no_rows(fact_shuffles, name):
    assert count_shuffled_rows(fact_shuffles(name, [[], [], []])) == 0


@pytest.mark.parametrize("hot", [7, None])
@pytest.mark.parametrize("max_buckets", [groups.MAX_BUCKETS, 5])
def test_hot_key_rows_stay_in_input_partitions(spark, monkeypatch, hot, max_buckets):
    monkeypatch.setattr(groups, "MAX_BUCKETS", max_buckets)
    cik = when(col("id") % 5 == 0, hot).otherwise(col("id") % 1000 + 100)
    input_df = spark.range(8000, numPartitions=8).withColumn("cik", cik)
    repartitioned_df, remaining_df = groups.partition_by_group(
        input_df, ["cik"], ["cik", "id"]
    )

    assert collect_sorted_rows(
        repartitioned_df.union(remaining_df)
    ) == collect_sorted_rows(input_df)
    assert (
        repartitioned_df.select("cik").intersect(remaining_df.select("cik")).isEmpty()
    )
    assert remaining_df.filter(col("cik").eqNullSafe(hot)).count() == 1600
    for df in (repartitioned_df, remaining_df):
        assert max(
            collect_sorted_rows(df.groupBy(spark_partition_id()).count(), "count")
        ) <= (750,)
