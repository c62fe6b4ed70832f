"""Test that rows with a hot key are distributed across tasks or reduced before the shuffle."""

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id, when

from ledgerlake.analytics import warehouse
from ledgerlake.functions.dates import OPEN_END_DATE
from ledgerlake.models import industries
from ledgerlake.operators import components, timelines
from ledgerlake.operators.directory import filter_watchlist
from ledgerlake.operators.joins import (
    BLOOM_FILTER_WORDS,
    salted_join,
    split_by_bloom_filter,
    prepare_for_skew_join,
)
from ledgerlake.operators.numbering import number_within_groups
from ledgerlake.operators.scd2 import as_current_versions, scd2_merge
from ledgerlake.operators.snapshots import ACCEPTED, COMPANY
from ledgerlake.operators.timelines import join_as_of, timeline_from_versions
from ledgerlake.plans.catalog import discover_queries
from tests.comparing import assert_matches_reference_sql, collect_sorted_rows
from tests.rows import DAY_1, DAY_2, frame
from tests.settings import simulate_large_tables, session_settings

N_ROWS = 12_000
HOT_KEY = 7


@pytest.fixture(autouse=True)
def kilobytes_count_as_skew(spark):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with simulate_large_tables(spark), session_settings(spark, settings):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which 90% of rows have the hot CIK."""
    cik = when(col("id") % 10 == 0, col("id")).otherwise(HOT_KEY)
    return spark.range(N_ROWS, numPartitions=8).withColumns(
        {"cik": cik, "day": lit(DAY_2)}
    )


def max_task_row_fraction(df):
    """Return the largest fraction of rows produced by a single task."""
    task_ids = df.select("*", spark_partition_id().alias("task")).toArrow()["task"]
    return max(task_ids.value_counts().field("counts").to_pylist()) / len(task_ids)


def test_join_with_aggregate_stays_skewed_unless_prepared_for_skew_join(rows):
    counts = rows.groupBy("cik").count()
    assert max_task_row_fraction(rows.join(counts, "cik")) > 0.9
    assert max_task_row_fraction(rows.join(prepare_for_skew_join(counts), "cik")) < 0.2


def test_bloom_filter_split_has_no_false_negatives_and_avoids_shuffle(spark):
    matching_keys = [-(2**63), -1, 63, 64]
    colliding_key = 63 + 64 * BLOOM_FILTER_WORDS
    df, keys_df = (
        frame(
            spark, "id bigint", [(key,) for key in [None, *matching_keys, *extra_keys]]
        )
        for extra_keys in ([1, 65, colliding_key], [])
    )
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, "id")
    assert collect_sorted_rows(candidates_df) == [
        (key,) for key in [*matching_keys, colliding_key]
    ]
    assert collect_sorted_rows(unmatched_df) == [(None,), (1,), (65,)]
    assert (
        "hashpartitioning"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )


def test_as_of_join_distributes_hot_key(spark, rows):
    schema = "cik bigint, company_id bigint, valid_from_date date, valid_to_date date"
    versions = frame(spark, schema, [(HOT_KEY, 1, DAY_1, OPEN_END_DATE)])
    timeline = timeline_from_versions(versions, ["cik"], ["company_id"])
    assert max_task_row_fraction(join_as_of(rows, timeline, ["cik"], "day")) < 0.2


def test_watchlist_filter_distributes_hot_key(spark, rows):
    watchlist = frame(spark, "cik bigint", [(HOT_KEY,)] * 3)
    assert max_task_row_fraction(filter_watchlist(rows, watchlist)) < 0.2


def test_number_within_groups_keeps_hot_key_distributed(rows):
    assert (
        max_task_row_fraction(number_within_groups(rows, "cik", ["id"], "place")) < 0.2
    )


def test_scd2_merge_distributes_current_versions_of_hot_key(spark, rows):
    names = rows.select("id", "cik", col("id").cast("string").alias("company_name"))
    schema = f"{COMPANY.values_schema}, processing_date date, verdict string"
    snapshot = frame(spark, schema, [(HOT_KEY, "1", DAY_2, ACCEPTED)])
    merged = scd2_merge(as_current_versions(names, DAY_1), snapshot, [DAY_2], COMPANY)
    assert max_task_row_fraction(merged.carried) < 0.2
    assert merged.carried.filter("closed_on IS NULL").count() == 1


def test_salted_join_splits_right_side_when_left_barely_exceeds_threshold(rows):
    left = rows.filter("id < 25").select("cik", col("id").alias("left_id"))
    assert (
        max_task_row_fraction(salted_join(left, rows, ["cik"], rows_per_piece=20)) < 0.2
    )


@pytest.fixture
def shares_of(monkeypatch):
    """Return a helper that spies on a function and records each result's ``max_task_row_fraction``."""
    monkeypatch.setattr(salted_join, "__defaults__", (100,))

    def spy_on(module, name):
        fractions, original = [], getattr(module, name)

        def wrapper(*args):
            result = original(*args)
            fractions.append(max_task_row_fraction(result))
            return result

        monkeypatch.setattr(module, name, wrapper)
        return fractions

    return spy_on


def test_industry_classifier_distributes_hot_concept(rows, shares_of):
    fractions = shares_of(industries, "salted_join")
    usage = rows.selectExpr("id AS cik", "string(cik) AS fact_name")
    labels = rows.filter("id < 500").selectExpr("id AS cik", "string(id % 20) AS sic")
    assert industries.classify_companies(usage, labels).count() == N_ROWS
    assert max(fractions) < 0.25


def test_both_ticker_timeline_joins_distribute_hot_key(spark, rows, shares_of):
    fractions = shares_of(warehouse, "salted_join")
    names = rows.selectExpr("id AS company_id", "cik", "'Alder Co' AS company_name")
    tickers = spark.range(101).selectExpr(
        "id AS ticker_id",
        f"{HOT_KEY} AS cik",
        "'AAA' AS ticker",
        "'North' AS exchange_name",
    )
    versions = (as_current_versions(df, DAY_1) for df in (names, tickers))
    warehouse.company_ticker_timeline(*versions)
    assert len(fractions) == 2 and max(fractions) < 0.25


def test_pointer_jumping_distributes_hub_node(rows, shares_of):
    fractions = shares_of(components, "_followed")
    labels = components.components_from_memberships(
        rows.select("id", "cik"), "id", "cik"
    )
    assert labels.select("component").distinct().count() == 1 + N_ROWS // 10
    assert max(fractions) < 0.25


def test_as_of_join_buckets_long_history_into_bounded_epochs(spark):
    def make_date_rows(n, step, name):
        day = date_add(lit(DAY_1), (col("id") * step).cast("int")).alias(name)
        return spark.range(n).select(
            lit(HOT_KEY).alias("cik"), day, col("id").alias(f"{name}_id")
        )

    timeline = timelines.timeline_from_changes(
        make_date_rows(200, 3, "start"), ["cik"], "start"
    )
    result = join_as_of(make_date_rows(700, 1, "day"), timeline, ["cik"], "day")
    assert collect_sorted_rows(result, "day_id", "start_id") == [
        (n, min(n // 3, 199)) for n in range(700)
    ]
    epoch = timelines._epoch_index(
        col("span_from"), timelines._epoch_boundaries(timeline, ["cik"])
    )
    assert max(collect_sorted_rows(timeline.groupBy(epoch).count(), "count")) == (
        timelines.SPANS_PER_EPOCH,
    )


def test_joint_filer_groups_match_reference_sql_without_broadcast(spark, odd_tables):
    name = "joint_filer_groups"
    assert_matches_reference_sql(
        discover_queries()[name](spark, odd_tables).toArrow(), name, odd_tables
    )
