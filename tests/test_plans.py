"""Test physical plan properties that matter at scale but would go unnoticed on small inputs."""

import re

import pytest

from ledgerlake.jobs.refine import FLATTENERS, route_rows
from ledgerlake.plans.catalog import discover_queries
from ledgerlake.sources.feeds import ENTITY_FEEDS
from ledgerlake.sources.tables import read_table
from tests.settings import simulate_large_tables

QUERIES = discover_queries()
# Queries that use only joins, aggregations and windows, without materializing a table.
SINGLE_PLAN_QUERIES = (
    "amendment_links annual_financial_ratios approx_concept_coverage approx_value_quantiles "
    "balance_sheet_breaks bar_on_date check_date_texts column_completeness company_profile "
    "company_ticker_timeline concept_catalog concept_series concept_value_matrix daily_valuation "
    "derive_single_quarters dimension_interval_audit fact_batch_changes fact_value_history "
    "filing_activity_rollup filing_delays filing_market_reaction filing_volume_reaction "
    "first_listings fit_earnings_response flatten_filings_all_columns frame_leaders "
    "implausible_bars json_key_inventory latest_reported_facts market_beta market_index "
    "missing_bars monthly_bars price_revisions price_worklist reconcile_facts_with_filings "
    "rejected_snapshot_keys repair_filing_history request_key_mismatches restated_facts "
    "returns_and_volatility revenue_growth split_adjusted_closes symbol_date_grid trading_days "
    "unanswered_requests usd_duration_concepts dimension_churn empty_documents industry_returns "
    "condense_fact_batches max_drawdowns overdue_reports retry_outcomes"
).split()
# Queries that do most of their work in materialized intermediate steps.
MULTI_STEP_QUERIES = (
    "load_company_dimension load_ticker_dimension load_filing_dimension build_price_fact_table "
    "build_financial_fact_table joint_filer_groups ticker_lineage stream_ingest_feeds "
    "stream_new_facts stream_latest_bars stream_filing_register stream_ticker_history "
    "stream_pair_responses infer_missing_industries score_unusual_filings resolve_dead_letters "
    "forecast_quarterly_revenue"
).split()
# These use a broadcast or a single-partition sort on a table with only one row per calendar day.
CALENDAR_BROADCAST_QUERIES = {
    "filing_market_reaction",
    "market_beta",
    "missing_bars",
    "symbol_date_grid",
}
CALENDAR_SORT_QUERIES = {"market_index", "trading_days"}


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with simulate_large_tables(spark):
        yield get_plan


@pytest.fixture
def all_plans(spark, explain, monkeypatch):
    """Return a function that captures the plans of a query's result, writes and checkpoints."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(action):
        return lambda df: plans.append(explain(df)) or action(df)

    monkeypatch.setattr(df_class, "write", property(record_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "checkpoint", record_plan(df_class.checkpoint))
    return lambda name, data_dir: [explain(QUERIES[name](spark, data_dir)), *plans]


@pytest.mark.parametrize("name", MULTI_STEP_QUERIES)
def test_multi_step_queries_avoid_single_partitions_broadcasts_and_python_udfs(
    all_plans, odd_tables, name
):
    forbidden = "CartesianProduct|NestedLoop|EvalPython|InPandas|BroadcastExchange|SinglePartition"
    assert not re.findall(forbidden, "".join(all_plans(name, odd_tables)))


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plans_stay_distributed_and_in_the_jvm(all_plans, sample_tables, name):
    result_plan, *intermediate_plans = all_plans(name, sample_tables)
    plan = "".join([result_plan, *intermediate_plans])
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|ExistingRDD", plan
    )
    assert ("BroadcastExchange" in plan) == (name in CALENDAR_BROADCAST_QUERIES)
    assert ("SinglePartition" in plan) == (name in CALENDAR_SORT_QUERIES)
    assert result_plan.count("row_number(), 1, Partial") >= result_plan.count(
        " AS _rank#"
    )


@pytest.mark.parametrize("feed", ENTITY_FEEDS, ids=lambda feed: feed.source)
def test_refinement_avoids_redundant_parsing_and_shuffles(
    spark, explain, sample_tables, feed
):
    responses = read_table(spark, sample_tables, feed.responses_table)
    plan = explain(route_rows(FLATTENERS[feed](responses), feed))
    assert "Exchange" not in plan
    # Parsed once with the schema, and once as text for bodies that do not match the schema.
    assert plan.count("from_json(StructField(envelope") == 2
    assert (
        plan.count(
            "from_json(StructField(envelope,MapType(StringType,ArrayType(StructType"
        )
        == 1
    )


def test_concept_filters_and_projections_are_pushed_down(spark, explain, sample_tables):
    plan = explain(QUERIES["revenue_growth"](spark, sample_tables))
    assert re.search(r"PushedFilters: .*EqualTo\(fact_name,Revenues\)", plan)
    assert not re.search("ReadSchema: .*(entity_name|frame)", plan)


@pytest.mark.parametrize("name", ["frame_leaders", "first_listings"])
def test_window_group_limit_is_applied_before_shuffle(
    spark, explain, sample_tables, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain(QUERIES[name](spark, sample_tables))
    )
