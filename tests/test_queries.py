"""Test the built-in queries against their reference SQL on sample, edge-case and empty tables."""

import re
from inspect import getdoc
from pathlib import Path

import pytest

from ledgerlake.plans.catalog import discover_queries
from tests.comparing import assert_matches_reference_sql

QUERIES = discover_queries()
QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = {
    name: re.findall(r"\w+", columns)
    for name, columns in re.findall(
        r"^### (\w+)$.*?^- Returns: (.*?)\.$", QUERY_DOCS, re.M | re.S
    )
}
# Results are approximate, model-based or free-form. See test_estimates, test_models and test_exports.
QUERIES_WITHOUT_REFERENCE_SQL = {
    "approx_concept_coverage",
    "approx_value_quantiles",
    "cluster_symbols_by_returns",
    "comoving_symbol_pairs",
    "export_filing_fact_documents",
    "forecast_quarterly_revenue",
    "infer_missing_industries",
    "predict_amendments",
    "score_unusual_filings",
}


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_condensing_fact_batches_preserves_query_results(
    spark, sample_tables, tmp_path
):
    condensed = QUERIES["condense_fact_batches"](spark, sample_tables)
    condensed.write.parquet(str(tmp_path / "fact_rows.parquet"))
    for name in (
        "fact_value_history",
        "frame_leaders",
        "latest_reported_facts",
        "restated_facts",
    ):
        result = QUERIES[name](spark, str(tmp_path)).toArrow()
        assert_matches_reference_sql(result, name, sample_tables)


def test_every_query_has_docstring():
    assert all(getdoc(query) for query in QUERIES.values())


def test_documented_queries_match_catalog():
    assert DOCUMENTED_COLUMNS.keys() == QUERIES.keys()
