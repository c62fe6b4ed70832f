"""Tests comparing approximate distinct counts and quantiles with exact results."""

import math

import pytest

from ledgerlake.plans.models.queries import (
    approx_concept_coverage,
    approx_value_quantiles,
)
from tests.comparing import run_sql
from tests.rows import DAY_1, DAY_2, fact, write_rows

EXACT_COVERAGE_SQL = """
    SELECT fact_name, processing_date, count(*), count(DISTINCT cik), count(DISTINCT accn)
    FROM fact_rows
    GROUP BY GROUPING SETS ((fact_name, processing_date), (fact_name))
"""
SORTED_VALUES_SQL = """
    SELECT fact_name, unit_name, fy, list(val::VARCHAR::DOUBLE ORDER BY val)
    FROM (SELECT DISTINCT cik, accn, fact_name, unit_name, fy, period_start, period_end, val
          FROM fact_rows)
    WHERE cik IS NOT NULL AND accn IS NOT NULL AND fy IS NOT NULL AND val IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture(scope="module")
def wide_tables(tmp_path_factory):
    """Write one concept too high-cardinality for exact sketch counts, and one with null keys."""
    rows = [
        fact(cik=n, accn=str(n // 2), val=(n - 900) ** 3, day=day)
        for day, first_cik in [(DAY_1, 0), (DAY_2, 10_000)]
        for n in range(first_cik, first_cik + 30_000)
    ]
    tables_dir = tmp_path_factory.mktemp("wide")
    write_rows(
        tables_dir, "fact_rows", [*rows, fact(cik=None, accn=None, concept="Assets")]
    )
    return str(tables_dir)


@pytest.fixture(params=["wide_tables", "odd_tables", "sample_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_coverage_is_within_five_percent(spark, data_dir):
    actual = {
        row[:2]: row[2:] for row in approx_concept_coverage(spark, data_dir).collect()
    }
    expected = {
        row[:2]: row[2:] for row in query_exact_rows(EXACT_COVERAGE_SQL, data_dir)
    }
    assert actual.keys() == expected.keys()
    for group, (n_rows, *distinct_counts) in expected.items():
        assert actual[group][0] == n_rows
        assert list(actual[group][1:]) == pytest.approx(distinct_counts, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    actual = {
        row[:3]: row[3:] for row in approx_value_quantiles(spark, data_dir).collect()
    }
    expected = {
        row[:3]: row[3] for row in query_exact_rows(SORTED_VALUES_SQL, data_dir)
    }
    assert actual.keys() == expected.keys()
    for group, values in expected.items():
        n_values, *estimates = actual[group]
        assert n_values == len(values)
        for percentile, estimate in zip((5, 50, 95), estimates, strict=True):
            low, high = (
                values[math.ceil(n_values * (percentile + offset) / 100) - 1]
                for offset in (-1, 1)
            )
            assert low <= estimate <= high
