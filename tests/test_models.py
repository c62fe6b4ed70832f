"""Test the ML and LSH models against brute-force results, synthetic patterns and held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from ledgerlake.models.amendment_risk import predict_amendments
from ledgerlake.models.industries import infer_missing_industries
from ledgerlake.models.peer_clusters import cluster_symbols_by_returns, cluster_vectors
from ledgerlake.models.similarity import comoving_symbol_pairs
from ledgerlake.models.unusual_filings import (
    compute_company_baselines,
    score_unusual_filings,
)
from ledgerlake.plans.models import queries
from ledgerlake.plans.statements import statement
from tests.comparing import collect_sorted_rows, run_sql
from tests.rows import DAY_1, bar, fact, filing, frame, write_rows

CUTOFF = date(2025, 6, 1)


@pytest.fixture(scope="module")
def price_tables(tmp_path_factory):
    """Write prices for six symbol groups with varying noise, plus duplicate and unusable series."""
    rng = np.random.default_rng(0)
    groups = rng.normal(0, 0.02, (6, 90))
    series = {f"S{n}": groups[n % 6] + rng.normal(0, 0.0002 * n, 90) for n in range(60)}
    series |= {f"COPY{n}": series["S1"] for n in range(30)}
    series |= {
        "FLAT": np.zeros(90),
        "SHORT": groups[0][:60],
        "SPLIT": [*groups[0][:89], -0.5],
    }
    rows = [
        bar(symbol, DAY_1 + timedelta(offset), close)
        for symbol, returns in series.items()
        for offset, close in enumerate(np.cumprod(np.add(1, returns)).tolist())
        if (symbol, offset % 20) != ("S2", 5)
    ]
    invalid_rows = [
        bar(None),
        bar("S0", None),
        bar("S0", close=math.nan),
        bar("S0", close=-1.0),
    ]
    data_dir = tmp_path_factory.mktemp("prices")
    write_rows(data_dir, "price_rows", rows + rows[:40] + invalid_rows)
    return str(data_dir)


def compute_expected_vectors(data_dir):
    returns = run_sql(statement("daily_returns"), data_dir).to_pandas()
    matrix = returns.pivot(index="symbol", columns="trade_date", values="daily_return")
    matrix = matrix[matrix.count(axis=1) >= 60].fillna(0).clip(-0.1, 0.1)
    rows = zip(matrix.index, matrix.to_numpy(), strict=True)
    return {symbol: row / np.linalg.norm(row) for symbol, row in rows if row.any()}


def compute_roc_auc(rows):
    positives = np.array([row.risk for row in rows if row.amended])[:, None]
    negatives = np.array([row.risk for row in rows if not row.amended])
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def compute_accuracy_gain(rows):
    label_counts = Counter(
        row.known_sic for row in rows if row.known_sic and not row.is_held_out
    )
    ((majority_label, _),) = label_counts.most_common(1)
    held_out = [(row.known_sic, row.predicted_sic) for row in rows if row.is_held_out]
    return np.mean(
        [(label == pred) - (label == majority_label) for label, pred in held_out]
    )


@pytest.mark.parametrize("tables", ["price_tables", "large_tables"])
def test_comoving_pairs_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = compute_expected_vectors(data_dir)
    similarities = {
        (a, b): vectors[a] @ vectors[b] for a, b in combinations(sorted(vectors), 2)
    }
    expected = {pair: value for pair, value in similarities.items() if value >= 0.9}

    rows = collect_sorted_rows(queries.comoving_symbol_pairs(spark, data_dir))
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(rows) == len(actual) >= 0.98 * len(expected) > 0
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})


def test_comoving_pairs_reject_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        comoving_symbol_pairs(frame(spark, "price_rows", []), threshold=1.5)


@pytest.mark.parametrize("tables", ["price_tables", "large_tables"])
def test_clustering_converges_to_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = compute_expected_vectors(data_dir)
    rows = queries.cluster_symbols_by_returns(spark, data_dir).collect()
    assert sorted(row.symbol for row in rows) == sorted(vectors)

    points = np.array([vectors[row.symbol] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) <= set(range(12))
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    distances = np.linalg.norm(
        points - np.array([centroids[label] for label in labels]), axis=1
    )
    min_distances = np.min(
        [np.linalg.norm(points - c, axis=1) for c in centroids.values()], axis=0
    )
    assert [row.distance for row in rows] == pytest.approx(distances.tolist(), abs=1e-9)
    assert np.mean(distances <= min_distances + 1e-9) >= 0.95
    assert np.sum(distances**2) <= 0.9 * np.sum((points - points.mean(axis=0)) ** 2)


def test_fewer_symbols_than_clusters(spark):
    closes = [(DAY_1 + timedelta(offset), 10.0 + offset % 3) for offset in range(70)]
    rows = [bar(symbol, *close) for symbol in "AB" for close in closes]
    clusters = cluster_symbols_by_returns(frame(spark, "price_rows", rows))
    assert collect_sorted_rows(clusters, "symbol", "n_returns", "distance") == [
        ("A", 69, 0),
        ("B", 69, 0),
    ]


def make_filing_history():
    """Generate quarterly filings for 120 companies, a third of which amend most of their reports."""
    rng = random.Random(1)
    batch_date = date(2026, 6, 1)
    rows = []
    for cik in range(120):
        for quarter in range(12):
            period = date(2023, 3, 31) + timedelta(91 * quarter)
            filed = period + timedelta(rng.randrange(20, 50))
            rows.append(
                filing(str(cik), f"{quarter}", "10-Q", filed, period, batch_date)
            )
            if rng.random() < (0.7 if cik % 3 == 0 else 0.05):
                amended = filed + timedelta(rng.choice([0, 30, 100, 101]))
                rows.append(
                    filing(
                        str(cik), f"{quarter}a", "10-Q/A", amended, period, batch_date
                    )
                )
    return (
        rows
        + rows[:50]
        + [filing("n/a"), filing(filed="2025-02-30"), filing(form=None)]
    )


def test_amendment_risk_has_correct_labels_and_predicts_amendments(spark):
    rows = make_filing_history()
    scored = predict_amendments(frame(spark, "filing_rows", rows), CUTOFF).collect()
    filing_dates = {
        (cik, form, period): filed for cik, _, filed, period, form, *_ in rows
    }
    expected = {
        (int(cik), filed, str(date.fromisoformat(filed) + timedelta(100)), period)
        for (cik, form, period), filed in filing_dates.items()
        if form == "10-Q" and str(CUTOFF) <= filed <= "2026-02-21"
    }
    assert sorted(
        (row.cik, str(row.filing_date), row.amended) for row in scored
    ) == sorted(
        (cik, filed, filing_dates.get((str(cik), "10-Q/A", period), "9999") <= horizon)
        for cik, filed, horizon, period in expected
    )
    assert compute_roc_auc(scored) > 0.7


def test_amendment_risk_has_no_leakage_from_future_filings(spark):
    def compute_risks(rows):
        scored_df = predict_amendments(frame(spark, "filing_rows", rows), CUTOFF)
        early_df = scored_df.where("filing_date < '2025-09-01'")
        return {(row.cik, row.report_date): row.risk for row in early_df.collect()}

    rows = make_filing_history()
    assert compute_risks(rows) == pytest.approx(
        compute_risks([row for row in rows if row[2] < "2025-09-01"])
    )


def test_amendment_risk_auc_on_filings_after_cutoff(spark, large_tables):
    scored = queries.predict_amendments(spark, large_tables).collect()
    assert all(0 <= row.risk <= 1 for row in scored)
    assert compute_roc_auc(scored) >= 0.6


def test_industry_inference_uses_concepts_and_ignores_held_out_labels(spark):
    rows = [
        fact(cik, concept=name)
        for cik in range(1, 60)
        for name in ("Assets", f"C{cik % 3}")
    ]
    rows += [fact(60, concept="Unheard"), fact(None)]
    labels = [
        (cik, f"sic {cik % 3}" if cik % 5 else "never trained") for cik in range(1, 51)
    ]
    labels_df = frame(spark, "cik bigint, sic string", [*labels, (998, "no facts")])
    inferred_df = infer_missing_industries(
        frame(spark, "fact_rows", rows * 2), labels_df
    )
    assert collect_sorted_rows(inferred_df, "cik", "is_held_out", "predicted_sic") == [
        *((cik, cik % 5 == 0 and cik <= 50, f"sic {cik % 3}") for cik in range(1, 60)),
        (60, False, "sic 1"),
    ]


def test_industry_inference_beats_majority_baseline_on_held_out_companies(
    spark, large_tables
):
    assert (
        compute_accuracy_gain(
            queries.infer_missing_industries(spark, large_tables).collect()
        )
        >= 0.15
    )


def test_injected_scale_errors_score_highest(spark):
    rng, rows = random.Random(2), []
    injected = {(3, "2023"): 1000, (8, "2025"): 1000, (20, "2021"): 0.001}
    for cik in range(30):
        size = 10 ** rng.uniform(6, 9)
        for year in map(str, range(2019, 2026)):
            period = {
                "start": f"{year}-01-01",
                "end": f"{year}-12-31",
                "filed": f"{year}-12-31",
            }
            factors = {
                "Revenues": injected.get((cik, year), 1),
                "NetIncomeLoss": -0.1,
                "Other": 0,
            }
            rows += [
                fact(
                    cik,
                    None,
                    concept,
                    int(size * factor * rng.uniform(0.8, 1.2)),
                    year,
                    **period,
                )
                for concept, factor in factors.items()
            ]
    rows += [fact(None), fact(val=None), fact(filed="n/a"), *rows[:30]]
    industries = frame(
        spark, "cik bigint, sic string", [(cik, "0100") for cik in range(15)]
    )
    scores = score_unusual_filings(
        frame(spark, "fact_rows", rows), industries
    ).collect()

    assert len(scores) == 30 * 7
    top_outliers = sorted(scores, key=lambda row: -row.score)[: len(injected)]
    assert {(row.cik, row.accn) for row in top_outliers} == injected.keys()
    assert {
        (row.cik, row.accn) for row in scores if row.is_scale_error
    } == injected.keys()
    assert {row.fact_name for row in top_outliers} == {"Revenues"}


def test_scoring_uses_comparatives_for_first_filing_and_tolerates_volatile_filers(
    spark,
):
    def make_period(year):
        return {"start": f"{year}-01-01", "end": f"{year}-12-31"}

    rows = [
        fact(cik, val=10**6, **make_period(year))
        for cik in range(20)
        for year in (2024, 2025)
    ]
    rows += [
        fact(20, val=10**6, **make_period(2024)),
        fact(20, val=10**9, **make_period(2025)),
    ]
    rows += [
        fact(21, val=10 ** (4 + year % 5), accn=str(year), filed=f"{year}-12-31")
        for year in range(2010, 2025)
    ]
    empty_industries = frame(spark, "cik bigint, sic string", [])
    scores = score_unusual_filings(frame(spark, "fact_rows", rows), empty_industries)
    outliers = scores.where("n_unusual > 0 AND filed >= '2016-01-01'")
    assert collect_sorted_rows(outliers, "cik", "val", "is_scale_error") == [
        (20, 10**9, True)
    ]


def test_clustering_converges_when_centroids_move_slowly(spark):
    points = np.linspace(0, 1, 400) ** 3
    vectors = frame(
        spark, "vector array<double>", [([point],) for point in points.tolist()]
    )
    assignments = collect_sorted_rows(
        cluster_vectors(vectors, 12, first_iterations=1), "vector", "cluster_id"
    )
    labels = np.array([label for _, label in assignments])
    centroids = np.array([points[labels == label].mean() for label in range(12)])
    assert (np.abs(points[:, None] - centroids).argmin(axis=1) == labels).mean() >= 0.99


def test_company_baseline_uses_full_history(spark):
    schema = "cik int, fact_name string, unit_name string, n_quarters int, filed int, magnitude int"
    rows = [(7, "Revenues", "USD", 1, day, 3 if day < 60 else 6) for day in range(75)]
    assert compute_company_baselines(frame(spark, schema, rows)).where(
        "filed = 74"
    ).first().own == [3, 3, 3]
