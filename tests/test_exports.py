"""Round-trip tests checking that exported documents preserve the input observations exactly."""

import json
from collections import defaultdict
from decimal import Decimal

from ledgerlake.jobs.exports import export_filing_documents, read_filing_documents
from ledgerlake.plans.files.queries import export_filing_fact_documents
from ledgerlake.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.rows import fact, frame

OBSERVATION_COLUMNS = (
    "fact_name",
    "unit_name",
    "period_start",
    "period_end",
    "val",
    "accn",
)


def parse_document_observations(document):
    concepts = json.loads(document, parse_float=Decimal)["facts"]["us-gaap"]
    return [
        (
            name,
            unit,
            *(observation.get(field) for field in ("start", "end", "val", "accn")),
        )
        for name, concept in concepts.items()
        for unit, observations in concept["units"].items()
        for observation in observations
    ]


def assert_round_trip(facts_df, documents_df):
    expected_by_filing = defaultdict(set)
    for cik, *observation in collect_sorted_rows(
        facts_df.dropna(subset=["cik", "accn"]), "cik", *OBSERVATION_COLUMNS
    ):
        expected_by_filing[cik, observation[-1]].add(tuple(observation))
    rows = documents_df.collect()
    assert sorted((row.cik, row.accn) for row in rows) == sorted(expected_by_filing)
    for row in rows:
        actual, expected = (
            parse_document_observations(row.document),
            expected_by_filing[row.cik, row.accn],
        )
        assert json.loads(row.document)["cik"] == row.cik
        assert set(actual) == expected
        assert row.n_observations == len(actual) == len(expected)
        assert row.n_concepts == len({name for name, *_ in expected})


def test_edge_case_facts_round_trip(spark, odd_tables):
    documents_df = export_filing_fact_documents(spark, odd_tables)
    assert_round_trip(read_table(spark, odd_tables, "fact_rows"), documents_df)


def test_special_characters_round_trip_and_rerun_overwrites_export(spark, tmp_path):
    rows = [
        fact(concept='a "quoted"\nname\\', unit="", val="9" * 29 + ".999999999"),
        fact(concept="Revenues", start=None, end=None, val=None),
        fact(concept="revenues", accn=" 𝔸", val="-0.000000001"),
    ]
    export_filing_documents(frame(spark, "fact_rows", [fact(cik=11)]), str(tmp_path))
    facts_df = frame(spark, "fact_rows", rows * 2)
    export_filing_documents(facts_df, str(tmp_path))
    assert_round_trip(facts_df, read_filing_documents(spark, str(tmp_path)))
    assert "null" not in "".join(
        row.value for row in spark.read.text(str(tmp_path)).collect()
    )
