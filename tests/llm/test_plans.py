"""Tests for query plan properties of the corpus operators that small inputs would not reveal."""

import re

import pytest

import corpus_pipeline
from ledgerlake.llm import queries
from tests.llm.corpora import documents, generate_words


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.url_verdicts, "page_id:bigint,url:string"),
        (queries.token_counts, "doc_id:bigint,text:string"),
    ],
)
def test_row_wise_queries_prune_columns_and_avoid_shuffle(
    spark, explain, sample_tables, query, columns
):
    plan = explain(query(spark, sample_tables))
    assert "Exchange" not in plan and f"ReadSchema: struct<{columns}>" in plan


def test_passage_removal_udf_is_evaluated_once_despite_downstream_filter(
    spark, explain
):
    docs_df = documents(spark, *[generate_words("twice", 60)] * 2)
    plan = explain(corpus_pipeline.cut_repeated_passages(spark, docs_df, ""))
    assert len(re.findall("EvalPython", plan)) == 1
