"""Tests that each pipeline stage applies its filter and the remaining documents are packed."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from ledgerlake.llm.tokenizing import TOKEN_ID
from ledgerlake.runtime import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import replace_words, generate_words, with_conflicting_columns
from tests.rows import to_arrow_table, frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM_WORDS = generate_words("item", 20)


def write_tables(data_dir, rows):
    benchmark_table = to_arrow_table(
        "item_id long, text string", [(0, " ".join(BENCHMARK_ITEM_WORDS))]
    )
    pq.write_table(benchmark_table, data_dir / "benchmark.parquet")
    pq.write_table(
        to_arrow_table(DOCUMENT_SCHEMA, rows), data_dir / "documents.parquet"
    )
    return str(data_dir)


def row(doc_id, words, lang="xx"):
    text = " ".join(words)
    return doc_id, text, lang, None, len(text)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, library_ids):
    base_words = generate_words("first", 300)
    passage = generate_words("passage", 60)
    clean_rows = [
        row(None, generate_words("no id", 20)),
        row(1, base_words + passage),
        row(2, generate_words("unlabelled", 80), lang=None),
        row(3, generate_words("long", 30_000)),
    ]
    unknown_language_rows = [
        row(10, []),
        (11, None, None, None, None),
        row(12, ["Это другой язык"], lang=None),
    ]
    duplicate_rows = [
        clean_rows[2],
        row(20, base_words + passage),
        row(21, replace_words(base_words + passage, 100)),
    ]
    repeated_passage_rows = [
        row(30, generate_words("own", 40) + passage),
        row(31, base_words[:100]),
    ]
    trimmed_row = row(30, [*generate_words("own", 40), ""])
    contaminated_row = row(40, generate_words("leak", 40) + BENCHMARK_ITEM_WORDS)
    expected_by_stage = [
        [*clean_rows, *duplicate_rows, *repeated_passage_rows, contaminated_row],
        [*clean_rows, *repeated_passage_rows, contaminated_row],
        [*clean_rows, trimmed_row, contaminated_row],
        [*clean_rows, trimmed_row],
    ]

    def make_docs_df(rows):
        return with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))

    docs_df = make_docs_df([*expected_by_stage[0], *unknown_language_rows])
    data_dir = write_tables(tmp_path, [])
    for (_, stage), rows in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == make_docs_df(rows).dtypes
        assert collect_sorted_rows(docs_df) == collect_sorted_rows(make_docs_df(rows))

    token_ids_by_doc = defaultdict(list)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    for doc_id, _, ids in collect_sorted_rows(packed_df, "doc_id", "start", "ids"):
        token_ids_by_doc[doc_id] += np.frombuffer(ids, TOKEN_ID).tolist()
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text, *_ in expected_by_stage[-1]
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()
