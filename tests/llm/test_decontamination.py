"""Tests for verbatim and reparameterised benchmark contamination. All questions are synthetic."""

import re

import pytest

from ledgerlake.llm import decontamination, queries
from ledgerlake.llm.decontamination import drop_contaminated, flag_contamination
from ledgerlake.llm.question_templates import tokenize_literal_and_template
from ledgerlake.operators.joins import salted_join
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import frame

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{a} runs {x} {unit} along the river while {b} runs {y} {unit} around the lake. "
    "How many more {unit} does {c} run than {d} before they meet?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    a="Ada", b="Ben", c="Ada", d="Ben", x="12", y="7", unit="miles"
)
SHORT = "Which planet has the longest day?"
ALTERNATE_TEMPLATE_VALUES = {
    "a": "Mary Ann",
    "b": "Omar",
    "x": "1,200.5",
    "y": "twenty-five",
    "unit": "km",
}
# Case name -> (text, expected item_id, expected reparameterised flag).
CASES = {
    "verbatim": (BENCHMARK_QUESTION, 1, False),
    "shouted": (BENCHMARK_QUESTION.upper().replace(" ", " ,\n"), 1, False),
    "in title case": (BENCHMARK_QUESTION.title(), 1, False),
    "other values": (
        QUESTION_TEMPLATE.format(c="Mary Ann", d="Omar", **ALTERNATE_TEMPLATE_VALUES),
        1,
        True,
    ),
    "both ways": (
        f"{BENCHMARK_QUESTION} {QUESTION_TEMPLATE.format(c='Mary Ann', d='Omar', **ALTERNATE_TEMPLATE_VALUES)}",
        1,
        False,
    ),
    "inconsistent names": (
        QUESTION_TEMPLATE.format(c="Lena", d="Theo", **ALTERNATE_TEMPLATE_VALUES),
        None,
        False,
    ),
    "thirteen words": (" ".join(BENCHMARK_QUESTION.split()[4:17]), 1, False),
    "twelve words": (" ".join(BENCHMARK_QUESTION.split()[4:16]), None, False),
    "a word inserted": (
        BENCHMARK_QUESTION.replace("the lake", "the big lake"),
        1,
        False,
    ),
    "a short item": (SHORT, 2, False),
    "most of a short item": (SHORT.rpartition(" ")[0], None, False),
    "a generic item": ("yes or no", None, False),
    "other numbers alone": ("9, 8, 7, 6, 5, 4, 3, 2, 1, 0", None, False),
    "the same numbers": ("1, 1, 2, 3, 5, 8, 13, 21, 34, 55", 4, False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    texts = [
        BENCHMARK_QUESTION,
        SHORT,
        "Yes or no?",
        "1, 1, 2, 3, 5, 8, 13, 21, 34, 55",
        "",
        None,
    ]
    return with_conflicting_columns(
        frame(spark, BENCHMARK_SCHEMA, [*enumerate(texts, 1), (1, BENCHMARK_QUESTION)])
    )


def test_texts_differing_only_in_slot_values_share_a_template():
    def get_template_hashes(text):
        return tokenize_literal_and_template([text])[1].hashes.tolist()

    assert get_template_hashes("Then Ada paid 3 dollars.") == get_template_hashes(
        "then Jo Ann paid two hundred EUR"
    )
    assert get_template_hashes("Ada paid 3 dollars") != get_template_hashes(
        "Ada paid Ben dollars"
    )
    assert get_template_hashes("The bus left") != get_template_hashes("Ada bus left")


@pytest.mark.parametrize(
    "filter_words", [2**22, 1], ids=["sparse filter", "full filter"]
)
def test_flags_each_contamination_type(spark, benchmark, monkeypatch, filter_words):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    texts = [
        [*generate_words(name, 30), text, *generate_words(text, 30)]
        for name, (text, *_) in CASES.items()
    ]
    flags_df = flag_contamination(documents(spark, *texts), benchmark)
    actual = collect_sorted_rows(
        flags_df, "doc_id", "contaminated", "item_id", "reparameterised"
    )
    assert dict(zip(CASES, (row[1:] for row in actual))) == {
        name: (item_id is not None, item_id, is_reparameterised)
        for name, (_, item_id, is_reparameterised) in CASES.items()
    }


def test_reports_best_match_and_breaks_ties_by_lowest_item_id(spark):
    items_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(9, BENCHMARK_QUESTION), (8, BENCHMARK_QUESTION), (None, SHORT)],
    )
    flags_df = flag_contamination(
        documents(spark, f"{SHORT} {BENCHMARK_QUESTION} {BENCHMARK_QUESTION}", SHORT),
        items_df,
    )
    assert collect_sorted_rows(flags_df) == [
        (0, True, 3, 8, 27, 1.0, False),
        (1, True, 1, None, 6, 1.0, False),
    ]


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    def make_question(a, b, distance):
        return QUESTION_TEMPLATE.format(
            a=a, b=b, c=a, d=b, x=distance, y=distance + 5000, unit="km"
        )

    def salted_join_spy(*args):
        joined_dfs.append(salted_join(*args))
        return joined_dfs[-1]

    joined_dfs = []
    monkeypatch.setattr(decontamination, "salted_join", salted_join_spy)
    items_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(i, make_question("Ada", "Ben", i)) for i in range(20)],
    )
    texts = [
        [*generate_words(i, i), make_question("Jo", "Max", 1000 + i)]
        for i in range(200)
    ]
    flags_df = flag_contamination(documents(spark, *texts), items_df)
    assert collect_sorted_rows(flags_df) == [
        (doc_id, True, 20, 0, 27, 1.0, True) for doc_id in range(200)
    ]
    assert joined_dfs[0].count() < 200 * 20


def test_handles_edge_case_rows(spark, odd_rows, benchmark):
    contaminated_rows = [
        (None, BENCHMARK_QUESTION),
        (70, BENCHMARK_QUESTION),
        (70, BENCHMARK_QUESTION),
        (50, f"{dict(odd_rows)[50]} {BENCHMARK_QUESTION}"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, [*odd_rows, *contaminated_rows])
    )
    flags = collect_sorted_rows(
        flag_contamination(docs_df, benchmark), "n_items", "doc_id"
    )
    assert len(flags) == len(odd_rows) + 4
    assert flags[-5:] == [(0, 2**63 - 1), (1, None), (1, 50), (1, 70), (1, 70)]
    clean_df = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, odd_rows))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark)
    ) == collect_sorted_rows(clean_df)


def test_handles_empty_tables(spark, no_documents, benchmark):
    assert flag_contamination(no_documents, benchmark).isEmpty()
    flags_df = flag_contamination(
        documents(spark, BENCHMARK_QUESTION, None), frame(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_rows(flags_df, "contaminated") == [(False,)] * 2


def test_sample_data_flags_match_substring_search(spark, sample_tables):
    def load_normalized_texts(table_name, id_col):
        rows = collect_sorted_rows(
            queries.load_corpus_table(spark, sample_tables, table_name), id_col, "text"
        )
        return [
            (row_id, " ".join(re.findall(r"\w+", text.lower())))
            for row_id, text in rows
        ]

    items = [text for _, text in load_normalized_texts("benchmark", "item_id")]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in load_normalized_texts("documents", "doc_id")
    ]
    actual = collect_sorted_rows(
        queries.benchmark_leaks(spark, sample_tables), "doc_id", "contaminated"
    )
    assert actual == expected and any(is_contaminated for _, is_contaminated in actual)
