"""JSON array files are ingested as one unmodified row per element. All test data is synthetic."""

import json
import tracemalloc
from itertools import chain, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, spark_partition_id

from ledgerlake.jobs.ingest import ingest_files, ingest_tickers
from ledgerlake.jobs.refine import refine_feed
from ledgerlake.sources.feeds import FACTS, PRICES
from ledgerlake.sources.json_arrays import iter_array_elements
from ledgerlake.sources.json_files import scan_json_arrays, scan_json_typed
from ledgerlake.sources.progress import MissingBatchError
from tests.comparing import collect_sorted_rows
from tests.rows import DAY_1, make_fact_body, frame, make_price_document, responses
from tests.settings import simulate_large_tables, session_settings
from tests.task_metrics import has_buffered_shuffle, run_with_plan_nodes

TEXTS = st.text('a,"\\[]{}é \n')
JSON_VALUES = st.recursive(
    st.none() | st.integers() | TEXTS,
    lambda inner: st.lists(inner) | st.dictionaries(TEXTS, inner),
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landed files").mkdir()
    return tmp_path / "landed files"


@pytest.fixture
def watchlist(spark):
    return frame(spark, "watchlist", [("0000000007", None)] * 2 + [(None, None)])


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(JSON_VALUES, max_size=5), st.integers(1, 9))
def test_preserves_element_text_across_block_boundaries(values, block_size):
    elements = [
        json.dumps(value, ensure_ascii=False, indent=1).encode() for value in values
    ]
    content = b" \n[ " + b" ,\r\n".join(elements) + b"\t]\n"
    blocks = (
        content[start : start + block_size]
        for start in range(0, len(content), block_size)
    )
    assert list(iter_array_elements(blocks)) == elements


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b'{"no": "array"}\n', [b'{"no": "array"}']),
        (b"", [b""]),
        (b"[1,,oops,]", [b"1", b"", b"oops", b""]),
        (b'[1, {"cut":', [b"1", b'{"cut":', b"["]),
        (b"[1,", [b"1", b"["]),
        (b"[1] [2]", [b"1", b"] [2]"]),
    ],
)
def test_malformed_input_is_not_silently_dropped(content, expected):
    assert list(iter_array_elements([content])) == expected


def test_memory_does_not_grow_with_array_size():
    block = f"{make_fact_body(*map(str, range(1000)))},".encode()
    tracemalloc.start()
    n_elements = sum(
        1 for _ in iter_array_elements(chain([b"["], repeat(block, 300), [b"0]"]))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_elements == 301 and peak_bytes < 30 * len(block)


def test_ingests_200_mb_array_without_data_loss(lake, folder):
    def make_body(cik):
        return f'{{"cik": {cik}, "facts": {{}}, "filler": "{"x" * 1_000_000}"}}'

    (folder / "facts.json").write_text(f"[{','.join(map(make_body, range(100, 300)))}]")
    ingest_files(lake, FACTS, str(folder), DAY_1, hold_arrays=True)
    bronze_df = lake.bronze(FACTS).select("request_key", length("body"))
    assert collect_sorted_rows(bronze_df) == [
        (f"{cik:010}", len(make_body(cik))) for cik in range(100, 300)
    ]


def test_each_element_is_keyed_and_validated_independently(lake, folder, watchlist):
    high_precision_body = make_fact_body("12345678901234567890123456789.1234567891")
    expected = {
        high_precision_body: ("0000000007", None),
        '{"z": 1, "z": 2.50,\n "cik": "7", "facts": {}}': ("0000000007", None),
        '{"cik": 7}': ("0000000007", "INVALID_JSON_STRUCTURE"),
        '{"cik": 7.5, "facts": {}}': (None, "MISSING_KEY"),
        f"[{high_precision_body}, {high_precision_body}]": (
            None,
            "INVALID_JSON_STRUCTURE",
        ),
        "{'cik': 7}": (None, "INVALID_JSON"),
    }
    (folder / "facts.json").write_text(
        f"[{', '.join([*expected, make_fact_body('1', cik='11')])}]"
    )
    ingest_files(lake, FACTS, str(folder), DAY_1, hold_arrays=True, watchlist=watchlist)
    actual = collect_sorted_rows(
        lake.responses(), "body", "request_key", "reason_error"
    )
    assert actual == sorted((body, *outcome) for body, outcome in expected.items())
    assert lake.responses().select("response_id").distinct().count() == len(expected)
    refine_feed(lake, FACTS, [DAY_1])
    assert (
        str(lake.silver(FACTS).first().val) == "12345678901234567890123456789.123456789"
    )

    (folder / "facts.json").write_text("[]")
    ingest_files(lake, FACTS, str(folder), DAY_1, hold_arrays=True, watchlist=watchlist)
    assert lake.responses().isEmpty()


def test_price_files_require_ticker_directory_for_same_date(
    spark, lake, folder, watchlist
):
    for symbol in ("AAA", "BBB"):
        (folder / f"{symbol}.json").write_text(
            json.dumps(make_price_document(symbol, {}))
        )
    with pytest.raises(MissingBatchError):
        ingest_files(lake, PRICES, str(folder), DAY_1, watchlist=watchlist)
    ticker_page_df = responses(
        spark, {"fields": ["cik", "ticker"], "data": [[7, "AAA"], [11, "BBB"]]}
    )
    ingest_tickers(lake, ticker_page_df, watchlist, [DAY_1])
    ingest_files(lake, PRICES, str(folder), DAY_1, watchlist=watchlist)
    assert collect_sorted_rows(lake.bronze(PRICES), "request_key") == [("AAA",)]


def test_elements_are_repartitioned_without_round_robin_sort(spark, folder):
    (folder / "numbers.json").write_text(json.dumps([7] * 400))
    with simulate_large_tables(spark):
        elements_df = scan_json_arrays(spark, str(folder), DAY_1)
        assert (
            "RoundRobin"
            not in elements_df._jdf.queryExecution().executedPlan().toString()
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                elements_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 400
    assert max(partition_sizes) < 200


def test_file_is_not_buffered_in_memory_with_many_shuffle_partitions(spark, folder):
    (folder / "numbers.json").write_text(json.dumps([{"n": n} for n in range(400)]))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        documents_df = scan_json_typed(spark, str(folder), "struct<n: int>")
        result, plan_nodes = run_with_plan_nodes(documents_df.select("document.n"))
    assert sorted(result["n"].to_pylist()) == list(range(400))
    assert not has_buffered_shuffle(plan_nodes)
