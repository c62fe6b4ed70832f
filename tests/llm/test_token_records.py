"""Tests for token record round trips, ordered and shuffled reads, and corruption detection."""

import io
import shutil
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException

from ledgerlake.llm import queries
from ledgerlake.llm.record_format import CorruptRecordError, pack_record, unpack_records
from ledgerlake.llm.token_records import TokenRecords
from ledgerlake.llm.tokenizing import TOKEN_ID
from tests.comparing import collect_sorted_rows
from tests.settings import simulate_large_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, odd_documents, tokenizer_path):
    path = tmp_path_factory.mktemp("records") / "with space"
    with simulate_large_tables(spark):
        TokenRecords(spark, str(path)).write(
            odd_documents, tokenizer_path, 0, file_bytes=60
        )
    return path


@pytest.mark.parametrize("ids", [[], [0, 65_535], [65_536, 2**32 - 1]])
def test_record_round_trips_token_ids_of_any_width(ids):
    stream = io.BytesIO(pack_record(-7, np.array(ids, TOKEN_ID)) * 2)
    assert [
        (doc_id, token_ids.tolist()) for doc_id, token_ids in unpack_records(stream)
    ] == [(-7, ids)] * 2


def test_detects_corruption_and_truncation_at_every_offset():
    record = pack_record(7, np.array([1, 2, 3], TOKEN_ID))
    bit_flipped = [
        record[:i] + bytes([record[i] ^ 4]) + record[i + 1 :]
        for i in range(len(record))
    ]
    for corrupted in [*bit_flipped, *(record[:end] for end in range(1, len(record)))]:
        with pytest.raises(CorruptRecordError):
            list(unpack_records(io.BytesIO(corrupted)))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, folder, odd_rows, library_ids
):
    sorted_rows = sorted(odd_rows, key=lambda row: (row[0] is not None, row[0]))
    id_lists = [[*library_ids(text), 0] for _, text in sorted_rows]
    offsets = accumulate(map(len, id_lists), initial=0)
    stored_rows = collect_sorted_rows(
        TokenRecords(spark, str(folder)).read(), "start", "doc_id", "ids"
    )
    actual = [
        (start, doc_id, np.frombuffer(ids, TOKEN_ID).tolist())
        for start, doc_id, ids in stored_rows
    ]
    assert actual == list(zip(offsets, (row[0] for row in sorted_rows), id_lists))

    files = sorted((folder / "records").iterdir())
    concatenated = io.BytesIO(b"".join(map(Path.read_bytes, files)))
    assert len(files) > 4
    assert [ids.tolist() for _, ids in unpack_records(concatenated)] == id_lists


@pytest.mark.parametrize(
    "text", ["concat('text ', id)", "'the same'"], ids=["id", "whole row"]
)
def test_skewed_id_or_row_is_written_by_multiple_tasks(
    spark, tmp_path, tokenizer_path, text
):
    doc_id = "if(id % 10 = 0, id, null) AS doc_id"
    docs_df = spark.range(2000, numPartitions=8).selectExpr(doc_id, f"{text} AS text")
    records = TokenRecords(spark, str(tmp_path))
    with simulate_large_tables(spark):
        records.write(docs_df, tokenizer_path, 0)
    assert max(
        collect_sorted_rows(records.index().groupBy("file").count(), "count")
    ) < (800,)
    ordered_doc_ids = [
        doc_id for _, doc_id in collect_sorted_rows(records.read(), "start", "doc_id")
    ]
    assert ordered_doc_ids == [None] * 1800 + list(range(0, 2000, 10))


def test_shuffled_read_is_complete_and_deterministic_per_seed(spark, folder):
    records = TokenRecords(spark, str(folder))
    first_rows, same_seed_rows, other_seed_rows = (
        [
            tuple(row)
            for row in records.read_shuffled(seed).select("doc_id", "ids").collect()
        ]
        for seed in (1, 1, 2)
    )
    assert first_rows == same_seed_rows != other_seed_rows
    assert sorted(first_rows, key=str) == sorted(
        collect_sorted_rows(records.read(), "doc_id", "ids"), key=str
    )


def test_read_ignores_orphan_files_and_fails_on_missing_records(
    spark, folder, tmp_path
):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    records = TokenRecords(spark, str(copy_dir))
    indexed_file = min((copy_dir / "records").iterdir())
    shutil.copy(indexed_file, indexed_file.with_stem("part-0000000-00000-lost"))
    assert records.read().count() == records.index().count()
    indexed_file.write_bytes(b"")
    for result_df in (records.read(), records.read_shuffled(0)):
        with pytest.raises(PythonException, match="CorruptRecordError"):
            result_df.collect()


def test_writes_empty_corpus_and_rejects_overwrite(
    spark, tmp_path, no_documents, tokenizer_path
):
    records = TokenRecords(spark, str(tmp_path))
    records.write(no_documents, tokenizer_path, 0)
    assert records.read().isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        records.write(no_documents, tokenizer_path, 0)


def test_sample_round_trips_with_matching_checksums(spark, sample_tables, library_ids):
    texts = collect_sorted_rows(
        queries.load_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    id_lists = [np.array([*library_ids(text), 0], TOKEN_ID) for _, text in texts]
    offsets = accumulate(map(len, id_lists), initial=0)
    assert collect_sorted_rows(queries.stored_token_records(spark, sample_tables)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(texts, offsets, id_lists)
    ]
