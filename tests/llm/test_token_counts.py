"""Chunked token counts and ids match the tokenizers library's output on the full text."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from ledgerlake.llm import queries
from ledgerlake.llm.chunks import ChunkCache
from ledgerlake.llm.token_counts import TokenCounter, count_tokens, find_whole_tokens
from ledgerlake.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents

TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'.,<|>aZ7é×ß語ก🙂"]
TEXT_FRAGMENTS += ["  ", "'ll", "'s", "the"]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.one_of(
        st.text(),
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
    )
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tools(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return (
        tokenizer,
        Encoder(tokenizer_json),
        TokenCounter(tokenizer_json, find_whole_tokens(tokenizer)),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_chunking_preserves_token_ids_and_counts(tools, texts):
    tokenizer, encoder, counter = tools
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=9)
    assert ids.tolist() == [
        token for token_ids in expected for token in [*token_ids, 9]
    ]
    assert np.diff(offsets).tolist() == [len(token_ids) + 1 for token_ids in expected]
    assert counter.count(pa.array(texts, pa.string()))[:, 0].tolist() == list(
        map(len, expected)
    )


def test_latin_character_encoding_matches_reference_tokenizer(tools):
    tokenizer, encoder, _ = tools
    text = "".join(f" a{chr(code_point)}b" for code_point in range(0x300))
    ids, _ = encoder.encode(pa.array([text]), end_id=9)
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 9]


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    whole_tokens = find_whole_tokens(tokenizer)
    assert whole_tokens == {"a", "b", "c", "ab", "bc"}
    counts = TokenCounter(tokenizer.to_str(), whole_tokens).count(
        pa.array(["abc", "ab"])
    )
    assert counts.tolist() == [[2, 0], [1, 1]]


def test_cache_computes_each_chunk_once_until_full():
    cache_misses = []

    def compute_lengths(chunks):
        cache_misses.extend(chunks.to_pylist())
        return pc.utf8_length(chunks)

    cache = ChunkCache(compute_lengths, max_bytes=100)
    for chunks in (["a", "bb"], ["ccc", "a"], ["d" * 100], ["a"]):
        assert cache(pa.array(chunks)).to_pylist() == list(map(len, chunks))
    assert cache_misses == ["a", "bb", "ccc", "d" * 100, "a"]


def test_common_words_use_whole_token_fast_path(spark, tokenizer_path):
    counts_df = count_tokens(
        documents(spark, "The cat sat.", "The qzxqzx sat."), tokenizer_path
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_whole_tokens") == [
        (0, 4),
        (1, 3),
    ]


def test_counts_tokens_for_edge_case_rows(
    odd_documents, odd_rows, no_documents, tokenizer_path, library_ids
):
    counts_df = count_tokens(odd_documents, tokenizer_path)
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in odd_rows
    ]
    assert sorted(
        collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens"), key=str
    ) == sorted(expected, key=str)
    assert count_tokens(no_documents, tokenizer_path).isEmpty()


def test_sample_token_counts_match_reference_tokenizer(
    spark, sample_tables, library_ids
):
    texts = collect_sorted_rows(
        queries.load_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    expected_counts = [(doc_id, len(library_ids(text))) for doc_id, text in texts]
    actual = collect_sorted_rows(
        queries.token_counts(spark, sample_tables), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == [
        (doc_id, n_tokens, n_tokens > 512) for doc_id, n_tokens in expected_counts
    ]
