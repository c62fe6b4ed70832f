"""Exact token counting that skips BPE merges for pre-tokens known to encode as a single token."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlake.llm.batches import (
    as_list_array,
    as_matrix,
    sum_lists,
    long_column,
    map_texts,
    sanitize_text,
)
from ledgerlake.llm.chunks import CHUNKED_BATCH_BYTES, ChunkCache
from ledgerlake.llm.tokenizing import (
    ChunkedTokenizer,
    WorkerResource,
    iter_string_batches,
)


def count_tokens(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_whole_tokens)`` for each ``(doc_id, text)`` row.

    ``n_tokens`` matches the ``tokenizers`` library's count for the full text without added special
    tokens; a special token string within the text counts as one token. ``n_whole_tokens`` is the
    number of tokens counted by lookup, without running merges. No shuffle is required.

    Null text is treated as empty. Duplicate rows and rows with a null id are preserved. Empty
    input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    whole_tokens = find_whole_tokens(Tokenizer.from_str(tokenizer_json))
    counter = WorkerResource(
        documents_df.sparkSession, partial(TokenCounter, tokenizer_json, whole_tokens)
    )

    def count_batch(batch: pa.RecordBatch) -> list:
        counts = counter.get().count(batch["text"])
        return [
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            counts[:, 0],
            counts[:, 1],
        ]

    return map_texts(
        documents_df.select(long_column("doc_id"), sanitize_text()),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long",
        CHUNKED_BATCH_BYTES,
    )


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode as exactly one token when used as a pre-token.

    Vocabulary membership is not sufficient: applying the merges in order may never produce the
    string. Each candidate is therefore verified by running it through the model once.
    """
    model = tokenizer.model
    word_suffix = getattr(model, "end_of_word_suffix", None) or ""
    candidates = {
        token.removesuffix(word_suffix) for token in tokenizer.get_vocab(False)
    }
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


class TokenCounter:
    """Counts tokens per text, using the result of ``find_whole_tokens`` as a fast path."""

    def __init__(self, tokenizer_json: str, whole_tokens: frozenset[str]) -> None:
        self._tokenizer = ChunkedTokenizer(tokenizer_json)
        self._normalizer = self._tokenizer.library.normalizer
        self._splitter = self._tokenizer.library.pre_tokenizer
        self._model = self._tokenizer.library.model
        self._whole_tokens = whole_tokens
        self._counts_of = ChunkCache(self._count_chunks)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the total token count and the number counted by lookup."""
        chunks = self._tokenizer.chunks(texts)
        counts = as_matrix(self._counts_of(chunks.distinct), 2).astype(np.int64)
        return sum_lists(counts.take(chunks.codes, axis=0), chunks.offsets)

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        counts = [
            self._count_chunk(chunk)
            for batch in iter_string_batches(chunks)
            for chunk in batch
        ]
        return as_list_array(np.array(counts, np.int32).reshape(-1, 2))

    def _count_chunk(self, chunk: str) -> tuple[int, int]:
        if any(added_token in chunk for added_token in self._tokenizer.added_strings):
            return (
                len(self._tokenizer.library.encode(chunk, add_special_tokens=False)),
                0,
            )
        pre_tokens = self._pre_tokens(chunk)
        unmatched = [
            pre_token for pre_token in pre_tokens if pre_token not in self._whole_tokens
        ]
        n_whole = len(pre_tokens) - len(unmatched)
        return (
            n_whole
            + sum(len(self._model.tokenize(pre_token)) for pre_token in unmatched),
            n_whole,
        )

    def _pre_tokens(self, chunk: str) -> list[str]:
        if word := self._tokenizer.plain_word(chunk):
            return [word]
        if self._normalizer is not None:
            chunk = self._normalizer.normalize_str(chunk)
        if self._splitter is None:
            return [chunk]
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(chunk)]
