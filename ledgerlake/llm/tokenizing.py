"""Encode text as token ids using a ``tokenizers`` JSON file.

DataFrames store each id sequence as one binary value of little-endian unsigned 32-bit integers,
which Spark transfers much faster than an array. Decode it with ``numpy.frombuffer(ids, TOKEN_ID)``.
"""

import codecs
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerlake.llm.batches import (
    as_binary_array,
    bounded_slices,
    get_bytes_and_offsets,
)
from ledgerlake.llm.chunks import (
    CHUNK_CACHE_BYTES,
    Chunks,
    ChunkCache,
    split_into_chunks,
    as_single_chunks,
)

TOKEN_ID = np.dtype("<u4")

_LIBRARY_BATCH_BYTES = 64 * 1024
_ID_LISTS = pa.list_(pa.uint32())
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

T = TypeVar("T")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Give the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


class WorkerResource(Generic[T]):
    """A resource built lazily, once per Python worker, and released when the worker switches jobs.

    ``build`` is broadcast with its arguments, so executors do not need access to the source files.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], T]) -> None:
        self._slot = spark.sparkContext.broadcast({"build": build})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = cache["build"]()
        return cache["built"]


class ChunkedTokenizer:
    """Wraps a tokenizer to split text into the smallest chunks that preserve its token ids.

    Truncation and padding are disabled.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.added_strings = [token["content"] for token in config["added_tokens"]]
        self._splits_at_words = _splits_at_words(config)

    def chunks(self, texts: pa.Array) -> Chunks:
        """Split texts into chunks whose concatenated token ids match those of the full texts."""
        if self._splits_at_words:
            return split_into_chunks(texts, self.added_strings)
        return as_single_chunks(texts)

    def plain_word(self, chunk: str) -> str | None:
        """Return the single pre-token for a chunk of Latin letters, or ``None`` otherwise."""
        if self._splits_at_words and _PLAIN_WORD.fullmatch(chunk):
            return codecs.charmap_decode(chunk.encode(), "strict", _BYTE_TO_UNICODE)[0]
        return None


class Encoder:
    """Encodes text as ``tokenizers`` does without added special tokens, caching ids per chunk."""

    def __init__(
        self, tokenizer_json: str, cache_bytes: int = CHUNK_CACHE_BYTES
    ) -> None:
        self._tokenizer = ChunkedTokenizer(tokenizer_json)
        self._ids_of = ChunkCache(self._ask_library, cache_bytes)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        chunks = self._tokenizer.chunks(texts)
        id_bytes, chunk_offsets = get_bytes_and_offsets(
            self._ids_of(chunks.distinct).take(chunks.codes)
        )
        offsets = chunk_offsets[chunks.offsets] // TOKEN_ID.itemsize
        ids = np.insert(id_bytes.view(TOKEN_ID), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _ask_library(self, chunks: pa.Array) -> pa.Array:
        id_lists = (
            pa.array(self._id_lists(batch), _ID_LISTS)
            for batch in iter_string_batches(chunks)
        )
        ids = pa.chunked_array(id_lists, _ID_LISTS).combine_chunks()
        return as_binary_array(
            ids.values.to_numpy().astype(TOKEN_ID), ids.offsets.to_numpy()
        )

    def _id_lists(self, chunks: list[str]) -> list[list[int]]:
        """Return the token ids of each chunk.

        A plain word is a single pre-token, so it is passed directly to the model, which is twice
        as fast.
        """
        encode = self._tokenizer.library.encode
        tokenize = self._tokenizer.library.model.tokenize
        return [
            (
                [token.id for token in tokenize(word)]
                if word
                else encode(chunk, add_special_tokens=False).ids
            )
            for chunk, word in zip(chunks, map(self._tokenizer.plain_word, chunks))
        ]


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, cache_bytes: int = CHUNK_CACHE_BYTES
) -> WorkerResource[Encoder]:
    """Broadcast the tokenizer definition so that each worker can build its own encoder."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return WorkerResource(spark, partial(Encoder, tokenizer_json, cache_bytes))


def iter_string_batches(chunks: pa.Array) -> Iterator[list[str]]:
    """Yield chunks as size-bounded batches of Python strings."""
    _, offsets = get_bytes_and_offsets(chunks)
    for start, end in bounded_slices(np.diff(offsets), _LIBRARY_BATCH_BYTES):
        yield chunks[start:end].to_numpy(zero_copy_only=False).tolist()


def _splits_at_words(config: dict) -> bool:
    """Check that text is split only by the byte-level regex, with no added tokens inside words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    context_flags = ("single_word", "lstrip", "rstrip")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(token[flag] for token in added_tokens for flag in context_flags)
        and not any(
            _PLAIN_WORD.fullmatch(token["content"] + "a") for token in added_tokens
        )
    )
