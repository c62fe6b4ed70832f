"""Store a tokenized corpus as checksummed record files with an index for random access.

    <directory>/records/part-<range>-<number>-<attempt>.rec    see ``record_format``
    <directory>/index/                                         Parquet, one row per record

Each task attempt writes uniquely named files, and Spark commits the index rows of only one
attempt. Only files referenced by the index belong to the corpus, so executor loss and speculative
execution cannot corrupt or duplicate data.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from ledgerlake.llm.batches import (
    BatchColumns,
    as_binary_array,
    bounded_slices,
    get_bytes_and_offsets,
    long_column,
    map_batches,
    lengths_to_offsets,
    sanitize_text,
)
from ledgerlake.llm.chunks import CHUNKED_BATCH_BYTES
from ledgerlake.llm.record_format import CorruptRecordError, pack_record, unpack_records
from ledgerlake.llm.tokenizing import TOKEN_ID, Encoder, broadcast_encoder
from ledgerlake.sources.filesystem import Location, resolve_arrow_path

FILE_BYTES = 256 * 1024**2
INDEX_SCHEMA = "doc_id long, file string, offset long, n_bytes long, n_tokens long"

_BUFFER_BYTES = 1024**2
_OUTPUT_BATCH_TOKENS = 1_000_000

Record = tuple[int | None, np.ndarray]


class TokenRecords:
    """A directory of token records on a file system accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._spark = spark
        self._index = f"{directory}/index"
        self._records = Location(spark, f"{directory}/records").uri()

    def write(
        self,
        documents_df: DataFrame,
        tokenizer_path: str,
        end_id: int,
        file_bytes: int = FILE_BYTES,
    ) -> None:
        """Write one record per ``(doc_id, text)`` row: its token ids followed by ``end_id``.

        Across files in name order, records are sorted by ascending ``doc_id``, with nulls first and
        ties broken by text hash. Null text is treated as empty, duplicate rows are preserved, and
        empty input produces an empty index. Fails if the directory already contains an index.
        """
        encoder = broadcast_encoder(self._spark, tokenizer_path)
        records_uri = self._records

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[BatchColumns]:
            if (first_batch := next(batches, None)) is not None:
                records = _encode_records(
                    chain([first_batch], batches), encoder.get(), end_id
                )
                yield from _write_files(
                    records_uri, first_batch["range"][0].as_py(), records, file_bytes
                )

        # The extra keys limit skew by letting rows with the same id, even duplicates, span partitions.
        sorted_df = (
            documents_df.select(long_column("doc_id"), "text")
            .withColumns(
                {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
            )
            .repartitionByRange("doc_id", "text_hash", "origin")
            .sortWithinPartitions("doc_id", "text_hash")
            .select("doc_id", sanitize_text(), spark_partition_id().alias("range"))
        )
        map_batches(sorted_df, write_partition, INDEX_SCHEMA).write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return each record's document id, file, byte offset, size in bytes and token count."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(self._index)

    def read(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` for all records, scanning files sequentially.

        ``start`` is the record's token offset in the corpus. Corrupt data raises
        ``CorruptRecordError``.
        """
        records_uri = self._records

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
            entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            return _to_column_batches(
                chain.from_iterable(
                    _scan_file(records_uri, **entry) for entry in entries
                )
            )

        # This unpartitioned window processes only one row per file.
        running_total = F.sum("n_tokens").over(Window.orderBy("file"))
        files_df = (
            self.index()
            .groupBy("file")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .withColumn("start", running_total - col("n_tokens"))
            .repartition(int(self._spark.conf.get("spark.sql.shuffle.partitions")))
        )
        return map_batches(
            files_df,
            scan_partition,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Return ``(doc_id, draw, n_tokens, ids)`` for all records, sorted by random key ``draw``.

        Only the index is shuffled; each record is then fetched at its offset.
        """
        records_uri = self._records

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[BatchColumns]:
            entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            return _to_column_batches(_fetch_records(records_uri, entries))

        sort_key = xxhash64(lit(seed), "doc_id", "n_tokens").alias("draw")
        index_df = (
            self.index().select(sort_key, "file", "offset", "n_bytes").orderBy("draw")
        )
        return map_batches(
            index_df,
            fetch_partition,
            "doc_id long, draw long, n_tokens long, ids binary",
        )


def _encode_records(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Record]:
    for batch in batches:
        sizes = np.diff(get_bytes_and_offsets(batch["text"])[1])
        for start, end in bounded_slices(sizes, CHUNKED_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"][start:end], end_id)
            yield from zip(
                batch["doc_id"][start:end].to_pylist(), np.split(ids, offsets[1:-1])
            )


def _write_files(
    records_uri: str, partition_id: int, records: Iterator[Record], file_bytes: int
) -> Iterator[BatchColumns]:
    """Write files of about ``file_bytes``, yielding each file's index rows after it is closed."""
    fs, path = resolve_arrow_path(records_uri)
    fs.create_dir(path)
    attempt_id = uuid.uuid4().hex
    for file_number, first_record in zip(count(), records):
        filename, entries, offset = (
            f"part-{partition_id:07}-{file_number:05}-{attempt_id}.rec",
            [],
            0,
        )
        with fs.open_output_stream(
            f"{path}/{filename}", buffer_size=_BUFFER_BYTES
        ) as stream:
            for doc_id, ids in chain([first_record], records):
                n_bytes = stream.write(pack_record(doc_id, ids))
                entries.append((doc_id, filename, offset, n_bytes, len(ids)))
                offset += n_bytes
                if offset >= file_bytes:
                    break
        yield [list(column) for column in zip(*entries)]


def _scan_file(
    records_uri: str, file: str, start: int, n_tokens: int
) -> Iterator[tuple]:
    fs, path = resolve_arrow_path(records_uri)
    expected_end = start + n_tokens
    with fs.open_input_stream(f"{path}/{file}", buffer_size=_BUFFER_BYTES) as stream:
        for doc_id, ids in unpack_records(stream):
            yield doc_id, start, ids
            start += len(ids)
    if start != expected_end:
        raise CorruptRecordError(
            f"{file} does not hold the {n_tokens} ids that the index lists."
        )


def _fetch_records(records_uri: str, entries: Iterable[dict]) -> Iterator[tuple]:
    fs, path = resolve_arrow_path(records_uri)
    for entry in entries:
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            record_bytes = file.read_at(entry["n_bytes"], entry["offset"])
        if len(record_bytes) != entry["n_bytes"]:
            raise CorruptRecordError(f"{entry['file']} is shorter than the index says.")
        doc_id, ids = next(unpack_records(io.BytesIO(record_bytes)))
        yield doc_id, entry["draw"], ids


def _to_column_batches(records: Iterator[tuple]) -> Iterator[BatchColumns]:
    """Group ``(doc_id, position, ids)`` records into columnar batches of bounded size."""
    for first_record in records:
        rows, n_tokens = [], 0
        for row in chain([first_record], records):
            rows.append(row)
            n_tokens += len(row[2])
            if n_tokens >= _OUTPUT_BATCH_TOKENS:
                break
        doc_ids, positions, id_lists = map(list, zip(*rows))
        lengths = [len(ids) for ids in id_lists]
        ids = as_binary_array(
            np.concatenate(id_lists, dtype=TOKEN_ID), lengths_to_offsets(lengths)
        )
        yield [doc_ids, positions, lengths, ids]
