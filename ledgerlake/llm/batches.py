"""Run vectorized functions over a DataFrame's Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.runtime import ship_package

BatchColumns = Sequence[pa.Array | np.ndarray | list]

BATCH_BYTES = 4 * 1024**2

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_GROUPS_PER_BATCH = 256


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def long_column(name: str) -> Column:
    """Cast an integer column of any width to long."""
    return col(name).cast("long").alias(name)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to workers and set a small Arrow batch size unless already configured.

    Workers hold several copies of each batch off-heap, and Spark's default allows 64 MB per batch.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return unused Arrow memory to the OS so reused workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Apply ``func`` to slices holding about ``batch_bytes`` of the non-null ``text`` column.

    Texts are never split, so task memory depends on both ``batch_bytes`` and the longest text.
    """

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, end in bounded_slices(sizes, batch_bytes):
                yield func(batch.slice(start, end - start))

    return map_batches(df, process_slices, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], BatchColumns | None],
    schema: str,
) -> DataFrame:
    """Group by the integer ``key`` and apply ``func`` to each group. Groups must fit in memory.

    Unlike ``applyInArrow``, this sends many small groups to and from Python in one batch.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        results = filter(None, map(func, _iter_groups(batches, key)))
        while chunk := list(islice(results, _GROUPS_PER_BATCH)):
            yield concat_columns(chunk)

    # Set the partition count to prevent AQE coalescing: small groups can still be CPU-intensive.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartition(n_partitions, key).sortWithinPartitions(key)
    return map_batches(sorted_df, process_groups, schema)


def concat_columns(batches: Iterable[BatchColumns]) -> list[pa.Array]:
    """Concatenate the corresponding columns of one or more batches."""
    return [pa.chunked_array(column).combine_chunks() for column in zip(*batches)]


def bounded_slices(
    sizes: np.ndarray | Sequence[int], limit: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose size, excluding the last item, is under ``limit``."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def get_list_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return parent_indices, np.arange(len(parent_indices)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each list, with 0 for empty lists. ``offsets`` must cover all ``values``."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def get_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array with no nulls."""
    array = array.cast(pa.large_binary())
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of each numeric list as an Arrow binary value without copying."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists of length ``width`` to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def as_row_keys(matrix: np.ndarray) -> np.ndarray:
    """View each matrix row as a single key that compares by the row's raw bytes."""
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    current_group, current_key = None, None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
        ):
            group = batch.slice(start, end - start)
            if keys[start] == current_key:
                group = pa.concat_batches([current_group, group])
            elif current_group is not None:
                yield current_group
            current_group, current_key = group, keys[start]
    if current_group is not None:
        yield current_group
