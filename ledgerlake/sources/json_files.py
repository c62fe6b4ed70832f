"""JSON readers and writers: one response per file, one document array per file, or JSON Lines."""

import string
from collections.abc import Collection, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    forall,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    lit,
    ltrim,
    make_dt_interval,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from ledgerlake.functions.json_values import parsed_json
from ledgerlake.operators.frames import empty_frame, filter_by_dates
from ledgerlake.runtime import ship_package
from ledgerlake.sources.filesystem import Location, resolve_arrow_path
from ledgerlake.sources.json_arrays import iter_array_elements
from ledgerlake.sources.partitioned import PartitionedTable
from ledgerlake.sources.splits import bypass_merge_partition_limit

ARRAY_FILE_BYTES = 8 * 1024**2

FieldPath = tuple[str, ...]

_BLOCK_BYTES = 4 * 1024**2
_DATED_TEXT_SCHEMA = "value string, processing_date date"


def scan_responses(
    spark: SparkSession, folder: str, processing_date: date
) -> DataFrame:
    """Read each fetched file in ``folder`` as one raw response.

    ``request_key`` is the file name without the ``.json`` suffix, ``fetched_at`` is the file's
    modification time, and ``response_id`` is a hash of its path.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    return _as_responses(files_df.withColumn("place", lit(0)), processing_date)


def scan_json_arrays(
    spark: SparkSession, folder: str, processing_date: date
) -> DataFrame:
    """Read files like ``scan_responses``, but with one response per JSON array element.

    Each body is the element's raw text. Tasks stream files block by block instead of loading the
    whole array, and the elements of a large file are then repartitioned across tasks. The file
    system must be accessible to Arrow.
    """
    files_df = (
        spark.read.format("binaryFile").load(folder).select("path", "modificationTime")
    )
    return _as_responses(_explode_array_files(files_df), processing_date)


def _explode_array_files(files_df: DataFrame) -> DataFrame:
    """Explode the file at each ``path`` to a row per element, adding ``place`` and ``content``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, uri in enumerate(batch["path"].to_pylist()):
                for indices, elements in _element_batches(uri):
                    repeated = batch.take([row_index] * len(indices))
                    yield repeated.append_column("place", indices).append_column(
                        "content", elements
                    )

    ship_package(files_df.sparkSession)
    schema = StructType(
        [*files_df.schema, *StructType.fromDDL("place long, content binary")]
    )
    elements_df = files_df.mapInArrow(explode_batches, schema)
    # Repartition by key: round-robin would first sort all of a file's elements in the reading task.
    if num_partitions := bypass_merge_partition_limit(files_df.sparkSession):
        return elements_df.repartition(num_partitions, "path", "place")
    return elements_df.hint("rebalance", "path", "place")


def _element_batches(uri: str) -> Iterator[tuple[pa.Array, pa.Array]]:
    filesystem, path = resolve_arrow_path(uri)
    with filesystem.open_input_stream(path) as stream:
        elements = enumerate(
            iter_array_elements(iter(partial(stream.read, _BLOCK_BYTES), b""))
        )
        for first in elements:
            batch, batch_bytes = [], 0
            for index, element in chain([first], elements):
                batch.append((index, element))
                batch_bytes += len(element) + len(uri)
                if batch_bytes >= _BLOCK_BYTES:
                    break
            yield tuple(map(pa.array, zip(*batch)))


def _as_responses(contents_df: DataFrame, processing_date: date) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    since_epoch = make_dt_interval(secs=lit(0.000001)) * unix_micros("modificationTime")
    return contents_df.select(
        xxhash64("path", "place").alias("response_id"),
        regexp_replace(file_name, r"\.json\z", "").alias("request_key"),
        lit(processing_date).alias("processing_date"),
        (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("fetched_at"),
        col("content").cast("string").alias("body"),
    )


def write_json_arrays(
    documents_df: DataFrame,
    root: str,
    dates: Sequence[date],
    target_bytes: int = ARRAY_FILE_BYTES,
) -> None:
    """Overwrite the given date partitions under ``root`` with one JSON array of bodies per file.

    These files are not splittable, so each date is written as enough files to keep each one near
    ``target_bytes``.
    """
    documents_df = filter_by_dates(documents_df, dates)
    file_counts_df = documents_df.groupBy("processing_date").agg(
        ceil(F.sum(octet_length("body")) / target_bytes).alias("n_files")
    )
    array_text = concat(lit("["), concat_ws(",\n", collect_list("body")), lit("]"))
    files_df = (
        documents_df.join(broadcast(file_counts_df), "processing_date")
        .groupBy("processing_date", pmod(xxhash64("response_id"), "n_files"))
        .agg(array_text.alias("value"))
    )
    table = _text_table(documents_df.sparkSession, root, maxRecordsPerFile="1")
    table.replace(files_df, processing_date=dates)


def scan_json_typed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read date-partitioned multiline JSON as ``(processing_date, document, corrupt_text)``.

    Each file contains an object or an array of objects, and each object is parsed into a
    ``document`` using ``schema``. A type mismatch nulls only the affected field, whereas Spark's
    built-in reader can lose the whole array. Any other content is preserved in ``corrupt_text``.
    Files are streamed as in ``scan_json_arrays``, so they can be of any size.
    """
    files_df = empty_frame(spark, "path string, processing_date date")
    if Location(spark, root).any_name():
        raw_df = spark.read.format("binaryFile").load(root)
        files_df = raw_df.unionByName(files_df, allowMissingColumns=True).select(
            files_df.columns
        )
    text_df = _explode_array_files(files_df).withColumn(
        "text", col("content").cast("string")
    )
    parsed_df = text_df.select("*", inline(parsed_json("text", schema)))
    corrupt_text = when(isnull("document"), col("text")).alias("corrupt_text")
    return parsed_df.select("processing_date", "document", corrupt_text)


def scan_json_inferred(
    spark: SparkSession, root: str, paths: Collection[FieldPath] | None = None
) -> DataFrame:
    """Read date-partitioned JSON array files with a schema inferred across all documents.

    Scalars are read as strings, so values keep their original text if a field's type drifts between
    dates. Spark parses every nested field in a schema, even unused ones, so pass ``paths`` to prune
    it. Pruning also disambiguates fields whose names differ only in case, which Spark cannot tell
    apart. Otherwise, only one such field is read at the top level, and a nested object containing
    both is read as a JSON string.
    """
    schema = _infer_schema(spark, root)
    if paths is not None:
        schema = _prune_schema(schema, [*paths, ("processing_date",)])
    fields_by_name = {field.name.lower(): field for field in schema}
    read_schema = _drop_ambiguous_fields(StructType(list(fields_by_name.values())))
    return spark.read.schema(read_schema).json(root, multiLine=True)


def _infer_schema(spark: SparkSession, root: str) -> StructType:
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    try:
        return session.read.json(root, multiLine=True, primitivesAsString=True).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType.fromDDL("processing_date date")


def _prune_schema(data_type: DataType, paths: Collection[FieldPath]) -> DataType:
    if not isinstance(data_type, StructType) or not all(paths):
        return data_type
    pruned_schema = StructType()
    for field in data_type:
        if nested_paths := [path[1:] for path in paths if path[0] == field.name]:
            pruned_schema.add(field.name, _prune_schema(field.dataType, nested_paths))
    return pruned_schema


def _drop_ambiguous_fields(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_drop_ambiguous_fields(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    if len({name.lower() for name in data_type.names}) < len(data_type):
        return StringType()
    return StructType(
        [
            StructField(field.name, _drop_ambiguous_fields(field.dataType))
            for field in data_type
        ]
    )


def nested_field(documents_df: DataFrame, path: FieldPath) -> Column:
    """Return the field at ``path`` as a string for any inferred schema, or null if it is missing.

    Field names are case-sensitive. Schema inference falls back to a JSON string when a field's type
    varies between documents, in which case the rest of the path is extracted from that string.
    """
    value, data_type = None, documents_df.schema
    for depth, name in enumerate(path):
        if isinstance(data_type, StringType):
            return get_json_object(
                value, "$" + "".join(f"['{key}']" for key in path[depth:])
            )
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return lit(None).cast("string")
        value = documents_df[f"`{name}`"] if value is None else value[name]
        data_type = data_type[name].dataType
    return value if isinstance(data_type, StringType) else to_json(value)


def write_json_lines(responses_df: DataFrame, root: str, dates: Sequence[date]) -> None:
    """Overwrite the given date partitions under ``root`` with one line per non-blank body."""
    line = col("body")
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    is_blank = ltrim("body", lit(string.whitespace)) == ""
    lines_df = (
        filter_by_dates(responses_df, dates).filter(~is_blank).withColumn("value", line)
    )
    _text_table(responses_df.sparkSession, root).replace(
        lines_df, processing_date=dates
    )


def scan_json_lines(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read splittable JSON Lines files into the same columns as ``scan_json_typed``."""
    return _parse_json_texts(_text_table(spark, root).read(), schema)


def _parse_json_texts(text_df: DataFrame, schema: str) -> DataFrame:
    text = col("value")
    is_array = ltrim(text, lit(string.whitespace)).startswith("[")
    as_array = when(is_array, text).otherwise(concat(lit("["), text, lit("]")))
    parsed = inline(parsed_json("as_array", f"array<{schema}>")).alias(
        "is_json", "documents"
    )
    is_valid = forall("documents", isnotnull) & (is_array | (size("documents") == 1))

    def build_row(document: Column, corrupt_text: Column) -> Column:
        return struct(document.alias("document"), corrupt_text.alias("corrupt_text"))

    valid_rows = transform("documents", lambda document: build_row(document, lit(None)))
    rows = when(is_valid, valid_rows).otherwise(array(build_row(lit(None), text)))
    arrays_df = text_df.withColumn("as_array", as_array)
    return arrays_df.select("*", parsed).select("processing_date", inline(rows))


def _text_table(spark: SparkSession, root: str, **options: str) -> PartitionedTable:
    return PartitionedTable(
        spark, root, _DATED_TEXT_SCHEMA, ("processing_date",), "text", options
    )
