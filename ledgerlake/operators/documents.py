"""Parse raw responses and validate their structure without requiring a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, isnull, lit, schema_of_variant, when

from ledgerlake.functions.columns import ColumnOrName, column, all_not_null
from ledgerlake.functions.identifiers import pad_cik
from ledgerlake.functions.json_values import parsed_json
from ledgerlake.sources.feeds import PRICES, Feed

INVALID_JSON = "INVALID_JSON"
INVALID_STRUCTURE = "INVALID_JSON_STRUCTURE"
MISSING_KEY = "MISSING_KEY"

_HUGE_INTEGER = r"\A-?[0-9]{19,}\z"


def repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition responses for parallel parsing if there are fewer partitions than cores."""
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() < parallelism:
        return responses.repartition(parallelism, "response_id")
    return responses


def parse_documents(
    responses: DataFrame, schema: str, json_col: ColumnOrName = "body"
) -> DataFrame:
    """Add ``is_json`` and ``document``, the body parsed with ``schema`` (null if not an object)."""
    with_text = responses.withColumn("_text", column(json_col))
    return with_text.select("*", inline(parsed_json("_text", schema))).drop("_text")


def parse_valid_documents(
    responses: DataFrame, feed: Feed, schema: str, json_col: ColumnOrName = "body"
) -> DataFrame:
    """Return structurally valid responses, replacing ``body`` with the parsed ``document``.

    ``schema`` must declare the feed's required fields, and should omit unneeded fields so that the
    parser can skip them.
    """
    parsed = parse_documents(responses, schema, json_col)
    return parsed.filter(_has_required_members(feed)).drop("body", "is_json")


def validate_documents(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's ``source`` and a ``reason_error`` that is null for valid responses."""
    error_reason = (
        when(~col("is_json"), INVALID_JSON)
        .when(~_has_required_members(feed), INVALID_STRUCTURE)
        .when(isnull("request_key"), MISSING_KEY)
    )
    return (
        parse_documents(responses, feed.shape)
        .withColumns({"source": lit(feed.source), "reason_error": error_reason})
        .drop("is_json", "document")
    )


def rekey_from_body(responses: DataFrame, feed: Feed) -> DataFrame:
    """Set ``request_key`` to the padded cik or symbol in the body, or null if there is none."""
    schema = "variant"
    for name in reversed(feed.key_path):
        schema = f"struct<`{name}`: {schema}>"
    raw_key = col("document" + "".join(f".`{name}`" for name in feed.key_path))
    key_type = schema_of_variant(raw_key)
    key_text = raw_key.try_cast("string")
    if feed == PRICES:
        key = when(key_type == "STRING", key_text)
    else:
        key = pad_cik(
            when(
                key_type.isin("STRING", "BIGINT") | key_text.rlike(_HUGE_INTEGER),
                key_text,
            )
        )
    parsed = parse_documents(responses, schema)
    return parsed.withColumn("request_key", key).drop("is_json", "document")


def filter_valid_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return valid responses with their ``source`` and unmodified ``body``."""
    return (
        validate_documents(responses, feed)
        .filter(isnull("reason_error"))
        .drop("reason_error")
    )


def _has_required_members(feed: Feed) -> Column:
    return all_not_null(*(f"document.`{name}`" for name in feed.required_members))
