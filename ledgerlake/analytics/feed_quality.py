"""Audits of raw responses: schema drift, request key mismatches, and missing responses."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    isnull,
    lit,
    map_entries,
    struct,
    transform_values,
    when,
)

from ledgerlake.functions.columns import all_not_null, size_or_zero
from ledgerlake.functions.dates import date_array_literal
from ledgerlake.functions.identifiers import pad_cik
from ledgerlake.functions.json_levels import json_members, json_type, evaluate_once
from ledgerlake.functions.json_values import ANY_OBJECT, parse_to_tagged_json
from ledgerlake.operators.documents import parse_valid_documents, validate_documents
from ledgerlake.operators.facts import count_document_observations, parse_fact_documents
from ledgerlake.operators.filings import parse_filing_documents
from ledgerlake.operators.frames import union_all
from ledgerlake.operators.prices import DATES_ONLY_SCHEMA, parse_price_documents
from ledgerlake.sources.feeds import FACTS, FILINGS, PRICES, Feed

# Path to each feed's nested object whose keys are monitored in addition to the top-level keys.
INNER_PATHS = {
    FILINGS: ("filings", "recent"),
    FACTS: ("facts",),
    PRICES: ("Meta Data",),
}

REQUEST_KEY_COLUMNS = ("source", "processing_date", "request_key")


def extract_json_keys(responses: DataFrame, inner_path: Sequence[str]) -> DataFrame:
    """Return one row per response and distinct key at the root or ``inner_path``, with its type."""

    def describe_object(path: str, members: Column) -> Column:
        types = map_entries(
            transform_values(members, lambda _, value: json_type(value))
        )
        return struct(lit(path).alias("path"), array_distinct(types).alias("types"))

    def describe_levels(root: Column) -> Column:
        inner = reduce(
            lambda members, name: evaluate_once(members[name], json_members),
            inner_path,
            root,
        )
        return array(
            describe_object("$", root),
            describe_object(".".join(["$", *inner_path]), inner),
        )

    root = evaluate_once(parse_to_tagged_json("body").document, json_members)
    return responses.select(
        "processing_date", inline(evaluate_once(root, describe_levels))
    ).select("processing_date", "path", inline("types").alias("member", "json_type"))


def json_key_inventory(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the documents containing each JSON key, by feed, date and JSON type."""
    json_keys = union_all(
        extract_json_keys(df, INNER_PATHS[feed]).select(
            lit(feed.source).alias("source"), "*"
        )
        for feed, df in responses.items()
    )
    return json_keys.groupBy(*json_keys.columns).agg(count("*").alias("n_documents"))


def _with_document_key(responses: DataFrame, feed: Feed) -> DataFrame:
    if feed == PRICES:
        return parse_price_documents(responses, ANY_OBJECT).withColumnRenamed(
            "symbol", "document_key"
        )
    (member,) = feed.required_members
    documents = parse_valid_documents(
        responses, feed, f"struct<cik: string, {member}: {ANY_OBJECT}>"
    )
    return documents.withColumn("document_key", pad_cik("document.cik"))


def request_key_mismatches(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return valid responses whose CIK or ticker is missing or differs from the request key."""
    keyed_responses = union_all(
        _with_document_key(df, feed).select(
            lit(feed.source).alias("source"),
            "response_id",
            "processing_date",
            "request_key",
            "document_key",
        )
        for feed, df in responses.items()
    )
    problem = when(isnull("document_key"), "missing").otherwise("different")
    return keyed_responses.filter(
        ~equal_null("document_key", "request_key")
    ).withColumn("problem", problem)


def unanswered_requests(
    responses: Mapping[Feed, DataFrame], watchlist: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return the watchlist entries with no valid response, per feed and date."""
    expected_requests = (
        watchlist.filter(all_not_null("cik"))
        .select(col("cik").alias("request_key"))
        .distinct()
        .withColumn("processing_date", explode(date_array_literal(dates)))
        .withColumn("source", explode(lit([feed.source for feed in responses])))
    )
    return (
        with_request_outcomes(expected_requests, responses)
        .filter(~col("is_answered"))
        .drop("is_answered")
    )


def with_request_outcomes(
    requests: DataFrame, responses: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Add attempt statistics to each distinct request, and flag whether any response was valid."""
    attempts = (
        union_all(validate_documents(df, feed) for feed, df in responses.items())
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            count("*").alias("n_attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            bool_or(isnull("reason_error")).alias("is_answered"),
        )
    )
    outcomes = requests.join(attempts, list(REQUEST_KEY_COLUMNS), "left")
    return outcomes.fillna({"n_attempts": 0, "is_answered": False})


def retry_outcomes(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count requests per feed and date that succeeded on the first attempt, on a retry, or never.

    ``mean_wait_seconds`` is the mean time from first attempt to success for recovered requests.
    ``n_surplus`` counts the valid responses after the first one for each request.
    """
    is_valid = isnull("reason_error")
    first_attempt_at = col("asked_at")
    first_success_at = col("answered_at")
    wait_seconds = when(
        first_success_at > first_attempt_at,
        (first_success_at - first_attempt_at).cast("bigint"),
    )
    return (
        union_all(validate_documents(df, feed) for feed, df in responses.items())
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            F.min("fetched_at").alias("asked_at"),
            F.min(when(is_valid, col("fetched_at"))).alias("answered_at"),
            count_if(is_valid).alias("n_usable"),
        )
        .groupBy("source", "processing_date")
        .agg(
            count_if(first_success_at == first_attempt_at).alias("n_at_once"),
            count(wait_seconds).alias("n_recovered"),
            count_if(first_success_at.isNull()).alias("n_lost"),
            avg(wait_seconds).alias("mean_wait_seconds"),
            (F.sum("n_usable") - count(first_success_at)).alias("n_surplus"),
        )
    )


def empty_documents(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return valid responses that produce no rows when flattened.

    These reach neither the silver tables nor the dead-letter output, but a dimension load then
    treats their company or its filings as deleted.
    """
    empty_by_feed = {
        FILINGS: parse_filing_documents(responses[FILINGS]).filter(
            size_or_zero("filings") == 0
        ),
        FACTS: parse_fact_documents(responses[FACTS], []).filter(
            count_document_observations() == 0
        ),
        PRICES: parse_price_documents(responses[PRICES], DATES_ONLY_SCHEMA).filter(
            size_or_zero("series") == 0
        ),
    }
    return union_all(
        df.withColumn("source", lit(feed.source)).select(
            *REQUEST_KEY_COLUMNS, "response_id"
        )
        for feed, df in empty_by_feed.items()
    )
