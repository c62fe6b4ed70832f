"""JSON parsing that rejects malformed input but confines type mismatches to the affected value.

There is no document size limit. As RFC 8259 permits, input is treated as malformed if it is nested
about 1,000 levels deep or has a member name longer than 50,000 characters.
"""

import uuid
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from ledgerlake.functions.columns import ColumnOrName
from ledgerlake.functions.json_levels import (
    STRICT_JSON_OPTIONS,
    evaluate_once,
    parse_tagged,
    tag_scalars,
)
from ledgerlake.functions.numbers import AMOUNT_TYPE

ANY_OBJECT = "struct<>"
ANY_ARRAY = "array<string>"

# Member name injected into the JSON. Randomized so that input data cannot spoof it.
_SENTINEL_MEMBER = f"m{uuid.uuid4().hex}"

# Matches a JSON number that has an exponent or exceeds the maximum decimal precision.
_LONG_NUMBER = (
    r"(?=-?[0-9.]++[eE]|-?[0-9.]{40})"
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]{1,3}+)?+(?![0-9eE])"
)


@lru_cache(maxsize=64)
def parsed_json(text: str, schema: str) -> Column:
    """Parse the column ``text`` into a single-element array of ``struct<is_json, document>``.

    ``is_json`` indicates whether the input is a single well-formed JSON value. ``document`` is
    that value parsed with ``schema``, with null for any part that has a mismatched type.

    Use the result with ``inline``: Spark does not push filters through a generator, so the input
    is parsed once no matter how often the result is referenced. Input that matches the schema uses
    the streaming parser, which skips undeclared members. Other input falls back to level-by-level
    parsing, which is slower but preserves the siblings of a mistyped value.
    """

    def parse_fallback(parsed: Column) -> Column:
        return _build_parse_result(
            parsed.is_json, parse_tagged(parsed.document, DataType.fromDDL(schema))
        )

    def with_fallback(result: Column) -> Column:
        return when(result.is_json, result).otherwise(
            evaluate_once(parse_to_tagged_json(text), parse_fallback)
        )

    return transform(array(_parse_strict(col(text), schema)), with_fallback)


def parse_to_tagged_json(text: ColumnOrName) -> Column:
    """Parse JSON into ``struct<is_json, document>`` with a tagged document; see ``json_levels``."""
    return _parse_strict(tag_scalars(text), "string")


def json_integer(value: ColumnOrName, data_type: str = "bigint") -> Column:
    """Cast a variant to an integer; return null for quoted, fractional or out-of-range numbers."""
    return when(
        schema_of_variant(value) == "BIGINT", to_json(value).try_cast(data_type)
    )


def protect_long_numbers(text: ColumnOrName, field_name: str) -> Column:
    """Rewrite JSON so that ``json_amount`` reads ``field_name`` values at full precision.

    Spark parses numbers with an exponent or more than 38 digits as doubles. These numbers are
    quoted and wrapped in a sentinel object that cannot be confused with input data.
    """
    pattern = rf'"{field_name}"\s*+:\s*+({_LONG_NUMBER})'
    return regexp_replace(
        text, pattern, f'"{field_name}":{{"{_SENTINEL_MEMBER}":"$1"}}'
    )


def json_amount(value: ColumnOrName) -> Column:
    """Cast a variant to ``AMOUNT_TYPE``, rounding half up; null if non-numeric or out of range."""
    return coalesce(
        to_json(value).try_cast(AMOUNT_TYPE),
        try_variant_get(value, f"$.{_SENTINEL_MEMBER}", "string").try_cast(AMOUNT_TYPE),
    )


def _parse_strict(text: Column, schema: str) -> Column:
    """Parse JSON, setting ``is_json`` only for a single value that fully matches ``schema``.

    Spark ignores trailing content after the first value, so the input is wrapped in an array
    between two random sentinel keys. These are parsed as the only keys of one object if and only
    if the input's brackets and braces are balanced.
    """
    prefix = f'{{"envelope":{{"{_SENTINEL_MEMBER}":['
    suffix = f'],"{_SENTINEL_MEMBER}":[]}}}}'
    parsed_envelope = from_json(
        concat(lit(prefix), text, lit(suffix)),
        f"struct<envelope: map<string, array<{schema}>>, misfit: string>",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )

    def unwrap(parsed: Column) -> Column:
        values = get(map_values(parsed.envelope), 0)
        is_intact = map_keys(parsed.envelope) == lit([_SENTINEL_MEMBER] * 2)
        is_valid = when(parsed.misfit.isNull(), is_intact & (size(values) == 1))
        return _build_parse_result(
            is_valid.eqNullSafe(True), when(is_valid, get(values, 0))
        )

    return evaluate_once(parsed_envelope, unwrap)


def _build_parse_result(is_json: Column, document: Column) -> Column:
    return struct(is_json.alias("is_json"), document.alias("document"))
