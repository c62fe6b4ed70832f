"""Parse JSON one nesting level at a time to isolate invalid values and avoid size limits.

Spark can read a member of any type as a string, but JSON strings then become indistinguishable
from containers or numbers with the same text, and numbers are converted through a double. To avoid
this, scalars are *tagged* first: the string ``"a"`` becomes ``"sa"`` and the number ``1.50``
becomes ``"n1.50"``. The first character of a tagged value identifies its type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    from_json,
    lit,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ledgerlake.functions.columns import ColumnOrName

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NAME = rf'"{_STRING_REST}\s*+:'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
# Anchor each match to the end of the previous one so it cannot start inside a string.
_NEXT_STRING = rf'\G((?:[^"]++|{_NAME})*+")({_STRING_REST})'
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"{_STRING_REST})*+)({_NUMBER})(?!\s*+:)'
_NAME_OR_TAGGED = rf'({_NAME})|"n([^"]*+)"|(")s({_STRING_REST})'
# Maps the first character of a tagged value to its JSON type.
_TYPES = {
    "{": "object",
    "[": "array",
    "s": "string",
    "n": "number",
    "t": "boolean",
    "f": "boolean",
}


def tag_scalars(text: ColumnOrName) -> Column:
    """Add type tags to JSON strings and numbers. The result is valid JSON iff the input is."""
    return regexp_replace(
        regexp_replace(text, _NEXT_STRING, "$1s$2"), _NEXT_NUMBER, '$1"n$2"'
    )


def json_type(tagged: ColumnOrName) -> Column:
    """Return the JSON type of a tagged value: object, array, string, number, boolean or null."""
    type_by_tag = create_map(*(lit(item) for entry in _TYPES.items() for item in entry))
    return coalesce(type_by_tag[substring(tagged, 1, 1)], lit("null"))


def json_members(tagged: Column) -> Column:
    """Parse a tagged object to a map of tagged values, keeping duplicate keys; null otherwise."""
    return _parse_container(tagged, "{", "map<string, string>")


def parse_tagged(tagged: Column, data_type: DataType) -> Column:
    """Parse a tagged value as ``data_type``, with null for any mismatched container type."""
    if isinstance(data_type, MapType):
        members = json_members(tagged)
        return transform_values(
            members, lambda _, v: parse_tagged(v, data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        elements = _parse_container(tagged, "[", "array<string>")
        return transform(
            elements, lambda element: parse_tagged(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return _parse_object(tagged, data_type)
    is_scalar = tagged.rlike(r"\A[sn]")
    is_string = tagged.startswith("s")
    untagged = when(is_scalar, substr(tagged, lit(2))).otherwise(
        regexp_replace(tagged, _NAME_OR_TAGGED, "$1$2$3$4")
    )
    if isinstance(data_type, StringType):
        return untagged
    variant = when(is_string, untagged.cast("variant")).otherwise(
        try_parse_json(untagged)
    )
    return variant.try_cast(data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _parse_container(
    tagged: Column, open_bracket: str, schema: StructType | str
) -> Column:
    return when(
        tagged.startswith(open_bracket), from_json(tagged, schema, STRICT_JSON_OPTIONS)
    )


def _parse_object(tagged: Column, schema: StructType) -> Column:
    def build_struct(members: Column) -> Column:
        typed_fields = (
            parse_tagged(members[f.name], f.dataType).alias(f.name) for f in schema
        )
        return when(members.isNotNull(), struct(*typed_fields))

    if not schema.fields:
        return when(tagged.startswith("{"), struct())
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return evaluate_once(_parse_container(tagged, "{", string_schema), build_struct)
