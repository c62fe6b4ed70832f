"""Parse and flatten fact documents, which nest observation arrays by taxonomy, concept and unit."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_values,
    sort_array,
    struct,
    to_json,
    transform,
)

from ledgerlake.functions.columns import all_not_null, size_or_zero
from ledgerlake.functions.json_values import (
    json_amount,
    json_integer,
    protect_long_numbers,
)
from ledgerlake.operators.documents import parse_valid_documents
from ledgerlake.sources.feeds import FACTS

TAXONOMY = "us-gaap"
USD_UNIT = "USD"

# Maps an observation's JSON fields to output column names.
OBSERVATION_COLUMNS = {
    "start": "period_start",
    "end": "period_end",
    "val": "val",
    "accn": "accn",
    "fy": "fy",
    "fp": "fp",
    "form": "form",
    "filed": "filed",
    "frame": "frame",
}
_NUMBER_PARSERS = {"val": json_amount, "fy": lambda value: json_integer(value, "int")}


def fact_schema(
    fields: Iterable[str],
    *,
    concepts: Iterable[str] | None = None,
    units: Iterable[str] | None = None,
    taxonomy: str = TAXONOMY,
) -> str:
    """Build a document schema pruned to the given observation fields, concepts and units.

    Numeric fields are declared as variants to distinguish JSON numbers from quoted strings.
    """

    def struct_or_map_type(names: Iterable[str] | None, value_type: str) -> str:
        if names is None:
            return f"map<string, {value_type}>"
        return "struct<" + ", ".join(f"`{name}`: {value_type}" for name in names) + ">"

    field_defs = (
        f"`{name}`: {'variant' if name in _NUMBER_PARSERS else 'string'}"
        for name in fields
    )
    observations_type = f"array<struct<{', '.join(field_defs)}>>"
    concept_type = (
        f"struct<label: string, units: {struct_or_map_type(units, observations_type)}>"
    )
    facts_type = struct_or_map_type(
        [taxonomy], struct_or_map_type(concepts, concept_type)
    )
    return f"struct<cik: variant, entityName: string, facts: {facts_type}>"


def document_columns(taxonomy: str = TAXONOMY) -> dict[str, Column]:
    """Return expressions for ``cik``, ``entity_name`` and ``concepts`` of a parsed ``document``."""
    return {
        "cik": json_integer("document.cik"),
        "entity_name": col("document.entityName"),
        "concepts": col(f"document.facts.`{taxonomy}`"),
    }


def parse_fact_documents(
    responses: DataFrame,
    fields: Sequence[str],
    *,
    concepts: Iterable[str] | None = None,
    units: Iterable[str] | None = None,
    taxonomy: str = TAXONOMY,
) -> DataFrame:
    """Parse structurally valid responses into ``cik``, ``entity_name`` and nested ``concepts``."""
    schema = fact_schema(fields, concepts=concepts, units=units, taxonomy=taxonomy)
    json_col = protect_long_numbers("body", "val") if "val" in fields else "body"
    documents = parse_valid_documents(responses, FACTS, schema, json_col)
    return documents.withColumns(document_columns(taxonomy)).drop("document")


def explode_concepts(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per concept with ``fact_name``, ``label`` and ``units``."""
    exploded = documents.select("*", explode("concepts").alias("fact_name", "concept"))
    return exploded.select("*", "concept.*").drop("concepts", "concept")


def explode_observations(
    df: DataFrame, array_col: Column | str, fields: Sequence[str]
) -> DataFrame:
    """Explode ``array_col`` into one row per observation, with ``fields`` as typed columns."""
    typed_cols = {
        OBSERVATION_COLUMNS[name]: _NUMBER_PARSERS.get(name, col)(f"observation.{name}")
        for name in fields
    }
    exploded = df.select("*", explode(array_col).alias("observation"))
    return exploded.withColumns(typed_cols).drop("observation")


def flatten_facts(responses: DataFrame, taxonomy: str = TAXONOMY) -> DataFrame:
    """Flatten the taxonomy's facts into one row per response, concept, unit and observation."""
    fields = list(OBSERVATION_COLUMNS)
    concepts = explode_concepts(
        parse_fact_documents(responses, fields, taxonomy=taxonomy)
    )
    units = concepts.select("*", explode("units").alias("unit_name", "observations"))
    flattened = explode_observations(units, "observations", fields)
    return flattened.drop("label", "units", "observations")


def count_observations(units: Column) -> Column:
    """Count the observations in a map from unit to observation array."""
    zero = lit(0).cast("bigint")
    total = aggregate(
        map_values(units), zero, lambda acc, array: acc + size_or_zero(array)
    )
    return coalesce(total, zero)


def count_document_observations(concepts: str = "concepts") -> Column:
    """Count the observations across all concepts in a document."""
    zero = lit(0).cast("bigint")
    total = aggregate(
        map_values(concepts),
        zero,
        lambda acc, concept: acc + count_observations(concept["units"]),
    )
    return coalesce(total, zero)


def concept_series(responses: DataFrame, concept: str) -> DataFrame:
    """Extract one concept's label, USD values and period start dates.

    The schema is pruned to this concept, so the parser skips all others.
    """
    fields = ["val", "start"]
    documents = parse_fact_documents(
        responses, fields, concepts=[concept], units=[USD_UNIT]
    )
    concept_rows = documents.select(
        "response_id", "cik", "entity_name", f"concepts.`{concept}`.*"
    )
    return explode_observations(concept_rows, f"units.{USD_UNIT}", fields).drop("units")


def concept_value_matrix(
    responses: DataFrame, concept_cols: Mapping[str, str]
) -> DataFrame:
    """Return one row per document, with an array of USD values per concept in ``concept_cols``."""
    documents = parse_fact_documents(
        responses, ["val"], concepts=concept_cols, units=[USD_UNIT]
    )
    value_arrays = [
        transform(f"concepts.`{concept}`.units.{USD_UNIT}.val", json_amount).alias(
            col_name
        )
        for concept, col_name in concept_cols.items()
    ]
    return documents.select("response_id", "cik", "entity_name", *value_arrays)


def nest_filing_facts(fact_rows: DataFrame, taxonomy: str = TAXONOMY) -> DataFrame:
    """Nest flattened facts into one JSON ``body`` per company and filing, in the feed's format.

    Rows are deduplicated first, so a task collects no more data than the output document needs.
    """

    def collect_map(key: str, value: Column) -> Column:
        return map_from_entries(collect_list(struct(key, value)))

    filing_keys = ["cik", "accn"]
    fields = ["start", "end", "val", "accn"]
    observation = struct(
        *(col(OBSERVATION_COLUMNS[name]).alias(name) for name in fields)
    )
    document = struct("cik", struct(col("concepts").alias(taxonomy)).alias("facts"))
    return (
        fact_rows.filter(all_not_null(*filing_keys))
        .select(
            *filing_keys, "fact_name", "unit_name", "period_start", "period_end", "val"
        )
        .distinct()
        .repartition(*filing_keys)
        .groupBy(*filing_keys, "fact_name", "unit_name")
        .agg(sort_array(collect_list(observation)).alias("observations"))
        .groupBy(*filing_keys, "fact_name")
        .agg(collect_map("unit_name", col("observations")).alias("units"))
        .groupBy(*filing_keys)
        .agg(collect_map("fact_name", struct("units")).alias("concepts"))
        .select(
            *filing_keys, to_json(document, {"ignoreNullFields": "true"}).alias("body")
        )
    )
