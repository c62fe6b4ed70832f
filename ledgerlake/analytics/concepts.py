"""Which concepts are in use, how widely, and with what values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    exists,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_element_at,
    when,
    xxhash64,
)

from ledgerlake.functions.columns import all_not_null, size_or_zero
from ledgerlake.operators.facts import (
    USD_UNIT,
    OBSERVATION_COLUMNS,
    count_observations,
    explode_concepts,
    explode_observations,
    parse_fact_documents,
)
from ledgerlake.runtime import materialize

# 2 ** 14 registers give a standard error of 0.8%; small sets are counted all but exactly.
SKETCH_BITS = 14
# The rank of an estimated quantile is off by at most one part in this many.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _has_period_start(observations: Column) -> Column:
    return coalesce(
        exists(observations, lambda one: one["start"].isNotNull()), lit(False)
    )


def concept_catalog(responses: DataFrame) -> DataFrame:
    """Every concept in any fact document, with its use. Observations are counted in place."""
    in_dollars = try_element_at("units", lit(USD_UNIT))
    return (
        explode_concepts(parse_fact_documents(responses, ["start"]))
        .groupBy("fact_name")
        .agg(
            F.min("label").alias("label"),
            count("*").alias("n_documents"),
            F.sum(count_observations(col("units"))).alias("n_observations"),
            bool_or(size_or_zero(in_dollars) > 0).alias("has_usd"),
            bool_or(_has_period_start(in_dollars)).alias("is_usd_duration"),
        )
    )


def usd_duration_concepts(responses: DataFrame) -> DataFrame:
    """The concepts that some document of each date reports in dollars for a period of time."""
    return (
        explode_concepts(parse_fact_documents(responses, ["start"], units=[USD_UNIT]))
        .filter(_has_period_start(col("units")[USD_UNIT]))
        .select("processing_date", "fact_name")
        .distinct()
    )


def extract_labelled_usd_facts(responses: DataFrame) -> DataFrame:
    """All dollar observations, with their labels, of each date's ``usd_duration_concepts``.

    The concepts come from a first, much narrower parse. They are stored so that their size is
    known: while they are few enough to broadcast, the observations need no shuffle at all.
    """
    members = [name for name in OBSERVATION_COLUMNS if name != "frame"]
    wanted = materialize(usd_duration_concepts(responses))
    concepts = explode_concepts(
        parse_fact_documents(responses, members, units=[USD_UNIT])
    )
    kept = concepts.join(wanted, ["processing_date", "fact_name"], "left_semi")
    return explode_observations(kept, col("units")[USD_UNIT], members).select(
        "processing_date",
        "cik",
        "entity_name",
        lit(USD_UNIT).alias("units"),
        "label",
        *(OBSERVATION_COLUMNS[name] for name in members),
    )


def approx_concept_coverage(fact_rows: DataFrame) -> DataFrame:
    """Estimated companies and filings per concept and batch, and over all batches (null date).

    The overall rows merge the batches' sketches, so the facts are read and hashed only once.
    """

    def sketch(name: str) -> Column:
        # Sketches ignore empty text, so they are given hashes.
        return hll_sketch_agg(
            when(all_not_null(name), xxhash64(name)), SKETCH_BITS
        ).alias(name)

    batch = ["fact_name", "processing_date"]
    return (
        fact_rows.groupBy(*batch)
        .agg(count("*").alias("n_rows"), sketch("cik"), sketch("accn"))
        .groupingSets([batch, ["fact_name"]], *batch)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("cik")).alias("n_companies"),
            hll_sketch_estimate(hll_union_agg("accn")).alias("n_filings"),
        )
    )


def approx_value_quantiles(fact_rows: DataFrame) -> DataFrame:
    """Estimated quantiles of the distinct observations per concept, unit and fiscal year."""
    group = ["fact_name", "unit_name", "fy"]
    shares = list(QUANTILES.values())
    estimates = percentile_approx(col("val").cast("double"), shares, QUANTILE_ACCURACY)
    named = [
        get("estimates", index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        fact_rows.filter(all_not_null("cik", "accn", "fy", "val"))
        .select(*group, "cik", "accn", "period_start", "period_end", "val")
        .distinct()
        .groupBy(*group)
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .select(*group, "n_values", *named)
    )
