"""Calculations across fiscal periods. Periods are matched by date, never by fiscal label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, last, lit, when

from ledgerlake.analytics.figures import (
    NET_INCOME,
    QUARTER,
    REVENUES,
    YEAR,
    filter_usd_facts,
    get_latest_values,
    get_duration_facts,
)
from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.numbers import exact_sum, ratio
from ledgerlake.operators.frames import keep_top_row_per_key
from ledgerlake.runtime import checkpoint

SERIES_KEY = ("cik", "fact_name")


def get_period_figures(fact_rows: DataFrame, *concepts: str) -> DataFrame:
    """Return the latest USD value of duration facts per company, concept and period."""
    duration_facts = get_duration_facts(filter_usd_facts(fact_rows, *concepts))
    return get_latest_values(
        duration_facts, [*SERIES_KEY, "period_start", "period_end"]
    )


def revenue_growth(fact_rows: DataFrame) -> DataFrame:
    """Return quarterly and annual revenue with year-over-year growth."""
    period_kind = when(QUARTER.separates(), "quarter").when(YEAR.separates(), "year")
    periods = (
        get_duration_facts(filter_usd_facts(fact_rows, REVENUES))
        .withColumn("period_kind", period_kind)
        .filter(all_not_null("period_kind"))
    )
    prior_year_window = YEAR.earlier_periods("cik", "period_kind")
    return (
        get_latest_values(periods, ["cik", "period_kind", "period_end"])
        .withColumnRenamed("val", "revenue")
        .withColumn("prior_revenue", last("revenue").over(prior_year_window))
        .withColumn("growth", ratio("revenue", "prior_revenue") - 1)
    )


def derive_single_quarters(fact_rows: DataFrame) -> DataFrame:
    """Return single-quarter values, either as reported or derived from cumulative totals.

    A derived quarter is the difference between two totals with the same start date. This fills in
    the fourth quarter, which is only reported as part of the annual total.
    """
    prior_quarter_ytd = last("val").over(
        QUARTER.earlier_periods(*SERIES_KEY, "period_start")
    )
    is_reported = col("is_reported")
    quarter_value = when(is_reported, col("val")).otherwise(
        exact_sum(["val"], ["shorter_total"])
    )
    candidates = (
        get_period_figures(fact_rows)
        .withColumns(
            {"is_reported": QUARTER.separates(), "shorter_total": prior_quarter_ytd}
        )
        .filter(is_reported | all_not_null("shorter_total"))
        .withColumn("val", quarter_value)
    )
    precedence = ["is_reported", "period_start", "val"]
    return keep_top_row_per_key(
        candidates, [*SERIES_KEY, "period_end"], precedence
    ).select(
        *SERIES_KEY,
        col("period_end").alias("quarter_end"),
        when(is_reported, "reported").otherwise("derived").alias("origin"),
        "val",
    )


def compute_ttm_figures(
    fact_rows: DataFrame, concepts: tuple[str, ...] = (REVENUES, NET_INCOME)
) -> DataFrame:
    """Compute trailing twelve-month (TTM) totals at each period end.

    At fiscal year end, TTM is the annual figure. For interim periods, it is the year-to-date (YTD)
    value plus the prior year's total minus the prior year's YTD value.
    """
    figures = checkpoint(get_period_figures(fact_rows, *concepts))
    annual_figures = figures.filter(YEAR.separates())
    prior_year_totals = annual_figures.select(
        *SERIES_KEY,
        date_add("period_end", 1).alias("period_start"),
        col("period_start").alias("year_start"),
        col("val").alias("year_val"),
    )
    prior_year_ytd = figures.toDF(*SERIES_KEY, "year_start", "part_end", "part_val")
    interim_ttm = (
        figures.filter(datediff("period_end", "period_start") < YEAR.shortest)
        .join(prior_year_totals, [*SERIES_KEY, "period_start"])
        .join(prior_year_ytd, [*SERIES_KEY, "year_start"])
        .filter(YEAR.separates("part_end", "period_end"))
        .select(
            *SERIES_KEY,
            "period_end",
            exact_sum(["val", "year_val"], ["part_val"]).alias("val"),
        )
    )
    candidates = (
        annual_figures.select(*interim_ttm.columns, lit(True).alias("is_annual"))
        .unionByName(interim_ttm.withColumn("is_annual", lit(False)))
        .withColumnRenamed("val", "trailing_val")
    )
    deduplicated = keep_top_row_per_key(
        candidates, [*SERIES_KEY, "period_end"], ["is_annual", "trailing_val"]
    )
    return deduplicated.drop("is_annual")
