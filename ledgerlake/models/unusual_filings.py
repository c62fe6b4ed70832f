"""Detect filings with outlier facts, such as a value tagged in thousands instead of units.

Facts are compared by *magnitude*, the base-10 logarithm of their absolute value, within the same
concept, unit and period length. Baselines use medians so that one outlier cannot mask another.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    greatest,
    hypot,
    least,
    lit,
    log10,
    nullif,
    percentile,
    rint,
    try_divide,
)

from ledgerlake.analytics.figures import FIGURE_KEY, deduplicate_filing_facts
from ledgerlake.functions.columns import max_struct
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.runtime import materialize

MEASURE_KEYS = ("fact_name", "unit_name", "n_quarters")
DAYS_PER_QUARTER = 91.3
QUARTILES = [0.25, 0.5, 0.75]
# Lower bound on a company's spread (a factor of two), even if its history is very stable.
MIN_OWN_SPREAD = 0.3
# Lower bound on the peer spread, for small or homogeneous peer groups.
MIN_PEER_SPREAD = 0.5
HISTOGRAM_BIN_WIDTH = 0.05
NORMAL_IQR = 1.349
OUTLIER_THRESHOLD = 5.0
# Magnitude shifts caused by scale errors, and the tolerance for matching them.
SCALE_ERROR_EXPONENTS = (3, 6)
SCALE_TOLERANCE = 0.6
NO_INDUSTRY = ""


def compute_fact_magnitudes(fact_rows: DataFrame, industries: DataFrame) -> DataFrame:
    """Return each filing's facts with ``magnitude`` (null for zero), period length and industry."""
    n_quarters = rint(datediff("period_end", "period_start") / DAYS_PER_QUARTER).cast(
        "int"
    )
    magnitude = log10(F.abs(col("val").cast("double")))
    return (
        deduplicate_filing_facts(fact_rows)
        .withColumns({"magnitude": magnitude, "n_quarters": n_quarters})
        .join(prepare_for_skew_join(industries), "cik", "left")
        .fillna({"n_quarters": 0, "sic": NO_INDUSTRY})
    )


def compute_company_baselines(facts: DataFrame) -> DataFrame:
    """Compute magnitude quartiles per company, measure and filing date over all earlier dates.

    Daily mean magnitudes are binned, so the window state is a histogram of bounded size. The
    current date's magnitudes are summarised in ``day_sum`` and ``day_count``.
    """
    measure_window = Window.partitionBy("cik", *MEASURE_KEYS).orderBy("filed")
    history_window = measure_window.rowsBetween(Window.unboundedPreceding, -1)
    day_mean = (
        rint(try_divide("day_sum", "day_count") / HISTOGRAM_BIN_WIDTH)
        * HISTOGRAM_BIN_WIDTH
    )
    return (
        facts.groupBy("cik", *MEASURE_KEYS, "filed")
        .agg(F.sum("magnitude").alias("day_sum"), count("magnitude").alias("day_count"))
        .withColumn("own", percentile(day_mean, QUARTILES).over(history_window))
    )


def compute_peer_baselines(facts: DataFrame) -> DataFrame:
    """Compute magnitude quartiles per industry and measure.

    Companies without an industry form one group. Quartiles are approximated from a histogram whose
    bins are narrower than any deviation of interest.
    """
    bin_index = rint(col("magnitude") / HISTOGRAM_BIN_WIDTH).alias("step")
    quartiles = percentile(col("step") * HISTOGRAM_BIN_WIDTH, QUARTILES, col("count"))
    histogram = facts.groupBy("sic", *MEASURE_KEYS, bin_index).count()
    return histogram.groupBy("sic", *MEASURE_KEYS).agg(quartiles.alias("peers"))


def score_unusual_filings(fact_rows: DataFrame, industries: DataFrame) -> DataFrame:
    """Return one row per filing with its anomaly ``score`` and highest-scoring fact.

    Each fact gets robust z-scores against the company's history and against its peers. A first
    report uses its comparative periods as the history. A fact's score is the root mean square of
    both z-scores, or the absolute peer z-score if there is no history, and a filing takes its
    maximum fact score. ``is_scale_error`` is true when that fact is an outlier and differs from the
    company's history by a factor of about a thousand or a million.
    """
    facts = materialize(compute_fact_magnitudes(fact_rows, industries))
    magnitude = col("magnitude")
    other_periods_mean = try_divide(col("day_sum") - magnitude, col("day_count") - 1)
    change = magnitude - coalesce(_median("own"), other_periods_mean)
    z_scores = {
        "own_deviation": change / _spread("own", MIN_OWN_SPREAD),
        "peer_deviation": (magnitude - _median("peers"))
        / _spread("peers", MIN_PEER_SPREAD),
    }
    score = coalesce(hypot(*z_scores) / 2**0.5, F.abs("peer_deviation"), lit(0.0))
    is_outlier = col("score") >= OUTLIER_THRESHOLD
    scale_distance = least(
        *(F.abs(F.abs(change) - exponent) for exponent in SCALE_ERROR_EXPONENTS)
    )
    is_scale_error = coalesce(
        is_outlier & (scale_distance <= SCALE_TOLERANCE), lit(False)
    )
    detail_cols = [
        "score",
        *FIGURE_KEY[1:],
        "val",
        *z_scores,
        is_scale_error.alias("is_scale_error"),
    ]
    return (
        facts.join(compute_company_baselines(facts), ["cik", *MEASURE_KEYS, "filed"])
        .join(materialize(compute_peer_baselines(facts)), ["sic", *MEASURE_KEYS])
        .withColumns(z_scores)
        .withColumn("score", score)
        .groupBy("cik", "accn", nullif("sic", lit(NO_INDUSTRY)).alias("sic"))
        .agg(
            F.min("filed").alias("filed"),
            count("*").alias("n_figures"),
            count_if(is_outlier).alias("n_unusual"),
            max_struct(detail_cols).alias("worst"),
        )
        .select("cik", "accn", "filed", "sic", "n_figures", "n_unusual", "worst.*")
    )


def _median(quartiles_col: str) -> Column:
    return get(quartiles_col, 1)


def _spread(quartiles_col: str, min_spread: float) -> Column:
    """Estimate the standard deviation from the interquartile range, assuming normality.

    Returns ``min_spread`` if the estimate is smaller or the quartiles are null.
    """
    iqr = get(quartiles_col, 2) - get(quartiles_col, 0)
    return greatest(iqr / NORMAL_IQR, lit(min_spread))
