"""Forecast quarterly revenue from each company's historical seasonal growth.

Growth from the last known quarter to a later one is estimated as the median log growth between the
same quarters in earlier years. Without that history, the median annual growth across companies is
used instead. Growth large enough to indicate a scale error is excluded from training.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    expr,
    lit,
    ln,
    max_by,
    median,
    percentile_approx,
    rint,
)

from ledgerlake.analytics.figures import (
    QUARTER,
    REVENUES,
    filter_usd_facts,
    get_latest_values,
    get_duration_facts,
)
from ledgerlake.functions.numbers import clip
from ledgerlake.runtime import materialize

DAYS_PER_QUARTER = 365.2425 / 4
MAX_LOG_GROWTH = math.log(100)


def forecast_quarterly_revenue(fact_rows: DataFrame, cutoff: date) -> DataFrame:
    """Return a ``forecast`` for each quarter after the last one a company filed before ``cutoff``.

    Training uses only pre-cutoff filings. The result also includes ``last_known`` and ``actual``.
    """
    reports = get_duration_facts(
        filter_usd_facts(fact_rows, REVENUES).filter(col("val") > 0)
    )
    reports = reports.filter(QUARTER.separates())
    quarter_keys = ["cik", "period_end"]
    history = materialize(
        get_latest_values(
            reports.filter(col("filed") < lit(cutoff)), quarter_keys
        ).withColumn("last_end", F.max("period_end").over(Window.partitionBy("cik")))
    )
    seasonal_growth = materialize(compute_median_seasonal_growth(history))
    annual_growth = (
        seasonal_growth.filter(col("horizon") == 4)
        .agg(percentile_approx("step", 0.5))
        .first()[0]
    )
    log_growth = coalesce(
        "step", clip((annual_growth or 0.0) * col("horizon") / 4, MAX_LOG_GROWTH)
    )

    last_quarters = history.filter(col("period_end") == col("last_end"))
    return (
        get_latest_values(reports, quarter_keys)
        .join(
            last_quarters.select("cik", "last_end", col("val").alias("last_known")),
            "cik",
        )
        .filter(col("period_end") > col("last_end"))
        .withColumn("horizon", _quarters_after_last())
        .join(seasonal_growth, ["cik", "horizon"], "left")
        .withColumn("forecast", col("last_known").cast("double") * exp(log_growth))
        .select(*quarter_keys, "last_known", col("val").alias("actual"), "forecast")
    )


def compute_median_seasonal_growth(history: DataFrame) -> DataFrame:
    """Return ``(cik, horizon, step)``, the median log growth over ``horizon`` quarters.

    Growth is measured from quarters in the same season as the company's last known quarter. The
    history is reduced to one row per company and quarter before the self-join.
    """
    quarters = history.groupBy("cik", _quarters_after_last().alias("number")).agg(
        ln(max_by("val", "period_end")).alias("size")
    )
    base_quarters = quarters.filter(col("number") % 4 == 0).toDF(
        "cik", "origin", "origin_size"
    )
    growth_cols = {
        "horizon": col("number") - col("origin"),
        "step": expr("size - origin_size"),
    }
    return (
        quarters.join(base_quarters, "cik")
        .withColumns(growth_cols)
        .filter((col("horizon") > 0) & (F.abs("step") < MAX_LOG_GROWTH))
        .groupBy("cik", "horizon")
        .agg(median("step").alias("step"))
    )


def _quarters_after_last() -> Column:
    """Count quarters from the company's last known quarter, which works for any fiscal calendar."""
    return rint(datediff("period_end", "last_end") / DAYS_PER_QUARTER).cast("int")
