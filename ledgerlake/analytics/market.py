"""Market analytics: an equal-weighted index, per-symbol beta and industry returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    product,
    stddev_pop,
    trunc,
)

from ledgerlake.analytics.bars import daily_returns
from ledgerlake.functions.statistics import fit_least_squares
from ledgerlake.operators.directory import company_symbols
from ledgerlake.operators.joins import prepare_for_skew_join

# Larger absolute daily returns are assumed to come from unadjusted splits or reused tickers.
MAX_PLAUSIBLE_RETURN = 0.4
INDEX_BASE = 100


def is_plausible_return() -> Column:
    """Check whether the absolute ``daily_return`` is at most ``MAX_PLAUSIBLE_RETURN``."""
    return F.abs("daily_return") <= MAX_PLAUSIBLE_RETURN


def compute_daily_market_stats(returns: DataFrame) -> DataFrame:
    """Compute market breadth and mean return per trade date, excluding implausible returns."""
    return (
        returns.filter(is_plausible_return())
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_symbols"),
            count_if(col("daily_return") > 0).alias("n_up"),
            count_if(col("daily_return") < 0).alias("n_down"),
            avg("daily_return").alias("market_return"),
        )
    )


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add each day's ``market_return``, defaulting to 0 on days with no plausible return.

    Market returns have at most one row per day, so they are broadcast to avoid a shuffle join.
    """
    market_returns = broadcast(
        compute_daily_market_stats(returns).select("trade_date", "market_return")
    )
    return returns.join(market_returns, "trade_date", "left").fillna(
        {"market_return": 0.0}
    )


def market_index(price_rows: DataFrame) -> DataFrame:
    """Compute the equal-weighted index by compounding returns aggregated to one row per day."""
    cumulative_growth = product(1 + col("market_return")).over(
        Window.orderBy("trade_date")
    )
    return compute_daily_market_stats(daily_returns(price_rows)).withColumn(
        "index_level", INDEX_BASE * cumulative_growth
    )


def market_beta(price_rows: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute beta, alpha and correlation for symbols with ``min_days`` or more plausible returns."""
    regression = fit_least_squares("daily_return", "market_return")
    return (
        with_market_return(daily_returns(price_rows))
        .filter(is_plausible_return())
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            regression.slope.alias("beta"),
            regression.intercept.alias("alpha"),
            regression.correlation.alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def industry_returns(
    price_rows: DataFrame, listing_rows: DataFrame, industries: DataFrame
) -> DataFrame:
    """Compute the equal-weighted mean and dispersion of symbol returns per industry and month.

    Monthly returns are compounded from plausible daily returns. A symbol is included in every
    industry it has ever belonged to.
    """
    industry_symbols = company_symbols(listing_rows).join(
        prepare_for_skew_join(industries), "cik"
    )
    return (
        daily_returns(price_rows)
        .filter(is_plausible_return())
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg((product(1 + col("daily_return")) - 1).alias("monthly_return"))
        .join(industry_symbols.select("symbol", "sic").distinct(), "symbol")
        .groupBy("sic", "month_start")
        .agg(
            count("*").alias("n_symbols"),
            avg("monthly_return").alias("mean_return"),
            stddev_pop("monthly_return").alias("dispersion"),
        )
    )
