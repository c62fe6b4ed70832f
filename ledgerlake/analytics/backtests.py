"""Backtests of portfolios rebalanced monthly on point-in-time data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    expr,
    max_by,
    product,
    trunc,
    when,
)

from ledgerlake.analytics.bars import compute_daily_returns
from ledgerlake.analytics.warehouse import build_point_in_time_share_figures
from ledgerlake.functions.columns import all_not_null
from ledgerlake.operators.directory import join_companies
from ledgerlake.operators.numbering import number_within_groups
from ledgerlake.operators.timelines import join_as_of
from ledgerlake.runtime import materialize

N_PORTFOLIOS = 5
# Larger daily moves are treated as stock splits that the feed did not adjust for.
MAX_DAILY_MOVE = 0.4


def compute_monthly_holding_returns(price_rows: DataFrame) -> DataFrame:
    """Return ``(symbol, month_start, entry_price, gain)`` for a purchase at the prior month end.

    Months with no trading are excluded. The set of trading months is small, so it is broadcast.
    """
    growth_factor = when(
        F.abs("daily_return") <= MAX_DAILY_MOVE, 1 + col("daily_return")
    )
    monthly_returns = materialize(
        compute_daily_returns(price_rows)
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(
            max_by("close_price", "trade_date").alias("entry_price"),
            (product(growth_factor) - 1).alias("gain"),
        )
    )
    return (
        monthly_returns.select(
            "symbol", add_months("month_start", 1).alias("month_start"), "entry_price"
        )
        .join(
            broadcast(monthly_returns.select("month_start").distinct()), "month_start"
        )
        .join(monthly_returns.drop("entry_price"), ["symbol", "month_start"], "left")
        .fillna({"gain": 0.0})
    )


def backtest_earnings_yield(
    fact_rows: DataFrame, listing_rows: DataFrame, price_rows: DataFrame
) -> DataFrame:
    """Compute the mean monthly return and cumulative growth of $1 per earnings yield quintile."""
    company_returns = join_companies(
        compute_monthly_holding_returns(price_rows), listing_rows
    )
    holdings = materialize(
        join_as_of(
            company_returns,
            build_point_in_time_share_figures(fact_rows),
            ["cik"],
            "month_start",
        )
        .filter(all_not_null("annual_eps"))
        .withColumn(
            "earnings_yield", col("annual_eps").cast("double") / col("entry_price")
        )
    )
    order_by = ["earnings_yield", "cik", "symbol"]
    quintile = expr(f"int({N_PORTFOLIOS} * (place - 1) div group_size) + 1").alias(
        "quintile"
    )
    cumulative_window = Window.partitionBy("quintile").orderBy("month_start")
    return (
        number_within_groups(holdings, "month_start", order_by, "place")
        .groupBy("month_start", quintile)
        .agg(count("*").alias("n_holdings"), avg("gain").alias("mean_gain"))
        .withColumn("wealth", product(1 + col("mean_gain")).over(cumulative_window))
    )
