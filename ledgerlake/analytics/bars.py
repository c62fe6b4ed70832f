"""Per-symbol price series built from overlapping batches that may contain corrections."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    ln,
    max_by,
    min_by,
    product,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    try_sum,
    when,
)

from ledgerlake.functions.columns import all_of, all_not_null
from ledgerlake.functions.numbers import is_positive_finite
from ledgerlake.operators.frames import keep_top_row_per_key
from ledgerlake.operators.prices import PRICE_COLUMNS

BAR_KEY = ("symbol", "trade_date")
BAR_PRECEDENCE = (
    "processing_date",
    "volume",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
)
TRADING_DAYS_PER_YEAR = 252
SPLIT_FACTORS = (2, 3, 4, 5, 10)
SPLIT_TOLERANCE = 0.1


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def is_usable_bar() -> Column:
    """Check that a bar has no nulls and only positive, finite prices. The result is never null."""
    has_valid_prices = all_of(is_positive_finite(name) for name in PRICE_COLUMNS)
    return all_not_null(*BAR_KEY, *PRICE_COLUMNS, "volume") & has_valid_prices


def get_daily_bars(price_rows: DataFrame) -> DataFrame:
    """Return one complete, valid bar per symbol and day, from the latest batch that has one."""
    return keep_top_row_per_key(
        price_rows.filter(is_usable_bar()), BAR_KEY, BAR_PRECEDENCE
    )


def get_daily_closes(price_rows: DataFrame) -> DataFrame:
    """Return the latest positive, finite ``close_price`` across batches per symbol and day."""
    return _get_latest_valid_value(
        price_rows, "close_price", is_positive_finite("close_price")
    )


def get_daily_volumes(price_rows: DataFrame) -> DataFrame:
    """Return the latest non-negative ``volume`` across batches per symbol and day."""
    return _get_latest_valid_value(price_rows, "volume", col("volume") >= 0)


def _get_latest_valid_value(
    price_rows: DataFrame, column: str, is_valid: Column
) -> DataFrame:
    valid_rows = price_rows.filter(all_not_null(*BAR_KEY) & is_valid)
    return keep_top_row_per_key(valid_rows, BAR_KEY, ["processing_date", column]).drop(
        "processing_date"
    )


def compute_daily_returns(price_rows: DataFrame) -> DataFrame:
    """Return daily closes with ``daily_return`` relative to the previous available close.

    The previous close is used regardless of date gaps. The return is null on a symbol's first day.
    """
    growth_factor = col("close_price") / lag("close_price").over(symbol_window())
    return get_daily_closes(price_rows).withColumn("daily_return", growth_factor - 1)


def daily_returns(price_rows: DataFrame) -> DataFrame:
    """Return ``(symbol, trade_date, daily_return)``, excluding each symbol's first day."""
    return (
        compute_daily_returns(price_rows)
        .filter(all_not_null("daily_return"))
        .drop("close_price")
    )


def returns_and_volatility(price_rows: DataFrame, n_days: int = 20) -> DataFrame:
    """Compute daily returns with a moving average of the close and annualised rolling volatility.

    Each rolling statistic is null until its window is full.
    """
    rolling_window = symbol_window().rowsBetween(1 - n_days, Window.currentRow)
    cumulative_window = symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def aggregate_full_window(column: str, statistic: Column) -> Column:
        return when(
            count(column).over(cumulative_window) >= n_days,
            statistic.over(rolling_window),
        )

    rolling_stddev = aggregate_full_window("daily_return", stddev_samp("daily_return"))
    return compute_daily_returns(price_rows).withColumns(
        {
            f"average_{n_days}": aggregate_full_window(
                "close_price", avg("close_price")
            ),
            f"volatility_{n_days}": rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR),
        }
    )


def monthly_bars(price_rows: DataFrame) -> DataFrame:
    """Aggregate daily bars into one OHLCV bar per symbol and calendar month."""
    return (
        get_daily_bars(price_rows)
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(
            min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            try_sum("volume").alias("volume"),
            count("*").alias("n_days"),
        )
    )


def split_adjusted_closes(price_rows: DataFrame) -> DataFrame:
    """Adjust closes to the latest share basis and add each day's inferred ``split_ratio``.

    The feed is unadjusted, so splits are detected as price jumps close to a common split factor or
    its inverse.
    """
    price_ratio = lag("close_price").over(symbol_window()) / col("close_price")
    ratios = [float(factor) ** sign for factor in SPLIT_FACTORS for sign in (1, -1)]
    split_ratio = coalesce(
        *(
            when(F.abs(ln(col("jump") / ratio)) <= SPLIT_TOLERANCE, ratio)
            for ratio in ratios
        )
    )
    # Sort newest first so the window frame only grows and the product is computed incrementally.
    later_days_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment_factor = coalesce(
        product("split_ratio").over(later_days_window), lit(1.0)
    )
    return (
        get_daily_closes(price_rows)
        .withColumn("jump", price_ratio)
        .withColumn("split_ratio", split_ratio)
        .withColumn("adjusted_close", try_divide("close_price", adjustment_factor))
        .drop("jump")
    )


def max_drawdowns(price_rows: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, its earliest trough date, and the latest drawdown.

    Closes are split-adjusted first so that splits are not mistaken for crashes. Drawdowns are
    fractions of the running peak, rounded so that floating-point error from the adjustment does not
    break ties.
    """
    running_peak = F.max("adjusted_close").over(symbol_window())
    return (
        split_adjusted_closes(price_rows)
        .withColumn("fall", F.round(1 - try_divide("adjusted_close", running_peak), 9))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            F.max("fall").alias("max_drawdown"),
            F.min(struct(-col("fall"), "trade_date"))["trade_date"].alias(
                "trough_date"
            ),
            max_by("fall", "trade_date").alias("last_drawdown"),
        )
    )
