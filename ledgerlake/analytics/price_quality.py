"""Trading calendar and price feed quality checks: missing bars, invalid values and revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    last,
    least,
    map_keys,
    row_number,
    when,
)

from ledgerlake.analytics.bars import BAR_KEY
from ledgerlake.functions.columns import all_of, all_not_null
from ledgerlake.functions.dates import parse_strict_date
from ledgerlake.functions.numbers import is_finite, is_positive_finite
from ledgerlake.operators.frames import keep_top_row_per_key
from ledgerlake.operators.prices import (
    DATES_ONLY_SCHEMA,
    PRICE_COLUMNS,
    parse_price_documents,
)
from ledgerlake.operators.validation import filter_valid_rows
from ledgerlake.sources.feeds import PRICES


def trading_days(responses: DataFrame) -> DataFrame:
    """Build a numbered calendar of the valid dates in price documents, with symbol counts.

    Bar values are not parsed. The unpartitioned window processes only one row per date.
    """
    calendar_window = Window.orderBy("trade_date")
    return (
        parse_price_documents(responses, DATES_ONLY_SCHEMA)
        .select("symbol", explode(map_keys("series")).alias("day"))
        .select("symbol", parse_strict_date("day").alias("trade_date"))
        .filter(all_not_null("trade_date"))
        .groupBy("trade_date")
        .agg(count_distinct("symbol").alias("n_symbols"))
        .select(
            "trade_date",
            row_number().over(calendar_window).cast("bigint").alias("day_number"),
            lag("trade_date").over(calendar_window).alias("previous_trade_date"),
            "n_symbols",
        )
    )


def missing_bars(price_rows: DataFrame) -> DataFrame:
    """The days of each batch on which a symbol has no row although another symbol has one.

    The grid of symbols and days is never built: each symbol's set of days is subtracted from its
    batch's. Both sets are bounded by the calendar, and there is one batch set per date.
    """
    days_by_symbol = (
        price_rows.filter(all_not_null(*BAR_KEY))
        .groupBy("processing_date", "symbol")
        .agg(collect_set("trade_date").alias("own_days"))
    )
    days_by_batch = (
        days_by_symbol.select("processing_date", explode("own_days").alias("day"))
        .groupBy("processing_date")
        .agg(collect_set("day").alias("batch_days"))
    )
    return days_by_symbol.join(broadcast(days_by_batch), "processing_date").select(
        "processing_date",
        "symbol",
        explode(array_except("batch_days", "own_days")).alias("trade_date"),
    )


def symbol_date_grid(price_rows: DataFrame) -> DataFrame:
    """Build a dense symbol-by-date grid for each batch to align its time series.

    ``close_price`` is the day's maximum valid close, or null if there is none. ``last_close`` is
    the forward-filled ``close_price``.
    """
    valid_close = when(is_positive_finite("close_price"), col("close_price"))
    observed_bars = (
        price_rows.filter(all_not_null(*BAR_KEY))
        .groupBy("processing_date", *BAR_KEY)
        .agg(F.max(valid_close).alias("close_price"))
    )
    fill_window = Window.partitionBy("processing_date", "symbol").orderBy("trade_date")
    grid = observed_bars.unionByName(missing_bars(price_rows), allowMissingColumns=True)
    return grid.withColumn(
        "last_close", last("close_price", ignorenulls=True).over(fill_window)
    )


def implausible_bars(price_rows: DataFrame) -> DataFrame:
    """Count distinct bars that pass null checks but fail OHLCV sanity checks, by failure reason."""
    high = col("high_price")
    low = col("low_price")
    open_close_cols = ("open_price", "close_price")
    failure_reason = (
        when(~all_of(is_finite(name) for name in PRICE_COLUMNS), "not_finite")
        .when(least(*PRICE_COLUMNS) <= 0, "not_positive")
        .when(high < low, "high_below_low")
        .when(
            (greatest(*open_close_cols) > high) | (least(*open_close_cols) < low),
            "outside_range",
        )
        .when(col("volume") < 0, "negative_volume")
    )
    return (
        filter_valid_rows(price_rows, PRICES)
        .select(
            "processing_date",
            *BAR_KEY,
            *PRICE_COLUMNS,
            "volume",
            failure_reason.alias("problem"),
        )
        .filter(all_not_null("problem"))
        .distinct()
        .groupBy("processing_date", *BAR_KEY, "problem")
        .agg(count("*").alias("n_bars"))
    )


def price_revisions(price_rows: DataFrame) -> DataFrame:
    """Find bars whose close or volume changed since the previous batch containing the same bar."""
    valid_bars = price_rows.filter(
        all_not_null(*BAR_KEY, "volume") & is_positive_finite("close_price")
    )
    bar_versions = keep_top_row_per_key(
        valid_bars, [*BAR_KEY, "processing_date"], ["volume", "close_price"]
    )
    version_window = Window.partitionBy(*BAR_KEY).orderBy("processing_date")
    with_previous = bar_versions.select(
        *BAR_KEY,
        "processing_date",
        lag("processing_date").over(version_window).alias("previous_processing_date"),
        lag("close_price").over(version_window).alias("old_close"),
        col("close_price").alias("new_close"),
        lag("volume").over(version_window).alias("old_volume"),
        col("volume").alias("new_volume"),
    )
    return with_previous.filter("old_close <> new_close OR old_volume <> new_volume")
