"""Event studies of price and volume reactions to filings.

Each metric is precomputed per symbol and *calendar* day, treating each day as a candidate filing
date. Filings are then equi-joined on company and date. This avoids a range join against the bars
and reduces skew by distributing a high-volume filer's rows across its filing dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    last,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from ledgerlake.analytics.bars import (
    get_daily_closes,
    daily_returns,
    get_daily_volumes,
    symbol_window,
)
from ledgerlake.analytics.figures import (
    NET_INCOME,
    QUARTER,
    YEAR,
    filter_usd_facts,
    get_duration_facts,
)
from ledgerlake.analytics.filing_activity import (
    FILING_KEY,
    QUARTERLY_REPORT,
    filter_dated_filings,
)
from ledgerlake.analytics.market import MAX_PLAUSIBLE_RETURN, with_market_return
from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.numbers import clip, ratio
from ledgerlake.functions.statistics import fit_least_squares
from ledgerlake.operators.directory import company_symbols, join_companies
from ledgerlake.operators.frames import keep_top_row_per_key
from ledgerlake.operators.joins import salted_join
from ledgerlake.operators.numbering import number_rows
from ledgerlake.runtime import materialize, checkpoint

# Prices more than this many days from a filing are considered unrelated to it.
MAX_DAYS_TO_PRICE = 7
EVENT_RETURNS = 3
VOLUME_DAYS_AFTER = 3
VOLUME_DAYS_BEFORE = 30
MIN_VOLUMES_BEFORE = 10
SPIKE_RATIO = 2


def _explode_filing_dates(
    bars: DataFrame, min_days: int, max_days: Column
) -> DataFrame:
    """Explode each bar to one row per ``filing_date``, ``min_days`` to ``max_days`` before it."""
    days_before = explode(sequence(lit(min_days), max_days))
    exploded = bars.withColumn("days_before", days_before)
    return exploded.withColumn("filing_date", date_sub("trade_date", "days_before"))


def _with_gap(bars: DataFrame) -> DataFrame:
    """Add ``gap``, the number of days since the symbol's previous bar (null for the first bar)."""
    previous_date = lag("trade_date").over(symbol_window())
    return bars.withColumn("gap", datediff("trade_date", previous_date))


def _get_filing_events(filing_rows: DataFrame) -> DataFrame:
    return (
        filter_dated_filings(filing_rows)
        .select(*FILING_KEY, "form", "filing_date")
        .distinct()
    )


def filing_market_reaction(
    filing_rows: DataFrame, listing_rows: DataFrame, price_rows: DataFrame
) -> DataFrame:
    """Compute three-day raw and abnormal (market-adjusted) returns per filing and company ticker."""
    event_window = symbol_window().rowsBetween(Window.currentRow, EVENT_RETURNS - 1)
    excess_return = col("daily_return") - col("market_return")
    event_returns = (
        _with_gap(with_market_return(daily_returns(price_rows)))
        .withColumns(
            {
                "n_returns": count("*").over(event_window),
                "raw_return": F.sum("daily_return").over(event_window),
                "abnormal_return": F.sum(excess_return).over(event_window),
            }
        )
        .filter(col("n_returns") == EVENT_RETURNS)
    )
    reaction_cols = ["symbol", "event_date", "raw_return", "abnormal_return"]
    reactions = (
        _explode_filing_dates(
            event_returns, 0, least(col("gap") - 1, lit(MAX_DAYS_TO_PRICE))
        )
        .withColumnRenamed("trade_date", "event_date")
        .select("filing_date", *reaction_cols)
    )
    filings = materialize(_get_filing_events(filing_rows))
    joined = salted_join(
        filings, join_companies(reactions, listing_rows), ["cik", "filing_date"]
    )
    return joined.select(*filings.columns, *reaction_cols)


def post_filing_drift(
    filing_rows: DataFrame,
    listing_rows: DataFrame,
    price_rows: DataFrame,
    days_before: int = 5,
    days_after: int = 20,
) -> DataFrame:
    """Compute mean and cumulative excess returns by form and trading-day offset from the filing.

    ``day_offset`` 0 is a symbol's first return on or after the filing date. The curve shows whether
    prices move before a filing, immediately, or with a lag. Filings are pre-aggregated into daily
    counts before the offsets are exploded. Implausible returns, such as from splits, are excluded.
    """
    excess_returns = checkpoint(
        _with_gap(with_market_return(daily_returns(price_rows))).select(
            "symbol",
            "trade_date",
            "gap",
            row_number().over(symbol_window()).alias("day_number"),
            (col("daily_return") - col("market_return")).alias("excess"),
        )
    )
    event_days = _explode_filing_dates(
        excess_returns, 0, least(col("gap") - 1, lit(MAX_DAYS_TO_PRICE))
    )
    filing_counts = (
        _get_filing_events(filing_rows).groupBy("cik", "filing_date", "form").count()
    )
    mean_excess = F.sum(col("count") * col("excess")) / F.sum("count")
    cumulative_window = Window.partitionBy("form").orderBy("day_offset")
    return (
        salted_join(company_symbols(listing_rows), filing_counts, ["cik"])
        .join(
            event_days.select("symbol", "filing_date", "day_number"),
            ["symbol", "filing_date"],
        )
        .withColumn("day_offset", explode(sequence(lit(-days_before), lit(days_after))))
        .withColumn("day_number", col("day_number") + col("day_offset"))
        .join(
            excess_returns.filter(F.abs("excess") <= MAX_PLAUSIBLE_RETURN),
            ["symbol", "day_number"],
        )
        .groupBy("form", "day_offset")
        .agg(F.sum("count").alias("n_events"), mean_excess.alias("mean_excess"))
        .withColumn("cumulative_excess", F.sum("mean_excess").over(cumulative_window))
    )


def compute_volume_ratios(price_rows: DataFrame) -> DataFrame:
    """Compute the ratio of peak post-filing to mean pre-filing volume per symbol and filing date."""
    candidate_dates = _explode_filing_dates(
        _with_gap(get_daily_volumes(price_rows)),
        0,
        least(col("gap") - 1, lit(VOLUME_DAYS_AFTER)),
    )
    date_window = Window.partitionBy("symbol").orderBy("day_number")

    def aggregate_lookback(agg_expr: Column) -> Column:
        # Subtract two running totals: Spark updates those incrementally, but recomputes a sliding
        # frame for every row.
        preceding_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
        excluded_window = date_window.rangeBetween(
            Window.unboundedPreceding, -VOLUME_DAYS_BEFORE - 1
        )
        return agg_expr.over(preceding_window) - coalesce(
            agg_expr.over(excluded_window), lit(0)
        )

    same_day_volume = when(col("days_before") == 0, col("volume"))
    metrics = {
        "peak": F.max("volume").over(date_window.rangeBetween(0, VOLUME_DAYS_AFTER)),
        "n_before": aggregate_lookback(count("volume")),
        "sum_before": aggregate_lookback(F.sum(col("volume").cast("decimal(19,0)"))),
    }
    peak_to_mean = ratio("peak", ratio("sum_before", "n_before"))
    return (
        candidate_dates.withColumns(
            {"volume": same_day_volume, "day_number": unix_date("filing_date")}
        )
        .withColumns(metrics)
        .filter(col("n_before") >= MIN_VOLUMES_BEFORE)
        .select("symbol", "filing_date", peak_to_mean.alias("ratio"))
        .filter(all_not_null("ratio"))
    )


def filing_volume_reaction(
    filing_rows: DataFrame, listing_rows: DataFrame, price_rows: DataFrame
) -> DataFrame:
    """Summarize peak post-filing volume relative to the prior month's mean, by form.

    Filings and ratios are pre-aggregated per company and day to avoid join fan-out.
    """
    join_keys = ["cik", "filing_date"]
    ratios = (
        join_companies(compute_volume_ratios(price_rows), listing_rows)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_ratios"),
            F.sum("ratio").alias("ratio_sum"),
            count_if(col("ratio") > SPIKE_RATIO).alias("n_spikes"),
        )
    )
    filing_counts = _get_filing_events(filing_rows).groupBy(*join_keys, "form").count()

    def weighted_sum(col_name: str) -> Column:
        return F.sum(col("count") * col(col_name))

    return (
        filing_counts.join(ratios, join_keys)
        .groupBy("form")
        .agg(
            weighted_sum("n_ratios").alias("n_events"),
            (weighted_sum("ratio_sum") / weighted_sum("n_ratios")).alias("mean_ratio"),
            weighted_sum("n_spikes").alias("n_spikes"),
        )
    )


def compute_earnings_surprises(fact_rows: DataFrame) -> DataFrame:
    """Compute the year-over-year net income change in each 10-Q's latest quarter, scaled to [-1, 1]."""
    report_keys = ["cik", "accn", "filed"]
    income_facts = filter_usd_facts(fact_rows, NET_INCOME).filter(
        col("form") == QUARTERLY_REPORT
    )
    quarters = keep_top_row_per_key(
        get_duration_facts(income_facts).filter(QUARTER.separates()),
        [*report_keys, "period_end"],
        ["processing_date", "val"],
    )
    with_prior_income = quarters.withColumns(
        {
            "income": col("val").cast("double"),
            "prior_income": last("val")
            .over(YEAR.earlier_periods(*report_keys))
            .cast("double"),
        }
    )
    income = col("income")
    prior_income = col("prior_income")
    surprise = ratio(income - prior_income, F.abs(income) + F.abs(prior_income))
    return (
        keep_top_row_per_key(
            with_prior_income, report_keys, ["period_end", "income", "prior_income"]
        )
        .select(*report_keys, surprise.alias("surprise"))
        .filter(all_not_null("surprise"))
    )


def build_earnings_events(
    fact_rows: DataFrame, listing_rows: DataFrame, price_rows: DataFrame
) -> DataFrame:
    """Join each earnings ``surprise`` to the price ``reaction`` of each of the company's tickers.

    The reaction is the clipped return from the last close before the filing to the first after it.
    """
    price_window = symbol_window()
    closes = _with_gap(get_daily_closes(price_rows)).withColumns(
        {
            "previous": lag(struct("trade_date", "close_price"), 1).over(price_window),
            "second_previous": lag(struct("trade_date", "close_price"), 2).over(
                price_window
            ),
        }
    )
    # Skip the close on the filing date, which counts as neither pre-filing nor post-filing.
    is_trading_day = col("days_before") == col("gap")
    pre_filing_bar = when(is_trading_day, col("second_previous")).otherwise(
        col("previous")
    )
    reaction = clip(
        col("close_price") / pre_filing_bar["close_price"] - 1, MAX_PLAUSIBLE_RETURN
    )
    reactions = (
        _explode_filing_dates(closes, 1, least("gap", lit(MAX_DAYS_TO_PRICE)))
        .filter(
            datediff("filing_date", pre_filing_bar["trade_date"]) <= MAX_DAYS_TO_PRICE
        )
        .select("symbol", col("filing_date").alias("filed"), reaction.alias("reaction"))
    )
    surprises = materialize(compute_earnings_surprises(fact_rows))
    return salted_join(
        surprises, join_companies(reactions, listing_rows), ["cik", "filed"]
    )


def compute_earnings_surprise_quintiles(events: DataFrame) -> DataFrame:
    """Compute mean surprise and reaction per surprise quintile of ``build_earnings_events`` output."""
    order_by = ["surprise", "cik", "accn", "filed", "symbol"]
    ranked, sizes = number_rows(events, order_by, "position", start=0)
    quintile = expr(f"5 * position div {max(sizes.total(), 1)} + 1").cast("int")
    return ranked.groupBy(quintile.alias("quintile")).agg(
        count("*").alias("n_events"),
        avg("surprise").alias("mean_surprise"),
        avg("reaction").alias("mean_reaction"),
    )


def fit_earnings_response(events: DataFrame, min_events: int = 10) -> DataFrame:
    """Regress reaction on surprise per calendar quarter of ``build_earnings_events`` output."""
    regression = fit_least_squares("reaction", "surprise")
    return (
        events.groupBy(trunc("filed", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("n_events"),
            regression.intercept.alias("intercept"),
            regression.slope.alias("slope"),
            (regression.correlation**2).alias("r_squared"),
        )
        .filter((col("n_events") >= min_events) & all_not_null("r_squared"))
    )
