"""Point-in-time warehouse tables for financial facts, prices and valuations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    equal_null,
    greatest,
    lag,
    least,
    struct,
)

from ledgerlake.analytics.bars import BAR_KEY, get_daily_closes
from ledgerlake.analytics.figures import (
    EARNINGS_PER_SHARE,
    FACT_FILING_KEY,
    REPORT_PRECEDENCE,
    REPORT_COLUMNS,
    SHARES_OUTSTANDING,
    YEAR,
    deduplicate_filing_facts,
    get_reported_facts,
)
from ledgerlake.functions.columns import max_struct
from ledgerlake.functions.numbers import ratio
from ledgerlake.operators.directory import join_companies
from ledgerlake.operators.frames import union_all
from ledgerlake.operators.groups import partition_by_group
from ledgerlake.operators.joins import salted_join, prepare_for_skew_join
from ledgerlake.operators.timelines import (
    join_as_of,
    timeline_from_changes,
    timeline_from_versions,
)


def financial_fact_table(
    fact_rows: DataFrame, company_versions: DataFrame, filing_versions: DataFrame
) -> DataFrame:
    """Return each filing's facts with its ``filing_id`` and the ``company_id`` as of filing date."""
    companies = timeline_from_versions(company_versions, ["cik"], ["company_id"])
    filings = (
        filing_versions.filter("is_current")
        .groupBy("cik", col("accession_number").alias("accn"))
        .agg(F.max("filing_id").alias("filing_id"))
    )
    keys = [*FACT_FILING_KEY, "fact_name", "unit_name", "period_start", "period_end"]
    with_filing = union_all(
        deduplicate_filing_facts(partition, FACT_FILING_KEY).join(
            prepare_for_skew_join(filings), list(FACT_FILING_KEY), "left"
        )
        for partition in partition_by_group(
            fact_rows.select(*REPORT_COLUMNS), FACT_FILING_KEY, keys
        )
    )
    with_company = join_as_of(with_filing, companies, ["cik"], "filed")
    return with_company.select(*keys, "filed", "val", "company_id", "filing_id")


def price_fact_table(
    price_rows: DataFrame, ticker_versions: DataFrame, company_versions: DataFrame
) -> DataFrame:
    """Join daily closes to the ticker and company versions valid on each trade date."""
    symbol_versions = ticker_versions.withColumnRenamed("ticker", "symbol")
    listings = timeline_from_versions(symbol_versions, ["symbol"], ["ticker_id", "cik"])
    companies = timeline_from_versions(company_versions, ["cik"], ["company_id"])
    with_listing = join_as_of(
        get_daily_closes(price_rows), listings, ["symbol"], "trade_date"
    )
    return join_as_of(with_listing, companies, ["cik"], "trade_date")


def company_ticker_timeline(
    company_versions: DataFrame, ticker_versions: DataFrame
) -> DataFrame:
    """Join company and ticker versions on ``cik``, returning their overlapping validity intervals.

    Company versions are first matched to each CIK's few distinct ticker *intervals*. Ticker versions
    are then equi-joined on the interval, which avoids generating non-overlapping version pairs.
    """
    interval_keys = ["cik", "listed_from", "listed_to"]
    listings = ticker_versions.withColumnsRenamed(
        {"valid_from_date": "listed_from", "valid_to_date": "listed_to"}
    ).select(*interval_keys, "ticker_id", "ticker", "exchange_name")
    overlap_bounds = {
        "valid_from_date": greatest("valid_from_date", "listed_from"),
        "valid_to_date": least("valid_to_date", "listed_to"),
    }
    companies = company_versions.select(
        "company_id", "cik", "company_name", *overlap_bounds
    )
    overlaps = (
        salted_join(companies, listings.select(*interval_keys).distinct(), ["cik"])
        .withColumns(overlap_bounds)
        .filter(col("valid_from_date") < col("valid_to_date"))
    )
    return salted_join(listings, overlaps, interval_keys).select(
        "company_id",
        "ticker_id",
        "cik",
        "company_name",
        "ticker",
        "exchange_name",
        *overlap_bounds,
    )


def build_point_in_time_share_figures(fact_rows: DataFrame) -> DataFrame:
    """Build a timeline of each company's latest publicly available ``shares`` and ``annual_eps``.

    Values take effect the day after filing. A late filing for an older period never overrides a
    newer period's value, and a new interval starts only when a value changes.
    """
    concept = col("fact_name")
    unit = col("unit_name")
    metric_filters = {
        "shares": (concept == SHARES_OUTSTANDING) & (unit == "shares"),
        "annual_eps": (concept == EARNINGS_PER_SHARE)
        & (unit == "USD/shares")
        & YEAR.separates(),
    }
    order_by = ["period_end", *REPORT_PRECEDENCE]
    date_window = Window.partitionBy("cik").orderBy("known_from")
    latest_values = struct(
        *(F.max(name).over(date_window)["val"].alias(name) for name in metric_filters)
    )
    changes = (
        get_reported_facts(
            fact_rows.filter(concept.isin(SHARES_OUTSTANDING, EARNINGS_PER_SHARE))
        )
        .filter(metric_filters["shares"] | metric_filters["annual_eps"])
        .groupBy("cik", date_add("filed", 1).alias("known_from"))
        .agg(
            *(
                max_struct(order_by, where=condition).alias(name)
                for name, condition in metric_filters.items()
            )
        )
        .withColumn("known", latest_values)
        .withColumn("is_repeat", equal_null("known", lag("known").over(date_window)))
        .filter(~col("is_repeat"))
        .select("cik", "known_from", "known.*")
    )
    return timeline_from_changes(changes, ["cik"], "known_from")


def daily_valuation(
    price_rows: DataFrame, listing_rows: DataFrame, fact_rows: DataFrame
) -> DataFrame:
    """Compute daily market cap and P/E ratio per listing from figures public as of the trade date."""
    closes = join_companies(get_daily_closes(price_rows), listing_rows)
    return join_as_of(
        closes, build_point_in_time_share_figures(fact_rows), ["cik"], "trade_date"
    ).select(
        *BAR_KEY,
        "cik",
        "close_price",
        "shares",
        "annual_eps",
        (col("close_price") * col("shares").cast("double")).alias("market_value"),
        ratio("close_price", "annual_eps").alias("price_earnings"),
    )
