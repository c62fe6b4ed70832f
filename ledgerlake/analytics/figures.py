"""Deduplication, value history and restatements of reported financial figures.

A *figure* is identified by company, concept, unit and period. Multiple filings can report the same
figure, sometimes with different values, and every batch repeats those reports.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    equal_null,
    lag,
    lead,
    row_number,
    struct,
    unix_date,
)

from ledgerlake.functions.columns import all_not_null, max_struct
from ledgerlake.functions.dates import parse_strict_date
from ledgerlake.functions.numbers import difference, ratio
from ledgerlake.operators.facts import USD_UNIT
from ledgerlake.operators.frames import (
    keep_top_row_per_key,
    parse_required_dates,
    union_all,
)
from ledgerlake.operators.groups import partition_by_group

FIGURE_KEY = ("cik", "fact_name", "unit_name", "period_start", "period_end")
FACT_FILING_KEY = ("cik", "accn")
REPORT_PRECEDENCE = ("filed", "accn", "processing_date", "val")
# Keep correlated columns adjacent to improve shuffle compression.
REPORT_COLUMNS = ("processing_date", *FIGURE_KEY, "filed", "accn", "val")

# Concept names used by the analyses.
REVENUES = "Revenues"
COST_OF_REVENUE = "CostOfRevenue"
NET_INCOME = "NetIncomeLoss"
EARNINGS_PER_SHARE = "EarningsPerShareBasic"
ASSETS = "Assets"
LIABILITIES = "Liabilities"
EQUITY = "StockholdersEquity"
SHARES_OUTSTANDING = "SharesOutstanding"


class DurationRange(NamedTuple):
    """A range of durations in days. Fiscal quarters and years can be week-based, so lengths vary."""

    shortest: int
    longest: int

    def separates(
        self, start_column: str = "period_start", end_column: str = "period_end"
    ) -> Column:
        """Check that the gap between two dates (by default, the period length) is in this range."""
        return datediff(end_column, start_column).between(self.shortest, self.longest)

    def earlier_periods(self, *partition_keys: str) -> WindowSpec:
        """Return a window over periods ending ``shortest`` to ``longest`` days earlier, per key."""
        period_window = Window.partitionBy(*partition_keys).orderBy(
            unix_date("period_end")
        )
        return period_window.rangeBetween(-self.longest, -self.shortest)


QUARTER = DurationRange(80, 100)
YEAR = DurationRange(350, 380)


def filter_usd_facts(fact_rows: DataFrame, *concepts: str) -> DataFrame:
    """Return USD facts for the given concepts, or for all concepts if none are given."""
    usd_facts = fact_rows.filter(col("unit_name") == USD_UNIT)
    return usd_facts.filter(col("fact_name").isin(*concepts)) if concepts else usd_facts


def get_reported_facts(fact_rows: DataFrame) -> DataFrame:
    """Return facts that have a CIK, an accession number, a value and valid dates.

    An invalid ``period_start`` is set to null and the row is kept.
    """
    complete_facts = fact_rows.filter(all_not_null("cik", "accn", "val"))
    parsed_facts = parse_required_dates(complete_facts, "period_end", "filed")
    return parsed_facts.withColumn("period_start", parse_strict_date("period_start"))


def partition_facts_by_concept(
    fact_rows: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Split reported facts into DataFrames with disjoint figures, for deduplication by ``keys``.

    Shuffling by company and concept compresses far better than shuffling by individual figure.
    """

    def select_reported_facts(df: DataFrame) -> DataFrame:
        return get_reported_facts(df).select(*REPORT_COLUMNS)

    return partition_by_group(
        fact_rows, ["cik", "fact_name"], keys, select_reported_facts
    )


def get_duration_facts(fact_rows: DataFrame) -> DataFrame:
    """Return reported facts that cover a duration, as opposed to point-in-time balances."""
    complete_facts = fact_rows.filter(
        all_not_null("cik", "accn", "val", "period_start")
    )
    return parse_required_dates(complete_facts, "period_start", "period_end", "filed")


def get_latest_values(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently reported ``val`` for each key."""
    return keep_top_row_per_key(facts, keys, REPORT_PRECEDENCE).select(*keys, "val")


def deduplicate_filing_facts(
    fact_rows: DataFrame, leading_keys: Sequence[str] = FIGURE_KEY
) -> DataFrame:
    """Keep one row per figure and filing, taking ``filed`` and ``val`` from the latest batch.

    Each output partition is sorted by ``leading_keys``, so a downstream step on those keys can skip
    its own sort.
    """
    keys = [
        *leading_keys,
        *(name for name in (*FIGURE_KEY, "accn") if name not in leading_keys),
    ]
    order_by = ["processing_date", "filed", "val"]
    reports = keep_top_row_per_key(get_reported_facts(fact_rows), keys, order_by)
    return reports.drop("processing_date")


def latest_reported_facts(fact_rows: DataFrame) -> DataFrame:
    """Return each figure's latest value, its source filing, and the figure's filing count."""
    keys = [*FIGURE_KEY, "accn"]
    order_by = [name for name in REPORT_PRECEDENCE if name != "accn"]
    return union_all(
        keep_top_row_per_key(facts, keys, order_by)
        .groupBy(*FIGURE_KEY)
        .agg(
            max_struct(REPORT_PRECEDENCE).alias("latest"), count("*").alias("n_filings")
        )
        .select(*FIGURE_KEY, "latest.val", "latest.accn", "latest.filed", "n_filings")
        for facts in partition_facts_by_concept(fact_rows, keys)
    )


def fact_value_history(fact_rows: DataFrame) -> DataFrame:
    """Return each figure's point-in-time values, public from ``known_from`` to ``known_until``."""
    keys = [*FIGURE_KEY, "filed"]
    figure_window = Window.partitionBy(*FIGURE_KEY).orderBy("filed")
    return union_all(
        keep_top_row_per_key(facts, keys, ["accn", "processing_date", "val"])
        .withColumn("is_repeat", equal_null("val", lag("val").over(figure_window)))
        .filter(~col("is_repeat"))
        .select(
            *FIGURE_KEY,
            "val",
            col("filed").alias("known_from"),
            lead("filed").over(figure_window).alias("known_until"),
        )
        for facts in partition_facts_by_concept(fact_rows, keys)
    )


def restated_facts(fact_rows: DataFrame) -> DataFrame:
    """Return figures whose latest reported value differs from the first, with the relative change."""
    report = struct("filed", "accn", "val")
    relative_change = ratio(
        difference("last.val", "first.val"), F.abs(col("first.val").cast("double"))
    )
    return (
        deduplicate_filing_facts(fact_rows)
        .groupBy(*FIGURE_KEY)
        .agg(F.min(report).alias("first"), F.max(report).alias("last"))
        .filter(col("first.val") != col("last.val"))
        .select(
            *FIGURE_KEY,
            col("first.accn").alias("first_accn"),
            col("last.accn").alias("last_accn"),
            col("first.val").alias("first_val"),
            col("last.val").alias("last_val"),
            datediff("last.filed", "first.filed").alias("days_between"),
            relative_change.alias("relative_change"),
        )
    )


def frame_leaders(fact_rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top ``top_n`` companies by value for each concept, unit and calendar frame.

    Spark applies the rank limit in each task before the shuffle, so no group is shuffled in full.
    """
    group_keys = ["fact_name", "unit_name", "frame"]
    valid_facts = fact_rows.filter(all_not_null("cik", "val", *group_keys))
    latest_values = keep_top_row_per_key(
        valid_facts, ["cik", *group_keys], ["processing_date", "val"]
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("val"), "cik")
    ranked_values = latest_values.withColumn("place", row_number().over(rank_window))
    group_sizes = latest_values.groupBy(*group_keys).agg(
        count("val").alias("n_companies")
    )
    return (
        ranked_values.filter(col("place") <= top_n)
        .join(group_sizes, group_keys)
        .select(*group_keys, "place", "cik", "val", "n_companies")
    )
