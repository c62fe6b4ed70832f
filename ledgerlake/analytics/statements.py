"""Financial statement analytics: ratios, balance sheet reconciliation and peer rankings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, isnull, when

from ledgerlake.analytics.figures import (
    ASSETS,
    COST_OF_REVENUE,
    EQUITY,
    REPORT_PRECEDENCE,
    LIABILITIES,
    NET_INCOME,
    REVENUES,
    YEAR,
    filter_usd_facts,
    get_duration_facts,
    get_reported_facts,
)
from ledgerlake.functions.columns import all_not_null, max_struct
from ledgerlake.functions.numbers import difference, exact_sum, ratio
from ledgerlake.operators.frames import keep_top_row_per_key, parse_required_dates
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.operators.numbering import number_within_groups

# Map each statement column to its source concept.
INCOME_LINES = {"revenue": REVENUES, "cost": COST_OF_REVENUE, "net_income": NET_INCOME}
BALANCE_LINES = {"assets": ASSETS, "liabilities": LIABILITIES, "equity": EQUITY}


def pivot_statement_lines(
    facts: DataFrame,
    keys: Sequence[str],
    line_items: Mapping[str, str],
    order_by: Sequence[str],
) -> DataFrame:
    """Pivot facts to one row per key and one column per line item, in a single shuffle.

    Each line item takes ``val`` from the row that sorts highest by ``order_by``.
    """
    agg_exprs = [
        max_struct(order_by, where=col("fact_name") == concept)["val"].alias(name)
        for name, concept in line_items.items()
    ]
    return facts.groupBy(*keys).agg(*agg_exprs)


def annual_financial_ratios(fact_rows: DataFrame) -> DataFrame:
    """Compute margins, return on assets and leverage for each company and fiscal year."""
    line_items = INCOME_LINES | BALANCE_LINES
    is_balance_item = col("fact_name").isin(*BALANCE_LINES.values())
    facts = get_reported_facts(
        filter_usd_facts(fact_rows, *line_items.values())
    ).filter(when(is_balance_item, isnull("period_start")).otherwise(YEAR.separates()))
    return (
        pivot_statement_lines(
            facts, ["cik", "period_end"], line_items, REPORT_PRECEDENCE
        )
        .filter(all_not_null("revenue") | all_not_null("net_income"))
        .select(
            "cik",
            "period_end",
            "revenue",
            "net_income",
            "assets",
            ratio(difference("revenue", "cost"), "revenue").alias("gross_margin"),
            ratio("net_income", "revenue").alias("net_margin"),
            ratio("net_income", "assets").alias("return_on_assets"),
            ratio("liabilities", "equity").alias("debt_to_equity"),
        )
    )


def balance_sheet_breaks(fact_rows: DataFrame) -> DataFrame:
    """Find complete balance sheets where assets do not exactly equal liabilities plus equity.

    ``gap`` is null only if it overflows the amount type.
    """
    valid_facts = filter_usd_facts(fact_rows, *BALANCE_LINES.values()).filter(
        all_not_null("cik", "accn", "val")
    )
    balance_sheets = pivot_statement_lines(
        parse_required_dates(valid_facts, "period_end"),
        ["cik", "accn", "period_end"],
        BALANCE_LINES,
        ["processing_date", "val"],
    )
    return (
        balance_sheets.filter(all_not_null(*BALANCE_LINES))
        .withColumn("gap", exact_sum(["assets"], ["liabilities", "equity"]))
        .filter(~col("gap").eqNullSafe(0))
    )


def compute_latest_net_margins(fact_rows: DataFrame) -> DataFrame:
    """Compute each company's ``net_margin`` for its latest year with income and positive revenue."""
    line_items = {"revenue": REVENUES, "net_income": NET_INCOME}
    annual_facts = get_duration_facts(
        filter_usd_facts(fact_rows, *line_items.values())
    ).filter(YEAR.separates())
    margins = (
        pivot_statement_lines(
            annual_facts, ["cik", "period_end"], line_items, REPORT_PRECEDENCE
        )
        .withColumn("net_margin", ratio("net_income", "revenue"))
        .filter(all_not_null("net_margin"))
    )
    return keep_top_row_per_key(margins, ["cik"], ["period_end", "net_margin"])


def rank_margins_by_industry(fact_rows: DataFrame, industries: DataFrame) -> DataFrame:
    """Rank companies by net margin within each industry and add the exact industry median.

    Both are derived from a distributed sort, so they scale even when industry sizes are skewed.
    """
    companies = compute_latest_net_margins(fact_rows).join(industries, "cik")
    ranked = number_within_groups(
        companies, "sic", [desc("net_margin"), "cik"], "place"
    )
    margin_ranks = ranked.groupBy("sic", "net_margin").agg(
        F.min("place").alias("margin_rank")
    )
    medians = (
        ranked.filter((2 * col("place") - col("group_size")).between(0, 2))
        .groupBy("sic")
        .agg(avg("net_margin").alias("peer_median"))
    )
    return (
        ranked.join(prepare_for_skew_join(margin_ranks), ["sic", "net_margin"])
        .join(prepare_for_skew_join(medians), "sic")
        .withColumnRenamed("group_size", "n_peers")
        .select(
            "cik",
            "sic",
            "period_end",
            "net_margin",
            "margin_rank",
            "n_peers",
            "peer_median",
        )
    )
