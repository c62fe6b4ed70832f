"""Filing activity analytics: volumes, delays, amendments and joint filings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    grouping,
    last_day,
    lit,
    trunc,
    when,
    year,
)

from ledgerlake.analytics.figures import YEAR
from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.dates import parse_strict_date
from ledgerlake.functions.identifiers import amended_form, cik_to_long, is_amendment
from ledgerlake.operators.components import components_from_memberships
from ledgerlake.operators.frames import keep_top_row_per_key, parse_required_dates
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.operators.timelines import join_as_of, timeline_from_changes
from ledgerlake.runtime import checkpoint

FILING_KEY = ("cik", "accession_number")
ANNUAL_REPORT = "10-K"
QUARTERLY_REPORT = "10-Q"
# Filing deadline for each periodic report form, in days after the period end.
DEADLINE_DAYS = {ANNUAL_REPORT: 90, QUARTERLY_REPORT: 45}


def deadline_days(form: str = "form") -> Column:
    """Return the filing deadline in days for a periodic report, or null for any other form."""
    return coalesce(
        *(when(col(form) == name, days) for name, days in DEADLINE_DAYS.items())
    )


def filter_keyed_filings(filing_rows: DataFrame) -> DataFrame:
    """Cast ``cik`` to long and keep rows whose filing key columns are all non-null."""
    return filing_rows.withColumn("cik", cik_to_long("cik")).filter(
        all_not_null(*FILING_KEY)
    )


def filter_dated_filings(filing_rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null filing key and form, and a valid ``filing_date``."""
    return parse_required_dates(
        filter_keyed_filings(filing_rows).filter(all_not_null("form")), "filing_date"
    )


def _get_latest_filings(filings: DataFrame, tiebreaker_col: str) -> DataFrame:
    return keep_top_row_per_key(
        filings, FILING_KEY, ["processing_date", "filing_date", "form", tiebreaker_col]
    )


def filing_activity_rollup(filing_rows: DataFrame) -> DataFrame:
    """Count filings by year and form, with subtotals and a grand total marked by null keys.

    Filings are pre-aggregated per company, so the cube expands only the aggregated rows.
    """
    company_counts = (
        _get_latest_filings(filter_dated_filings(filing_rows), "is_inlinexbrl")
        .groupBy(year("filing_date").alias("filing_year"), "form", "cik")
        .agg(
            count("*").alias("n_filings"),
            F.sum(is_amendment("form")).alias("n_amendments"),
            count_if(col("is_inlinexbrl") == 1).alias("n_inline"),
        )
    )
    # cube() emits no grand total for empty input, so add a zero-count placeholder row.
    placeholder = filing_rows.sparkSession.range(1).select(lit(0).alias("n_filings"))
    return (
        company_counts.unionByName(placeholder, allowMissingColumns=True)
        .fillna({"n_amendments": 0, "n_inline": 0})
        .cube("filing_year", "form")
        .agg(
            F.sum("n_filings").alias("n_filings"),
            count_distinct("cik").alias("n_companies"),
            F.sum("n_amendments").alias("n_amendments"),
            F.sum("n_inline").alias("n_inline"),
        )
        .filter(
            (col("n_filings") > 0) | (grouping("filing_year") + grouping("form") == 2)
        )
    )


def filing_delays(filing_rows: DataFrame) -> DataFrame:
    """Summarize periodic report filing delays by form and calendar quarter of the period end.

    Percentiles are exact, computed from a histogram with one row per day of delay.
    """
    periodic_reports = filter_keyed_filings(filing_rows).filter(
        col("form").isin(*DEADLINE_DAYS)
    )
    group_keys = ["form", "report_quarter"]
    histogram = (
        parse_required_dates(periodic_reports, "filing_date", "report_date")
        .select(*FILING_KEY, "form", "filing_date", "report_date")
        .filter(col("filing_date") >= col("report_date"))
        .distinct()
        .withColumn("report_quarter", trunc("report_date", "quarter"))
        .groupBy(*group_keys, datediff("filing_date", "report_date").alias("delay"))
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    count_cols = {
        "so_far": F.sum("count").over(group_window.orderBy("delay")),
        "total": F.sum("count").over(group_window),
    }

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("so_far") >= percent * col("total"), col("delay")))

    late_count = when(col("delay") > deadline_days(), col("count")).otherwise(0)
    return (
        histogram.withColumns(count_cols)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_reports"),
            F.sum(late_count).alias("n_late"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max("delay").alias("max_days"),
        )
    )


def overdue_reports(filing_rows: DataFrame) -> DataFrame:
    """Find companies whose next periodic report was overdue as of their latest processing date.

    The last reported period end is rounded to the nearest month end, because week-based fiscal
    calendars can run a few days into a month. The next period ends three months later. An annual
    report is expected if that is a year after the last fiscal year end, otherwise a quarterly one.
    """
    report_date = parse_strict_date("report_date")
    form = col("form")
    is_year_end = YEAR.separates("last_year_end", "period_end")
    next_form = when(is_year_end, ANNUAL_REPORT).otherwise(QUARTERLY_REPORT)
    return (
        filter_keyed_filings(filing_rows)
        .groupBy("cik")
        .agg(
            F.max(when(form.isin(*DEADLINE_DAYS), report_date)).alias(
                "last_period_end"
            ),
            F.max(when(form == ANNUAL_REPORT, report_date)).alias("last_year_end"),
            F.max("processing_date").alias("last_seen"),
        )
        .withColumn(
            "period_end", last_day(add_months(date_sub("last_period_end", 15), 3))
        )
        .withColumn("form", next_form)
        .withColumn("due_date", date_add("period_end", deadline_days()))
        .withColumn("days_overdue", datediff("last_seen", "due_date"))
        .filter(col("days_overdue") > 0)
        .select("cik", "form", "period_end", "due_date", "last_seen", "days_overdue")
    )


def amendment_links(filing_rows: DataFrame) -> DataFrame:
    """As-of join each amendment to the latest original with the same company, form and period."""
    dated_filings = filter_dated_filings(filing_rows).withColumn(
        "report_date", parse_strict_date("report_date")
    )
    filings = _get_latest_filings(dated_filings, "report_date")
    join_keys = ["cik", "report_date", "original_form"]
    originals = (
        filings.filter(all_not_null("report_date"))
        .withColumnsRenamed({"form": "original_form", "filing_date": "original_date"})
        .groupBy(*join_keys, "original_date")
        .agg(F.max("accession_number").alias("original_accession"))
        .withColumn("filed", col("original_date"))
    )
    amendments = filings.withColumn("original_form", amended_form("form"))
    return join_as_of(
        amendments.filter(all_not_null("original_form")),
        timeline_from_changes(originals, join_keys, "filed"),
        join_keys,
        "filing_date",
    ).select(
        *FILING_KEY,
        "form",
        "filing_date",
        "original_accession",
        datediff("filing_date", "original_date").alias("days_after"),
    )


def joint_filer_groups(filing_rows: DataFrame) -> DataFrame:
    """Group companies into connected components linked by joint filings."""
    memberships = filter_keyed_filings(filing_rows).select(*FILING_KEY).distinct()
    company_components = checkpoint(
        components_from_memberships(memberships, node="cik", link="accession_number")
    )
    groups = company_components.groupBy("component").agg(
        F.min("cik").alias("group_cik"), count("*").alias("group_size")
    )
    return company_components.join(prepare_for_skew_join(groups), "component").drop(
        "component"
    )
