"""Predict periodic report amendments from filing lateness and the company's amendment history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    exists,
    exp,
    get,
    inline,
    isnull,
    lit,
    ln,
    struct,
    when,
)

from ledgerlake.analytics.filing_activity import (
    ANNUAL_REPORT,
    DEADLINE_DAYS,
    deadline_days,
)
from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.identifiers import amended_form, cik_to_long
from ledgerlake.functions.numbers import clip
from ledgerlake.operators.frames import latest_processing_date, parse_required_dates
from ledgerlake.runtime import checkpoint

HORIZON_DAYS = 100
# Pseudo-counts that smooth the amendment rate of companies with a short filing history.
PRIOR_AMENDMENTS = 0.3
PRIOR_REPORTS = 3
REGULARISATION = 0.01


def summarise_periodic_reports(filing_rows: DataFrame) -> DataFrame:
    """Return the first ``filing_date``, if any, and amendment dates per cik, form and period."""
    filings = (
        filing_rows.withColumn("amends", amended_form("form"))
        .withColumns({"cik": cik_to_long("cik"), "form": coalesce("amends", "form")})
        .filter(col("form").isin(*DEADLINE_DAYS) & all_not_null("cik"))
    )
    return (
        parse_required_dates(filings, "filing_date", "report_date")
        .groupBy("cik", "form", "report_date")
        .agg(
            F.min(when(isnull("amends"), col("filing_date"))).alias("filing_date"),
            collect_set(when(all_not_null("amends"), col("filing_date"))).alias(
                "amended_on"
            ),
        )
    )


def compute_prior_amendment_rates(reports: DataFrame) -> DataFrame:
    """Compute the smoothed ``amendment_rate`` per company and filing date from earlier dates."""

    def event_struct(event_date: Column, is_amendment: bool) -> Column:
        return struct(
            event_date.alias("filing_date"), lit(is_amendment).alias("is_amendment")
        )

    events = array(
        event_struct(col("filing_date"), False),
        event_struct(array_min("amended_on"), True),
    )
    company_window = Window.partitionBy("cik").orderBy("filing_date")
    history_window = company_window.rowsBetween(Window.unboundedPreceding, -1)

    def smoothed_count(col_name: str, prior: float) -> Column:
        return coalesce(F.sum(col_name).over(history_window), lit(0)) + prior

    rate = smoothed_count("n_amended", PRIOR_AMENDMENTS) / smoothed_count(
        "n_reports", PRIOR_REPORTS
    )
    return (
        reports.select("cik", inline(events))
        .filter(all_not_null("filing_date"))
        .groupBy("cik", "filing_date")
        .agg(
            count_if("is_amendment").alias("n_amended"),
            count_if(~col("is_amendment")).alias("n_reports"),
        )
        .select("cik", "filing_date", rate.alias("amendment_rate"))
    )


def build_labelled_reports(filing_rows: DataFrame) -> DataFrame:
    """Return each report with its ``amended`` label and features (``inputs``) as of filing."""
    reports = checkpoint(summarise_periodic_reports(filing_rows))
    lateness = clip(datediff("filing_date", "report_date") / deadline_days() - 1, 1.0)
    is_annual = (col("form") == ANNUAL_REPORT).cast("double")
    is_amended = exists(
        "amended_on", lambda day: datediff(day, "filing_date").between(0, HORIZON_DAYS)
    )
    return reports.join(
        compute_prior_amendment_rates(reports), ["cik", "filing_date"]
    ).select(
        "cik",
        "form",
        "report_date",
        "filing_date",
        is_amended.alias("amended"),
        array(lateness, is_annual, ln("amendment_rate")).alias("inputs"),
    )


def predict_amendments(filing_rows: DataFrame, cutoff: date) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome of reports filed on or after ``cutoff``.

    To prevent label leakage, training uses only reports whose horizon ends before the cutoff.
    Reports whose horizon extends past the latest batch are excluded.
    """
    reports = checkpoint(build_labelled_reports(filing_rows))
    horizon_end = date_add("filing_date", HORIZON_DAYS)
    risk = _fit_risk_model(reports.filter(horizon_end < lit(cutoff)))
    latest_batch_date = lit(latest_processing_date(filing_rows))
    test_df = reports.filter(
        (col("filing_date") >= lit(cutoff)) & (horizon_end <= latest_batch_date)
    )
    return test_df.withColumn("risk", risk).drop("inputs")


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the smoothed base rate if either class is missing from the training data.
    """
    n_reports, n_amended = train_df.agg(count("*"), count_if("amended")).first()
    if n_amended in (0, n_reports):
        return lit((n_amended + PRIOR_AMENDMENTS) / (n_reports + PRIOR_REPORTS))
    examples = train_df.select(
        array_to_vector(col("inputs")).alias("features"),
        col("amended").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (get("inputs", index) * weight for index, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
