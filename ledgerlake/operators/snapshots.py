"""Define the three dimensions and build their snapshots from flattened batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, when

from ledgerlake.functions.columns import all_of, all_not_null
from ledgerlake.functions.identifiers import cik_to_long, is_amendment
from ledgerlake.operators.validation import filter_valid_rows
from ledgerlake.sources import schemas
from ledgerlake.sources.feeds import FACTS, FILINGS

ACCEPTED = "accepted"
CONFLICTING_KEY = "conflicting_key"
NULL_KEY = "null_key"
VERDICTS = (ACCEPTED, CONFLICTING_KEY, NULL_KEY)


def company_snapshot(fact_rows: DataFrame) -> DataFrame:
    """Select company names from each batch's valid facts, allowing a null ``cik``."""
    return filter_valid_rows(fact_rows, FACTS, ignoring=("cik",)).select(
        "cik", col("entity_name").alias("company_name"), "processing_date"
    )


def normalize_company_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate manual ``(cik, company_name)`` entries by integer CIK, keeping the min name."""
    return (
        entries.groupBy(cik_to_long(col("cik").cast("string")).alias("cik"))
        .agg(F.min("company_name").alias("company_name"))
        .filter(all_not_null("cik"))
    )


def ticker_snapshot(listing_rows: DataFrame) -> DataFrame:
    """Select the ticker listings from each batch."""
    return listing_rows.select(
        cik_to_long("cik").alias("cik"), "ticker", "exchange_name", "processing_date"
    )


def filing_snapshot(filing_rows: DataFrame) -> DataFrame:
    """Select the attributes of each batch's valid filings, allowing a null ``accession_number``."""
    return filter_valid_rows(
        filing_rows, FILINGS, ignoring=("accession_number",)
    ).select(
        cik_to_long("cik").alias("cik"),
        "accession_number",
        col("form").alias("form_type"),
        "primary_document",
        "is_xbrl",
        "is_inlinexbrl",
        is_amendment("form").alias("is_amendment"),
        "processing_date",
    )


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension: a key gets a new version whenever a tracked column changes."""

    name: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    values_schema: str
    schema: str
    snapshot: Callable[[DataFrame], DataFrame]
    is_clustered: bool = False

    @property
    def table(self) -> str:
        """The dimension table name."""
        return f"dim_{self.name}"

    @property
    def id_column(self) -> str:
        """The surrogate key column name."""
        return f"{self.name}_id"

    @property
    def values(self) -> tuple[str, ...]:
        """The natural key columns followed by the tracked columns."""
        return self.keys + self.tracked


COMPANY = Dimension(
    name="company",
    keys=("cik",),
    tracked=("company_name",),
    values_schema=schemas.COMPANY_VALUES,
    schema=schemas.DIM_COMPANY,
    snapshot=company_snapshot,
)
TICKER = Dimension(
    name="ticker",
    keys=("cik", "ticker"),
    tracked=("exchange_name",),
    values_schema=schemas.TICKER_VALUES,
    schema=schemas.DIM_TICKER,
    snapshot=ticker_snapshot,
)
FILING = Dimension(
    name="filing",
    keys=("cik", "accession_number"),
    tracked=(
        "form_type",
        "primary_document",
        "is_xbrl",
        "is_inlinexbrl",
        "is_amendment",
    ),
    values_schema=schemas.FILING_VALUES,
    schema=schemas.DIM_FILING,
    snapshot=filing_snapshot,
    is_clustered=True,
)
DIMENSIONS = (COMPANY, TICKER, FILING)


def validate_snapshots(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate each date's snapshot and add the validation result as ``verdict``.

    A row is accepted unless part of its key is null or another row has the same key and date.
    Conflicts are counted and joined back, since a window would put a hot key in one task.
    """
    deduplicated = snapshots.select(*dimension.values, "processing_date").distinct()
    key_aliases = {
        name: f"conflict_{name}" for name in ("processing_date", *dimension.keys)
    }
    conflicts = deduplicated.groupBy(*key_aliases).count().filter(col("count") > 1)
    # Null-safe equality avoids one-sided inferred filters, so both sides reuse one input scan.
    join_condition = all_of(
        equal_null(name, alias) for name, alias in key_aliases.items()
    )
    verdict = (
        when(~all_not_null(*dimension.keys), NULL_KEY)
        .when(all_not_null("count"), CONFLICTING_KEY)
        .otherwise(ACCEPTED)
    )
    return deduplicated.join(
        conflicts.withColumnsRenamed(key_aliases), join_condition, "left"
    ).select(*deduplicated.columns, verdict.alias("verdict"))
