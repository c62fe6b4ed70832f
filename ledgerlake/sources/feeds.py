"""Definitions of the four JSON feeds and their required response fields."""

from dataclasses import dataclass

from ledgerlake.functions.json_values import ANY_ARRAY, ANY_OBJECT


@dataclass(frozen=True)
class Feed:
    """A feed's source name, input tables and required top-level fields.

    ``key_path`` is the path to the entity key in a single-entity document.
    """

    source: str
    responses_table: str
    rows_table: str
    required_members: tuple[str, ...]
    required_type: str = ANY_OBJECT
    key_path: tuple[str, ...] = ("cik",)

    @property
    def shape(self) -> str:
        """The minimal document schema needed to validate a response."""
        fields = ", ".join(
            f"`{name}`: {self.required_type}" for name in self.required_members
        )
        return f"struct<{fields}>"


TICKERS = Feed(
    "company_tickers", "ticker_responses", "listing_rows", ("fields", "data"), ANY_ARRAY
)
FILINGS = Feed("company_forms", "filing_responses", "filing_rows", ("filings",))
FACTS = Feed("company_facts", "fact_responses", "fact_rows", ("facts",))
PRICES = Feed(
    "daily_prices",
    "price_responses",
    "price_rows",
    ("Meta Data", "Time Series (Daily)"),
    key_path=("Meta Data", "2. Symbol"),
)

ENTITY_FEEDS = (FILINGS, FACTS, PRICES)
ALL_FEEDS = (TICKERS, *ENTITY_FEEDS)
