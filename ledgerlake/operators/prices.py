"""Parse price documents, which hold a symbol and a JSON object of OHLCV bars keyed by date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, explode, lit, when

from ledgerlake.functions.dates import parse_strict_date
from ledgerlake.functions.json_values import ANY_OBJECT
from ledgerlake.functions.numbers import safe_cast
from ledgerlake.operators.documents import parse_valid_documents
from ledgerlake.sources.feeds import PRICES

# Maps each bar column to its source JSON field.
PRICE_FIELDS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
}
BAR_FIELDS = PRICE_FIELDS | {"volume": "5. volume"}
PRICE_COLUMNS = tuple(PRICE_FIELDS)

BAR_SCHEMA = (
    "struct<" + ", ".join(f"`{field}`: string" for field in BAR_FIELDS.values()) + ">"
)
# Series schema that reads only the date keys and skips parsing the bars.
DATES_ONLY_SCHEMA = f"map<string, {ANY_OBJECT}>"


def parse_price_documents(responses: DataFrame, series_type: str) -> DataFrame:
    """Parse valid responses, extracting ``symbol`` and reading ``series`` as ``series_type``."""
    header, series = PRICES.required_members
    schema = (
        f"struct<`{header}`: struct<`2. Symbol`: string>, `{series}`: {series_type}>"
    )
    columns = {
        "symbol": col(f"document.`{header}`.`2. Symbol`"),
        "series": col(f"document.`{series}`"),
    }
    return (
        parse_valid_documents(responses, PRICES, schema)
        .withColumns(columns)
        .drop("document")
    )


def flatten_prices(responses: DataFrame) -> DataFrame:
    """Explode each response into one typed row per bar. Unparseable values become null.

    The series is read as a map, so the query plan does not grow with the number of dates.
    """
    columns = {
        name: safe_cast(
            f"bar.`{field}`", "double" if name in PRICE_FIELDS else "bigint"
        )
        for name, field in BAR_FIELDS.items()
    }
    return (
        parse_price_documents(responses, f"map<string, {BAR_SCHEMA}>")
        .select("*", explode("series").alias("day", "bar"))
        .withColumns({"trade_date": parse_strict_date("day"), **columns})
        .drop("series", "day", "bar")
    )


def bar_on_date(responses: DataFrame, trade_date: date) -> DataFrame:
    """Extract each document's raw bar values for ``trade_date`` without parsing other dates."""
    bar = col(f"series.`{trade_date}`")
    raw_values = [coalesce(bar[field], lit("null")) for field in BAR_FIELDS.values()]
    bar_text = concat(lit("{"), concat_ws(", ", *raw_values), lit("}"))
    return parse_price_documents(
        responses, f"struct<`{trade_date}`: {BAR_SCHEMA}>"
    ).select(
        "response_id",
        "processing_date",
        "symbol",
        bar[PRICE_FIELDS["high_price"]].alias("high_text"),
        when(bar.isNotNull(), bar_text).alias("bar_text"),
    )
