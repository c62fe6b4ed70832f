"""Builders for individual input rows and small test tables. All values are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.sources.schemas import RESPONSES, TABLES

DAY_1 = date(2026, 1, 5)
DAY_2 = date(2026, 1, 6)
DAY_3 = date(2026, 1, 7)


def to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = TABLES.get(schema, schema)
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def write_rows(
    output_dir: Path | str, table: str, rows: list[tuple], file_name: str = ""
) -> None:
    """Write rows as a Parquet input table, or as one of its part files if given ``file_name``."""
    path = Path(output_dir, f"{table}.parquet", file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(TABLES[table], rows), path)


def responses(spark: SparkSession, *bodies, key="0000000007", day=DAY_1) -> DataFrame:
    """Build a responses DataFrame with ids starting at 0. Dict bodies are serialized as JSON."""
    texts = (json.dumps(body) if isinstance(body, dict) else body for body in bodies)
    fetched_at = datetime(day.year, day.month, day.day, 12)
    rows = [
        (response_id, key, day, fetched_at, text)
        for response_id, text in enumerate(texts)
    ]
    return frame(spark, RESPONSES, rows)


def make_price_document(
    symbol: str | None, close_by_date: dict[str, str | None]
) -> dict:
    """Build a price document with one bar per date, using the given closing prices."""
    bar = {"1. open": "1.5", "2. high": "9", "3. low": "1", "5. volume": "100"}
    series = {day: {**bar, "4. close": close} for day, close in close_by_date.items()}
    return {"Meta Data": {"2. Symbol": symbol}, "Time Series (Daily)": series}


def make_fact_body(*values: str, cik: str = "7") -> str:
    """Build a fact document with one USD revenue observation per value, given as raw JSON text."""
    common_fields = (
        '"end": "2025-12-31", "accn": "a", "form": "10-K", "filed": "2026-01-02"'
    )
    observations = ", ".join(f'{{"val": {value}, {common_fields}}}' for value in values)
    concepts = (
        f'{{"Revenues": {{"label": "Sales", "units": {{"USD": [{observations}]}}}}}}'
    )
    return f'{{"cik": {cik}, "entityName": "Alder Co", "facts": {{"us-gaap": {concepts}}}}}'


def fact(
    cik=7, name="Alder Co", concept="Revenues", val=1, accn="a", day=DAY_1, **overrides
) -> tuple:
    """Build a row for ``fact_rows``."""
    dates = {"start": "2025-01-01", "end": "2025-12-31", "filed": "2026-01-02"}
    values = {"unit": "USD", "fy": 2025, **dates, **overrides}
    amount = None if val is None else Decimal(val)
    observation = (
        cik,
        name,
        concept,
        values["unit"],
        values["start"],
        values["end"],
        amount,
    )
    return (*observation, accn, values["fy"], "FY", "10-K", values["filed"], None, day)


def filing(
    cik="7", accn="a", form="10-K", filed="2026-01-02", period="2025-12-31", day=DAY_1
):
    """Build a row for ``filing_rows``."""
    return (cik, accn, str(filed), str(period), form, "a.htm", 1, 1, day)


def bar(symbol="AAA", trade_date=DAY_1, close=10.0, volume=100, day=DAY_1) -> tuple:
    """Build a row for ``price_rows`` with all four OHLC prices set to ``close``."""
    return (symbol, trade_date, close, close, close, close, volume, day)
