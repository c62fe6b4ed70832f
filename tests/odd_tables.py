"""Small edge-case input tables with ties, duplicates, nulls, boundary dates and malformed JSON.

All data, including the corrupted bodies, is synthetic. Values are drawn from low-cardinality
pools to produce every kind of collision that tie-breakers and joins have to handle.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from ledgerlake.functions.dates import OPEN_END_DATE
from ledgerlake.sources.schemas import TABLES
from tests.rows import write_rows

BATCH_DATES = [
    date(2025, 5, 30),
    date(2025, 8, 29),
    date(2025, 11, 28),
    date(2026, 2, 27),
]
RESPONSE_DATES = [date(2026, 3, 27), date(2026, 3, 29), date(2026, 10, 25)]
CIKS = [7, 7, 7, 11, 20, 100, 12345678901]
INVALID_CIKS = ["n/a", "", " 7", "7\n", "٧", "-7", "1" * 19]
TICKERS = ["AAA", "AAA", "aaa", "BB.B", "C-PA", "Ｚ", "𝔸", ""]
NAMES = ["Alder Co", "Alder Co", "ALDER CO", "Alder Co ", 'Żółć "Ltd"', "Ｚ", "𝔸", ""]
EXCHANGES = ["North", "North", "North", "South", None]
FORMS = [
    "10-K",
    "10-Q",
    "10-Q",
    "10-Q",
    "10-Q/A",
    "10-K/A",
    "10-Q/A/A",
    "10-q/a",
    "8-K",
    "/A",
    "",
]
ACCESSIONS = ["1-24-1", "1-25-2", "1-25-3", "2-25-1", "x", "X", ""]
INVALID_DATES = [
    "",
    "n/a",
    "2025-02-30",
    "2025-3-7",
    "20250331",
    "2025-03-31 ",
    "0000-01-01",
    "2025",
]
CONCEPTS = {
    "Revenues": "USD",
    "CostOfRevenue": "USD",
    "NetIncomeLoss": "USD",
    "AcceleratedShareRepurchaseProgramAdjustment": "USD",
    "EarningsPerShareBasic": "USD/shares",
    "revenues": "USD",
}
BALANCES = {"Assets": "USD", "Liabilities": "USD", "StockholdersEquity": "USD"}
BALANCES["SharesOutstanding"] = "shares"
AMOUNTS = [
    "0",
    "1",
    "2",
    "3",
    "-2",
    "1000",
    "0.000000001",
    "12345678901234567890.123456789",
]
JSON_NUMBERS = [*AMOUNTS, "2.5e3", "2E23", "1e30", "0.0000000005", "1." + "1" * 45]
INVALID_FIELD_VALUES = [
    None,
    None,
    7,
    "12",
    "",
    "n/a",
    True,
    1.5,
    [],
    [1],
    {},
    {"a": 1},
]


class EdgeCaseTableGenerator:
    """A seeded generator with one method per input table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, pool, null_rate=0.0):
        return (
            None if self.random.random() < null_rate else self.random.choice(list(pool))
        )

    def mostly(self, default, edge_cases, edge_case_rate=0.06):
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def cik_text(self):
        cik = self.pick(CIKS)
        return self.mostly(f"{cik:010d}", [str(cik), *INVALID_CIKS], 0.15)

    def day_text(self, day):
        return self.mostly(day.isoformat(), [None, *INVALID_DATES])

    def filing_day(self):
        return date(2025, 1, 1) + timedelta(self.random.randrange(0, 220, 3))

    def watchlist(self):
        ciks = [
            "0000000007",
            "0000000007",
            "0000000011",
            "12345678901",
            "20",
            "0000000555",
        ]
        return [(cik, self.pick(NAMES, 0.3)) for cik in [*ciks, "555", "tbd", None]]

    def listing_rows(self):
        return [
            (
                self.cik_text(),
                self.pick(NAMES, 0.1),
                self.pick(TICKERS, 0.1),
                self.pick(EXCHANGES),
                self.pick(BATCH_DATES),
            )
            for _ in range(90)
        ]

    def filing_rows(self):
        quarter_ends = [date(2024, 12, 31), date(2025, 3, 31)]
        rows = []
        for i in range(120):
            filing = [
                self.mostly(self.cik_text(), [None]),
                self.mostly(f"3-25-{i}", [None, *ACCESSIONS], 0.3),
                self.day_text(self.filing_day()),
                self.day_text(self.pick(quarter_ends)),
                self.pick(FORMS, 0.05),
            ]
            for _ in range(self.pick([1, 3, 5])):
                details = (
                    self.mostly(default, [None, variant])
                    for default, variant in _FILING_DETAILS
                )
                rows.append((*filing, *details, self.pick(BATCH_DATES)))
        return rows

    def fact_rows(self):
        filing_dates = {accession: self.filing_day() for accession in ACCESSIONS}
        rows = []
        for _ in range(4000):
            concept, unit = self.pick((CONCEPTS | BALANCES).items())
            year = self.pick([2023, 2024])
            quarter = self.pick([1, 2, 3, 4])
            end = date(year, 3 * quarter, 30) + timedelta(quarter in (1, 4))
            start = date(year, self.pick([1, 3 * quarter - 2]), 1)
            end += timedelta(
                self.mostly(0, [-16, -15, -14, -11, -10, 9, 10, 15, 16], 0.15)
            )
            accession = self.pick(ACCESSIONS)
            rows.append(
                (
                    cik := self.pick(CIKS, 0.02),
                    self.mostly(f"Company {cik}", [None, *NAMES], 0.003),
                    concept,
                    self.mostly(unit, ["usd", "EUR"]),
                    (
                        self.mostly(None, INVALID_DATES)
                        if concept in BALANCES
                        else self.day_text(start)
                    ),
                    self.day_text(end),
                    self.pick(map(Decimal, AMOUNTS), 0.02),
                    self.mostly(accession, [None], 0.02),
                    self.mostly(year, [None]),
                    "FY",
                    self.pick(FORMS[:4], 0.02),
                    self.day_text(
                        self.mostly(filing_dates[accession], [self.filing_day()])
                    ),
                    self.pick([f"CY{year}", ""], 0.4),
                    self.pick(BATCH_DATES),
                )
            )
        return rows + rows[:200]

    def price_rows(self):
        invalid_prices = [None, 0.0, -1.0, math.nan, math.inf]
        rows = []
        for symbol in [*dict.fromkeys(TICKERS), None]:
            close, day = 64.0, date(2025, 1, 6)
            for _ in range(self.pick([30, 90, 90, 90])):
                day += timedelta(self.mostly(1, [2, 3, 4, 7, 8, 9], 0.25))
                if symbol != "C-PA":
                    close *= self.mostly(
                        self.random.uniform(0.95, 1.05), [1, 0.5, 3, 0.1], 0.1
                    )
                for _ in range(self.pick([1, 1, 2, 3])):
                    prices = [close * factor for factor in (1, 1.1, 0.9, 1)]
                    bar = [
                        self.mostly(price, [*invalid_prices, 64.0], 0.03)
                        for price in prices
                    ]
                    volume = self.mostly(self.pick([100, 100, 200, 900]), [None, 0, -1])
                    rows.append(
                        (
                            symbol,
                            self.pick([day], 0.01),
                            *bar,
                            volume,
                            self.pick(BATCH_DATES),
                        )
                    )
        return rows + rows[:50]

    def validity(self):
        days = [
            date(2024, 6, 1),
            date(2025, 1, 31),
            date(2025, 3, 2),
            date(2025, 4, 28),
        ]
        end = self.pick([*days, OPEN_END_DATE, OPEN_END_DATE])
        return (
            self.pick(days),
            end,
            self.mostly(end == OPEN_END_DATE, [True, False], 0.3),
        )

    def dim_company(self):
        return [
            (3 * i, _LOADED_AT, self.pick(CIKS, 0.1), name, *self.validity())
            for i, name in enumerate([*NAMES, None, "Company 7", "Company 7"] * 2)
        ]

    def dim_ticker(self):
        keys = [(self.pick(CIKS, 0.1), self.pick(TICKERS, 0.1)) for _ in range(50)]
        return [
            (i, _LOADED_AT, *key, self.pick(EXCHANGES), *self.validity())
            for i, key in enumerate(keys)
        ]

    def dim_filing(self):
        accessions = [*ACCESSIONS, *(f"3-25-{i}" for i in range(12))]
        return [
            (
                i,
                self.pick(CIKS, 0.05),
                self.pick(accessions, 0.05),
                self.pick(FORMS[:4], 0.05),
            )
            + ("a.htm", 1, self.pick([1], 0.1), 0, *self.validity())
            for i in range(250)
        ]

    def ticker_responses(self):
        def make_page(_):
            fields = self.random.sample(
                ["cik", "name", "ticker", "exchange", "extra"], 5
            )
            pools = {
                "cik": [*CIKS, "7"],
                "name": NAMES,
                "ticker": TICKERS,
                "exchange": EXCHANGES,
            }
            data = [
                [self.pick(pools.get(field, [1])) for field in fields]
                for _ in range(25)
            ]
            return {
                "fields": fields,
                "data": [row[: self.mostly(5, [0, 2])] for row in data],
            }

        return self.responses(make_page, ["page-1", "page-2", "page-10"], 30)

    def filing_responses(self):
        pools = {
            "accessionNumber": [f"4-26-{i}" for i in range(30)],
            "filingDate": ["2026-01-05", *INVALID_DATES],
            "reportDate": ["2025-12-31", ""],
            "acceptanceDateTime": ["2026-01-05T10:00:00.000Z"],
            "form": FORMS[:5],
            "fileNumber": ["001"],
            "items": ["2.02,9.01"],
            "size": [10, 2**40],
            "isXBRL": [1],
            "isInlineXBRL": [0],
            "primaryDocument": ["é.htm"],
        }

        def make_document(key):
            recent = {
                name: [self.pick(pool) for _ in range(self.mostly(4, [0, 2, 6]))]
                for name, pool in pools.items()
            }
            return {
                "cik": self.mostly(key, [self.cik_text()], 0.2),
                "entityType": "operating",
                "sic": self.pick(["0100", "0100", "2000", ""]),
                "name": self.pick(NAMES),
                "tickers": self.pick([[], [None, "AAA"], ["AAA"]]),
                "exchanges": ["North"],
                "reviewDesk": 4,
                "filings": {"recent": recent, "files": []},
            }

        return self.responses(make_document, [f"{cik:010d}" for cik in CIKS], 70)

    def fact_responses(self):
        def make_observation():
            return {
                "start": self.pick(["2025-01-01"], 0.5),
                "end": "2025-12-31",
                "val": f"<{self.pick(JSON_NUMBERS)}>",
                "accn": self.pick(ACCESSIONS[:2]),
                "fy": self.mostly(2025, ["<2025.0>", 2**40]),
                "fp": "FY",
                "form": "10-K",
                "filed": "2026-02-02",
            }

        def make_concept(unit_names):
            units = {
                name: [make_observation() for _ in range(self.pick([0, 1, 3]))]
                for name in unit_names
            }
            return {"label": self.pick(NAMES, 0.2), "units": units}

        def make_document(key):
            sampled_concepts = self.random.sample(
                sorted((CONCEPTS | BALANCES).items()), 3
            )
            concepts = {
                name: make_concept([unit, "usd"]) for name, unit in sampled_concepts
            }
            facts = {"us-gaap": concepts, "dei": {"Revenues": make_concept(["USD"])}}
            return {
                "cik": int(key),
                "entityName": self.mostly("Alder Co", NAMES),
                "facts": facts,
            }

        return self.responses(make_document, [f"{cik:010d}" for cik in CIKS], 70)

    def price_responses(self):
        def make_bar():
            fields = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
            edge_cases = ["1.5", "NaN", "Infinity", "1,204", "-3", "1e3"]
            return {
                name: self.mostly(str(self.pick([10, 20])), edge_cases)
                for name in fields
            }

        def make_document(key):
            days = [
                "2025-12-31",
                "2026-03-23",
                "2026-03-24",
                "2026-04-01",
                self.pick(INVALID_DATES),
            ]
            return {
                "Meta Data": {"2. Symbol": self.mostly(key, TICKERS, 0.2)},
                "Time Series (Daily)": {
                    day: make_bar() for day in self.random.sample(days, 4)
                },
            }

        return self.responses(make_document, [*TICKERS, "UNLISTED"], 70)

    def responses(self, make_document, keys, count):
        rows = []
        for response_id in self.random.sample(range(10 * count), count):
            key = self.pick(keys)
            day = self.pick(RESPONSE_DATES)
            delay = timedelta(
                minutes=30 * self.pick(range(6)), microseconds=self.pick([0, 0, 1])
            )
            fetched_at = datetime(day.year, day.month, day.day) + delay
            rows.append(
                (response_id, key, day, fetched_at, self.body(make_document(key)))
            )
        return rows

    def damaged(self, value):
        """Randomly corrupt a JSON value: drop fields, inject invalid values or uppercase keys."""
        if self.random.random() < 0.025:
            return self.pick(INVALID_FIELD_VALUES)
        if isinstance(value, list):
            return [self.damaged(element) for element in value]
        if isinstance(value, dict):
            retained_keys = (name for name in value if self.random.random() > 0.015)
            return {
                self.mostly(k, [k.upper()], 0.015): self.damaged(value[k])
                for k in retained_keys
            }
        return value

    def body(self, document):
        json_options = {
            "indent": self.pick([None, 1]),
            "ensure_ascii": self.pick([True, False]),
        }
        text = (
            json.dumps(self.damaged(document), **json_options)
            .replace('"<', "")
            .replace('>"', "")
        )
        invalid = [
            None,
            "",
            " \n",
            "<html>",
            "null",
            "7",
            "[]",
            "{}",
            "{'facts': {}}",
            text[:-1],
        ]
        wrapped = [f"[{text}]", f"[{text},{text}]", f"[{text},1]", f" {text}\r\n"]
        with_trailing_data = [
            f"{text} x",
            text + text,
            f"{text},{text}",
            f"{text}]",
            text + "}",
        ]
        return self.mostly(text, [*invalid, *wrapped, *with_trailing_data], 0.3)


_FILING_DETAILS = [("a.htm", ""), (1, 0), (1, 0)]
_LOADED_AT = datetime(2025, 4, 30, 12)


def write_edge_case_tables(output_dir: Path | str, seed: int) -> str:
    """Write all input tables with edge-case rows and return their directory."""
    generator = EdgeCaseTableGenerator(seed)
    for table in TABLES:
        write_rows(output_dir, table, getattr(generator, table)())
    return str(output_dir)


def write_empty_tables(output_dir: Path | str) -> str:
    """Write all input tables with no rows and return their directory."""
    for table in TABLES:
        write_rows(output_dir, table, [])
    return str(output_dir)
