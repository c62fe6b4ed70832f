"""Date and timestamp helpers. All results are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    convert_timezone,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    quarter,
    substring,
    to_date,
    translate,
    unix_date,
    when,
    year,
)

from ledgerlake.functions.columns import ColumnOrName, column

OPEN_END_DATE = date(9999, 12, 31)
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def validate_processing_date(value: str | date) -> date:
    """Parse ``value`` as a YYYY-MM-DD date, raising ``ValueError`` if it is invalid."""
    text = str(value)
    if not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(
            f"The processing date must be written as YYYY-MM-DD, not {text!r}."
        )
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"The processing date {text!r} is no real day.") from error


def validate_processing_dates(values: str | date | Sequence[str | date]) -> list[date]:
    """One or several processing dates, checked, without repeats and in ascending order."""
    raw_dates = [values] if isinstance(values, str | date) else values
    return sorted({validate_processing_date(value) for value in raw_dates})


def chunk_dates(dates: Sequence[date], chunk_size: int) -> list[Sequence[date]]:
    """Split the dates into consecutive chunks of at most ``chunk_size``."""
    return [
        dates[start : start + chunk_size] for start in range(0, len(dates), chunk_size)
    ]


def has_date_format(text: ColumnOrName) -> Column:
    """Check whether a string matches the YYYY-MM-DD format, without validating the date."""
    return column(text).rlike(rf"\A{DATE_PATTERN}\z")


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD string in the years 0001 to 9999, returning null if it is invalid.

    A plain cast would also accept ``2025``, ``2025-3-7`` and trailing text.
    """
    text = column(text)
    return when(text.rlike(rf"\A(?!0000){DATE_PATTERN}\z"), text.try_cast("date"))


def date_array_literal(dates: Sequence[date]) -> Column:
    """Build an ``array<date>`` literal."""
    return lit([day.isoformat() for day in dates]).cast("array<date>")


def quarter_name(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as its calendar quarter, e.g. ``2026Q1``."""
    return concat_ws("Q", year(date_col), quarter(date_col))


def utc_timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Build a UTC ``timestamp_ntz`` literal, defaulting to now. Naive input is treated as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(timestamp), month(timestamp), F.day(timestamp), hour(timestamp), zero, zero
    )


def hours_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours from the Unix epoch to a ``timestamp_ntz``."""
    return unix_date(to_date(timestamp)) * 24 + hour(timestamp)


def ingest_stamp(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Format a UTC timestamp as local time in ``time_zone``, e.g. ``2026-04-30 16_05_09``.

    Colons are replaced so the result is safe to use in file names.
    """
    local_time = convert_timezone(lit("UTC"), lit(time_zone), timestamp).cast("string")
    return translate(substring(local_time, 1, len("YYYY-MM-DD hh:mm:ss")), ":", "_")
