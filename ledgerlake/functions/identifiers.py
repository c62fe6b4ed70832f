"""Helpers for company identifiers (CIKs), filing keys and form types."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lpad, when

from ledgerlake.functions.columns import ColumnOrName, column

CIK_WIDTH = 10
AMENDMENT_SUFFIX = "/A"


def pad_cik(cik: ColumnOrName) -> Column:
    """Left-pad a numeric or string CIK with zeros to ten characters, without truncating."""
    text = column(cik).cast("string")
    return when(length(text) < CIK_WIDTH, lpad(text, CIK_WIDTH, "0")).otherwise(text)


def cik_to_long(cik: ColumnOrName) -> Column:
    """Cast a CIK of 1 to 18 ASCII digits to bigint, returning null for any other input."""
    text = column(cik)
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def is_amendment(form: ColumnOrName) -> Column:
    """Return 1 if the form amends an earlier filing, otherwise 0 (including for null)."""
    return when(column(form).endswith(AMENDMENT_SUFFIX), 1).otherwise(0).cast("bigint")


def amended_form(form: ColumnOrName) -> Column:
    """Return an amendment's base form, e.g. ``10-K`` for ``10-K/A``, or null for other forms."""
    form = column(form)
    return when(
        form.endswith(AMENDMENT_SUFFIX),
        left(form, length(form) - len(AMENDMENT_SUFFIX)),
    )


def filing_key(cik: ColumnOrName, accession_number: ColumnOrName) -> Column:
    """Concatenate the CIK and accession number. For display only, since keys can collide."""
    return concat(column(cik).cast("string"), accession_number)
