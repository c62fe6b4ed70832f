"""Numeric helpers for prices and exact decimal arithmetic on reported amounts."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    lit,
    try_add,
    try_multiply,
    when,
)

from ledgerlake.functions.columns import ColumnOrName, column

AMOUNT_PRECISION = 38
AMOUNT_SCALE = 9
AMOUNT_TYPE = f"decimal({AMOUNT_PRECISION},{AMOUNT_SCALE})"

# Matches Java-specific numeric literals that Spark's cast accepts, e.g. 12d, 12f and 0x1p3.
_JAVA_ONLY_NUMBER = "[0-9.][dDfFxX]"


def safe_cast(text: ColumnOrName, data_type: str) -> Column:
    """Cast a string to the numeric ``data_type``, returning null if it is not a valid number."""
    text = column(text)
    return when(~text.rlike(_JAVA_ONLY_NUMBER), text.try_cast(data_type))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_positive_finite(value: ColumnOrName) -> Column:
    """Check whether a value is positive and finite, as required for a price."""
    value = column(value)
    return (value > 0) & (value < math.inf)


def clip(value: ColumnOrName, limit: float) -> Column:
    """Clip a non-null number to the range ``[-limit, limit]``."""
    return greatest(lit(-limit), least(lit(limit), value))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    denominator = column(denominator)
    return when(
        denominator > 0, column(numerator).cast("double") / denominator.cast("double")
    )


def exact_sum(
    addends: Sequence[ColumnOrName], subtrahends: Sequence[ColumnOrName] = ()
) -> Column:
    """Add and subtract amounts without precision loss, returning null on overflow.

    Spark's ``+`` and ``-`` drop the ninth decimal place to reserve a digit for the carry. Amounts
    that are small enough are first cast to a lower precision to avoid this. Otherwise, the integer
    and fractional parts are summed separately and combined into an unscaled value (units of 1e-9).
    """

    def sum_terms(func: Callable[[Column], Column]) -> Column:
        subtotal = reduce(
            lambda acc, term: acc + term, (func(column(term)) for term in addends)
        )
        return reduce(lambda acc, term: acc - func(column(term)), subtrahends, subtotal)

    carry_digits = len(addends) + len(subtrahends) - 1
    narrow_type = f"decimal({AMOUNT_PRECISION - carry_digits},{AMOUNT_SCALE})"
    integer_sum = sum_terms(lambda term: (term - term % 1).cast("decimal(30,0)"))
    fractional_sum = sum_terms(
        lambda term: (term % 1 * 10**AMOUNT_SCALE).cast("decimal(10,0)")
    )
    unscaled_sum = try_add(
        try_multiply(integer_sum, lit(10**AMOUNT_SCALE)), fractional_sum
    )
    return coalesce(
        sum_terms(lambda term: term.try_cast(narrow_type)),
        concat(unscaled_sum.cast("string"), lit(f"E-{AMOUNT_SCALE}")).try_cast(
            AMOUNT_TYPE
        ),
    )


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right`` as a double, avoiding cancellation error for nearly equal amounts."""
    approx_diff = column(left).cast("double") - column(right).cast("double")
    return coalesce(exact_sum([left], [right]).cast("double"), approx_diff)
