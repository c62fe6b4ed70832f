"""Helpers for composing column expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, lit, size, struct, when

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(lambda left, right: left & right, conditions)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine zero or more conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def all_not_null(*cols: ColumnOrName) -> Column:
    """Check that no column is null. Unlike ``dropna``, keeps NaN and allows predicate pushdown."""
    return all_of(isnotnull(col) for col in cols)


def max_struct(order_by: Sequence[ColumnOrName], where: Column | None = None) -> Column:
    """Return the maximum struct of the ``order_by`` columns, with nulls ordered first.

    Partial aggregation runs before the shuffle, so each task shuffles at most one row per key.
    """
    sort_key = struct(*order_by)
    return F.max(sort_key if where is None else when(where, sort_key))


def size_or_zero(collection: ColumnOrName) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return greatest(size(collection), lit(0)).cast("bigint")
