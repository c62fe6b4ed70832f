"""Vector operations on ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with

from ledgerlake.functions.columns import ColumnOrName


def dot_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product, which equals cosine similarity for unit vectors."""
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return sqrt(_array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
