"""Aggregate expressions for linear regression."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, sqrt, try_divide, var_pop, when


class LinearFit(NamedTuple):
    """Aggregate expressions describing an ordinary least squares fit."""

    slope: Column
    intercept: Column
    correlation: Column


def fit_least_squares(y: str, x: str) -> LinearFit:
    """Regress ``y`` on ``x`` using ordinary least squares.

    Slope and intercept are null if ``x`` is constant; correlation is null if either column is.
    Constant columns are detected with min and max, since floating-point error can produce a small
    nonzero variance.
    """
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = covar_pop(y, x)
    slope = when(x_varies, try_divide(covariance, var_pop(x)))
    stddev_product = sqrt(var_pop(x)) * sqrt(var_pop(y))
    return LinearFit(
        slope=slope,
        intercept=avg(y) - slope * avg(x),
        correlation=when(x_varies & y_varies, try_divide(covariance, stddev_product)),
    )
