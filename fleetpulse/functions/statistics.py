"""Correlation, linear regression and Mahalanobis distance. The aggregates are well defined for constant columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

# Correlations below this magnitude are floating-point noise and are treated as 0.
_NOISE_TOLERANCE = 1e-13


class LinearFit(NamedTuple):
    slope: Column
    intercept: Column


def has_variance(value: Column) -> Column:
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    raw_corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_variance(x) & has_variance(y),
        greatest(least(raw_corr, lit(1.0)), lit(-1.0)),
    )


def fit_least_squares(x: Column, y: Column) -> LinearFit:
    """Fit a least-squares line. The fit is null if `x` is constant, and the slope is exactly 0 if `y` has no trend."""
    denoised_slope = when(
        F.abs(correlation(x, y)) > _NOISE_TOLERANCE,
        try_divide(covar_pop(x, y), var_pop(x)),
    ).otherwise(0.0)
    slope = when(has_variance(x), denoised_slope)
    mean_y = when(has_variance(y), avg(y)).otherwise(F.min(y))
    return LinearFit(slope, mean_y - slope * avg(x))


def mahalanobis_squared(
    deviations: Sequence[Column], covariance: Sequence[Sequence[Column]]
) -> Column:
    """Return the squared Mahalanobis distance, given deviations from the mean and a positive definite covariance.

    Computed recursively as the first variable's squared z-score plus the squared distance of the residuals left by
    regressing the other variables on it.
    """
    first = deviations[0]
    variance = covariance[0][0]
    other_indices = range(1, len(deviations))
    z_squared = first * first / variance
    if not other_indices:
        return z_squared
    slopes = {i: covariance[0][i] / variance for i in other_indices}
    residuals = [deviations[i] - slopes[i] * first for i in other_indices]
    residual_covariance = [
        [covariance[i][j] - slopes[i] * covariance[0][j] for j in other_indices]
        for i in other_indices
    ]
    return z_squared + mahalanobis_squared(residuals, residual_covariance)
