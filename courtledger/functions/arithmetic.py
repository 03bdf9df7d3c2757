"""Arithmetic helpers that safely handle nulls, zeros and non-finite numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(name: str) -> Column:
    """Return whether the column is neither NaN nor infinite; null for null input."""
    return F.abs(name) < math.inf


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(name), F.col(name))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the given bounds."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, name: str) -> Column:
    """Compute the :func:`total` over the rows that match a condition."""
    return total(F.when(condition, F.col(name)))


def per_row(name: str) -> Column:
    """Average a column, treating nulls as 0 and keeping the column name."""
    return (total(name) / F.count("*")).alias(name)


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide one column's sum by another's; null if the denominator sums to 0."""
    return F.try_divide(total(numerator), F.sum(denominator))


def weighted_mean(name: str, weight: str) -> Column:
    """Compute the weighted mean over rows with a non-null value and a positive weight."""
    valid_weight = F.when(F.col(name).isNotNull() & (F.col(weight) > 0), F.col(weight))
    return F.try_divide(F.sum(F.col(name) * valid_weight), F.sum(valid_weight)).alias(
        name
    )
