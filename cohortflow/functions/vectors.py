"""Logistic regression math on sparse vectors of type ``array<struct<idx:int,value:double>>``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    exp,
    greatest,
    lit,
    log1p,
    size,
    sort_array,
    sqrt,
    when,
)


def all_within_bounds(values: Column, lower: float, upper: float) -> Column:
    """Return whether all elements are non-null and strictly between the bounds. Never null."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    no_nulls = ~array_contains(values, upper)
    in_bounds = (size(values) == 0) | (
        (array_min(values) > lower) & (array_max(values) < upper)
    )
    return coalesce(no_nulls & in_bounds, lit(False))


def all_finite(values: Column) -> Column:
    """Return whether an array has no nulls, infinities or NaNs. Never null."""
    return all_within_bounds(values, -math.inf, math.inf)


def is_valid_vector(features: Column, n_features: int) -> Column:
    """Return whether all indices are in ``[0, n_features)`` and all values finite. Never null."""
    return all_within_bounds(features.idx, -1, n_features) & all_finite(features.value)


def is_ascending(features: Column) -> Column:
    """Return whether the indices are strictly increasing, as the SVMLight format requires."""
    return features.idx == sort_array(array_distinct(features.idx))


def sigmoid(margin: Column) -> Column:
    """Convert a margin to a probability, saturating at 0 and 1 without overflow."""
    return 1.0 / (1.0 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of a 0/1 label. Numerically stable for any margin."""
    error_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(error_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def euclidean_norm(values: Column) -> Column:
    """Compute the L2 norm of a dense array."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, value: acc + value * value))


def mean_probability(margins: Column) -> Column:
    """Compute the unweighted mean probability for an array of margins."""
    total = aggregate(margins, lit(0.0), lambda acc, margin: acc + sigmoid(margin))
    return total / array_size(margins)
