"""Aggregate expressions whose semantics differ from Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(value: Column | str) -> Column:
    """Check that a column is not constant.

    Compares min and max because a constant's variance may be nonzero after partitions are merged.
    """
    return F.min(value) < F.max(value)


def count_where(condition: Column) -> Column:
    """Sum the ``homes`` counts of the frequency table rows that match the condition."""
    return F.sum(F.when(condition, F.col("homes")).otherwise(0))


def weighted_mean(value: Column) -> Column:
    """Compute the mean of a frequency table's non-null values, weighted by ``homes``."""
    weighted_sum = F.sum(value.cast("double") * F.col("homes"))
    return F.try_divide(weighted_sum, count_where(value.isNotNull()))


def weighted_skewness(value: Column, mean: Column) -> Column:
    """Compute bias-corrected skewness from a frequency table; null if n < 3, 0 if constant."""
    n = count_where(value.isNotNull()).cast("double")
    m2, m3 = (weighted_mean((value - mean) ** power) for power in (2, 3))
    skewness = F.try_divide(m3 * F.sqrt(n * (n - 1)), m2**1.5 * (n - 2))
    return F.when(n >= 3, F.when(varies(value), skewness).otherwise(0.0))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation of two non-null columns; null if either is constant."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(varies(x) & varies(y), coefficient)


def unique_value_or_null(value: Column | str) -> Column:
    """Return the value shared by all rows in the group, or null if they differ or any is null."""
    return F.when(
        (F.min(value) == F.max(value)) & (F.count(value) == F.count("*")), F.min(value)
    )


def array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def array_std(values: Column, mean: Column) -> Column:
    """Compute the population standard deviation of an array, given its mean."""
    return F.sqrt(array_mean(F.transform(values, lambda x: (x - mean) * (x - mean))))
