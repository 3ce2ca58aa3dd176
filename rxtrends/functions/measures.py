"""Sums and ratios of units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from rxtrends.domain import EPSILON


def sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0.0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or null if the denominator is within ``EPSILON`` of zero."""
    return when(F.abs(denominator) > EPSILON, numerator / denominator)
