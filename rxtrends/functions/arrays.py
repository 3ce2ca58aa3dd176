"""Arithmetic on arrays of doubles."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    lit,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply ``func`` to each element and sum the results from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return transform(array(value), body)[0]


def unit_shape(values: Column) -> Column:
    """Mean-center and L2-normalize an array. Return null if all elements are equal.

    Pearson's r of two arrays is the dot product of their normalized forms. Min-max scaling is
    applied first to preserve precision for large, nearly constant values.
    """

    def min_max_scale(bounds: Column) -> Column:
        low, span = bounds[0], bounds[1] - bounds[0]
        return when(span > 0, transform(values, lambda x: (x - low) / span))

    def mean_center(vector: Column) -> Column:
        mean_expr = array_sum(vector) / size(vector)
        return let(mean_expr, lambda mean: transform(vector, lambda x: x - mean))

    def l2_normalize(vector: Column) -> Column:
        norm_expr = sqrt(array_sum(vector, lambda x: x * x))
        return let(norm_expr, lambda norm: transform(vector, lambda x: x / norm))

    scaled = let(array(array_min(values), array_max(values)), min_max_scale)
    return let(let(scaled, mean_center), l2_normalize)


def negate(values: Column) -> Column:
    return transform(values, lambda x: -x)


def padded(values: Column, length: int) -> Column:
    """Zero-pad or truncate an array to ``length``. Padding does not affect dot products."""
    return F.slice(concat(values, array_repeat(lit(0.0), length)), 1, length)


def dot(left: Column, right: Column) -> Column:
    return array_sum(zip_with(left, right, lambda x, y: x * y))


def distance(left: Column, right: Column) -> Column:
    return sqrt(
        array_sum(zip_with(left, right, lambda x, y: x - y), lambda diff: diff * diff)
    )


def fill_gaps(entries: Column, first: Column, last: Column) -> Column:
    """Convert sorted ``(position, value)`` structs to a dense array from ``first`` to ``last``.

    Missing positions are filled with zero.
    """

    def with_leading_zeros(entry: Column, index: Column) -> Column:
        previous_position = coalesce(get(entries, index - 1).position, first - 1)
        return array_append(
            array_repeat(lit(0.0), entry.position - previous_position - 1), entry.value
        )

    trailing_zeros = array_repeat(lit(0.0), last - element_at(entries, -1).position)
    return concat(flatten(transform(entries, with_leading_zeros)), trailing_zeros)
