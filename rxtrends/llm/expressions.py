"""Helpers for operators implemented as a single column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    lit,
    sequence,
    size,
    sqrt,
)


def cumulative_fold(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``initial`` followed by each intermediate result of folding ``values``.

    Appending copies the array, so the n values are processed in chunks of about sqrt(n). This
    avoids quadratic time on texts with a very large number of matches.
    """
    chunk_size = ceil(sqrt(size(values) + 1)).cast("int")

    def fold_chunk(acc: Column, offset: Column) -> Column:
        chunk_results = aggregate(
            F.slice(values, offset + 1, chunk_size),
            array(element_at(acc, -1)),
            lambda results, value: array_append(
                results, merge(element_at(results, -1), value)
            ),
        )
        return concat(acc, F.slice(chunk_results, 2, chunk_size))

    return aggregate(
        sequence(lit(0), size(values), chunk_size), array(initial), fold_chunk
    )


def coalesce_to_empty(col_name: str) -> Column:
    return coalesce(col(col_name), lit(""))
