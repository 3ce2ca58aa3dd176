"""Pivot labeled pairs into source-by-target matrices, with both axes sorted lexicographically.

A cell has a conflict if its pairs differ in ``corr``. This module never resolves conflicts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    lit,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from rxtrends.operators.frames import columns_except


def build_matrix_cells(labeled_pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group, source and target; ``corr`` is null where ``conflicts`` is true."""
    has_conflict = (count("corr") > 0) & (
        (count("corr") < count("*")) | (F.min("corr") < F.max("corr"))
    )
    return labeled_pairs.groupBy(*by, "source", "target").agg(
        when(~has_conflict, F.max("corr")).alias("corr"),
        has_conflict.alias("conflicts"),
    )


def build_matrix_rows(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and source, with ``corrs`` for all targets and a ``conflicts`` count.

    The first row of each group also lists its ``targets``. This scales to any matrix size: a task
    needs only whole rows and the target list, which is replicated for each slice of the sources.
    """
    num_slices = cells.sparkSession.sparkContext.defaultParallelism
    axes = (
        cells.groupBy(*by)
        .agg(
            sort_array(collect_set("target")).alias("axis"),
            F.min("source").alias("first"),
        )
        .withColumn("slice", explode(sequence(lit(0), lit(num_slices - 1))))
    )
    sparse_rows = (
        cells.groupBy(*by, "source")
        .agg(
            collect_list(struct("target", "corr")).alias("given"),
            count_if("conflicts").alias("conflicts"),
        )
        .withColumn("slice", pmod(F.hash("source"), lit(num_slices)))
    )

    def empty_cell(target: Column) -> Column:
        return struct(target.alias("target"), lit(None).cast("double").alias("corr"))

    missing_cells = transform(array_except("axis", "given.target"), empty_cell)
    return sparse_rows.join(axes.hint("merge"), [*by, "slice"]).select(
        *by,
        "source",
        sort_array(concat("given", missing_cells))["corr"].alias("corrs"),
        "conflicts",
        when(col("source") == col("first"), col("axis")).alias("targets"),
    )


def correlation_matrix(
    labeled_pairs: DataFrame, labels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per source and one column per target. A conflicting cell fails the query.

    Any additional input columns become part of the row key. With thousands of targets the table is
    too wide; use :func:`build_matrix_rows` instead.
    """
    keys = columns_except(labeled_pairs, "target", "corr")
    cells = build_matrix_cells(
        labeled_pairs, columns_except(labeled_pairs, "source", "target", "corr")
    )
    error = raise_error(
        concat_ws(" ", lit("conflicting values for"), "source", "target")
    )
    validated = cells.withColumn(
        "corr", when(col("conflicts"), error).otherwise(col("corr"))
    )
    matrix = (
        validated.groupBy(*keys)
        .pivot("target", labels and list(labels))
        .agg(first("corr"))
    )
    return matrix.orderBy(*range(1, len(keys) + 1))
