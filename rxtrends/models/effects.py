"""Least-squares decomposition of log units into drug, state and year fixed effects.

There are too many drugs for a design matrix, so their effects are absorbed (Frisch-Waugh-Lovell) by
demeaning each drug's rows. This leaves normal equations with one unknown for each state and each
year, which are solved by matrix-free conjugate gradients. Each iteration is one pass over the
drugs, and only a vector with one value for each state and each year is sent over the network.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    exp,
    inline,
    lit,
    ln,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from rxtrends.session import checkpoint

# Convergence tolerance for the residual norm, relative to the right-hand side.
_TOLERANCE = 1e-12


class EffectsResult(NamedTuple):
    """Fitted rows with ``expected_units`` and ``ratio``, and each factor level's ``effect``."""

    fitted: DataFrame
    effects: DataFrame


def fit_effects(annual: DataFrame) -> EffectsResult:
    """Fit fixed effects to positive ``units``, with one row per ``ndc``, ``state`` and ``year``."""
    cell = struct("state", "year", ln("units").alias("log_units"))
    # The list is bounded: a drug has at most one cell per state and year, whatever its report count.
    drugs = checkpoint(annual.groupBy("ndc").agg(collect_list(cell).alias("cells")))
    levels = drugs.select(inline("cells")).agg(
        collect_set("state"), collect_set("year")
    )
    states, years = map(sorted, levels.first())
    num_levels = len(states) + len(years)

    def demean(batch: pa.RecordBatch, effects: np.ndarray, y_weight: float) -> tuple:
        """Return level indices, cell residuals and drug effects, given state and year effects."""
        cells = batch["cells"].flatten()
        counts = batch["cells"].value_lengths().to_numpy()
        drug = np.repeat(np.arange(len(batch)), counts)
        state = pc.index_in(cells.field("state"), pa.array(states)).to_numpy()
        year = len(states) + np.searchsorted(years, cells.field("year").to_numpy())
        adjusted = (
            y_weight * cells.field("log_units").to_numpy()
            - effects[state]
            - effects[year]
        )
        drug_effect = np.bincount(drug, adjusted) / counts
        return np.concatenate([state, year]), adjusted - drug_effect[drug], drug_effect

    def sum_residuals(effects: np.ndarray, y_weight: float) -> np.ndarray:
        """Return the residual sum and cell count per level, states first and then years."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                level, residual, _ = demean(batch, effects, y_weight)
                counts = np.bincount(level)
                sums = np.bincount(level, np.tile(residual, 2))
                seen = np.flatnonzero(counts)
                yield pa.record_batch(
                    {"level": seen, "total": sums[seen], "cells": counts[seen]}
                )

        partial_sums = drugs.select("cells").mapInArrow(
            sum_partition, "level long, total double, cells long"
        )
        totals = (
            partial_sums.groupBy("level")
            .sum("total", "cells")
            .toArrow()
            .sort_by("level")
        )
        return np.array([column.to_numpy() for column in totals.columns[1:]])

    solution = _solve_conjugate_gradient(
        lambda x: sum_residuals(-x, 0.0)[0], *sum_residuals(np.zeros(num_levels), 1.0)
    )

    def add_fit_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, residual, effect = demean(batch, solution, 1.0)
            offsets = pc.subtract(batch["cells"].offsets, batch["cells"].offsets[0])
            residuals = pa.ListArray.from_arrays(offsets, residual)
            with_residuals = batch.append_column("residuals", residuals)
            yield with_residuals.append_column("effect", pa.array(effect))

    schema = StructType(drugs.schema.fields[:]).add(
        "residuals", ArrayType(DoubleType())
    )
    solved = drugs.mapInArrow(add_fit_columns, schema.add("effect", DoubleType()))
    fitted = solved.select("ndc", inline(arrays_zip("cells", "residuals"))).select(
        "ndc",
        "cells.*",
        exp(col("cells.log_units") - col("residuals")).alias("expected_units"),
        exp("residuals").alias("ratio"),
    )
    drug_effects = solved.select(
        lit("ndc").alias("factor"), col("ndc").alias("level"), "effect"
    )
    level_effects = {
        "factor": ["state"] * len(states) + ["year"] * len(years),
        "level": [*states, *map(str, years)],
        "effect": solution,
    }
    return EffectsResult(
        fitted,
        drug_effects.union(
            annual.sparkSession.createDataFrame(
                pa.table(level_effects), drug_effects.schema
            )
        ),
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve a linear system by conjugate gradients, preconditioned by each level's cell count.

    The system is singular, since all state effects can shift by a constant. Every solution gives
    the same fit.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / preconditioner
    error = residual @ direction
    threshold = _TOLERANCE**2 * max(error, preconditioner.sum())
    while error > threshold:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        previous_error = error
        error = residual @ (residual / preconditioner)
        direction = residual / preconditioner + error / previous_error * direction
    return solution
