"""Shared output steps that checkpoint a result, write its files and return it."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rxtrends.domain import CLASS_GROUP_KEYS, FIRST_YEAR, GRAIN_KEYS, LAST_YEAR
from rxtrends.operators.catalogs import filter_by_class
from rxtrends.operators.matrices import build_matrix_cells, build_matrix_rows
from rxtrends.operators.totals import TREND_BUILDERS_BY_GRAIN
from rxtrends.session import checkpoint, run_concurrently
from rxtrends.sources.delimited import ANNUAL_COLUMNS, write_csv, write_matrices
from rxtrends.sources.folders import get_class_partition_path
from rxtrends.sources.series_files import write_series


def publish_trends(
    annual: DataFrame,
    classes: Sequence[str],
    grain: str,
    output_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build series from annual totals and write both, leaving other class partitions untouched."""
    annual = checkpoint(annual.select("drug_class", *ANNUAL_COLUMNS))
    series = checkpoint(TREND_BUILDERS_BY_GRAIN[grain](annual, first_year, last_year))
    write_tasks = []
    for drug_class in classes:
        annual_dir = get_class_partition_path(output_dir, "annual", drug_class)
        series_dir = get_class_partition_path(output_dir, f"{grain}_series", drug_class)
        write_tasks.append(
            partial(write_csv, filter_by_class(annual, drug_class), annual_dir)
        )
        write_tasks.append(
            partial(
                write_series,
                filter_by_class(series, drug_class),
                series_dir,
                GRAIN_KEYS[grain],
            )
        )
    run_concurrently(annual.sparkSession, *write_tasks)
    return series


def publish_similarity(
    labeled_pairs: DataFrame,
    output_path: str,
    by: Sequence[str] = CLASS_GROUP_KEYS,
    resolve_path: Callable[[str], str] = str,
) -> DataFrame:
    """Write each group's labeled ``pairs`` and its source-by-target correlation ``matrix``.

    ``resolve_path`` maps the two output names to full paths. Omit it if ``output_path`` is
    already a full path.
    """
    labeled_pairs = checkpoint(labeled_pairs)
    pairs = labeled_pairs.select(*by, "source", "target", "corr")
    matrices = build_matrix_rows(build_matrix_cells(pairs, by), by)
    run_concurrently(
        labeled_pairs.sparkSession,
        partial(write_csv, pairs, resolve_path(f"{output_path}/pairs"), by),
        partial(write_matrices, matrices, resolve_path(f"{output_path}/matrix"), by),
    )
    return labeled_pairs


def publish_anticorrelated_pairs(
    pairs: DataFrame, output_path: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write each anticorrelated ``pair`` and its ``corr`` as CSV."""
    pairs = checkpoint(pairs)
    write_csv(pairs.select(*by, "pair", "corr"), output_path, by)
    return pairs
