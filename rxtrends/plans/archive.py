"""Jobs that read, aggregate, rank, normalize and analyze stored series files.

``series_dir`` is a directory tree of series files, or a data folder with a ``series_lines`` table.
``start_year`` is the default for files whose folder does not specify one. Series written by one job
can be read by another. Duplicate lines and keys are separate series, identified by ``line_id``.

Outputs are partitioned by input folder, and a run overwrites only the partitions of the folders it
reads. Invalid lines are written to ``rejected/<result>`` with a rejection reason.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    min_by,
    size,
    spark_partition_id,
    struct,
)

from rxtrends.arguments import check_correlation, check_positive_int, check_year_range
from rxtrends.domain import (
    FIRST_YEAR,
    GRAIN_KEYS,
    LAST_FULL_YEAR,
    NATIONAL,
    NEGATIVE_CORR_THRESHOLD,
    STATE,
    TOP_K,
)
from rxtrends.operators import series as series_ops
from rxtrends.operators import similarity
from rxtrends.operators.ranking import descending_order, top_k_per_group, sort_by_key
from rxtrends.operators.regression import fit_trend
from rxtrends.plans.outputs import publish_anticorrelated_pairs, publish_similarity
from rxtrends.plans.regression import FIT_STARTS, expand_fit_ranges
from rxtrends.sources import delimited
from rxtrends.sources.data_folder import load_series_lines
from rxtrends.sources.delimited import BY_FOLDER
from rxtrends.sources.folder_results import FolderResults
from rxtrends.sources.series_files import parse_series_lines, write_series


def read_series_files(
    spark: SparkSession,
    series_dir: str,
    output_dir: str | None = None,
    start_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return one row per stored series and year, writing invalid lines to ``rejected/series``."""
    series, _ = _parse_and_init_output(
        load_series_lines(spark, series_dir, start_year), output_dir, "series"
    )
    return series_ops.unpivot_series(series)


def slice_series_years(
    spark: SparkSession,
    series_dir: str,
    first_year: int = 2007,
    last_year: int = LAST_FULL_YEAR,
    start_year: int = FIRST_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Slice stored series of any length to a year range, keeping values aligned with their years."""
    check_year_range(first_year, last_year)
    series, _ = _parse_and_init_output(
        load_series_lines(spark, series_dir, start_year), output_dir, "sliced_series"
    )
    return series_ops.slice_years(series, first_year, last_year)


def series_totals(
    spark: SparkSession,
    series_dir: str,
    start_year: int = FIRST_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each stored series' total and its first, peak and last year of use."""
    series, _ = _parse_and_init_output(
        load_series_lines(spark, series_dir, start_year), output_dir, "series_totals"
    )
    return series_ops.summarize_life_cycle(series)


def sum_series_by_state(
    spark: SparkSession,
    series_dir: str,
    output_dir: str | None = None,
    start_year: int = FIRST_YEAR,
) -> DataFrame:
    """Sum the stored series of all drugs by folder, state and year.

    Writes ``state_sums`` as ``year,state<TAB>units``, then builds ``summed_state_series`` from it.
    """
    lines = load_series_lines(spark, series_dir, start_year)
    result_name = "summed_state_series"
    results = FolderResults(lines, output_dir)
    parsed = parse_series_lines(lines, grain=STATE)
    sums = results.compute(
        series_ops.sum_by_state(parsed.accepted, BY_FOLDER), parsed, result_name
    )
    key_types = {"year": "int", "state": "string"}
    sums_dir = results.renewed("state_sums")
    delimited.write_keyed_tsv(sums, list(key_types), "units", sums_dir, BY_FOLDER)
    stored_sums = delimited.scan_keyed_tsv(
        spark, sums_dir, key_types, "units", BY_FOLDER
    )
    current_run_sums = stored_sums.join(sums.select(*BY_FOLDER), BY_FOLDER, "left_semi")
    summed_series = series_ops.pack_observed_years(
        current_run_sums, ["state"], BY_FOLDER
    )
    write_series(summed_series, results.renewed(result_name), ["state"], BY_FOLDER)
    return sums


def sum_series_national(
    spark: SparkSession,
    series_dir: str,
    output_dir: str | None = None,
    start_year: int = FIRST_YEAR,
) -> DataFrame:
    """Add up the stored national series of each folder, and write ``summed_national_series``."""
    lines = load_series_lines(spark, series_dir, start_year)
    result_name = "summed_national_series"
    results = FolderResults(lines, output_dir)
    parsed = parse_series_lines(lines, grain=NATIONAL)
    sums = results.compute(
        series_ops.sum_national(parsed.accepted, BY_FOLDER), parsed, result_name
    )
    summed_series = series_ops.pack_observed_years(sums, ["label"], BY_FOLDER)
    write_series(summed_series, results.renewed(result_name), ["label"], BY_FOLDER)
    return sums


def top_series_per_folder(
    spark: SparkSession,
    series_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    start_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return the top ``k`` stored series by total in each folder, and copy them to ``top_series``.

    Identical lines are deduplicated, and ties are broken by line text in descending order.
    """
    check_positive_int("k", k)
    lines = load_series_lines(spark, series_dir, start_year)
    result_name = "top_series"
    results = FolderResults(lines, output_dir)
    parsed = parse_series_lines(lines, keep_line=True)
    top_series = results.compute(
        _select_top_lines(parsed.accepted, k).drop("units"), parsed, result_name
    )
    partition_cols = [*BY_FOLDER, "start_year"]
    sorted_lines = sort_by_key(
        top_series.select(*partition_cols, "line"), [*partition_cols, "line"]
    )
    delimited.write_lines(sorted_lines, results.renewed(result_name), partition_cols)
    return top_series.select("folder", "rank", "line_id", "ndc", "state", "total")


def normalize_series(
    spark: SparkSession,
    series_dir: str,
    output_dir: str | None = None,
    start_year: int = FIRST_YEAR,
) -> DataFrame:
    """Normalize each stored series to percentages of its total, and write ``normalized_series``."""
    lines = load_series_lines(spark, series_dir, start_year)
    result_name = "normalized_series"
    results = FolderResults(lines, output_dir)
    parsed = parse_series_lines(lines)
    normalized = results.compute(
        series_ops.normalize(parsed.accepted), parsed, result_name
    )
    write_series(normalized, results.renewed(result_name), GRAIN_KEYS[STATE], BY_FOLDER)
    return series_ops.unpivot_series(normalized, "percent")


def stored_state_similarity(
    spark: SparkSession,
    series_dir: str,
    output_dir: str | None = None,
    start_year: int = FIRST_YEAR,
) -> DataFrame:
    """Sum, normalize and correlate each folder's state series, and write pairs and matrices."""
    lines = load_series_lines(spark, series_dir, start_year)
    result_name = "stored_state_similarity"
    series, results = _parse_and_init_output(
        lines, output_dir, result_name, grain=STATE
    )
    pairs = similarity.state_similarity(series, BY_FOLDER)
    return publish_similarity(pairs, result_name, BY_FOLDER, results.renewed)


def stored_top_similarity(
    spark: SparkSession,
    series_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    start_year: int = FIRST_YEAR,
) -> DataFrame:
    """Normalize and correlate each folder's top ``k`` series, and write pairs and matrices.

    Keys are not unique, so labels are suffixed with ``#<line_id>`` and both line IDs are returned.
    """
    check_positive_int("k", k)
    lines = load_series_lines(spark, series_dir, start_year)
    result_name = "stored_top_similarity"
    series, results = _parse_and_init_output(
        lines, output_dir, result_name, keep_line=True
    )
    pairs = similarity.line_similarity(_select_top_lines(series, k), BY_FOLDER)
    return publish_similarity(pairs, result_name, BY_FOLDER, results.renewed)


def stored_opposing_drugs(
    spark: SparkSession,
    series_dir: str,
    output_dir: str | None = None,
    below: float = NEGATIVE_CORR_THRESHOLD,
    start_year: int = FIRST_YEAR,
) -> DataFrame:
    """Find anticorrelated national series in each folder without materializing all pairs.

    Keys are not unique, so each pair includes both line IDs.
    """
    check_correlation("below", below)
    lines = load_series_lines(spark, series_dir, start_year)
    result_name = "stored_opposing_pairs"
    series, results = _parse_and_init_output(
        lines, output_dir, result_name, grain=NATIONAL
    )
    pairs = similarity.opposing_lines(series, below, BY_FOLDER)
    return publish_anticorrelated_pairs(pairs, results.renewed(result_name), BY_FOLDER)


def stored_mean_trends(
    spark: SparkSession,
    series_dir: str,
    first_years: Sequence[int] = FIT_STARTS,
    last_year: int = LAST_FULL_YEAR,
    start_year: int = FIRST_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a linear trend to the mean national series for each folder and year range.

    Only series covering the same years are averaged, so each yearly mean uses the same ``lines``.
    """
    lines = load_series_lines(spark, series_dir, start_year)
    series, _ = _parse_and_init_output(lines, output_dir, "mean_trends", grain=NATIONAL)
    year_range_cols = {"axis_start": col("start_year"), "axis_years": size("units")}
    group_cols = [*BY_FOLDER, *year_range_cols]
    means = series_ops.compute_yearly_mean(
        series.withColumns(year_range_cols), group_cols
    )
    means = means.withColumnsRenamed({"mean_units": "units", "drugs": "lines"})
    mean_series = series_ops.pack_observed_years(means, ["lines"], group_cols)
    return fit_trend(expand_fit_ranges(mean_series, first_years, last_year))


def _parse_and_init_output(
    lines: DataFrame, output_dir: str | None, result_name: str, **parse_options: object
) -> tuple[DataFrame, FolderResults]:
    results = FolderResults(lines, output_dir)
    return (
        results.set_aside(parse_series_lines(lines, **parse_options), result_name),
        results,
    )


def _select_top_lines(series: DataFrame, k: int) -> DataFrame:
    """Select each folder's top ``k`` distinct lines, pruning each partition before the shuffle."""
    partition_window = Window.partitionBy(*BY_FOLDER, "part").orderBy(
        *descending_order("total", ["line"])
    )
    candidates = (
        series_ops.add_series_total(series)
        .withColumn("part", spark_partition_id())
        .withColumn("standing", dense_rank().over(partition_window))
        .filter(col("standing") <= k)
    )
    first_occurrence = min_by(
        struct("line_id", "ndc", "state", "start_year", "units", "total"), "line_id"
    )
    deduplicated = candidates.groupBy(*BY_FOLDER, "line").agg(
        first_occurrence.alias("first")
    )
    deduplicated = deduplicated.select(*BY_FOLDER, "line", "first.*")
    return top_k_per_group(deduplicated, BY_FOLDER, "total", ["line"], k)
