"""Jobs that fit a model across all drugs, save its artifacts and return its results."""

from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxtrends.arguments import check_between
from rxtrends.domain import (
    FIRST_YEAR,
    LAST_FULL_YEAR,
    LAST_YEAR,
    EPSILON,
    OPIOID,
    STATE,
)
from rxtrends.models.effects import fit_effects
from rxtrends.models.forecast import HISTORY_YEARS, evaluate_forecasts, forecast_year
from rxtrends.models.opioid_likeness import evaluate_holdout, score_drugs
from rxtrends.models.shapes import cluster_shapes, compute_principal_components
from rxtrends.models.suppression import estimate_hidden_units
from rxtrends.operators import cleaning
from rxtrends.operators.catalogs import with_class_keys
from rxtrends.operators.series import slice_years
from rxtrends.plans.inputs import load_annual_totals, load_catalog, load_series
from rxtrends.session import checkpoint, run_concurrently
from rxtrends.sources.data_folder import load
from rxtrends.sources.folders import prepare_output_dir

_MOST_CLUSTERS = 1_000


def drug_state_year_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find unusually high opioid utilization after controlling for drug, state and year effects.

    The fitted effects are written to ``effects``.
    """
    annual = load_annual_totals(spark, data_dir, [OPIOID]).filter(
        col("units") > EPSILON
    )
    output_path = f"{prepare_output_dir(spark, output_dir)}/effects"
    fitted, effects = fit_effects(annual)
    effects.write.mode("overwrite").parquet(output_path)
    return fitted


def trend_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 8
) -> DataFrame:
    """Cluster the drug-state series by shape and write the centroids to ``cluster_means``."""
    check_between("clusters", clusters, 2, _MOST_CLUSTERS)
    series = load_series(spark, data_dir, STATE)
    output_path = f"{prepare_output_dir(spark, output_dir)}/cluster_means"
    assignments, centroids = cluster_shapes(series, clusters)
    centroids.write.mode("overwrite").parquet(output_path)
    return assignments


def trend_shape_components(
    spark: SparkSession, data_dir: str, components: int = 3
) -> DataFrame:
    """Compute the leading principal components of the drug-state series."""
    check_between("components", components, 1, LAST_YEAR - FIRST_YEAR + 1)
    return compute_principal_components(load_series(spark, data_dir, STATE), components)


def next_year_units_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Forecast units per drug and state for ``year`` from the preceding years.

    Writes ``forecast/model``, and ``forecast/quality`` with the model and naive baseline errors.
    """
    check_between("year", year, FIRST_YEAR + HISTORY_YEARS + 1, LAST_YEAR)
    series = load_series(spark, data_dir, STATE)
    output_path = f"{prepare_output_dir(spark, output_dir)}/forecast"
    forecasts, model = forecast_year(series, year)
    _save_model(model, evaluate_forecasts(forecasts), output_path)
    return forecasts.withColumnsRenamed(
        {"previous": f"units_{year - 1}", "actual": f"units_{year}"}
    )


def unlisted_opioid_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every reimbursed drug for opioid likeness to find opioids missing from the catalog.

    Writes ``opioid_likeness/model``, and ``opioid_likeness/quality`` with the holdout ROC AUC.
    """
    reports = cleaning.get_usable_reports(load(spark, data_dir, "utilization"))
    opioid_catalog = load_catalog(spark, data_dir, [OPIOID])
    output_path = f"{prepare_output_dir(spark, output_dir)}/opioid_likeness"
    scores, model = score_drugs(reports, opioid_catalog)
    scores = checkpoint(scores)
    _save_model(model, evaluate_holdout(scores), output_path)
    return scores


def estimate_suppressed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units missing from the trends due to suppression, per class, state and year."""
    reports = (
        load(spark, data_dir, "utilization")
        .transform(cleaning.repair_swapped_columns)
        .transform(cleaning.drop_placeholder_state)
        .transform(cleaning.keep_valid_years)
        .transform(slice_years, FIRST_YEAR, LAST_YEAR)
    )
    return estimate_hidden_units(
        with_class_keys(reports), load_catalog(spark, data_dir)
    )


def _save_model(model: MLWritable | None, metrics: DataFrame, folder: str) -> None:
    write_tasks = [partial(metrics.write.mode("overwrite").json, f"{folder}/quality")]
    if model is not None:
        write_tasks.append(partial(model.write().overwrite().save, f"{folder}/model"))
    run_concurrently(metrics.sparkSession, *write_tasks)
