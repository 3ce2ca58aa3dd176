"""Validate models and sketches against exact computations and held-out data."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, transform, when

from rxtrends.models.effects import fit_effects
from rxtrends.models.forecast import forecast_year
from rxtrends.models.opioid_likeness import score_drugs
from rxtrends.models.shapes import cluster_shapes, compute_principal_components
from rxtrends.models.suppression import estimate_hidden_units
from rxtrends.operators import cleaning
from rxtrends.operators.catalogs import with_class_keys
from rxtrends.plans import breakdowns, inputs_sql, modeling
from rxtrends.plans.inputs import load_catalog, load_series
from rxtrends.sources.data_folder import load
from tests import made_up
from tests.comparison import assert_same_rows, read_lines, collect_sorted_rows, run_sql
from tests.made_up import make_report

_SERIES_KEY = ["drug_class", "ndc", "state"]


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _load_normalized_series(data_dir: str) -> pd.DataFrame:
    long_pdf = run_sql(inputs_sql.STATE_SERIES, data_dir).to_pandas()
    wide_pdf = long_pdf.pivot(index=_SERIES_KEY, columns="year", values="units")
    wide_pdf = wide_pdf[wide_pdf.sum(axis=1) > 1e-6]
    return wide_pdf.div(wide_pdf.sum(axis=1), axis=0) * 100


def test_effects_match_full_least_squares_fit(spark, data_dir, tmp_path):
    fitted_pdf = modeling.drug_state_year_effects(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    annual_pdf = run_sql(inputs_sql.STUDY_TOTALS, data_dir).to_pandas()
    joined_pdf = annual_pdf.query("drug_class == 'opioid' and units > 1e-6").merge(
        fitted_pdf, how="outer"
    )
    factors = joined_pdf[["ndc", "state", "year"]].astype(str)
    design_matrix = pd.get_dummies(factors).to_numpy(float)
    expected = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(joined_pdf.units))[0]
    )
    np.testing.assert_allclose(
        joined_pdf.expected_units, expected, rtol=1e-9, equal_nan=False
    )
    np.testing.assert_allclose(joined_pdf.ratio, joined_pdf.units / expected, rtol=1e-9)

    saved_effects = (
        pd.read_parquet(tmp_path / "effects").set_index(["factor", "level"]).effect
    )
    summed_effects = sum(factors[name].map(saved_effects[name]) for name in factors)
    np.testing.assert_allclose(np.exp(summed_effects), expected, rtol=1e-9)


def test_fit_effects_supports_more_than_1000_states(table):
    rng = np.random.default_rng(0)
    keys = {
        (str(rng.integers(50)), f"s{n % 1_200}", 2000 + n % 7) for n in range(9_000)
    }
    rows = [(*key, rng.lognormal()) for key in sorted(keys)]
    annual_df = table("ndc string, state string, year int, units double", rows)
    fitted_pdf = fit_effects(annual_df).fitted.toPandas()
    assert len(fitted_pdf) == len(rows)
    for factor in ("ndc", "state", "year"):
        assert (
            np.log(fitted_pdf.ratio).groupby(fitted_pdf[factor]).sum().abs().max()
            < 1e-8
        )


def test_clusters_are_compact_and_converged(spark, data_dir, tmp_path):
    normalized_pdf = _load_normalized_series(data_dir)
    members_pdf = modeling.trend_shape_clusters(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert len(members_pdf) == len(normalized_pdf)
    members_pdf = members_pdf.set_index(_SERIES_KEY).loc[normalized_pdf.index]
    centroids = normalized_pdf.groupby(members_pdf.cluster).mean()
    assigned_distance = np.linalg.norm(
        normalized_pdf.to_numpy() - centroids.loc[members_pdf.cluster].to_numpy(),
        axis=1,
    )
    nearest_distance = np.linalg.norm(
        normalized_pdf.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(members_pdf.distance, assigned_distance, atol=1e-9)
    assert set(members_pdf.cluster) <= set(range(8))
    assert np.mean(assigned_distance <= nearest_distance + 1e-9) >= 0.99
    assert np.sum(assigned_distance**2) <= 0.7 * np.sum(
        (normalized_pdf - normalized_pdf.mean()).to_numpy() ** 2
    )
    saved_centroids = pd.read_parquet(tmp_path / "cluster_means").sort_values("cluster")
    np.testing.assert_allclose(np.stack(saved_centroids["mean"]), centroids, atol=1e-9)


def test_principal_components_match_leading_eigenvectors(spark, data_dir):
    eigenvalues, eigenvectors = np.linalg.eigh(_load_normalized_series(data_dir).cov())
    actual_pdf = (
        modeling.trend_shape_components(spark, data_dir).toPandas().sort_values("year")
    )
    for component in (1, 2, 3):
        component_pdf = actual_pdf[actual_pdf.component == component]
        eigenvector = eigenvectors[:, -component]
        assert list(component_pdf.year) == list(made_up.YEARS)
        np.testing.assert_allclose(
            component_pdf.loading,
            eigenvector * np.sign(eigenvector[abs(eigenvector).argmax()]),
            atol=1e-9,
        )
        np.testing.assert_allclose(
            component_pdf.variance_share, eigenvalues[-component] / eigenvalues.sum()
        )


def test_proportional_series_yield_one_cluster_and_no_components(series_of):
    series_df = series_of({"a": [1, 2, 7], "b": [0.3, 0.6, 2.1], "unused": [0, 0, 0]})
    assert compute_principal_components(series_df, 2).isEmpty()
    distances = dict(
        collect_sorted_rows(cluster_shapes(series_df, 8).members, "ndc", "distance")
    )
    assert distances == pytest.approx({"a": 0, "b": 0})


@pytest.mark.parametrize("shapes", [3, 9])
def test_clustering_handles_few_shapes_and_extreme_outliers(series_of, shapes):
    series_df = series_of(
        {str(power): [40.0**power, 1 - 40.0**power] for power in range(shapes)}
    )
    assignments = collect_sorted_rows(cluster_shapes(series_df, 8).members, "cluster")
    assert (len(assignments), len(set(assignments))) == (shapes, min(shapes, 8))


def test_forecast_outperforms_naive_baseline(spark, large_dir, tmp_path):
    forecast_pdf = modeling.next_year_units_model(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    active_series = run_sql(
        f"FROM ({inputs_sql.STATE_SERIES}) WHERE year = 2016 AND units > 1e-6",
        large_dir,
    )
    assert forecast_pdf.units_2016.sum() == pytest.approx(
        active_series["units"].to_numpy().sum()
    )
    assert (
        len(forecast_pdf) == active_series.num_rows
        and forecast_pdf.forecast.between(0, 1e12).all()
    )
    model_rmsle, naive_rmsle = (
        np.sqrt(
            np.mean(
                (np.log1p(prediction) - np.log1p(forecast_pdf.units_2017.clip(0))) ** 2
            )
        )
        for prediction in (forecast_pdf.forecast, forecast_pdf.units_2016)
    )
    assert model_rmsle < 0.9 * naive_rmsle
    metrics = json.loads(read_lines(tmp_path / "forecast/quality")[0])
    assert metrics == pytest.approx(
        {
            "series": len(forecast_pdf),
            "model_error": model_rmsle,
            "naive_error": naive_rmsle,
        }
    )
    assert LinearRegressionModel.load(f"{tmp_path}/forecast/model").numFeatures > 0


def test_forecast_has_no_leakage_from_target_or_later_years(spark, odd_dir):
    series_df = load_series(spark, odd_dir, "state")
    perturbed_df = series_df.withColumn(
        "units", transform("units", lambda x, i: when(i < 25, x).otherwise(9e9))
    )
    assert_same_rows(
        *(
            forecast_year(df, 2017).rows.drop("actual").toArrow()
            for df in (series_df, perturbed_df)
        )
    )


def test_opioid_scores_have_high_auc_on_held_out_drugs(spark, large_dir, tmp_path):
    scores_pdf = modeling.unlisted_opioid_scores(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    expected_labels = run_sql(
        f"""SELECT DISTINCT ndc, ndc IN ({inputs_sql.OPIOID_CODES}) AS listed
        FROM ({inputs_sql.CLEAN_REPORTS})""",
        large_dir,
    )
    assert dict(zip(scores_pdf.ndc, scores_pdf.listed)) == dict(
        expected_labels.drop_null().to_pandas().to_numpy()
    )
    assert scores_pdf.score.between(0, 1).all()
    assert list(scores_pdf.held_out) == [
        int(ndc[:9]) % 5 == 0 for ndc in scores_pdf.ndc
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    margins = np.subtract.outer(
        *(
            held_out_pdf.score[held_out_pdf.listed == label].to_numpy()
            for label in (True, False)
        )
    )
    auc = np.mean(np.sign(margins) + 1) / 2
    assert auc > 0.9
    metrics = json.loads(read_lines(tmp_path / "opioid_likeness/quality")[0])
    assert metrics["area_under_curve"] == pytest.approx(auc)
    assert len(PipelineModel.load(f"{tmp_path}/opioid_likeness/model").stages) == 2


def test_held_out_labels_do_not_affect_scores(spark, table, odd_dir):
    reports_df = cleaning.get_usable_reports(load(spark, odd_dir, "utilization"))
    training_ndcs = [ndc for ndc in made_up.OPIOID_NDCS if int(ndc[:9]) % 5]
    opioid_dfs = (
        table("ndc string", [(ndc,) for ndc in ndcs])
        for ndcs in (made_up.OPIOID_NDCS, training_ndcs)
    )
    assert_same_rows(
        *(
            score_drugs(reports_df, opioid_df).rows.drop("listed").toArrow()
            for opioid_df in opioid_dfs
        )
    )


def test_suppressed_unit_estimates_match_hand_computed_values(spark, tmp_path):
    partly_suppressed_ndc, fully_suppressed_ndc = made_up.OPIOID_NDCS[:2]
    reports = [
        make_report(partly_suppressed_ndc, "AA", 2000, 600, prescriptions="20"),
        make_report(partly_suppressed_ndc, "AA", 2000, 100, "true", prescriptions="4"),
        make_report(partly_suppressed_ndc, "AA", 2000, None, "true"),
        make_report(fully_suppressed_ndc, "BB", 2001, None, "true"),
    ]
    tables = {
        "utilization": reports,
        "opioid_catalog": [
            {"ndc": partly_suppressed_ndc},
            {"ndc": fully_suppressed_ndc},
        ],
        "product_catalog": [],
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    assert collect_sorted_rows(modeling.estimate_suppressed_units(spark, data_dir)) == [
        ("opioid", "AA", 2000, 600, 2, 220, 130, 400, 220 / 820),
        ("opioid", "BB", 2001, 0, 1, 120, 30, 300, 1),
    ]


def test_estimate_stays_close_when_known_suppressed_units_are_masked(spark, large_dir):
    repaired_df = cleaning.keep_valid_years(
        cleaning.repair_swapped_columns(load(spark, large_dir, "utilization"))
    )
    unmasked_df = with_class_keys(
        repaired_df.where(col("units").try_cast("double").isNotNull())
    )
    masked_df = unmasked_df.withColumn(
        "units", when(~col("suppression_used").eqNullSafe("true"), col("units"))
    )
    catalog_df = load_catalog(spark, large_dir)
    ground_truth, estimate = (
        estimate_hidden_units(reports_df, catalog_df).toPandas().sum(numeric_only=True)
        for reports_df in (unmasked_df, masked_df)
    )
    assert estimate.low_units < ground_truth.estimated_units < estimate.high_units
    assert estimate.estimated_units == pytest.approx(
        ground_truth.estimated_units, rel=0.1
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT state, year, count(*) AS reports, count(DISTINCT ndc) AS exact
        FROM ({inputs_sql.CLEAN_REPORTS}) WHERE ndc IS NOT NULL GROUP BY CUBE (state, year)
    """
    estimates_pdf = breakdowns.approx_distinct_drugs(spark, data_dir).toPandas()
    joined_pdf = estimates_pdf.merge(
        run_sql(exact_sql, data_dir).to_pandas(), how="outer"
    )
    assert (abs(joined_pdf.drugs - joined_pdf.exact) <= 0.05 * joined_pdf.exact).all()
    levels = set(
        zip(joined_pdf.level, joined_pdf.state.notna(), joined_pdf.year.notna())
    )
    assert levels == {
        ("state_year", True, True),
        ("state", True, False),
        ("year", False, True),
        ("all", False, False),
    }


def test_approx_distinct_counts_ignore_duplicates_and_order_at_high_cardinality(
    spark, tmp_path
):
    reports = [make_report(f"{n:011d}", "AB"[n % 2], 2015, 1) for n in range(20_000)]
    estimates = []
    for batch in (reports, reports[::-3]):
        data_dir = made_up.write_tables(tmp_path, {"utilization": batch})
        estimates.append(
            collect_sorted_rows(
                breakdowns.approx_distinct_drugs(spark, data_dir).drop("reports")
            )
        )
    assert estimates[0] == estimates[1]
    assert estimates[0][0] == ("all", None, None, pytest.approx(20_000, rel=0.05))


def test_approx_quantiles_are_within_rank_error_tolerance(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    large_group_units = np.random.default_rng(8).lognormal(5, 1, 30_000)
    tables["utilization"] += [
        make_report(made_up.OPIOID_NDCS[5], "AA", 2015, x, prescriptions="11")
        for x in large_group_units
    ]
    data_dir = made_up.write_tables(tmp_path, tables)
    exact_sql = f"""
        SELECT drug_class, state, year, count(*) AS reports,
            list_sort(list(units / prescriptions)) AS sizes
        FROM ({inputs_sql.CLASS_REPORTS})
        WHERE year BETWEEN 1992 AND 2018 AND units > 0 AND prescriptions > 0 GROUP BY ALL
    """
    estimates_pdf = breakdowns.approx_units_quantiles(spark, data_dir).toPandas()
    for row in estimates_pdf.merge(
        run_sql(exact_sql, data_dir).to_pandas(), how="outer"
    ).itertuples():
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low, high = np.quantile(
                row.sizes, [quantile - 0.003, quantile + 0.003], method="inverted_cdf"
            )
            assert low <= estimate <= high


@pytest.mark.parametrize(
    "job",
    [
        modeling.drug_state_year_effects,
        modeling.trend_shape_clusters,
        modeling.trend_shape_components,
        modeling.next_year_units_model,
        modeling.unlisted_opioid_scores,
        modeling.estimate_suppressed_units,
        breakdowns.approx_distinct_drugs,
        breakdowns.approx_units_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
