import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import array, lit

from rxtrends.arguments import InvalidArgument
from rxtrends.functions import statistics
from rxtrends.operators import regression
from rxtrends.operators.series import unpivot_series
from rxtrends.plans import regression as jobs
from rxtrends.plans.trends import trend_year_columns
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_inference_matches_hand_computed_values(series_of):
    fit = regression.trend_inference(series_of({"a": [1, 3, 2, 5, 4]})).first().asDict()
    expected = {
        "slope": 0.8,
        "intercept": -1599.4,
        "r2": 0.64,
        "adj_r2": 0.52,
        "slope_se": 0.346410,
        "slope_t": 2.309401,
        "slope_p": 0.104088,
        "slope_high": 1.902432,
        "aic": 16.546865,
    }
    assert {name: fit[name] for name in expected} == pytest.approx(expected, abs=1e-6)


def test_inference_matches_spark_ml(series_of):
    series = series_of({"a": np.random.default_rng(4).normal(np.arange(14), 9)})
    training_df = unpivot_series(series).withColumn(
        "features", array_to_vector(array("year"))
    )
    summary = GeneralizedLinearRegression(labelCol="units").fit(training_df).summary
    fit = regression.trend_inference(series).first()
    assert [fit.slope_se, fit.intercept_se] == pytest.approx(
        summary.coefficientStandardErrors
    )
    assert [fit.slope_p, fit.intercept_p] == pytest.approx(summary.pValues)


def test_statistics_are_null_for_perfect_fits_and_short_series(series_of):
    series = series_of(
        {"flat": [0.1] * 9, "line": np.arange(9) / 10, "one": [4], "two": [1, 3]}
    )
    assert collect_sorted_rows(
        regression.trend_inference(series), "ndc", "slope", "r2", "slope_p", "aic"
    ) == [
        ("flat", 0, None, None, None),
        ("line", pytest.approx(0.1), 1, None, None),
        ("one", None, None, None, None),
        ("two", 2, 1, None, None),
    ]
    assert set(
        collect_sorted_rows(regression.trend_diagnostics(series), "skew", "omnibus")
    ) == {(None, None)}


def test_residuals_and_diagnostics_match_numpy(series_of):
    years = np.arange(2001, 2013)
    values = np.random.default_rng(6).gamma(2, 50, 12)
    residuals = values - np.polyval(np.polyfit(years, values, 1), years)
    series = series_of({"a": values})
    assert dict(
        collect_sorted_rows(regression.predict_trend(series), "year", "residual")
    ) == pytest.approx(dict(zip(years, residuals)))
    diagnostics = regression.trend_diagnostics(series).first()
    assert diagnostics.skew == pytest.approx(
        np.mean((residuals / residuals.std()) ** 3)
    )
    assert diagnostics.kurtosis == pytest.approx(
        np.mean((residuals / residuals.std()) ** 4)
    )
    assert diagnostics.durbin_watson == pytest.approx(
        sum(np.diff(residuals) ** 2) / sum(residuals**2)
    )
    assert diagnostics.condition_number == pytest.approx(
        np.linalg.cond(np.vander(years, 2))
    )


def test_normality_statistics_on_shapiro_wilk_weights_dataset(spark):
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    z_scores = (weights - weights.mean()) / weights.std()
    moments = lit(11), lit(np.mean(z_scores**3)), lit(np.mean(z_scores**4))
    actual = (
        spark.range(1)
        .select(statistics.omnibus(*moments), statistics.jarque_bera(*moments))
        .first()
    )
    assert tuple(actual) == pytest.approx((13.034263, 6.982848))


def test_p_values_match_closed_forms_including_extreme_tails(table):
    cases = [(t, 1, 2 / math.pi * math.atan2(1, t)) for t in (0, 0.5, 1, 40, 1e12)]
    cases += [
        (-t, 2, 2 / (2 + t * t + t * math.sqrt(2 + t * t))) for t in (0, 1.4, 1.5, 1e9)
    ]
    cases += [
        (statistics.student_critical_value(dof, 0.95), dof, 0.05)
        for dof in (3, 9, 19, 150)
    ]
    df = table("t double, freedom int, expected double", cases)
    for row in df.withColumn(
        "p", statistics.student_p_value(df.t, df.freedom)
    ).collect():
        assert row.p == pytest.approx(row.expected, rel=1e-10, abs=0)


def test_critical_values_match_published_t_table():
    actual = [
        statistics.student_critical_value(dof, 0.95) for dof in (1, 2, 9, 19, 120)
    ]
    assert actual == pytest.approx([12.706, 4.303, 2.262, 2.093, 1.980], abs=5e-4)


def test_regression_on_exported_year_table_matches_direct_regression(
    spark, small_dir, tmp_path
):
    trend_year_columns(spark, small_dir, str(tmp_path))
    from_export_df = jobs.year_table_regression(
        spark, f"{tmp_path}/year_table/drug_class=opioid", [1998], 2018
    )
    direct_df = jobs.mean_trend_regression(spark, small_dir, ["opioid"], [1998], 2018)
    assert_same_rows(
        from_export_df.drop("table").toArrow(), direct_df.drop("drug_class").toArrow()
    )


def test_rejects_out_of_range_first_year(spark, small_dir):
    with pytest.raises(InvalidArgument):
        jobs.mean_trend_regression(spark, small_dir, first_years=[1980])


@pytest.mark.parametrize("length", [101, 103, 2_000])
def test_computes_confidence_intervals_for_long_series(series_of, length):
    values = np.random.default_rng(length).normal(size=length).tolist()
    fit = regression.trend_inference(series_of({"a": values})).first()
    critical_value = statistics.student_critical_value(length - 2, 0.95)
    assert (fit.slope_high - fit.slope) / fit.slope_se == pytest.approx(
        critical_value, rel=1e-9
    )


def test_turning_point_is_earliest_best_fitting_breakpoint(series_of):
    units_by_ndc = {
        "bent": [0, 2, 4, 6, 5, 4],
        "flat": [3] * 6,
        "line": [1, 2, 3, 4],
        "short": [1, 2],
    }
    assert collect_sorted_rows(
        regression.find_turning_points(series_of(units_by_ndc))
    ) == [
        pytest.approx(("bent", 2004, 2, -1, 1)),
        ("flat", None, None, None, None),
        pytest.approx(("line", 2002, 1, 1, 1)),
        ("short", None, None, None, None),
    ]
