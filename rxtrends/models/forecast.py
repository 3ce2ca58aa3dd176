"""A single model across all drugs that forecasts state-level utilization from previous years.

It is a ridge regression of the change in log units on the recent history of the state series and of
the drug's national series, which signals a market withdrawal earlier than a single state does.
"""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    avg,
    col,
    count,
    expm1,
    get,
    greatest,
    lit,
    log1p,
    posexplode,
    size,
    sqrt,
    transform,
    when,
)

from rxtrends.domain import FIRST_YEAR, EPSILON
from rxtrends.operators.catalogs import DRUG_KEY
from rxtrends.operators.frames import compute_once
from rxtrends.operators.series import (
    pack_series,
    get_series_keys,
    slice_years,
    unpivot_series,
)
from rxtrends.session import checkpoint

HISTORY_YEARS = 3
_REG_PARAM = 0.1


class ForecastResult(NamedTuple):
    """Series with ``previous``, ``actual`` and ``forecast``; no model without training data."""

    rows: DataFrame
    model: LinearRegressionModel | None


def forecast_year(state_series: DataFrame, year: int) -> ForecastResult:
    """Forecast ``year`` for series active in the previous year, training only on earlier years."""
    examples = checkpoint(
        _build_examples(slice_years(checkpoint(state_series), FIRST_YEAR, year))
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    train_df = examples.filter(col("year") < year)
    target_df = examples.filter(col("year") == year)
    if train_df.isEmpty():
        model = None
        predicted = target_df.withColumn("prediction", lit(0.0))
    else:
        log_change = _log_units(col("actual")) - _log_units(col("previous"))
        labeled = train_df.withColumn("label", log_change)
        model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(labeled)
        predicted = model.transform(target_df)
    forecast = greatest(
        expm1(_log_units(col("previous")) + col("prediction")), lit(0.0)
    )
    columns = [
        *get_series_keys(state_series),
        "previous",
        "actual",
        forecast.alias("forecast"),
    ]
    return ForecastResult(predicted.select(*columns), model)


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the root mean squared log error of the model and of a previous-year baseline."""

    def rmsle(estimate_col: str) -> Column:
        return sqrt(
            avg((_log_units(col(estimate_col)) - _log_units(col("actual"))) ** 2)
        )

    return forecasts.agg(
        count("*").alias("series"),
        rmsle("forecast").alias("model_error"),
        rmsle("previous").alias("naive_error"),
    )


def _build_examples(series: DataFrame) -> DataFrame:
    """Build one example for each series and each year that follows a year with positive units."""
    national = pack_series(unpivot_series(series).filter(col("units") > 0), DRUG_KEY)
    national = national.select(
        *DRUG_KEY, transform("units", _log_units).alias("national")
    )
    offset = col("offset")
    return (
        compute_once(
            series.join(national, list(DRUG_KEY)), own=transform("units", _log_units)
        )
        .select("*", posexplode("units").alias("offset", "actual"))
        .withColumn("previous", get("units", offset - 1))
        .filter((offset >= HISTORY_YEARS) & (col("previous") > EPSILON))
        .select(
            *get_series_keys(series),
            (col("start_year") + offset).alias("year"),
            "previous",
            "actual",
            array(
                *_build_history_features("own", offset),
                *_build_history_features("national", offset),
            ).alias("features"),
        )
    )


def _build_history_features(log_units_col: str, offset: Column) -> list[Column]:
    """Build level, drop-from-peak, age and growth features from the log units before ``offset``."""
    history = F.slice(log_units_col, 1, offset)
    latest, *earlier = (
        get(log_units_col, offset - lag) for lag in range(1, HISTORY_YEARS + 1)
    )
    return [
        latest,
        array_max(history) - latest,
        log1p(size(array_remove(history, 0.0))),
        *((value > 0).cast("double") for value in earlier),
        *(when(value > 0, latest - value).otherwise(0.0) for value in earlier),
    ]


def _log_units(units: Column) -> Column:
    return log1p(greatest(units, lit(0.0)))
