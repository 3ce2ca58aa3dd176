"""Run the full study as a single resumable pipeline."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rxtrends.arguments import check_correlation, check_positive_int
from rxtrends.domain import (
    CLASS_GROUP_KEYS,
    NONOPIOID,
    OPIOID,
    NEGATIVE_CORR_THRESHOLD,
    TOP_K,
)
from rxtrends.operators import similarity
from rxtrends.operators.catalogs import filter_by_class
from rxtrends.operators.frames import union_sources
from rxtrends.operators.ranking import top_k
from rxtrends.operators.regression import trend_inference
from rxtrends.operators.series import unpivot_series
from rxtrends.operators.totals import annual_totals, national_trend, state_trend
from rxtrends.plans.inputs import load_class_reports
from rxtrends.plans.regression import compute_class_means
from rxtrends.plans.states import state_growth_ratio
from rxtrends.session import run_concurrently
from rxtrends.sources import folders
from rxtrends.sources.data_folder import resolve_input_path, record_skipped_lines

_INPUTS = ("utilization", "opioid_catalog", "product_catalog", "state_population")


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    below: float = NEGATIVE_CORR_THRESHOLD,
) -> DataFrame:
    """Write the study's trends, rankings, correlations and models, and return their row counts.

    Each result is a Parquet directory named after its job. Downstream jobs read the intermediate
    series in ``steps``. A result is recomputed unless it completed with the same input and settings.
    """
    check_positive_int("k", k)
    check_correlation("below", below)
    totals_df = annual_totals(*load_class_reports(spark, data_dir))
    growth_df = state_growth_ratio(spark, data_dir)
    input_paths = [resolve_input_path(spark, data_dir, name) for name in _INPUTS]
    version = "-" + folders.fingerprint(spark, input_paths, k, below)
    output_root = folders.prepare_output_dir(spark, output_dir)

    def materialize(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{output_root}/{name}"
        if not folders.is_done(spark, path, version):
            build().write.mode("overwrite").parquet(path)
            folders.mark_done(spark, path, version)
        return spark.read.parquet(path)

    def build_annual_totals() -> DataFrame:
        record_skipped_lines(spark, data_dir, output_root)
        return totals_df

    annual_df = materialize("steps/annual", build_annual_totals)
    national_df, state_df = run_concurrently(
        spark,
        partial(
            materialize, "steps/national_series", partial(national_trend, annual_df)
        ),
        partial(materialize, "steps/state_series", partial(state_trend, annual_df)),
    )
    jobs = _build_series_jobs(national_df, state_df, k, below) | {
        "state_growth_ratio": lambda: growth_df
    }
    results = run_concurrently(
        spark, *(partial(materialize, job, build) for job, build in jobs.items())
    )
    row_counts = (
        result_df.select(lit(job).alias("job"), count("*").alias("row_count"))
        for job, result_df in zip(jobs, results)
    )
    return union_sources(*row_counts)


def _build_series_jobs(
    national_df: DataFrame, state: DataFrame, k: int, below: float
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "opioid_national_trend": lambda: unpivot_series(
            filter_by_class(national_df, OPIOID)
        ),
        "opioid_state_trend": lambda: unpivot_series(filter_by_class(state, OPIOID)),
        "nonopioid_national_trend": lambda: unpivot_series(
            filter_by_class(national_df, NONOPIOID)
        ),
        "nonopioid_state_trend": lambda: unpivot_series(
            filter_by_class(state, NONOPIOID)
        ),
        "top_national_trends": lambda: unpivot_series(
            top_k(national_df, k, CLASS_GROUP_KEYS)
        ),
        "top_state_trends": lambda: unpivot_series(top_k(state, k, CLASS_GROUP_KEYS)),
        "state_similarity": lambda: similarity.state_similarity(state),
        "top_drug_similarity": lambda: similarity.top_similarity(national_df, k),
        "top_drug_state_similarity": lambda: similarity.top_similarity(state, k),
        "top_state_similarity": lambda: similarity.top_state_similarity(state, k),
        "opposing_opioids": lambda: similarity.opposing_drugs(
            filter_by_class(national_df, OPIOID), below
        ),
        "mean_trend_regression": lambda: trend_inference(
            compute_class_means(national_df)
        ),
    }
