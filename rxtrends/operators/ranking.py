"""Deterministic top-K rankings, independent of partitioning and summation order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from rxtrends.arguments import check_positive_int
from rxtrends.domain import TOP_K, UNIT_DECIMALS
from rxtrends.operators.series import get_series_keys, add_series_total
from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.session import checkpoint

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Each input partition is limited to ``k`` rows per group before a group is shuffled to one task.
    Spark does this automatically up to a configured ``k``; above that it is done explicitly here.
    """
    check_positive_int("k", k)

    def limit_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return df.withColumn("rank", rank).filter(col("rank") <= k)

    if k > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        with_partition_id = rows.withColumn("part", spark_partition_id())
        rows = limit_per_group(with_partition_id, *by, "part").drop("part", "rank")
    return limit_per_group(rows, *by)


def top_k_per_group(
    rows: DataFrame,
    by: Sequence[str],
    measure: str,
    tiebreakers: Sequence[str],
    k: int = TOP_K,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``measure``, then ``tiebreakers``, all descending."""
    return first_per_group(rows, by, descending_order(measure, tiebreakers), k)


def descending_order(measure: str, tiebreakers: Sequence[str]) -> list[Column]:
    return [F.round(measure, UNIT_DECIMALS).desc(), *map(desc, tiebreakers)]


def with_position(rows: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Add a 1-based ``position`` per group, ordered by key, without forcing a group into one task."""
    partitioned = rows.repartitionByRange(*by, key).sortWithinPartitions(*by, key)
    id_cols = {"range": spark_partition_id(), "position": monotonically_increasing_id()}
    partitioned = checkpoint(partitioned.withColumns(id_cols))
    rows_before = F.sum(count("*")).over(
        Window.partitionBy(*by).orderBy("range")
    ) - count("*")
    offsets = partitioned.groupBy(*by, "range").agg(
        (rows_before + 1 - F.min("position")).alias("shift")
    )
    position = (col("position") + col("shift")).cast("int").alias("position")
    return (
        SkewAwareLookup(offsets, [*by, "range"])
        .join(partitioned)
        .select(*rows.columns, position)
    )


def top_k(series: DataFrame, k: int = TOP_K, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` full series with the largest ``total`` in each group, with their ``rank``."""
    tiebreakers = [key for key in get_series_keys(series) if key not in by]
    top_series = top_k_per_group(add_series_total(series), by, "total", tiebreakers, k)
    return top_series.select(
        *get_series_keys(series), "rank", "total", "start_year", "units"
    )


def sort_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows lexicographically by their keys, across all partitions."""
    return rows.orderBy(*keys)


def top_k_with_previous_rank(
    totals: DataFrame, by: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` drugs per group and year, with their prior-year rank among all drugs.

    No group is fully ranked. A top drug's previous rank is the number of drugs that ranked at least
    as high, which is counted map-side.
    """
    period_keys = [*by, "year"]
    totals = checkpoint(totals.select(*period_keys, "ndc", "units"))
    top_drugs = checkpoint(top_k_per_group(totals, period_keys, "units", ["ndc"], k))
    sort_key = struct(F.round("units", UNIT_DECIMALS).alias("units"), "ndc").alias(
        "standing"
    )
    previous_year = totals.select(*by, (col("year") + 1).alias("year"), "ndc", sort_key)
    top_sort_keys = (
        previous_year.join(top_drugs, [*period_keys, "ndc"], "left_semi")
        .groupBy(*period_keys)
        .agg(collect_list("standing").alias("marks"))
    )
    previous_ranks = (
        SkewAwareLookup(top_sort_keys, period_keys)
        .join(previous_year)
        .withColumn("mark", explode("marks"))
        .filter(col("standing") >= col("mark"))
        .groupBy(*period_keys, col("mark.ndc").alias("ndc"))
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_drugs.join(previous_ranks, [*period_keys, "ndc"], "left").select(
        *period_keys, "rank", "ndc", "units", "previous_rank"
    )
