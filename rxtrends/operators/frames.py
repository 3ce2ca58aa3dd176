"""General-purpose DataFrame helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    After ``withColumns``, Catalyst inlines an expression into every filter and array lambda that
    uses it. It does not inline across a generator, so the columns go through a one-row generator.
    """
    return explode_variants(
        rows.withColumns(columns), {name: col(name) for name in columns}
    )


def explode_variants(rows: DataFrame, *variants: dict[str, Column]) -> DataFrame:
    """Repeat each row once per variant, adding or replacing the variant's columns."""
    structs = [
        struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return rows.select(*columns_except(rows, *variants[0]), inline(array(*structs)))


def columns_except(rows: DataFrame, *excluded: str) -> list[str]:
    return [name for name in rows.columns if name not in excluded]


def add_prefix(rows: DataFrame, prefix: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name except those in ``exclude``."""
    return rows.toDF(
        *(name if name in exclude else prefix + name for name in rows.columns)
    )


def union_sources(*sources: DataFrame, fill: bool = False) -> DataFrame:
    """Union sources by column name, keeping duplicates. With ``fill``, missing columns are null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), sources
    )
