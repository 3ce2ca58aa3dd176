"""Sample a corpus to target mixture weights by allocating a token budget hierarchically.

Uses only DataFrame operations. The texts are scanned twice and are never shuffled as long as the
leaf table can be broadcast. Planning needs only each document's path, hash and token count.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rxtrends.arguments import InvalidArgument, check_between, check_positive_int
from rxtrends.llm.expressions import coalesce_to_empty
from rxtrends.llm.rows import SEED
from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.session import checkpoint

_ADDED_COLUMNS = ("tokens", "epoch")


class MixtureLevel(NamedTuple):
    """One level of the mixture tree, such as domain, language or source.

    ``node`` is a document's value at this level, and ``weights`` maps each value to its weight
    relative to its siblings. Null and unlisted values each form a node with weight ``other``.
    """

    node: Column
    weights: Mapping[str, float] = {}
    other: float = 1.0


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    tokens: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample documents to a budget of ``budget_share`` times the corpus token count.

    Each leaf gets a quota from ``allocate_quotas`` and is read in epochs, each with its own seeded
    order. A document is selected if it starts within the quota, so a leaf exceeds its quota by less
    than one document. Selected rows keep their columns, with ``tokens`` and ``epoch`` added or
    overwritten.

    ``tokens`` defaults to the word count plus an end-of-document token. Every document counts as at
    least one token, even if its text is null or empty. Rows with the same id and text tie in the
    order: all count toward the quota, and they are selected or dropped together. An empty corpus
    yields an empty result.
    """
    check_between("the budget", budget_share, 0, 1e6)
    if tokens is None:
        tokens = regexp_count(coalesce_to_empty("text"), lit(r"\S+")) + 1
    # Temporarily alias the input columns by position to avoid column name collisions.
    alias_to_name = {f"column_{i}": name for i, name in enumerate(docs.columns)}
    annotated_df = docs.select(
        "*",
        array(*(level.node.cast("string") for level in levels)),
        xxhash64(lit(seed), "doc_id", "text"),
        greatest(tokens.cast("long"), lit(1)),
    ).toDF(*alias_to_name, "path", "key", "tokens")
    doc_sizes = checkpoint(annotated_df.drop(*alias_to_name))
    leaves = checkpoint(
        doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), count("*").alias("docs")
        )
    )
    budget = round(budget_share * (leaves.agg(F.sum("supply")).first()[0] or 0))
    plans = allocate_quotas(leaves, levels, budget, max_epochs).select(
        "path",
        expr("quota div supply").cast("int").alias("epochs"),
        (col("quota") % col("supply")).alias("rest"),
        ceil(log2("docs") / 2).cast("int").alias("range_bits"),
    )
    plans = SkewAwareLookup(plans, ["path"])
    cutoffs = SkewAwareLookup(
        plans.table.join(
            _compute_sampling_cutoffs(plans.join(doc_sizes)), "path", "left"
        ),
        ["path"],
    )
    num_copies = col("epochs") + when(_sampling_key() <= col("last_draw"), 1).otherwise(
        0
    )
    epoch = explode(when(num_copies > 0, sequence(lit(0), num_copies - 1))).alias(
        "epoch"
    )
    passthrough_cols = (
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in _ADDED_COLUMNS
    )
    return cutoffs.join(annotated_df).select(*passthrough_cols, "tokens", epoch)


def allocate_quotas(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    """Add a token ``quota`` to each leaf, given its ``path`` and available tokens (``supply``).

    Each node splits its quota among its children by weight, capping each at ``max_epochs`` times
    its subtree's supply. Any excess is redistributed to siblings, and moves up to the parent's
    siblings only when all of them are at capacity. Nodes with weight 0 get no quota. The quotas sum
    to the budget or the total capacity, whichever is smaller.
    """
    check_positive_int("the number of levels", len(levels))
    check_positive_int("the number of epochs", max_epochs)
    if not all(
        0 <= w < math.inf
        for level in levels
        for w in [level.other, *level.weights.values()]
    ):
        raise InvalidArgument("weights must be finite and not negative")
    weights = [
        _get_weight(level, col("path")[depth]) for depth, level in enumerate(levels)
    ]
    eligible_leaves = leaves.filter(reduce(and_, (weight > 0 for weight in weights)))
    quotas = None
    for depth, weight in enumerate(weights):
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg((F.sum("supply") * max_epochs).alias("capacity"))
            .withColumns({"weight": weight, "parent": F.slice("path", 1, depth)})
        )
        if quotas is None:
            quotas = _split_parent_quota(nodes.withColumn("budget", lit(budget)))
        else:
            quotas = _split_parent_quota(
                nodes.join(quotas.toDF("parent", "budget"), "parent")
            )
    return leaves.join(quotas, "path", "left").fillna(0, ["quota"])


def _get_weight(level: MixtureLevel, value: Column) -> Column:
    cases = (
        when(value == name, float(weight)) for name, weight in level.weights.items()
    )
    return coalesce(*cases, lit(float(level.other)))


def _split_parent_quota(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children using weighted water-filling.

    Each child gets min(capacity, weight * level) for a common level. With siblings sorted by
    capacity / weight, each one gives a candidate level by assuming that all earlier siblings are
    saturated and the rest share the remaining budget. A wrong assumption underestimates the level,
    so the maximum candidate is the correct one.
    """
    capacity = col("capacity")
    weight = col("weight")
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(capacity / weight, "path")
    desc_window = parent_window.orderBy((capacity / weight).desc(), desc("path"))
    remaining = col("budget") - F.sum(capacity).over(asc_window) + capacity
    # Round the running total rather than each share to preserve the sum.
    quota = col("reached") - lag("reached", 1, 0).over(asc_window)
    return (
        nodes.withColumn("guess", remaining / F.sum(weight).over(desc_window))
        .withColumn(
            "share", least(capacity, weight * F.max("guess").over(parent_window))
        )
        .withColumn("reached", F.round(F.sum("share").over(asc_window)).cast("long"))
        .select("path", least(quota, capacity).alias("quota"))
    )


def _sampling_key() -> Column:
    """Return a document's pseudorandom sort key for its leaf's final, partial epoch."""
    return shiftrightunsigned(xxhash64("key", "epochs"), 1)


def _compute_sampling_cutoffs(planned_df: DataFrame) -> DataFrame:
    """Return ``last_draw``, the largest sampling key selected in each leaf's partial epoch.

    A single leaf may hold a third of the corpus, so a full sort is avoided. Its n keys are bucketed
    into about sqrt(n) ranges, and only the range where the quota runs out is sorted by key.
    """
    keyed_df = planned_df.filter(col("rest") > 0).withColumn("draw", _sampling_key())
    keyed_df = keyed_df.withColumn("range", expr("shiftright(draw, 63 - range_bits)"))

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy(order_col)
        ) - col("tokens")
        return (
            df.groupBy("path", "rest", order_col)
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("rest", col("rest") - preceding_tokens)
            .filter(col("rest").between(1, col("tokens")))
            .select("path", order_col, "rest")
        )

    cutoff_ranges = SkewAwareLookup(find_cutoff(keyed_df, "range"), ["path", "range"])
    cutoffs = find_cutoff(cutoff_ranges.join(keyed_df.drop("rest")), "draw")
    return cutoffs.select("path", col("draw").alias("last_draw"))
