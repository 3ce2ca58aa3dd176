"""Assignment of reports to drug classes by joining them to each class's drug list.

Opioids are joined on a report's full NDC and non-opioids on its three NDC segments. The two keys
can disagree, and a combination drug belongs to both classes.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    trim,
    when,
    xxhash64,
)

from rxtrends.domain import DRUG_CLASSES, OPIOID
from rxtrends.functions import drug_codes
from rxtrends.functions.drug_codes import PADDED
from rxtrends.functions.text import ascii_lower, is_finite
from rxtrends.operators.frames import explode_variants, union_sources
from rxtrends.operators.skew import SkewAwareLookup

DRUG_KEY = ("drug_class", "ndc")

# Broadcast join threshold: this many keys produce a hash table of about 150 MB.
BROADCAST_ENTRIES = 1_000_000
# Cap the Bloom filter used for larger catalogs at the same memory footprint.
_MOST_WORDS = 3_000_000
_KEYS_PER_WORD = 4


def build_catalog_entries(
    lists: Mapping[str, DataFrame], key_rule: str = PADDED
) -> DataFrame:
    """Union the per-class drug lists as ``drug_class, ndc, substance``, dropping null keys."""
    entries = (
        _build_class_entries(drug_class, listed, key_rule)
        for drug_class, listed in lists.items()
    )
    return union_sources(*entries).filter(col("ndc").isNotNull())


def build_catalog_keys(entries: DataFrame) -> DataFrame:
    """Return the distinct drugs in each class, with the number of catalog entries for each."""
    return entries.groupBy(*DRUG_KEY).agg(count("*").alias("entries"))


def with_class_keys(
    reports: DataFrame, classes: Sequence[str] = DRUG_CLASSES, key_rule: str = PADDED
) -> DataFrame:
    """Explode each report into one row per class, with that class's join key as ``ndc``.

    This lets a single scan serve all classes. The catalog join later drops unmatched rows,
    including all those with malformed codes.
    """
    variants = [
        {"drug_class": lit(drug_class), "ndc": _report_join_key(drug_class, key_rule)}
        for drug_class in classes
    ]
    return explode_variants(reports, *variants)


def filter_by_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose class and drug are in the catalog. Duplicate entries cause no fan-out.

    The catalog grows with the data, so it is counted first and broadcast only if it is small.
    """
    num_entries = catalog.count()
    if num_entries <= BROADCAST_ENTRIES:
        return _semi_join(df, broadcast(catalog))
    candidates = _apply_bloom_filter(df, catalog, num_entries)
    lookup = SkewAwareLookup(build_catalog_keys(catalog), DRUG_KEY)
    return lookup.join(candidates, "left_semi").select(*df.columns)


def aggregate_catalog_matches(
    reports: DataFrame, catalog: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(filter_by_catalog(...))``; the grouping keys must include class and drug.

    Large catalogs are joined after the aggregation, which shrinks the data and removes hot keys.
    Supports streaming DataFrames.
    """
    num_entries = catalog.count()
    if num_entries <= BROADCAST_ENTRIES:
        return aggregate(_semi_join(reports, broadcast(catalog)))
    candidates = _apply_bloom_filter(reports, catalog, num_entries)
    return _semi_join(aggregate(candidates), build_catalog_keys(catalog).hint("merge"))


def filter_by_class(df: DataFrame, drug_class: str) -> DataFrame:
    """Filter to one drug class and drop the ``drug_class`` column."""
    return df.filter(col("drug_class") == drug_class).drop("drug_class")


def get_mme_per_unit(opioids: DataFrame) -> DataFrame:
    """Return each opioid's morphine milligram equivalents per unit, the maximum of its entries."""
    dose = col("strength_per_unit") * col("mme_factor")
    return (
        opioids.filter(is_finite(dose))
        .groupBy(drug_codes.ndc_from_listed_code(col("ndc")).alias("ndc"))
        .agg(F.max(dose).alias("dose"))
    )


def _semi_join(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return df.join(catalog.select(*DRUG_KEY), list(DRUG_KEY), "left_semi").select(
        *df.columns
    )


def _apply_bloom_filter(
    df: DataFrame, catalog: DataFrame, num_entries: int
) -> DataFrame:
    """Drop most unmatched rows before a shuffle, using a Bloom filter (no false negatives).

    Each key sets three bits in one 64-bit word. The word count is capped so that the filter can
    always be broadcast; a very large catalog only raises the false positive rate.
    """
    key_hash = xxhash64(*DRUG_KEY)
    word_idx = pmod(
        shiftright(key_hash, 18), min(num_entries // _KEYS_PER_WORD + 1, _MOST_WORDS)
    )
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
    )
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), bit_masks)
    bloom_filter = catalog.groupBy(word_idx.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (word_idx == col("word")) & (col("bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _report_join_key(drug_class: str, key_rule: str) -> Column:
    if drug_class == OPIOID:
        return drug_codes.ndc_from_code(col("ndc"), key_rule, check_digits=False)
    return drug_codes.ndc_from_segments(
        drug_codes.get_segment_columns(), key_rule, check_digits=False
    )


def _build_class_entries(
    drug_class: str, listed: DataFrame, key_rule: str
) -> DataFrame:
    if drug_class == OPIOID:
        ndc = drug_codes.ndc_from_listed_code(col("ndc"), key_rule)
        name = trim("drug")
    else:
        ndc = drug_codes.ndc_from_package_code(col("ndc_package_code"), key_rule)
        name = trim("list_name")
    substance = when(name != "", ascii_lower(name)).otherwise("unknown")
    return listed.select(
        lit(drug_class).alias("drug_class"),
        ndc.alias("ndc"),
        substance.alias("substance"),
    )
