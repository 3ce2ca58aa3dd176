"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle search.

Two fingerprints are within Hamming distance r if and only if some variant is within r/2 of both.
Each distinct fingerprint therefore emits its Hamming ball of radius r/2, and a shuffle on the
variants co-locates all near-duplicate pairs. Fingerprints are deduplicated first, so the number
sharing a variant is bounded by the ball size (65 for r = 2) and there are no hot keys.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    split,
    struct,
    to_json,
    xxhash64,
)

from rxtrends.arguments import check_between, check_positive_int
from rxtrends.llm.words import (
    WHITE_SPACE,
    chunks,
    lengths_to_parent_indices,
    split_words,
    to_bytes,
)
from rxtrends.operators.components import connected_components
from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.session import checkpoint, compute_num_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# A Hamming ball of radius 3 already contains 43,745 variants.
_MAX_SUPPORTED_DISTANCE = 6
_VARIANTS_PER_TASK = 2_000_000
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's min ID).

    Fingerprints within Hamming distance ``max_distance`` are connected, transitively. Null, empty
    and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved
    and other columns are dropped. ``component_id`` is null only if all IDs in the component are.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ID in each ``simhash_groups`` component, with all its columns.

    If several rows share that ID and text, only one is kept.
    """
    identity_stats = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("identity")
        .agg(
            F.max(col("identity") == col("leader")).alias("leads"),
            count("*").alias("rows"),
        )
    )
    duplicates = SkewAwareLookup(
        identity_stats.filter(~col("leads") | (col("rows") > 1)), ["identity"]
    )
    records = docs.select(struct("*").alias("record"), _row_identity())
    deduplicated = duplicates.join(records, "left_anti").select("record")
    duplicated_leaders = duplicates.table.filter("leads").select("identity")
    if not duplicated_leaders.isEmpty():
        leader_rows = SkewAwareLookup(duplicated_leaders, ["identity"]).join(records)
        unique_leaders = leader_rows.groupBy("identity").agg(
            min_by("record", to_json("record"))
        )
        deduplicated = deduplicated.union(unique_leaders.drop("identity"))
    return deduplicated.select("record.*")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    ``shingle_words`` words, or of all words if there are fewer, is joined with spaces and hashed
    with XXH64. A fingerprint bit is set if it is set in more than half of these hashes, counting
    duplicates.
    """
    check_positive_int("the words of a shingle", shingle_words)

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = np.zeros(len(texts), np.int64)
            for chunk in chunks(texts):
                fingerprints[chunk] = _compute_fingerprints(texts[chunk], shingle_words)
            yield pa.array(fingerprints)

    return simhash(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that connect near-duplicate fingerprints.

    The input fingerprints must be distinct. Those sharing a variant are connected to the one
    nearest to that variant, rather than pairwise. For an odd distance the radius is rounded up, and
    a final distance check removes the false positives.
    """
    check_between("the bit distance", max_distance, 0, _MAX_SUPPORTED_DISTANCE)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), num_flips)
    ]
    masks_csv = ",".join(map(str, np.array(flip_masks, np.uint64).view(np.int64)))
    flip_mask = col("flipped")
    variant = col("variant")
    anchor_mask = col("anchor.flipped")
    variants = fingerprints.select(
        "fingerprint",
        explode(split(lit(masks_csv), ",").cast("array<long>")).alias("flipped"),
    ).select(col("fingerprint").bitwiseXOR(flip_mask).alias("variant"), "flipped")
    num_partitions = compute_num_partitions(
        fingerprints.sparkSession,
        fingerprints.count() * len(flip_masks),
        _VARIANTS_PER_TASK,
    )
    nearest = F.min(struct(bit_count(flip_mask), flip_mask)).over(
        Window.partitionBy(variant)
    )
    endpoints = variant.bitwiseXOR(flip_mask), variant.bitwiseXOR(anchor_mask)
    return (
        variants.repartition(num_partitions, variant)
        .withColumn("anchor", nearest)
        .filter(flip_mask != anchor_mask)
        .select(greatest(*endpoints).alias("node"), least(*endpoints).alias("parent"))
        .distinct()
        .filter(bit_count(col("node").bitwiseXOR(col("parent"))) <= max_distance)
    )


def _row_identity() -> Column:
    """Build a composite key of ID and text hash, as IDs may repeat. Sorts by ID, nulls last."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64("text").alias("text")
    fields = doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), text_hash
    return struct(*fields).alias("identity")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``identity``, ``fingerprint`` and ``leader``.

    ``leader`` is the minimum identity in the row's connected component.
    """
    hashed_docs = checkpoint(
        docs.select(
            _row_identity(),
            fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    node_roots = components.select(
        explode(array("node", "parent")).alias("fingerprint"), "parent"
    )
    # Most documents are in singleton components, so exclude them from the lookup.
    non_singletons = checkpoint(
        fingerprints.join(node_roots.distinct(), "fingerprint", "left")
        .filter(col("parent").isNotNull() | (col("rows") > 1))
        .select("fingerprint", "first", coalesce("parent", "fingerprint").alias("root"))
    )
    leader_by_root = SkewAwareLookup(
        non_singletons.groupBy("root").agg(F.min("first").alias("leader")), ["root"]
    )
    leader_by_fingerprint = SkewAwareLookup(
        leader_by_root.join(non_singletons).select("fingerprint", "leader"),
        ["fingerprint"],
    )
    return leader_by_fingerprint.join(hashed_docs, "left").select(
        "identity.doc_id",
        "identity",
        "fingerprint",
        coalesce("leader", "identity").alias("leader"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    shingles, text_indices = _extract_shingles(texts, shingle_words)
    digests = map(xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(HASH_SEED))
    hash_bytes = (
        np.fromiter(digests, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)
    )
    # A histogram of byte values takes one eighth of the work of counting each bit separately.
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for values in hash_bytes.T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _extract_shingles(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return all shingles in ``texts`` and the index of the text each one came from."""
    words, offsets = split_words(*to_bytes(pc.ascii_lower(texts)), WHITE_SPACE)
    space = pa.scalar(b" ", pa.large_binary())
    word_counts = np.diff(offsets)
    text_indices = lengths_to_parent_indices(word_counts)
    num_windows = max(len(words) - size + 1, 0)
    windows = pc.binary_join_element_wise(
        *(words[i : i + num_windows] for i in range(size)), space
    )
    within_text = text_indices[:num_windows] == text_indices[size - 1 :]
    short_indices = np.flatnonzero((word_counts > 0) & (word_counts < size))
    short_shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words).take(short_indices), space
    )
    shingles = pa.concat_arrays([windows.filter(within_text), short_shingles])
    return shingles, np.concatenate(
        [text_indices[:num_windows][within_text], short_indices]
    )
