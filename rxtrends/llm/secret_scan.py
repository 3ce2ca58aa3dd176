"""Detect and redact credentials using regex patterns and a randomness score.

The scan is a single column expression over the full text, with no shuffle or Python UDF.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from rxtrends.functions.arrays import let
from rxtrends.llm.expressions import coalesce_to_empty, cumulative_fold
from rxtrends.llm.secret_models import RandomnessModel

SECRET_KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"
# Minimum log-likelihood ratio (random vs. identifier) for a token to be flagged as random.
MIN_LOG_RATIO = 10.0
# Per-character minimum, so that long tokens are not flagged on accumulated weak evidence.
MIN_LOG_RATIO_PER_CHAR = 0.4

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"
TOKEN_PATTERN = r"[\w+/=-]{20,}"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def scan_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add or replace ``spans``: the ``kind``, ``start`` and ``end`` of every secret in the text.

    Offsets are zero-based code point positions with exclusive ends. Each kind is matched
    independently, left to right and without overlap, so spans of different kinds may overlap.
    Spans are sorted by start, then in ``SECRET_KINDS`` order. Null and empty texts have no spans.
    All rows, including duplicates, and all other columns are preserved.
    """
    return docs.withColumn("spans", find_secret_spans(coalesce_to_empty("text"), model))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = MASK
) -> DataFrame:
    """Replace each span that ``scan_secrets`` finds in ``text`` with ``mask``.

    Overlapping or adjacent spans are merged into one mask. All rows and all other columns are
    preserved, and null text stays null.
    """
    text = col("text")
    redacted = let(
        find_secret_spans(coalesce_to_empty("text"), model),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(
            text
        ),
    )
    return docs.withColumn("text", redacted)


def find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return the spans described in ``scan_secrets`` for a non-null text column."""

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def is_random(token: Column) -> Column:
        threshold = greatest(lit(MIN_LOG_RATIO), length(token) * MIN_LOG_RATIO_PER_CHAR)
        return model.score(token) >= threshold

    spans = concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_PATTERN),
        _find_match_spans(text, "random", TOKEN_PATTERN, is_random),
    )
    return transform(
        sort_array(spans),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return the spans of the regex matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are computed as a cumulative sum of gap and match
    lengths.
    """

    def build_spans(matches: Column, is_valid: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = F.slice(
            cumulative_fold(lengths, lit(0), lambda acc, x: acc + x), 2, size(matches)
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("order"),
                end.alias("end"),
                lit(kind).alias("kind"),
            ),
        )
        valid_spans = F.filter(spans, lambda _, i: is_valid[i])
        return when(array_contains(is_valid, True), valid_spans).otherwise(array())

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: let(
            transform(matches, predicate),
            lambda is_valid: build_spans(matches, is_valid),
        ),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace sorted spans with ``mask``. Slices UTF-32 bytes for constant-time offset lookup."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            raw_bytes = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), raw_bytes), "UTF-32")

        segments = transform(
            spans,
            lambda span, i: when(
                (i == 0) | (span["start"] > max_ends[i]),
                concat(slice_text(max_ends[i], span["start"]), lit(mask)),
            ),
        )
        return concat(
            array_join(segments, ""), slice_text(element_at(max_ends, -1), length(text))
        )

    running_max = let(
        spans["end"], lambda ends: cumulative_fold(ends, lit(0), greatest)
    )
    encoded_text = encode(make_valid_utf8(text), "UTF-32")
    return let(
        encoded_text,
        lambda utf32: let(
            running_max, lambda max_ends: build_masked_text(utf32, max_ends)
        ),
    )
