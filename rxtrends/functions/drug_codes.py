"""Join keys for National Drug Codes (NDC), which each source formats differently.

A full code has labeler, product and package segments of 5, 4 and 2 digits. The key rule determines
how codes are normalized:

``padded``
    Both sides are zero-padded to the full 11 digits; a malformed code yields a null key.
``legacy``
    Leading zeros are stripped from report codes but kept in drug lists. This misses listed drugs
    with a leading zero in a segment and can cause key collisions between drugs. It exists to
    reproduce legacy results.
``legacy_hyphens``
    Like ``legacy``, with hyphens kept between the segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    split,
    translate,
    when,
)

from rxtrends.functions.text import is_full_match

PADDED = "padded"
LEGACY = "legacy"
LEGACY_HYPHENS = "legacy_hyphens"
KEY_RULES = (PADDED, LEGACY, LEGACY_HYPHENS)

SEGMENT_COLUMNS = ("labeler_code", "product_code", "package_size")
_SEGMENT_WIDTHS = (5, 4, 2)


def ndc_from_code(
    code: Column, key_rule: str = PADDED, check_digits: bool = True
) -> Column:
    """Build the join key from a report's unsegmented code.

    ``check_digits`` is the expensive step and can be disabled if the key is only used for drug list
    lookups, since a key containing non-digits never matches a listed key.
    """
    if key_rule != PADDED:
        return _strip_leading_zeros(code)
    return _concat_padded([code], [sum(_SEGMENT_WIDTHS)], check_digits)


def ndc_from_segments(
    segments: list[Column], key_rule: str = PADDED, check_digits: bool = True
) -> Column:
    """Build the join key from a report's labeler, product and package segments.

    Return null if any segment is null.
    """
    if key_rule == PADDED:
        return _concat_padded(segments, _SEGMENT_WIDTHS, check_digits)
    labeler, product, package = map(_strip_leading_zeros, segments)
    separator = lit("-" if key_rule == LEGACY_HYPHENS else "")
    return concat(labeler, separator, product, separator, package)


def ndc_from_listed_code(code: Column, key_rule: str = PADDED) -> Column:
    """Build the join key from an unsegmented code in the opioid list."""
    return ndc_from_code(code) if key_rule == PADDED else code


def ndc_from_package_code(code: Column, key_rule: str = PADDED) -> Column:
    """Build the join key from a hyphenated code in a product list."""
    if key_rule != PADDED:
        return translate(code, '"' if key_rule == LEGACY_HYPHENS else '"-', "")
    is_valid = is_full_match(
        code, "-".join(f"[0-9]{{1,{width}}}" for width in _SEGMENT_WIDTHS)
    )
    segments = split(code, "-")
    padded = (
        lpad(get(segments, i), width, "0") for i, width in enumerate(_SEGMENT_WIDTHS)
    )
    return when(is_valid, concat(*padded))


def split_ndc(ndc: Column) -> list[Column]:
    """Split an 11-digit code into its labeler, product and package segments."""
    return [ndc.substr(1, 5), ndc.substr(6, 4), ndc.substr(10, 2)]


def get_segment_columns() -> list[Column]:
    """Return the NDC segment columns of a raw report."""
    return [col(name) for name in SEGMENT_COLUMNS]


def _concat_padded(
    parts: list[Column], widths: Sequence[int], check_digits: bool
) -> Column:
    code = concat(*map(_pad, parts, widths))
    return when(~concat(*parts).rlike(r"\D"), code) if check_digits else code


def _pad(part: Column, width: int) -> Column:
    """Left-pad with zeros. Return null if ``part`` is empty or ``lpad`` would truncate it."""
    length = octet_length(part)
    return when(length == width, part).when(
        length.between(1, width), lpad(part, width, "0")
    )


def _strip_leading_zeros(text: Column) -> Column:
    """Remove leading zeros, always keeping the last character."""
    return regexp_replace(text, r"\A0+(?!\z)", "")
