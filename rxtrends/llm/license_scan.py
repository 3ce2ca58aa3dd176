"""Rule-based license detection using sentence matching.

Based on German et al., "A Sentence-Matching Method for Automatic License Identification of Source
Code Files" (2010). License-related sentences are normalized and mapped to ids, and the id sequence
is matched against ordered rules. The scan runs as a single projection in the JVM.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from rxtrends.functions.arrays import let
from rxtrends.llm.expressions import coalesce_to_empty
from rxtrends.llm.license_rules import (
    CATEGORIES,
    NORMALIZATION_RULES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

UNKNOWN = "unknown"

# A sentence ends at terminal punctuation (except in "v. 2.0") or at a line with no alphanumerics.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)[\"')]*\s|\n[^\p{L}\p{N}\n]*\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan each full text and add ``sentence_ids``, ``licenses`` and ``license_category``.

    ``sentence_ids`` lists the license-related sentences in order, using ``unknown`` for those that
    match no pattern. Unrelated sentences are skipped, whereas an unknown one breaks a rule match.
    ``licenses`` holds the distinct licenses in order of appearance, and ``license_category`` is the
    most restrictive of their categories.

    Null, empty and other texts with no license-related sentences get two empty arrays and a null
    category. All rows are preserved, including duplicates, and existing columns with these names
    are overwritten.
    """
    matches = col("licenses")
    return (
        docs.withColumn(
            "sentence_ids",
            identify_sentences(coalesce_to_empty("text"), sentence_patterns),
        )
        .withColumn("licenses", _apply_rules(col("sentence_ids"), rules))
        .withColumns(
            {
                "licenses": array_distinct(matches["license"]),
                "license_category": array_max(matches)["category"],
            }
        )
    )


def identify_sentences(
    text: Column, sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS
) -> Column:
    """Return the ids of a text's license-related sentences. One sentence may yield several ids."""
    pattern_ids = array(*map(lit, sentence_patterns))

    def match_sentence(sentence: Column) -> Column:
        positions = array(
            *(
                regexp_instr(sentence, lit(rf"\b{pattern}\b"))
                for pattern in sentence_patterns.values()
            )
        )
        candidates = zip_with(
            positions,
            pattern_ids,
            lambda pos, pattern_id: struct(pos.alias("at"), pattern_id.alias("id")),
        )
        matched_ids = sort_array(
            F.filter(candidates, lambda candidate: candidate["at"] > 0)
        )["id"]
        return let(
            matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN]))
        )

    def scan_text(lowered: Column) -> Column:
        license_sentences = F.filter(
            split(lowered, _SENTENCE_END_PATTERN), _has_keyword
        )
        ids = flatten(
            transform(transform(license_sentences, _normalise), match_sentence)
        )
        return when(_has_keyword(lowered), ids).otherwise(array())

    return let(lower(text), scan_text)


def _has_keyword(lowered: Column) -> Column:
    """Check whether the text contains any license keyword.

    Phrases may span line breaks and comment markers. A substring check on the longest word runs
    before the regex as a prefilter.
    """

    def matches_keyword(keyword: str) -> Column:
        words = keyword.split()
        return lowered.contains(max(words, key=len)) & lowered.rlike(r"\W+".join(words))

    return reduce(or_, map(matches_keyword, KEYWORDS))


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in NORMALIZATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _apply_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the non-overlapping rule matches, scanning the sentence ids from left to right."""
    patterns = ["".join(map(_sentence_pattern, rule.sentences)) for rule in rules]
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    notices = regexp_extract_all(sequence, lit("|".join(patterns)), 0)

    def rule_to_struct(rule: Rule) -> Column:
        return struct(
            lit(CATEGORIES.index(rule.category)).alias("strictness"),
            lit(rule.category).alias("category"),
            lit(rule.license).alias("license"),
        )

    def match_first_rule(notice: Column) -> Column:
        conditions = (notice.rlike(f"^{pattern}$") for pattern in patterns)
        return coalesce(
            *(
                when(condition, rule_to_struct(rule))
                for condition, rule in zip(conditions, rules)
            )
        )

    return transform(notices, match_first_rule)


def _sentence_pattern(entry: str) -> str:
    sequence = "".join(
        f"<{re.escape(name)}>" for name in entry.removesuffix("?").split()
    )
    return f"(?:{sequence})?" if entry.endswith("?") else sequence
