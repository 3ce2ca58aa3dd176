"""Character-level Markov chains that distinguish random strings from ordinary identifiers."""

import math
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    col,
    concat,
    concat_ws,
    date_add,
    explode,
    initcap,
    instr,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    right,
    sha2,
    size,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from rxtrends.arguments import check_positive_int
from rxtrends.functions.arrays import let
from rxtrends.llm.rows import SEED, bounded_sample

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
SAMPLE_DOCS = 400
SAMPLE_STRINGS = 2_000

# Common identifier words, so that code is not flagged as random when the corpus is only prose.
CODE_WORDS = """
    abstract access account adapter address application array async attribute authentication base
    buffer builder cache callback channel check class client column command component config
    connection content context controller count create current data database default delete
    description directory document element enable error event exception execute factory field file
    filter format function get group handler header http image implementation index input instance
    interface internal item java json key layout length library list listener load local manager
    maximum message method minimum model module name network node number object offset option output
    package parameter parser path policy process property provider public query queue read record
    request resource response result runtime schema security server service session set size source
    status storage stream string system table target template test thread timeout type update user
    util validate value version view window worker write
""".split()

# Additive smoothing, so that unseen transitions have a small but non-zero probability.
_SMOOTHING = 0.5


class RandomnessModel(NamedTuple):
    """Transition log ratios, log P(random) - log P(ordinary), for each bigram of ``ALPHABET``."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token over ``ALPHABET``. Positive favors random."""
        lookup = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _bigram_indices(token), lit(0.0), lambda acc, bigram: acc + lookup[bigram]
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model from bigram counts of the ``value`` strings, labeled by ``is_random``.

    Characters outside the alphabet act as separators, and rows containing a null are ignored. All
    ratios are 0 unless both labels are present. Only the bigram counts for the two labels are
    collected to the driver.
    """
    segments = regexp_extract_all("value", lit(f"[{ALPHABET}]+"), 0)
    count_rows = (
        samples.filter(col("is_random").isNotNull())
        .select("is_random", explode(segments).alias("run"))
        .select("is_random", explode(_bigram_indices(col("run"))).alias("step"))
        .groupBy("is_random", "step")
        .count()
        .collect()
    )
    alphabet_size = len(ALPHABET)
    bigram_counts = Counter()
    prefix_counts = Counter()
    if len({row.is_random for row in count_rows}) < 2:
        return RandomnessModel((0.0,) * alphabet_size**2)
    for is_random, bigram, count in count_rows:
        bigram_counts[is_random, bigram] = count
        prefix_counts[is_random, bigram // alphabet_size] += count

    def transition_prob(is_random: bool, bigram: int) -> float:
        total = (
            prefix_counts[is_random, bigram // alphabet_size]
            + _SMOOTHING * alphabet_size
        )
        return (bigram_counts[is_random, bigram] + _SMOOTHING) / total

    ratios = (
        transition_prob(True, i) / transition_prob(False, i)
        for i in range(alphabet_size**2)
    )
    return RandomnessModel(tuple(round(math.log(ratio), 3) for ratio in ratios))


def generate_training_samples(
    docs: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    num_strings: int = SAMPLE_STRINGS,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic ``value`` and ``is_random`` samples for when no labeled data exists.

    Random samples are ``num_strings`` seeded hashes in each common key encoding. Ordinary samples
    are identifiers in common naming styles, built from ``num_strings`` combinations of
    ``CODE_WORDS`` and from the words of at most ``sample_docs`` documents, so that long words from
    the corpus are not flagged as random.
    """
    check_positive_int("the documents of the sample", sample_docs)
    check_positive_int("the strings of the sample", num_strings)
    seeds = docs.sparkSession.range(num_strings).select(
        xxhash64(lit(seed), "id").alias("draw")
    )
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    word_indices = (
        pmod(F.hash("draw", lit(i)), lit(len(CODE_WORDS))) for i in range(3)
    )
    code_phrases = seeds.select(
        concat_ws(" ", *(vocabulary[index] for index in word_indices))
    )
    texts = bounded_sample(
        docs.select("doc_id", "text"), "doc_id", sample_docs, docs.count(), seed
    )
    trigram_pattern = lit(r"(?<![a-z])[a-z]++ [a-z]++ [a-z]++")
    corpus_phrases = texts.select(
        explode(regexp_extract_all("text", trigram_pattern, 0))
    )
    phrases = code_phrases.union(corpus_phrases).toDF("phrase").distinct()
    ordinary_df = phrases.select(_format_identifier(col("phrase")), lit(False))
    random_df = seeds.select(explode(_generate_random_keys(col("draw"))), lit(True))
    return ordinary_df.union(random_df).toDF("value", "is_random")


def _bigram_indices(token: Column) -> Column:
    """Return the index of each character bigram in the flattened transition matrix."""
    char_codes = transform(
        split(token, ""), lambda char: instr(lit(ALPHABET), char) - 1
    )
    return let(
        char_codes,
        lambda codes: transform(
            F.slice(codes, 2, size(codes)),
            lambda next_code, i: codes[i] * len(ALPHABET) + next_code,
        ),
    )


def _format_identifier(phrase: Column) -> Column:
    """Format a phrase as an identifier, a path or a placeholder such as XXXX, chosen by hash."""
    number = pmod(xxhash64(phrase), lit(10**8)).cast("string")
    date = date_add(lit("1995-01-01").cast("date"), pmod(F.hash(phrase), lit(12_000)))
    flat_case = translate(phrase, " ", "")
    pascal_case = translate(initcap(phrase), " ", "")
    styles = array(
        flat_case,
        pascal_case,
        concat(left(flat_case, lit(1)), substr(pascal_case, lit(2))),
        concat(pascal_case, right(number, lit(2))),
        translate(phrase, " ", "_"),
        upper(translate(phrase, " ", "_")),
        translate(initcap(phrase), " ", "-"),
        concat_ws("-", date.cast("string"), translate(phrase, " ", "-")),
        concat_ws("/", translate(phrase, " ", "/"), number, flat_case),
        concat_ws("_", translate(initcap(phrase), " ", "_"), number),
        concat_ws("=", flat_case, number),
        repeat(split(lit(ALPHABET), "")[pmod(F.hash(number), lit(len(ALPHABET)))], 12),
    )
    return styles[pmod(F.hash(phrase, lit(SEED)), size(styles))]


def _generate_random_keys(seed: Column) -> Column:
    """Generate pseudorandom keys in hex, base64, URL-safe base64, base62 and base36."""

    def digest(salt: int) -> Column:
        return sha2(concat_ws(":", seed.cast("string"), lit(salt)), 256)

    def encode_base64(salt: int, alt_chars: str) -> Column:
        return translate(base64(unhex(digest(salt))), "+/=", alt_chars)

    return array(
        digest(0),
        upper(digest(1)),
        encode_base64(2, "+/="),
        encode_base64(3, "-_"),
        encode_base64(4, ""),
        upper(encode_base64(5, "")),
        lower(encode_base64(6, "")),
    )
