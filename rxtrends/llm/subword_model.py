"""A fastText-style text classifier: averaged subword embeddings and a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Each
character n-gram of a word is hashed to a row of an embedding table, and a text is represented by
the mean of its rows. Out-of-vocabulary words thus share most of their vectors with similar words.
The model is trained on a bounded sample and applied to full texts on executors, without a shuffle.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    lit,
    octet_length,
)

from rxtrends.arguments import check_positive_int
from rxtrends.llm.rows import SEED, uniform
from rxtrends.llm.words import (
    WHITE_SPACE,
    lengths_to_offsets,
    chunks,
    lengths_to_parent_indices,
    split_words,
    to_bytes,
)
from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.session import checkpoint

SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 16 << 20

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_SPACE = ord(" ")
# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smoothing pseudo-count, in texts, for the prior that an n-gram is independent of the label.
_NEUTRAL_TEXTS = 8
# Skip the gradient update for texts whose prediction error is within this tolerance.
_CONVERGENCE_TOLERANCE = 1e-3


class Settings(NamedTuple):
    """Model and training hyperparameters.

    ``blanks`` is the number of zero vectors included in every average, so that very short texts get
    less confident predictions than long ones. The embedding table has ``2 ** bucket_bits`` rows
    regardless of the corpus.
    """

    gram_sizes: tuple[int, ...]
    blanks: int
    epochs: int
    dimensions: int = 16
    bucket_bits: int = 18
    learning_rate: float = 1.0
    seed: int = SEED


class Sample(NamedTuple):
    """Labeled texts in random order. ``weights`` is the number of corpus rows each represents."""

    texts: pa.Array
    classes: np.ndarray
    weights: np.ndarray
    labels: list

    def take(self, mask: np.ndarray) -> "Sample":
        texts = self.texts.filter(pa.array(mask, pa.bool_()))
        return Sample(texts, self.classes[mask], self.weights[mask], self.labels)


class SubwordModel(NamedTuple):
    """A fitted classifier whose logits are ``average embedding @ output + bias``."""

    settings: Settings
    labels: list
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int = SEED
) -> Sample:
    """Draw a class-balanced sample of full texts, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` maps IDs in ``docs`` to a ``label``. Rows with a null ID, text or label are excluded,
    as are texts larger than a quarter of ``max_bytes``. Duplicate rows count once.
    """
    check_positive_int("the rows of the sample", max_rows)
    check_positive_int("the bytes of the sample", max_bytes)
    valid_labels = labels.select("doc_id", "label").dropna()
    label_rows = count_distinct("doc_id").alias("label_rows")
    label_counts = SkewAwareLookup(
        valid_labels.groupBy("label").agg(label_rows), ["label"]
    )
    # ``turn`` is uniform over [0, label_rows), so sorting by it interleaves the labels evenly.
    ranked = label_counts.join(valid_labels).withColumn(
        "turn", uniform(lit(seed), "doc_id") * col("label_rows")
    )
    candidates = ranked.filter(col("turn") < 2 * max_rows + 20).distinct()
    sampled_ids = candidates.orderBy("turn", "label").limit(max_rows)
    sampled_docs = checkpoint(
        docs.select("doc_id", "text")
        .filter(octet_length("text") <= max_bytes // 4)
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy(*sampled_ids.columns)
        .agg(F.min("text").alias("text"))
    )
    table = _limit_by_bytes(sampled_docs, max_bytes).toArrow()
    table = table.sort_by([("turn", "ascending"), ("label", "ascending")])
    label_names, classes = np.unique(table["label"].to_numpy(), return_inverse=True)
    weights = table["label_rows"].to_numpy() / np.bincount(classes)[classes]
    return Sample(
        table["text"].combine_chunks(), classes, weights, label_names.tolist()
    )


def train(sample: Sample, settings: Settings) -> SubwordModel:
    """Jointly train the embeddings and softmax layer with SGD, one text per step.

    Classes are not reweighted, so each contributes in proportion to its frequency in the sample.
    """
    num_classes = len(sample.labels)
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, num_classes)
    )
    output = output.astype(np.float32)
    bias = np.zeros(num_classes, np.float32)
    model = SubwordModel(settings, sample.labels, embeddings, output, bias)
    if num_classes < 2:
        return model

    bags = _build_ngram_bags(sample.texts, settings)
    bucket_rates, damping = _compute_learning_rates(
        bags, sample.classes, len(embeddings)
    )
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(settings.epochs)])
    for row, lr in zip(
        order, np.linspace(settings.learning_rate, 0, len(order)).tolist()
    ):
        buckets, weights = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = softmax(hidden @ output + bias)
        error[sample.classes[row]] -= 1
        if np.abs(error).max() > _CONVERGENCE_TOLERANCE:
            scaled_grad = lr * damping[row] * (output @ error)
            embeddings[buckets] = vectors - np.outer(
                weights * bucket_rates[buckets], scaled_grad
            )
            # The softmax layer is shared by all texts, so it uses a lower learning rate.
            output -= (
                0.02 * lr * np.outer(hidden, error) / max(1, np.linalg.norm(hidden))
            )
            bias -= 0.1 * lr * error
    return model


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def average_embeddings(
    texts: pa.Array, table: np.ndarray, settings: Settings
) -> np.ndarray:
    """Return each text's mean n-gram embedding, padded with ``settings.blanks`` zero vectors.

    Embeddings are summed only once per distinct word in each chunk of texts.
    """
    averages = np.zeros((len(texts), table.shape[1]))
    columns = np.ascontiguousarray(table.T)
    for chunk in chunks(texts):
        words, offsets = split_words(*to_bytes(texts[chunk]), _SEPARATORS)
        encoded = words.dictionary_encode()
        buckets, word_indices = _hash_ngrams(encoded.dictionary, settings)
        codes, text_indices = encoded.indices.to_numpy().astype(
            np.intp
        ), lengths_to_parent_indices(np.diff(offsets))

        def sum_per_text(values: np.ndarray | None) -> np.ndarray:
            word_sums = np.bincount(word_indices, values, len(encoded.dictionary))
            return np.bincount(text_indices, word_sums[codes], len(offsets) - 1)

        sums = np.column_stack([sum_per_text(column[buckets]) for column in columns])
        averages[chunk] = sums / (sum_per_text(None) + settings.blanks)[:, None]
    return averages


def predict_probabilities(
    spark: SparkSession,
    model: SubwordModel,
    text: Column,
    bucket_mask: np.ndarray | None = None,
) -> Column:
    """Return an array column with the probability of each label.

    If ``bucket_mask`` (one flag per bucket) is given, the fraction of n-grams in flagged buckets is
    appended to the array.
    """
    settings = model.settings
    table = model.embeddings
    output = model.output
    if len(model.labels) < settings.dimensions:
        # Averaging is linear, so premultiplying the layers gives equal logits with a smaller table.
        table = table @ output
        output = np.eye(len(model.labels))
    if bucket_mask is not None:
        table = np.column_stack([table, bucket_mask])
    broadcast_params = spark.sparkContext.broadcast((table, output, model.bias))

    @arrow_udf("array<double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embeddings, weights, bias = broadcast_params.value
        for texts in batches:
            hidden, coverage = np.hsplit(
                average_embeddings(texts, embeddings, settings), [len(weights)]
            )
            values = np.hstack([softmax(hidden @ weights + bias), coverage])
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * values.shape[1]
            yield pa.ListArray.from_arrays(offsets, values.ravel())

    # Mark as nondeterministic so Catalyst does not copy the UDF into a filter and run it twice.
    return classify.asNondeterministic()(text)


def get_seen_bucket_mask(model: SubwordModel, sample: Sample) -> np.ndarray:
    """Return a boolean mask of the buckets that at least one n-gram in the sample hashes to."""
    seen = np.zeros(len(model.embeddings), bool)
    for chunk in chunks(sample.texts):
        words = split_words(*to_bytes(sample.texts[chunk]), _SEPARATORS).words
        seen[_hash_ngrams(words.unique(), model.settings)[0]] = True
    return seen


def _limit_by_bytes(df: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the first rows by ``turn`` that fit in ``max_bytes``. Collects sizes, not texts."""
    sizes = sorted(df.select("turn", octet_length("text").alias("bytes")).collect())
    cutoff = np.searchsorted(
        np.cumsum([row.bytes for row in sizes]), max_bytes, side="right"
    )
    return df.filter(col("turn") < sizes[cutoff].turn) if cutoff < len(sizes) else df


def _hash_ngrams(words: pa.Array, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and word index of each n-gram of the lowercased, space-padded words."""
    data, offsets = to_bytes(words)
    padded = np.insert(data, offsets, _SPACE).tobytes().decode(errors="replace").lower()
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    char_to_word = lengths_to_offsets(code_points == _SPACE)[1:] - 1
    hashes = code_points * _HASH_MULTIPLIER
    buckets = []
    word_indices = []
    for size in range(2, max(settings.gram_sizes) + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in settings.gram_sizes:
            start_word = char_to_word[: len(hashes)]
            within_word = start_word == char_to_word[size - 2 : size - 2 + len(hashes)]
            buckets.append(hashes[within_word] >> (32 - settings.bucket_bits))
            word_indices.append(start_word[within_word])
    return np.concatenate(buckets, dtype=np.intp), np.concatenate(word_indices)


def _build_ngram_bag(
    text: pa.Array, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram buckets of one text and their weights in its mean embedding."""
    ngrams, _ = _hash_ngrams(split_words(*to_bytes(text), _SEPARATORS).words, settings)
    buckets, counts = np.unique(ngrams.astype(np.int32), return_counts=True)
    return buckets, (counts / (len(ngrams) + settings.blanks)).astype(np.float32)


def _build_ngram_bags(
    texts: pa.Array, settings: Settings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the n-gram bag of each text as views into two preallocated arrays.

    Unlike many small arrays, large ones release their memory when freed.
    """
    capacity = len(settings.gram_sizes) * texts.nbytes
    all_buckets = np.empty(capacity, np.int32)
    all_weights = np.empty(capacity, np.float32)
    bags = []
    end = 0
    for row in range(len(texts)):
        buckets, weights = _build_ngram_bag(texts[row : row + 1], settings)
        start, end = end, end + len(buckets)
        all_buckets[start:end], all_weights[start:end] = buckets, weights
        bags.append((all_buckets[start:end], all_weights[start:end]))
    return bags


def _compute_learning_rates(
    bags: list, classes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, list[float]]:
    """Return per-bucket learning rates and per-text damping factors that cap the update size.

    A discriminative n-gram may carry only 0.1% of a text's weight, so with a single learning rate
    the common n-grams would overfit the sample first. Each bucket's rate is therefore proportional
    to the squared log ratio of its highest to its lowest per-class document frequency.
    """

    def compute_doc_frequencies(mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(num_buckets, np.float32)
        for row in np.flatnonzero(mask):
            counts[bags[row][0]] += 1
        return counts

    class_masks = [classes == label for label in np.unique(classes)]
    min_log_freq, max_log_freq = np.inf, -np.inf
    for class_mask in class_masks:
        log_freq = np.log(
            compute_doc_frequencies(class_mask) / class_mask.mean() + _NEUTRAL_TEXTS
        )
        min_log_freq = np.minimum(min_log_freq, log_freq)
        max_log_freq = np.maximum(max_log_freq, log_freq)
    rates = (max_log_freq - min_log_freq) ** 2
    step_sizes = np.array([weights**2 @ rates[buckets] for buckets, weights in bags])
    scale = max(np.median(step_sizes[class_mask]) for class_mask in class_masks) or 1.0
    return (rates / scale).astype(np.float32), (
        scale / np.maximum(step_sizes, scale)
    ).tolist()
