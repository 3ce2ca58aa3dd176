"""Pack tokenized documents into training sequences using multidimensional best-fit bin packing.

Each sequence has limits on tokens, documents and attention cost. With cross-document attention
masked, a piece of n tokens costs n squared. Pieces are hash-partitioned into groups of bounded
size, so the token ids are shuffled only once. Each group is a representative sample of the corpus,
so packing groups independently wastes little more than one partially filled sequence per group.
"""

import math
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from rxtrends.arguments import check_between, check_choice, check_positive_int
from rxtrends.llm.expressions import coalesce_to_empty
from rxtrends.llm.rows import with_distribution_key
from rxtrends.llm.tokens import Encoder
from rxtrends.llm.words import (
    lengths_to_offsets,
    chunks,
    from_bytes,
    lengths_to_parent_indices,
    to_bytes,
)
from rxtrends.session import compute_num_partitions

FIT_RULES = ("norm", "dot")
PIECES_PER_GROUP = 16_384

# Larger chunks contain more duplicate words, so fewer words need to be tokenized overall.
_CHUNK_BYTES = 8 << 20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class SequenceCapacity(NamedTuple):
    """Per-sequence limits. The defaults allow a single piece to fill a sequence."""

    tokens: int = 2048
    documents: int = 256
    attention: int = 2048**2

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention))


class FitStrategy(NamedTuple):
    """Heuristic for choosing among the sequences that can fit a piece.

    ``norm`` minimizes the weighted norm of the capacity remaining after adding the piece. ``dot``
    minimizes the weighted dot product of that remaining capacity and the piece's demand. Each
    dimension is normalized by its limit. Only unused tokens increase the sequence count, so by
    default the other two weights mainly act as tiebreakers.
    """

    rule: str = "norm"
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    capacity: SequenceCapacity = SequenceCapacity(),
    fit: FitStrategy = FitStrategy(),
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and assign the resulting pieces to sequences.

    Only documents too long for one sequence are split, into full-length pieces and a remainder.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` within the document, ``length``,
    ``ids`` as little-endian 32-bit integers, ``sequence_id`` and ``offset`` within the sequence.

    A null or empty text yields only ``end_id``. Duplicate rows and null ids are packed normally,
    and extra columns are ignored. Pieces of equal length are placed in id order, and ties between
    sequences go to the one opened first, so the result is independent of input partitioning.
    """
    for name, value in [*capacity._asdict().items(), ("group_pieces", group_pieces)]:
        check_positive_int(name, value)
    check_choice("the rule", fit.rule, FIT_RULES)
    check_between("the end id", end_id, 0, 2**32 - 1)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    # Use 16-bit token ids when they fit to halve their shuffle size.
    shuffle_dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    texts = docs.select(
        col("doc_id").cast("long"), coalesce_to_empty("text").alias("text")
    )
    # Each token spans at least one byte, which bounds the piece count without tokenizing twice.
    max_pieces_df = texts.agg(
        F.sum(floor(octet_length("text") / capacity.longest_piece) + 1)
    )
    num_groups = math.ceil((max_pieces_df.first()[0] or 1) / group_pieces)
    pieces = _tokenize_and_split(
        with_distribution_key(texts, "doc_id"),
        tokenizer_json,
        end_id,
        capacity,
        shuffle_dtype,
    )

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "piece", "ids")]
        group = group.drop_columns(["spread", "group"]).sort_by(
            [("length", "descending"), *tiebreakers]
        )
        sequence_ids, offsets = best_fit(group["length"].to_numpy(), capacity, fit)
        data, byte_offsets = to_bytes(group["ids"].combine_chunks())
        ids = data.view(shuffle_dtype)
        uint32_ids = from_bytes(ids.astype("<u4"), byte_offsets // ids.itemsize).cast(
            pa.binary()
        )
        return (
            group.set_column(group.column_names.index("ids"), "ids", uint32_ids)
            .append_column(
                "sequence_id", pa.array((key[0].as_py() << 32) + sequence_ids)
            )
            .append_column("offset", pa.array(offsets))
        )

    return (
        pieces.withColumn(
            "group", pmod(xxhash64("spread", "piece"), lit(num_groups)).cast("int")
        )
        .repartitionById(
            min(num_groups, compute_num_partitions(docs.sparkSession, num_groups, 2)),
            "group",
        )
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and piece ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", concatenated_ids, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, fit: FitStrategy
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence id and offset."""
    limits = np.array(capacity, float)[:, None]
    weights = np.array(fit.weights) / limits[:, 0] ** 2
    remaining = np.repeat(limits, len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length**2]], float)
        candidates = np.flatnonzero(
            (remaining[:, :num_sequences] >= demand).all(axis=0)
        )
        if len(candidates):
            residual = remaining[:, candidates] - demand
            target = candidates[
                np.argmin(
                    weights @ (residual * (residual if fit.rule == "norm" else demand))
                )
            ]
        else:
            target = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = target, capacity.tokens - remaining[0, target]
        remaining[:, target] -= demand[:, 0]
    return sequence_ids, offsets


def _tokenize_and_split(
    texts: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: SequenceCapacity,
    id_dtype: str,
) -> DataFrame:
    """Tokenize texts and split them into pieces, keeping the ``spread`` distribution key."""
    sc = texts.sparkSession.sparkContext
    max_length = capacity.longest_piece
    # Python workers cache broadcast values across tasks, so each builds the tokenizer only once.
    tokenizer_bc = sc.broadcast({"definition": tokenizer_json})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        for rows in (
            b[chunk] for b in batches for chunk in chunks(b["text"], _CHUNK_BYTES)
        ):
            ids, offsets = tokenizer_bc.value["encoder"].encode(rows["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_length)
            row_indices = lengths_to_parent_indices(piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - lengths_to_offsets(piece_counts)[row_indices]
            )
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": lengths,
                    "ids": from_bytes(ids, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                    "spread": rows["spread"].take(row_indices),
                }
            )

    return texts.mapInArrow(tokenize_batches, f"{_PIECE_SCHEMA}, spread long")
