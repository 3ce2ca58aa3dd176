import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rxtrends.llm import queries, recipes, tokens
from rxtrends.llm.packing import (
    SequenceCapacity,
    FitStrategy,
    assemble_sequences,
    best_fit,
    pack_documents,
)
from tests.llm import samples


def reference_pieces(rows, max_length: int = 2048) -> Counter:
    tokenizer = Tokenizer.from_file(recipes.tokenizer_path())
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_ids = np.array(ids[start : start + max_length], "<u4")
            pieces[
                doc_id,
                piece_index,
                start,
                len(piece_ids),
                zlib.crc32(piece_ids.tobytes()),
            ] += 1
    return pieces


def collect_validated_sequences(pieces, capacity: SequenceCapacity) -> list[list[int]]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    for lengths in sequences.values():
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert sum(length**2 for length in lengths) <= capacity.attention
    return list(sequences.values())


def test_packs_entire_corpus_with_near_minimal_padding(spark, small_dir, documents):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert Counter(piece[:5] for piece in pieces) == reference_pieces(
        documents.collect()
    )
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert (
        len(collect_validated_sequences(pieces, SequenceCapacity()))
        <= 1.01 * min_sequences
    )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packs_edge_cases_within_all_constraints_across_groups(odd_docs, rule):
    capacity = SequenceCapacity(tokens=300, documents=3, attention=200**2)
    pack_args = recipes.tokenizer_path(), 0, capacity, FitStrategy(rule, (1, 1, 1)), 500
    packed_df = pack_documents(odd_docs, *pack_args)
    pieces = packed_df.collect()
    actual = Counter((*piece[:4], zlib.crc32(piece.ids)) for piece in pieces)
    assert actual == reference_pieces(samples.make_edge_case_rows(), 200)
    collect_validated_sequences(pieces, capacity)
    assert samples.collect_multiset(
        pack_documents(odd_docs.repartition(7), *pack_args)
    ) == Counter(pieces)
    ids_by_sequence = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        ids_by_sequence[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_best_fit_selects_among_feasible_sequences_by_weight():
    lengths = np.array([8, 3, 3, 1])
    capacity = SequenceCapacity(10, 3, 100)
    assert best_fit(lengths, capacity, FitStrategy("norm", (1, 0, 0)))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert best_fit(lengths, capacity, FitStrategy("dot", (0, 1, 0)))[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
    assert best_fit(lengths, SequenceCapacity(10, 2, 64), FitStrategy())[
        0
    ].tolist() == [0, 1, 1, 2]


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_per_word_encoding_matches_full_text_tokenization(name, by_words):
    encoder = tokens.Encoder(
        Path(recipes.tokenizer_path()).with_name(name).read_text("utf-8")
    )
    assert encoder.by_words == by_words
    fragments = [
        *"aJIsT.,;!?'7 \n\t\x1c\x85\u00a0\u030c\u0307\u0338ΣİßÉ中😀<|",
        "'s",
        "The",
        "x" * 70,
    ]
    fragments += ["<|endoftext|>", "<|Endoftext|>", *"   $-éдςªʰ"]
    rng = random.Random(0)
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]


def test_empty_input_returns_no_pieces(odd_docs):
    assert pack_documents(odd_docs.limit(0), recipes.tokenizer_path()).collect() == []
