"""Executor-side tokenization that encodes each distinct word only once per batch of texts."""

import os
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rxtrends.llm.words import (
    WHITE_SPACE,
    WordBatch,
    from_bytes,
    byte_membership_mask,
    split_words,
    to_bytes,
)

_ENCODE_BATCH_SIZE = 128
# Exclusive upper bound of the Latin, Greek and Cyrillic code points.
_ALPHABETS_END = 0x530
# Punctuation that never shares a token with the preceding letter, unlike that in it's or <|end|>.
_PUNCTUATION = string.punctuation.encode().translate(None, b"'|<>_[]")
_PROBE_TEXT = (
    "The  quick fox,\tIt's 12.5km!\n\nNaïve Éa: (да)...\x0b\x0c\r Why? "
    + "x".join(string.punctuation)
)


class Encoder:
    """Encode texts to the same token IDs the tokenizer produces without special tokens.

    A tokenizer that uses an end-of-word suffix, ignores case and splits punctuation from letters
    encodes a word identically in any context. In that case, each distinct word is tokenized once
    and the results are reassembled. Most words contain only lowercase letters, so they skip
    normalization and go directly to the tokenizer's model, which is several times faster. Other
    tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        # Each task has one core, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        has_word_suffix = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        self.by_words = has_word_suffix and None not in (
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )
        if self.by_words:
            self._spellings = {
                ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
                for letter in map(chr, range(_ALPHABETS_END))
                if letter.isalpha()
                and tokenizer.normalizer.normalize_str(letter) == letter
            }
            self.by_words = self._treats_words_alike()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self.by_words:
            return _unpack_token_ids(self._tokenize(from_bytes(*to_bytes(texts))))
        words, word_offsets = _split_normalized_words(texts)
        encoded = words.dictionary_encode()
        letters = "".join(map(chr, self._spellings))
        is_plain = pc.match_substring_regex(
            encoded.dictionary.view(pa.large_string()), f"^[{letters}]+$"
        )
        token_arrays = [
            self._tokenize(encoded.dictionary.filter(pc.invert(is_plain))),
            self._tokenize_plain(encoded.dictionary.filter(is_plain)),
        ]
        inverse_order = np.argsort(
            np.argsort(is_plain.to_numpy(False), kind="stable"), kind="stable"
        )
        ids, id_offsets = _unpack_token_ids(
            pa.concat_arrays(token_arrays).take(inverse_order).take(encoded.indices)
        )
        return ids, id_offsets[word_offsets]

    def _treats_words_alike(self) -> bool:
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                " ".join(
                    [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)]
                ).encode()
            ]
        )
        return np.array_equal(
            self.encode(probe)[0], _unpack_token_ids(self._tokenize(probe))[0]
        )

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        return _pack_token_ids(
            encoding.ids
            for start in range(0, len(decoded), _ENCODE_BATCH_SIZE)
            for encoding in self.tokenizer.encode_batch_fast(
                decoded[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        )

    def _tokenize_plain(self, words: pa.Array) -> pa.Array:
        tokenize = self.tokenizer.model.tokenize
        translation_table = self._spellings
        return _pack_token_ids(
            [token.id for token in tokenize(word.translate(translation_table))]
            for word in words.view(pa.large_string()).to_numpy(False)
        )


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return from_bytes(np.array(ids, "<u4"), np.array(offsets))


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes(packed)
    return data.view("<u4"), offsets // 4


def _split_normalized_words(texts: pa.Array) -> WordBatch:
    """Split texts into words, lowercasing initial capitals and splitting off trailing punctuation.

    Only ASCII characters next to an ASCII letter are affected, so Unicode normalization cannot
    interfere.
    """
    data, offsets = to_bytes(texts)
    padded = np.pad(data, 1, constant_values=ord(" "))
    prev_bytes = padded[:-2]
    data = padded[1:-1]
    next_bytes = padded[2:]
    lowercase = string.ascii_lowercase.encode()
    upper_indices = np.flatnonzero(byte_membership_mask(data, lowercase.upper()))
    is_initial = byte_membership_mask(
        prev_bytes[upper_indices], WHITE_SPACE
    ) & byte_membership_mask(next_bytes[upper_indices], lowercase)
    data[upper_indices[is_initial]] += ord("a") - ord("A")
    punct_indices = np.flatnonzero(byte_membership_mask(data, _PUNCTUATION))
    return split_words(
        data,
        offsets,
        WHITE_SPACE,
        cuts=punct_indices[byte_membership_mask(prev_bytes[punct_indices], lowercase)],
    )
