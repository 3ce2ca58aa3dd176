"""Vectorized tokenization of text batches within a task, avoiding a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Texts are processed in chunks of about this size to bound the memory usage of a task.
CHUNK_BYTES = 2 << 20


class WordBatch(NamedTuple):
    """A batch of tokenized texts. Text ``i`` consists of ``words[bounds[i]:bounds[i + 1]]``."""

    words: pa.LargeBinaryArray
    bounds: np.ndarray


def chunks(texts: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Return slices of whole texts, each ending with the text that fills a ``size``-byte chunk."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(
        np.diff(offsets // (size or CHUNK_BYTES), prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    lookup_table = bytes(value in members for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    separators: bytes,
    cuts: np.ndarray | None = None,
) -> WordBatch:
    """Split texts into words on separators, also starting a word at each position in ``cuts``."""
    in_word = ~byte_membership_mask(data, separators)
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]
    if cuts is not None:
        is_word_start[cuts] = True
    word_data = data[in_word]
    words = from_bytes(
        word_data, np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    )
    return WordBatch(words, np.searchsorted(np.flatnonzero(is_word_start), offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)
