"""Vectorised word splitting and hashing, directly on Arrow buffers."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from probewatch.llm.kernels.arrays import (
    group_into_lists,
    mix64,
    mix_pairs,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_struct_array,
)

CHUNK_BYTES = 2 << 20
SPANS_TYPE = "array<struct<start: int, end: int>>"

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(*classes: bytes) -> bytes:
    """Build a byte-to-class lookup table for word splitting.

    A word is a run of bytes of the same class. Unclassified bytes are delimiters.
    """
    table = bytearray(256)
    for class_id, members in enumerate(classes, 1):
        for byte in members:
            table[byte] = class_id
    return bytes(table)


_ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

ALPHANUMERIC_RUNS = byte_classes(_ALPHANUMERIC)
WORDS_AND_PUNCTUATION = byte_classes(_ALPHANUMERIC, string.punctuation.encode())
NON_SPACE_RUNS = byte_classes(bytes(set(range(256)) - set(string.whitespace.encode())))


def split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices, each with under ``chunk_bytes`` of ``text`` excluding its last row."""
    starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(batch)]):
        yield batch.slice(start, end - start)


def flatten_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their offsets followed by the total."""
    _, offset_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy array of the byte slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words:
    """The words of a batch of texts, in order. Word ``i`` belongs to text ``owners[i]``."""

    def __init__(self, texts: pa.Array, class_table: bytes, ascii_lower: bool = False):
        raw, self._text_starts = flatten_text_bytes(texts)
        class_ids = np.frombuffer(raw.translate(class_table), np.uint8)
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self._text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]])

        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)
        self.owners = parent_indices(self.counts)
        self.data = np.frombuffer(
            (raw.lower() if ascii_lower else raw) + bytes(8), np.uint8
        )

    def __len__(self) -> int:
        return len(self.starts)

    def positions(self) -> np.ndarray:
        """Return the index of each word within its text."""
        return concat_ranges(0, self.counts)

    def strings(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        bounds = np.column_stack([self.starts, self.ends]).ravel()
        return split_at_offsets(self.data, np.append(0, bounds)).take(
            np.arange(1, len(bounds), 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self._load(self.starts, lengths))
        long_word_ids = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_blocks)
        byte_offsets = 8 * concat_ranges(1, n_blocks)
        blocks = self._load(
            self.starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
        )
        np.add.at(
            hashes, word_ids, mix_pairs(mix64(blocks), byte_offsets.astype(np.uint64))
        )
        return mix_pairs(hashes, lengths.astype(np.uint64))

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word as an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, size))

    def suffixes(self, size: int) -> np.ndarray:
        """Return the last ``size`` bytes (at most eight) of each word as an integer."""
        starts = np.maximum(self.starts, self.ends - size)
        return self._load(starts, self.ends - starts)

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by ``mask`` as half-open code point ranges."""
        word_ids = np.flatnonzero(mask)
        gapped_ids = word_ids + self.owners[word_ids]
        first_words = word_ids[np.diff(gapped_ids, prepend=-2) != 1]
        last_words = word_ids[np.diff(gapped_ids, append=-2) != 1]
        text_ids = self.owners[first_words]
        continuation_bytes = np.flatnonzero((self.data & 0xC0) == 0x80)

        def to_char_offsets(offsets: np.ndarray) -> np.ndarray:
            return (offsets - np.searchsorted(continuation_bytes, offsets)).astype(
                np.int32
            )

        base = to_char_offsets(self._text_starts[text_ids])
        starts = to_char_offsets(self.starts[first_words])
        ends = to_char_offsets(self.ends[last_words])
        spans = to_struct_array(start=starts - base, end=ends - base)
        return group_into_lists(text_ids, spans, len(self.counts))

    def _load(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[offsets] & _LOW_BYTES[np.minimum(sizes, 8)]
