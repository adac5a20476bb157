"""Batched byte-level BPE encoding with a published vocabulary."""

from __future__ import annotations

import base64
import string

import numpy as np
import pyarrow as pa
import tiktoken

from probewatch.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from probewatch.llm.kernels.words import (
    byte_classes,
    split_at_offsets,
    flatten_text_bytes,
)

# Pre-tokenizer pattern used by GPT-2 style vocabularies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CHUNK_CHARACTERS = 4096
_VISIBLE_OR_SPACE = byte_classes(bytes(range(0x21, 0x7F)), string.whitespace.encode())
# These sentinels cannot occur in a chunk, as each has whitespace after a visible character.
_CHUNK_END, _PAUSE = "<|end |>", "<|pause |>"


class Tokenizer:
    """Encodes texts using the contents of a ``.tiktoken`` rank file.

    The next free id is used as the end-of-text token and appended to each text.

    No token spans the boundary from a visible character to whitespace. Texts are split into chunks
    at these boundaries, and each distinct chunk is encoded only once. To keep time and memory
    linear, long chunks also get a forced token boundary every 4,096 characters.
    """

    def __init__(self, rank_file: bytes):
        entries = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")
        self._markers = {_CHUNK_END: self.end_of_text + 1, _PAUSE: self.end_of_text + 2}
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._markers,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        raw, text_starts = flatten_text_bytes(texts)
        class_ids = np.frombuffer(raw.translate(_VISIBLE_OR_SPACE), np.uint8)
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[1:-1] = (class_ids[:-1] == 1) & (class_ids[1:] == 2)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = split_at_offsets(
            np.frombuffer(raw, np.uint8), boundaries
        ).dictionary_encode()

        chunk_tokens, chunk_offsets = self._encode_each(
            chunks.dictionary.cast(pa.string()).to_pylist()
        )
        chunk_ids = chunks.indices.to_numpy()
        counts = np.diff(chunk_offsets)[chunk_ids] - 1
        ids = chunk_tokens.astype(self.dtype)[
            concat_ranges(chunk_offsets[chunk_ids], counts)
        ]
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(boundaries, text_starts)
        ]
        return (
            np.insert(ids, token_offsets[1:], self.end_of_text),
            np.diff(token_offsets) + 1,
        )

    def _encode_each(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with a sentinel after each chunk, and the chunk offsets."""
        bounded_chunks = [
            (
                text
                if len(text) <= _MAX_CHUNK_CHARACTERS
                else _insert_chunk_separators(text)
            )
            for text in chunks
        ]
        ids = self.encoding.encode_to_numpy(
            _CHUNK_END.join([*bounded_chunks, ""]), allowed_special="all"
        )
        ids = ids[ids != self._markers[_PAUSE]]
        return ids, np.append(0, np.flatnonzero(ids == self._markers[_CHUNK_END]) + 1)


def _insert_chunk_separators(text: str) -> str:
    starts = range(0, len(text), _MAX_CHUNK_CHARACTERS)
    return _PAUSE.join(text[start : start + _MAX_CHUNK_CHARACTERS] for start in starts)
