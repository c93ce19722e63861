"""Split batches of texts into words and compute their 64-bit hashes, vectorised over the UTF-8 bytes.

Operators compare words and word sequences by these hashes; two distinct values collide with probability 2^-64.
"""

import string
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meteospark.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    offsets_to_segment_ids,
    find_run_offsets,
)


def _build_byte_classes(delimiters: str, symbols: str = "") -> bytes:
    return bytes(
        0 if chr(byte) in delimiters else 2 if chr(byte) in symbols else 1
        for byte in range(256)
    )


# Byte class tables for splitting text. A word is a run of bytes of the same class; class 0 marks delimiters.
SPLIT_ON_WHITESPACE = _build_byte_classes(string.whitespace)
SPLIT_DROP_PUNCTUATION = _build_byte_classes(string.whitespace + string.punctuation)
SPLIT_ISOLATE_PUNCTUATION = _build_byte_classes(string.whitespace, string.punctuation)

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Masks, indexed by word length, that set the bytes after a word to 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array(
    [(1 << 64) - (1 << 8 * length) for length in range(9)], np.uint64
)

# Maximum word length for vectorised hashing. Longer words are rare and are hashed individually.
_VECTOR_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that makes all output bits look random."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Combine each row of a matrix of word hashes into a single hash."""
    combined = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        combined *= _STEP
        combined += column
    return mix64(combined)


def hash_ngrams(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` tokens starting at each position, zero-padding past the last token."""
    padded = np.concatenate([tokens, np.zeros(size, np.uint64)])
    return hash_rows(np.lib.stride_tricks.sliding_window_view(padded, size)[:-1])


def concat_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, with a space after each text, and the offsets of the texts."""
    return from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " "),
        np.uint8,
    )


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        byte_classes: bytes = SPLIT_ON_WHITESPACE,
    ) -> "Words":
        return cls.split_bytes(*concat_text_bytes(texts), byte_classes)

    @classmethod
    def split_bytes(
        cls, content: np.ndarray, text_offsets: np.ndarray, byte_classes: bytes
    ) -> "Words":
        data = content.tobytes() + b" " * 8
        classes = np.frombuffer(b"\0" + data.translate(byte_classes), np.uint8)
        transitions = np.flatnonzero(classes[1:] != classes[:-1])
        start_indices = np.flatnonzero(classes[1:][transitions] != 0)
        starts = transitions[start_indices]
        return cls(
            data,
            starts,
            transitions[1:][start_indices],
            np.searchsorted(starts, text_offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = self.stems(8)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTOR_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._load(self.starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def stems(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word, up to a maximum of eight."""
        return mix64(self._load(self.starts, np.minimum(self.ends - self.starts, size)))

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles of ``size`` words as sorted hashes, and the offsets of the texts.

        A text with fewer words produces a single shingle of all its words, and a text without words produces none.
        """
        shingles = hash_ngrams(self.hashes, size)
        is_valid = self.remaining >= size
        for count in range(1, size):
            text_starts = self.bounds[:-1][self.counts == count]
            shingles[text_starts] = hash_rows(
                self.hashes[text_starts[:, None] + np.arange(count)]
            )
            is_valid[text_starts] = True
        shingles = shingles[is_valid]
        offsets = sizes_to_offsets(np.maximum(self.counts - size + 1, self.counts > 0))
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = find_run_offsets(shingles, offsets_to_segment_ids(offsets))[
            :-1
        ]
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] | _PADDING_MASKS[np.minimum(lengths, 8)]
