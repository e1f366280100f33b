"""Vectorized splitting of text batches into words and shingles, with no per-word Python loop."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    chain,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix_hash64,
)

# This seed makes word hashes match Spark's xxhash64.
_SPARK_SEED = 42
# Non-ASCII punctuation, symbols and whitespace. ASCII separators are handled at the byte level.
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"


def byte_class(characters: str, beyond_ascii: bool = False) -> bytes:
    """Build a ``Utf8Buffer.where`` lookup table for ASCII ``characters``, plus non-ASCII bytes if ``beyond_ascii``."""
    return bytes(
        chr(byte) in characters if byte < 128 else beyond_ascii for byte in range(256)
    )


SPACE = byte_class(string.whitespace)
ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)


@dataclass(frozen=True)
class Utf8Buffer:
    """Texts concatenated into one byte buffer. Each starts at its offset and is followed by a space."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Utf8Buffer:
        """Build a buffer from a text column with no nulls."""
        joined = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        return cls(joined, counts_to_offsets(pc.binary_length(texts).to_numpy() + 1))

    @classmethod
    def folded(cls, texts: pa.Array) -> Utf8Buffer:
        """Build a lowercased buffer with non-ASCII separators replaced by spaces, preserving code point positions."""
        return cls.of(
            pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " "))
        )

    def where(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def code_points_before(self) -> np.ndarray:
        """Return the number of code points before each byte offset in ``data``, including the end offset."""
        return counts_to_offsets(np.frombuffer(self.data, np.uint8) >> 6 != 0b10)

    def words(self, mask: np.ndarray, cuts: np.ndarray | None = None) -> Words:
        """Extract each run of bytes selected by ``mask`` as a word, also splitting before bytes marked in ``cuts``."""
        continues_word = (
            mask[1:] & mask[:-1] if cuts is None else mask[1:] & mask[:-1] & ~cuts[1:]
        )
        starts = np.flatnonzero(mask & ~np.concatenate([[False], continues_word]))
        ends = np.flatnonzero(mask[:-1] & ~continues_word) + 1
        word_bytes = np.frombuffer(self.data, np.uint8)[mask]
        buffers = map(pa.py_buffer, (counts_to_offsets(ends - starts), word_bytes))
        occurrences = pa.LargeStringArray.from_buffers(len(starts), *buffers)
        return Words(occurrences, np.searchsorted(starts, self.offsets), starts, ends)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order, with each text's offset and each word's byte range."""

    occurrences: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each occurrence's index into it."""
        encoded = self.occurrences.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each occurrence."""
        vocabulary, codes = self.coded()
        return hash_words(vocabulary)[codes]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    utf8 = Utf8Buffer.of(pc.ascii_lower(texts))
    return utf8.words(~utf8.where(SPACE))


def count_whitespace_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, as defined by ``split_on_whitespace``."""
    utf8 = Utf8Buffer.of(texts)
    is_space = utf8.where(SPACE)
    return np.diff(
        np.searchsorted(np.flatnonzero(is_space[1:] & ~is_space[:-1]), utf8.offsets)
    )


def terms(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits."""
    utf8 = Utf8Buffer.folded(texts)
    return utf8.words(utf8.where(ALPHANUMERIC))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return Spark's ``xxhash64`` of each word as an unsigned integer."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frompyfunc(xxhash.xxh64_intdigest, 2, 1)(encoded, _SPARK_SEED).astype(
        np.uint64
    )


def shingles(
    offsets: np.ndarray, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ``width``-word shingles. A shorter text yields one shingle, and an empty text yields none."""
    counts = np.diff(offsets)
    padded_offsets = counts_to_offsets(counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = hashes
    combined = padded[:-width]
    for shift in range(1, width):
        combined = chain(combined, padded[shift : shift - width])
    shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return counts_to_offsets(shingle_counts), mix_hash64(
        combined[concat_ranges(padded_offsets[:-1], shingle_counts)]
    )


def distinct(offsets: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort each text's hashes, returning the new offsets and hashes."""
    sorted_hashes = np.concatenate(
        [np.sort(text_hashes) for text_hashes in np.split(hashes, offsets[1:-1])]
    )
    run_starts = run_offsets(parent_indices(offsets), sorted_hashes)[:-1]
    return np.searchsorted(run_starts, offsets), sorted_hashes[run_starts]


def count_codes(
    offsets: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text offsets, sorted distinct codes and their counts. Codes must fit in 32 bits."""
    packed_keys = np.sort(parent_indices(offsets) << 32 | codes)
    runs = run_offsets(packed_keys)
    unique_keys = packed_keys[runs[:-1]]
    return (
        np.searchsorted(unique_keys >> 32, np.arange(len(offsets))),
        unique_keys & 0xFFFFFFFF,
        np.diff(runs),
    )
