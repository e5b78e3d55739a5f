"""Tokenize batches of texts and compute word and shingle hashes as flat arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalize_text(text: bytes) -> bytes:
    """Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces."""
    return text.translate(_NORMALIZATION_TABLE)


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return normalize_text(text).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each window of ``length`` word hashes. Shorter input returns an empty array."""
    shingle_count = max(0, len(word_hashes) - length + 1)
    hashes = word_hashes[:shingle_count].copy()
    for offset in range(1, length):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + shingle_count]
    return hashes


class HashedTexts:
    """Word hashes of multiple texts, concatenated for vectorized processing with NumPy."""

    def __init__(self, texts: Sequence[bytes]):
        hashes_per_text = [hash_words(split_words(text)) for text in texts]
        self.word_counts = np.array(
            [len(hashes) for hashes in hashes_per_text], np.int64
        )
        self.ends = np.cumsum(self.word_counts)
        self.starts = self.ends - self.word_counts
        self.words = np.concatenate([np.empty(0, np.uint64), *hashes_per_text])

    def words_of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[self.starts[text_index] : self.ends[text_index]]

    def by_text(
        self, mask: np.ndarray, length: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each text with flagged shingles, and their positions in that text.

        ``mask`` has one flag per ``length``-word shingle of ``words``. Shingles that cross a text
        boundary are ignored.
        """
        positions = np.flatnonzero(mask)
        text_indices = np.searchsorted(self.ends, positions, "right")
        in_bounds = positions + length <= self.ends[text_indices]
        unique_indices, group_starts = np.unique(
            text_indices[in_bounds], return_index=True
        )
        for text_index, text_positions in zip(
            unique_indices.tolist(), np.split(positions[in_bounds], group_starts[1:])
        ):
            yield text_index, text_positions - self.starts[text_index]


class BloomFilter:
    """A blocked Bloom filter for 64-bit hashes that sets each hash's three bits in one cell."""

    def __init__(self, cell_count: int):
        self.cells = np.zeros(cell_count, np.uint64)

    @staticmethod
    def place(hashes: np.ndarray, cell_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's cell index and bitmask. ``cell_count`` must be a power of two."""
        one = np.uint64(1)
        bitmasks = (
            one << (hashes & 63)
            | one << (hashes >> 6 & 63)
            | one << (hashes >> 12 & 63)
        )
        return (hashes >> 32 & cell_count - 1).view(np.int64), bitmasks

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes to the filter."""
        np.bitwise_or.at(self.cells, *self.place(hashes, len(self.cells)))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with occasional false positives but no false negatives."""
        cell_indices, bitmasks = self.place(hashes, len(self.cells))
        return self.cells[cell_indices] & bitmasks == bitmasks
