"""Simple-8b encoding of token ids.

The top four bits of each 64-bit word are a selector that gives the number of equal-width values in
the remaining 60 bits. Small values pack more densely, so each id is first replaced by its rank in a
dictionary of the most frequent ids. Code 0 is the *escape* code: it refers to the next id in a
separate uncompressed list, so that a rare id does not increase the bit width of its neighbours.

Ids are split into *blocks* of ``BLOCK_IDS``. Words never cross a block boundary, and each block's
word and escape offsets are stored. This allows any range to be decoded independently and packing to
be vectorized across blocks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 1024
DICTIONARY_IDS = 4095
_RANKED_ID_LIMIT = 1 << 20
_PAYLOAD_BITS = 60
_BIT_LENGTHS = np.array(
    [code.bit_length() for code in range(DICTIONARY_IDS + 1)], np.uint8
)


class PackedIds(NamedTuple):
    """An encoded id sequence. Each offset array has one entry per block plus an end offset."""

    dictionary: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``, unpacking only the required blocks."""
        n_blocks = len(self.word_offsets) - 1
        start_block = min(start // BLOCK_IDS, n_blocks)
        end_block = n_blocks if stop is None else min(-(-stop // BLOCK_IDS), n_blocks)
        codes = _unpack(
            self.words[self.word_offsets[start_block] : self.word_offsets[end_block]]
        )
        ids = np.insert(self.dictionary, 0, 0)[codes]
        ids[codes == 0] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        offset = start_block * BLOCK_IDS
        return ids[start - offset : None if stop is None else stop - offset]


def encode(ids: np.ndarray) -> PackedIds:
    """Encode any sequence of unsigned 32-bit ids."""
    clipped_ids = np.minimum(ids, _RANKED_ID_LIMIT).astype(np.intp)
    id_counts = np.bincount(clipped_ids, minlength=1)
    repeated_ids = np.flatnonzero(id_counts[:_RANKED_ID_LIMIT] > 1)
    dictionary = repeated_ids[
        np.argsort(-id_counts[repeated_ids], kind="stable")[:DICTIONARY_IDS]
    ]
    id_to_code = np.zeros(len(id_counts), np.uint16)
    id_to_code[dictionary] = np.arange(1, len(dictionary) + 1)
    codes = id_to_code[clipped_ids]

    starts, selectors = _choose_words(_BIT_LENGTHS[codes])
    escape_positions = np.flatnonzero(codes == 0)
    block_starts = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    return PackedIds(
        dictionary.astype(np.uint32),
        np.searchsorted(starts, block_starts),
        np.searchsorted(escape_positions, block_starts),
        _pack(codes, starts, selectors),
        ids[escape_positions].astype(np.uint32),
    )


def _choose_words(widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily group values into words and return each word's start position and selector."""
    selectors = _best_selectors(widths)
    is_word_start = np.zeros(len(widths), bool)
    cursors = np.arange(0, len(widths), BLOCK_IDS)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS != 0) & (cursors < len(widths))]
    starts = np.flatnonzero(is_word_start)
    return starts, selectors[starts]


def _best_selectors(widths: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values for a word starting at each position."""
    sentinel_width = _PAYLOAD_BITS + 1
    padded_widths = np.pad(
        widths, (0, -len(widths) % BLOCK_IDS), constant_values=sentinel_width
    )
    window_max = padded_widths.reshape(-1, BLOCK_IDS)
    window_size = 1
    selectors = np.full(window_max.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    # The window size at most doubles each step, so two previous windows cover the new one.
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1].tolist(), SELECTOR_BIT_WIDTHS[-2::-1].tolist()
    ):
        previous_max = window_max
        shift = count - window_size
        window_max = np.full_like(previous_max, sentinel_width)
        window_size = count
        np.maximum(
            previous_max[:, :-shift],
            previous_max[:, shift:],
            out=window_max[:, :-shift],
        )
        selectors -= window_max <= width
    return selectors.ravel()


def _pack(codes: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, slots, shifts, _ in _iter_selector_layouts(selectors):
        words[word_indices] |= np.bitwise_or.reduce(
            codes[starts[word_indices] + slots] << shifts, axis=0
        )
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = SELECTOR_COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    codes = np.zeros(counts.sum(), np.intp)
    for word_indices, slots, shifts, mask in _iter_selector_layouts(selectors):
        codes[starts[word_indices] + slots] = (
            words[word_indices] >> shifts & mask
        ).view(np.int64)
    return codes


def _iter_selector_layouts(selectors: np.ndarray):
    """Yield word indices, slot indices, shifts and mask for each nonzero-width selector in use."""
    for selector, (count, width) in enumerate(
        zip(SELECTOR_COUNTS.tolist(), SELECTOR_BIT_WIDTHS.tolist())
    ):
        if width and len(word_indices := np.flatnonzero(selectors == selector)):
            slots = np.arange(count)[:, None]
            yield word_indices, slots, (slots * width).astype(np.uint64), (
                1 << width
            ) - 1
