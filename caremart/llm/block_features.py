"""Page feature extraction for the block classifier: tag paths, hashed words and shape features.

The meaning of tags, class names and words is learned by the network rather than hard-coded here.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import tanh
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from caremart.llm.html_blocks import LANDMARK_TAGS, Block, Element
from caremart.llm.words import hash_words, split_words

WORD_HASH_BUCKETS = 1 << 14
SHAPE_WIDTH = 8

_TEXT_SHARES = (0.1, 0.3, 0.6, 0.9)
_LINK_SHARES = (0.05, 0.25, 0.6)


class PageFeatures(NamedTuple):
    """Features for one or more pages, concatenated into flat arrays.

    Attributes:
        block_counts: Number of blocks per page.
        parents: Parent index of each element that contains text; a root is its own parent.
        names: Hashed feature names of those elements, with ``name_counts`` entries per element.
        leaves: Element index of each block.
        words: Hash bucket of each word, with ``word_counts`` entries per block.
        shapes: ``SHAPE_WIDTH`` numeric features per block.
    """

    block_counts: np.ndarray
    parents: np.ndarray
    names: np.ndarray
    name_counts: np.ndarray
    leaves: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    shapes: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[PageFeatures]) -> PageFeatures:
        """Concatenate ``parts``, offsetting element indices to keep them unique across pages."""
        offsets = np.cumsum([0, *(len(part.parents) for part in parts)])
        reindexed_parts = [
            part._replace(parents=part.parents + offset, leaves=part.leaves + offset)
            for part, offset in zip(parts, offsets)
        ]
        return cls(*map(np.concatenate, zip(*reindexed_parts)))


def extract_page_features(blocks: Sequence[Block]) -> PageFeatures:
    """Extract features from a page or a contiguous slice of it. ``blocks`` must not be empty."""
    words_by_block = [split_words(block.text.encode()) or [b""] for block in blocks]
    element_indices: dict[Element, int] = {}
    shapes, depth = [], 0
    for block, opened, word_count in zip(
        blocks, iter_opened_elements(blocks), map(len, words_by_block)
    ):
        for element in opened:
            element_indices[element] = len(element_indices)
        closed_count = depth + len(opened) - block.element.depth
        depth = block.element.depth
        length_features = (
            tanh(word_count / 4),
            tanh(word_count / 16),
            tanh(word_count / 64),
        )
        nesting_features = tanh(closed_count / 2), tanh(len(opened) / 2)
        sentence_features = block.text[0].isupper(), block.text[-1] in ".!?"
        shapes.append(
            (block.link_share, *length_features, *nesting_features, *sentence_features)
        )

    page_length = next(iter(element_indices)).characters
    name_hashes = [
        _element_name_hashes(element, page_length) for element in element_indices
    ]
    return PageFeatures(
        block_counts=np.array([len(blocks)]),
        parents=np.array(
            [element_indices.get(element.parent, 0) for element in element_indices]
        ),
        names=np.array(
            [name_hash for hashes in name_hashes for name_hash in hashes], np.uint64
        ),
        name_counts=np.array([len(hashes) for hashes in name_hashes]),
        leaves=np.array([element_indices[block.element] for block in blocks]),
        words=(
            hash_words([word for words in words_by_block for word in words])
            % WORD_HASH_BUCKETS
        ).astype(np.int16),
        word_counts=np.array([len(words) for words in words_by_block]),
        shapes=np.array(shapes, np.float32),
    )


def iter_opened_elements(blocks: Sequence[Block]) -> Iterator[list[Element]]:
    """Yield each block's ancestor elements that contain no earlier block, outermost first."""
    seen: set[Element | None] = {None}
    for block in blocks:
        opened, element = [], block.element
        while element not in seen:
            seen.add(element)
            opened.append(element)
            element = element.parent
        yield opened[::-1]


def _element_name_hashes(element: Element, page_length: int) -> tuple[int, ...]:
    text_bucket = bisect(_TEXT_SHARES, element.characters / page_length)
    link_bucket = bisect(_LINK_SHARES, element.linked / element.characters)
    return _hash_names(
        element.tag,
        element.hints,
        element.id_words,
        element.landmarks,
        text_bucket,
        link_bucket,
    )


@lru_cache(maxsize=4096)
def _hash_names(
    tag: str,
    hints: tuple[str, ...],
    id_words: int,
    landmarks: int,
    text: int,
    links: int,
) -> tuple[int, ...]:
    names = [tag, f"text:{text}", f"links:{links}", *(f".{hint}" for hint in hints)]
    names += [
        f"holds:{landmark}"
        for bit, landmark in enumerate(LANDMARK_TAGS)
        if landmarks >> bit & 1
    ]
    if id_words > 1:
        names.append(f"{tag}#phrase")
    return tuple(xxh3_64_intdigest(name.encode()) for name in names)
