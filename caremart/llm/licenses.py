"""Licence notice detection using MinHash LSH over sliding windows.

Templates are grouped into size classes. A class with templates of up to ``stride`` shingles scans
text in windows of twice that length, advancing by ``stride``, so every notice fits entirely in some
window. A window and a template form a candidate pair if their MinHash signatures agree in a band.
Candidates are verified by computing exact containment on the unhashed shingles. Every shingle with
a version or restriction must be present, since one such word can change the licence.

The containment threshold implies a lower bound on Jaccard similarity. Each class uses enough bands
to keep the false negative rate at that similarity below ``miss_rate``.

Templates are shipped with the tasks in size-bounded chunks, so a scan needs no shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.frames import unique_column_name
from caremart.llm.license_templates import (
    COMMON_TEMPLATES,
    ALL_RIGHTS_RESERVED,
    LICENSE_CATEGORIES,
    Template,
)
from caremart.llm.words import (
    HashedTexts,
    BloomFilter,
    hash_words,
    shingle_hashes,
    split_words,
)
from caremart.llm.workers import with_text_fields
from caremart.storage import materialize

NO_LICENSE = "none"

_FINDINGS_SCHEMA = (
    "licenses array<string>, terms string, "
    "notices array<struct<license: string, start: long, end: long, containment: double>>"
)
# UTF-8 encoded Latin-1 symbols (e.g. no-break space) and typographic quotes, dashes and spaces.
_UTF8_PUNCTUATION_PATTERN = re.compile(rb"\xc2[\xa0-\xbf]|\xe2\x80[\x80-\xbf]")
_DIGIT_PATTERN = re.compile(rb"[0-9]")
_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class MatchingConfig:
    """Match threshold and LSH parameters for comparing windows with templates.

    Attributes:
        shingle_words: The number of words per shingle; the shortest notices have two words.
        containment: The minimum fraction of a template's distinct shingles a window must contain.
        band_rows: The number of MinHash values per band.
        miss_rate: The maximum probability that a matching window shares no band with its template.
    """

    shingle_words: int = 2
    containment: float = 0.8
    band_rows: int = 2
    miss_rate: float = 1e-5
    seed: int = 0

    def required(self, num_shingles: int) -> int:
        """Return how many of a template's distinct shingles are required for a match."""
        return math.ceil(round(self.containment * num_shingles, 9))

    def bands(self, num_shingles: int, window_size: int) -> int:
        """Return the band count needed for a template's distinct shingles and the window size."""
        min_overlap = self.required(num_shingles)
        jaccard = min_overlap / (window_size + num_shingles - min_overlap)
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(jaccard**self.band_rows))
        )


class _IndexEntry(NamedTuple):
    template: Template
    shingles: frozenset[bytes]
    decisive: frozenset[bytes]
    hashes: np.ndarray


class _NoticeMatch(NamedTuple):
    """A template match. When matches overlap, the greater in tuple order takes precedence."""

    is_versioned: bool
    shared: int
    containment: float
    strictness: int
    license: str
    start: int
    end: int


class _SizeClass:
    """An LSH band index of the templates with at most ``stride`` shingles."""

    def __init__(
        self, stride: int, entries: Sequence[_IndexEntry], config: MatchingConfig
    ):
        self.stride, self._entries = stride, entries
        self.known = _build_hash_filter(entries)
        self._fewest_shared = min(
            config.required(len(entry.shingles)) for entry in entries
        )
        self._bands = max(
            config.bands(len(entry.shingles), 2 * stride) for entry in entries
        )
        rng = np.random.default_rng([config.seed, stride])
        shape = (2, self._bands * config.band_rows)
        self._salts, self._multipliers = (
            rng.integers(2**64, size=shape, dtype=np.uint64) | 1
        )
        keys = np.concatenate([self._band_keys(entry.hashes) for entry in entries])
        order = np.argsort(keys)
        self._keys, self._owners = keys[order], order // self._bands

    def window_starts(self, hit_positions: np.ndarray) -> list[int]:
        """Return the start offsets of windows with enough Bloom filter hits to match a template."""
        stride_ids = hit_positions // self.stride
        windows, counts = np.unique(
            np.concatenate([stride_ids - 1, stride_ids]), return_counts=True
        )
        return (
            windows[(windows >= 0) & (counts >= self._fewest_shared)] * self.stride
        ).tolist()

    def candidates(self, window_hashes: np.ndarray) -> list[_IndexEntry]:
        """Return the entries that share an LSH band with a window of shingle hashes."""
        keys = self._band_keys(window_hashes)
        left = np.searchsorted(self._keys, keys)
        right = np.searchsorted(self._keys, keys, "right")
        buckets = zip(left[left < right].tolist(), right[left < right].tolist())
        entry_indices = {
            i for start, stop in buckets for i in self._owners[start:stop].tolist()
        }
        return [self._entries[i] for i in entry_indices]

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        signature = np.full(len(self._salts), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            salted = shingles[start : start + _SHINGLES_PER_STEP, None] ^ self._salts
            signature = np.minimum(signature, (salted * self._multipliers).min(axis=0))
        return signature.reshape(-1, self._bands).sum(axis=0)


class LicenseIndex:
    """An index of licence templates for matching against texts."""

    def __init__(
        self, templates: Sequence[Template], config: MatchingConfig = MatchingConfig()
    ):
        self._matching = config
        shingle_size = config.shingle_words
        by_stride = defaultdict(list)
        for template in templates:
            words = split_words(_plain(template.text.encode()))
            if len(words) < shingle_size or template.terms not in LICENSE_CATEGORIES:
                raise ValueError(
                    f"{template} needs {shingle_size} words and terms out of {LICENSE_CATEGORIES}"
                )
            shingles, hashes = _build_shingles(words, shingle_size), shingle_hashes(
                hash_words(words), shingle_size
            )
            required_words = set(split_words(template.decisive.encode()))
            required_shingles = frozenset(
                s for s in shingles if required_words.intersection(s.split())
            )
            entry = _IndexEntry(
                template, frozenset(shingles), required_shingles, hashes
            )
            by_stride[1 << (len(hashes) - 1).bit_length()].append(entry)
        self._known = _build_hash_filter(
            [entry for entries in by_stride.values() for entry in entries]
        )
        self._classes = [
            _SizeClass(*stride_group, config) for stride_group in by_stride.items()
        ]

    def scan(self, texts: Sequence[bytes]) -> list[tuple]:
        """Return the licences, most restrictive category and notices for each text."""
        return [_resolve_matches(matches) for matches in self._matches(texts)]

    def list_matches(self, texts: Sequence[bytes]) -> list[tuple[str]]:
        """Serialize each text's matches as JSON Lines, to be resolved across template chunks."""
        return [
            ("".join(f"{json.dumps(m)}\n" for m in matches),)
            for matches in self._matches(texts)
        ]

    def _matches(self, texts: Sequence[bytes]) -> list[list[_NoticeMatch]]:
        texts, shingle_size = [
            _plain(text) for text in texts
        ], self._matching.shingle_words
        hashed = HashedTexts(texts)
        matches = [[] for _ in texts]
        shingles = shingle_hashes(hashed.words, shingle_size)
        candidate_idx = np.flatnonzero(self._known.passes(shingles))
        for size_class in self._classes:
            hit_mask = np.zeros(len(shingles), bool)
            hit_mask[candidate_idx] = size_class.known.passes(shingles[candidate_idx])
            for text_idx, hit_positions in hashed.by_text(hit_mask, shingle_size):
                if starts := size_class.window_starts(hit_positions):
                    matches[text_idx] += self._verified(
                        size_class, split_words(texts[text_idx]), starts
                    )
        return matches

    def _verified(
        self, size_class: _SizeClass, words: Sequence[bytes], starts: Sequence[int]
    ) -> Iterator[_NoticeMatch]:
        shingle_size = self._matching.shingle_words
        for start in starts:
            window_words = words[
                start : start + 2 * size_class.stride + shingle_size - 1
            ]
            window = _build_shingles(window_words, shingle_size)
            hashes = shingle_hashes(hash_words(window_words), shingle_size)
            for (
                template,
                template_shingles,
                required_shingles,
                _,
            ) in size_class.candidates(hashes):
                shared = template_shingles.intersection(window)
                if (
                    len(shared) >= self._matching.required(len(template_shingles))
                    and required_shingles <= shared
                ):
                    first, last = _find_covering_span(window, shared)
                    yield _NoticeMatch(
                        any(map(_DIGIT_PATTERN.search, required_shingles)),
                        len(shared),
                        len(shared) / len(template_shingles),
                        LICENSE_CATEGORIES.index(template.terms),
                        template.license,
                        start + first,
                        start + last + shingle_size,
                    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    config: MatchingConfig = MatchingConfig(),
    text_col: str = "text",
    part_bytes: int = 1 << 18,
) -> DataFrame:
    """Scan the full text of each document for licence notices and add the results as columns.

    Case, punctuation and line breaks are ignored. Overlaps are resolved by preferring versioned
    matches, then more shared shingles, higher containment, and the more restrictive category. Null
    and empty texts have no licence. All rows are preserved, including duplicates, and existing
    columns with an output name are overwritten. Each ``part_bytes`` chunk of templates costs one
    materialized pass over the data; chunking does not change the result.

    Returns:
        The input rows with ``licenses`` (sorted identifiers), ``terms`` and ``notices`` (each
        match's ``license``, ``containment`` and word offsets from ``start`` to ``end``, exclusive).
        ``terms`` is the most restrictive category granted, falling back to that of a standalone
        'All rights reserved', then to ``none``.
    """
    if len(chunks := _parts(templates, part_bytes)) == 1:
        return with_text_fields(
            docs, text_col, LicenseIndex(*chunks, config).scan, _FINDINGS_SCHEMA
        )
    matches_col = unique_column_name(docs, "matches")
    new_matches_col = unique_column_name(docs, "new")
    matches_df = docs.withColumn(matches_col, F.lit(""))
    for chunk in chunks:
        index = LicenseIndex(chunk, config)
        scanned_df = with_text_fields(
            matches_df, text_col, index.list_matches, f"{new_matches_col} string"
        )
        matches_df = materialize(
            scanned_df.withColumn(
                matches_col, F.concat(matches_col, new_matches_col)
            ).drop(new_matches_col)
        )
    return with_text_fields(
        matches_df, matches_col, _resolve_serialized_matches, _FINDINGS_SCHEMA
    ).drop(matches_col)


def _parts(templates: Sequence[Template], part_bytes: int) -> list[list[Template]]:
    chunks, offset = defaultdict(list), 0
    for template in templates:
        chunks[offset // part_bytes].append(template)
        offset += len(template.text)
    return list(chunks.values())


def _build_hash_filter(entries: Sequence[_IndexEntry]) -> BloomFilter:
    hashes = np.unique(np.concatenate([entry.hashes for entry in entries]))
    bloom_filter = BloomFilter(1 << (16 * len(hashes)).bit_length())
    bloom_filter.add(hashes)
    return bloom_filter


def _plain(text: bytes) -> bytes:
    return (
        _UTF8_PUNCTUATION_PATTERN.sub(b" ", text)
        if 0xC2 in text or 0xE2 in text
        else text
    )


def _build_shingles(words: Sequence[bytes], shingle_size: int) -> list[bytes]:
    return [
        b" ".join(words[i : i + shingle_size])
        for i in range(len(words) - shingle_size + 1)
    ]


def _find_covering_span(
    window: list[bytes], shared: frozenset[bytes]
) -> tuple[int, int]:
    """Return the inclusive bounds of the earliest minimal span covering all shared shingles."""
    last_seen: dict[bytes, int] = {}
    for position, shingle in enumerate(window):
        if shingle in shared:
            last_seen[shingle] = position
            if len(last_seen) == len(shared):
                break
    return min(last_seen.values()), max(last_seen.values())


def _resolve_serialized_matches(listings: Sequence[bytes]) -> list[tuple]:
    return [
        _resolve_matches(_NoticeMatch(*json.loads(line)) for line in jsonl.splitlines())
        for jsonl in listings
    ]


def _resolve_matches(matches: Iterable[_NoticeMatch]) -> tuple:
    """Resolve overlapping matches by precedence and return the licences, category and notices."""
    covered, selected = set(), []
    for notice in sorted(set(matches), reverse=True):
        if covered.isdisjoint(span := range(notice.start, notice.end)):
            covered.update(span)
            selected.append(notice)
    selected.sort(key=lambda notice: notice.start)
    effective = [
        notice for notice in selected if notice.license != ALL_RIGHTS_RESERVED
    ] or selected
    return (
        sorted({notice.license for notice in selected}),
        (
            LICENSE_CATEGORIES[max(notice.strictness for notice in effective)]
            if effective
            else NO_LICENSE
        ),
        [
            (notice.license, notice.start, notice.end, notice.containment)
            for notice in selected
        ],
    )
