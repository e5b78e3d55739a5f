"""Top-k retrieval for a single query over one index segment.

Implements the hybrid strategy from Fontoura et al., "Evaluation strategies for top-k queries over
memory-resident inverted indexes" (2011). Short posting lists are summed term-at-a-time into
accumulators. These provide an initial score threshold, then act as one more posting list, with its
own upper bound, in a document-at-a-time MaxScore traversal that skips through the long lists.
Documents are processed in fixed-size batches so that numpy can vectorise the scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

STRIDE = 4096


class Postings(NamedTuple):
    """A posting list of ascending document ``numbers``, each scoring ``factor`` times its impact.

    ``bound`` is an upper bound on these scores.
    """

    numbers: np.ndarray
    impacts: np.ndarray
    factor: int
    bound: int

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the document numbers in the range ``[start, end)``."""
        return self.numbers[slice(*self.numbers.searchsorted([start, end]))]

    def scores_of(self, candidates: np.ndarray) -> np.ndarray:
        """Look up each candidate's score in this list by binary search, returning 0 if absent."""
        indices = np.minimum(
            self.numbers.searchsorted(candidates), len(self.numbers) - 1
        )
        return (
            (self.numbers[indices] == candidates) * self.impacts[indices] * self.factor
        )


class TopK:
    """Tracks the top ``size`` documents, ordered by descending score, then id with nulls last."""

    def __init__(self, size: int):
        self.size = size
        self.scores = self.ids = np.empty(0, np.int64)
        self.unnamed = np.empty(0, bool)

    @property
    def threshold(self) -> int:
        """The minimum score that can enter the top k. Inclusive, since ties are broken by id."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        """Merge fully scored documents into the top k. ``unnamed`` is the null mask for ``ids``."""
        scores = np.append(self.scores, scores)
        ids = np.append(self.ids, ids)
        unnamed = np.append(self.unnamed, unnamed)
        top_idx = np.lexsort((ids, unnamed, -scores))[: self.size]
        self.scores, self.ids, self.unnamed = (
            scores[top_idx],
            ids[top_idx],
            unnamed[top_idx],
        )


def merge_postings(lists: Sequence[Postings]) -> Postings:
    """Merge posting lists by summing scores per document. Each list is read in full."""
    doc_numbers = np.unique(np.concatenate([postings.numbers for postings in lists]))
    scores = np.zeros(len(doc_numbers), np.int64)
    for postings in lists:
        scores[doc_numbers.searchsorted(postings.numbers)] += (
            postings.impacts * postings.factor
        )
    return Postings(doc_numbers, scores, 1, int(scores.max()))


def rank_segment(
    short_lists: Sequence[Postings],
    long_lists: Sequence[Postings],
    ids: np.ndarray,
    unnamed: np.ndarray,
    top_k: TopK,
) -> None:
    """Score a segment and update ``top_k`` in place, pruning documents that cannot qualify."""
    lists = list(long_lists)
    threshold = top_k.threshold
    if short_lists:
        lists.append(accumulators := merge_postings(short_lists))
        if len(partial_scores := accumulators.impacts) >= top_k.size:
            threshold = max(
                threshold, np.partition(partial_scores, -top_k.size)[-top_k.size]
            )
    lists.sort(key=lambda postings: postings.bound)
    # Entry i is an upper bound on a document's total score from lists[:i].
    cumulative_bounds = np.cumsum([0, *(postings.bound for postings in lists)])

    for start in range(0, len(ids), STRIDE):
        # Non-essential lists, whose combined bound is below the threshold, generate no candidates.
        essential_lists = lists[cumulative_bounds.searchsorted(threshold) - 1 :]
        if not essential_lists:
            return
        matches = [
            postings.between(start, start + STRIDE) for postings in essential_lists
        ]
        candidates = np.unique(np.concatenate(matches))
        scores = np.zeros(len(candidates), np.int64)
        for postings, remaining_bound in zip(
            reversed(lists), cumulative_bounds[-2::-1]
        ):
            scores += postings.scores_of(candidates)
            is_competitive = scores >= threshold - remaining_bound
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            if not len(candidates):
                break
        else:
            top_k.offer(scores, ids[candidates], unnamed[candidates])
            threshold = max(threshold, top_k.threshold)
