"""Top-k query evaluation on one index segment: term-at-a-time, then document-at-a-time.

Short posting lists are summed into accumulators, which are then treated as one more list, with its
own upper bound, alongside the long ones (Fontoura et al., 2011). MaxScore (Turtle and Flood, 1995)
traverses these lists and skips only documents that the bounds rule out, so the result is exact.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_END_SENTINEL = 2**62


class PostingList(NamedTuple):
    """Sorted document indices (`places`) ending in _END_SENTINEL, their scores and the maximum."""

    places: np.ndarray
    scores: np.ndarray
    bound: int

    @classmethod
    def of(cls, places: np.ndarray, scores: np.ndarray) -> PostingList:
        bound = int(scores.max(initial=0))
        return cls(
            np.append(places, np.int64(_END_SENTINEL)), np.append(scores, 0), bound
        )

    def scores_at(self, places: np.ndarray) -> np.ndarray:
        """Return this list's score for each given document, or 0 if the document is absent."""
        indices = self.places.searchsorted(places)
        return self.scores[indices] * (self.places[indices] == places)


def top_k_documents(
    lists: Sequence[PostingList], k: int, max_short_length: int
) -> list[tuple[int, int]]:
    """Return (score, document index) for the top `k` positive totals, breaking ties by index."""
    accumulators = _merge_posting_lists(
        [plist for plist in lists if len(plist.places) - 1 <= max_short_length]
    )
    iterators = [
        accumulators,
        *(plist for plist in lists if len(plist.places) - 1 > max_short_length),
    ]
    threshold = 0
    if len(accumulators.places) > k:
        # Seed the threshold with the top accumulators' full scores so pruning starts immediately.
        top_docs = accumulators.places[np.argpartition(accumulators.scores, -k)[-k:]]
        threshold = max(
            int(sum(plist.scores_at(top_docs) for plist in iterators).min()) - 1, 0
        )
    return _max_score_search(
        sorted(iterators, key=lambda plist: plist.bound), k, threshold
    )


def _merge_posting_lists(lists: Sequence[PostingList]) -> PostingList:
    if not lists:
        return PostingList.of(np.empty(0, np.int64), np.empty(0, np.int64))
    doc_indices = np.unique(np.concatenate([plist.places for plist in lists]))
    sums = np.zeros(len(doc_indices), np.int64)
    for plist in lists:
        sums[doc_indices.searchsorted(plist.places)] += plist.scores
    return PostingList(doc_indices, sums, int(sums.max()))


def _max_score_search(
    lists: Sequence[PostingList], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Return the top `k` documents above `threshold`, given lists sorted by ascending upper bound.

    The first lists, whose cumulative bound does not exceed the threshold, are non-essential and
    generate no candidates. They are only probed, by binary search, for candidates from the
    essential lists, and only while the candidate can still exceed the threshold.
    """
    doc_indices = [memoryview(plist.places) for plist in lists]
    scores = [memoryview(plist.scores) for plist in lists]
    cumulative_bounds = list(accumulate(plist.bound for plist in lists))
    cursors = [0] * len(lists)
    heap = []
    first_essential = bisect_right(cumulative_bounds, threshold)
    next_doc = min(
        (indices[0] for indices in doc_indices[first_essential:]), default=_END_SENTINEL
    )
    while next_doc < _END_SENTINEL:
        candidate, next_doc, score = next_doc, _END_SENTINEL, 0
        for i in range(first_essential, len(lists)):
            if doc_indices[i][cursors[i]] == candidate:
                score += scores[i][cursors[i]]
                cursors[i] += 1
            next_doc = min(next_doc, doc_indices[i][cursors[i]])
        for i in reversed(range(first_essential)):
            if score + cumulative_bounds[i] <= threshold:
                break
            cursors[i] = pos = bisect_left(doc_indices[i], candidate, cursors[i])
            if doc_indices[i][pos] == candidate:
                score += scores[i][pos]
        if score > threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -candidate)
            )
            if len(heap) == k:
                threshold = heap[0][0]
                first_essential = bisect_right(cumulative_bounds, threshold)
    return [(score, -negated_index) for score, negated_index in heap]
