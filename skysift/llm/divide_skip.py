"""T-occurrence search over the inverted index of one document shard.

DivideSkip is from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008). This implementation collapses identical posting lists, such as those from a shared
passage, into one weighted list.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from skysift.llm.hashing import HashGroups, mix64

# The paper's coefficient for how many lists to probe rather than merge.
MU = 0.0085


class InvertedIndex:
    """An index from shingles to posting lists, with documents numbered from 0 in input order."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        self._n_docs = len(counts)
        docs = np.repeat(np.arange(self._n_docs), counts)
        groups = HashGroups(shingles)
        self._shingles = shingles[groups.leaders]
        self._docs = docs[groups.order]
        self._starts = groups.starts
        self._lengths = groups.sizes
        identical_lists = HashGroups(groups.totals(mix64(docs + 1)))
        self._stand_in = identical_lists.spread(identical_lists.leaders)
        # Store all posting lists in one sorted array so a single call can probe many of them.
        key_offsets = np.arange(len(groups.sizes)) * self._n_docs
        self._postings = np.repeat(key_offsets, groups.sizes) + self._docs

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[int]:
        """Yield each candidate that shares at least ``min_overlaps[doc]`` shingles with the query.

        The caller may clear entries in ``is_candidate`` during iteration to skip those documents.
        """
        if not is_candidate.any():
            return
        indices = np.searchsorted(self._shingles, query, "right") - 1
        matched_lists = self._stand_in[indices[self._shingles[indices] == query]]
        if len(matched_lists) < (threshold := int(min_overlaps[is_candidate].min())):
            return
        lists, weights = np.unique(matched_lists, return_counts=True)
        longest_first = np.argsort(-self._lengths[lists])
        lists = lists[longest_first]
        weights = weights[longest_first]
        max_long_weight = min(
            threshold - 1, threshold / (MU * math.log2(self._lengths[lists[0]]) + 1)
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, "right")
        long_offsets = lists[:n_long] * self._n_docs
        long_weights = weights[:n_long]
        spans = zip(
            self._starts[lists[n_long:]].tolist(),
            self._lengths[lists[n_long:]].tolist(),
        )
        short_lists = [
            self._docs.data[start : start + length] for start, length in spans
        ]
        short_threshold = threshold - int(long_weights.sum())
        for doc, count in _merge_skip(
            short_lists, weights[n_long:].tolist(), short_threshold, is_candidate
        ):
            probes = long_offsets + doc
            found = (
                self._postings[np.searchsorted(self._postings, probes, "right") - 1]
                == probes
            )
            if count + long_weights[found].sum() >= min_overlaps[doc]:
                yield doc


def _merge_skip(
    posting_lists: list[memoryview],
    weights: list[int],
    threshold: int,
    is_candidate: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield ``(doc, weight)`` for candidates whose total list weight is at least ``threshold``."""
    heap = [(docs[0], list_idx) for list_idx, docs in enumerate(posting_lists)]
    heapify(heap)
    while heap:
        doc, count, popped = heap[0][0], 0, []
        while heap and heap[0][0] == doc:
            popped.append(heappop(heap)[1])
            count += weights[popped[-1]]
        if count >= threshold:
            if is_candidate[doc]:
                yield doc, count
            target = doc + 1
        else:
            # Skip to the head of the list that reaches the threshold; no earlier doc can qualify.
            while heap and count + weights[heap[0][1]] < threshold:
                popped.append(heappop(heap)[1])
                count += weights[popped[-1]]
            target = heap[0][0] if heap else len(is_candidate)
        target = is_candidate.tobytes().find(1, target)
        if target < 0:
            return
        for list_idx in popped:
            docs = posting_lists[list_idx]
            if (pos := bisect_left(docs, target)) < len(docs):
                heappush(heap, (docs[pos], list_idx))
