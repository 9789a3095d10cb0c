"""T-occurrence search: find the sets that appear in at least T of a query's inverted lists.

Implements DivideSkip (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
searches", 2008). The L longest lists are set aside. A match must then appear in T - L of the short lists, which
are merged with a heap. Only these candidates are looked up in the long lists, by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

from haulsight.llm.arrays import lengths_to_offsets

# Cost of a probe relative to a merge step, as measured in the paper. Determines how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedLists:
    """Inverted index from each token to the sorted ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._set_offsets = lengths_to_offsets(self.sizes)
        _, self._tokens, self._list_lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._list_offsets = lengths_to_offsets(self._list_lengths)
        # Concatenated posting lists, with each entry encoded as token * number of sets + set id.
        self._postings = np.sort(
            self._tokens * len(sets) + np.repeat(np.arange(len(sets)), self.sizes)
        )
        self._members = memoryview(self._postings % len(sets))

    def search(
        self, query_id: int, min_overlaps: np.ndarray, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(i, overlap)`` for each candidate sharing at least ``min_overlaps[i]`` tokens with set ``query_id``.

        ``candidates`` must be in ascending order. The caller may remove ids from it between results to skip them.
        """
        threshold = int(min_overlaps[candidates].min())
        tokens = self._tokens[
            self._set_offsets[query_id] : self._set_offsets[query_id + 1]
        ]
        tokens = tokens[self._list_lengths[tokens] > 1]
        if len(tokens) < threshold:
            return
        tokens = tokens[np.argsort(self._list_lengths[tokens], kind="stable")]
        n_long = min(
            threshold - 1,
            int(
                threshold / (_PROBE_COST * math.log(self._list_lengths[tokens[-1]]) + 1)
            ),
        )
        short_list_ids, long_list_ids = np.split(tokens, [len(tokens) - n_long])

        cursors = list(
            zip(
                self._list_offsets[short_list_ids].tolist(),
                self._list_offsets[short_list_ids + 1].tolist(),
            )
        )
        for candidate, short_overlap in _merge_skip(
            self._members, cursors, threshold - n_long, candidates
        ):
            probes = long_list_ids * len(self.sizes) + candidate
            is_in_long_list = (
                self._postings.take(
                    np.searchsorted(self._postings, probes), mode="clip"
                )
                == probes
            )
            overlap = short_overlap + int(np.count_nonzero(is_in_long_list))
            if overlap >= min_overlaps[candidate]:
                yield candidate, overlap


def _merge_skip(
    members: Sequence[int],
    cursors: list[tuple[int, int]],
    threshold: int,
    candidates: list[int],
) -> Iterator[tuple[int, int]]:
    """Yield each candidate found in at least ``threshold`` of the lists ``members[pos:end]``, with its count.

    If the heap's top appears in too few lists, ``threshold - 1`` lists are popped in total. No id below the new top
    can reach the threshold, so those lists skip ahead to it.
    """
    heap: list[tuple[int, int, int]] = []
    target = 0
    while (candidate_index := bisect_left(candidates, target)) < len(candidates):
        for pos, end in cursors:
            if (
                pos := bisect_left(members, candidates[candidate_index], pos, end)
            ) < end:
                heappush(heap, (members[pos], pos, end))
        if len(heap) < threshold:
            return
        top, cursors = heap[0][0], []
        while heap and heap[0][0] == top:
            cursors.append(heappop(heap)[1:])
        if len(cursors) < threshold:
            cursors += [heappop(heap)[1:] for _ in range(threshold - 1 - len(cursors))]
            target = heap[0][0]
            continue
        candidate_index = bisect_left(candidates, top)
        if candidate_index < len(candidates) and candidates[candidate_index] == top:
            yield top, len(cursors)
        target = top + 1
