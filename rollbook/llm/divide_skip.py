"""T-occurrence search in the inverted index of one block of sets.

The algorithms are MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008).
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from rollbook.llm.texts import lengths_to_offsets, offsets_to_parent_indices

# The paper's coefficient for choosing how many posting lists count as long.
_MU = 0.0085


class InvertedIndex:
    """Maps each element shared by multiple sets to a sorted posting list of set ids."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        set_ids = offsets_to_parent_indices(lengths_to_offsets(self.sizes))
        _, list_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = lengths[list_ids] > 1
        set_ids = set_ids[is_shared]
        self._lists = list_ids[is_shared]
        self.shared_sizes = np.bincount(set_ids, minlength=len(sets))
        self._set_bounds = lengths_to_offsets(self.shared_sizes)
        self._list_bounds = lengths_to_offsets(lengths * (lengths > 1))
        # Concatenate the posting lists into one sorted array so that many can be probed in one call.
        self._entries = np.sort(self._lists * len(sets) + set_ids)
        self._members = memoryview(self._entries % len(sets))

    def search(
        self, query: int, min_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[int]:
        """Yield ascending ids of candidate sets whose overlap with the query meets their ``min_overlaps`` threshold.

        The short posting lists are merged, and sets that occur often enough in them are looked up in the long lists.
        The caller may clear entries of ``candidate_mask`` during iteration; the merge then skips those sets.
        """
        list_ids = self._lists[self._set_bounds[query] : self._set_bounds[query + 1]]
        lengths = self._list_bounds[list_ids + 1] - self._list_bounds[list_ids]
        threshold = int(min_overlaps[candidate_mask].min())
        n_long = min(
            threshold - 1,
            int(threshold / (_MU * math.log2(lengths.max(initial=1)) + 1)),
        )
        long_lists, short_lists = np.split(list_ids[np.argsort(-lengths)], [n_long])
        base_keys = np.sort(long_lists) * len(self.sizes)
        for set_id, occurrences in self._merge_skip(
            short_lists, threshold - n_long, candidate_mask
        ):
            probe_keys = base_keys + set_id
            found = (
                self._entries.take(
                    np.searchsorted(self._entries, probe_keys), mode="clip"
                )
                == probe_keys
            )
            if occurrences + np.count_nonzero(found) >= min_overlaps[set_id]:
                yield set_id

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, occurrences)`` for each candidate in at least ``threshold`` of the posting lists."""
        postings = self._members
        ranges = zip(
            self._list_bounds[list_ids].tolist(),
            self._list_bounds[list_ids + 1].tolist(),
        )
        heap = [(postings[offset], offset, end) for offset, end in ranges]
        heapq.heapify(heap)
        while (
            len(heap) >= threshold
            and (remaining_mask := candidate_mask[heap[0][0] :]).any()
        ):
            min_id = heap[0][0]
            target_id = min_id + max(1, int(remaining_mask.argmax()))
            popped = []
            while heap and heap[0][0] < target_id:
                popped.append(heapq.heappop(heap))
            if len(popped) < threshold:
                # No set id below the T-th smallest list head (T = threshold) can occur in enough lists.
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                target_id = heap[0][0]
            elif remaining_mask[0]:
                yield min_id, len(popped)
                if not candidate_mask[target_id:].any():
                    return
            for _, offset, end in popped:
                if (offset := bisect_left(postings, target_id, offset, end)) < end:
                    heapq.heappush(heap, (postings[offset], offset, end))


def merge_similar_sets(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    required_overlap: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge the groups of sets that meet the overlap threshold. Each merged group takes the label of its first set.

    Each set is compared only with earlier sets that have a different label. A group of near duplicates therefore
    costs one successful probe per member, not one per pair.
    """
    index = InvertedIndex(sets)
    _, first_indices, label_ids = np.unique(
        labels, return_index=True, return_inverse=True
    )
    groups = first_indices[label_ids]
    for query in range(1, len(sets)):
        min_overlaps = required_overlap(index.sizes[:query] + index.sizes[query])
        passes_size_filter = (
            np.minimum(index.shared_sizes[:query], index.shared_sizes[query])
            >= min_overlaps
        )
        candidate_mask = passes_size_filter & (groups[:query] != groups[query])
        if candidate_mask.any():
            for match_id in index.search(query, min_overlaps, candidate_mask):
                target_group, source_group = sorted((groups[match_id], groups[query]))
                groups[groups == source_group] = target_group
                candidate_mask &= groups[:query] != target_group
    return labels[groups]
