"""Prefix tree search for similar sets, run locally within each task of the Jaccard join."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from citydesk.llm.arrays import lengths_to_offsets

# Maximum number of n-gram bitmaps to unpack at a time.
_NGRAMS_PER_BATCH = 4_096


class OrderedSets:
    """N-gram sets stored as prefix tree paths, with n-grams ordered by ascending frequency.

    N-grams that occur in only one set are omitted from its path, as they add to no overlap.
    """

    def __init__(self, grams: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes.astype(np.int64)
        _, gram_ids, counts = np.unique(grams, return_inverse=True, return_counts=True)
        ranks = np.argsort(np.argsort(counts, kind="stable")) - np.count_nonzero(
            counts == 1
        )
        ranks = ranks[gram_ids]
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        ranks, set_ids = ranks[ranks >= 0], set_ids[ranks >= 0]
        self._stride = max(np.count_nonzero(counts > 1), 1)
        self._entries = np.sort(set_ids * self._stride + ranks)
        offsets = lengths_to_offsets(np.bincount(set_ids, minlength=len(sizes)))
        self._ends = offsets[1:]
        self.paths = np.split(self._entries % self._stride, offsets[1:-1])
        self._bitmaps = np.zeros((self._stride, (len(sizes) + 7) // 8), np.uint8)
        np.add.at(
            self._bitmaps,
            (ranks, set_ids >> 3),
            (128 >> (set_ids & 7)).astype(np.uint8),
        )

    def held(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Count how many of the n-grams in ``ranks`` each given set contains."""
        counts = np.zeros(len(set_ids), np.int64)
        for start in range(0, len(ranks), _NGRAMS_PER_BATCH):
            bits = np.unpackbits(
                self._bitmaps[ranks[start : start + _NGRAMS_PER_BATCH]], axis=1
            )
            counts += bits.sum(axis=0, dtype=np.uint16)[set_ids]
        return counts

    def remaining(self, set_ids: np.ndarray, min_rank: int) -> np.ndarray:
        """Count the n-grams in each given set whose rank is at least ``min_rank``."""
        return self._ends[set_ids] - self._entries.searchsorted(
            set_ids * self._stride + min_rank
        )


def find_similar_sets(
    sets: OrderedSets,
    indexed_ids: np.ndarray,
    probes: np.ndarray | None,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (indexed set id, probe ids, overlap sizes) for matches at or above the threshold.

    If ``probes`` is None, self-join the indexed sets, comparing each pair once.

    The sorted paths form an implicit prefix tree, where each node is a range of paths with a common
    prefix. All probes traverse it together, and a probe's overlap with a prefix is computed once
    per subtree. A subtree is pruned for a probe if the remaining length of its own path, or of the
    subtree's longest path, is too short to reach the overlap the subtree's smallest set requires.
    """
    order = [set_id for set_id in indexed_ids if len(sets.paths[set_id])]
    order = np.array(
        sorted(order, key=lambda set_id: sets.paths[set_id].astype(">u4").tobytes())
    )
    if not len(order):
        return
    paths = [sets.paths[set_id] for set_id in order]
    sizes = sets.sizes[order]
    lengths = np.array([len(path) for path in paths])
    prefix_lengths = np.array(
        [_common_prefix_length(*pair) for pair in zip(paths, paths[1:])], np.int64
    )
    positions = np.full(len(sets.sizes), -1)
    if probes is None:
        probes, positions[order] = order, np.arange(len(order))

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    stack = [(0, len(order), 0, probes, np.zeros(len(probes), np.int64))]
    while stack:
        start, end, depth, probes, overlap = stack.pop()
        is_leaf = end - start == 1
        branch_depth = (
            lengths[start] if is_leaf else prefix_lengths[start : end - 1].min()
        )
        edge = paths[start][depth:branch_depth]
        is_candidate = positions[probes] < end - 1
        if len(edge):
            max_gain = np.minimum(
                sets.remaining(probes, edge[0]), lengths[start:end].max() - depth
            )
            is_candidate &= meets_threshold(
                overlap + max_gain, sets.sizes[probes] + sizes[start:end].min()
            )
        probes = probes[is_candidate]
        if not len(probes):
            continue
        overlap = overlap[is_candidate] + sets.held(probes, edge)
        if not is_leaf:
            bounds = [
                start,
                *(
                    np.flatnonzero(prefix_lengths[start : end - 1] == branch_depth)
                    + start
                    + 1
                ),
                end,
            ]
            stack += [
                (*child, branch_depth, probes, overlap)
                for child in zip(bounds, bounds[1:])
            ]
        elif (
            is_match := meets_threshold(overlap, sets.sizes[probes] + sizes[start])
        ).any():
            yield order[start], probes[is_match], overlap[is_match]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length
