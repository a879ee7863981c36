"""Bin packing on a length histogram: Martello-Toth reduction (1990), then best-fit decreasing.

Items of equal length are interchangeable, as are bins with identical contents. Both are processed
in bulk, so the running time depends only on the capacity, not on the number of items.
`counts[n]` is the number of items of length n, and the bin capacity is `len(counts) - 1`.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of `count` identical bins, with contents run-length encoded as (length, copies)."""

    runs: tuple[tuple[int, int], ...]
    count: int


def fix_dominant_bins(counts: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Return bins that belong to some optimal packing, and the counts of the remaining items.

    Removing items never adds an alternative, so each dominant set is fixed as many times as
    possible. Removal can make other sets dominant, so the search repeats until none is found.
    """
    fixed_bins, remaining = [], counts.copy()
    while True:
        prev_n_fixed = len(fixed_bins)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length] and (
                dominant_set := Counter(find_dominant_set(remaining, length))
            ):
                n_bins = int(
                    min(
                        remaining[size] // copies
                        for size, copies in dominant_set.items()
                    )
                )
                for size, copies in dominant_set.items():
                    remaining[size] -= n_bins * copies
                fixed_bins.append(BinGroup(tuple(dominant_set.items()), n_bins))
        if len(fixed_bins) == prev_n_fixed:
            return fixed_bins, remaining


def find_dominant_set(counts: np.ndarray, length: int) -> list[int]:
    """Find up to three items, one of size `length`, that dominate all other ways to fill its bin.

    Set A dominates set B if B can be partitioned into subsets that each fit within a distinct item
    of A: swapping them then turns any packing into one that contains bin A. Returns an empty list
    if there is no such set, or if three more items fit and no single item fills the bin exactly.
    """
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), other_counts.clip(max=3))
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if largest == free_space:
        return [length, largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return []
    second = int(
        candidates[:-1].max(initial=0, where=candidates[:-1] <= free_space - largest)
    )
    # Dominance fails only if two items longer than `second` fit and their sum exceeds `largest`.
    longer_items = candidates[candidates > second]
    pair_indices = (
        np.searchsorted(longer_items, free_space - longer_items, "right").clip(
            max=np.arange(len(longer_items))
        )
        - 1
    )
    if (longer_items + longer_items[pair_indices]).max(
        initial=0, where=pair_indices >= 0
    ) > largest:
        return []
    return [length, largest, second] if second else [length, largest]


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Pack items in decreasing order of length, placing each in the fullest bin where it fits."""
    bins_by_free_space = [(len(counts) - 1, (), int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, runs, count = bins_by_free_space.pop(
                bisect_left(bins_by_free_space, (length,))
            )
            # The chosen bin remains the best fit after each insert, so add as many copies as fit.
            copies = min(free_space // length, remaining)
            n_used = min(count, remaining // copies)
            insort(
                bins_by_free_space,
                (free_space - copies * length, (*runs, (length, copies)), n_used),
            )
            if n_used < count:
                insort(bins_by_free_space, (free_space, runs, count - n_used))
            remaining -= n_used * copies
    return [BinGroup(runs, count) for _, runs, count in bins_by_free_space if runs]


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count: fixed bins plus Martello-Toth's L2 bound on the rest.

    Items longer than half the capacity each need their own bin. For any threshold k up to half the
    capacity, items that leave less than k free cannot share a bin with items of length k or more.
    """
    fixed_bins, remaining = fix_dominant_bins(counts)
    capacity = len(counts) - 1
    suffix_counts, suffix_volumes = (
        np.append(np.cumsum(values[::-1])[::-1], 0)
        for values in (remaining, remaining * np.arange(capacity + 1))
    )
    small_thresholds = np.arange(capacity // 2 + 1)
    large_thresholds = capacity + 1 - small_thresholds
    shared_bins = -(
        (suffix_volumes[large_thresholds] - suffix_volumes[small_thresholds])
        // capacity
    )
    l2_bound = max(
        suffix_counts[capacity // 2 + 1],
        (suffix_counts[large_thresholds] + shared_bins).max(),
    )
    return sum(count for _, count in fixed_bins) + int(l2_bound)
