"""Bin packing on a histogram of item lengths, so the cost is independent of the number of items.

A reduction step first fixes the bins that belong to an optimal packing by Martello and Toth's dominance
criterion ("Lower Bounds and Reduction Procedures for the Bin Packing Problem", 1990). The remaining
items are packed with best-fit decreasing. Identical bins are always processed as a group.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinGroup:
    """A group of ``count`` identical bins, with contents run-length encoded as ``(length, item count)``."""

    runs: tuple[tuple[int, int], ...]
    count: int


def fix_dominant_bins(histogram: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Return the dominant bins of up to three items and a histogram of the remaining items.

    ``histogram[length]`` is the item count for each length from 0 to the bin capacity; ``histogram[0]``
    must be 0. Removing items only eliminates alternatives, so a bin stays dominant while its items are
    available. It can also make other bins dominant, so the scan repeats until it reaches a fixed point.
    """
    remaining, fixed_groups = histogram.copy(), []
    while True:
        previous_group_count = len(fixed_groups)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[length]
                and (completion := _find_dominant_completion(remaining, length))
                is not None
            ):
                runs = Counter([length, *completion])
                bin_count = int(
                    min(
                        remaining[item_length] // items_per_bin
                        for item_length, items_per_bin in runs.items()
                    )
                )
                for item_length, items_per_bin in runs.items():
                    remaining[item_length] -= bin_count * items_per_bin
                fixed_groups.append(BinGroup(tuple(runs.items()), bin_count))
        if len(fixed_groups) == previous_group_count:
            return fixed_groups, remaining


def _find_dominant_completion(histogram: np.ndarray, length: int) -> list[int] | None:
    """Return the item lengths that form a dominant bin with an item of ``length``, or None if unproven."""
    free_space = len(histogram) - 1 - length
    candidate_counts = histogram[: free_space + 1].copy()
    if length <= free_space:
        candidate_counts[length] -= 1
    # The checks below need at most three items of each length.
    items = np.repeat(np.arange(free_space + 1), np.minimum(candidate_counts, 3))
    if not len(items):
        return []
    largest = int(items[-1])
    if largest == free_space or len(items) == 1 or items[:2].sum() > free_space:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None

    # At most two items fit. Pair each item with the largest preceding item that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    larger = items[pair_indices >= 0]
    smaller = items[pair_indices[pair_indices >= 0]]
    undominated_smaller = smaller[larger + smaller > largest]
    if not len(undominated_smaller):
        return [largest]
    # The largest item dominates pairs whose total does not exceed it. Check if its own pair dominates the rest.
    if pair_indices[-1] >= 0 and undominated_smaller.max() <= items[pair_indices[-1]]:
        return [largest, int(items[pair_indices[-1]])]
    return None


def best_fit_decreasing(histogram: np.ndarray) -> list[BinGroup]:
    """Pack each item, longest first, into the fullest bin it fits in, opening a new bin if needed."""
    capacity = len(histogram) - 1
    groups_by_free_space: dict[int, list[BinGroup]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_group(
        free_space: int, runs: tuple[tuple[int, int], ...], bin_count: int
    ) -> None:
        if bin_count:
            groups_by_free_space[free_space].append(BinGroup(runs, bin_count))
            insort(free_spaces, free_space)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining_count = int(histogram[length])
        while remaining_count:
            best_fit_index = bisect_left(free_spaces, length)
            if best_fit_index < len(free_spaces):
                free_space = free_spaces.pop(best_fit_index)
                group = groups_by_free_space[free_space].pop()
            else:
                free_space, group = capacity, BinGroup(
                    (), -(-remaining_count // (capacity // length))
                )
            # After receiving an item, a bin remains the best fit until no more items of this length fit.
            items_per_bin = free_space // length
            packed_count = min(remaining_count, items_per_bin * group.count)
            filled_bins, remainder = divmod(packed_count, items_per_bin)
            add_group(
                free_space - items_per_bin * length,
                (*group.runs, (length, items_per_bin)),
                filled_bins,
            )
            add_group(
                free_space - remainder * length,
                (*group.runs, (length, remainder)),
                int(remainder > 0),
            )
            add_group(
                free_space, group.runs, group.count - filled_bins - (remainder > 0)
            )
            remaining_count -= packed_count
    return [
        group
        for free_space in sorted(groups_by_free_space)
        for group in groups_by_free_space[free_space]
    ]
