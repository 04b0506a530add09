"""Minimum bin slack packing over a histogram of item lengths.

Bins are filled one at a time. Each starts with the longest remaining item, which must be placed in any case. A
subset-sum table over the available lengths, stored as an integer bitset, then finds the items that best fill the
remaining space, and those are removed (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). A
pattern stays optimal until its items run out, so all of its repetitions are applied at once. Running time therefore
depends on the capacity rather than the number of items.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

_SLACK_TOLERANCE_RATIOS = (0, 1 / 1024, 1 / 512, 1 / 256, 1 / 128, 1 / 64, 1 / 32)


class PackingPattern(NamedTuple):
    """A combination of ``items`` (counts by length) and the number of ``bins`` packed with it."""

    items: Counter[int]
    bins: int


def plan_bin_packing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return the minimum-slack plan, unless a plan with a small per-bin slack tolerance needs fewer bins.

    Filling the first bins completely can exhaust the short items needed for the last ones.
    """
    lower_bound = -(-sum(map(math.prod, histogram.items())) // capacity)
    best = (math.inf, [])
    for tolerance in sorted(
        {int(ratio * capacity) for ratio in _SLACK_TOLERANCE_RATIOS}
    ):
        plan = list(minimum_slack_patterns(histogram, capacity, tolerance))
        best = min(best, (sum(n_bins for _, n_bins in plan), plan), key=itemgetter(0))
        if best[0] == lower_bound:
            break
    return best[1]


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int, tolerance: int = 0
) -> Iterator[PackingPattern]:
    """Yield patterns that pack all items in ``histogram`` into bins of the given capacity."""
    available = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    if not all(0 < length <= capacity for length in available):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    while available:
        longest = next(iter(available))
        candidates = available | {longest: available[longest] - 1}
        items = Counter([longest]) + solve_subset_sum(
            candidates, capacity - longest, tolerance
        )
        n_bins = min(available[length] // count for length, count in items.items())
        for length, count in items.items():
            available[length] -= n_bins * count
            if not available[length]:
                del available[length]
        yield PackingPattern(items, n_bins)


def solve_subset_sum(
    available: Mapping[int, int], capacity: int, tolerance: int = 0
) -> Counter[int]:
    """Return the items with the largest total length not exceeding ``capacity``.

    Lengths are processed in the given order, stopping early once a total is within ``tolerance`` of the capacity.
    """
    capacity_mask = (1 << capacity + 1) - 1
    reachable = 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        # Binary splitting: groups of 1, 2, 4, ... items can be combined to form any count.
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            steps.append((reachable, length, group_size))
            reachable |= reachable << length * group_size & capacity_mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable.bit_length() > capacity - tolerance:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
