"""Bin packing by bin completion: a branch-and-bound search that fills one whole bin per step."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

# Completions found within this many steps of each other are tried fullest first.
_LOOKAHEAD = 64


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[list[int]]:
    """Pack the sizes, each from 1 to ``capacity``, into as few bins as the search can find.

    Best fit decreasing provides the initial incumbent. The search ends when the incumbent meets the
    lower bound, when no better packing exists, or after ``max_steps``. The result is optimal in the
    first two cases and always contains every item.
    """
    best, min_bins, total_size = (
        best_fit_decreasing(sizes, capacity),
        lower_bound(sizes, capacity),
        sum(sizes),
    )
    remaining, bins, waste = _RemainingItems(sizes, max_steps), [], 0

    def get_waste_budget() -> int:
        """Return how much capacity later bins can waste while still improving on the incumbent."""
        return (len(best) - 1) * capacity - total_size - waste

    branches = (
        [remaining.completions(capacity, get_waste_budget())]
        if len(best) > min_bins
        else []
    )
    while branches and len(best) > min_bins and remaining.steps_left > 0:
        if len(bins) == len(branches):
            remaining.change(bins[-1], +1)
            waste -= capacity - sum(bins.pop())
        completion = next(branches[-1], None) if get_waste_budget() >= 0 else None
        if completion is None:
            branches.pop()
        elif capacity - sum(completion) <= get_waste_budget():
            remaining.change(completion, -1)
            bins.append(completion)
            waste += capacity - sum(completion)
            if remaining.sizes:
                branches.append(remaining.completions(capacity, get_waste_budget()))
            else:
                best = list(bins)
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(index)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, based on total item size plus unavoidable waste.

    Each item larger than half the capacity needs its own bin. The bound allows small items to be
    split across the remaining gaps, but only those gaps that could hold the whole item.
    """
    gaps = sorted(capacity - size for size in sizes if 2 * size > capacity)
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carryover = 0
    for gap in gaps:
        while small_sizes and small_sizes[-1] <= gap:
            carryover += small_sizes.pop()
        waste = waste + max(0, gap - carryover)
        carryover = max(0, carryover - gap)
    return -(-(sum(sizes) + waste) // capacity)


class _RemainingItems:
    """Items not yet assigned to a bin. ``sizes`` is a bitmask with bit s set while an item of size s remains."""

    def __init__(self, sizes: Sequence[int], max_steps: int) -> None:
        self.counts = Counter(sizes)
        self.steps_left = max_steps
        self.sizes = sum(1 << size for size in self.counts)

    def change(self, items: Sequence[int], delta: int) -> None:
        for size in items:
            self.counts[size] += delta
            self.sizes = (
                self.sizes | 1 << size
                if self.counts[size]
                else self.sizes & ~(1 << size)
            )

    def completions(self, capacity: int, max_waste: int) -> Iterator[list[int]]:
        """Yield each undominated bin that contains the largest item and wastes at most ``max_waste``.

        Callers must undo any changes to the remaining items before resuming the generator.
        """
        available_mask = self.sizes
        used_counts = Counter()
        selected = []
        free_space = capacity
        size = _largest_size_at_most(available_mask, capacity)
        pending = []
        flush_at = self.steps_left - _LOOKAHEAD
        while self.steps_left > 0:
            self.steps_left -= 1
            if size:
                selected.append(size)
                free_space -= size
                used_counts[size] += 1
                if used_counts[size] == self.counts[size]:
                    available_mask &= ~(1 << size)
                if size := _largest_size_at_most(available_mask, min(size, free_space)):
                    continue
                if free_space <= max_waste and not _is_dominated(
                    selected[1:], free_space, available_mask
                ):
                    pending.append(list(selected))
                if pending and (free_space == 0 or self.steps_left <= flush_at):
                    yield from sorted(pending, key=sum, reverse=True)
                    pending = []
                    flush_at = self.steps_left - _LOOKAHEAD
            if len(selected) == 1:
                break
            last_size = selected.pop()
            free_space += last_size
            used_counts[last_size] -= 1
            available_mask |= 1 << last_size
            size = _largest_size_at_most(available_mask, last_size - 1)
        yield from sorted(pending, key=sum, reverse=True)


def _largest_size_at_most(size_mask: int, max_size: int) -> int:
    return max(0, (size_mask & ((2 << max_size) - 1)).bit_length() - 1)


def _is_dominated(items: Sequence[int], free_space: int, available_mask: int) -> bool:
    """Check whether an available item could be added, or replace a subset of ``items`` with no extra waste.

    Subset sums are stored as bitmasks. Swapping a single item for one of equal size does not count.
    """
    single_sums = multi_sums = 0
    for size in items:
        multi_sums |= (multi_sums | single_sums) << size
        single_sums |= 1 << size
    larger_sizes = (multi_sums | single_sums | 1) << 1 if free_space else 0
    width = 1
    while width < free_space:
        larger_sizes |= larger_sizes << min(width, free_space - width)
        width *= 2
    return bool((multi_sums | larger_sizes) & available_mask)
