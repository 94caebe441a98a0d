"""Bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002) within a single task.

A branch-and-bound search fills one bin at a time, starting from the largest remaining item, and
branches only on undominated completions. A branch is pruned when its waste rules out beating the
incumbent. Incumbents come from best-fit decreasing, run first on all items and later on the items
that a branch leaves unpacked.

Items of equal size are interchangeable, so the search tracks only the item count per size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from chartloom.session import register_module_by_value

register_module_by_value(__name__)


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Place each item, in descending size order, in the fullest bin that can hold it."""
    bins = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces.pop(best_fit_index)
            items = bins_by_free_space[free_space].pop()
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(size)
        if free_space > size:
            insort(free_spaces, free_space - size)
            bins_by_free_space[free_space - size].append(items)
    return bins


class UnpackedItems:
    """A multiset of the items still to be packed. Sets of sizes are stored as integer bitmasks."""

    def __init__(self, sizes: Iterable[int], capacity: int, steps: float):
        self.capacity, self.steps = capacity, steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        for size in sizes:
            self._add(size, 1)

    def _add(self, size: int, delta: int) -> None:
        if bool(self.counts[size]) != bool(self.counts[size] + delta):
            self.present ^= 1 << size
        self.counts[size] += delta

    def _largest(self, max_size: int) -> int:
        return (self.present & ((2 << max_size) - 1)).bit_length() - 1

    def items(self) -> list[int]:
        """Return the sizes of all unpacked items."""
        return [size for size, count in enumerate(self.counts) for _ in range(count)]

    def least_waste(self) -> int:
        """Return a lower bound on wasted space.

        This is the free space in bins holding an item over half the capacity that smaller items
        could not fill even if they were split.
        """
        waste = carry = 0
        for free_space in range((self.capacity + 1) // 2):
            carry += free_space * (
                self.counts[free_space] - self.counts[self.capacity - free_space]
            )
            waste = waste - min(carry, 0)
            carry = max(carry, 0)
        return waste

    def _subsets(self, target_sum: int, max_size: int) -> Iterator[list[int]]:
        """Yield the subsets of items that sum to `target_sum`, largest items first.

        Each subset is removed from the unpacked items until the generator resumes.
        """
        if not target_sum:
            yield []
        size = self._largest(min(target_sum, max_size))
        while size > 0 and self.steps > 0:
            for count in range(min(self.counts[size], target_sum // size), 0, -1):
                self.steps -= 1
                self._add(size, -count)
                for rest in self._subsets(target_sum - count * size, size - 1):
                    yield [size] * count + rest
                self._add(size, count)
            size = self._largest(size - 1)

    def _dominated(self, items: list[int], waste: int) -> bool:
        """Return whether one unpacked item could replace a possibly empty subset of `items`."""
        subset_sums, multi_item_sums = 1, 0
        for size in items:
            multi_item_sums |= (subset_sums ^ 1) << size
            subset_sums |= subset_sums << size
        dominating_sizes = multi_item_sums
        for gain in range(1, waste + 1):
            dominating_sizes |= subset_sums << gain
        return bool(dominating_sizes & self.present)

    def completions(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins that contain the largest item, fullest first.

        Each bin's contents are removed from the unpacked items until the generator resumes.
        """
        largest = self._largest(self.capacity)
        self._add(largest, -1)
        for waste in range(min(max_waste, self.capacity - largest) + 1):
            for items in self._subsets(self.capacity - largest - waste, largest):
                if not self._dominated(items, waste):
                    yield [largest, *items]
        self._add(largest, 1)


def complete_bins(sizes: Sequence[int], capacity: int, steps: float) -> list[list[int]]:
    """Pack items with sizes from 1 to `capacity`, minimising the number of bins.

    The result is optimal if the search ends within `steps` steps. Otherwise it is the best packing
    found, which still contains every item and is no worse than best-fit decreasing.
    """
    best, total_size = best_fit_decreasing(sizes, capacity), sum(sizes)
    unpacked = UnpackedItems(sizes, capacity, steps)
    lower_bound = -(-(total_size + unpacked.least_waste()) // capacity)

    def get_waste_budget(waste: int) -> int:
        """Return the extra waste allowed in a packing with one bin fewer than the incumbent."""
        return (len(best) - 1) * capacity - total_size - waste

    bins = []
    stack = [(unpacked.completions(get_waste_budget(0)), 0)]
    descended = False
    while stack and len(best) > lower_bound:
        completions, waste = stack[-1]
        del bins[len(stack) - 1 :]
        if completion := next(completions, None):
            bins.append(completion)
            waste, descended = waste + capacity - sum(completion), True
            if not unpacked.present:
                best = min(best, bins.copy(), key=len)
            elif get_waste_budget(waste) >= 0:
                stack.append((unpacked.completions(get_waste_budget(waste)), waste))
            continue
        if descended:
            remaining_sizes = unpacked.items()
            descended = False
            if unpacked.least_waste() <= get_waste_budget(waste):
                best = min(
                    best, bins + best_fit_decreasing(remaining_sizes, capacity), key=len
                )
            unpacked.steps -= len(remaining_sizes) + capacity
        if unpacked.steps <= 0:
            break
        stack.pop()
    return best
