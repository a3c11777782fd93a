"""Bin packing of a histogram of lengths by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

Items of equal length are interchangeable, so the search works on counts per length and creates identical bins in
bulk; its cost does not grow with the counts. Sets of subset sums are stored as bitsets in Python integers.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# Individual item lengths, or a mapping from length to count.
Lengths = Iterable[int] | Mapping[int, int]
# A bin lists its item lengths in descending order; a packing maps each distinct bin to its count.
Bin = tuple[int, ...]
Bins = Counter[Bin]


def pack_lengths(lengths: Lengths, capacity: int, max_steps: int) -> Bins:
    """Pack lengths between 1 and `capacity` into bins. The result is optimal unless `max_steps` is exhausted first.

    The branch-and-bound search fills one bin at a time. Each bin holds the largest remaining item, and the search
    branches on its undominated completions, fullest first. A branch is pruned once it wastes too much space to beat
    the incumbent, the best known packing, which is initialised with best fit decreasing. Because the first descent
    may go wrong only near its end, several prefixes of its path are also completed with best fit.
    """
    lengths = Counter(lengths)
    incumbent = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    n_bins = incumbent.total()
    total_length = sum(length * n for length, n in lengths.items())
    remaining = _RemainingItems(lengths, max_steps)
    path = []
    total_waste = 0
    is_first_descent = True
    frame = None
    while n_bins > min_bins:
        waste_budget = (n_bins - 1) * capacity - total_length - total_waste
        if remaining.lengths and waste_budget >= 0:
            frame = frame or _SearchFrame()
            if frame.advance(remaining, capacity, waste_budget):
                remaining.take(frame.bin, frame.times)
                total_waste += frame.times * (capacity - sum(frame.bin))
                path.append(frame)
                frame = None
                continue
        if is_first_descent or not remaining.lengths:
            depths = (
                {len(path) * eighths // 8 for eighths in (8, 7, 6, 4)}
                if remaining.lengths
                else {len(path)}
            )
            candidates = (
                _complete_with_best_fit(path[:depth], lengths, capacity)
                for depth in sorted(depths)
            )
            incumbent = min(incumbent, *candidates, key=Counter.total)
            is_first_descent = False
            n_bins = incumbent.total()
        if not path or remaining.steps_left <= 0:
            break
        # Backtrack over identical bins one at a time, so alternative completions are tried for each of them.
        frame, remaining.steps_left = path.pop(), remaining.steps_left - 1
        if frame.times > 1:
            path.append(_SearchFrame(frame.bin, frame.times - 1))
        remaining.take(frame.bin, -1)
        total_waste -= capacity - sum(frame.bin)
    return incumbent


def best_fit_decreasing(lengths: Lengths, capacity: int) -> Bins:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bin_groups: list[tuple[int, Bin, int]] = []
    for length, n_left in sorted(Counter(lengths).items(), reverse=True):
        while n_left:
            index = bisect_left(bin_groups, (length,))
            free_space, contents, n_bins = (
                bin_groups.pop(index)
                if index < len(bin_groups)
                else (capacity, (), n_left)
            )
            # Once a bin receives an item of this length, it remains the best fit until no more of them fit.
            per_bin = min(free_space // length, n_left)
            n_used = min(n_bins, n_left // per_bin)
            insort(
                bin_groups,
                (free_space - per_bin * length, contents + (length,) * per_bin, n_used),
            )
            if contents and n_used < n_bins:
                insort(bin_groups, (free_space, contents, n_bins - n_used))
            n_left -= n_used * per_bin
    bins = Counter()
    for _, contents, n_bins in bin_groups:
        bins[contents] += n_bins
    return bins


def lower_bound(lengths: Lengths, capacity: int) -> int:
    """Return a lower bound on the number of bins, based on the total item length plus unavoidable waste.

    Items longer than half the capacity each need their own bin. For any t, the gaps of at most t in those bins can
    only hold items of at most t, so any excess of those gaps over those items is wasted.
    """
    lengths, sizes = Counter(lengths), np.arange(capacity + 1)
    counts = np.array([lengths[size] for size in sizes.tolist()])
    n_gaps = np.where(2 * sizes < capacity, counts[::-1], 0)
    return -(
        -int(sizes @ counts + np.cumsum(sizes * (n_gaps - counts)).max()) // capacity
    )


def _complete_with_best_fit(
    path: list[_SearchFrame], lengths: Counter[int], capacity: int
) -> Bins:
    bins, remaining = Counter(), lengths.copy()
    for frame in path:
        bins[frame.bin] += frame.times
        for length in frame.bin:
            remaining[length] -= frame.times
    return bins + best_fit_decreasing(remaining, capacity)


class _RemainingItems:
    """The items not yet packed: their distinct `lengths` in ascending order, and a count of each."""

    def __init__(self, items: Counter[int], max_steps: int) -> None:
        self.lengths = sorted(+items)
        self.counts = +items
        self.steps_left = max_steps
        self.present = sum(1 << length for length in self.lengths)

    def take(self, items: Bin, times: int) -> None:
        """Remove `times` copies of the items; a negative value restores them."""
        for length in items:
            if not self.counts[length]:
                insort(self.lengths, length)
                self.present ^= 1 << length
            self.counts[length] -= times
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]
                self.present ^= 1 << length

    def completions(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item and waste at most `max_waste`, fullest first."""
        largest = self.lengths[-1]
        free_space = capacity - largest
        self.take((largest,), 1)
        available_mask = self.present
        lengths = self.lengths[: bisect_right(self.lengths, free_space)]
        # A single item that exactly fills the free space dominates every other completion.
        counts = (
            None
            if available_mask >> free_space & 1
            else [self.counts[length] for length in lengths]
        )
        self.take((largest,), -1)
        if counts is None:
            yield largest, free_space
            return
        sums = _reachable_sums(lengths, counts, free_space)
        untried_sums, self.steps_left = sums[-1], self.steps_left - len(lengths) // 8
        while (
            untried_sums
            and (waste := free_space - (target := untried_sums.bit_length() - 1))
            <= max_waste
        ):
            for completion in _generate_completions(lengths, counts, sums, target):
                self.steps_left -= 1 + len(completion)
                if self.steps_left <= 0:
                    return
                if not _is_dominated(completion, waste, available_mask):
                    yield largest, *(
                        length for length, n, _ in completion for _ in range(n)
                    )
            untried_sums ^= 1 << target


@dataclass
class _SearchFrame:
    """One search level: the current `bin`, its repeat count `times`, and an iterator over alternatives, `others`."""

    bin: Bin | None = None
    times: int = 1
    others: Iterator[Bin] | None = None

    def advance(
        self, remaining: _RemainingItems, capacity: int, max_waste: int
    ) -> bool:
        """Advance to the next completion. The first is repeated as often as the remaining items and `max_waste` allow.

        Most levels never need a second completion, so the iterator is only retained once one is requested.
        """
        if self.bin and not self.others:
            self.others = filter(
                self.bin.__ne__, remaining.completions(capacity, max_waste)
            )
        self.bin, self.times = (
            next(self.others or remaining.completions(capacity, max_waste), None),
            1,
        )
        if self.bin is None or (waste := capacity - sum(self.bin)) > max_waste:
            return False
        if not self.others:
            max_copies = min(
                remaining.counts[length] // n for length, n in Counter(self.bin).items()
            )
            self.times = min(max_copies, max_waste // waste) if waste else max_copies
        return True


# Each entry is (length, number of items used, whether that uses all remaining items of this length).
_Completion = tuple[tuple[int, int, bool], ...]


def _reachable_sums(lengths: list[int], counts: list[int], max_sum: int) -> list[int]:
    """Return, for each i, a bitset of the subset sums up to `max_sum` reachable with items of the first i lengths."""
    mask, sums = (2 << max_sum) - 1, [1]
    for length, count in zip(lengths, counts, strict=True):
        reachable = sums[-1]
        while count and reachable != (
            reachable := reachable | (reachable << length) & mask
        ):
            count -= 1
        sums.append(reachable)
    return sums


def _generate_completions(
    lengths: list[int], counts: list[int], sums: list[int], target: int
) -> Iterator[_Completion]:
    """Yield every item combination that sums to `target`, largest items first, using `sums` to prune dead ends."""

    def expand(
        partial: _Completion, remainder: int, n_lengths: int
    ) -> Iterator[tuple[_Completion, int, int]]:
        for i in reversed(range(bisect_right(lengths, remainder, hi=n_lengths))):
            if not sums[i + 1] >> remainder & 1:
                return
            for n in range(min(counts[i], remainder // lengths[i]), 0, -1):
                if sums[i] >> (remainder - n * lengths[i]) & 1:
                    yield (
                        *partial,
                        (lengths[i], n, n == counts[i]),
                    ), remainder - n * lengths[i], i

    stack = [iter([((), target, len(lengths))])]
    while stack:
        if (state := next(stack[-1], None)) is None:
            stack.pop()
        elif state[1]:
            stack.append(expand(*state))
        else:
            yield state[0]


def _is_dominated(completion: _Completion, waste: int, available_mask: int) -> bool:
    """Return whether an unused item could be added, or replace one smaller item or several that sum to no more."""
    single_item_sums = multi_item_sums = 0
    for length, n, uses_all in completion:
        available_mask ^= uses_all << length
        for _ in range(n):
            multi_item_sums |= (single_item_sums | multi_item_sums) << length
            single_item_sums |= 1 << length
    if available_mask & multi_item_sums:
        return True
    dominating_mask = (1 | single_item_sums | multi_item_sums) << 1
    span = 1
    while span < waste:
        dominating_mask |= dominating_mask << min(span, waste - span)
        span *= 2
    return waste > 0 and available_mask & dominating_mask != 0
