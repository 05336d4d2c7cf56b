"""Suffix arrays by grouping: no comparison of suffixes and no renaming in rounds.

A suffix's Lyndon prefix is the longest part at its start that is smaller than all
its own suffixes.  Suffixes are kept in groups ordered by what is known of their
Lyndon prefixes, at first the first symbol.  The groups are taken in descending
order.  Each suffix of a group points to the nearest one before it in a smaller
group, whose Lyndon prefix it extends; those pointed to are moved to a new group
behind their old one, further behind the more often they are pointed to.  At the
end the groups are final, and one ascending pass over the result puts the suffixes
of each group in order, along the same pointers.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class _Groups:
    """Positions in groups; each group is a range of ``order`` and named by where it starts."""

    def __init__(self, ranks: np.ndarray):
        counts = np.bincount(ranks)
        starts = np.cumsum(counts) - counts
        order = np.argsort(ranks, kind="stable")
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        self.order, self.places, self.of = order.tolist(), places.tolist(), starts[ranks].tolist()
        self.sizes = dict(zip(starts.tolist(), counts.tolist()))

    def split_off(self, positions: list[int]) -> None:
        """Move positions to new groups, each directly behind the rest of the group that its members leave."""
        new_starts: dict[int, int] = {}
        for position in positions:
            group = self.of[position]
            last = new_starts.get(group, group + self.sizes[group]) - 1
            new_starts[group] = last
            other, place = self.order[last], self.places[position]
            self.order[place], self.places[other] = other, place
            self.order[last], self.places[position] = position, last
        for group, new in new_starts.items():
            if new != group:
                end = group + self.sizes[group]
                self.sizes[group], self.sizes[new] = new - group, end - new
                for place in range(new, end):
                    self.of[self.order[place]] = new


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols``, in ascending order of the suffixes."""
    # An end symbol below all others makes every suffix different.
    ranks = np.append(np.unique(symbols, return_inverse=True)[1] + 1, 0)
    groups, smaller, end = _Groups(ranks), [-1] * len(ranks), len(ranks)
    group_of = groups.of
    while end:
        start = group_of[groups.order[end - 1]]
        pointed_at: dict[int, int] = {}
        for position in sorted(groups.order[start:end]):
            before = position - 1
            while before >= 0 and group_of[before] >= start:
                before = smaller[before]
            smaller[position] = before
            if before >= 0:
                pointed_at[before] = pointed_at.get(before, 0) + 1
        by_times = defaultdict(list)
        for position, times in pointed_at.items():
            by_times[times].append(position)
        for times in sorted(by_times, reverse=True):
            groups.split_off(by_times[times])
        end = start

    result, free, placed = [len(symbols)] * len(ranks), list(range(len(ranks))), bytearray(len(ranks))
    placed[-1] = True
    for rank in range(len(ranks)):
        position = result[rank] - 1
        while position >= 0 and not placed[position]:
            group = group_of[position]
            result[free[group]] = position
            free[group] += 1
            placed[position] = True
            position = smaller[position]
    return np.array(result[1:], np.int64)
