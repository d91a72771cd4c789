"""Suffix arrays of many texts at once, by linear grouping construction in numpy.

Suffixes are grouped by their longest Lyndon prefix: the longest start that is
smaller than all its own suffixes. Groups settle in descending order. A settled
group tells the nearest smaller positions before its members how often its word
follows them, which splits their groups. Going back over the settled groups, in
ascending order, each group's order follows from the suffixes behind its word.
No names are assigned and nothing recurses.

All texts advance together: a step settles the highest open group of each.
"""

from __future__ import annotations

import numpy as np


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``begins`` on, ``sizes`` of them, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


def suffix_array(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sorted suffixes of each text ``data[bounds[i]:bounds[i + 1]]``, as places in ``data``, text after text."""
    count = len(data)
    letters = np.repeat(np.arange(len(bounds) - 1) * 256, np.diff(bounds)) + data
    order = np.argsort(letters, kind="stable")
    slots = np.empty(count, np.int64)
    slots[order] = np.arange(count)
    opening = np.flatnonzero(np.diff(letters[order], prepend=-1))
    sizes = np.zeros(count + 1, np.int64)
    sizes[opening] = np.diff(np.append(opening, count))
    del letters
    # a group is named by its first slot; place ``count`` stands for both ends of every text
    groups = np.full(count + 1, -1)
    groups[order] = np.repeat(opening, sizes[opening])
    before, after = np.arange(-1, count), np.arange(1, count + 2)
    filled = np.diff(bounds) > 0
    before[bounds[:-1][filled]] = after[bounds[1:][filled] - 1] = count
    moving = np.zeros(count + 1, bool)

    settled = []
    first_open, open_end = bounds[:-1][filled], bounds[1:][filled].copy()
    while len(open_end):
        begins = groups[order[open_end - 1]]
        members = order[begins] if len(begins) == (open_end - begins).sum() else np.sort(order[_ranges(begins, open_end - begins)])
        opens = np.flatnonzero(groups[before[members]] != groups[members])
        times = np.diff(np.append(opens, len(members)))
        smaller, behind = before[members[opens]], after[members[opens + times - 1]]
        if len(members) > len(begins):
            left = np.repeat(opens + times, times) - np.arange(len(members))
            shared = sizes[groups[members]] > 1
            settled.append((members[shared], left[shared], np.repeat(behind, times)[shared]))
        after[smaller], before[behind] = behind, smaller

        split = sizes[groups[smaller]] > 1
        moved, times = smaller[split], times[split]
        if len(moved):
            home = groups[moved]
            by = np.lexsort((times, home))
            moved, times, home = moved[by], times[by], home[by]
            new_home = np.flatnonzero(np.diff(home, prepend=-1))
            many = np.diff(np.append(new_home, len(home)))
            homes = home[new_home]
            sizes[homes] -= many
            rest = homes + sizes[homes]
            target, source = _ranges(rest, many), slots[moved]
            moving[moved] = True
            free = source < np.repeat(rest, many)
            pushed = order[target]
            pushed = pushed[~moving[pushed]]
            moving[moved] = False
            order[source[free]], slots[pushed] = pushed, source[free]
            order[target], slots[moved] = moved, target
            part = np.flatnonzero((np.diff(home, prepend=-1) != 0) | (np.diff(times, prepend=-1) != 0))
            members_of = np.diff(np.append(part, len(home)))
            groups[moved] = np.repeat(target[part], members_of)
            sizes[target[part]] = members_of
        going = begins > first_open
        first_open, open_end = first_open[going], begins[going]

    ranks = np.append(slots, -1)
    for members, left, behind in reversed(settled):
        home = groups[members]
        by = np.lexsort((ranks[behind], left, home))
        members, home = members[by], home[by]
        opens = np.flatnonzero(np.diff(home, prepend=-1))
        ranks[members] = home + np.arange(len(home)) - np.repeat(opens, np.diff(np.append(opens, len(home))))
    order[ranks[:-1]] = np.arange(count)
    return order
