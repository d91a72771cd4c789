"""A signature tree over sets of 64-bit hashes and the similarity links it finds.

Every set is a leaf with a token bitmap and its size. Inner nodes hold the
OR-combined bitmap and the size range of the sets below. Two nodes are compared
before anything under them is: tokens that two sets share set the same bits, so
the common bits of both nodes, plus the tokens that doubled up on a bit, bound
the overlap of any two sets below. Pairs whose bound is too low are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 1 << 14


class Nodes(NamedTuple):
    """One level of the tree: bitmaps, smallest and largest set, most tokens that doubled up on a bit."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    doubled: np.ndarray


def required_overlap(size_sum: np.ndarray, percent: int) -> np.ndarray:
    """Least intersection of two sets with ``percent`` Jaccard similarity, from the sum of their sizes."""
    return -(-percent * size_sum // (100 + percent))


def bitmaps(tokens: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` bits per set; ``tokens`` holds the sets' hashes one after the other."""
    flags = np.zeros((len(sizes), width), bool)
    flags[np.repeat(np.arange(len(sizes)), sizes), (tokens & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def tree(bits: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[Nodes]]:
    """The sets by size, and the levels of the tree over them, leaves first."""
    order = np.argsort(sizes, kind="stable")
    doubled = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [Nodes(bits[order], sizes[order], sizes[order], doubled[order])]
    while len(levels[-1].low) > FANOUT:
        levels.append(parents(levels[-1]))
    return order, levels


def parents(nodes: Nodes) -> Nodes:
    """The next level: every FANOUT neighbours under one node."""
    starts = np.arange(0, len(nodes.low), FANOUT)
    return Nodes(
        np.bitwise_or.reduceat(nodes.bits, starts),
        np.minimum.reduceat(nodes.low, starts),
        np.maximum.reduceat(nodes.high, starts),
        np.maximum.reduceat(nodes.doubled, starts),
    )


def promising(nodes: Nodes, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs may have two sets below them that are similar enough."""
    near = (100 * nodes.high[left] >= percent * nodes.low[right]) & (100 * nodes.high[right] >= percent * nodes.low[left])
    found = np.flatnonzero(near)
    a, b = left[found], right[found]
    common = np.bitwise_count(nodes.bits[a] & nodes.bits[b]).sum(axis=1, dtype=np.int64)
    most = common + np.minimum(nodes.doubled[a], nodes.doubled[b])
    near[found] = most >= required_overlap(nodes.low[a] + nodes.low[b], percent)
    return near


def leaf_pairs(levels: list[Nodes], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Dual traversal from the top: pairs of leaves that no bound excludes, in batches."""
    top = len(levels) - 1
    grid = np.triu_indices(len(levels[top].low))
    step = np.arange(FANOUT)
    waiting = [(top, *grid)]
    while waiting:
        level, left, right = waiting.pop()
        if len(left) > PAIRS_AT_ONCE:
            waiting.append((level, left[PAIRS_AT_ONCE:], right[PAIRS_AT_ONCE:]))
            left, right = left[:PAIRS_AT_ONCE], right[:PAIRS_AT_ONCE]
        near = promising(levels[level], left, right, percent)
        left, right = left[near], right[near]
        if level == 0:
            yield left[left != right], right[left != right]
        elif len(left):
            a = (left[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
            b = (right[:, None, None] * FANOUT + step + 0 * step[:, None]).ravel()
            real = (a <= b) & (b < len(levels[level - 1].low))
            waiting.append((level - 1, a[real], b[real]))


def linking_pairs(levels: list[Nodes], percent: int, overlaps=None) -> list[tuple[int, int]]:
    """Pairs of leaves that connect them exactly as all similar pairs would.

    ``overlaps(leaf, others)`` gives true intersection sizes; without it every
    pair that the bounds admit counts as similar. Leaves that are connected
    already are not compared again, so a large group of near copies costs
    little more than its first comparisons.
    """
    sizes = levels[0].low
    component = np.arange(len(sizes))
    links = []
    for left, right in leaf_pairs(levels, percent):
        apart = component[left] != component[right]
        left, right = left[apart], right[apart]
        by_left = np.argsort(left, kind="stable")
        left, right = left[by_left], right[by_left]
        pivots, first = np.unique(left, return_index=True)
        for pivot, others in zip(pivots, np.split(right, first[1:])):
            others = others[component[others] != component[pivot]]
            if overlaps is not None and len(others):
                overlap = overlaps(pivot, others)
                others = others[100 * overlap >= percent * (sizes[pivot] + sizes[others] - overlap)]
            for other in others:
                if component[other] != component[pivot]:
                    component[component == component[other]] = component[pivot]
                    links.append((int(pivot), int(other)))
    return links


def similar_sets(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of at least ``percent`` Jaccard similarity, enough to connect all that such links connect.

    ``tokens`` holds the sets' distinct hashes, ascending within each set.
    """
    width = 1 << int(np.clip(np.ceil(np.log2(8 * sizes.max())), 9, 15))
    order, levels = tree(bitmaps(tokens, sizes, width), sizes)
    ends = np.cumsum(sizes)
    sets = [tokens[ends[i] - sizes[i] : ends[i]] for i in order]

    def overlaps(pivot: int, others: np.ndarray) -> np.ndarray:
        joined = np.concatenate([sets[i] for i in others])
        place = np.minimum(np.searchsorted(sets[pivot], joined), len(sets[pivot]) - 1)
        lengths = np.array([len(sets[i]) for i in others])
        return np.add.reduceat((sets[pivot][place] == joined).astype(np.int64), np.cumsum(lengths) - lengths)

    return [(int(order[a]), int(order[b])) for a, b in linking_pairs(levels, percent, overlaps)]
