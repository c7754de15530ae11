"""Suffix trees of number sequences, with the longest common extension of any two places in constant time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _build(symbols: list[int]) -> tuple[list[int], list[int], list[dict | None]]:
    """Ukkonen's algorithm: where each node's edge starts, where it ends (-1: at the end) and its children.

    Node 0 is the root. The last symbol must occur nowhere else. Leaves are made in the order of
    their suffixes.
    """
    start, end, link, children = [0], [0], [0], [{}]
    node, edge, length, waiting = 0, 0, 0, 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            child = children[node].get(symbols[edge])
            if child is None:
                children[node][symbols[edge]] = len(start)
                start.append(i)
                end.append(-1)
                link.append(0)
                children.append(None)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                begin = start[child]
                span = (i + 1 if end[child] < 0 else end[child]) - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if symbols[begin + length] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                split = len(start)
                start += [begin, i]
                end += [begin + length, -1]
                link += [0, 0]
                children += [{symbols[begin + length]: child, symbol: split + 1}, None]
                start[child] = begin + length
                children[node][symbols[edge]] = split
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            waiting -= 1
            if node == 0 and length:
                length -= 1
                edge = i - waiting + 1
            else:
                node = link[node]
    return start, end, children


class SuffixTree:
    """The suffix tree of a sequence of numbers above 0."""

    def __init__(self, symbols: Sequence[int]):
        n = self.size = len(symbols)
        start, end, children = _build([*symbols, 0])
        # Nodes in the order of their first visit on an Euler tour, and how much of the text leads to their parents.
        tour, above, depth = [], [], [0] * len(start)
        stack = [(0, 0)]
        while stack:
            node, parent_depth = stack.pop()
            tour.append(node)
            above.append(parent_depth)
            branches = children[node]
            if branches is not None:
                own = depth[node] = parent_depth + end[node] - start[node]
                stack += [(branches[s], own) for s in sorted(branches, reverse=True)]
        tour = np.array(tour)
        visit = np.empty(len(tour), dtype=np.int64)
        visit[tour] = np.arange(len(tour))
        is_leaf = np.fromiter((c is None for c in children), bool, len(children))
        self.leaf_visit = visit[is_leaf]
        self._nodes = children, tour, visit, is_leaf
        # minima[k][i] is the least of above[i:i + 2**k].
        self.minima = [np.array(above, dtype=np.int32)]
        while 2 << (len(self.minima) - 1) <= len(tour):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's place in lexicographic order, and its place if the order of the numbers is turned round.

        In both, a suffix comes before those that it begins.
        """
        children, tour, visit, is_leaf = self._nodes
        leaves_before = np.concatenate(([0], np.cumsum(is_leaf[tour])))
        first, turned = leaves_before.tolist(), [0] * len(children)
        places = visit.tolist()
        size = [1] * len(children)
        for node in reversed(tour.tolist()):
            if children[node] is not None:
                size[node] = sum(size[c] for c in children[node].values())
        for node in tour.tolist():
            branches = children[node]
            if branches is not None:
                ends_here = 0 in branches  # this suffix stays before its longer ones
                shift, low = turned[node], first[places[node]]
                for symbol, child in branches.items():
                    turned[child] = shift if symbol == 0 else (
                        shift + size[node] - (first[places[child]] - low) - size[child] + ends_here)
        return leaves_before[self.leaf_visit][:self.size], np.array(turned)[is_leaf][:self.size]

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many symbols from there on agree."""
        x, y = self.leaf_visit[a], self.leaf_visit[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        power = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(power):
            at = power == k
            row = self.minima[k]
            out[at] = np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return out
