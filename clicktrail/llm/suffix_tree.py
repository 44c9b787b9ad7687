"""Suffix trees of integer sequences, and constant-time common prefixes of their suffixes."""

from __future__ import annotations

import numpy as np


def _grow(symbols: list[int], width: int) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Ukkonen's construction: the tree of every beginning of the sequence in turn.

    Returns the edges (node * width + first symbol -> node below), where each node's label begins
    and ends, and which suffix each leaf stands for (-1 for other nodes).  The last symbol must
    occur nowhere else, so that every suffix gets a leaf.
    """
    end = len(symbols)
    edges: dict[int, int] = {}
    begins, ends, suffix, link = [0], [0], [-1], [0]
    node = edge = length = 0
    next_suffix = 0
    for i, symbol in enumerate(symbols):
        unlinked = 0
        # suffixes from next_suffix on still end inside the tree
        while next_suffix <= i:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            below = edges.get(key)
            if below is None:
                edges[key] = len(begins)
                joint = node
            else:
                size = ends[below] - begins[below]
                if length >= size:
                    node, edge, length = below, edge + size, length - size
                    continue
                middle = begins[below] + length
                if symbols[middle] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                joint = len(begins)
                edges[key] = joint
                begins.append(begins[below])
                ends.append(middle)
                suffix.append(-1)
                link.append(0)
                begins[below] = middle
                edges[joint * width + symbols[middle]] = below
                edges[joint * width + symbol] = joint + 1
            begins.append(i)
            ends.append(end)
            suffix.append(next_suffix)
            link.append(0)
            if unlinked:
                link[unlinked] = joint
            unlinked = joint
            next_suffix += 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = next_suffix
    return edges, begins, ends, suffix


class CommonPrefixes:
    """How far any two suffixes of a sequence agree.

    A tour of the suffix tree meets the leaves in the order of their suffixes.  Two suffixes agree up
    to the lowest node above both leaves, the shallowest one that the tour passes between them; a
    table of minima over powers of two finds it in constant time.  Memory: about 250 bytes a symbol
    while the tree is built, and 4 bytes for each of log2(n) levels after that.
    """

    def __init__(self, symbols: np.ndarray):
        width = int(symbols.max(initial=0)) + 1
        order, depths = self._tour(*_grow(symbols.tolist(), width), width)
        self.rank = np.zeros(len(order) + 1, np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [depths]
        step = 1
        while 2 * step <= len(depths):
            self.minima.append(np.minimum(self.minima[-1][:-step], self.minima[-1][step:]))
            step *= 2

    @staticmethod
    def _tour(edges: dict[int, int], begins: list[int], ends: list[int], suffix: list[int], width: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and the depth of the branching between each and the one before."""
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        below = np.fromiter(edges.values(), np.int64, len(edges))
        # greatest symbol first, so that the smallest is on top of the stack
        descending = np.argsort(-keys)
        keys, below = keys[descending] // width, below[descending]
        nodes = np.arange(len(begins))
        first = np.searchsorted(-keys, -nodes).tolist()
        last = np.searchsorted(-keys, -nodes, "right").tolist()
        children = below.tolist()
        order, depths = [], []
        stack, shallowest = [(0, 0)], 0
        while stack:
            node, branching = stack.pop()
            if branching < shallowest:
                shallowest = branching
            if suffix[node] >= 0:
                order.append(suffix[node])
                depths.append(shallowest)
                shallowest = len(begins)
                continue
            depth = branching + ends[node] - begins[node]
            stack += [(child, depth) for child in children[first[node]:last[node]]]
        return np.array(order, np.int64), np.array(depths, np.int32)

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of symbols on which the suffixes from ``a`` and ``b`` (never equal) agree."""
        low, high = self.rank[a], self.rank[b]
        low, high = np.minimum(low, high) + 1, np.maximum(low, high) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            some = level == k
            table = self.minima[k]
            found[some] = np.minimum(table[low[some]], table[high[some] - (1 << int(k))])
        return found
