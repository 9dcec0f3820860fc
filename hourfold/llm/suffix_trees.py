"""Suffix trees of integer sequences, and the longest common extensions that they answer."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's tree of a sequence of non-negative integers.

    Node 0 is the root. The edge into a node is sequence[start:end]; a leaf's edge runs to the end.
    """

    def __init__(self, sequence: list[int]):
        self.sequence = [*sequence, -1]  # the end differs from all symbols and sorts first
        self.start, self.end, self.link, self.children = [0], [0], [0], [{}]
        self._grow()

    def _node(self, start: int, end: int | None) -> int:
        self.start.append(start)
        self.end.append(end)
        self.link.append(0)
        self.children.append({})
        return len(self.start) - 1

    def _grow(self) -> None:
        text, start, end, link, children = self.sequence, self.start, self.end, self.link, self.children
        node = edge = length = waiting = 0  # the active point, and the suffixes not yet in the tree
        for place, symbol in enumerate(text):
            waiting += 1
            inner = 0  # the last inner node made at this place, still without its link
            while waiting:
                if not length:
                    edge = place
                below = children[node].get(text[edge])
                if below is None:
                    children[node][text[edge]] = self._node(place, None)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    size = (place + 1 if end[below] is None else end[below]) - start[below]
                    if length >= size:
                        node, edge, length = below, edge + size, length - size
                        continue
                    if text[start[below] + length] == symbol:
                        if inner:
                            link[inner] = node
                        length += 1
                        break
                    split = self._node(start[below], start[below] + length)
                    children[node][text[edge]] = split
                    children[split][symbol] = self._node(place, None)
                    start[below] += length
                    children[split][text[start[below]]] = below
                    if inner:
                        link[inner] = split
                    inner = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = place - waiting + 1


class Extensions:
    """Lengths of the longest common prefixes of any two suffixes, each in constant time.

    An Euler tour through the tree notes the string depth at each visit; the least depth between two
    leaves is that of their lowest common ancestor. `order` lists the suffixes in ascending order.
    """

    def __init__(self, sequence: list[int]):
        tree = SuffixTree(sequence)
        size = len(tree.sequence)
        depths, order, first = [], [], np.zeros(size, np.int64)
        stack = [(0, 0, iter(()))]
        stack[0] = (0, 0, iter(sorted(tree.children[0].items())))
        depths.append(0)
        while stack:
            node, depth, below = stack[-1]
            child = next(below, None)
            if child is None:
                stack.pop()
                if stack:
                    depths.append(stack[-1][1])
                continue
            child = child[1]
            if tree.end[child] is None:
                suffix = tree.start[child] - depth
                first[suffix] = len(depths)
                depths += (size - suffix, depth)
                order.append(suffix)
            else:
                deeper = depth + tree.end[child] - tree.start[child]
                depths.append(deeper)
                stack.append((child, deeper, iter(sorted(tree.children[child].items()))))
        self.order, self.first = np.array(order[1:], np.int64), first
        self.least = [np.array(depths, np.int32)]  # least[k][i]: the least depth from visit i on over 2**k visits
        while 2 ** len(self.least) <= len(depths):
            before, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(before[:-half], before[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far the suffixes from places a and b (a != b) agree; the end of the sequence is a place too."""
        low, high = np.minimum(self.first[a], self.first[b]), np.maximum(self.first[a], self.first[b])
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] + 1 - 2 ** k])
        return found
