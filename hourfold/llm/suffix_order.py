"""Deep-shallow sorting of suffixes, as far as a fixed depth.

Multikey quicksort, with eight bytes as a symbol, orders the suffixes by their first bytes. What still
ties has a long prefix in common; blind tries, which branch only where strings differ, order these groups.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32  # bytes that quicksort compares


def words_at(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers in the order of the bytes."""
    return np.ndarray(max(len(text) - 7, 0), ">u8", text, strides=(1,))[places].astype(np.uint64)


class BlindTrie:
    """Strings of one length. An inner node is [place, {byte: node}], a leaf (string, [numbers])."""

    def __init__(self):
        self.root = None

    def add(self, string: bytes, number: int) -> None:
        node = self.root
        if node is None:
            self.root = (string, [number])
            return
        while isinstance(node, list):  # blindly: bytes between the branches are compared at the leaf only
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            node[1].append(number)
            return
        differs = next(i for i, (a, b) in enumerate(zip(node[0], string)) if a != b)
        other, leaf, above, node = node[0][differs], (string, [number]), None, self.root
        while isinstance(node, list) and node[0] < differs:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node, list) and node[0] == differs:
            node[1][string[differs]] = leaf
            return
        branch = [differs, {other: node, string[differs]: leaf}]
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch

    def classes(self) -> list[list[int]]:
        """The numbers of equal strings, in the order of the strings."""
        found, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                found.append(node[1])
        return found


def suffix_order(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at `starts` by their first `depth` bytes (more than SHALLOW + 7, all inside
    the text), and for each in that order whether it differs from the one before.
    """
    order, fresh = np.arange(len(starts)), np.zeros(len(starts), bool)
    if not len(starts):
        return order, fresh
    fresh[0] = True
    tied = np.arange(len(starts))
    for offset in range(0, SHALLOW, 8):  # tied: places in the order whose suffix equals a neighbour's so far
        group = np.cumsum(fresh)[tied]
        key = words_at(text, starts[order[tied]] + offset)
        turn = np.lexsort((key, group)) if offset else np.argsort(key)
        order[tied], key = order[tied][turn], key[turn]
        fresh[tied[1:]] |= key[1:] != key[:-1]
        tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
    if len(tied):
        _deepen(text, starts, depth, order, fresh, tied)
    return order, fresh


def _deepen(text: np.ndarray, starts: np.ndarray, depth: int, order: np.ndarray, fresh: np.ndarray, tied: np.ndarray) -> None:
    """Order the groups that tie at SHALLOW bytes. Groups of equal strings, the most, need nothing more."""
    heads = np.flatnonzero(fresh[tied])
    sizes = np.diff(np.append(heads, len(tied)))
    differ = np.zeros(len(tied), bool)
    for offset in [*range(SHALLOW, depth - 8, 8), depth - 8]:
        key = words_at(text, starts[order[tied]] + offset)
        differ |= key != np.repeat(key[heads], sizes)
    for group in np.flatnonzero(np.logical_or.reduceat(differ, heads)).tolist():
        low = tied[heads[group]]
        members, trie = order[low:low + sizes[group]].tolist(), BlindTrie()
        for member in members:
            at = starts[member]
            trie.add(text[at + SHALLOW:at + depth].tobytes(), member)
        for numbers in trie.classes():
            order[low:low + len(numbers)] = numbers
            fresh[low] = True
            low += len(numbers)
