"""Probabilistic automata inferred from example strings by merging prefix-tree states (Carrasco and Oncina, 1994).

Character trigrams of ordinary strings say how likely a string is without such a format.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

_KINDS = [(re.compile("[0-9]"), "9"), (re.compile("[a-f]"), "f"), (re.compile("[g-z]"), "z"), (re.compile("[A-F]"), "F"), (re.compile("[G-Z]"), "Z")]

_CHOICES = {"9": math.log(10), "f": math.log(6), "F": math.log(6), "z": math.log(20), "Z": math.log(20)}


def shape(text: str) -> str:
    """The text with digits and letters replaced by their kind; other characters stay."""
    for pattern, kind in _KINDS:
        text = pattern.sub(kind, text)
    return text


class Automaton:
    """States with counts of strings that passed, ended, and went on by each symbol."""

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.passed, self.ended, self.next = [0], [0], [{}]
        self.lengths = Counter(map(len, examples))
        self.margin = math.sqrt(0.5 * math.log(2 / confidence))
        for example in examples:
            state = 0
            for symbol in shape(example):
                self.passed[state] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.passed.append(0), self.ended.append(0), self.next.append({})
                state = self.next[state][symbol]
            self.passed[state] += 1
            self.ended[state] += 1
        kept, waiting = [0], list(self._arcs([0]))
        while waiting:
            source, symbol = max(waiting, key=lambda arc: self.passed[self.next[arc[0]][arc[1]]])
            state = self.next[source][symbol]
            match = next((other for other in kept if self._compatible(other, state)), None)
            if match is None:
                kept.append(state)
            else:
                self.next[source][symbol] = match
                self._fold(match, state)
            waiting = [arc for arc in self._arcs(kept) if self.next[arc[0]][arc[1]] not in kept]
        self.floor = min(self.score(example) for example in examples)

    def _arcs(self, states):
        return ((state, symbol) for state in states for symbol in self.next[state] if self.next[state][symbol] != state)

    def _differ(self, a: int, of_a: int, b: int, of_b: int) -> bool:
        return abs(a / of_a - b / of_b) > self.margin * (of_a**-0.5 + of_b**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether both states end and go on alike, and so do the states that follow."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            if self._differ(self.ended[a], self.passed[a], self.ended[b], self.passed[b]):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(symbol), self.next[b].get(symbol)
                if self._differ(self.passed[x] if x is not None else 0, self.passed[a] * 1.0 if x is None else max(self.passed[a], self.passed[x]),
                                self.passed[y] if y is not None else 0, max(self.passed[b], self.passed[y]) if y is not None else self.passed[b]):
                    return False
                if x is not None and y is not None and x != y and self.passed[y] > 4:
                    pending.append((x, y))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below b to a."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for symbol, y in self.next[b].items():
                if symbol in self.next[a]:
                    pending.append((self.next[a][symbol], y))
                else:
                    self.next[a][symbol] = y

    def score(self, text: str) -> float:
        """Mean log-likelihood per character, over the characters that each symbol stands for."""
        state, total = 0, 0.0
        for symbol in shape(text):
            following = self.next[state].get(symbol)
            if following is None:
                return -math.inf
            arcs = sum(self.passed[x] for x in self.next[state].values()) + self.ended[state]
            total += math.log(self.passed[following] / arcs)
            state = following
        return total / max(1, len(text))

    def accepts(self, text: str) -> bool:
        """Whether the text may have the examples' format; one shorter than all of them is a fragment."""
        return len(text) >= min(self.lengths) and self.score(text) >= self.floor

    def likelihood(self, text: str) -> float:
        """Log-likelihood of the very characters, and of as many of them.

        Lengths are those of the examples or, counted as a hundredth of an example more, of any size around their mean.
        """
        examples = self.lengths.total()
        mean = sum(length * n for length, n in self.lengths.items()) / examples
        any_length = 0.01 * (mean / (1 + mean)) ** len(text) / (1 + mean)
        as_long = math.log((self.lengths[len(text)] + any_length) / (examples + 0.01))
        return self.score(text) * len(text) + as_long - sum(_CHOICES.get(symbol, 0.0) for symbol in shape(text))


class Trigrams:
    """Interpolated character trigrams of distinct strings; one of these, or a part of it, is judged by the others alone."""

    def __init__(self, examples: Iterable[str], weight: float = 5.0, alphabet: int = 68):
        self.examples, self.weight, self.alphabet = frozenset(examples), weight, alphabet
        self.counts = Counter(part for example in self.examples for part in self._parts(example))
        self.known: dict[str, float] = {}

    @staticmethod
    def _parts(text: str) -> list[tuple[str, str]]:
        """(characters before, character) with 0 to 2 characters before, and each of these with '' for their total."""
        text = f"  {text}"
        return [(text[i - n:i], x) for i in range(2, len(text)) for n in (0, 1, 2) for x in (text[i], "")]

    def likelihood(self, text: str, whole: str) -> float:
        """Log-likelihood of the characters of a text that stands in a whole string."""
        own = Counter(self._parts(whole)) if whole in self.examples else None
        text = f"  {text}"
        threes = (text[i - 2:i + 1] for i in range(2, len(text)))
        if own:
            return sum(self._chance(three, own) for three in threes)
        return sum(self.known[three] if three in self.known else self.known.setdefault(three, self._chance(three, {})) for three in threes)

    def _chance(self, three: str, own: dict[tuple[str, str], int]) -> float:
        """Log-probability of the last character after the two before, without the counts in own."""
        chance = 1 / self.alphabet
        for before in ("", three[1], three[:2]):
            seen, of = (self.counts.get(part, 0) - own.get(part, 0) for part in ((before, three[2]), (before, "")))
            chance = (seen + self.weight * chance) / (of + self.weight)
        return math.log(chance)
