"""Periodic runs against a search over all periods. All texts are made up."""

import hashlib
import random
from fractions import Fraction

from hourfold.llm.repeats import repeat_report, repeated_phrases, runs_of, text_runs


def all_runs(words, least_words=6, least_periods=4):
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least_words, least_periods * period):
                found.setdefault((start, length), period)  # longer periods of the same stretch are multiples
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def by_start(runs):
    return sorted(map(tuple, runs), key=lambda r: (r[0], r[2]))


def phrases(rng, size, kinds):
    words = []
    while len(words) < size:
        phrase = [rng.randrange(kinds) for _ in range(rng.randint(1, 6))]
        words += phrase * (rng.randint(2, 7) if rng.random() < 0.5 else 1)
    return words


def test_all_runs_are_found():
    rng = random.Random(5)
    for turn in range(1_500):
        words = phrases(rng, rng.randint(1, 60), rng.choice([1, 2, 3, 8]))
        assert by_start(runs_of(words, 2, 2)) == by_start(all_runs(words, 2, 2))
        assert list(map(tuple, text_runs([b"%d" % w for w in words]).tolist())) == by_start(all_runs(words))


def test_long_loops_inside_prose():
    rng = random.Random(6)
    loop = [rng.randrange(400) for _ in range(700)]
    words = [rng.randrange(400) for _ in range(3_000)] + loop * 5 + [9, 9, 9, 9, 9, 9, 9] + [rng.randrange(400) for _ in range(50)]
    assert list(map(tuple, text_runs([b"%d" % w for w in words]).tolist())) == by_start(all_runs(words))


def test_report(spark):
    rng = random.Random(7)
    texts = ["", None, " \t\n", "a", "a a a a a", "a a a a a a", "é x " * 8, "no no no no no no yes yes yes yes yes yes", "la " * 30_000,
             "one two\tthree\n" * 4 + "one"] + [" ".join(f"w{w}" for w in phrases(rng, 80, 3)) for _ in range(30)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, "b b b b b b", "x"), (None, "c c c c c c", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = by_start(all_runs(words)) if len(set(words)) > 1 else [(0, len(words), 1)] * (len(words) >= 6)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        expected.append((doc_id, len(runs), *best, 1_000 * best[1] // best[2] if runs else None,
                         hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                         hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest()))
    assert sorted(map(tuple, repeat_report(frame).collect()), key=str) == sorted(expected, key=str)
    assert repeated_phrases(frame.where("doc_id = 5")).first().text == "a"
    assert repeat_report(frame.limit(0)).count() == 0
