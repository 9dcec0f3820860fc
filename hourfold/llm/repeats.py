"""Periodic runs of words inside texts: phrases that repeat back to back, as in looping model output.

Every run with two periods or more has a Lyndon word of the period's length as its root, for one of the
two orders of words, and that is the longest Lyndon word from its place. So each place gives two
candidates, which longest common extensions of the text and of its reversal stretch to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.llm.suffix_trees import Extensions
from hourfold.llm.tables import map_texts

LEAST_WORDS = 6
LEAST_PERIODS = 4
FOUND = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """The next place with a smaller rank, for every place; the length where there is none."""
    found, stack = np.full(len(rank), len(rank)), []
    for place, value in enumerate(rank.tolist()):
        while stack and stack[-1][1] > value:
            found[stack.pop()[0]] = place
        stack.append((place, value))
    return found


def runs_of(words: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs (start, length, smallest period) of the sequence, by start and period.

    A run can't be extended keeping its period, and has at least `least_words` words and
    `least_periods` (2 or more) whole periods.
    """
    size = len(words)
    ahead, back = Extensions(words), Extensions(words[::-1])
    rank = np.empty(size, np.int64)
    rank[ahead.order] = np.arange(size)
    place = np.tile(np.arange(size), 2)
    root = np.concatenate((_next_smaller(rank), _next_smaller(-rank)))  # the longest Lyndon word ends here
    place, root = place[root < size], root[root < size]
    before = back.common(size - place, size - root)
    found = np.stack((place - before, root + ahead.common(place, root) - place + before, root - place), axis=1)
    return np.unique(found[(found[:, 1] >= least_words) & (found[:, 1] >= least_periods * found[:, 2])], axis=0)


def _stretches(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of words that hold all runs of LEAST_WORDS words and LEAST_PERIODS periods; most texts have none.

    In a run of period q, the three words from each place but the last q + 2 come again within q words.
    These places are at least 3 q - 2 in a row, so places whose next repeat is further away are left out,
    until that changes nothing more.
    """
    if len(words) < LEAST_WORDS:
        return
    many = np.int64(words.max() + 1)
    three = (words[:-2] * many + words[1:-1]) * many + words[2:]
    order = np.argsort(three, kind="stable")
    again = np.flatnonzero(three[order[1:]] == three[order[:-1]])
    place, gap = order[again], order[again + 1] - order[again]
    place, gap = place[np.argsort(place)], gap[np.argsort(place)]
    while len(place):
        starts = np.flatnonzero(np.concatenate(([True], np.diff(place) != 1)))
        sizes = np.diff(np.append(starts, len(place)))
        near = 3 * gap <= np.repeat(sizes, sizes) + 2
        near &= np.repeat(sizes, sizes) >= 3
        if near.all():
            break
        place, gap = place[near], gap[near]
    if not len(place):
        return
    first, last = place[starts], np.minimum(place[starts] + sizes + 2 + (sizes + 2) // 3, len(words))
    cuts = np.flatnonzero(first[1:] >= np.maximum.accumulate(last)[:-1]) + 1
    yield from zip(first[np.append(0, cuts)].tolist(), np.maximum.accumulate(last)[np.append(cuts - 1, len(last) - 1)].tolist())


def text_runs(words: list[bytes]) -> np.ndarray:
    """The runs of a text's words: (start, length, period), by start and period."""
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
    found = [runs_of(numbers[a:b].tolist()) + (a, 0, 0) for a, b in _stretches(numbers)]
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words but those that lie behind the first period of some run."""
    if not len(runs):
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def repeated_phrases(documents: DataFrame) -> DataFrame:
    """The periodic runs of each text, and the text with only the first period of each.

    Words are separated by spaces, tabs and line breaks of ASCII, and numbered from 0. A run is a
    stretch of words with smallest period q (words q apart are equal), of at least 6 words and 4 q, that
    no neighbouring word extends. Returns doc_id, runs (start, length and period, ordered by start, then
    period) and text (the words that are left, joined by single spaces). Null, empty and blank texts have no
    runs and give an empty text. Each row counts by itself, so repeated and null ids stay as they are.
    One stretch of repeated words of one text is held in memory at a time, at about 1 KB a word.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                words = (text or "").encode().split()
                found = text_runs(words)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found.tolist()])
                texts.append(b" ".join(without_repeats(words, found)).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "runs": runs, "text": texts})
    return map_texts(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows, FOUND)


def _longer(a: Column, b: Column) -> Column:
    """Order of runs by periods, most first, then by start and period."""
    ours, theirs = a["length"] * b["period"], b["length"] * a["period"]
    return (F.when(ours > theirs, -1).when(ours < theirs, 1).when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1)
            .when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0))


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests of all runs and of the text left."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    most = F.get(F.array_sort("runs", _longer), F.lit(0))
    found = repeated_phrases(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                        F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
