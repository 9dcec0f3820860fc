"""Removing passages that an earlier document already holds, byte for byte, by sorting suffixes.

All suffixes of a corpus are far more than its text, so most are settled before the sort. Every string of
WIDTH bytes has an anchor, the GRAM bytes in it with the lowest hash, wherever it stands. Neighbouring
starts with one anchor make a stretch. Stretches whose anchor occurs in no other document repeat nothing,
and equal stretches repeat each other whole. What stretches with equal anchors share in part is found by
sorting the suffixes that start in them: first within a block of documents, then over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.shingle_sets import mix
from hourfold.llm.suffix_order import suffix_order, words_at
from hourfold.llm.tables import map_texts, read_table, small_batches, written

WIDTH = 50  # bytes of the shortest passage that counts
GRAM = 24
BLOCK = 1 << 20  # bytes of text that are handled together; a longer document is a block by itself
SLICE = 1 << 15  # starts that are hashed at a time, few enough for the processor's cache
PART = 64 << 20  # bytes of text whose anchors or suffixes one task compares
NO_ID = np.iinfo(np.int64).max  # rows without an id count as later than all others
FREQUENT = 20_000  # kinds of stretches with one anchor that one task compares; the suffixes of others are dealt singly
UNLIKE, WHOLE, PARTLY, OFTEN = range(4)  # what a stretch has in common with other documents
BLOCKS = "block long, ids binary, sizes binary, text binary"
ASKED = ["block", "bucket", "items", "a", "b", "c"]
QUESTIONS = "block long, bucket int, items int, a binary, b binary, c binary"
ANSWERS = "block long, bucket int, answer binary"
KEPT = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"


class Stretches(NamedTuple):
    """Neighbouring starts first..last of WIDTH bytes with one anchor; `whole` hashes all bytes they cover."""
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _stretches_of_slice(text: np.ndarray, inside: np.ndarray) -> Stretches:
    """text: the bytes from some start on, WIDTH - 1 more than `inside`, which tells the starts that count."""
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    gram = np.zeros(len(text) - GRAM + 1, np.uint64)
    for offset in range(0, GRAM, 8):
        gram *= np.uint64(0xC2B2AE3D27D4EB4F)
        gram += eight[offset:offset + len(gram)]
        gram ^= gram >> np.uint64(29)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    gram ^= gram >> np.uint64(32)
    least, covered = gram, 1
    while covered < WIDTH - GRAM + 1:
        step = min(covered, WIDTH - GRAM + 1 - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= begins[1:] | ~inside[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    base = 0x9E3779B97F4A7C15
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(gram * _powers(base, SLICE + WIDTH)[:len(gram)])))
    whole = (sums[last + WIDTH - GRAM + 1] - sums[first]) * _powers(pow(base, -1, 2**64), SLICE + WIDTH)[first]
    return Stretches(first, last, mix(least[first]), mix(whole + (last - first).astype(np.uint64)))


class Block:
    """Documents whose texts lie behind one another in `text`."""

    def __init__(self, row):
        self.ids, self.sizes = np.frombuffer(row.ids, np.int64), np.frombuffer(row.sizes, np.int64)
        self.text, self.ends = np.frombuffer(row.text, np.uint8), np.cumsum(self.sizes)
        self.stretches = self._stretches()
        self.owner = self.ids[np.searchsorted(self.ends, self.stretches.first, side="right")]

    def _stretches(self) -> Stretches:
        edges = np.zeros(len(self.text) + 1, np.int8)  # +1 where the starts of a document begin, -1 behind the last
        long = self.sizes >= WIDTH
        edges[(self.ends - self.sizes)[long]] += 1
        edges[self.ends[long] - WIDTH + 1] -= 1
        inside = np.cumsum(edges, dtype=np.int8)[:max(len(self.text) - WIDTH + 1, 0)] > 0
        found = [Stretches(*[np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64)])]
        for start in range(0, len(inside), SLICE):
            part = inside[start:start + SLICE]
            s = _stretches_of_slice(self.text[start:start + len(part) + WIDTH - 1], part)
            found.append(s._replace(first=s.first + start, last=s.last + start))
        return Stretches(*map(np.concatenate, zip(*found)))

    def suffixes(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The starts in partly shared stretches, their documents, and keys that equal strings have in common.

        The key is the anchor, so that neighbours stay together, or a hash of the string for frequent anchors.
        """
        part = (states == PARTLY) | (states == OFTEN)
        sizes = (self.stretches.last - self.stretches.first + 1)[part]
        starts = _ranges(self.stretches.first[part], sizes)
        keys, often = np.repeat(self.stretches.anchor[part], sizes), np.repeat(states[part] == OFTEN, sizes)
        keys[often] = _string_hashes(self.text, starts[often])
        return starts, np.repeat(self.owner[part], sizes), keys


class Classes:
    """Equal items of a block: the class of each, its earliest document, and its first item in that one, which asks for all.

    Items are asked about by bucket of their keys; `parts` has (bucket, from, to) in the order of `asking`.
    """

    def __init__(self, number: np.ndarray, owner: np.ndarray, keys: np.ndarray, buckets: int):
        self.number, self.owner = number, owner
        self.earliest = np.full(number.max() + 1 if len(number) else 0, NO_ID)
        np.minimum.at(self.earliest, number, owner)
        own = np.flatnonzero(owner == self.earliest[number])[::-1]
        shown = np.empty(len(self.earliest), np.int64)
        shown[number[own]] = own
        shown.sort()
        bucket = ((keys[shown] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        self.asking, bucket = shown[order], bucket[order]
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(order)]
        self.parts = [(int(bucket[a]), a, b) for a, b in zip(cuts, cuts[1:]) if b > a]

    def answers(self, found) -> np.ndarray:
        """The answer for each item; WHOLE also where the block itself has an earlier document."""
        states = np.zeros(len(self.earliest), np.uint8)
        if len(states):
            told = b"".join(a["answer"] for a in sorted(found, key=lambda a: a["bucket"]))
            states[self.number[self.asking]] = np.frombuffer(told, np.uint8)
        return np.where(self.owner > self.earliest[self.number], np.uint8(WHOLE), states[self.number])


def _string_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, WIDTH - 8, 8), WIDTH - 8]:
        total = mix(total + words_at(text, starts + offset))
    return total


def _blocks(documents: DataFrame) -> DataFrame:
    """The texts as written blocks, so that each later step finds the same documents in them."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, ids, texts, size = TaskContext.get().partitionId() << 33, [], [], 0

        def block() -> pd.DataFrame:
            sizes = np.array([len(t) for t in texts], np.int64).tobytes()
            return pd.DataFrame({"block": [number], "ids": [np.array(ids, np.int64).tobytes()], "sizes": [sizes], "text": [b"".join(texts)]})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                if size >= BLOCK:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(NO_ID if doc_id is pd.NA else doc_id)
                texts.append((text or "").encode())
                size += len(texts[-1])
        if ids:
            yield block()
    return written(map_texts(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows, BLOCKS), "text-blocks")


def _stretch_classes(block: Block, buckets: int) -> Classes:
    return Classes(np.unique(block.stretches.whole, return_inverse=True)[1], block.owner, block.stretches.anchor, buckets)


def _suffix_classes(block: Block, states: np.ndarray, buckets: int) -> tuple[np.ndarray, Classes]:
    starts, owner, keys = block.suffixes(states)
    order, fresh = suffix_order(block.text, starts, WIDTH)
    number = np.empty(len(starts), np.int64)
    number[order] = np.cumsum(fresh) - 1
    return starts, Classes(number, owner, keys, buckets)


def _ask_stretches(buckets: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            block = Block(row)
            classes = _stretch_classes(block, buckets)
            at = classes.asking
            anchor, whole, owner = block.stretches.anchor[at].astype(np.uint32), block.stretches.whole[at], block.owner[at]
            yield pd.DataFrame([(row.block, bucket, b - a, anchor[a:b].tobytes(), whole[a:b].tobytes(), owner[a:b].tobytes())
                                for bucket, a, b in classes.parts], columns=ASKED)
    return rows


def _arrived(batches: Iterator[pd.DataFrame], *types) -> tuple[list[tuple], list[np.ndarray]]:
    """All rows that a task got: (block, bucket, number of items) of each, and their columns joined."""
    rows = [row for batch in batches for row in zip(*[batch[c] for c in ASKED])]
    return [row[:3] for row in rows], [np.frombuffer(b"".join(row[3 + i] for row in rows), t) for i, t in enumerate(types)]


def _replies(asked: list[tuple], states: np.ndarray) -> pd.DataFrame:
    bounds = np.cumsum([0] + [items for *_, items in asked])
    return pd.DataFrame([(block, bucket, states[a:b].tobytes()) for (block, bucket, _), a, b in zip(asked, bounds, bounds[1:])],
                        columns=["block", "bucket", "answer"])


def _compare_stretches(batches: Iterator[pd.DataFrame], frequent: int) -> Iterator[pd.DataFrame]:
    """Tell for each stretch whether an earlier document has it whole, or others may share a part of it."""
    asked, (anchor, whole, owner) = _arrived(batches, np.uint32, np.uint64, np.int64)
    if not asked:
        return
    order = np.argsort(anchor)
    same = anchor[order[1:]] == anchor[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)]  # the others share nothing
    order = order[np.lexsort((owner[order], whole[order], anchor[order]))]
    states = np.full(len(anchor), UNLIKE, np.uint8)
    if len(order):
        anchor, whole, owner = anchor[order], whole[order], owner[order]
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_whole = new_anchor | np.append(True, whole[1:] != whole[:-1])
        heads = np.flatnonzero(new_anchor)
        kinds = np.add.reduceat(new_whole.astype(np.int64), heads)
        shared = (kinds > 1) & (np.minimum.reduceat(owner, heads) != np.maximum.reduceat(owner, heads))
        group = np.where(shared, np.where(kinds > frequent, OFTEN, PARTLY), UNLIKE)[np.cumsum(new_anchor) - 1]
        states[order] = np.where(owner > owner[new_whole][np.cumsum(new_whole) - 1], WHOLE, group)
    yield _replies(asked, states)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range behind the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _ask_suffixes(buckets: int):
    """Neighbouring suffixes travel as one piece of text; b has the number of suffixes of each piece."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            block = Block(row)
            starts, classes = _suffix_classes(block, _stretch_classes(block, buckets).answers(row.states), buckets)
            for bucket, a, b in classes.parts:
                at = classes.asking[a:b]
                heads = np.flatnonzero(np.append(True, np.diff(starts[at]) != 1))
                sizes = np.diff(np.append(heads, len(at)))
                text = block.text[_ranges(starts[at][heads], sizes + WIDTH - 1)]
                yield pd.DataFrame([(row.block, bucket, b - a, text.tobytes(), sizes.tobytes(), classes.owner[at[heads]].tobytes())], columns=ASKED)
    return rows


def _compare_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tell for each suffix whether an earlier document has its first WIDTH bytes."""
    asked, (text, sizes, owner) = _arrived(batches, np.uint8, np.int64, np.int64)
    if not asked:
        return
    order, fresh = suffix_order(text, _ranges(np.cumsum(sizes + WIDTH - 1) - sizes - WIDTH + 1, sizes), WIDTH)
    owner = np.repeat(owner, sizes)[order]
    earliest = np.minimum.reduceat(owner, np.flatnonzero(fresh))
    states = np.empty(len(order), np.uint8)
    states[order] = np.where(owner > earliest[np.cumsum(fresh) - 1], WHOLE, UNLIKE)
    yield _replies(asked, states)


def _cut(buckets: int):
    """Remove what the answers to all questions tell."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            block = Block(row)
            states = _stretch_classes(block, buckets).answers(row.states)
            starts, classes = _suffix_classes(block, states, buckets)
            again, whole = starts[classes.answers(row.suffixes) == WHOLE], states == WHOLE
            depth = np.zeros(len(block.text) + 1, np.int64)
            np.add.at(depth, np.append(block.stretches.first[whole], again), 1)
            np.add.at(depth, np.append(block.stretches.last[whole], again) + WIDTH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            yield pd.DataFrame([_kept(*document, block.text, gone) for document in zip(block.ids.tolist(), block.ends - block.sizes, block.ends)],
                               columns=["doc_id", "n_bytes", "removed", "kept"]).astype({"doc_id": "Int64"})
    return rows


def _kept(doc_id: int, start: int, end: int, text: np.ndarray, gone: np.ndarray) -> tuple:
    gone = gone[start:end]
    turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).tolist()
    return (None if doc_id == NO_ID else doc_id, end - start, [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])],
            text[start:end][~gone].tobytes())


def _asked(blocks: DataFrame, ask, compare, buckets: int, label: str) -> DataFrame:
    """What comes back to each block, as (block, a list of answers by bucket)."""
    answers = written(blocks.mapInPandas(ask(buckets), QUESTIONS).repartition(buckets, "bucket").mapInPandas(compare, ANSWERS), label)
    return answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "answer")).alias(label))


def without_repeated_passages(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Every text without the bytes of passages that a document with a smaller doc_id holds too.

    A byte goes if a string of 50 bytes that covers it also stands in a document with a smaller id. Texts
    count as UTF-8 and as they come in, not as they are after cuts. Returns doc_id, n_bytes, removed (the
    spans of bytes that go) and kept (the bytes that stay, which may be cut within a character). Null
    texts are empty. Rows with equal ids don't cut each other; those with a null id come last and cut none.
    An anchor with over `frequent` kinds of stretches is spread over tasks, with the same result.
    Equal anchors and stretches are told by 64-bit hashes, the suffixes by their bytes.
    """
    spark = documents.sparkSession
    blocks = _blocks(documents)
    small_batches(spark)
    size = blocks.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART)
    known = blocks.join(_asked(blocks, _ask_stretches, lambda batches: _compare_stretches(batches, frequent), buckets, "states"), "block", "left")
    suffixes = _asked(known, _ask_suffixes, _compare_suffixes, buckets, "suffixes")
    return known.join(suffixes, "block", "left").mapInPandas(_cut(buckets), KEPT)


def passage_report(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Per document its size, the bytes and spans that repeat earlier documents, and a digest of the rest."""
    found = without_repeated_passages(documents, frequent)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def document_passages(spark, folder: str) -> DataFrame:
    """Repeated passages of all documents."""
    return passage_report(read_table(spark, folder, "documents"))
