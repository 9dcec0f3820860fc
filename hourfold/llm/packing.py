"""Packing tokenised documents into fixed-length training sequences.

Whole windows are cut off a document first. What remains is placed online by the sum-of-squares rule
of Csirik et al. (2006): among all fill levels with room, take the one after which the sum of squared
counts of partly filled windows per level is smallest. That keeps many different levels open, so that
later remainders find one they complete.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.pretokens import pretoken_ids
from hourfold.llm.tables import read_table

WINDOW = 1_024
OPEN_WINDOWS = 4_096  # partly filled windows that a task holds before it pours them together
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Packs one task's documents; `done` gathers the pieces of finished sequences.

    A piece is (doc_id, start, ids as bytes of 4 each, tokens of its document).
    """

    def __init__(self, window: int, first_sequence: int, open_windows: int = OPEN_WINDOWS):
        self.window, self.sequence, self.limit = window, first_sequence, open_windows
        self.counts = np.zeros(window + 1, np.int64)  # partly filled windows per fill level
        self.levels: list[list[list[tuple]]] = [[] for _ in range(window)]
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.done.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc_id, ids: bytes) -> None:
        tokens, whole = len(ids) // 4, len(ids) // 4 // self.window * self.window
        for start in range(0, whole, self.window):
            self.close([(doc_id, start, ids[4 * start:4 * (start + self.window)], tokens)])
        if whole < tokens:
            self.place((doc_id, whole, ids[4 * whole:], tokens), tokens - whole)

    def place(self, piece: tuple, size: int) -> None:
        """Put a piece into the fill level that leaves the smallest sum of squares; level 0 is a new window."""
        room = self.window - size
        before, after = self.counts[:room + 1], self.counts[size:]
        change = np.where(np.arange(room + 1) > 0, 1 - 2 * before, 0)  # the window leaves its level
        change[:-1] += 2 * after[:-1] + 1  # and joins a higher one, unless it is full
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = room - int(change[::-1].argmin())  # of equal ones, the fullest
        pieces = self.levels[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        if level == room:
            self.close(pieces)
            return
        self.levels[level + size].append(pieces)
        self.counts[level + size] += 1
        if self.counts.sum() > self.limit:
            self.pour()

    def pour(self) -> None:
        """Fill whole windows from all partly filled ones, cutting a piece where a window ends."""
        filled, fill = [], 0
        for doc_id, start, ids, tokens in (piece for level in self.levels for pieces in level for piece in pieces):
            while ids:
                taken = ids[:4 * (self.window - fill)]
                filled.append((doc_id, start, taken, tokens))
                fill, start, ids = fill + len(taken) // 4, start + len(taken) // 4, ids[len(taken):]
                if fill == self.window:
                    self.close(filled)
                    filled, fill = [], 0
        if filled:
            self.close(filled)
        self.levels = [[] for _ in range(self.window)]
        self.counts[:] = 0


def pack(documents: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most `window` tokens.

    A document is its ids under `tokenizer` (a byte-level BPE file of the tokenizers library, readable
    by every worker), without added tokens, and the id 0 as its end; a null text is the end alone.
    Every id lies in exactly one piece. Returns doc_id, start (the document's ids before the piece),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id
    and offset (within the sequence, without gaps). Each input partition is packed by itself and leaves
    at most one sequence short, so nothing is shuffled; a partition that is computed again gives the same rows.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = pretoken_ids(tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 36)

        def packed() -> pd.DataFrame:
            found, packer.done = packer.done, []
            frame = pd.DataFrame(found, columns=[c.split()[0] for c in PIECES.split(", ")])
            return frame.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                packer.add(doc_id, ids.ids(text or "") + b"\0\0\0\0")
            yield packed()
        packer.pour()
        yield packed()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(rows, PIECES)


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens of the 50k byte-level BPE vocabulary in $TOKENIZER_DIR."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
