"""Repeated passages against a table of all 50-byte strings. Texts are made up or those of the small tables."""

import hashlib
import random

import numpy as np
import pytest

from hourfold.llm import repeated_bytes as rb
from hourfold.llm.suffix_order import suffix_order
from hourfold.llm.tables import read_table


def expected(rows):
    texts = [(float("inf") if i is None else i, i, (text or "").encode()) for i, text in rows]
    first = {}
    for order, _, text in texts:
        for at in range(len(text) - 49):
            string = text[at:at + 50]
            first[string] = min(order, first.get(string, order))
    found = []
    for order, doc_id, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < order:
                gone[at:at + 50] = b"\1" * 50
        spans = sum(1 for a, b in zip(b"\0" + gone, gone) if b > a)
        kept = bytes(c for c, g in zip(text, gone) if not g)
        found.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def found(frame, *frequent):
    return sorted(map(tuple, rb.passage_report(frame, *frequent).collect()), key=str)


def test_suffixes_are_in_the_order_of_their_first_bytes():
    rng = random.Random(2)
    for _ in range(400):
        phrase = bytes(rng.choice(b"ab") for _ in range(rng.randint(50, 120)))
        text = b"".join(phrase[:rng.randint(0, 120)] + bytes([rng.choice(b"abc\xff\0")]) for _ in range(rng.randint(1, 8))) + b"x" * 50
        starts = np.array(rng.sample(range(len(text) - 49), rng.randint(0, len(text) - 49)), np.int64)
        order, fresh = suffix_order(np.frombuffer(text, np.uint8), starts, 50)
        strings = [text[starts[i]:starts[i] + 50] for i in order]
        assert strings == sorted(text[i:i + 50] for i in starts)
        assert fresh.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]


@pytest.mark.parametrize("frequent", [3, 20_000])
def test_pieces_of_other_texts(spark, monkeypatch, frequent):
    """Documents are put together from pieces of a few phrases, in small blocks."""
    monkeypatch.setattr(rb, "BLOCK", 3_000)
    rng = random.Random(3)
    phrases = ["".join(rng.choice("abcdefgh é\n") for _ in range(400)) for _ in range(6)] + ["-" * 300, "ab" * 150]
    rows = []
    for doc_id in range(160):
        text = ""
        for _ in range(rng.randint(0, 6)):
            phrase, start = rng.choice(phrases), rng.randrange(300)
            text += phrase[start:start + rng.randint(10, 200)] + rng.choice(["", "x", "some words between"])
        rows.append((doc_id, text))
    rows += [(1_000, None), (1_001, ""), (None, phrases[0]), (None, phrases[0]), (7, phrases[0]), (7, phrases[0]), (-5, phrases[1] * 20)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*row, b"x", 1) for row in rows], "doc_id long, text string, kept binary, block int").repartition(6)
    assert found(frame, frequent) == expected(rows)
    assert found(frame.limit(0)) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, tables_root, folder):
    documents = read_table(spark, tables_root(folder), "documents").select("doc_id", "text")
    assert found(documents) == expected([tuple(row) for row in documents.collect()])
