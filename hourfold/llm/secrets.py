"""Secret scans: known patterns, and further strings in the formats of the credentials these find.

A string has such a format if the automaton inferred from the credentials accepts it and explains it far
better than the character trigrams of the documents' other strings, which are nearly all words.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.llm.grammar import Automaton, Trigrams
from hourfold.llm.tables import read_table, small_batches, written

KINDS = ("assign", "access", "hex", "format")  # format: found by its likelihood alone
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")  # as credentials after a keyword
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
EXAMPLES = 500  # labelled credentials of each kind that a grammar is inferred from
ORDINARY = 20_000  # other strings that the trigrams are counted in
ODDS = math.log(1_000)  # ordinary strings to a credential, before looking at it


def known_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of the three patterns, in code points."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in WORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]


def other_strings(text: str, known: list[tuple]) -> Iterator[re.Match]:
    """Strings apart from the known credentials that are long enough for one."""
    return CANDIDATE.finditer(text) if not known else (m for m in CANDIDATE.finditer(text) if not any(m.start() < end and start < m.end() for _, start, end, _ in known))


def listed(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Known credentials by kind, and the ORDINARY other strings that are lowest by hash."""
    ordinary, limit = {}, 1 << 32
    for batch in batches:
        credentials = set()
        for text in batch["text"]:
            known = known_spans(text or "")
            credentials.update((kind, credential) for kind, _, _, credential in known)
            for string in {m[0].rstrip(".") for m in other_strings(text or "", known)}.difference(ordinary):
                if (place := zlib.crc32(string.encode())) <= limit:
                    ordinary[string] = place
        if len(ordinary) > 2 * ORDINARY:
            ordinary = dict(sorted(ordinary.items(), key=lambda x: (x[1], x[0]))[:ORDINARY])
            limit = max(ordinary.values())
        yield pd.DataFrame(list(credentials), columns=["kind", "string"])
    yield pd.DataFrame([("format", string) for string in ordinary], columns=["kind", "string"])


class Formats:
    """Automata of the known credentials, and trigrams of ordinary strings to compare them with."""

    def __init__(self, credentials: list[list[str]], ordinary: list[str]):
        self.grammars = [Automaton(examples) for examples in credentials if examples]
        # Licence texts are plain prose; they stand in for words where the documents have few.
        prose = " ".join(f.read_text("utf-8") for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt")))
        self.ordinary = Trigrams({*ordinary, *CANDIDATE.findall(prose)})

    def accepts(self, string: str, whole: str) -> bool:
        fitting = [g.likelihood(string) for g in self.grammars if g.accepts(string)]
        if not fitting:
            return False
        ordinary = self.ordinary.likelihood(string, whole)
        if string.isdecimal():  # or a plain number: of an account, a card, a moment
            ordinary = max(ordinary, -math.log(10) * len(string) - ODDS)
        return max(fitting) - ordinary > ODDS

    def parts(self, string: str) -> list[tuple[int, int]]:
        """Start and end of the credentials in a string: all of it, or what dots and equals signs bound."""
        whole = string.rstrip(".")
        for part in dict.fromkeys((whole, string)):  # a final dot mostly ends a sentence
            if len(part) >= 8 and self.accepts(part, whole):
                return [(0, len(part))]
        return [m.span() for m in re.finditer(r"[^.=]{8,}", string) if m[0] != whole and self.accepts(m[0], whole)]


def infer_formats(documents: DataFrame) -> Formats:
    """Formats from up to EXAMPLES distinct credentials of each kind, the lowest by hash."""
    found = written(documents.select("text").mapInPandas(_examples, "kind string, string string").distinct(), "secret-examples")

    def lowest(kind: str, place: Column, most: int) -> list[str]:
        return [row.string for row in found.where(F.col("kind") == kind).orderBy(place, "string").limit(most).collect()]
    return Formats([lowest(kind, F.xxhash64("string"), EXAMPLES) for kind in KINDS[:-1]], lowest("format", F.crc32(F.col("string").cast("binary")), ORDINARY))


def secret_finder(formats: Formats) -> Callable[[str | None], list[tuple[str, int, int, str]]]:
    """A function that lists (kind, start, end, credential) of all credentials in a text."""
    parts = lru_cache(100_000)(formats.parts)

    def find(text: str | None) -> list[tuple[str, int, int, str]]:
        known = known_spans(text or "")
        return known + [("format", m.start() + start, m.start() + end, m[0][start:end])
                        for m in other_strings(text or "", known) for start, end in parts(m[0])]
    return find


def secret_spans(documents: DataFrame) -> DataFrame:
    """Credentials in every whole text: doc_id and found, an array of (kind, start, end, credential).

    Kinds are assign, access and hex for the three patterns and format for strings in the formats
    inferred from these. Positions are code points, ends exclusive. Null and empty texts have none.
    Every input row gives one row.
    """
    formats = documents.sparkSession.sparkContext.broadcast(infer_formats(documents))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = secret_finder(formats.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "found": [[dict(zip(("kind", "start", "end", "credential"), s)) for s in find(text)] for text in batch["text"]]})
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        rows, "doc_id long, found array<struct<kind: string, start: long, end: long, credential: string>>")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: counts of each pattern, a digest of their spans, and all spans as text."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[(s["kind"], s["start"], s["end"]) for s in found] for found in batch["found"]]
            known = [[s for s in found if s[0] != "format"] for found in spans]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                **{f"n_{kind}": [sum(s[0] == kind for s in found) for found in known] for kind in KINDS[:-1]},
                                "base_sha256": [hashlib.sha256(listed(found).encode()).hexdigest() for found in known],
                                "spans": list(map(listed, spans))})
    return secret_spans(documents).mapInPandas(rows, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redacted(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every credential masked in text; other columns stay as they are."""
    small_batches(documents.sparkSession)
    formats = documents.sparkSession.sparkContext.broadcast(infer_formats(documents))
    place = documents.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = secret_finder(formats.value)
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for i, text in enumerate(texts):
                for credential in sorted({s[3] for s in find(text)}, key=len, reverse=True):
                    texts[i] = texts[i].replace(credential, mask)
            field = batch.schema.field(place)
            yield batch.set_column(place, field, pa.array(texts, field.type))
    return documents.mapInArrow(rows, documents.schema)


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets of every document."""
    return secret_report(read_table(spark, folder, "documents"))
