"""Token counts of whole texts by a two-tier lookup on the map side.

The lengths of frequent pre-tokens are broadcast as one small table. Each worker encodes what that
table lacks and keeps it in a cache of its own, so no pre-token is ever shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.pretokens import pretoken_ids, pretokens
from hourfold.llm.tables import read_table

FREQUENT = 65_536  # entries of the broadcast table
SAMPLED_DOCUMENTS = 2_000  # documents, spread over the table, that choose these entries
CONTEXT = 1_024


def frequent_lengths(documents: DataFrame, tokenizer: str) -> dict[str, int]:
    """Lengths in tokens of the most frequent pre-tokens of about SAMPLED_DOCUMENTS documents.

    The choice only affects speed: pre-tokens that it misses are encoded by the workers.
    """
    share = SAMPLED_DOCUMENTS / max(1, documents.count())

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(pretokens(text))
        yield pd.DataFrame(seen.most_common(FREQUENT), columns=["pretoken", "n"])

    sampled = documents.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < share * 2**31))
    rows = (sampled.select("text").mapInPandas(counts, "pretoken string, n long").groupBy("pretoken").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "pretoken").limit(FREQUENT).collect())
    ids = pretoken_ids(tokenizer)
    return {row.pretoken: len(ids.merged(row.pretoken)) for row in rows}


class _Lengths(dict):
    """The second tier: lengths of further pre-tokens, encoded when first met and kept up to a bound."""

    def __init__(self, frequent: dict[str, int], tokenizer: str):
        super().__init__(frequent)
        self.frequent, self.ids = frequent, pretoken_ids(tokenizer)

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= 500_000:
            self.clear()
            self.update(self.frequent)
        self[pretoken] = length = len(self.ids.merged(pretoken))
        return length

    def of(self, text: str) -> int:
        if self.ids.has_special(text):
            return len(self.ids.encode(text)) // 4
        return sum(map(self.__getitem__, pretokens(text)))


_worker_lengths: dict[tuple, _Lengths] = {}


def token_counts(documents: DataFrame, tokenizer: str, context: int = CONTEXT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > context) of every document.

    tokenizer: a byte-level BPE file of the tokenizers library, readable by every worker. Counts are
    the library's own for whole texts, without added tokens; strings of special tokens inside a text
    count as it reads them. A null text counts as empty; a null doc_id is kept.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_lengths(documents, tokenizer))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = (tokenizer, frequent.id if hasattr(frequent, "id") else id(frequent))
        if key not in _worker_lengths:
            _worker_lengths.clear()
            _worker_lengths[key] = _Lengths(frequent.value, tokenizer)
        lengths = _worker_lengths[key]
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_bytes": [len(text.encode("utf-8", "replace")) for text in texts],
                                "n_tokens": [lengths.of(text) for text in texts]})

    counted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def document_token_counts(spark, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE vocabulary in $TOKENIZER_DIR."""
    return token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
