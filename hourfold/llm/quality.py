"""A text quality classifier learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning: the unlabelled texts are a mix of good and bad ones in the proportion of
the class prior. Their risk as negatives, less the prior's share of the positives' risk as negatives,
estimates the risk on bad texts. It can't truly be below zero, and the non-negative estimator of Kiryo
et al. (2017) steps back where it is. The model is linear in shape features of the whole text, so a
score is the probability of a good text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.shingle_sets import word_hashes
from hourfold.llm.tables import read_table, small_batches

SAMPLE = 8_000  # positives and unlabelled texts each that the model is fitted on
THRESHOLD = 0.3
FEATURES = 256 + 256 + 6
_CLASS = np.zeros(256, np.uint8)  # kinds of bytes, for pairs of neighbours
for _kind, _bytes in enumerate(("\t\n\r ", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!?", "'\"", "-_", "|", "#$%&*@", "()[]{}<>", ":;/\\=+~^`"), 1):
    _CLASS[[ord(x) for x in _bytes]] = _kind
_CLASS[128:] = 14


def features(text: str | None) -> np.ndarray:
    """Shares of bytes, of pairs of neighbouring kinds, and of repeated words, on a root scale."""
    found = np.zeros(FEATURES, np.float32)
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(raw):
        return found
    kinds = _CLASS[raw]
    found[:256] = np.bincount(raw, minlength=256) / len(raw)
    found[256:512] = np.bincount(kinds[:-1] * 16 + kinds[1:], minlength=256) / len(raw)
    hashes = word_hashes(text)
    if len(hashes):
        ordered = np.sort(hashes)
        found[512] = (hashes[1:] == hashes[:-1]).mean() if len(hashes) > 1 else 0
        found[513] = (ordered[1:] == ordered[:-1]).mean() if len(hashes) > 1 else 0
        found[514] = min(1, len(raw) / len(hashes) / 40)
    found[515] = 1 / (1 + len(hashes))
    found[516] = min(1, len(hashes) / 10_000)
    found[517] = 1
    return np.sqrt(found)


class QualityModel:
    """Weights of standardised features."""

    def __init__(self, positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1_000, seed: int = 11):
        total = len(positives) + len(unlabelled)
        self.mean = sum(x.sum(axis=0, dtype=np.float64) for x in (positives, unlabelled)) / total
        self.scale = np.sqrt(sum(((x - self.mean.astype(np.float32)) ** 2).sum(axis=0, dtype=np.float64) for x in (positives, unlabelled)) / total) + 1e-3
        good, mixed = ((x - self.mean.astype(np.float32)) / self.scale.astype(np.float32) for x in (positives, unlabelled))
        self.weights, self.bias = np.zeros(FEATURES), float(np.log(prior / (1 - prior)))
        pick, moments = np.random.default_rng(seed), np.zeros((2, FEATURES + 1))
        for step in range(1, steps + 1):
            p, u = good[pick.integers(0, len(good), 4_096)], mixed[pick.integers(0, len(mixed), 4_096)]
            score_p, score_u = (1 / (1 + np.exp(-np.clip(x @ self.weights.astype(np.float32) + self.bias, -30, 30))) for x in (p, u))
            negative_risk = -np.log(1 - score_u + 1e-12).mean() + prior * np.log(1 - score_p + 1e-12).mean()
            slope_negative = np.append(score_u @ u, score_u.sum()) / len(u) - prior * np.append(score_p @ p, score_p.sum()) / len(p)
            slope_positive = prior * np.append((score_p - 1) @ p, (score_p - 1).sum()) / len(p)
            slope = slope_positive + slope_negative if negative_risk >= 0 else -slope_negative
            slope[:-1] += 1e-3 * self.weights
            moments[0] = 0.9 * moments[0] + 0.1 * slope
            moments[1] = 0.999 * moments[1] + 0.001 * slope**2
            change = 0.05 * (1 - step / (steps + 1)) * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
            self.weights, self.bias = self.weights - change[:-1], self.bias - change[-1]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((rows - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def _sampled(texts: DataFrame, size: int) -> np.ndarray:
    """Features of about `size` texts, chosen by a hash of their ids over the whole table."""
    share = min(1.0, size / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(2**31)) < share * 2**31)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": [features(text).tobytes() for text in batch["text"]]})
    found = chosen.select("doc_id", "text").mapInPandas(rows, "doc_id long, features binary").orderBy("doc_id", "features").collect()
    return np.array([np.frombuffer(row.features, np.float32) for row in found], np.float32).reshape(-1, FEATURES)


def held_out(doc_id) -> F.Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit a model; None without any label 1. The prior is the share of label 1 among the labels seen."""
    seen = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", "quality")
    total, good = seen.agg(F.count("*"), F.coalesce(F.sum((F.col("quality") == 1).cast("long")), F.lit(0))).first()
    if not good:
        return None
    texts = documents.select("doc_id", "text")
    positive_ids = seen.where("quality = 1").select("doc_id").distinct()
    share = min(1.0, sample / good)
    few = positive_ids.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2**31)) < share * 2**31)  # at most about `sample` ids
    positives = _sampled(texts.join(F.broadcast(few), "doc_id"), sample)
    unlabelled = _sampled(texts.where("doc_id is not null"), sample)
    if not len(positives):
        return None
    return QualityModel(positives, unlabelled, min(good / total, 0.98))


def score_with(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with two more columns: score (0 to 1, higher for better texts) and predicted (1 from `threshold` on).

    documents: doc_id, text and any others; labels: doc_id and quality, 1 for good texts. Every row is
    scored on its whole text; null and empty texts get the model's score for no text. Without any label 1
    all scores are 1.
    """
    small_batches(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model.value is None or not len(texts):
            return pd.Series(1.0, index=texts.index)
        return pd.Series(model.value.score(np.array([features(text) for text in texts])))
    return documents.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark, folder: str) -> DataFrame:
    """The quality score of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_with(documents, read_table(spark, folder, "labels"))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")
