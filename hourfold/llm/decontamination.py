"""Finding benchmark passages inside documents, with DataFrame functions only.

Passages are compared as item-sized windows: as many words as the benchmark item has. A window that
is similar enough shares five-word shingles with its item, so only windows aligned by a shared shingle
are formed. Their SimHash fingerprints are joined with those of the items of the same length through a
multi-index: if two 64-bit fingerprints differ in at most RADIUS bits, one of their eight blocks
differs in at most RADIUS // 8, and the items are listed under every such block value. An exact
similarity of weighted shingles then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.llm.tables import broadcast_if_small, read_table, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 31  # at a similarity of 0.8, fingerprints differ in 9 to 12 bits; over 31 in less than one pair in a million
BLOCKS = 8


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles(tokens: Column, size: int | Column) -> Column:
    """A hash per run of `size` words, in order; none if there are fewer words."""
    last = F.size(tokens) - size + 1
    places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda place: F.xxhash64(F.slice(tokens, place, size)))


def simhash(features: Column) -> Column:
    """64 bits; each is the sign of the sum of that bit, as +1 or -1, over all features."""
    def bit(place: Column) -> Column:
        ones = F.aggregate(features, F.lit(0), lambda total, x: total + F.getbit(x, place).cast("int"))
        return F.when(2 * ones > F.size(features), F.call_function("shiftleft", F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda total, x: total.bitwiseOR(x))


def block_value(fingerprint: Column, block: Column) -> Column:
    return F.call_function("shiftright", fingerprint, (block * 8).cast("int")).bitwiseAND(F.lit(255))


def weighted_similarity(left: Column, right: Column) -> Column:
    """Shared weight over total weight, where a shingle weighs as often as it occurs."""
    count = lambda features, x: F.size(F.filter(features, lambda y: y == x))
    both = F.aggregate(F.array_intersect(left, right), F.lit(0), lambda total, x: total + F.least(count(left, x), count(right, x)))
    return both / (F.size(left) + F.size(right) - both)


def leaked_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, start (words before the passage), similarity.

    documents: doc_id and text; benchmark: item_id and text; other columns are ignored. One row per
    document and item, for the most similar passage, the first of equal ones. Items of fewer than five
    words count as one shingle. Null and wordless texts match nothing, nor do rows without an id.
    """
    items = (benchmark.where("item_id is not null").select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
             .withColumn("length", F.size("item_words")).withColumn("size", F.least("length", F.lit(SHINGLE_WORDS))))
    items = items.withColumn("item_shingles", shingles(F.col("item_words"), F.col("size"))).drop("item_words")
    items = written(items.withColumn("item_fingerprint", simhash(F.col("item_shingles"))), "decontamination-items")

    tokens = documents.where("doc_id is not null and text is not null").select("doc_id", words(F.col("text")).alias("words"))
    known = written(items.select("length", "size", F.posexplode("item_shingles").alias("ahead", "shingle")).distinct(), "decontamination-shingles")
    sizes = [row.size_ for row in known.select(F.col("size").alias("size_")).distinct().collect()]  # at most SHINGLE_WORDS
    windows = None
    for size in sizes:
        hits = tokens.select("doc_id", F.posexplode(shingles(F.col("words"), size)).alias("place", "shingle"))
        aligned = hits.join(broadcast_if_small(known.where(F.col("size") == size)), "shingle").select(
            "doc_id", "length", "size", F.greatest(F.col("place") - F.col("ahead"), F.lit(0)).alias("start")).distinct()
        windows = aligned if windows is None else windows.unionByName(aligned)
    if windows is None:
        windows = documents.sparkSession.createDataFrame([], "doc_id long, length int, size int, start int")

    windows = written(windows, "decontamination-windows")
    texts = tokens.join(broadcast_if_small(windows), "doc_id").select(
        "doc_id", "length", "start", shingles(F.slice("words", F.col("start") + 1, F.col("length")), F.col("size")).alias("shingles"))
    found = texts.where(F.size("shingles") > 0).withColumn("fingerprint", simhash(F.col("shingles")))

    near = [flips for flips in range(256) if flips.bit_count() <= RADIUS // BLOCKS]
    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    index = (items.select("item_id", "length", "item_fingerprint", blocks.alias("block"))
             .withColumn("value", F.explode(F.transform(F.array(*map(F.lit, near)), lambda flips: block_value(F.col("item_fingerprint"), F.col("block")).bitwiseXOR(flips.cast("long"))))))
    candidates = found.select("*", blocks.alias("block")).withColumn("value", block_value(F.col("fingerprint"), F.col("block")))
    apart = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    meets = F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda block: F.bit_count(block_value(apart, block)) <= RADIUS // BLOCKS)
    first = F.array_position(meets, F.lit(True)) - 1 == F.col("block")  # a pair that meets in several blocks is compared once
    pairs = candidates.join(index, ["length", "block", "value"]).where((F.bit_count(apart) <= RADIUS) & first)
    texts = items.select("item_id", "length", "item_fingerprint", "item_shingles")
    scored = pairs.join(broadcast_if_small(texts), ["item_id", "length", "item_fingerprint"]).withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles"))).where(F.col("similarity") >= similarity)
    best = scored.groupBy("doc_id", "item_id").agg(F.min(F.struct((1 - F.col("similarity")).alias("distance"), "start")).alias("best"))
    return best.select("doc_id", "item_id", F.col("best.start").alias("start"), (1 - F.col("best.distance")).alias("similarity"))


def leaked_documents(spark, folder: str) -> DataFrame:
    """Every benchmark item that a document repeats, with where and how closely."""
    return leaked_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
