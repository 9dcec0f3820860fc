"""A Merkle manifest of a dataset: a digest per row, folded into one per group and one for all.

Nodes are hashed in runs of three, level by level. A block of aligned nodes keeps each of its levels as
one string of hex digests, so parents are hashes of fixed-width substrings, and a node's siblings are the
substrings beside it in its run. The roots of all blocks are the nodes of the next, smaller table, until
each group has a single block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.llm.tables import broadcast_if_small, written

RUN = 3  # nodes that are hashed together
LEVELS = 6  # levels of a block, so that it holds up to RUN ** LEVELS nodes
SPAN = RUN ** LEVELS
HEX = 64  # characters of a digest


def row_digest(values: list[Column]) -> Column:
    """The digest of a row: `-` for a null, else the value's length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their place from 0 in their tree, and the tree's number of nodes.

    Rows are sorted over all partitions; a partition's rows of a tree follow those of the partitions before.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = written(rows.repartitionByRange(partitions, "tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("_row", F.monotonically_increasing_id()), "manifest-rows")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    totals = parts.groupBy("tree").agg(F.sum("_n").alias("nodes"), F.sort_array(F.collect_list(F.struct("_part", "_first", "_n"))).alias("_parts"))
    start = F.aggregate(F.filter("_parts", lambda p: p["_part"] < F.col("_at._part")), F.lit(0).cast("long"), lambda n, p: n + p["_n"])
    starts = totals.select("tree", "nodes", "_parts", F.explode("_parts").alias("_at")).select(
        "tree", "nodes", F.col("_at._part").alias("_part"), (start - F.col("_at._first")).alias("_shift"))
    return (rows.join(broadcast_if_small(starts, 100_000), ["tree", "_part"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * HEX)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN * HEX + 1, F.lit(RUN * HEX)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Per block its nodes in order, and its levels from their digests up to its root."""
    own = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "nodes", "place")])
    blocks = nodes.groupBy("tree", "nodes", F.floor(F.col("place") / SPAN).alias("block")).agg(F.sort_array(F.collect_list(own)).alias("rows"))

    def higher(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        alone = (F.col("nodes") <= SPAN) & (F.length(top) == HEX)
        return F.when(alone, levels).otherwise(F.concat(levels, F.array(_parents(top))))
    lowest = F.array(F.array_join(F.transform("rows", lambda r: r["digest"]), "").cast("binary"))
    return blocks.withColumn("levels", F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), lowest, higher))


def _steps(levels: Column, place: Column) -> Column:
    """The siblings before and after a node and each of its ancestors within the block."""
    def flanks(level: Column, height: Column) -> Column:
        node = F.floor(place % SPAN / F.pow(F.lit(RUN), height)).cast("int")
        turn = node % RUN
        return F.struct(F.substring(level, (node - turn) * HEX + 1, turn * HEX).alias("before"),
                        F.substring(level, (node + 1) * HEX + 1, (RUN - 1 - turn) * HEX).alias("after"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _proved(nodes: DataFrame, above_trees: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nodes, each with the steps to the top and the columns that `above_trees` adds for its tree.

    nodes: tree, nodes (in the tree), place, digest and others. above_trees turns (tree, digest of its
    root) into tree, steps and others.
    """
    blocks = written(_blocks(nodes), "manifest-blocks")
    roots = blocks.select("tree", F.ceil(F.col("nodes") / SPAN).alias("nodes"), F.col("block").alias("place"),
                          F.element_at("levels", -1).cast("string").alias("digest"))
    if blocks.where(F.col("nodes") > SPAN).isEmpty():
        above = above_trees(roots.select("tree", "digest")).withColumn("block", F.lit(0).cast("long"))
    else:
        above = _proved(roots, above_trees).drop("nodes", "digest").withColumnRenamed("place", "block")
    others = [c for c in above.columns if c not in ("tree", "block", "steps")]
    below = F.transform(F.array("levels"), lambda levels: F.transform("rows", lambda r: F.struct(r.alias("row"), _steps(levels, r["place"]).alias("steps"))))
    found = blocks.join(above.withColumnRenamed("steps", "_above"), ["tree", "block"]).select(
        "tree", "nodes", "_above", *others, F.explode(below[0]).alias("_node"))
    return found.select("tree", "nodes", "_node.row.*", F.concat("_node.steps", "_above").alias("steps"), *others)


def _over_all(trees: DataFrame) -> DataFrame:
    """The tree over the roots of all trees, in their order."""
    top = _numbered(trees.select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    proved = _proved(top, lambda roots: roots.select("tree", F.array().cast("array<struct<before:binary,after:binary>>").alias("steps"),
                                                     F.col("digest").alias("root")))
    return proved.select(F.col("group").alias("tree"), "steps", F.col("digest").alias("subroot"), "root")


def folded(digest: Column, steps: Column) -> Column:
    """The root that a digest leads to with the given siblings."""
    return F.aggregate(steps, digest, lambda d, s: F.sha2(F.concat(s["before"], d.cast("binary"), s["after"]), 256))


def manifest(documents: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source",
             received: dict[str, str] | None = None) -> DataFrame:
    """The digest of every row over `columns`, with its way up to the root of the dataset.

    Leaves are ordered by `key` within each `group`, and groups by their value, nulls first. In each run
    of three nodes (the last may be shorter) the digests together are hashed to the parent, until one
    node is left. Returns key, leaf, subroot (of the group), root, steps (the siblings `before` and
    `after` at each level, from the leaf up) and received_leaf. That is the digest of the row as it
    arrived elsewhere: `received` names the columns that hold the values there, for those of `columns`
    that have such. If folded(received_leaf, steps) is the root, nothing was changed.
    Rows with equal keys are ordered by their digests; null keys come first. An empty table gives no rows.
    """
    received = received or {}
    leaves = documents.select(
        F.struct(F.col(group).alias("group")).alias("tree"), F.col(key).alias("key"), row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([F.col(received.get(c, c)) for c in columns]).alias("received_leaf"))
    proved = _proved(_numbered(leaves, ["key", "digest", "received_leaf"]), _over_all)
    return proved.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "steps", "received_leaf")


def verified_rows(documents: DataFrame, columns: list[str], received: dict[str, str]) -> DataFrame:
    """Every document with its digests, one digest for all siblings on its way, and whether it arrived unchanged."""
    proofs = manifest(documents, columns, received=received)
    siblings = F.aggregate("steps", F.lit("").cast("binary"), lambda all_, s: F.concat(all_, s["before"], s["after"]))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded(F.col("received_leaf"), F.col("steps")).alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))
