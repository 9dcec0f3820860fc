"""The manifest against the same tree built node by node in Python. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from hourfold.llm import manifest as m

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, copy string, digest int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climbed(nodes):
    """The root, and the siblings [(before, after), ...] of each node."""
    steps, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(members):
            first = i - i % 3
            for leaf in below:
                steps[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 3])))
        members = [sum(members[i:i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


def expected(rows):
    groups = {}
    for doc_id, source, text, copy, _ in rows:
        leaf, arrived = (sha(*map(field, (doc_id, source, t))) for t in (text, copy))
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf, arrived))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        groups[source].sort()
    tops = {s: climbed([leaf for *_, leaf, _ in groups[s]]) for s in order}
    root, above = climbed([tops[s][0] for s in order])
    found = []
    for source, upper in zip(order, above):
        subroot, steps = tops[source]
        for (known, doc_id, leaf, arrived), own in zip(groups[source], steps):
            folded = arrived
            for before, after in own + upper:
                folded = sha(before, folded, after)
            found.append((doc_id if known else None, leaf, subroot, root, sha(*(b + a for b, a in own + upper)), folded, folded == root))
    return sorted(found, key=str)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.mark.parametrize("levels", [2, 6])
def test_tree_of_uneven_groups(spark, monkeypatch, levels):
    """Small blocks make the roots recurse several times."""
    monkeypatch.setattr(m, "LEVELS", levels)
    monkeypatch.setattr(m, "SPAN", 3 ** levels)
    sizes = {None: 1, "a": 100, "b": 27, "é": 28, "Z": 2, "": 4, "c": 3, "d": 9, "e": 10}
    rows = [(1_000 - i, source, f"text {i}\n", f"text {i}\n" if i % 3 else f"text {i}", 0) for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None, None, 0), (5, "a", "é" * 2_000, "", 0), (5, "a", "é" * 2_000, "", 0), (5, "a", "", "", None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert rows_of(m.verified_rows(frame, COLUMNS, {"text": "copy"})) == expected(rows)


def test_one_row_and_no_rows(spark):
    one = [(7, None, "only", "only", 0)]
    found = rows_of(m.verified_rows(spark.createDataFrame(one, SCHEMA), COLUMNS, {"text": "copy"}))
    assert found == expected(one) and found[0][1] == found[0][3] and found[0][-1]
    assert m.verified_rows(spark.createDataFrame([], SCHEMA), COLUMNS, {"text": "copy"}).count() == 0


def test_proofs_need_no_other_rows(spark):
    """A leaf and its steps lead to the root by themselves."""
    rows = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("string").alias("source"), F.lit("x").alias("text"))
    for row in m.manifest(rows, COLUMNS).collect():
        digest = row.leaf
        for before, after in row.steps:
            digest = hashlib.sha256(bytes(before) + digest.encode() + bytes(after)).hexdigest()
        assert digest == row.root
