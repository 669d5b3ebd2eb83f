"""Manifests against a plain tree in Python, for groups of many sizes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The last hash and the proof of each node."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        higher, owners = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k in range(len(run)):
                for leaf in below[at + k]:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            higher.append(sha("".join(run)))
            owners.append(sum(below[at:at + 3], []))
        nodes, below = higher, owners
    return nodes[0], proofs


def expected(rows):
    """By group and id: hash, proof, subroot and root."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(r[0], []).append(r)
    trees = [tree([r[2] for r in own]) for own in groups.values()]
    root, higher = tree([t[0] for t in trees])
    return sorted((str(r[0]), str(r[1]), r[2], str(proof + above), subroot, root) for own, (subroot, proofs), above in zip(groups.values(), trees, higher)
                  for r, proof in zip(own, proofs))


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)  # small blocks, so that roots of blocks need several rounds
    sizes = {None: 5, "": 1, "a": 100, "b": 3, "Ä": 4, "z": 27, "é": 28, "ß": 2}
    rows = [(g, i * 7 % 101, sha(f"{g}{i}"), "x") for g, n in sizes.items() for i in range(n)]
    rows += [rows[0], ("a", None, sha("no id"), None)]
    found = merkle.manifest(spark.createDataFrame(rows, "source string, doc_id long, hash string, root string"), "source", ["doc_id"])
    got = sorted((str(r["source"]), str(r["doc_id"]), r["hash"], str([(s["before"], s["after"]) for s in r["siblings"]]), r["subroot"], r["root"])
                 for r in found.collect())
    assert got == expected(rows)
    assert found.where(merkle.folded(F.col("hash"), F.col("siblings")) != F.col("root")).count() == 0
    assert found.where(merkle.folded(F.sha2("hash", 256), F.col("siblings")) == F.col("root")).count() == 0


def test_one_record_and_none(spark):
    one = spark.createDataFrame([("a", 1, sha("a"))], "source string, doc_id long, hash string")
    row = merkle.manifest(one, "source", ["doc_id"]).select("*", merkle.siblings_hash(F.col("siblings")).alias("proof")).first()
    assert row["root"] == row["subroot"] == row["hash"] and row["siblings"] == [] and row["proof"] == sha("")
    assert merkle.manifest(one.limit(0), "source", ["doc_id"]).collect() == []


def test_record_hash_tells_columns_apart(spark):
    rows = spark.createDataFrame([("ab", "c", 1), ("a", "bc", 1), ("", None, 1), (None, "", 1), ("é", "-", -5)], "a string, b string, n int")
    got = [r[0] for r in rows.select(merkle.record_hash("a", "b", "n")).collect()]
    assert got == [sha("2:ab1:c1:1"), sha("1:a2:bc1:1"), sha("0:-1:1"), sha("-0:1:1"), sha("2:é1:-2:-5")]
