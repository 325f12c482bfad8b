"""Merkle manifests against a plain tree, for groups of many sizes and odd rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from hubsight.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest_of_groups_of_many_sizes(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "c": 256, "d": 257, "z": 33, "é": 700}
    rows = [(i, s, f"text {i}", "x") for s, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None, "x"), (5, "z", "text 5", "x"), (5, "z", "other", "x")]
    table = spark.createDataFrame(rows, "id long, src string, text string, ROOT string").repartition(7)
    found = merkle.manifest(table, merkle.leaf_digest(["id", "src", "text"]), "src", "id")
    assert found.columns == ["id", "src", "text", "leaf", "subroot", "root", "siblings"]
    checked = found.select("*", merkle.folded(F.col("leaf"), F.col("siblings")).alias("folded")).collect()

    def leaf(*values) -> str:
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    subroots = {}
    for s in sizes:
        own = sorted((i is not None, i or 0, leaf(i, src, text)) for i, src, text, _ in rows if src == s)
        subroots[s] = root_of([node for _, _, node in own])
    root = root_of([subroots[s] for s in sizes])
    assert len(checked) == len(rows)
    for r in checked:
        assert r["leaf"] == leaf(r["id"], r["src"], r["text"]) and r["subroot"] == subroots[r["src"]]
        assert r["root"] == r["folded"] == root


def test_one_row_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    row = merkle.manifest(table, merkle.leaf_digest(["doc_id"])).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:1") and row["siblings"] == []
    assert merkle.manifest(table.limit(0), merkle.leaf_digest(["doc_id"])).count() == 0
