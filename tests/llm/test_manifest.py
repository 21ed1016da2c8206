"""The Merkle manifest against a plain version, over several blocks and odd rows."""

from __future__ import annotations

import hashlib

import pytest

from gatelog.llm import merkle

COLUMNS = ["id", "kind", "text"]
# Names that the manifest uses for columns of its own.
SCHEMA = "id long, kind string, text string, tree string, rank long, item int, node string, above string"


def plain_digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    texts = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return plain_digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def plain_top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [plain_digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("digits", [1, 3, 8])
def test_manifest_against_a_plain_version(spark, monkeypatch, digits):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    kinds = [None, "", "a", "b", "é", "only one"]
    sizes = [9, 1, 37, 8, 2, 1]
    rows, i = [], 0
    for kind, size in zip(kinds, sizes):
        for _ in range(size):
            rows.append(((i * 7) % 100 - 20, kind, [None, "", "ß\n", "x" * 100_000][i % 4], "t", 1, 2, "n", "a"))
            i += 1
    rows += [rows[12], rows[12], (None, "a", None, "t", 1, 2, "n", "a")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.manifest(table, COLUMNS, "id", "kind", carry=["node"])
    got = found.withColumn("top", merkle.fold("leaf", "steps")).collect()
    leaves: dict = {}
    for row in table.collect():
        leaves.setdefault(row.kind, []).append(((row.id is not None, row.id or 0), plain_leaf(row)))
    tops = {kind: plain_top([leaf for _, leaf in sorted(group)]) for kind, group in leaves.items()}
    root = plain_top([tops[k] for k in sorted(tops, key=lambda k: (k is not None, (k or "").encode()))])
    expected = sorted((leaf, tops[kind], root, root) for kind, group in leaves.items() for _, leaf in group)
    assert sorted((r.leaf, r.subroot, r.root, r.top) for r in got) == expected
    assert {r.node for r in got} == {"n"}


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = [(i, "a", f"text {i}", "t", 1, 2, "n", "a") for i in range(5)]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, "id", "kind")
    other = found.withColumn("leaf", merkle.leaf_digest("id", "root")).withColumn("top", merkle.fold("leaf", "steps"))
    assert other.where("top = root").count() == 0 and other.count() == 5


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), COLUMNS, "id", "kind").count() == 0
