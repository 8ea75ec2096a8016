"""The Merkle manifest against a tree built by plain loops."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from equity_engine.llm import merkle

SCHEMA = "doc_id long, source string, text string, spans string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's siblings on the way to it."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            first = i - i % 3
            way.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
        nodes, at = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], ways


def brute_force(rows: list[tuple]) -> set[tuple]:
    groups = defaultdict(list)
    for doc_id, source, text, _ in rows:
        groups[source].append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([x[2] for x in sorted(groups[s])]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    out = set()
    for top, source in zip(above, order):
        for (known, doc_id, own), way in zip(sorted(groups[source]), trees[source][1]):
            out.add((doc_id if known else None, own, trees[source][0], root, "".join(a + b for a, b in way + top)))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 4}, {"b": 2500, "é": 730, "a": 729, None: 1, "-": 28, ":x": 2}])
def test_manifest_equals_plain_loops(spark, sizes):
    rows, number = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            number += 7919
            rows.append((number % 100_003, source, None if number % 5 == 0 else f"text é\n{number}", "x"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.manifest(docs, merkle.digest_of("doc_id", "source", "text"), "doc_id", "source").collect()
    assert len(found) == len(rows) and all(r.verified for r in found)
    assert {tuple(r)[:5] for r in found} == brute_force(rows)


def test_odd_rows_keep_their_places(spark):
    rows = [(None, "a", "x", ""), (None, "a", "y", ""), (1, "a", "z", ""), (1, "a", "z", ""), (1, "a", "w" * 300_000, ""), (2, None, None, "")]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), merkle.digest_of("doc_id", "source", "text"), "doc_id", "source").collect()
    assert len(found) == 6 and all(r.verified for r in found)
    assert {tuple(r)[:5] for r in found} == brute_force(rows)


def test_changed_rows_fail(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(i, "s", f"{i}", "") for i in range(10)], SCHEMA)
    received = F.when(F.col("doc_id") == 4, merkle.digest_of("doc_id", F.lit("other")))
    found = merkle.manifest(docs, merkle.digest_of("doc_id", "text"), "doc_id", "source", received).collect()
    assert [r.doc_id for r in found if not r.verified] == [4]


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.manifest(docs, merkle.digest_of("doc_id"), "doc_id", "source").collect() == []
