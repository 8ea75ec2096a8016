"""Near-duplicate documents by SimHash fingerprints, matched through vantage-point trees.

A tree splits fingerprints by their distance to a vantage point: those within the
median distance go inside, the others outside. Two fingerprints close to each other
lie on different sides only near the border, by the triangle inequality; an outer
one that near is also sent inside, and elsewhere whole branches are never compared.

Two 64-bit fingerprints that differ in at most d bits differ in at most d // 2 bits
of one half. So there is one tree over each half, with that smaller radius, and
few fingerprints lie near a border.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.components import components
from equity_engine.llm.frames import column_bytes, map_batches, stored

#: Fingerprints that the upper tree is fitted on, and of those in each of its leaves.
SAMPLE, SAMPLE_LEAF = 50_000, 50
#: Fingerprints compared all with all, in one small matrix.
SMALL = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if it is set in more than half of the shingles' hashes (XXH64, seed 42)."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 15):
        part = hashes[a : a + (1 << 15)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, fingerprint (as a signed long) of every text; null counts as empty."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(text, shingle_words) for text in column_bytes(batch, "text")], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), lambda: work, "doc_id long, fingerprint long")


def _split(points: np.ndarray) -> tuple[int, int] | None:
    """A vantage point and the distance that halves the points best; None if no distance parts them."""
    best = None
    for vantage in points[:: max(1, len(points) // 5)][:5]:
        counts = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=33))
        radius = int(np.abs(counts - len(points) / 2).argmin())
        inside = int(counts[radius])
        if 0 < inside < len(points) and (best is None or abs(inside - len(points) / 2) < best[0]):
            best = (abs(inside - len(points) / 2), int(vantage), radius)
    return best and best[1:]


def fit_tree(points: np.ndarray, leaf: int) -> list[tuple[int, int, int, int]]:
    """Nodes (vantage, radius, inner, outer); a negative child is a leaf, -1 - its number."""
    nodes, leaves, todo = [], 0, [(points, -1, 0)]
    while todo:
        own, parent, side = todo.pop()
        split = _split(own) if len(own) > leaf else None
        if split:
            child = len(nodes)
            nodes.append([*split, 0, 0])
            near = np.bitwise_count(own ^ np.uint32(split[0])) <= split[1]
            todo += [(own[near], child, 2), (own[~near], child, 3)]
        else:
            child, leaves = -1 - leaves, leaves + 1
        if parent >= 0:
            nodes[parent][side] = child
    return [tuple(node) for node in nodes]


def leaves_of(points: np.ndarray, tree: list[tuple[int, int, int, int]], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of a point and leaf, for every leaf in which the point can meet others within `reach`."""
    rows, leaves, todo = [], [], [(np.arange(len(points)), 0 if tree else -1)]
    while todo:
        own, node = todo.pop()
        if not len(own):
            continue
        if node < 0:
            rows.append(own)
            leaves.append(np.full(len(own), -1 - node))
            continue
        vantage, radius, inner, outer = tree[node]
        distance = np.bitwise_count(points[own] ^ np.uint32(vantage)).astype(np.int16)
        todo += [(own[distance <= radius + reach], inner), (own[distance > radius], outer)]
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *leaves])


def _sharing_a_piece(points: np.ndarray, half: int, most: int) -> Iterator[np.ndarray]:
    """Groups in which all points within `most` bits of each other meet: they share one of `most` + 1 pieces of the half."""
    own = points >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
    ends = [32 * k // (most + 1) for k in range(most + 2)]
    for low, high in zip(ends, ends[1:]):
        piece = own >> np.uint64(low) & np.uint64((1 << (high - low)) - 1)
        order = np.argsort(piece, kind="stable")
        yield from (g for g in np.split(points[order], np.flatnonzero(np.diff(piece[order])) + 1) if len(g) > 1)


def linked(points: np.ndarray, half: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For points within `most` bits of others: the point, and one that stands for its group here.

    Goes on splitting by vantage points until few are left to compare. Points too alike
    in this half to be split are dealt by pieces of the other half.
    """
    found, todo = [], [(points, True)]
    while todo:
        own, whole = todo.pop()
        if whole and len(own) > SMALL:
            halves = (own >> np.uint64(32 * half)).astype(np.uint32)
            split = _split(halves)
            if split:
                distance = np.bitwise_count(halves ^ np.uint32(split[0])).astype(np.int16)
                inner, outer = own[distance <= split[1] + most // 2], own[distance > split[1]]
                if max(len(inner), len(outer)) < len(own):
                    todo += [(inner, True), (outer, True)]
                    continue
            todo += [(group, False) for group in _sharing_a_piece(own, 1 - half, most)]
            continue
        for a in range(0, len(own), SMALL):
            for b in range(0, a + 1, SMALL):
                rows, others = own[a : a + SMALL], own[b : b + SMALL]
                if b < a:
                    if not (np.bitwise_count(rows[:, None] ^ others) <= most).any():
                        continue
                    rows = np.concatenate([others, rows])
                near = np.bitwise_count(rows[:, None] ^ rows) <= most
                label = near.argmax(axis=1)
                while (lower := np.where(near, label, len(rows)).min(axis=1)).tolist() != label.tolist():
                    label = lower
                found.append((rows, rows[label]))
    a, b = (np.concatenate([np.zeros(0, np.uint64), *(x[k] for x in found)]) for k in (0, 1))
    return a[a != b], b[a != b]


def _links(prints: DataFrame, most: int) -> DataFrame:
    """a, b: enough links between different fingerprints to connect all that differ in at most `most` bits."""
    rate = min(1.0, SAMPLE / max(1, prints.count()))
    chosen = prints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) <= int(rate * (1 << 20))).limit(2 * SAMPLE)
    sample = np.array([r[0] for r in chosen.collect()], np.int64).view(np.uint64)
    trees = [fit_tree((sample >> np.uint64(32 * half)).astype(np.uint32), max(SAMPLE_LEAF, int(2000 * rate))) for half in (0, 1)]

    def route(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = batch.column("fingerprint").to_numpy().view(np.uint64)
        parts = [leaves_of((own >> np.uint64(32 * half)).astype(np.uint32), trees[half], most // 2) for half in (0, 1)]
        keys = np.concatenate([2 * leaf + half for half, (_, leaf) in enumerate(parts)])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(own[np.concatenate([row for row, _ in parts])].view(np.int64))], ["leaf", "fingerprint"]
        )

    def match(table: pa.Table) -> pa.Table:
        half = table.column("leaf")[0].as_py() % 2
        a, b = linked(table.column("fingerprint").to_numpy().view(np.uint64), half, most)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return map_batches(prints, lambda: route, "leaf long, fingerprint long").groupBy("leaf").applyInArrow(match, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (long), component_id for every document.

    Fingerprints that differ in at most `most_bits` bits are linked, and
    component_id is the smallest doc_id that links lead to. Texts without words have
    fingerprint zero and are linked like others. Copies share a fingerprint and take
    part once. The upper tree is fitted on at most about SAMPLE fingerprints; that
    only decides where they are compared.
    """
    own = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(_links(first.select("fingerprint"), most_bits))
    member = first.join(groups, F.col("fingerprint") == F.col("a"), "left").select(
        "fingerprint", "first", F.coalesce("b", "fingerprint").alias("group")
    )
    least = member.groupBy(F.col("group").alias("g")).agg(F.min("first").alias("component_id"))
    named = member.join(least, F.col("group") == F.col("g")).select(F.col("fingerprint").alias("f"), "component_id")
    return own.join(named, F.col("fingerprint") == F.col("f")).select("doc_id", "fingerprint", "component_id")
