"""Document fingerprints from closed syncmers, compared by content and position.

A substring of K bytes is a closed syncmer if the least hash among its inner
substrings of S bytes is that of its first or last one. That depends on nothing
outside the substring, so an edit changes only the syncmers it touches, and the
others stay as anchors. A fingerprint keeps the anchors with the least hashes and
where each first occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.words import POWERS, STRETCH, mixed

#: Bytes of a syncmer and of its inner substrings; anchors kept for a text.
K, S, ANCHORS = 16, 8, 32
#: Documents between two range bounds, and the most bounds.
RANGE_DOCS, MOST_RANGES = 4_000, 10_000


def syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every closed syncmer; a shorter text is one syncmer."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, places = [], []
    for a in range(0, max(1, len(data) - K + 1), STRETCH):
        part = data[a : a + STRETCH + K - 1]
        size, inner = min(K, len(part)), min(S, len(part))
        up, down = POWERS.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        short = mixed((sums[inner:] - sums[:-inner]) * down[: len(part) - inner + 1])
        span = size - inner + 1
        least, width = short, 1
        while width < span:
            step = min(width, span - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        at = np.flatnonzero((least == short[: len(least)]) | (least == short[span - 1 :]))
        hashes.append(mixed((sums[at + size] - sums[at]) * down[at] + np.uint64(size)))
        places.append(at + a)
    return np.concatenate(hashes), np.concatenate(places)


def fingerprint(text: bytes) -> str:
    """The least anchors in order, 8 hex digits of hash and 8 of position each; empty for no text."""
    found, at = syncmers(np.frombuffer(text, np.uint8))
    found = (found >> np.uint64(32)).astype(np.uint32)
    if len(found) > 8 * ANCHORS:
        few = np.argpartition(found, 4 * ANCHORS)[: 4 * ANCHORS]
        if len(np.unique(found[few])) >= ANCHORS:
            limit = found[few].max()
            few = np.flatnonzero(found <= limit)
            found, at = found[few], at[few]
    found, first = np.unique(found, return_index=True)  # the first place of each
    pairs = np.stack([found[:ANCHORS], np.minimum(at[first[:ANCHORS]], 0xFFFFFFFF)], axis=1)
    return pairs.astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """The share of anchors, among the least of both, that both have at matching positions.

    Positions match if most anchors have moved by about as much. Two fingerprints of
    no text are alike.
    """
    if one == other:
        return 1.0
    a, b = (dict(np.frombuffer(bytes.fromhex(x), ">u4").reshape(-1, 2).tolist()) for x in (one, other))
    both = sorted(a.keys() | b.keys())[:ANCHORS]
    moved = [a[h] - b[h] for h in both if h in a and h in b]
    if not moved:
        return 0.0
    middle = sorted(moved)[len(moved) // 2]
    return sum(abs(m - middle) <= 64 + max(a[h] for h in a) // 16 for m in moved) / len(both)


def with_next(docs: DataFrame) -> DataFrame:
    """Documents in ranges of doc_id, each in order and followed by the first one of the next range.

    Columns doc_id, text, borrowed; the last range is followed by the first document of all.
    """
    docs = docs.select("doc_id", "text")
    ranges = min(MOST_RANGES, docs.count() // RANGE_DOCS + 1)
    bounds = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    bounds = F.array(*[F.lit(int(b)).cast("long") for b in sorted(set(bounds))]) if bounds else F.array().cast("array<long>")
    own = F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))) if ranges > 1 else F.lit(0)
    placed = docs.withColumn("range", own)
    heads = sorted((r[0], r[1]) for r in placed.groupBy("range").agg(F.min("doc_id")).collect())  # one row per range
    if not heads:
        return placed.select("doc_id", "text", F.lit(False).alias("borrowed"))
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads) if head is not None}
    earlier = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else None
    lent = F.try_element_at(earlier, F.col("doc_id")) if before else F.lit(None).cast("int")
    copies = F.array_compact(F.array(F.struct(F.col("range").alias("to"), F.lit(False).alias("borrowed")), F.when(lent.isNotNull(), F.struct(lent.alias("to"), F.lit(True).alias("borrowed")))))
    dealt = placed.select("doc_id", "text", F.explode(copies).alias("copy")).select("doc_id", "text", "copy.*")
    return dealt.repartitionById(len(heads) and max(h[0] for h in heads) + 1, F.col("to")).sortWithinPartitions("borrowed", "doc_id").drop("to")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    The edited text has the last half of its characters replaced by as many from the
    start of the next document, in order of doc_id; after the last comes the first.
    Returns doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next. A null text counts as empty.
    """
    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for whole in batches:
            for a in range(0, whole.num_rows, 1000):
                rows = []
                part = whole.slice(a, 1000)
                for doc_id, text, borrowed in zip(*(part.column(i).to_pylist() for i in range(3))):
                    now = (doc_id, text or "", fingerprint((text or "").encode()))
                    if waiting:
                        last, before, own = waiting
                        half = len(before) // 2
                        edited = before[: len(before) - half] + now[1][:half]
                        other = fingerprint(edited.encode())
                        rows.append((last, len(before), edited, own, other, likeness(own, other), likeness(own, now[2])))
                    waiting = None if borrowed else now
                    if borrowed:
                        break
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema_names)

    schema_names = [c.split()[0] for c in schema.split(", ")]
    return with_next(docs).mapInArrow(work, schema)
