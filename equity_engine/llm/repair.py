"""Store a corpus as token ids under Re-Pair grammars, and read any part of it back.

Each block of documents gets a grammar of its own: the most frequent pairs of
neighbouring ids become new symbols, again and again, and the block is stored as
the symbols that remain, the rules, and how many tokens each symbol stands for.
With those lengths a reader finds a token by position and expands only the symbols
around it.

The file format is a Parquet table, one row per block: `shard` and `block` in
document order, `doc_ids`, `doc_tokens` and `doc_symbols` (sizes per document),
`start` (tokens before the block in its shard), `first_rule` (the first new
symbol), `rules` (pairs) and `symbols`, both little-endian unsigned integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_engine.llm.frames import map_batches
from equity_engine.llm.tokens import worker_encoder

#: Tokens in a block; rounds of replacement, and new symbols in each.
BLOCK_TOKENS, ROUNDS, PAIRS = 1 << 20, 5, 1024

BLOCKS = (
    "shard int, block int, start long, n_tokens long, first_rule int, doc_ids array<long>, doc_tokens array<int>, "
    "doc_symbols array<int>, rules binary, symbols binary"
)


def _frequent_pairs(keys: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """The most frequent pairs; no symbol is the left of one and the right of another, so none overlap."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    often = np.flatnonzero(counts > 8)
    often = often[np.argsort(-counts[often], kind="stable")[: 4 * PAIRS]]
    lefts, rights, chosen = set(), set(), []
    for key in keys[first[often]].tolist():
        a, b = key >> bits, key & ((1 << bits) - 1)
        if a != b and a not in rights and b not in lefts and len(chosen) < PAIRS:
            lefts.add(a)
            rights.add(b)
            chosen.append((a, b))
    return chosen


def compress(ids: np.ndarray, sizes: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rules, the remaining symbols, and how many of those each document has.

    `sizes` are the documents' numbers of ids; no symbol spans two documents.
    """
    seq, rules = ids.astype(np.uint32), []
    last = np.zeros(len(seq), bool)
    last[np.cumsum(sizes) - 1] = True
    for _ in range(ROUNDS):
        bits = 16 if first_rule + len(rules) + PAIRS <= 1 << 16 else 32
        kind = np.uint32 if bits == 16 else np.uint64
        keys = (seq[:-1].astype(kind) << kind(bits)) | seq[1:].astype(kind)
        pairs = _frequent_pairs(keys[~last[:-1]], bits)
        if not pairs:
            break
        left, right = (np.zeros(first_rule + len(rules) + 1, np.int32) for _ in range(2))
        names_left = {a: i for i, a in enumerate(dict.fromkeys(a for a, _ in pairs), 1)}
        names_right = {b: i for i, b in enumerate(dict.fromkeys(b for _, b in pairs), 1)}
        left[list(names_left)], right[list(names_right)] = list(names_left.values()), list(names_right.values())
        table = np.zeros((len(names_left) + 1, len(names_right) + 1), np.uint32)
        for i, (a, b) in enumerate(pairs):
            table[names_left[a], names_right[b]] = first_rule + len(rules) + i
        new = table[left[seq[:-1]], right[seq[1:]]]
        new[last[:-1]] = 0
        at = np.flatnonzero(new)
        seq[at] = new[at]
        last[at] = last[at + 1]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq, last = seq[keep], last[keep]
        rules += pairs
    return np.array(rules, np.uint32).reshape(-1, 2), seq, np.diff(np.flatnonzero(last), prepend=-1)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that symbols stand for."""
    seq = symbols.astype(np.int64)
    while (new := seq >= first_rule).any():
        at = np.flatnonzero(new) + np.arange(int(new.sum()))
        rule = rules[seq[new] - first_rule]
        seq = np.repeat(seq, 1 + new)
        seq[at], seq[at + 1] = rule[:, 0], rule[:, 1]
    return seq


def symbol_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each symbol stands for, by symbol."""
    lengths = np.ones(first_rule + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist(), first_rule):
        lengths[i] = lengths[a] + lengths[b]
    return lengths


def token_slice(symbols: np.ndarray, rules: np.ndarray, first_rule: int, start: int, stop: int) -> np.ndarray:
    """Ids `start` to `stop` of a block, expanding only the symbols that hold them."""
    ends = np.cumsum(symbol_lengths(rules, first_rule)[symbols])
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, first_rule)[start - before : stop - before]


def write_corpus(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every text, add `end_id`, and store the ids at `path` in ascending doc_id order.

    A null text counts as empty; rows of equal doc_id are stored one after another.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(shared.value)
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, sizes, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            ids, own = np.concatenate(parts), np.concatenate(sizes)
            first_rule = max(int(ids.max()) + 1, encode.vocabulary)
            rules, symbols, doc_symbols = compress(ids, own, first_rule)
            kind = "<u2" if first_rule + len(rules) <= 1 << 16 else "<u4"
            values = [shard, block, start, len(ids), first_rule, [x for some in doc_ids for x in some], own, doc_symbols]
            values += [rules.astype(kind).tobytes(), symbols.astype(kind).tobytes()]
            arrays = [pa.array([value], field.type) for value, field in zip(values, ARROW_BLOCKS)]
            return pa.RecordBatch.from_arrays(arrays, schema=ARROW_BLOCKS)

        for whole in batches:
            for a in range(0, whole.num_rows, 500):
                batch = whole.slice(a, 500)
                flat, ends = encode(batch.column("text"))
                parts.append(np.insert(flat, ends[1:], end_id))
                sizes.append(np.diff(ends) + 1)
                doc_ids.append(batch.column("doc_id").to_pylist())
                held += len(parts[-1])
                if held >= BLOCK_TOKENS:
                    yield row()
                    block, start, doc_ids, parts, sizes, held = block + 1, start + held, [], [], [], 0
        if held:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


ARROW_BLOCKS = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("first_rule", pa.int32())]
    + [("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32())), ("doc_symbols", pa.list_(pa.int32()))]
    + [("rules", pa.binary()), ("symbols", pa.binary())]
)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, ids: each document's ids and how many ids stand before them in the corpus.

    `ids` are little-endian unsigned 32-bit integers.
    """
    table = spark.read.schema(BLOCKS).parquet(path)

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            shards, doc_ids, starts, out = [], [], [], []
            for row in batch.to_pylist():
                kind = "<u2" if row["first_rule"] + len(row["rules"]) // 4 <= 1 << 16 else "<u4"
                rules = np.frombuffer(row["rules"], kind).reshape(-1, 2)
                ids = expand(np.frombuffer(row["symbols"], kind), rules, row["first_rule"]).astype("<u4")
                ends = np.cumsum([0, *row["doc_tokens"]])
                shards += [row["shard"]] * len(row["doc_ids"])
                doc_ids += row["doc_ids"]
                starts.append(ends[:-1] + row["start"])
                out += [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            arrays = [pa.array(shards, pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(np.concatenate(starts)), pa.array(out, pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, ["shard", "doc_id", "in_shard", "ids"])

        return work

    rows = map_batches(table, make, "shard int, doc_id long, in_shard long, ids binary")
    # One row per shard: no more than the partitions of the job that wrote the table.
    before = Window.orderBy("of_shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = table.groupBy(F.col("shard").alias("of_shard")).agg(F.sum("n_tokens").alias("size"))
    bases = sizes.select("of_shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), F.col("shard") == F.col("of_shard")).select(
        "doc_id", (F.col("base") + F.col("in_shard")).alias("start"), "ids"
    )
