"""Pack documents into fixed-length token sequences whose sources keep their target mix throughout.

Each source is a queue of documents. In every window of `window_tokens` tokens,
each queue earns its share of the window and hands out the documents that its
earnings cover; what it couldn't spend stays as its deficit for the next window
(deficit round-robin). So a document leaves in the first window by which its
queue has earned all tokens up to its end. That window follows from running
totals per source, which Spark computes in parallel: deficits carry across windows
and partitions without anyone walking the corpus in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.frames import map_batches, running_total, stored
from equity_engine.llm.tokens import worker_encoder

#: Documents per block of a running total, and windows per block.
BLOCK_DOCS, BLOCK_WINDOWS = 20_000, 256


def token_table(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """row, doc_id, source, n_tokens, ids: every text's ids and the end id, as little-endian integers."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        encode = worker_encoder(shared.value)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            flat, ends = encode(batch.column("text"))
            end = np.array([end_id], flat.dtype).tobytes()
            ids = [flat[a:b].tobytes() + end for a, b in zip(ends, ends[1:])]
            return pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("source"), pa.array(np.diff(ends) + 1), pa.array(ids, pa.binary())],
                ["row", "doc_id", "source", "n_tokens", "ids"],
            )

        return work

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").cast("string"), "text")
    return map_batches(rows, make, "row long, doc_id long, source string, n_tokens long, ids binary")


def positions(queue: DataFrame, window_tokens: int, weights: dict[str, float] | None) -> DataFrame:
    """row, position: where each document's tokens begin in the mixed stream of all documents."""
    blocks = queue.count() // BLOCK_DOCS + 1
    queue = queue.withColumn("turn", F.xxhash64("row"))
    queue = running_total(queue, "n_tokens", ["source"], F.pmod("turn", F.lit(blocks)), ["turn", "row"], "before")
    weight = F.lit(1.0)
    if weights:
        listed = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(listed, F.coalesce("source", F.lit(""))), F.lit(1.0))
    sizes = queue.groupBy("source").agg(F.sum("n_tokens").alias("size")).withColumn("pull", F.col("size") * weight)
    total = sizes.agg(F.sum("pull").alias("all_pull"))
    earned = sizes.crossJoin(F.broadcast(total)).select(  # one row
        F.col("source").alias("of"), (F.col("pull") / F.col("all_pull") * window_tokens).alias("earns")
    )
    served = queue.join(earned, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "source", "n_tokens", "before", F.ceil((F.col("before") + F.col("n_tokens")) / F.col("earns")).alias("window")
    )
    shares = served.groupBy("window", "source").agg(F.sum("n_tokens").alias("tokens"), F.min("before").alias("first"))
    shares = running_total(shares, "tokens", [], F.floor(F.col("window") / BLOCK_WINDOWS), ["window", "source"], "base")
    shares = shares.select(F.col("window").alias("in_window"), F.col("source").alias("of"), "first", "base")
    same = (F.col("window") == F.col("in_window")) & F.col("source").eqNullSafe(F.col("of"))
    return served.join(shares, same).select(
        F.col("row").alias("placed"), (F.col("base") + F.col("before") - F.col("first")).alias("position")
    )


def _cut(length: int):
    """Cut each document where a sequence ends."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: dict[str, list] = {c: [] for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
        rows = (batch.column(c).to_pylist() for c in ("doc_id", "position", "n_tokens", "ids"))
        for doc_id, position, n, raw in zip(*rows):
            ids = np.frombuffer(raw, f"<u{len(raw) // n}").astype("<u4")
            start = 0
            while start < n:
                sequence, offset = divmod(position + start, length)
                size = min(n - start, length - offset)
                piece = (doc_id, start, size, n, sequence, offset, ids[start : start + size].tobytes())
                for column, value in zip(out.values(), piece):
                    column.append(value)
                start += size
        types = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))

    return work


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 4096,
    window_tokens: int = 1 << 18,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Pieces of documents in sequences: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    `tokenizer` is the text of a tokenizer file; `end_id` follows each document.
    `ids` holds a piece's ids as little-endian unsigned 32-bit integers. A source's
    target share is its share of all tokens, times its weight in `weights`
    (default 1); one with a higher weight runs out earlier. Every token is packed
    once and only the last sequence can be short. A null text counts as empty, and
    null sources are a source of their own; no documents give no pieces.
    """
    tokens = stored(token_table(docs, tokenizer, end_id), "packing-tokens")
    placed = positions(tokens.select("row", "source", "n_tokens"), window_tokens, weights)
    rows = tokens.join(placed, F.col("row") == F.col("placed")).select("doc_id", "position", "n_tokens", "ids")
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return map_batches(rows, lambda: _cut(sequence_length), schema)
