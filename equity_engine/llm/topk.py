"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are kept in blocks, each with one sorted list per dimension. A query
reads all lists from their best end at the same pace and scores every vector it
meets. No vector not yet met can score more than the sum of what the lists show at
that depth, so the search ends once this bound is below the kth score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_engine.session import run_dir

#: Vectors in a block of candidates, and queries that are searched for at a time.
BLOCK, QUERY_BLOCK = 4096, 16384


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple:
    """Query id, vector id and score of each query's k best in one block; ties go to the smaller id."""
    # One list per dimension, ascending; a negative weight reads it from the start.
    order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
    ranked = np.take_along_axis(vectors.T, order, axis=1)
    n = len(vectors)
    found: tuple[list, list, list] = ([], [], [])
    for query_id, query in zip(query_ids, queries):
        others = ids != query_id
        lists = np.flatnonzero(query)
        up = query[lists] > 0
        rising, falling = lists[up], lists[~up]
        met, scores, depth, step = np.zeros(n, bool), np.full(n, -np.inf), 0, 16
        while depth < n:
            end = min(n, depth + step)
            before = met.copy()
            met[order[rising, n - end : n - depth]] = True
            met[order[falling, depth:end]] = True
            new = np.flatnonzero(met & ~before) if len(lists) else np.arange(n)
            scores[new] = np.where(others[new], vectors[new] @ query, -np.inf)
            depth, step = end, 4 * step
            at = np.where(up, n - depth, depth - 1)
            bound = float(ranked[lists, at] @ query[lists])
            if int(np.isfinite(scores).sum()) >= k and np.partition(scores, n - k)[n - k] > bound:
                break
        best = np.lexsort((ids, -scores))[:k]
        best = best[np.isfinite(scores[best])]
        for column, values in zip(found, ([query_id] * len(best), ids[best].tolist(), scores[best].astype(np.int64).tolist())):
            column.extend(values)
    return found


def top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k best among all other vectors.

    `vectors` has vec_id and embedding; `is_query` is the condition that picks queries.
    Components become floor(scale * x). Vectors that are null, empty or hold a null or
    non-finite component take no part, and queries meet vectors of their own length.
    """
    x = F.col("embedding")
    sound = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    ready = vectors.filter(sound & (F.size(x) > 0)).select(F.col("vec_id").cast("long"), whole.alias("v"), F.size(x).alias("dims"))

    def in_block(many: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(many)).cast("int")

    asked = ready.filter(is_query)
    blocks, rounds = ready.count() // BLOCK + 1, asked.count() // QUERY_BLOCK + 1
    rows = F.collect_list(F.struct("vec_id", "v"))
    # A block of candidates stays in its task, and the queries come to it, so no vector is copied for each query.
    candidates = ready.withColumn("block", in_block(blocks)).repartition(blocks, "dims", "block").groupBy("dims", "block").agg(rows.alias("rows"))

    def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = column.flatten()
        ids, flat = rows.field("vec_id").to_numpy(), rows.field("v").flatten().to_numpy()
        return ids, flat.reshape(len(ids), -1)

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                found = search_block(*unpack(one.column("rows")), *unpack(one.column("queries")), k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    path = run_dir(vectors.sparkSession, "nearest")
    for number in range(rounds):
        queries = asked.filter(in_block(rounds) == number).groupBy("dims").agg(rows.alias("queries"))
        pairs = candidates.join(F.broadcast(queries), "dims").select("rows", "queries")
        near = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
        ranked = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return vectors.sparkSession.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)
