"""Ranked search by words, with a bounded number of accumulators.

The corpus is kept as shards of an inverted index. In each, a query's words are read
term at a time, rarest first, and every document met gets an accumulator for its
score. Once the words still to come can't lift a new document to the kth partial
score, no more accumulators are made, and the rest of the words only update those that
exist. Scores are exact. A task carries each query's kth score from shard to shard.

The score is an integer form of BM25: rare words weigh more, repeats count less and
less, and long documents need more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_engine.llm.frames import map_batches, stored
from equity_engine.llm.tokens import _FOLDED
from equity_engine.llm.words import groups, span_hashes, text_buffer, word_spans

#: Bytes of text in a shard, about, and distinct words of the queries that are searched for together.
SHARD_BYTES, QUERY_TERMS = 1 << 23, 1 << 19

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

SHARD = "doc_ids binary, lengths binary, terms binary, counts binary, postings binary"


def term_counts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and number of occurrences of every different word of every text, by hash; and the texts' lengths.

    Words are runs of ASCII letters, digits and characters outside ASCII. Only A-Z lose their case.
    """
    start, end = word_spans(_BETWEEN[data], at)
    first = np.searchsorted(start, at)
    text = np.repeat(np.arange(len(at) - 1, dtype=np.uint32), np.diff(first))
    term = span_hashes(_FOLDED[data], start, end)
    order = np.argsort(term, kind="stable")
    term, text = term[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (text[1:] != text[:-1])])[: len(term)])
    return term[new], text[new], np.diff(np.append(new, len(term))).astype(np.uint32), np.diff(first)


def index(docs: DataFrame) -> DataFrame:
    """Shards of an inverted index of the texts (see SHARD): for each word, the texts that hold it and how often."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, (data, at), out = batch.column("doc_id").to_numpy(), text_buffer(batch.column("text")), []
        for a, b in groups(np.diff(at), SHARD_BYTES):
            term, text, often, lengths = term_counts(data[at[a] : at[b]], at[a : b + 1] - at[a])
            terms, counts = np.unique(term, return_counts=True)
            out.append([x.tobytes() for x in (ids[a:b], lengths.astype(np.int64), terms, counts, np.stack([text, often]))])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*out)], [c.split()[0] for c in SHARD.split(", ")])

    return map_batches(docs, lambda: work, SHARD)


def _document_counts(shards: DataFrame) -> DataFrame:
    """term, df: how many documents hold each word; the row without a term has how many hold any, and all their words."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        tables = []
        for terms, counts, lengths in zip(*(batch.column(c).to_pylist() for c in ("terms", "counts", "lengths"))):
            lengths = np.frombuffer(lengths, np.int64)
            tables.append(pa.table({
                "term": pa.array([None, *np.frombuffer(terms, np.int64)], pa.int64()),
                "df": pa.array([int((lengths > 0).sum()), *np.frombuffer(counts, np.int64)], pa.int64()),
                "words": pa.array([int(lengths.sum())] + [0] * (len(terms) // 8), pa.int64()),
            }))
        return pa.concat_tables(tables).combine_chunks().to_batches()[0]

    found = map_batches(shards.select("terms", "counts", "lengths"), lambda: work, "term long, df long, words long")
    return found.groupBy("term").agg(F.sum("df").alias("df"), F.sum("words").alias("words"))


def _query_terms(queries: DataFrame, key: str) -> DataFrame:
    """key, term, often: the words of every query."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        term, text, often, _ = term_counts(*text_buffer(batch.column("text")))
        return pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(text)), pa.array(term.view(np.int64)), pa.array(often.astype(np.int64))], [key, "term", "often"])

    found = map_batches(queries.select(F.col(key).cast("long"), "text"), lambda: work, f"{key} long, term long, often long")
    return found.groupBy(key, "term").agg(F.sum("often").alias("often"))


def best_in_shard(postings: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of the k best above 0, none below `least`; ties go to the smaller id.

    `postings` has the documents of each word of the query and what the word adds to their scores, rarest word first.
    """
    scores, met = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    to_come = np.cumsum([0, *(int(gain.max()) for _, gain in reversed(postings))])[::-1]
    for i, (docs, gain) in enumerate(postings):
        scores[docs] += gain
        met[docs] = True
        kth = least
        if (n := int(np.count_nonzero(met))) >= k:
            kth = max(kth, int(np.partition(scores, len(ids) - k)[len(ids) - k]))
        if to_come[i + 1] < kth:
            # No document first met from here on can be among the best.
            held = np.flatnonzero(met)
            for docs, gain in postings[i + 1 :]:
                if 8 * n < len(docs):
                    at = np.minimum(np.searchsorted(docs, held), len(docs) - 1)
                    found = docs[at] == held
                    scores[held[found]] += gain[at[found]]
                else:
                    found = met[docs]
                    scores[docs[found]] += gain[found]
            break
    held = np.flatnonzero(met & (scores > 0) & (scores >= least))
    if len(held) > k:
        held = held[scores[held] >= np.partition(scores[held], len(held) - k)[len(held) - k]]
    best = held[np.lexsort((ids[held], -scores[held]))[:k]]
    return best, scores[best]


class _Query:
    """A query's words, rarest first, and the best documents found so far."""

    def __init__(self, key: int | None, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(-weights, kind="stable")
        self.key, self.terms, self.weights = key, terms[order], weights[order]
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        best = np.lexsort((ids, -scores))[:k]
        self.ids, self.scores = ids[best], scores[best]


def _search(shards: DataFrame, queries: list[tuple], texts: int, words: int, k: int) -> DataFrame:
    """key, doc_id, score: for each task, the k best of its shards for each query of (key, terms, weights)."""
    shared = shards.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [_Query(key, np.array(terms, np.int64).view(np.uint64), np.array(weights, np.int64)) for key, terms, weights in shared.value]
        wanted = np.unique(np.concatenate([q.terms for q in asked]))
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths, counts = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "lengths", "counts"))
                terms, (docs, often) = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["postings"], np.uint32).reshape(2, -1)
                length = 12 * (100 - 25 + 25 * lengths * texts // max(words, 1))
                ends, lists = np.cumsum(counts), {}
                for i in np.flatnonzero(np.isin(terms, wanted, assume_unique=True)).tolist():
                    part = slice(ends[i] - counts[i], ends[i])
                    tf = often[part].astype(np.int64)
                    lists[int(terms[i])] = docs[part], 1_000_000_000 * tf // (1000 * tf + length[docs[part]])
                for q in asked:
                    own = [(x[0], w * x[1]) for t, w in zip(q.terms.tolist(), q.weights.tolist()) if (x := lists.get(t))]
                    if own:
                        least = int(q.scores[k - 1]) if len(q.scores) == k else 1
                        best, scores = best_in_shard(own, ids, k, least)
                        q.add(ids[best], scores, k)
        for q in asked:
            if len(q.ids):
                yield pa.RecordBatch.from_arrays([pa.array([q.key] * len(q.ids), pa.int64()), pa.array(q.ids), pa.array(q.scores)], ["key", "doc_id", "score"])

    return shards.mapInArrow(run, "key long, doc_id long, score long")


def ranked(docs: DataFrame, queries: DataFrame, key: str, k: int = 20) -> DataFrame:
    """key, rank, doc_id, score: the k documents with the highest scores above 0 for each query's text.

    A word weighs floor(1000 * ln((2N + 2) / (2df + 1))) for each time the query has it, N being the
    documents with any word and df those with this one. It adds its weight times
    10^9 * tf / (1000 * tf + 12 * m), m being 75 plus 25 times the document's length over the mean.
    Equal scores go by doc_id. Null and wordless texts find nothing and are not found; rows without
    doc_id or `key` take no part. Rows that share a doc_id are scored each for itself, queries that
    share a key are one query. Words are told apart by a 64-bit hash.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null and text is not null")
    shards = stored(index(texts), "index-shards")
    counts = stored(_document_counts(shards), "index-terms")
    total = counts.filter("term is null").first()
    n, words = (total["df"], total["words"]) if total else (0, 0)
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("df") + 1))).cast("long")
    asked = _query_terms(queries.filter(F.col(key).isNotNull()), key).join(counts.select("term", "df"), "term")
    asked = stored(asked.select(key, "term", (weight * F.col("often")).alias("weight")).filter("weight > 0"), "query-terms")
    # The driver and each task hold one set of queries at a time, however many there are.
    sets = asked.count() // QUERY_TERMS + 1
    number = F.pmod(F.xxhash64(key), F.lit(sets))
    found = None
    for i in range(sets):
        rows = asked.filter(number == i).groupBy(key).agg(F.collect_list(F.struct("term", "weight")).alias("words"))
        part = [tuple(r) for r in rows.select(key, "words.term", "words.weight").collect()]
        if part:
            best = stored(_search(shards, part, n, words, k), "ranked")
            found = best if found is None else found.union(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "key long, doc_id long, score long")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(F.col("key").alias(key), "rank", "doc_id", "score")
