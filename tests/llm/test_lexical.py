"""Ranked search against a plain loop over all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from equity_engine.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_force(docs, items, k) -> list[tuple]:
    own = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    n, words = sum(1 for _, c in own if c), sum(c.total() for _, c in own)
    df = Counter(t for _, c in own for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, count in own:
            m, score = 100 - 25 + 25 * count.total() * n // max(words, 1), 0
            for term in terms(text):
                if tf := count[term]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * (1000000000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("shard_bytes, query_terms", [(1 << 23, 1 << 19), (3_000, 100)])
def test_ranks_equal_plain_loop(spark, monkeypatch, shard_bytes, query_terms):
    monkeypatch.setattr(lexical, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical, "QUERY_TERMS", query_terms)
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéÉXY7", k=rng.randint(1, 5))) for _ in range(400)]
    write = lambda n: rng.choice([" ", "-", "\n"]).join(vocabulary[min(399, int(rng.expovariate(0.02)))] for _ in range(n))
    docs = [(i, write(rng.randint(0, 80))) for i in range(600)]
    docs += [(i, docs[i - 600][1]) for i in range(600, 640)] + [(640, None), (641, ""), (642, "?! _"), (643, "word " * 50_000), (644, "Word"), (None, "word")]
    items = [(i, write(rng.randint(1, 40))) for i in range(30)] + [(30, None), (31, ""), (32, "unknownword"), (33, "WORD word"), (34, " ".join(vocabulary[:3]))]
    texts = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    queries = spark.createDataFrame([(*q, 1) for q in items], "item_id long, text string, rank int")
    found = lexical.ranked(texts, queries, "item_id", k=7)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 7)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert lexical.ranked(none, some, "item_id").collect() == []
    assert lexical.ranked(some.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id"), "item_id").collect() == []
