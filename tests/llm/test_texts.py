"""Languages, fingerprints, conversation roles and vector search."""

from __future__ import annotations

import collections
import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from equity_engine.llm import jobs, language, syncmers, topk, transcripts


@pytest.fixture(scope="module")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_held_out_languages_are_right(spark, data_dir):
    found = jobs.document_languages(spark, data_dir).join(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
    right = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_texts_without_letters_and_without_training(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 !?", "en"), (4, "the cat", "en"), (5, "le chat", "fr"), (6, "Ж", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.predict(docs, language.train(docs)).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "en", "fr"] and found[6].lang_pred != "und"
    assert {r.lang_pred for r in language.predict(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_code_lengths_are_those_of_a_proper_distribution(spark):
    docs = spark.createDataFrame([(1, "abracadabra abba", "x"), (2, "banana bandana", "y")], "doc_id long, text string, lang string")
    model = language.train(docs)
    for context in (b"   ", b"abr", b"ban", b"zab", b"zzz"):
        strings = np.arange(256, dtype=np.uint32) | np.uint32(int.from_bytes(context) << 8)
        assert (np.exp2(-model.costs(strings).astype(float)).sum(axis=0) <= 1 + 1e-5).all()


def test_code_lengths_of_many_languages_equal_a_plain_implementation(spark):
    rng = np.random.default_rng(8)
    word = lambda i: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzéжλ")[i % 20 : i % 20 + 9], 6))
    rows = [(i, " ".join(word(i % 50) for _ in range(40)), f"l{i % 50:02}") for i in range(150)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [rows[7][1], rows[33][1][:50], "queen ж", "a"]

    seen: dict[tuple, collections.Counter] = {}
    for _, text, lang in rows:
        data = b"   " + text.encode()
        for i in range(3, len(data)):
            for k in range(4):
                seen.setdefault((lang, data[i - k : i]), collections.Counter())[data[i]] += 1

    def bits(lang: str, context: bytes, byte: int) -> float:
        shorter = lambda: bits(lang, context[1:], byte) if context else 8.0
        if not (counts := seen.get((lang, context))):
            return shorter()
        every = math.log2(counts.total() + len(counts))
        return every - math.log2(counts[byte]) if byte in counts else every - math.log2(len(counts)) + shorter()

    data = [t.encode() for t in asked]
    found = model.lengths(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert len(model.langs) == 50
    for text, row in zip(data, found):
        padded = b"   " + text
        want = [sum(bits(lang, padded[i - 3 : i], padded[i]) for i in range(3, len(padded))) for lang in model.langs]
        assert row == pytest.approx(want, rel=1e-4)


def test_fingerprints_follow_the_shared_half(spark):
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("abcdefgh é"), 900)) for _ in range(30)] + [None, "", "short", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in syncmers.compare_edits(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        assert rows[i].edited == text[: len(text) - len(text) // 2] + after[: len(text) // 2]
    assert all(rows[i].near_edited > 0.1 > rows[i].near_next for i in range(29))
    assert rows[32].fingerprint == rows[33].fingerprint and rows[32].near_next == 1.0


def test_ranges_keep_the_order_of_documents(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "RANGE_DOCS", 7)
    docs = spark.createDataFrame([(i * i, str(i)) for i in range(60)], "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r.edited for r in syncmers.compare_edits(docs).collect()}
    assert rows == {i * i: (f"{i}" if i < 10 else f"{i // 10}{str((i + 1) % 60)[0]}") for i in range(60)}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors: list = [rng.normal(size=6).round(1).tolist() for _ in range(400)]
    vectors[7], vectors[8], vectors[9], vectors[10] = None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.inf] + [0.0] * 5, [math.nan] + [0.0] * 5
    vectors[100], vectors[11] = [0.0] * 6, []
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int, dims string")
    sound = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in range(0, 400, 100):
        best = sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q)[:10]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, topk.top_k(table, F.col("vec_id") % 100 == 0).collect())) == want


def test_top_k_brings_the_queries_to_the_candidates_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 32)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    vectors = np.random.default_rng(3).normal(size=(200, 5))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    plans, kind = [], type(table)
    search = kind.mapInArrow
    monkeypatch.setattr(kind, "mapInArrow", lambda pairs, *a, **k: plans.append(pairs._jdf.queryExecution().optimizedPlan().toString()) or search(pairs, *a, **k))
    found = topk.top_k(table, F.col("vec_id") % 20 == 0, k=4)
    whole = np.floor(vectors * 1024).astype(int)
    want = []
    for q in range(0, 200, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(200) if i != q)[:4]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want
    # A pair of blocks that moves after the join would copy every vector once for each set of queries.
    assert plans and not any("Repartition" in plan.split("Join")[0] for plan in plans)


def test_roles_are_recovered_and_long_conversations_cut(spark, data_dir, monkeypatch):
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    model = transcripts.train(turns)
    found = transcripts.assign_roles(turns, model)
    given = turns.select("conv_id", "turn", F.col("role").alias("given"))
    held_out = jobs.rendered_conversations(spark, data_dir).filter("held_out")
    assert held_out.join(given, ["conv_id", "turn"]).agg(F.avg((F.col("role") == F.col("given")).cast("int"))).first()[0] > 0.95
    assert found.join(given, ["conv_id", "turn"]).agg(F.avg((F.col("role") == F.col("given")).cast("int"))).first()[0] > 0.95
    whole = set(found.collect())
    monkeypatch.setattr(transcripts, "STRETCH", 2)
    assert set(transcripts.assign_roles(turns, model).collect()) == whole


def test_speaker_markers_and_odd_turns(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "User: hi?"), (1, 1, "assistant", "Assistant: yes"), (1, 2, "user", "user: more?"), (2, 0, "assistant", "[assistant] so"), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.turn): r for r in transcripts.assign_roles(turns.union(turns), transcripts.train(turns)).collect()}
    assert [found[1, i].role for i in range(3)] == ["user", "assistant", "user"] and len(found) == 5
    assert found[2, 0].rendered == "<|assistant|>\nso<|end|>"
    assert transcripts.assign_roles(turns, None).count() == 0


def test_only_markers_that_name_the_role_are_taken_off(spark):
    # Made-up turns.
    rows = [
        ("user", "a>b holds for all c", "a>b holds for all c"), ("user", "Agent: Bond, James", "Agent: Bond, James"),
        ("assistant", "Agent: Bond, James", "Bond, James"), ("user", "### Human: hi", "hi"), ("assistant", "**Assistant:** **so**", "**so**"),
        ("user", "[user so", "[user so"), ("user", "<|user|>\nhi", "hi"), ("system", "[System] on", "on"), ("tool", "Q: x", "Q: x"), ("user", "", ""),
    ]
    found = spark.createDataFrame(rows, "role string, text string, want string").withColumn("got", transcripts.without_marker(F.col("text"), F.col("role")))
    assert [r["got"] for r in found.collect()] == [r[2] for r in rows]


def test_likeliest_roles_equal_a_search_over_all_paths():
    random = np.random.default_rng(5)
    logs = np.log(random.dirichlet(np.ones(3), 11))
    model = transcripts.Model(["x", "y", "z"], logs[0], logs[1:4], {str(i): logs[4 + i] for i in range(6)}, logs[10])
    for _ in range(20):
        turns = [[str(i)] for i in random.integers(0, 7, 6)]
        seen = model.emissions(turns)

        def score(path: tuple[int, ...]) -> float:
            return model.start[path[0]] + sum(seen[i, r] for i, r in enumerate(path)) + sum(model.step[a, b] for a, b in zip(path, path[1:]))

        best = max(itertools.product(range(3), repeat=6), key=score)
        last = int(transcripts.crossing(model, turns, True)[0].argmax())
        assert tuple(transcripts.likeliest(model, turns, -1, last)) == best


def test_turns_that_share_a_number_or_have_none_are_cut_too(spark, monkeypatch):
    # Made-up chat turns: one conversation without numbers, and one without an id whose turns are all the first.
    rows = [(1, None, None, f"User: {i}?") for i in range(150)] + [(None, 0, None, f"Assistant: {i}") for i in range(150)]
    labelled = [(2, 0, "user", "User: hi?"), (2, 1, "assistant", "Assistant: yes")]
    turns = spark.createDataFrame(rows + labelled, "conv_id long, turn int, role string, text string")
    model, longest = transcripts.train(turns), []
    whole = set(transcripts.assign_roles(turns, model).collect())

    def keep(df, name):
        longest.append(df.agg(F.max(F.size("turns"))).first()[0])
        return df

    monkeypatch.setattr(transcripts, "STRETCH", 8)
    monkeypatch.setattr(transcripts, "stored", keep)
    assert set(transcripts.assign_roles(turns, model).collect()) == whole and len(whole) == 302
    assert longest == [8]
