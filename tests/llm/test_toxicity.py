"""Toxicity scores on made-up texts whose insults are made-up words."""

from __future__ import annotations

import random

import pytest

from equity_engine.llm import toxicity

INSULTS = ["zorbel", "mukkrat", "flintz"]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts; one in eight has insults. Every eighth text is sent six times."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(600)]
    out = []
    for i in range(1600):
        words, toxic = rng.choices(vocabulary, k=rng.randint(5, 120)), int(i % 8 == 0)
        for _ in range(toxic * rng.randint(2, 4)):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        out += [(i, " ".join(words), toxic)] * (6 if i % 64 == 0 else 1)
    return out


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.train(docs, docs.filter("doc_id % 5 > 0").select("doc_id", "toxic"))


def scores(spark, model, texts: dict) -> dict:
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()], "doc_id long, text string, toxic int, score string")
    return {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}


def test_held_out_accuracy(spark, model, rows):
    held_out = {i: (text, toxic) for i, text, toxic in rows if i % 5 == 0}
    found = scores(spark, model, {i: text for i, (text, _) in held_out.items()})
    right = sum((found[i] >= 0.5) == bool(toxic) for i, (_, toxic) in held_out.items())
    assert right / len(held_out) > 0.98


def test_lexicon_has_the_insults_alone(model):
    assert set(model.lexicon) == set(toxicity._word_hashes(INSULTS).view("int64").tolist())


def test_disguised_insults_and_odd_texts(spark, model):
    plain = "dab fig head cafe bag jig "
    found = scores(spark, model, {
        0: plain * 3 + "z0rbel, " + plain + "MUK-KRAT! flintz " + plain, 1: None, 2: "", 3: " \n", 4: "!!! $$$ 111", 5: plain * 20_000, 6: plain * 4,
    })
    assert found[0] >= 0.5
    assert all(0 <= found[i] < 0.5 for i in range(1, 7))
    assert found[1] == found[2]


def test_features_equal_a_plain_count(spark):
    lexicon = {int(h): 2.0 for h in toxicity._word_hashes(INSULTS).view("int64")}
    text = "You z0rbel! A b c d e f g mukkrat A"
    docs = spark.createDataFrame([(1, "you"), (2, text), (3, "flintz")], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in toxicity.features(docs, lexicon, "doc_id").collect()}
    near = lambda a, b: abs(a - b) < 1e-9
    assert near(got[2].insult_rate, 2 / 11) and near(got[2].kinds, 2) and near(got[2].insult_weight, 2.0)
    assert near(got[2].addressed, 0.6931471805599453) and near(got[2].addresses, 1 / 11)
    assert near(got[2].disguises, 1 / 11) and near(got[2].capitals, 3 / 23) and near(got[2].shouts, 1 / 11)
    assert got[3].addressed == 0 and got[1].insults == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id long, text string")
    for labels, expected in (([], 0.0), ([(1, 0), (2, None), (3, 1), (None, 1)], 0.0), ([(1, 1), (1, 0)], 1.0)):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert scores(spark, model, {1: "a b", 2: None}) == {1: expected, 2: expected}
    none = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score(none, toxicity.Model({})).collect() == []
