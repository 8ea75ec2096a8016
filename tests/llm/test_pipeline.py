"""Each stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: list, lang: str | None):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_letters_stay_with_and_without_labels(spark, lang):
    docs = documents(spark, ["some words", "Ж", None, "", "12 !?"], lang)
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_copies_and_repeated_passages_go(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passage, alone = words(60), words(80)
    docs = documents(spark, [f"{words(40)} {passage}", alone, alone, f"start {passage} end"], "en")
    single = pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in single.collect()) == [0, 1, 3]
    left = {r.doc_id: r for r in pipeline.drop_repeated_passages(spark, single, "").collect()}
    assert passage in left[0].text and left[1].text == alone
    assert left[3].text.split() == ["start", "end"] and left[3].n_chars == len(left[3].text)


def test_an_empty_corpus_passes_all_stages(spark):
    docs = documents(spark, [], None)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.collect() == []
