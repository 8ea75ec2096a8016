"""Encoding, packing and storing token ids, against the tokenizers library itself."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from equity_engine.llm import bpe, packing, repair
from equity_engine.llm.tokens import library_encoder, tokenizer_file

# Made-up texts: empty, spaced, accented and very long ones, and the vocabularies' own marks.
TEXTS = [
    None, "", " ", "  a  b   c\n\n d ", "a <|startoftext|> B", "x<|endoftext|>y", "<|STARTOFTEXT|> don't I'M", "ΣΑΣ İstanbul é ́a",
    "日本語 テスト　です", "\x1ca.\x1c b", "12345 7.8 '''s", "a\xa0  y\xa0 z", "trail  ", "😀👨‍👩‍👧 x", "hello" * 500, "one two, three. " * 3000, "same", "same",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, position long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", None if i % 5 == 0 else f"s{i % 3}", 0, "x", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids_of(name: str) -> list[list[int]]:
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def test_trie_encoding_equals_the_library(docs):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.doc_id: r for r in bpe.encode_decode(docs, tokenizer_file("word_bpe_49k.json")).collect()}
    for i, ids in enumerate(ids_of("word_bpe_49k.json")):
        assert found[i].ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_pieces_cut_after_letters_have_the_librarys_ids():
    # Made-up texts without special tokens, so that words are cut before marks and digits.
    texts = ["I'll say: don't, 'stop'! (x)y_z", "a1b2 é, été. naïve-ish", "http://a.b/c?d=e", "end.", "", "x' s 'S 's  ,a ,", "Ünï\tcode\n\n.b"]
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, ends = library_encoder(tokenizer_file("byte_bpe_50k.json"))(pa.array(texts))
    for text, a, b in zip(texts, ends, ends[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_token_once_and_the_mix(docs):
    want = [[*ids, 2] for ids in ids_of("word_bpe_49k.json")]
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 2, sequence_length=256, window_tokens=2048).collect()
    assert sum(p.length for p in pieces) == sum(map(len, want))
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == want[p.doc_id][p.start : p.start + p.length]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(filled[s] == 256 for s in range(len(filled) - 1))


def test_each_window_has_every_source_in_proportion(spark):
    queue = spark.range(4000).select(F.col("id").alias("row"), F.when(F.col("id") % 4 == 0, "b").otherwise("a").alias("source"), F.lit(10).cast("long").alias("n_tokens"))
    placed = packing.positions(queue, 2000, None).join(queue, F.col("row") == F.col("placed"))
    shares = placed.groupBy(F.floor(F.col("position") / 2000)).agg(F.avg((F.col("source") == "b").cast("int")).alias("b")).collect()
    assert len(shares) == 20 and all(abs(s.b - 0.25) < 0.02 for s in shares)


def test_stored_ids_come_back(spark, docs, tmp_path):
    repair.write_corpus(docs, tokenizer_file("byte_bpe_50k.json"), 0, f"{tmp_path}/ids")
    start = 0
    rows = repair.read_corpus(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    for row, ids in zip(rows, ids_of("byte_bpe_50k.json"), strict=True):
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == [*ids, 0]
        start += len(ids) + 1


def test_grammar_shrinks_text_and_gives_any_slice():
    rng = np.random.default_rng(1)
    ids = np.tile(rng.integers(0, 50, 400), 30)
    rules, symbols, sizes = repair.compress(ids, np.array([4000, 8000]), 50)
    assert len(symbols) + 2 * len(rules) < len(ids) / 2 and sizes.sum() == len(symbols)
    assert repair.expand(symbols, rules, 50).tolist() == ids.tolist()
    for a, b in ((0, 1), (17, 400), (3990, 4010), (11999, 12000)):
        assert repair.token_slice(symbols, rules, 50, a, b).tolist() == ids[a:b].tolist()


def test_no_documents(spark, docs, tmp_path):
    none = docs.limit(0)
    assert packing.pack(none, tokenizer_file("word_bpe_49k.json"), 2).count() == 0
    assert bpe.encode_decode(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    repair.write_corpus(none, tokenizer_file("byte_bpe_50k.json"), 0, f"{tmp_path}/ids")
    assert repair.read_corpus(spark, f"{tmp_path}/ids").count() == 0
