"""Clean a document corpus for training: known languages, one copy of each text, no repeated passages, packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.llm import language, packing, passages, simhash
from equity_engine.llm.frames import documents, stored
from equity_engine.llm.tokens import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no language: null texts and those without a letter.

    If no document has a label, no language can be told, and every text with a letter stays.
    """
    model = language.train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, model)
    rejected = found.filter(F.col("lang_pred") == language.UNKNOWN).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    found = simhash.near_duplicates(docs, shingle_words=3, most_bits=3)
    copies = found.filter("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; the first document keeps them."""
    return passages.drop_passages(docs, passages.repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 4096 tokens with an even mix of sources."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the stored result of the one before."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
