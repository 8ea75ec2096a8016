"""Corpus jobs of (spark, data_dir): each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.llm import bpe, language, lexical, merkle, packing, passages, repair, repeats, simhash, syncmers, topk, toxicity, transcripts
from equity_engine.llm.frames import documents
from equity_engine.llm.tokens import tokenizer_file
from equity_engine.session import run_dir


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles, and its group of near-duplicates."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle_words=3, most_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus as grammar-compressed token ids, read it back, and return a checksum per document."""
    path = run_dir(spark, "token-corpus")
    repair.write_corpus(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), 0, path)
    ids = F.col("ids")
    return repair.read_corpus(spark, path).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded and decoded again: its number of tokens and digests of both."""
    found = bpe.encode_decode(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned from three quarters of the documents; the rest are held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.predict(docs, language.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def fingerprinted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of its half-replaced copy, and their likeness."""
    found = syncmers.compare_edits(documents(spark, data_dir))
    return found.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all others."""
    return topk.top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document has too, word for word or nearly."""
    return passages.repeated_passages(documents(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without the 200-byte strings that the corpus repeats."""
    found = repeats.remove_repeats(documents(spark, data_dir), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn with the role that its wording and place suggest, in one format.

    Learned from three quarters of the conversations; the rest are held out.
    """
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    held_out = F.coalesce(F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return transcripts.assign_roles(turns, transcripts.train(turns.filter(~held_out))).withColumn("held_out", held_out)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in a Merkle tree of the corpus, checked against copies of which half lost their line breaks."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    columns = ["doc_id", "source", "lang", "n_chars"]
    received = F.when(tampered, merkle.digest_of(*columns, F.replace("text", F.lit("\n"), F.lit(""))))
    found = merkle.manifest(documents(spark, data_dir), merkle.digest_of(*columns, "text"), "doc_id", "source", received)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that rank highest for the words of each benchmark item."""
    return lexical.ranked(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), "item_id", k=20)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every text is toxic, learned from the labels of four fifths of the documents; the rest are held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    found = toxicity.score(docs, toxicity.train(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
