"""Runs of the training-data operators over the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanline.llm import (cover_tree, id_files, importance, near_duplicates, packing, quality_rules, recurrent_lm,
                         repeated_passages, spelling, target_sampling, warc, word_bpe)
from fanline.llm.common import table
from fanline.llm.token_ids import tokenizer_file
from fanline.session import run_dir


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of cosine 0.95 or more to each other, their groups, and one kept of each."""
    return cover_tree.link_vectors(table(spark, data_dir, "embeddings"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every text, and whether rules and its distance from its language and source keep it."""
    return quality_rules.reject_outliers(table(spark, data_dir, "documents"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's word-level ids and of the text they decode to."""
    done = word_bpe.encode_decode(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return done.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def deduplicated_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of pages written to WARC archives that store each payload once."""
    folder = run_dir(spark, "warc")
    archives = warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return placed(table(spark, data_dir, "documents"))


def placed(docs: DataFrame) -> DataFrame:
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of each document's ids, as read back from Huffman-coded files."""
    path = run_dir(spark, "token-ids")
    id_files.write_ids(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return id_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of each document for the labelled good ones, and whether it was sampled."""
    return importance.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), share=importance.SHARE)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of each document by word counts and by the recurrent model."""
    return recurrent_lm.score_documents(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of each document, and the one kept of each group."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark texts."""
    return target_sampling.sample_towards(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur elsewhere too."""
    kept = repeated_passages.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words led back to the spelling they vary, where one word in 199 has lost a letter on purpose."""
    return spelling.spelling_variants(table(spark, data_dir, "documents"), drop_one_in=199)
