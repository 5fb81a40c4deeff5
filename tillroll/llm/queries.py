"""The corpus jobs by name: each reads its tables from a folder and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontaminate, language_crf, passage_dedup, quality, secret_scan, simhash, suffix_dedup, token_counts, token_files, warc
from tillroll.session import new_shared_folder

WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _word_bpe() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training, with the measures behind each verdict."""
    docs = _table(spark, folder, "documents")
    return quality.judge(docs, quality.fit(docs, _table(spark, folder, "labels")))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and unigram tokens every document has."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECES))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, tokens and keys."""
    return secret_scan.report(*secret_scan.train_on_rules(_table(spark, folder, "documents")))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that the corpus held before."""
    return suffix_dedup.digests(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    return passage_dedup.digests(_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and list, from the files, where each document's ids lie."""
    target = new_shared_folder(spark, "token-ids")
    token_files.write_tokens(_table(spark, folder, "documents"), _word_bpe(), target, END_ID)
    return token_files.read_index(spark, target)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages as WARC files and list what the archives hold."""
    target = new_shared_folder(spark, "page-archives")
    warc.write_archives(_table(spark, folder, "pages"), target)
    return warc.read_archives(spark, target)


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return bpe.digests(_table(spark, folder, "documents"), _word_bpe())


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and which test items it holds."""
    return decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language from its text alone; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "lang", "text")
    return language_crf.predict(docs, language_crf.fit(docs.where(~held_out)), ("doc_id", "held_out"))
