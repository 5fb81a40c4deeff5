"""Turn raw documents into token ids for language-model training.

Each stage takes the Spark session, the documents that the stage before it kept, and the folder with the
other tables, and returns the documents it keeps. ``run`` writes every stage's result to the shared
checkpoint folder before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontaminate, quality, secret_scan, simhash
from tillroll.session import saved


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, quality.fit(docs, _table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.drop_contaminated(docs, _table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, tokens and keys replaced by a mark and lengths to match."""
    _, model = secret_scan.train_on_rules(docs)
    redacted = secret_scan.redact(docs, model)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids, with its language and source."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep=("lang", "source"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
