"""A text corpus made ready for training, in stages that each read what the one before wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.config import new_run_dir
from clickflow.llm.bpe import encode_and_decode
from clickflow.llm.contamination import benchmark_leaks
from clickflow.llm.near_copies import near_copies
from clickflow.llm.quality import learnt_quality, score_quality
from clickflow.llm.substrings import remove_repeated_passages

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose quality score is below the least quality."""
    return score_quality(docs, learnt_quality(spark, sf_dir)).where(F.col("score") >= LEAST_QUALITY).drop("score")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-copy group, and one of rows that are the same."""
    surplus = near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 13 words or more that documents with smaller ids hold too."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token ids and the text that they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table.

    What each stage returns is written below `spark.checkpoint.dir` and read again, so a lost executor
    costs no more than the stage at work. A session without that setting uses a folder of its warehouse.
    """
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
