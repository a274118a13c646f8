"""Prepare a corpus for training: drop toxic documents and near-copies, cut repeated and
benchmark passages, and encode what is left."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.llm import bpe, contamination, repeats, similarity, toxicity
from pedalwise.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the rejection limit."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.keep_clean(docs, toxicity.learn_from(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-copies, once however often its row is repeated."""
    groups = similarity.similar_groups(docs)
    first = docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    return first.select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has; n_chars follows the text."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a noticeable part."""
    judged = contamination.judge_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(judged.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document."""
    return bpe.encode_texts(docs, bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is a table in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
