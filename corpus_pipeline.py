"""From raw documents to packed training sequences: five stages, each written as Parquet and read by the next.

Low-quality documents go, repeated lines are cut, one document of each class of near duplicates stays, documents that hold
benchmark items go, and the rest is packed. Decisions are by doc_id; rows of one doc_id are one document, and rows without
a doc_id pass the stages that compare documents unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwell.llm import decontamination, jobs, line_dedup, near_duplicates, packing, quality
from dunwell.llm.tables import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return docs.where(quality.quality_score("text", jobs.fitted_quality(spark, sf_dir)) >= 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat earlier ones; n_chars follows the text."""
    cut = line_dedup.remove_repeated_lines(docs).drop("n_lines", "n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest doc_id of each class of near duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    # Rows that are there several times share their doc_id with the one that stays.
    several = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    return kept.join(several, "doc_id", "left_anti").select(docs.columns).unionByName(kept.join(several, "doc_id", "left_semi").distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in training sequences."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return packing.pack(packing.tokenized_pieces(docs, tokenizer, jobs.SEQUENCE_TOKENS, jobs.END_ID, with_ids=True), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
