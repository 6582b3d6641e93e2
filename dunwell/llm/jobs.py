"""The corpus operators applied to the tables under a folder, as functions of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwell.llm import byte_repeats, centroids, decontamination, exact_duplicates, line_dedup, near_duplicates, packing, passages, quality, sharding, vector_search, warc
from dunwell.session import work_folder

SHARDS = 24
SEQUENCE_TOKENS = 2048
END_ID = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _crc32_mod3(id: Column) -> Column:
    return F.pmod(F.crc32(id.cast("string").cast("binary")), F.lit(3))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC files and assembled again: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    pages = _table(spark, root, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    folder = work_folder(spark, "warc")
    warc.write_archive(pages, folder)
    found = warc.captures(warc.read_records(spark, folder))
    fields = F.str_to_map(F.col("metadata.payload").cast("string"), F.lit("\r\n"), F.lit(": "))
    revisit = F.col("response.record_type") == "revisit"
    headers = F.col("response.headers")
    return found.select(
        fields["capture-id"].cast("long").alias("page_id"),
        F.when(revisit, fields["payload-bytes"].cast("long")).otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(headers["warc-payload-digest"], ":", -1)).otherwise(F.col("response.payload_digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.regexp_extract(headers["warc-refers-to"], r":(\d+):", 1).try_cast("long").alias("refers_to"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard by its doc_id, with its size and text checksum."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = _table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(docs, "doc_id", SHARDS)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with how much of it."""
    return decontamination.contained_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that are similar to earlier ones."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest doc_id of its class of near duplicates."""
    return near_duplicates.near_duplicate_classes(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in training sequences. TOKENIZER_DIR names the tokenizers' folder."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.tokenized_pieces(_table(spark, root, "documents"), tokenizer, SEQUENCE_TOKENS, END_ID)
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed as repeats of earlier passages, and a digest of what is left."""
    kept = passages.remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for each vector whose vec_id is divisible by 100."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def fitted_quality(spark: SparkSession, root: str) -> quality.QualityModel:
    """The quality model learned from the labelled documents that aren't held out."""
    labels = _table(spark, root, "labels").where(_crc32_mod3(F.col("doc_id")) != 1).select("doc_id", F.col("quality").alias("label"))
    return quality.fit_quality(_table(spark, root, "documents"), labels)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out from learning."""
    model = fitted_quality(spark, root)
    scored = _table(spark, root, "documents").select("doc_id", quality.quality_score("text", model).alias("score"))
    return scored.select("doc_id", (_crc32_mod3(F.col("doc_id")) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, those removed as strings that occur elsewhere too, and a digest of what is left."""
    kept = byte_repeats.remove_repeated_bytes(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest doc_id of those with the same text, blanks aside."""
    return exact_duplicates.find_copies(_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The vectors of 64 components in eight clusters."""
    return centroids.cluster_vectors(_table(spark, root, "embeddings"))
