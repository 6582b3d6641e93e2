"""The corpus pipeline: each stage's decisions show in the next one's input."""

import corpus_pipeline
import plain
import pytest
from pyspark.sql import functions as F

from dunwell.llm.tables import staged


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """The input and what each stage leaves."""
    root = f"{data_root}/sf0.001"
    out = {"documents": spark.read.parquet(f"{root}/documents.parquet")}
    docs = out["documents"]
    for name, stage in corpus_pipeline.STAGES:
        out[name] = docs = staged(stage(spark, docs, root), name)
    return out


def test_columns_and_order(stages):
    assert list(stages) == ["documents", "quality", "line_dedup", "near_dedup", "decontamination", "packing"]
    for name in list(stages)[1:-1]:
        assert stages[name].columns == stages["documents"].columns


def test_each_stage_leaves_clean_documents(stages, spark, data_root):
    ids = {name: {r.doc_id for r in rows.select("doc_id").collect()} for name, rows in stages.items()}
    assert ids["quality"] < ids["documents"] and len(ids["quality"]) > 0.6 * len(ids["documents"])
    assert ids["line_dedup"] == ids["quality"]
    rows = [(r.doc_id, r.text) for r in stages["line_dedup"].collect()]
    assert ids["near_dedup"] == {i for i, first in plain.near_duplicate_classes(rows).items() if i == first}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").collect()]
    rows = [(r.doc_id, r.text) for r in stages["near_dedup"].collect()]
    assert ids["decontamination"] == ids["near_dedup"] - {i for i, _ in plain.contained_items(rows, items)}
    assert ids["packing"] == ids["decontamination"]


def test_sequences(stages):
    full = stages["packing"].groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert full.agg(F.max("n")).first()[0] <= 2048


def test_odd_documents(spark, data_root, tmp_path):
    """Nulls in every column, repeated rows and empty texts: nothing is lost but what a stage decides, nothing is packed twice."""
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    some = docs.where("text is not null").orderBy("doc_id").limit(20)
    unknown = spark.createDataFrame([(None,) * 5, (900_001, None, None, None, None), (900_002, "", None, None, 0)], docs.schema)
    docs.unionByName(some).unionByName(some).unionByName(unknown).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.groupBy("doc_id", "start").count().where("doc_id is not null and count > 1").count() == 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048
    before = {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").collect()}
    assert before <= {r.doc_id for r in packed.select("doc_id").collect()} | {r.doc_id for r in some.collect()}


def test_no_documents(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
