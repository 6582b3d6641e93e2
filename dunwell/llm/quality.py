"""Text quality by compression: does a text shrink more with a dictionary of good or of bad texts?

Two zstandard dictionaries are built from labelled texts. Each text is compressed with both, block by block, so that
the dictionaries matter as much at its end as at its start. The difference of the sizes, relative to the text, is mapped
to a probability by a logistic curve fitted on labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunwell.llm.tables import staged

BLOCK = 2048
LEVEL = 1


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def _features(texts: Iterator[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: a constant, the normalised difference of its compressed sizes, and their mean."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    out = []
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        a = sum(len(with_good.compress(b)) for b in blocks)
        b = sum(len(with_bad.compress(b)) for b in blocks)
        out.append((1.0, (b - a) / max(a, b, 1), (a + b) / (2 * len(data)) if data else 0.0))
    return np.array(out).reshape(-1, 3)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), x.T @ (y - p) - 1e-3 * w)
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """doc_id, label, place, text: the texts of at most ``per_class`` labelled doc_ids of each class.

    Ids are picked by their hash and numbered from 1 within their class. Only they are broadcast, so no text is shuffled
    but those of the sample. Of several texts with one doc_id, the smallest is taken; null texts are left out.
    """
    rated = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    rated = rated.withColumn("pick", F.xxhash64("doc_id"))
    good, bad = (rated.where(F.col("label") == k).orderBy("pick", "doc_id").limit(per_class) for k in (1, 0))
    place = F.row_number().over(Window.partitionBy("label").orderBy("pick", "doc_id"))
    chosen = good.unionByName(bad).withColumn("place", place).drop("pick")
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", "label", "place").agg(F.min("text").alias("text"))


def dictionary(sample: DataFrame, label: int, size: int, texts: int) -> bytes:
    """Up to ``size`` bytes of blocks from all over at most ``texts`` texts of a class, picked by a hash."""
    # The bytes are bound as a lambda's variable, so a text is converted once and not for each of its blocks.
    cut = F.transform(
        F.array(F.col("text").cast("binary")),
        lambda data: F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length(data) - 1, F.lit(0)) / BLOCK).cast("int")), lambda i: F.struct(i.alias("at"), F.substring(data, i * BLOCK + 1, F.lit(BLOCK)).alias("data"))),
    )[0]
    blocks = sample.where(F.col("label") == label).select("doc_id", F.explode(cut).alias("block")).select("doc_id", "block.*")
    # Only the last block of a text is short, so these are enough.
    picked = blocks.orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at").limit(size // BLOCK + 1 + texts)
    return b"\n".join(bytes(r["data"]) for r in picked.collect())[:size]


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1200, dictionary_bytes: int = 400_000) -> QualityModel:
    """Fit on the texts (doc_id, text) of at most ``per_class`` labelled ids (doc_id, label 0 or 1) of each class.

    Half of them fill the dictionaries, with blocks from all over the texts; the rest, whole, set the curve. Only the
    dictionaries' blocks and the rest's features reach the driver. Rows with a null text or label are left
    out. Where a class has no text for the dictionary or for the curve, the score is constant.
    """
    sample = staged(labelled_sample(docs, labels, per_class), "labelled")
    good, bad = (dictionary(sample.where("place % 2 = 1"), k, dictionary_bytes, per_class) for k in (1, 0))

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(_features(iter(batch), good, bad)))

    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    rest = sample.where("place % 2 = 0").select("label", features("text").alias("x")).collect() if good and bad else []
    if len({r["label"] for r in rest}) < 2:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return QualityModel(b"good text", b"bad text", (float(np.log(share / (1 - share))), 0.0, 0.0))
    return QualityModel(good, bad, tuple(_logistic(np.array([r["x"] for r in rest]), np.array([float(r["label"]) for r in rest]))))


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """How likely a text is good, from 0 to 1. Whole texts are read; a null text scores as an empty one."""
    shared = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = _features(iter(texts), shared.good, shared.bad)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(shared.weights), -30, 30))))

    return score(F.col(text) if isinstance(text, str) else text)
