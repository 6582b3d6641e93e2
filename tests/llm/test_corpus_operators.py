"""Web archives, sharding, packing, vector search and text quality: round trips, laws and held-out accuracy."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunwell.llm import jobs, packing, quality, sharding, vector_search, warc
from dunwell.session import work_folder


def test_archive_round_trip(spark):
    page = "<p>café</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n" * 40
    pages = [(1, "http://a.example/x y", page), (2, "http://b.example/", page), (3, None, page), (4, "http://c.example/", "short"), (5, "http://d.example/", "short"), (6, "u", None), (7, "u", ""), (8, "u", "WARC/1.")]
    folder = work_folder(spark, "warc")
    warc.write_archive(spark.createDataFrame([(*p, 0) for p in pages], "id long, url string, payload string, headers int").repartition(3), folder)
    found = {int(r.capture_id.split(":")[2]): r for r in warc.captures(warc.read_records(spark, folder)).collect()}
    assert set(found) == {p[0] for p in pages}
    for id, _, payload in pages:
        r = found[id]
        if id in (1, 2):
            assert r.response.record_type == "revisit" and ":3:" in r.response.headers["warc-refers-to"]
        else:
            assert r.response.record_type == "response" and bytes(r.response.payload) == (payload or "").encode()
        assert r.request.record_id == f"<urn:capture:{id}:request>" and f"capture-id: {id}\r\n".encode() in bytes(r.metadata.payload)


def test_archive_without_pages(spark):
    folder = work_folder(spark, "warc")
    warc.write_archive(spark.createDataFrame([], "id long, url string, payload string"), folder)
    assert warc.captures(warc.read_records(spark, folder)).count() == 0


def test_shards(spark):
    rows = spark.range(5000).select(F.when(F.col("id") > 20, F.col("id") % 4000).alias("id"), F.lit("x").alias("slot"), F.lit(1).alias("_n"))
    found = sharding.assign_shards(rows, "id", 24).collect()
    assert len(found) == 5000
    slots, shard_of = defaultdict(list), {}
    for r in found:
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(r.id, r.shard) == r.shard
        assert r.grown_shard in (r.shard, 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = len({r.id for r in found if r.grown_shard == 24})
    assert moved == pytest.approx(4000 / 25, rel=0.35)
    assert sharding.assign_shards(rows.where("false"), "id", 24).count() == 0


def test_packing(documents, corpus):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.pack(packing.tokenized_pieces(documents, path, 2048, 1, with_ids=True), 2048).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        texts[p.doc_id].append((p.start, p.ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in corpus:
        parts = sorted(texts[doc_id])
        assert [i for _, ids, _ in parts for i in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [s for s, _, _ in parts] == list(range(0, parts[0][2], 2048))
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= sum(p.length for p in pieces) / 2048 + 2


def test_words_are_encoded_once(monkeypatch):
    """A worker still knows the words of a large vocabulary when it meets them again."""
    vocabulary = packing.Vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    # Made-up words, more than the texts of one slice hold.
    texts = [" ".join(f"w{i}" for i in range(start, start + 100_000)).encode() for start in range(0, 400_000, 100_000)]
    slices = [(np.frombuffer(text, np.uint8), np.array([0, len(text)])) for text in texts]
    first = [vocabulary.encode(*part)[0].tolist() for part in slices]
    monkeypatch.setattr(packing, "word_ids", None)
    assert [vocabulary.encode(*part)[0].tolist() for part in slices] == first
    assert first[1] == vocabulary.model.encode(texts[1].decode(), add_special_tokens=False).ids


def test_packing_leaves_little_room():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(np.r_[rng.integers(1, 2049, 3000), rng.integers(1, 300, 5000)], return_counts=True)
    packs = packing.pack_histogram(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 2048)
    placed = defaultdict(int)
    for pattern, count in packs:
        assert sum(length * each for length, each in pattern) <= 2048
        for length, each in pattern:
            placed[length] += each * count
    assert placed == dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    assert (lengths * counts).sum() / (2048 * sum(n for _, n in packs)) > 0.99


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 32))
    x = centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 32)) * 0.4
    x[100:130] = x[100]
    odd = [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [None] * 32), (3004, [1.0] * 5), (3005, [float("inf")] * 32)]
    rows = [*enumerate(x.tolist()), *odd]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = defaultdict(list)
    for r in vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        assert len(found[q]) == 10 and found[q] == sorted(found[q])
        assert [s for s, _ in found[q]] == pytest.approx([distance[i] for _, i in found[q]])
        hits += len({i for _, i in found[q]} & set(best.tolist()))
    assert set(found) == set(range(0, 3000, 100)) and hits >= 0.9 * 300
    assert vector_search.nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_quality_on_held_out_documents(spark, data_root):
    root = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = jobs.text_quality(spark, root)
    assert scored.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    right = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"))
    assert all(r.right >= 0.85 for r in right.collect())


def test_quality_learns_from_whole_texts(spark):
    """Made-up texts whose bad part starts late: it must be known as bad all the same."""
    rng = np.random.default_rng(6)
    clean, junk = ([f"{kind}{i}" for i in range(300)] for kind in ("plain", "win"))
    rows = [(i, " ".join([*rng.choice(clean, 500), *rng.choice(clean if i % 2 else junk, 1500)]), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(docs, docs.select("doc_id", "label"), dictionary_bytes=50_000)
    assert model.bad.count(b"win") > model.bad.count(b"plain") and b"win" not in model.good
    assert max(len(model.good), len(model.bad)) <= 50_000


def test_quality_of_odd_texts_and_without_labels(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (1, 1)], "doc_id long, label int")
    scores = [r.score for r in documents.select(quality.quality_score("text", quality.fit_quality(documents, labels)).alias("score")).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    scores = [r.score for r in documents.select(quality.quality_score("text", quality.fit_quality(documents, labels)).alias("score")).collect()]
    assert all(0 <= s <= 1 for s in scores)


def test_repeated_vectors_fill_one_rank(spark):
    rows = [(i, [float(i), 1.0]) for i in range(40)] * 2 + [(100, [1.0] * 3), (None, [1.0, 1.0]), (101, [0.0, 0.0]), (102, None)]
    vectors = spark.createDataFrame([(i, v, "x", True) for i, v in rows], "vec_id long, embedding array<double>, segment string, asks boolean").repartition(5)
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id = 3"), k=4).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 2, 1), (2, 4, 1), (3, 1, 2), (4, 5, 2)]


def test_recall_on_embeddings(spark, data_root):
    """Against brute force, over every query of the given table."""
    root = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = {(r.query_id, r.vec_id) for r in jobs.nearest_vectors(spark, root).collect()}
    hits = []
    for q in np.flatnonzero(ids % 100 == 0):
        distance = np.where(ids == ids[q], np.inf, ((vectors - vectors[q]) ** 2).sum(1))
        hits += [(ids[q], i) in found for i in ids[np.lexsort((ids, distance))[:10]]]
    assert np.mean(hits) > 0.94
