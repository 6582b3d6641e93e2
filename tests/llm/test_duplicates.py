"""The operators that find repeated text, against plain versions."""

import hashlib
import tracemalloc

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from dunwell.llm import byte_repeats, decontamination, hashing, line_dedup, near_duplicates, passages


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_passages(documents, corpus):
    found = passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, digest(r.text)) for r in found} == plain.repeated_passages(corpus)


def test_bytes(documents, corpus):
    found = byte_repeats.remove_repeated_bytes(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, digest(bytes(r.text))) for r in found} == plain.repeated_bytes(corpus)


def test_lines(documents, corpus):
    found = line_dedup.remove_repeated_lines(documents)
    assert found.columns == [*documents.columns, "n_lines", "n_removed"]
    rows = found.collect()
    assert {r.doc_id: r.text for r in rows} == plain.without_repeated_lines(corpus)
    assert all(r.key == r.doc_id and r.band == "kept" for r in rows)


def test_short_lines(spark):
    """Lines of few words go too where they repeat; lines without words stay."""
    rows = [(1, "All rights reserved\nfirst\n--\n"), (2, "all rights reserved.\nsecond\n--\n"), (3, "rights reserved\nFirst!\none two three four"), (4, "one two three four five\n--")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "second\n--\n", 3: "rights reserved\none two three four", 4: "--"}
    assert found == plain.without_repeated_lines(rows)


def test_lines_of_one_template(spark, documents, corpus, monkeypatch):
    """Groups too large for a task are compared in blocks of bounded size, with the same result."""
    monkeypatch.setattr(line_dedup, "BLOCK_WORDS", 600)
    monkeypatch.setattr(line_dedup, "REACH", 3)
    rng = np.random.default_rng(4)
    # Made-up notes of calls: one template with changing numbers, some of them changed in more places.
    notes = [f"call {i} to the holder of this account was made at noon and ended {rng.choice(['well', 'badly', 'soon after that with no further word'])}" for i in range(600)]
    rows = [*corpus, *((1000 + i, "\n".join(notes[i::100])) for i in range(100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == plain.without_repeated_lines(rows)

    texts, classes = line_dedup.repeats.keyed(docs), np.zeros(line_dedup.COUNTERS, np.uint64)
    blocks = line_dedup.group_blocks(texts, classes, 0.8, 1)
    lines = line_dedup.lines_in_blocks(texts.where("doc_id >= 1000"), classes, blocks, 0.8, 1)
    held = lines.groupBy("group", "block").agg(F.sum(F.length("words") / 8).alias("n")).agg(F.max("n")).first()[0]
    assert blocks.max() > 9 and 0 < held < 2 * 600


def test_lines_with_many_partners(documents, corpus, monkeypatch):
    """Lines that share a word with many others are compared one by one, in several buckets of words, with the same result."""
    monkeypatch.setattr(line_dedup, "MANY_PARTNERS", 2)
    monkeypatch.setattr(line_dedup, "BUCKET_WORDS", 5000)
    found = line_dedup.remove_repeated_lines(documents).collect()
    assert {r.doc_id: r.text for r in found} == plain.without_repeated_lines(corpus)


def test_prefix_words_are_sent_in_few_bytes():
    """What lines send to the groups of their words is the largest part of the shuffle."""
    rng, n = np.random.default_rng(5), 5000
    wide = {c: rng.integers(0, 2**63, n, np.uint64) for c in ("key", "low", "high", "whole", "doc_id")}
    small = {"word": 100_000, "before": 2**31, "line": 40, "size": 90, "place": 9}
    columns = {c: (wide[c] if c in wide else rng.integers(0, small[c], n)).astype(t) for c, t in line_dedup.POSTING.items()}
    first = columns["place"] == 0
    columns["whole"], columns["doc_id"] = columns["whole"] * first, columns["doc_id"] % 10**6 * first
    data = line_dedup.packed(list(columns.values()))
    assert len(data) < 38 * n
    for found, wanted in zip(line_dedup.unpacked(data, n, list(line_dedup.POSTING.values())), columns.values(), strict=True):
        assert found.dtype == wanted.dtype and (found == wanted).all()


def test_words_are_hashed_in_little_memory(monkeypatch):
    """A worker needs memory for the words of a slice of texts, not for a table of numbers for each of its bytes."""
    data = np.frombuffer(b"some words, and averyveryverylongone\n" * 40_000, np.uint8)
    offsets = np.array([0, 5, 5, 700_003, len(data)])
    tracemalloc.start()
    found, starts = hashing.words(data, offsets, hashing.FOLDED_WORDS)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 15 * len(data)
    for run in (1, 50, len(data)):
        monkeypatch.setattr(hashing, "RUN_BYTES", run)
        part = slice(0, 20_000 if run < 100 else len(data))
        again, _ = hashing.words(data[part], np.minimum(offsets, part.stop), hashing.FOLDED_WORDS)
        assert len(again) > 2000 and (again[:-1] == found[: len(again) - 1]).all()
    assert len(found) == starts[-1]


def test_near_duplicates(documents, corpus):
    found = near_duplicates.near_duplicate_classes(documents).collect()
    assert {r.doc_id: r.class_id for r in found} == plain.near_duplicate_classes(corpus)


def test_near_duplicates_in_a_large_group(spark):
    """Variants of one text of which only some are similar enough: no link may be lost, whichever member comes first."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(300):
        words = list(base)
        for at in rng.integers(0, 200, rng.integers(0, 9)):
            words[at] = f"x{rng.integers(1000)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == plain.near_duplicate_classes(rows)


def test_signatures_estimate_weighted_similarity():
    """Two multisets agree in a share of registers equal to their weighted Jaccard similarity."""
    count = np.array([1, 3, 8, 2, 5, 4, 1, 8, 2, 9])
    doc, value = np.repeat([0, 1], 5), np.tile(np.arange(1, 6, dtype=np.uint64), 2)
    a, b = near_duplicates.bag_minhash(doc, value, count, 2, 20_000)
    exact = np.minimum(count[:5], count[5:]).sum() / np.maximum(count[:5], count[5:]).sum()
    assert (a == b).mean() == pytest.approx(exact, abs=0.015)


def test_benchmark_items(spark, documents, corpus):
    long = corpus[-1][1].split()
    items = [(1, " ".join(long[9_000:9_030])), (2, " ".join(long[50:70]) + " another end"), (3, "words that occur nowhere else at all"), (4, None), (5, ""), (6, corpus[5][1]), (7, "one")]
    found = decontamination.contained_items(documents, spark.createDataFrame([*items, items[0]], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): pytest.approx(r.containment) for r in found} == plain.contained_items(corpus, items)
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})


def test_short_benchmark_items(spark):
    """Items shorter than a shingle are found inside longer documents."""
    docs = [(1, "they asked what is it and left without an answer"), (2, "What is it?"), (3, "it is what"), (4, "forty-two"), (5, "what is")]
    items = [(1, "what is it"), (2, "Left"), (3, "forty two"), (4, "is it and left"), (5, "asked what is it and left")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.contained_items(*frames).collect()}
    assert found == {(1, 1): 1, (2, 1): 1, (1, 2): 1, (4, 3): 1, (1, 4): 1, (1, 5): 1} == plain.contained_items(docs, items)


def test_benchmark_search_runs_no_python(spark, documents):
    items = spark.createDataFrame([(1, "some text to look for")], "item_id long, text string")
    plan = decontamination.contained_items(documents, items)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_tables_without_rows(spark, no_documents):
    for operator in (passages.remove_repeated_passages, byte_repeats.remove_repeated_bytes, line_dedup.remove_repeated_lines, near_duplicates.near_duplicate_classes):
        assert operator(no_documents).count() == 0
    assert decontamination.contained_items(no_documents, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_rows_without_an_id_and_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(None, text), (1, text), (1, text), (2, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in passages.remove_repeated_passages(docs).collect())
    assert removed == [(0, 0), (0, 0), (1, 40), (1, 40), (2, 40)]
    removed = sorted((r.doc_id or 0, r.n_removed > 0) for r in line_dedup.remove_repeated_lines(docs).collect())
    assert removed == [(0, False), (0, False), (1, True), (1, True), (2, True)]
    assert sorted((r.doc_id or 0, r.n_spans) for r in byte_repeats.remove_repeated_bytes(docs).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 1)]
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {None: None, 1: 1, 2: 1}


def test_repeated_rows_keep_one_text(spark):
    """A row that is there twice doesn't remove its own lines, neither in one slice of the table nor in several."""
    lines = ["the quick brown fox jumps over the lazy dog in an old park", "all rights reserved", "short", "the quick brown fox jumps over the lazy cat in an old park"]
    text = "\n".join(lines)
    rows = [(1, text)] * 3 + [(1, "another text of the same number"), (2, "nothing in common here"), (3, f"{lines[1]}\nnew words only"), (3, f"{lines[1]}\nnew words only")]
    for parts in (1, 7):
        found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
        assert sorted((r.doc_id, r.text) for r in found) == [(1, "another text of the same number"), *[(1, "\n".join(lines[:3]))] * 3, (2, "nothing in common here"), *[(3, "new words only")] * 2]
