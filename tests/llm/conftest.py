import random

import pytest


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") + rng.choice("bdklmnrst") + rng.choice("aeiouy") for _ in range(n))


@pytest.fixture(scope="session")
def corpus():
    """(doc_id, text) rows made up for the tests: copies, near copies, shared passages and lines, and odd texts."""
    rng = random.Random(5)
    passage, line = sentence(rng, 60), sentence(rng, 14)
    texts = ["\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 8))) for _ in range(40)]
    near = sentence(rng, 150).split()
    for k in range(12):
        words = list(near)
        for _ in range(k % 5):
            words[rng.randrange(150)] = "changed"
        texts.append(" ".join(words))
    texts += [f"{sentence(rng, 20)}\n{passage} {sentence(rng, 9)}" for _ in range(5)]
    texts += [f"{sentence(rng, 8)}\n{line}\n{line} more\n{sentence(rng, 8)}" for _ in range(5)]
    texts += [texts[3], texts[3], f"{passage} {passage}", "ab " * 400, "é" * 300, "　wide\x1cblank " * 30, "", " \n\t", "one", None, sentence(rng, 30_000)]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus with columns whose names the operators use themselves."""
    rows = [(i, t, i, "kept", 7) for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, key long, band string, n_words int").repartition(5).persist()


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
