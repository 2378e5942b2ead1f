"""Rows built for these tests: invented words, with copies, edits and odd cases."""

import random

import pytest

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnoprstuvw", k=3 + i % 6)) for i in range(900)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def made_up_docs():
    rng = random.Random(7)
    texts = [prose(rng, rng.choice([3, 40, 120, 300])) for _ in range(60)]
    for i in range(20):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts += [texts[i], " ".join(words), texts[i + 20] + " " + texts[i][:200]]
    texts += [None, "", " \n\t", "ÀÉ Öß 漢字", "one", "ONE", prose(rng, 30_000)]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, made_up_docs):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in made_up_docs]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string").repartition(5)
