"""Tokens, periodic runs and phrases against other libraries and brute force, on made-up texts."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from hourglass.llm import bpe, periods, phrases

SIGNS = ["a", "aa", "b", "the", "ing", "  ", " ", "\n", "'s", "é", "漢", "-", "==", "1", "er", "T", "\t", "\x1c", "\x85", "'"]


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def ranks(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param + ".tiktoken"), "rb") as file:
        return file.read()


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark, ranks, made_up_docs):
    rng = random.Random(5)
    texts = [t for _, t in made_up_docs] + ["".join(rng.choices(SIGNS, k=rng.randrange(60))) for _ in range(2000)]
    texts += ["-" * 5000, "ab" * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    decoded = bpe.decode(bpe.encode(rows.selectExpr("*", "1 AS token_ids", "2 AS decoded"), ranks), ranks)
    assert decoded.columns == ["doc_id", "token_ids", "decoded"]
    other = tiktoken.Encoding("plain", pat_str=bpe.SPLIT.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s"),
                              mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    got = decoded.collect()
    assert len(got) == len(texts) + 1
    for row in got:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.encode(rows.limit(0), ranks).count() == 0


def test_edited_bytes_have_the_tokens_of_a_new_encoding(ranks):
    rng, vocabulary = random.Random(2), bpe.Vocabulary(bpe.read_ranks(ranks))
    for _ in range(500):
        data = bytes(rng.choices(b"aabcdeinst ", k=rng.randrange(400)))
        start = rng.randrange(len(data) + 1)
        stop = min(len(data), start + rng.randrange(5))
        new = bytes(rng.choices(b"aeinst", k=rng.randrange(5)))
        edited = bpe.EncodedBytes(vocabulary, data)
        edited.replace(start, stop, new)
        edited.append(b"ing")
        fresh = bpe.EncodedBytes(vocabulary, data[:start] + new + data[stop:] + b"ing")
        assert (edited.last, edited.ids()) == (fresh.last, fresh.ids())


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(8)):
        words += rng.choices("abc", k=rng.randrange(20))
        part = rng.choices("abcd", k=rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33]))
        words += (part * 40)[:rng.randrange(150)]
    return words


@pytest.mark.parametrize("appended", [1, 13, periods.APPENDED_WORDS])
def test_runs_equal_brute_force_however_words_are_appended(monkeypatch, appended):
    monkeypatch.setattr(periods, "APPENDED_WORDS", appended)
    rng = random.Random(appended)
    for _ in range(60):
        texts = [repetitive(rng) for _ in range(4)]
        words, offsets = periods._words(pa.array([" ".join(t) for t in texts]))
        expected = [(offsets[i] + s, n, p) for i, t in enumerate(texts) for s, n, p in runs_of(t)]
        assert periods._runs_of_texts(words, offsets) == expected


def test_collapsed_texts_keep_the_first_period_of_each_run(spark):
    texts = [None, "", " \n", "x " + "a b\t" * 15 + " y", "one", "z " * 100_000, "x " + "a b\t" * 15 + " y"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' AS runs")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periods.find_runs(rows).collect()}
    line = ([(1, 30, 2)], "x a b y")
    assert got == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: line, 4: ([], "one"), 5: ([(0, 100_000, 1)], "z"), 6: line}
    best = {r.doc_id: r for r in periods.run_digests(rows).collect()}
    assert (best[3].n_runs, best[3].start, best[3].exponent_milli) == (1, 1, 15_000)
    assert best[0].n_runs == 0 and best[0].period is None and best[0].runs_sha256 == best[4].runs_sha256
    assert periods.find_runs(rows.limit(0)).count() == 0


def collocations_of(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(zip(*[words[i:] for i in range(size)]))
    out = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if (q := p[i:j]) != p and a >= count[q]}
        scored = []
        for p in frequent.keys() - inner:
            a = frequent[p]
            score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:best])}
    return out


@pytest.mark.parametrize("part_rows", [5, phrases.PART_ROWS])
def test_collocations_equal_brute_force_however_suffixes_are_parted(spark, monkeypatch, part_rows):
    monkeypatch.setattr(phrases, "PART_ROWS", part_rows)
    rng = random.Random(part_rows)
    rows = [(" ".join(rng.choices(["The", "of", "New", "york", "Élan", "é.", "a,b", "x\n", "\t"], [9, 5, 3, 3, 1, 1, 1, 1, 1], k=rng.randrange(90))),
             rng.choice(["en", "fr", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("...", "de"), ("to be " * 3000, "en"), rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, score int").repartition(3)
    got = [tuple(r) for r in phrases.collocations(docs, 20, 40).collect()]
    assert len(got) == len(set(got)) and set(got) == collocations_of(rows, 20, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0
