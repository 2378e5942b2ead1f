"""Near-duplicate groups and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.llm import neardup, repeats
from hourglass.llm.graph import components


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def exact_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_all_pairs(docs, made_up_docs):
    got = {tuple(r) for r in neardup.near_duplicates(docs).collect()}
    assert got == exact_groups(made_up_docs)


def test_one_document_of_each_group_stays(docs, made_up_docs):
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _, stays in exact_groups(made_up_docs) if stays}


def prose(rng, n):
    return " ".join(f"{rng.randrange(10**6):x}" for _ in range(n))


def template_pages(n):
    """``n`` pages that share most words but too few to be linked, and an edited copy of every tenth."""
    rng = random.Random(n)
    template = prose(rng, 240)
    pages = [f"{template} {prose(rng, 60)}" for _ in range(n)]
    return list(enumerate(pages + [page + " edited" for page in pages[::10]]))


def test_pages_of_one_template_are_told_apart(spark):
    rows = template_pages(200)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in neardup.near_duplicates(docs).collect()} == exact_groups(rows)


@pytest.mark.parametrize("n", [100, 200])
def test_only_pages_with_copies_are_compared_in_a_large_bucket(spark, n):
    docs = spark.createDataFrame(template_pages(n), "doc_id long, text string")
    sets = docs.mapInArrow(neardup._sets, "node long, shingles array<long>")
    bucket = sets.select(F.lit(1).alias("key"), "node", F.col("node").alias("component"))
    found = {r.node for r in neardup.comparable(bucket, sets).collect()}
    assert found == {i for copy in range(n // 10) for i in (10 * copy, n + copy)}


def test_texts_that_meet_in_many_buckets_are_looked_at_once(spark):
    members = [(key, node, min(node, 3)) for key in range(20) for node in range(9)]
    grouped = spark.createDataFrame(members, "key long, node long, component long")
    assert sorted(map(tuple, neardup.unsettled(grouped).collect())) == [(3, node, min(node, 3)) for node in range(9)]


def test_members_dealt_into_parts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(neardup, "PART_MEMBERS", 7)
    monkeypatch.setattr(neardup, "LEADER_ROUNDS", 0)
    rows = template_pages(100)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in neardup.near_duplicates(docs).collect()} == exact_groups(rows)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i + 1, i) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 3), (3, 5)]
    found = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(i, 10) for i in range(10, 61)} | {(i, 100) for i in range(100, 130)} | {(3, 3), (5, 3)}


def test_two_stage_sort_orders_all_suffixes():
    for n in (1, 2, 700):
        text = np.random.default_rng(n).integers(97, 100, n).astype(np.uint8)
        order = repeats.two_stage_sort(text).tolist()
        assert sorted(order) == list(range(n))
        parts = [text[i:i + 56].tobytes() for i in order]
        assert parts == sorted(parts)


def left_over(rows):
    """Each row's id, size, removed bytes and runs, and digest of the rest, from a scan of all strings."""
    smallest = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49 if i is not None else 0):
            smallest[data[at:at + 50]] = min(i, smallest.get(data[at:at + 50], i))
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49 if i is not None else 0):
            if smallest[data[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        left = bytes(b for b, x in zip(data, gone) if not x)
        yield i, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest()


def test_repeats_equal_a_scan_of_all_strings(docs, made_up_docs):
    assert {tuple(r) for r in repeats.remove_repeats(docs).drop("kept").collect()} == set(left_over(made_up_docs))


def test_repeats_with_repeated_missing_and_negative_ids(spark, made_up_docs):
    texts = [t for _, t in made_up_docs if t and len(t) > 300][:6]
    rows = [(5, texts[0]), (5, texts[0]), (5, texts[1] + texts[0][:120]), (-3, texts[1][20:200]), (None, texts[2]),
            (None, texts[0]), (None, None), (42, texts[2]), (42, None), (2**62, texts[2][7:] + texts[3]), (0, texts[3][:90])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).drop("kept")
    assert Counter(map(tuple, got.collect())) == Counter(left_over(rows))


def test_empty_tables(docs):
    none = docs.limit(0)
    assert neardup.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
