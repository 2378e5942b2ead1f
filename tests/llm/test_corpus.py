"""Languages, leaks, mixing and shards on made-up documents."""

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from hourglass.llm import decontaminate, language, mixing, shards
from hourglass.llm.queries import held_out


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).withColumn("held", held_out())
    found = language.identify(docs.filter("held"), docs.filter("not held"))
    right, low, high = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.95 and 0 <= low <= high <= 1


def test_text_without_letters_has_no_language(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "abc")], "doc_id long, text string")
    labelled = spark.createDataFrame([("abc abd abe", "x"), ("klm kln klo", "y"), (None, "z")], "text string, lang string")
    assert [r.lang_pred for r in language.identify(docs, labelled).orderBy("doc_id").collect()] == ["und", "und", "und", "x"]
    assert {r.lang_pred for r in language.identify(docs, labelled.limit(0)).collect()} == {"und"}


def test_edited_items_are_found_and_clean_documents_left(spark, docs, made_up_docs):
    rng = random.Random(3)
    items = [" ".join(rng.choice("qxyz") + str(rng.randrange(999)) for _ in range(n)) for n in (8, 15, 40, 150)]
    held = []
    for i, item in enumerate(items):
        words = item.split()
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "edit"
        held.append((1000 + i, f"{made_up_docs[i][1]} {' '.join(words).upper()}, {made_up_docs[i + 4][1]}"))
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(held, "doc_id long, text string"))
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(rows, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000 + i, i) for i in range(4)}
    assert {r.doc_id for r in decontaminate.drop_leaks(rows, benchmark).collect()} == {i for i, _ in made_up_docs}
    assert decontaminate.find_leaks(rows, benchmark.limit(0)).count() == 0


def test_sources_stay_within_a_block_of_their_target(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "a").when(
        F.col("id") % 10 < 9, "b").alias("source"))
    order = [r.source for r in mixing.mix(docs, {"a": 0.5, "b": 0.3, mixing.NO_SOURCE: 0.2}, 1).orderBy("mix_position").collect()]
    assert len(order) == 3000
    seen = Counter()
    for n, source in enumerate(order[:1400], 1):
        seen[source] += 1
        assert all(abs(seen[s] - n * w) < 1 for s, w in (("a", 0.5), ("b", 0.3), (None, 0.2)))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_long_mixtures_stay_within_a_block_of_uneven_weights(spark):
    weights = {"a": 0.4004, "b": 0.25, "c": 0.1996, "d": 0.137, "e": 0.013}
    sizes = spark.createDataFrame([(s, int(200_000 * w) + 2) for s, w in weights.items()], "source string, n long")
    docs = sizes.selectExpr("source", "explode(sequence(1, n)) AS doc_id")
    rows = mixing.mix(docs, weights, 1).select("source", "mix_position").toPandas().sort_values("mix_position")
    assert len(rows) == docs.count() and rows.mix_position.is_unique
    order = rows.source.to_numpy()[:199_000]
    for source, weight in weights.items():
        assert abs((order == source).cumsum() - weight * np.arange(1, len(order) + 1)).max() < 1


def test_learning_reads_any_part_of_a_text(spark):
    labelled = spark.createDataFrame([(f"{'a' * 5000}{i}{'b' * 5000}", "x") for i in range(40)], "text string, lang string")
    sample = language.labelled_samples(labelled, rows=40, chars=100)["x"]
    assert len(sample) == 40 * 101 - 1 and {"a", "b"} <= set(sample)


def test_shards_are_even_and_keep_equal_texts_together(docs, made_up_docs):
    rows = shards.with_shards(docs, 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(made_up_docs) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    homes = {}
    for r in rows:
        homes.setdefault(r.text, set()).add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 5
    assert shards.with_shards(docs.limit(0), 4).count() == 0


def test_large_and_small_groups_stay_together(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "common").otherwise(
        F.concat(F.lit("text "), (F.col("id") / 8).cast("int").cast("string"))).alias("text"))
    homes = {}
    for r in shards.with_shards(docs, 8).collect():
        homes.setdefault(r.text, set()).add(r.shard)
    assert len(homes.pop("common")) <= 4
    assert sum(len(h) > 1 for h in homes.values()) <= 7


def test_documents_follow_most_members_of_their_groups(spark):
    # Clusters of 20 documents, each in three of its cluster's six groups.
    rng = random.Random(5)
    links = [(n, n // 20 * 6 + g) for n in range(800) for g in rng.sample(range(6), 3)]
    label = {r.node: r.label for r in shards.gather_groups(spark.createDataFrame(links, "node long, group_id long"), 4).collect()}
    held, members = Counter((g, label[n]) for n, g in links), Counter(g for _, g in links)
    assert len(label) == 800
    assert sum(n * n for n in held.values()) > 0.75 * sum(n * n for n in members.values())
    assert max(Counter(label.values()).values()) < 300


def test_documents_that_share_a_long_passage_share_a_shard(spark):
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    passages = [words(150) for _ in range(40)]
    rows = [(i, f"{words(40)} {passages[i % 40]} {words(40)}") for i in range(200)]
    homes = {}
    for r in shards.with_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect():
        homes.setdefault(r.doc_id % 40, set()).add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 8


def test_each_shard_is_read_in_the_order_of_the_mixture(spark):
    docs = spark.range(3200).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"),
                                    F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    rows = corpus_pipeline.sharded(spark, corpus_pipeline.mixed(spark, docs, ""), "")
    assert rows.columns == [*docs.columns, "shard", "slot"]
    rows = rows.collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, n) for s in range(8) for n in range(400)]
    # The small source has a tenth of the rows and a quarter of the weight.
    assert 0.2 < sum(r.source == "small" for r in rows if r.slot < 100) / 800 < 0.3


def test_a_corpus_without_labels_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !?", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_short_items_and_scripts_without_spaces_are_found(spark):
    # Made-up texts; the second document holds the Chinese item with one character changed.
    docs = spark.createDataFrame([(1, "so: Seven times EIGHT, they said"), (2, "他说今天的天气很好我们一起去公园散步吧然后回家"),
                                  (3, "seven times"), (4, "eight times seven")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "seven times eight"), (2, "今天的天气真好我们一起去公园散步吧"), (3, "?")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 1, 0), (2, 2, 1)}
    assert decontaminate.find_leaks(docs, benchmark.filter("item_id = 1")).count() == 1


def test_the_pipeline_tells_languages_and_takes_any_other_column(spark, tmp_path):
    # Made-up rows: two invented languages, two missing labels, copies, a leak and odd texts.
    rng = random.Random(9)
    letters = {"aa": "abcdefg", "bb": "mnopqrs"}
    write = lambda lang: " ".join("".join(rng.choices(letters[lang], k=6)) for _ in range(60))
    rows = [(i, write(lang), lang, "x") for i in range(0, 80, 2) for lang in ["aa" if i % 4 else "bb"]]
    rows += [(101, write("aa"), None, "y"), (103, write("bb"), None, None), (105, rows[0][1], "bb", "x"), (105, rows[0][1], "bb", "x"),
             (107, None, "aa", "x"), (109, "12 !?", "aa", "x"), (111, write("aa") + " " + rows[1][1], "aa", "x"), (None, write("bb"), "bb", "x")]
    names = ["score", "lang_pred", "shard", "slot", "host", "mix_position", "mix_block", "_text", "_group", "label", "node"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", *[f"'own' AS {n}" for n in names])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, rows[1][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert set(result.columns) == set(docs.columns)
    got = {r.doc_id: r for r in result.collect()}
    assert set(got) == {i for i, *_ in rows} - {rows[1][0], 105, 107, 109, 111}
    assert (got[101].lang, got[103].lang) == ("aa", "bb")
    assert all(r[n] == "own" for r in got.values() for n in names if n not in ("shard", "slot"))
    assert sorted(r.shard for r in got.values()) == sorted(i * 8 // len(got) for i in range(len(got)))
