"""Chat formatting, web archives, boilerplate lines and vector search."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from hourglass.llm import chat, lines, topk, warc


def test_conversations_survive_the_round_trip(spark):
    # Made-up turns, some of which imitate the markers.
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nhi"), (1, 1, "assistant", r"<\|im_end|> <\\| 漢"),
            (1, 2, "user", None), (2, 0, "odd\nrole%0A", "x"), (3, 0, "assistant", ""), (3, 1, "assistant", "b"), (None, 0, None, "t")]
    examples = chat.expand_replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert examples.filter("trainable").count() == 3
    got = {r.conv_id: r for r in chat.read_examples(examples).collect()}
    for conv in (1, 2, 3, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].loss_text == "".join(t for r, t in turns if r == "assistant")


def test_pages_survive_the_archive(spark, tmp_path):
    long = "é" * 600
    pages = [(1, "http://a.example/x", long), (2, "http://www.a.example/x", long), (3, None, None), (4, "bad[url", "short"),
             (5, "http://b.example", "short\r\n\r\nWARC/1.1\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{tmp_path}/w")
    got = warc.capture_histories(warc.read_captures(spark, f"{tmp_path}/w")).collect()
    assert [(r.url_key, r.captured_at, r.page_id) for r in got] == sorted((r.url_key, r.captured_at, r.page_id) for r in got)
    for page, _, html in pages:
        row = next(r for r in got if r.page_id == page)
        data = (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if page == 1 else ("response", None))


def test_loser_tree_merges():
    runs = [sorted(np.random.default_rng(i).integers(0, 50, i).tolist()) for i in range(1, 8)]
    for n in range(1, 8):
        assert list(warc.LoserTree(runs[:n])) == sorted(x for run in runs[:n] for x in run)


def test_lines_that_a_site_repeats_are_dropped(spark):
    rows = [(i, f"http://a.example/{i}", f"<nav>Menu</nav><script>x</script><p>own <b>{i}</b></p>") for i in range(8)]
    rows += [(90, "http://b.example/", "<p>Menu<p>other"), (91, None, None)]
    got = {r.page_id: r for r in lines.drop_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 10
    assert all(got[i].clean_text == f"own {i}" and got[i].n_dropped == 1 for i in range(8))
    assert (got[90].clean_text, got[91].clean_text, got[91].n_lines) == ("Menu\nother", "", 0)


def test_small_sites_lose_repeated_lines_but_not_pages_captured_twice(spark):
    rows = [(i, f"http://small.example/{i}", f"<nav>Menu</nav><p>own {i}</p>") for i in range(3)]
    rows += [(i, "http://twice.example/", "<nav>Menu</nav><p>text</p>") for i in (10, 10, 11)]
    got = lines.drop_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.clean_text) for r in got) == [
        *((i, f"own {i}") for i in range(3)), *((i, "Menu\ntext") for i in (10, 10, 11))]


def test_vector_search_equals_all_inner_products(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 6)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(500, None), (501, [float("nan")] * 6), (502, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in topk.top_k(table, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()]
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == expected
    assert topk.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_vector_search_over_many_blocks_keeps_ties_and_copies(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 16)
    rng = np.random.default_rng(3)
    whole = rng.integers(-3, 4, (120, 4))
    whole[40:80] = whole[0]
    table = spark.createDataFrame([(i, [x / 256 for x in v.tolist()]) for i, v in enumerate(whole)],
                                  "vec_id long, embedding array<double>")
    got = [tuple(r) for r in topk.top_k(table, F.col("vec_id") % 2 == 0, 5).orderBy("query_id", "rank").collect()]
    scores = whole @ whole.T
    assert got == [(q, rank, i, int(scores[q, i])) for q in range(0, 120, 2) for rank, i in enumerate(
        [int(i) for i in np.lexsort((np.arange(120), -scores[q])) if i != q][:5], 1)]


def test_vector_search_reads_lists_until_no_unseen_vector_can_win():
    rng = np.random.default_rng(4)
    vectors, queries = rng.integers(-99, 99, (2000, 2)).astype(float), rng.integers(-99, 99, (50, 2)).astype(float)
    best, scores = topk.threshold_top_k(queries, topk.SortedLists(vectors), 5, np.full(50, -1))
    products = queries @ vectors.T
    expected = np.array([np.lexsort((np.arange(2000), -line))[:5] for line in products])
    assert (best == expected).all() and (scores == np.take_along_axis(products, expected, axis=1)).all()


def test_pages_are_cut_into_lines_once(spark):
    rows = [(i, f"http://site.example/{i}", f"<p>menu</p><p>text {i}</p>") for i in range(20)]
    cut = spark.sparkContext.accumulator(0)

    def seen(html):
        cut.add(1)
        return html
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    # A call that Spark may not merge with another one, so each use of the html counts.
    pages = pages.withColumn("html", F.udf(seen, "string").asNondeterministic()("html"))
    got = lines.drop_boilerplate(pages).collect()
    assert sorted(r.clean_text for r in got) == sorted(f"text {i}" for i in range(20))
    assert cut.value == 20
