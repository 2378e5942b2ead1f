"""Operators checked against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourglass.functions import columns as C
from hourglass.operators.intervals import merge_intervals, overlapping_pairs
from hourglass.operators.quantiles import exact_quantiles
from hourglass.operators import versions
from hourglass.operators.scan import global_position, prefix_max, prefix_sums
from hourglass.plans import activity
from hourglass.sources import Tables, schemas


def test_prefix_sums_cross_partitions_with_a_hot_key(spark):
    rng = random.Random(7)
    # Key 0 holds a third of the rows.
    rows = [(0 if i % 3 == 0 else rng.randint(1, 50), i, rng.randint(-5, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, i long, v long").repartition(13)
    got = prefix_sums(df, [F.col("k"), F.col("i")], {"s": "v"}).toPandas().sort_values(["k", "i"])
    pdf = pd.DataFrame(rows, columns=["k", "i", "v"]).sort_values(["k", "i"])
    assert got["s"].tolist() == pdf["v"].cumsum().tolist()
    pos = global_position(df, [F.col("k"), F.col("i")]).toPandas().sort_values(["k", "i"])
    assert pos["position"].tolist() == list(range(1, 3001))
    mx = prefix_max(df, [F.col("i")], "v", "m", inclusive=False).toPandas().sort_values("i")
    expected = pd.DataFrame(rows, columns=["k", "i", "v"]).sort_values("i")["v"].cummax().shift(1)
    assert mx["m"].tolist()[1:] == expected.tolist()[1:]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = np.concatenate([np.zeros(2000, dtype=int), rng.integers(1, 20, 1000)])
    values = rng.normal(0, 100, groups.size)
    df = spark.createDataFrame(pd.DataFrame({"g": groups, "v": values})).repartition(7)
    got = exact_quantiles(df, "g", "v", {"p50": 0.5, "p90": 0.9}).toPandas().set_index("g")
    for g, part in pd.DataFrame({"g": groups, "v": values}).groupby("g"):
        assert got.loc[g, "p50"] == pytest.approx(np.percentile(part["v"], 50))
        assert got.loc[g, "p90"] == pytest.approx(np.percentile(part["v"], 90))


def _random_intervals(seed, users=5, n=300):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        start = base + dt.timedelta(minutes=rng.randint(0, 2000))
        length = rng.choice([0, 5, 30, 60, 120, 600])
        rows.append((i, rng.randint(1, users), start, start + dt.timedelta(minutes=length)))
    # Touching and identical intervals.
    rows.append((n, 1, base, base + dt.timedelta(minutes=10)))
    rows.append((n + 1, 1, base + dt.timedelta(minutes=10), base + dt.timedelta(minutes=20)))
    rows.append((n + 2, 1, base + dt.timedelta(minutes=10), base + dt.timedelta(minutes=20)))
    return [r for r in rows if r[3] > r[2]]


def test_merge_intervals_matches_brute_force(spark):
    rows = _random_intervals(1)
    df = spark.createDataFrame(rows, "id long, user_id long, start_at timestamp, end timestamp")
    got = sorted(tuple(r) for r in merge_intervals(df, "user_id", "start_at", "end", "id").collect())
    expected = []
    for u in sorted({r[1] for r in rows}):
        spans = sorted((r[2], r[3]) for r in rows if r[1] == u)
        cur_s, cur_e, n = spans[0][0], spans[0][1], 1
        for s, e in spans[1:]:
            if s <= cur_e:
                cur_e, n = max(cur_e, e), n + 1
            else:
                expected.append((u, cur_s, cur_e, n))
                cur_s, cur_e, n = s, e, 1
        expected.append((u, cur_s, cur_e, n))
    assert got == sorted(expected)


def test_overlapping_pairs_match_brute_force(spark):
    rows = _random_intervals(2)
    df = spark.createDataFrame(rows, "id long, user_id long, start_at timestamp, end timestamp")
    got = sorted(tuple(r) for r in overlapping_pairs(df, "user_id", "start_at", "end", "id").collect())
    expected = []
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0] and a[2] < b[3] and b[2] < a[3]:
                overlap = min(a[3], b[3]) - max(a[2], b[2])
                expected.append((a[1], a[0], b[0], overlap // dt.timedelta(microseconds=1)))
    assert got == sorted(expected)


def _sessions_source(spark, rows):
    return Tables(spark, frames={"work_sessions": spark.createDataFrame(rows, schemas.WORK_SESSIONS)})


def test_collaboration_components_match_union_find(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2024, 3, 1)
    rows = [(i, rng.randint(1, 40), rng.choice([None, rng.randint(1, 12) * 3]), t0, t0, None, None)
            for i in range(150)]
    got = {r.user_id: (r.component_id, r.component_size)
           for r in activity.collaboration_components(spark, _sessions_source(spark, rows)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_project = {}
    for _, u, p, *_ in rows:
        find(u)
        if p is not None:
            by_project.setdefault(p, []).append(u)
    for members in by_project.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for u in parent:
        comps.setdefault(find(u), []).append(u)
    expected = {u: (min(c), len(c)) for c in comps.values() for u in c}
    assert got == expected


def test_sketch_estimates_stay_within_their_bounds(spark, sf_dir):
    ws = pd.read_parquet(os.path.join(sf_dir, "work_sessions.parquet"))
    ws["day"] = ws["start_at"].dt.tz_convert("UTC").dt.date
    exact = ws.groupby("day")["user_id"].nunique()
    got = activity.approx_daily_active_users(spark, sf_dir).toPandas().set_index("day")
    assert ((got["users_estimate"] - exact).abs() <= 0.02 * exact).all()
    per = ws.groupby([ws["project_id"].fillna(-1), "day"])["user_id"].nunique()
    est = activity.approx_distinct_users_per_project_day(spark, sf_dir).toPandas()
    est = est.set_index([est["project_id"].fillna(-1), "day"])["users_estimate"]
    small = per <= 20
    assert (est[small.index[small]] == per[small]).all()
    assert ((est - per).abs() <= 0.05 * per).all()


def test_approximate_quantiles_have_bounded_rank_error(spark, sf_dir):
    ws = pd.read_parquet(os.path.join(sf_dir, "work_sessions.parquet")).dropna(subset=["end_at", "project_id"])
    d = (ws["end_at"] - ws["start_at"]).dt.total_seconds()
    got = activity.approx_duration_quantiles(spark, sf_dir).toPandas().set_index("project_id")
    for pid, vals in d.groupby(ws["project_id"]):
        n = len(vals)
        for p, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            v = got.loc[pid, col]
            assert (vals <= v).sum() >= (p - 0.01) * n
            assert (vals < v).sum() <= (p + 0.01) * n


def test_forecast_is_the_weighted_mean_of_the_weekly_history(spark):
    t0 = dt.datetime(2024, 1, 1)  # a Monday
    rows = [(1, 1, 7, t0 + dt.timedelta(weeks=w), t0 + dt.timedelta(weeks=w, hours=h), None, None)
            for w, h in ((0, 2), (1, 4), (3, 8))]
    rows = [(i,) + r[1:] for i, r in enumerate(rows)]
    got = activity.forecast_project_hours(spark, _sessions_source(spark, rows).with_frames(
        projects=spark.createDataFrame([(7, "P", 1, None)], schemas.PROJECTS)),
        as_of=t0 + dt.timedelta(weeks=4, days=2)).first()
    hours = [2, 4, 0, 8]  # weeks 0..3, the forecast is for week 4
    weights = [0.5 ** (3 - w) for w in range(4)]
    assert got.forecast_hours == pytest.approx(sum(h * w for h, w in zip(hours, weights)) / sum(weights))
    assert (got.history_weeks, got.last_week_hours, got.mean_4w_hours) == (4, 8.0, 3.5)


@pytest.mark.parametrize("term, pattern", [
    ("ab", "ab%"), ("a%b", "a%b%"), ("a\\%", "a\\%%"), ("a\\b", "ab%"), ("a\\", "a\\\\%"),
])
def test_search_terms_become_prefix_patterns(term, pattern):
    assert C.like_prefix(term) == pattern


def test_scans_keep_every_row_when_range_bounds_are_sampled_poorly(spark):
    """Bounds sampled from one row per partition differ from sort to sort; no row may go missing."""
    name = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(name, "1")
    try:
        rows = spark.range(0, 30_000, numPartitions=13).select(
            F.xxhash64("id").alias("k"), F.lit(1).cast("long").alias("one"),
            F.repeat(F.col("id").cast("string"), 40).alias("wide"))
        numbered = global_position(rows, [F.col("k")], "p", total="n")
        got = numbered.agg(F.count("p"), F.countDistinct("p"), F.min("p"), F.max("p"), F.max("n")).first()
        assert tuple(got) == (30_000, 30_000, 1, 30_000, 30_000)
        later = numbered.select("k", (F.col("p") - 1).alias("p")).join(
            numbered.select(F.col("k").alias("before"), "p"), "p")
        assert later.filter(F.col("k") <= F.col("before")).count() == 0
        assert later.count() == 29_999
    finally:
        spark.conf.unset(name)


def test_only_reads_of_written_keys_are_put_in_order(spark, monkeypatch):
    # Made-up keys: of 50 stored ones only k1 is written later, and "new" has no stored value.
    in_order = []
    scan = versions.prefix_max
    monkeypatch.setattr(versions, "prefix_max", lambda rows, *rest: in_order.append(rows.count()) or scan(rows, *rest))
    keys = [f"k{i}" for i in range(50)] + ["new", "missing", None]
    reads = spark.createDataFrame([(k, at, f"{k} {at}") for k in keys for at in (1, 3, 5)], "key string, at int, note string")
    stored = spark.createDataFrame([(f"k{i}", f"v{i}") for i in range(50)], "key string, value string")
    writes = spark.createDataFrame([("k1", 2, None), ("k1", 4, "w"), ("new", 2, "n")], "key string, at int, value string")
    got = {(r.key, r.at): (r.note, r.value) for r in versions.read_state(reads, stored, writes).collect()}
    start = {f"k{i}": f"v{i}" for i in range(50)}
    expected = {(k, at): (f"{k} {at}", start.get(k)) for k in keys for at in (1, 3, 5)}
    expected |= {("k1", 3): ("k1 3", None), ("k1", 5): ("k1 5", "w"), ("new", 3): ("new 3", "n"), ("new", 5): ("new 5", "n")}
    assert got == expected
    assert in_order == [6 + 3]
