"""Jobs without a fixed result: checked against brute force and on held-out data."""

import numpy as np
import pandas as pd
import pytest

import brute
from hourglass.plans import activity, maintenance
from hourglass.sources import as_tables


def test_open_session_predictions_beat_a_single_global_guess_on_held_out_sessions(spark, sf_dir):
    from pyspark.sql import functions as F
    t = as_tables(spark, sf_dir)
    closed = t.work_sessions.filter("end_at is not null and end_at >= start_at")
    held = closed.sample(fraction=0.1, seed=11).select("id", "start_at", "end_at").toPandas()
    ids = spark.createDataFrame(held[["id"]]).withColumn("_held", F.lit(True))
    # The held-out sessions look open; everything else that was open is left out.
    hidden = (t.work_sessions.join(ids, "id", "left")
              .withColumn("end_at", F.when(F.col("_held"), F.lit(None).cast("timestamp"))
                          .otherwise(F.col("end_at")))
              .filter(F.col("end_at").isNotNull() | F.col("_held").isNotNull()).drop("_held"))
    pred = activity.predict_open_session_end(spark, t.with_frames(work_sessions=hidden)).toPandas()
    pred = pred.set_index("session_id").loc[held["id"]]
    actual = (held["end_at"] - held["start_at"]).dt.total_seconds().to_numpy()
    model_error = np.median(np.abs(pred["typical_seconds"].to_numpy() - actual))
    train = closed.join(ids, "id", "left_anti").select(
        (F.unix_micros("end_at") - F.unix_micros("start_at")).alias("d")).toPandas()["d"] / 1e6
    baseline_error = np.median(np.abs(actual - train.mean()))
    assert model_error < baseline_error


def test_grant_lineage_follows_the_accepted_grants(spark, sf_dir):
    outcomes = brute.user_patches(sf_dir)
    reqs = brute.read(sf_dir, "user_requests")
    reqs = reqs[reqs["op"] == "patch"].sort_values(["ts", "seq"])
    users = brute.read(sf_dir, "users")
    role = dict(zip(users["id"], users["role"]))
    originals = {u for u, r in role.items() if r == "admin"}
    grants = {}
    for r in reqs.itertuples(index=False):
        accepted, _, target, _, _, new_role, _ = outcomes[r.seq]
        if not accepted:
            continue
        before = role[target]
        role[target] = new_role
        if new_role == "admin" and before != "admin":
            grants.setdefault(target, []).append((r.ts, r.seq, r.actor_id))
    expected = {}
    for user, gs in grants.items():
        ts, seq, by = gs[-1]
        depth, cur, at = 1, by, (ts, seq)
        while cur not in originals:
            earlier = [g for g in grants.get(cur, []) if (g[0], g[1]) < at]
            if not earlier:
                break
            at, cur, depth = (earlier[-1][0], earlier[-1][1]), earlier[-1][2], depth + 1
        expected[user] = (by, cur, depth)
    got = {r.user_id: (r.granted_by, r.root_id, r.depth)
           for r in maintenance.admin_grant_lineage(spark, sf_dir).collect()}
    assert got == expected
