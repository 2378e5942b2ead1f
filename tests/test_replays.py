"""Order-dependent jobs compared with plain-Python models that apply one request at a time."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

import brute
from hourglass.plans import maintenance, tokens

SOURCES = ["sf0.01", "odd"]


def _src(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _ts(v):
    if v is None or (isinstance(v, float) and v != v) or v is pd.NaT:
        return None
    t = pd.Timestamp(v)
    return t.tz_convert(None) if t.tzinfo else t


def reused_ids(source: str, folder: str, seed: int) -> str:
    """A made-up command log in which six users start and stop the same few session ids."""
    for name in ("users", "projects", "work_sessions"):
        pd.read_parquet(os.path.join(source, f"{name}.parquet")).head(6).to_parquet(os.path.join(folder, f"{name}.parquet"))
    users, projects, stored = (pd.read_parquet(os.path.join(folder, f"{name}.parquet"))["id"]
                               for name in ("users", "projects", "work_sessions"))
    draw, n = np.random.default_rng(seed), 400
    seconds = np.arange(n) * 60 + draw.integers(0, 3600, n)
    log = pd.DataFrame({
        "seq": np.arange(n) + 1, "ts": pd.Timestamp("2024-12-01", tz="UTC") + pd.to_timedelta(seconds, "s"),
        "op": draw.choice(["start", "stop"], n), "actor_id": draw.choice(users, n),
        "session_id": draw.choice([*stored, *range(900, 940)], n),
        "project_id": draw.choice([*projects, -1], n).astype(float), "note": "made up"})
    log["ts"] = log["ts"].astype("datetime64[us, UTC]")
    log.to_parquet(os.path.join(folder, "session_commands.parquet"))
    return folder


@pytest.mark.parametrize("sf", SOURCES)
def test_user_patches_match_model(spark, sf, scratch_dir):
    expected = brute.user_patches(_src(sf))
    got = {r.seq: (r.accepted, r.reason, r.user_id, r.name, r.email, r.role, r.is_active)
           for r in maintenance.patch_users(spark, _src(sf), scratch_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", SOURCES)
def test_tokens_match_model(spark, sf, scratch_dir):
    issues, redeems = brute.token_replay(_src(sf))
    got_i = {r.seq: (r.accepted, r.reason, r.user_id)
             for r in tokens.record_reset_tokens(spark, _src(sf), os.path.join(scratch_dir, "i")).collect()}
    got_r = {r.seq: (r.accepted, r.reason, r.user_id)
             for r in tokens.redeem_reset_tokens(spark, _src(sf), os.path.join(scratch_dir, "r")).collect()}
    assert got_i == issues
    assert got_r == redeems
