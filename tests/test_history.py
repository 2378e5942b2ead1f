"""Integrity, ledger, history and timesheet jobs against brute force over the stored tables and made-up rows."""

import datetime as dt
import glob
import hashlib
import json
import os
from collections import defaultdict

import pandas as pd
import pytest

import brute
from hourglass.plans import history, maintenance, tokens
from hourglass.plans.common import DEFAULT_AS_OF
from hourglass.sources import as_tables
from oracle import data_dir

SOURCES = ["sf0.01", "odd"]


def read(spark, folder, table):
    return spark.read.parquet(*glob.glob(os.path.join(folder, table, "snapshot-*")))


def written(spark, source, folder, *names):
    return as_tables(spark, source).with_frames(**{name: read(spark, folder, name) for name in names})


@pytest.mark.parametrize("folder", SOURCES)
def test_rebuilt_ledger_marks_tokens_presented_in_time(spark, scratch_dir, folder):
    source = data_dir(folder)
    log = brute.read(source, "token_requests")
    issues, _ = brute.token_replay(source)
    presented = defaultdict(list)
    for r in log[log["op"] == "redeem"].itertuples():
        presented[hashlib.sha256(r.token.encode()).digest()].append(r.ts)
    life = pd.Timedelta(minutes=10)
    entries = [(r.user_id, bytes(r.token_hash), r.expires_at, bool(r.is_used)) for r in brute.read(source, "reset_tokens").itertuples()]
    entries += [(issues[r.seq][2], hashlib.sha256(r.token.encode()).digest(), r.ts + life, False)
                for r in log[log["op"] == "issue"].itertuples() if issues[r.seq][0]]
    expected = sorted((u, h, e.to_pydatetime(), used or any(e - life <= x < e for x in presented[h])) for u, h, e, used in entries)
    rows = tokens.rebuild_reset_tokens(spark, source, out_dir=scratch_dir)
    got = rows.toPandas()
    naive = lambda x: x.tz_localize(None).to_pydatetime()
    assert sorted((r.user_id, bytes(r.token_hash), naive(r.expires_at), r.is_used) for r in got.itertuples()) == \
        [(u, h, naive(pd.Timestamp(e)), used) for u, h, e, used in expected]
    assert got["id"].is_unique
    again = written(spark, source, scratch_dir, "reset_tokens")
    assert again.reset_tokens.schema.simpleString() == as_tables(spark, source).reset_tokens.schema.simpleString()
    assert tokens.redeem_reset_tokens(spark, again).count() == (log["op"] == "redeem").sum()


def micros(delta):
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def whole_seconds(us):
    return abs(us) // 1_000_000 * (1 if us >= 0 else -1)


@pytest.mark.parametrize("folder", SOURCES)
def test_status_history_splits_sessions_at_each_change(spark, folder):
    t = as_tables(spark, data_dir(folder))
    accepted = maintenance.patch_projects(spark, t).filter("accepted").select("seq")
    log = t.project_requests.join(accepted, "seq").filter("status_id is not null").orderBy("ts", "seq").collect()
    low, high = dt.datetime(1, 1, 1), dt.datetime(9999, 1, 1)
    changes = {p.id: {low: p.status_id} for p in t.projects.collect()}
    for r in log:
        changes[r.project_id][r.ts] = r.status_id
    sessions = defaultdict(list)
    for s in t.work_sessions.collect():
        sessions[s.project_id].append((s.start_at, s.end_at or DEFAULT_AS_OF))
    names, expected = {s.id: s.name for s in t.statuses.collect()}, set()
    for project, statuses in changes.items():
        steps = []
        for at in sorted(statuses):
            if not steps or steps[-1][1] != statuses[at]:
                steps.append((at, statuses[at]))
        for (a, status), (b, _) in zip(steps, steps[1:] + [(high, None)]):
            parts = [min(e, b) - max(s, a) for s, e in sessions[project] if max(s, a) < min(e, b)]
            expected.add((project, status, names.get(status), None if a == low else a, None if b == high else b,
                          len(parts), sum(map(micros, parts)) // 1_000_000))
    assert {tuple(r) for r in history.project_status_history(spark, t).collect()} == expected
    assert folder == "odd" or len(expected) > len(changes)


@pytest.mark.parametrize("folder", SOURCES)
def test_restated_weeks_equal_a_recount(spark, folder):
    t = as_tables(spark, data_dir(folder))
    weeks = defaultdict(list)
    for s in t.work_sessions.filter("end_at is not null").collect():
        monday = s.start_at.date() - dt.timedelta(days=s.start_at.weekday())
        over = dt.datetime.combine(monday, dt.time()) + dt.timedelta(days=7)
        weeks[s.user_id, monday].append((micros(s.end_at - s.start_at), s.created_at if s.created_at and s.created_at >= over else None))
    expected = {(*key, len(rows), len(late), whole_seconds(sum(us for us, c in rows if not c)), whole_seconds(sum(us for us, _ in rows)), max(late))
                for key, rows in weeks.items() if (late := [c for _, c in rows if c])}
    assert {tuple(r) for r in history.restated_weeks(spark, t).collect()} == expected


def test_timesheets_read_back_equal_a_recount(spark, sf_dir, scratch_dir):
    t = as_tables(spark, sf_dir)
    users, projects = {u.id: u for u in t.users.collect()}, {p.id: p.name for p in t.projects.collect()}
    total = lambda rows: (len(rows), text(whole_seconds(sum(micros((s.end_at or DEFAULT_AS_OF) - s.start_at) for s in rows))))

    def text(seconds):
        sign, s = (-1 if seconds < 0 else 1), abs(seconds)
        return "%d days, %02d:%02d:%02d" % tuple(sign * x for x in (s // 86400, s % 86400 // 3600, s % 3600 // 60, s % 60))

    weeks = defaultdict(lambda: defaultdict(list))
    for s in t.work_sessions.orderBy("start_at", "id").collect():
        if s.user_id in users:
            day = s.start_at.date()
            weeks[s.user_id, day - dt.timedelta(days=day.weekday())][day].append(s)
    expected = {}
    for (user, week), days in weeks.items():
        sheet = []
        for day, rows in sorted(days.items()):
            known = sorted({s.project_id for s in rows} & projects.keys())
            own = {p: [s for s in rows if s.project_id == p] for p in known}
            sheet.append({"day": str(day), **dict(zip(("total_sessions", "total_durations"), total(rows))), "projects": [
                {"project_id": p, "project_name": projects[p], **dict(zip(("total_sessions", "total_durations"), total(own[p]))),
                 "notes": [s.note for s in own[p] if s.note is not None and brute.strip_ws(s.note)]} for p in known]})
        n, duration = total([s for rows in days.values() for s in rows])
        expected[user, str(week)] = {"user_id": user, "user_name": users[user].name, "user_email": users[user].email, "week_start": str(week),
                                     "total_sessions": n, "total_durations": duration, "days": sheet}
    result = history.user_timesheet_export(spark, t, out_dir=scratch_dir)
    assert result.count() == len(expected)
    lines = [json.loads(r.value) for r in spark.read.text(os.path.join(scratch_dir, "timesheets"), lineSep="\n").collect()]
    assert {(x["user_id"], x["week_start"]): x for x in lines} == expected
