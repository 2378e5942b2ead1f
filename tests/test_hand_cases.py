"""Small worked cases, one per rule: day ranges, rounding, search, paging, replays, tokens, writes.

All names, addresses and tokens below are made up for the tests.
"""

import datetime as dt

import pytest

from hourglass.plans import  listings, maintenance, quality, tokens
from hourglass.plans.common import Viewer
from hourglass.sources import Tables, schemas

AS_OF = dt.datetime(2024, 1, 3, 12, 0, 0)
ADMIN = Viewer(1, "admin")


def T(*a):
    return dt.datetime(*a)


@pytest.fixture(scope="module")
def base(spark):
    users = spark.createDataFrame([
        (1, "Ada", "ada@example.com", True, "admin", None, None, False, None, 0),
        (2, "Bo", "bo@example.com", True, "user", None, None, False, None, 0),
        (3, "Cy", "cy@example.com", False, "user", None, None, False, None, 0),
        (4, "", "dee@example.com", True, "user", None, None, True, None, 0),
    ], schemas.USERS)
    projects = spark.createDataFrame([(10, "Atlas", 1, None), (11, "Beacon", 2, None),
                                      (12, "Atlas", 1, None)], schemas.PROJECTS)
    statuses = spark.createDataFrame([(1, "active"), (2, "inactive")], schemas.STATUSES)
    work = spark.createDataFrame([
        (100, 1, 10, T(2024, 1, 1), T(2024, 1, 1, 0, 0, 59, 500000), "design", None),
        (101, 2, 11, T(2024, 1, 1), T(2024, 1, 2, 1, 0, 0, 600000), None, None),
        (102, 3, 11, T(2024, 1, 2, 23, 59, 59), T(2024, 1, 3, 0, 59, 59), "Design review", None),
        (103, 2, 11, T(2024, 1, 2, 12, 0, 0, 400000), None, "50% done", None),
        (104, 1, None, T(2024, 1, 2, 8), T(2024, 1, 2, 8, 30), "", None),
        (105, 1, 11, T(2024, 1, 3), T(2024, 1, 3, 0, 10), "redesign", None),
        (106, 3, 11, T(2023, 12, 31, 23), T(2024, 1, 1, 1), "carry", None),
    ], schemas.WORK_SESSIONS)
    return Tables(spark, frames={"users": users, "projects": projects, "statuses": statuses,
                                 "work_sessions": work})


def test_project_overview_rounds_once_and_orders_by_name(spark, base):
    rows = sorted(listings.project_overview(spark, base, ADMIN, AS_OF).collect(), key=lambda r: r.position)
    assert [(r.project_id, r.total_durations) for r in rows] == [
        (10, "01 minutes"), (12, "00 minutes"), (11, "1690 minutes")]
    live = rows[2].active_sessions
    assert [(a.user_id, a.active_minutes) for a in live] == [(2, 1440)]
    assert listings.project_overview(spark, base, Viewer(2), AS_OF).first().active_sessions == []


def _ids(df):
    return [r.session_id for r in sorted(df.collect(), key=lambda r: r.position)]


@pytest.mark.parametrize("kwargs, expected", [
    ({}, [105, 102, 103, 101, 100, 106]),
    ({"search": "design"}, [102, 100]),
    ({"search": "%design"}, [105, 102, 100]),
    ({"search": "_o"}, [103, 101]),
    ({"active": True}, [103]),
    ({"viewer": Viewer(2), "user_id": 1}, [103, 101]),
])
def test_session_listing(spark, base, kwargs, expected):
    kwargs.setdefault("viewer", ADMIN)
    assert _ids(listings.list_sessions(spark, base, **kwargs)) == expected


def test_session_pages_and_metadata(spark, base):
    page = listings.list_sessions(spark, base, ADMIN, page=2, page_size=4)
    assert _ids(page) == [100, 106]
    assert {r.total_records for r in page.collect()} == {6}
    meta = listings.session_page_metadata(spark, base, ADMIN, page=2, page_size=4).first()
    assert tuple(meta) == (2, 4, 1, 2, 6)
    assert listings.list_sessions(spark, base, ADMIN, page=3, page_size=4).count() == 0
    assert tuple(listings.session_page_metadata(spark, base, ADMIN, page=3, page_size=4).first()) == (0,) * 5


def test_page_limits_are_enforced(spark, base):
    with pytest.raises(ValueError):
        listings.list_sessions(spark, base, ADMIN, page=1, page_size=1001)
    with pytest.raises(ValueError):
        listings.list_users(spark, base, ADMIN, sort="password_hash")


def test_user_listing(spark, base):
    by_name = listings.list_users(spark, base, ADMIN, sort="-name").collect()
    assert [r.id for r in sorted(by_name, key=lambda r: r.position)] == [3, 2, 1, 4]
    assert [r.id for r in listings.list_users(spark, base, ADMIN, is_locked=True).collect()] == [4]
    assert listings.list_users(spark, base, Viewer(2)).count() == 0


def _log(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_tokens_work_once_and_die_at_expiry(spark, base):
    ten = dt.datetime(2024, 1, 1, 10)
    requests = _log(spark, schemas.TOKEN_REQUESTS, [
        (1, ten, "issue", 1, "bo@example.com", "a" * 32),
        (2, ten, "issue", 1, "bo@example.com", "b" * 32),
        (3, ten.replace(minute=5), "redeem", None, None, "a" * 32),
        (4, ten.replace(minute=6), "redeem", None, None, "a" * 32),
        (5, ten.replace(minute=10), "redeem", None, None, "b" * 32),
        (6, ten.replace(minute=7), "issue", 2, "cy@example.com", "c" * 32),
    ])
    empty = spark.createDataFrame([], schemas.RESET_TOKENS)
    t = base.with_frames(token_requests=requests, reset_tokens=empty)
    issued = {r.seq: (r.accepted, r.reason) for r in tokens.issue_outcomes(t).collect()}
    assert issued == {1: (True, None), 2: (True, None), 6: (False, "forbidden")}
    got = {r.seq: (r.accepted, r.reason) for r in tokens.redemption_outcomes(t).collect()}
    assert got == {3: (True, None), 4: (False, "used"), 5: (False, "expired")}
    assert [tuple(r) for r in tokens.token_redemption_latency(spark, t).collect()] == [(3, 2, ten, 300_000_000, True)]
    for minute, usable in ((0, 2), (4, 2), (6, 1), (9, 1), (10, 0)):
        left = tokens.outstanding_tokens(spark, t, as_of=ten.replace(minute=minute)).collect()
        assert [(r.user_id, r.expires_at) for r in left] == [(2, ten.replace(minute=10))] * usable


def test_registrations(spark, base, scratch_dir):
    t0 = dt.datetime(2024, 1, 5)
    rows = [("New@Example.com", "Nia"), ("BO@example.com", "Bob"), ("a@b.c", "A"),
            (" lead@example.com", "Lead"), ("trail@example.com\n", "Trail"),
            ("empty@example.com", ""), ("long@example.com", "x" * 51)]
    reqs = _log(spark, schemas.USER_REQUESTS,
                [(i + 1, t0 + dt.timedelta(minutes=i), "register", None, None, name, email, None, None)
                 for i, (email, name) in enumerate(rows)])
    got = {r.seq: (r.accepted, r.reason, r.stored_email)
           for r in maintenance.register_users(spark, base.with_frames(user_requests=reqs), scratch_dir).collect()}
    assert got[1] == (True, None, "new@example.com")
    assert got[2][1] == "email_taken"
    assert [got[i][1] for i in (3, 4, 5)] == ["invalid_email"] * 3
    assert got[6][0] is True
    assert got[7][1] == "name_too_long"


def test_user_and_project_patches(spark, base, scratch_dir):
    t0 = dt.datetime(2024, 1, 6)
    reqs = _log(spark, schemas.USER_REQUESTS, [
        (1, t0, "patch", 2, 2, None, " B2@Example.com ", None, None),
        (2, t0.replace(minute=1), "patch", 2, 2, None, None, "admin", None),
        (3, t0.replace(minute=2), "patch", 2, 2, None, "ada@example.com", None, None),
    ])
    got = {r.seq: (r.accepted, r.reason, r.email) for r in
           maintenance.patch_users(spark, base.with_frames(user_requests=reqs),
                                   scratch_dir + "/u").collect()}
    assert got == {1: (True, None, "b2@example.com"), 2: (False, "forbidden", None),
                   3: (False, "email_taken", None)}
    preqs = _log(spark, schemas.PROJECT_REQUESTS, [(1, t0, "patch", 1, 10, None, 2)])
    row = maintenance.patch_projects(spark, base.with_frames(project_requests=preqs),
                                     scratch_dir + "/p").first()
    assert (row.accepted, row.name, row.status_id) == (True, "Atlas", 2)


def test_new_projects_have_the_same_ids_in_outcomes_and_table(spark, base, scratch_dir):
    t0 = dt.datetime(2024, 1, 6)
    asked = [(1, 1, " Comet ", 1), (2, 2, "Delta", 1), (3, 1, " ", 1), (4, 1, "Echo", 0), (5, 1, "Echo", 9), (6, 1, "Echo", 2)]
    reqs = _log(spark, schemas.PROJECT_REQUESTS, [(seq, t0, "create", actor, None, name, status) for seq, actor, name, status in asked])
    out = f"{scratch_dir}/created"
    rows = maintenance.create_projects(spark, base.with_frames(project_requests=reqs), out).collect()
    assert {r.seq: r.reason for r in rows} == {1: None, 2: "forbidden", 3: "empty_name", 4: "invalid_status",
                                               5: "unknown_status", 6: None}
    new = {(r.project_id, r.name, r.status_id, r.created_at) for r in rows if r.accepted}
    assert new == {(13, "Comet", 1, t0), (14, "Echo", 2, t0)}
    table = {tuple(r) for r in spark.read.parquet(f"{out}/projects/*").select("id", "name", "status_id", "created_at").collect()}
    assert table == new | {(10, "Atlas", 1, None), (11, "Beacon", 2, None), (12, "Atlas", 1, None)}


def test_cascade_delete_of_a_project(spark, base):
    removed = quality.cascade_delete(spark, base.with_frames(
        reset_tokens=spark.createDataFrame([], schemas.RESET_TOKENS)), project_ids=[11]).collect()
    sessions_removed = sorted(r.row_id for r in removed if r.table_name == "work_sessions")
    assert sessions_removed == [101, 102, 103, 105, 106]
    assert {(r.table_name, r.row_id, r.cause) for r in removed if r.table_name == "projects"} == {
        ("projects", 11, "direct")}


def _feed(spark, users, admins):
    moment = dt.datetime(2024, 1, 3)
    events = spark.createDataFrame(
        [("session_started", i, i % users, 1, moment, None, None, moment) for i in range(40)],
        "type string, session_id long, user_id long, project_id long, start_at timestamp, stopped_by long, "
        "end_at timestamp, event_time timestamp")
    subs = [(i, i % users, "Admin") for i in range(admins)] + [(100 + u, u, "user") for u in range(users)]
    return events, spark.createDataFrame(subs, schemas.SUBSCRIBERS)
