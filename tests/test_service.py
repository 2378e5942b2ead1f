"""All request logs together, against the service applied one request at a time."""

import glob
import os

import pandas as pd
import pytest

import service_model
from hourglass.plans import service
from hourglass.sources import as_tables
from oracle import data_dir

# Fields by which rows are compared; new ids may take any value.
COMPARED = {"users": ["name", "email", "role", "is_active", "created_at", "updated_at", "is_locked", "last_failed_login", "failed_attempts"],
            "projects": ["name", "status_id", "created_at"],
            "work_sessions": ["id", "user_id", "project_id", "start_at", "end_at", "note", "created_at"],
            "reset_tokens": ["token_hash", "expires_at", "is_used"]}


def plain(value):
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    if isinstance(value, pd.Timestamp) and value.tz is not None:
        value = value.tz_localize(None)
    if isinstance(value, float) and value.is_integer():
        value = int(value)
    return None if pd.isna(value) else value


def comparable(rows, columns):
    return sorted((tuple(plain(r[c]) for c in columns) for r in rows), key=repr)


def assert_as_one_at_a_time(spark, tables, out, model, expected):
    got = service.replay_all_requests(spark, tables, out_dir=out).collect()
    assert len(got) == len(expected)
    assert {(r.log_name, r.seq): r.reason for r in got} == expected
    assert all(r.accepted == (r.reason is None) for r in got)
    state = {"users": model.users, "projects": model.projects, "work_sessions": model.sessions, "reset_tokens": model.tokens}
    for name, columns in COMPARED.items():
        written = spark.read.parquet(*glob.glob(os.path.join(out, name, "snapshot-*"))).toPandas()
        assert written["id"].is_unique
        assert comparable(written.to_dict("records"), columns) == comparable(state[name].values(), columns), name


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_all_logs_equal_the_service_one_request_at_a_time(spark, scratch_dir, folder):
    source = data_dir(folder)
    assert_as_one_at_a_time(spark, source, scratch_dir, *service_model.replay(source))


def test_earlier_requests_of_other_logs_decide_later_ones(spark, scratch_dir):
    # Made-up requests: rights, addresses and activity pass from one log to the next.
    at = lambda minute: pd.Timestamp("2024-12-05") + pd.Timedelta(minutes=minute)
    source = data_dir("sf0.001")
    users = pd.DataFrame([(i, f"u{i}", f"u{i}@mail.example", True, "admin" if i == 1 else "user", at(0), at(0), False, pd.NaT, 0) for i in range(1, 6)],
                         columns=["id", "name", "email", "is_active", "role", "created_at", "updated_at", "is_locked", "last_failed_login", "failed_attempts"])
    patch = lambda seq, minute, actor, user, email=None, role=None, active=None: (seq, at(minute), "patch", actor, user, None, email, role, active)
    join = lambda seq, minute, email: (seq, at(minute), "register", None, None, "new", email, None, None)
    logs = {
        "user_requests": [
            patch(1, 1, 2, 3, role="admin"), patch(2, 2, 1, 2, role="admin"), patch(3, 3, 2, 3, role="admin"), patch(4, 4, 3, 1, role="user"),
            patch(5, 5, 1, 4, email="x@mail.example"), join(6, 6, "U4@mail.example"), patch(7, 7, 4, 4, email="x@mail.example"),
            join(8, 8, "x@mail.example"), patch(9, 9, 4, 4, email="free@mail.example"), join(10, 10, "u4@mail.example"),
            *[join(20 + i, 20 + i, "hot@mail.example") for i in range(30)], patch(60, 60, 2, 5, active=False), patch(61, 62, 2, 5, active=True)],
        "project_requests": [(1, at(4), "create", 1, None, "p", 1), (2, at(3), "create", 1, None, "p", 1), (3, at(4), "create", 3, None, "p", 1)],
        "token_requests": [(1, at(21), "issue", 2, "hot@mail.example", "t1"), (2, at(19), "issue", 2, "hot@mail.example", "t2"),
                           (3, at(20), "redeem", None, None, "t1"), (4, at(22), "redeem", None, None, "t1"), (5, at(23), "redeem", None, None, "t1")],
        "login_attempts": [(1, at(61), "u5@mail.example", True), (2, at(62), "u5@mail.example", True), (3, at(5), "x@mail.example", True),
                           *[(10 + i, at(30 + i), " HOT@mail.example", False) for i in range(8)]],
    }
    t = as_tables(spark, source)
    project = t.projects.first().id
    logs["session_commands"] = [(1, at(1), "start", 5, 10**9, 5, project, None), (2, at(1), "stop", 3, 10**9, 5, None, None),
                                (3, at(3), "stop", 3, 10**9, 5, None, None), (4, at(4), "start", 5, 10**9 + 1, 5, project, " n ")]
    frames, models = {}, {}
    for name, rows in {**logs, "users": list(users.itertuples(index=False, name=None))}.items():
        rows = [tuple(None if x is pd.NaT else x for x in r) for r in rows]
        schema = t.raw(name).schema
        frames[name] = spark.createDataFrame([tuple(x.to_pydatetime() if isinstance(x, pd.Timestamp) else x for x in r) for r in rows], schema)
        models[name] = pd.DataFrame(rows, columns=schema.names).astype(object)
    model, expected = service_model.replay(source, models, users=users)
    assert expected["user_requests", 1] == "forbidden" and expected["user_requests", 3] is None
    assert expected["login_attempts", 1] == "inactive" and expected["login_attempts", 2] is None and expected["login_attempts", 16] == "locked"
    assert [expected["token_requests", i] for i in range(1, 6)] == [None, "unknown_user", "unknown_token", None, "used"]
    assert_as_one_at_a_time(spark, t.with_frames(**frames), scratch_dir, model, expected)
