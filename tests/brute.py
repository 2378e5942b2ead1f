"""Plain-Python models of the order-dependent rules, applied one command at a time.

They read the parquet tables with pandas and walk the whole log in order, the
way the service handles requests, to check the distributed replays against.
"""

from __future__ import annotations

import os
import re

import pandas as pd

WS = r"^[\s\u0085   -     　]+|[\s\u0085   -     　]+$"


def strip_ws(s):
    return None if s is None else re.sub(WS, "", s)


def read(source, name):
    df = pd.read_parquet(os.path.join(source, f"{name}.parquet"))
    if "seq" in df.columns:
        df = df.drop_duplicates("seq")
    return df


def session_replay(source):
    """Outcome per seq: (accepted, reason, owner_id), the whole log in (ts, seq) order."""
    cmds = read(source, "session_commands").sort_values(["ts", "seq"])
    users = read(source, "users")
    roles = dict(zip(users["id"], users["role"]))
    projects = set(read(source, "projects")["id"])
    ws = read(source, "work_sessions")
    owner = dict(zip(ws["id"], ws["user_id"]))
    is_open = {i: pd.isna(e) for i, e in zip(ws["id"], ws["end_at"])}
    open_by_user = {}
    for i, u, e in zip(ws["id"], ws["user_id"], ws["end_at"]):
        if pd.isna(e):
            open_by_user.setdefault(u, set()).add(i)
    out = {}
    for r in cmds.itertuples(index=False):
        if r.op == "start":
            if pd.isna(r.project_id) or r.project_id <= 0:
                out[r.seq] = (False, "invalid_project", None)
            elif r.project_id not in projects:
                out[r.seq] = (False, "unknown_project", None)
            elif r.actor_id not in roles:
                out[r.seq] = (False, "unknown_user", None)
            elif r.session_id in owner:
                out[r.seq] = (False, "duplicate_session", None)
            elif open_by_user.get(r.actor_id):
                out[r.seq] = (False, "already_open", None)
            else:
                owner[r.session_id] = r.actor_id
                is_open[r.session_id] = True
                open_by_user.setdefault(r.actor_id, set()).add(r.session_id)
                out[r.seq] = (True, None, r.actor_id)
        elif r.op == "stop":
            o = owner.get(r.session_id)
            ok = (o is not None and is_open.get(r.session_id)
                  and (r.actor_id == o or roles.get(r.actor_id) == "admin"))
            if ok:
                is_open[r.session_id] = False
                open_by_user[o].discard(r.session_id)
                out[r.seq] = (True, None, o)
            else:
                out[r.seq] = (False, "no_active_session", None)
        else:
            out[r.seq] = (False, "unknown_op", None)
    return out


def login_replay(source, users=None, attempts=None):
    """Outcome per seq: (user_id, outcome, failed, locked, last_failed), in (ts, seq) order."""
    users = read(source, "users") if users is None else users
    attempts = read(source, "login_attempts") if attempts is None else attempts
    by_email = {e: r for e, r in zip(users["email"], users.itertuples(index=False))}
    state = {}
    out = {}
    day = pd.Timedelta(hours=24)
    for a in attempts.sort_values(["ts", "seq"]).itertuples(index=False):
        key = strip_ws(a.email).lower()
        u = by_email.get(key) if key else None
        if u is None:
            out[a.seq] = (None, "unknown", None, None, None)
            continue
        st = state.get(u.id, (u.failed_attempts, bool(u.is_locked),
                              None if pd.isna(u.last_failed_login) else u.last_failed_login))
        if u.is_active is not True and u.is_active != 1 or pd.isna(u.is_active):
            out[a.seq] = (u.id, "inactive") + st
            continue
        failed, locked, last = st
        if locked and last is not None and a.ts - last < day:
            outcome = "locked"
        elif not a.password_ok:
            outcome = "wrong_password"
            failed += 1
            last = a.ts
            if failed >= 5:
                locked, failed = True, 0
        else:
            outcome = "success"
            failed, locked = 0, False
        state[u.id] = (failed, locked, last)
        out[a.seq] = (u.id, outcome, failed, locked, last)
    return out


EMAIL_RE = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")


def valid_email(e):
    return e is not None and EMAIL_RE.fullmatch(e) is not None


def user_patches(source):
    """Outcome per seq of the user patches, one at a time in (ts, seq) order."""
    users = read(source, "users")
    state = {r.id: {"name": r.name, "email": r.email, "role": r.role, "is_active": r.is_active}
             for r in users.itertuples(index=False)}
    reqs = read(source, "user_requests")
    reqs = reqs[reqs["op"] == "patch"].sort_values(["ts", "seq"])
    out = {}
    def given(v):
        return v is not None and not (isinstance(v, float) and v != v) and v is not pd.NA
    for r in reqs.itertuples(index=False):
        actor = state.get(r.actor_id) if given(r.actor_id) else None
        admin = actor is not None and actor["role"] == "admin"
        target = state.get(r.user_id) if given(r.user_id) else None
        name = strip_ws(r.name) if given(r.name) else None
        email = strip_ws(r.email).lower() if given(r.email) else None
        role = strip_ws(r.role).lower() if given(r.role) else None
        active = r.is_active if given(r.is_active) else None
        if actor is None or (not admin and r.actor_id != r.user_id):
            reason = "forbidden"
        elif target is None:
            reason = "not_found"
        elif not admin and (role is not None or active is not None):
            reason = "forbidden"
        elif name is None and email is None and role is None and active is None:
            reason = "no_fields"
        elif name is not None and name == "":
            reason = "invalid_name"
        elif name is not None and len(name) > 50:
            reason = "name_too_long"
        elif email is not None and (email == "" or not valid_email(email)):
            reason = "invalid_email"
        elif email is not None and any(u != r.user_id and s["email"] == email for u, s in state.items()):
            reason = "email_taken"
        elif role is not None and role not in ("user", "admin"):
            reason = "invalid_role"
        else:
            reason = None
        if reason is None:
            for k, v in (("name", name), ("email", email), ("role", role), ("is_active", active)):
                if v is not None:
                    target[k] = v
            out[r.seq] = (True, None, r.user_id, target["name"], target["email"], target["role"],
                          None if target["is_active"] is None or target["is_active"] != target["is_active"] else bool(target["is_active"]))
        else:
            out[r.seq] = (False, reason, None, None, None, None, None)
    return out


def token_replay(source):
    """Issue and redemption outcomes, one request at a time."""
    import hashlib
    users = read(source, "users")
    by_email = dict(zip(users["email"], users["id"]))
    roles = dict(zip(users["id"], users["role"]))
    reqs = read(source, "token_requests").sort_values(["ts", "seq"])
    led = {}
    for r in read(source, "reset_tokens").itertuples(index=False):
        led[bytes(r.token_hash)] = {"user": r.user_id, "issued": r.expires_at - pd.Timedelta(minutes=10),
                                    "expires": r.expires_at, "used": bool(r.is_used)}
    issues, redeems = {}, {}
    for r in reqs[reqs["op"] == "issue"].itertuples(index=False):
        key = strip_ws(r.email).lower() if r.email is not None else ""
        if r.actor_id is None or pd.isna(r.actor_id) or roles.get(r.actor_id) != "admin":
            issues[r.seq] = (False, "forbidden", None)
        elif key == "":
            issues[r.seq] = (False, "email_required", None)
        elif not valid_email(r.email):
            issues[r.seq] = (False, "invalid_email", None)
        elif key not in by_email:
            issues[r.seq] = (False, "unknown_user", None)
        else:
            h = hashlib.sha256(r.token.encode()).digest()
            led[h] = {"user": by_email[key], "issued": r.ts, "expires": r.ts + pd.Timedelta(minutes=10), "used": False}
            issues[r.seq] = (True, None, by_email[key])
    for r in reqs[reqs["op"] == "redeem"].itertuples(index=False):
        e = led.get(hashlib.sha256(r.token.encode()).digest())
        if e is None:
            redeems[r.seq] = (False, "unknown_token", None)
        elif e["used"]:
            redeems[r.seq] = (False, "used", e["user"])
        elif r.ts < e["issued"]:
            redeems[r.seq] = (False, "not_issued", e["user"])
        elif r.ts >= e["expires"]:
            redeems[r.seq] = (False, "expired", e["user"])
        else:
            e["used"] = True
            redeems[r.seq] = (True, None, e["user"])
    return issues, redeems
