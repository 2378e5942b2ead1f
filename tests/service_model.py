"""A plain-Python model of the whole service: every request of all logs, one after the other, on one set of tables."""

from __future__ import annotations

import hashlib

import pandas as pd

from brute import read, strip_ws, valid_email

LOGS = ["user_requests", "project_requests", "token_requests", "login_attempts", "session_commands"]
LIFETIME = pd.Timedelta(minutes=10)
DAY = pd.Timedelta(hours=24)


def given(value):
    return not pd.isna(value)


def rows_by_id(table):
    return {row["id"]: row for row in table.to_dict("records")}


class Service:
    def __init__(self, source, **tables):
        self.users, self.projects, self.sessions, self.tokens = (
            rows_by_id(tables.get(name, read(source, name))) for name in ("users", "projects", "work_sessions", "reset_tokens"))
        self.statuses = set(read(source, "statuses")["id"])
        self.by_email = {u["email"]: i for i, u in self.users.items()}
        self.by_hash = {}
        for token in sorted(self.tokens.values(), key=lambda x: (x["expires_at"], x["id"])):
            self.by_hash[bytes(token["token_hash"])] = token
        self.running = {}
        for session in self.sessions.values():
            if not given(session["end_at"]):
                self.running.setdefault(session["user_id"], set()).add(session["id"])
        self.next_id = 10**15

    def role(self, actor):
        return self.users[actor]["role"] if given(actor) and actor in self.users else None

    def new_id(self):
        self.next_id += 1
        return self.next_id

    def user_requests(self, r):
        return self.register(r) if r["op"] == "register" else self.patch_user(r)

    def register(self, r):
        if not given(r["email"]) or not valid_email(r["email"]) or len(r["email"]) > 255:
            return "invalid_email"
        if given(r["name"]) and len(r["name"]) > 50:
            return "name_too_long"
        email = r["email"].lower()
        if email in self.by_email:
            return "email_taken"
        i = self.by_email[email] = self.new_id()
        self.users[i] = {"id": i, "name": r["name"], "email": email, "is_active": True, "role": "user", "created_at": r["ts"],
                         "updated_at": r["ts"], "is_locked": False, "last_failed_login": pd.NaT, "failed_attempts": 0}

    def patch_user(self, r):
        role = self.role(r["actor_id"])
        new = {"name": strip_ws(r["name"]) if given(r["name"]) else None,
               "email": strip_ws(r["email"]).lower() if given(r["email"]) else None,
               "role": strip_ws(r["role"]).lower() if given(r["role"]) else None,
               "is_active": r["is_active"] if given(r["is_active"]) else None}
        if role is None or (role != "admin" and r["actor_id"] != r["user_id"]):
            return "forbidden"
        if r["user_id"] not in self.users:
            return "not_found"
        if role != "admin" and (new["role"] is not None or new["is_active"] is not None):
            return "forbidden"
        if all(v is None for v in new.values()):
            return "no_fields"
        if new["name"] is not None and not 0 < len(new["name"]) <= 50:
            return "name_too_long" if new["name"] else "invalid_name"
        if new["email"] is not None and not valid_email(new["email"]):
            return "invalid_email"
        if new["email"] is not None and self.by_email.get(new["email"], r["user_id"]) != r["user_id"]:
            return "email_taken"
        if new["role"] not in (None, "user", "admin"):
            return "invalid_role"
        user = self.users[r["user_id"]]
        if new["email"] is not None:
            del self.by_email[user["email"]]
            self.by_email[new["email"]] = user["id"]
        user.update({k: v for k, v in new.items() if v is not None}, updated_at=r["ts"])

    def project_requests(self, r):
        role, name = self.role(r["actor_id"]), strip_ws(r["name"]) if given(r["name"]) else None
        if r["op"] == "create":
            reason = ("empty_name" if not name else "invalid_status" if not given(r["status_id"]) or r["status_id"] <= 0
                      else "unauthorized" if role is None else "forbidden" if role != "admin"
                      else "unknown_status" if r["status_id"] not in self.statuses else "name_too_long" if len(name) > 255 else None)
            if reason is None:
                i = self.new_id()
                self.projects[i] = {"id": i, "name": name, "status_id": r["status_id"], "created_at": r["ts"]}
            return reason
        if role != "admin":
            return "forbidden"
        if name is None and not given(r["status_id"]):
            return "no_fields"
        if name == "":
            return "empty_name"
        if given(r["status_id"]) and r["status_id"] <= 0:
            return "invalid_status"
        if r["project_id"] not in self.projects:
            return "not_found"
        if given(r["status_id"]) and r["status_id"] not in self.statuses:
            return "unknown_status"
        project = self.projects[r["project_id"]]
        project["name"] = project["name"] if name is None else name
        project["status_id"] = r["status_id"] if given(r["status_id"]) else project["status_id"]

    def token_requests(self, r):
        digest = hashlib.sha256(r["token"].encode()).digest()
        if r["op"] == "issue":
            key = strip_ws(r["email"]).lower() if given(r["email"]) else ""
            reason = ("forbidden" if self.role(r["actor_id"]) != "admin" else "email_required" if not key
                      else "invalid_email" if not valid_email(r["email"]) else "unknown_user" if key not in self.by_email else None)
            if reason is None:
                i = self.new_id()
                self.tokens[i] = self.by_hash[digest] = {"id": i, "user_id": self.by_email[key], "token_hash": digest,
                                                         "expires_at": r["ts"] + LIFETIME, "is_used": False}
            return reason
        token = self.by_hash.get(digest)
        if token is None:
            return "unknown_token"
        if token["is_used"]:
            return "used"
        if r["ts"] < token["expires_at"] - LIFETIME:
            return "not_issued"
        if r["ts"] >= token["expires_at"]:
            return "expired"
        token["is_used"] = True
        if token["user_id"] in self.users:
            self.users[token["user_id"]]["updated_at"] = r["ts"]

    def login_attempts(self, r):
        user = self.users.get(self.by_email.get(strip_ws(r["email"]).lower() or None))
        if user is None:
            return "unknown"
        if not given(user["is_active"]) or not user["is_active"]:
            return "inactive"
        if user["is_locked"] and given(user["last_failed_login"]) and r["ts"] - user["last_failed_login"] < DAY:
            return "locked"
        if r["password_ok"]:
            user.update(failed_attempts=0, is_locked=False)
            return None
        user.update(last_failed_login=r["ts"], failed_attempts=user["failed_attempts"] + 1)
        if user["failed_attempts"] >= 5:
            user.update(failed_attempts=0, is_locked=True)
        return "wrong_password"

    def session_commands(self, r):
        actor, session = r["actor_id"], self.sessions.get(r["session_id"])
        if r["op"] == "start":
            reason = ("invalid_project" if not given(r["project_id"]) or r["project_id"] <= 0
                      else "unknown_project" if r["project_id"] not in self.projects else "unknown_user" if actor not in self.users
                      else "duplicate_session" if session else "already_open" if self.running.get(actor) else None)
            if reason is None:
                self.sessions[r["session_id"]] = {
                    "id": r["session_id"], "user_id": actor, "project_id": r["project_id"], "start_at": r["ts"], "end_at": pd.NaT,
                    "note": strip_ws(r["note"]) if given(r["note"]) else "", "created_at": r["ts"]}
                self.running.setdefault(actor, set()).add(r["session_id"])
            return reason
        if r["op"] != "stop":
            return "unknown_op"
        if session is None or given(session["end_at"]) or (actor != session["user_id"] and self.role(actor) != "admin"):
            return "no_active_session"
        session["end_at"] = r["ts"]
        self.running[session["user_id"]].discard(session["id"])


def replay(source, logs=None, **tables):
    """The service after all requests, and why each (log, seq) was rejected; ``logs`` and ``tables`` replace those in ``source``."""
    service, requests = Service(source, **tables), []
    known = {"user_requests": {"register", "patch"}, "project_requests": {"create", "patch"}, "token_requests": {"issue", "redeem"}}
    for order, name in enumerate(LOGS):
        log = read(source, name) if logs is None or name not in logs else logs[name]
        requests += [((r["ts"], order, r["seq"]), name, r) for r in log.to_dict("records") if name not in known or r["op"] in known[name]]
    return service, {(name, r["seq"]): getattr(service, name)(r) for _, name, r in sorted(requests, key=lambda x: x[0])}
