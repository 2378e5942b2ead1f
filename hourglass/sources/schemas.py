"""Explicit schemas of the state tables and the request logs.

Every table is read with one of these schemas; nothing is inferred from the
files. Times are instants (``TimestampType``) interpreted in UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, TS, I, BIN = (T.LongType(), T.StringType(), T.BooleanType(),
                       T.TimestampType(), T.IntegerType(), T.BinaryType())


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


STATUSES = _schema(("id", L, False), ("name", S, False))

# Stored users; password_hash is read only to be dropped.
USERS_STORED = _schema(
    ("id", L, False), ("name", S, False), ("email", S, False), ("password_hash", BIN, True),
    ("is_active", B, True), ("role", S, False), ("created_at", TS, True), ("updated_at", TS, True),
    ("is_locked", B, True), ("last_failed_login", TS, True), ("failed_attempts", I, True),
)
USERS = _schema(
    ("id", L, False), ("name", S, False), ("email", S, False), ("is_active", B, True),
    ("role", S, False), ("created_at", TS, True), ("updated_at", TS, True),
    ("is_locked", B, False), ("last_failed_login", TS, True), ("failed_attempts", I, False),
)
# Columns added by the lockout migration, with the defaults older data gets.
LOCKOUT_DEFAULTS = {"is_locked": False, "failed_attempts": 0, "last_failed_login": None}

PROJECTS = _schema(("id", L, False), ("name", S, True), ("status_id", L, False),
                   ("created_at", TS, True))

WORK_SESSIONS = _schema(
    ("id", L, False), ("user_id", L, False), ("project_id", L, True), ("start_at", TS, False),
    ("end_at", TS, True), ("note", S, True), ("created_at", TS, True),
)

RESET_TOKENS = _schema(("id", L, False), ("user_id", L, False), ("token_hash", BIN, False),
                       ("expires_at", TS, False), ("is_used", B, False))

SUBSCRIBERS = _schema(("subscriber_id", L, False), ("user_id", L, False), ("role", S, False))

_LOG = (("seq", L, False), ("ts", TS, False))

SESSION_COMMANDS = _schema(*_LOG, ("op", S, False), ("actor_id", L, False),
                           ("session_id", L, False), ("owner_id", L, True),
                           ("project_id", L, True), ("note", S, True))
LOGIN_ATTEMPTS = _schema(*_LOG, ("email", S, False), ("password_ok", B, False))
USER_REQUESTS = _schema(*_LOG, ("op", S, False), ("actor_id", L, True), ("user_id", L, True),
                        ("name", S, True), ("email", S, True), ("role", S, True),
                        ("is_active", B, True))
PROJECT_REQUESTS = _schema(*_LOG, ("op", S, False), ("actor_id", L, False),
                           ("project_id", L, True), ("name", S, True), ("status_id", L, True))
TOKEN_REQUESTS = _schema(*_LOG, ("op", S, False), ("actor_id", L, True), ("email", S, True),
                         ("token", S, False))
API_REQUESTS = _schema(*_LOG, ("route", S, False), ("actor_id", L, True), ("body", S, False))

STATE_TABLES = {
    "statuses": STATUSES,
    "users": USERS_STORED,
    "projects": PROJECTS,
    "work_sessions": WORK_SESSIONS,
    "reset_tokens": RESET_TOKENS,
}
LOGS = {
    "session_commands": SESSION_COMMANDS,
    "login_attempts": LOGIN_ATTEMPTS,
    "user_requests": USER_REQUESTS,
    "project_requests": PROJECT_REQUESTS,
    "token_requests": TOKEN_REQUESTS,
    "api_requests": API_REQUESTS,
}
OTHER = {"subscribers": SUBSCRIBERS}
ALL = {**STATE_TABLES, **LOGS, **OTHER}
