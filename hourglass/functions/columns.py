"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Address shape accepted for registrations, patches and token issues; ``\z`` is
# the very end of the text, so a trailing newline does not match.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Unicode White_Space at either end of a text.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space (tabs, newlines, no-break and ideographic spaces) at both ends."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def email_key(c) -> Column:
    """The lookup form of a typed address: stripped, then lowercased."""
    return F.lower(strip_ws(c))


def is_valid_email(c) -> Column:
    return col(c).rlike(EMAIL_PATTERN)


def ts_lit(value) -> Column:
    """A timestamp literal from a ``datetime`` or ISO text, read as UTC."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value)))


def micros(c) -> Column:
    return F.unix_micros(col(c))


def duration_micros(start, end, as_of=None) -> Column:
    """Elapsed microseconds; an open session (null end) runs to ``as_of``."""
    stop = col(end) if as_of is None else F.coalesce(col(end), ts_lit(as_of))
    return micros(stop) - micros(start)


def sum_micros(c) -> Column:
    """Sum microseconds as a decimal so that totals over huge tables cannot overflow."""
    return F.sum(col(c).cast("decimal(20,0)"))


def trunc_seconds(total_micros) -> Column:
    """Microseconds to whole seconds, truncated toward zero."""
    return (col(total_micros).cast("decimal(38,0)") / F.lit(MICROS_PER_SECOND)).cast("long")


def round_seconds(total_micros) -> Column:
    """Microseconds to whole seconds, rounding halves away from zero."""
    m = col(total_micros).cast("decimal(38,0)")
    return (F.signum(m) * F.floor((F.abs(m) + F.lit(MICROS_PER_SECOND // 2)) / F.lit(MICROS_PER_SECOND))).cast("long")


def format_days(seconds) -> Column:
    """``'<days> days, HH:MM:SS'`` with every part truncated toward zero."""
    s = col(seconds).cast("long")
    return F.format_string(
        "%d days, %02d:%02d:%02d",
        idiv(s, 86400), idiv(s % 86400, 3600), idiv(s % 3600, 60), s % 60,
    )


def idiv(a, b: int) -> Column:
    """Integer division truncated toward zero (``%`` keeps the dividend's sign)."""
    a = col(a)
    return ((a - a % b) / b).cast("long")


def whole_minutes(seconds) -> Column:
    return idiv(col(seconds).cast("long"), 60)


def format_minutes(seconds) -> Column:
    """``'05 minutes'``; at least two digits, never cut."""
    return F.format_string("%02d minutes", whole_minutes(seconds))


def utc_day(c) -> Column:
    return F.to_date(col(c))


def week_start(c) -> Column:
    """Monday (UTC) of the ISO week holding the instant."""
    return F.to_date(F.date_trunc("week", col(c)))


def month_start(c) -> Column:
    return F.to_date(F.date_trunc("month", col(c)))


def like_prefix(term: str) -> str:
    """LIKE pattern that matches texts starting with ``term``.

    ``%`` and ``_`` in the term stay wildcards and a backslash makes the next
    character literal. A backslash before an ordinary character only quotes
    that character, so it is dropped (Spark rejects such escapes).
    """
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term):
                nxt = term[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out) + "%"


def prefix_match(cols: list, term: str | None) -> Column:
    """Case-insensitive prefix match of ``term`` on any of ``cols`` (null counts as '')."""
    if term is None or term == "":
        return F.lit(True)
    pattern = like_prefix(term)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(col(c), F.lit("")).ilike(pattern)
    return cond
