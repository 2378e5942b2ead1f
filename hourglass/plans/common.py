"""Parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# "Now" for the shipped data: the end of the command logs.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
# The report range that covers the whole session snapshot.
DEFAULT_FROM_DAY = dt.date(2024, 1, 1)
DEFAULT_TO_DAY = dt.date(2024, 12, 31)


@dataclass(frozen=True)
class Viewer:
    """Who asks: selects the rows a caller may see. Only role ``'admin'`` (exact) is an admin."""

    user_id: int
    role: str = "user"

    @property
    def is_admin(self) -> bool:
        return self.role == "admin"


DEFAULT_VIEWER = Viewer(1, "admin")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    # RFC 3339 or a plain day: the date is taken as written, ignoring any offset.
    return dt.date.fromisoformat(text[:10])


def day_start(day) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day)
