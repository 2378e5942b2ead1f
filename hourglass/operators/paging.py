"""Ordering, numbering and paging of listings.

A listing numbers its matches by a total order (``position`` from 1) and may
cut one page out of it. Two plans are used:

* A page (at most 1,000 rows) is a top-k: ``orderBy(...).limit(k)`` is planned
  as ``TakeOrderedAndProject``, so each task keeps only its best ``k`` rows and
  nothing else is shuffled. The position inside the page is numbered on those
  few rows.
* The whole listing is numbered without a global window (which would move every
  row into one task): rows are range-partitioned and sorted, each partition
  numbers its own rows, and a tiny table of per-partition counts gives every
  partition its starting offset.

``total_records`` is the number of matches, attached to every row as a scalar
subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.operators.scan import global_position

MAX_PAGE_SIZE = 1000
MAX_PAGE = 10_000_000
DEFAULT_PAGE_SIZE = 50
# Deeper pages are cut from the fully numbered listing instead of a top-k.
TOP_K_LIMIT = 100_000


def check_page(page: int | None, page_size: int) -> None:
    if page is not None and not (1 <= page <= MAX_PAGE):
        raise ValueError(f"page must be between 1 and {MAX_PAGE}")
    if not (1 <= page_size <= MAX_PAGE_SIZE):
        raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}")


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                total: str | None = None) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` (a total order) without a one-task window."""
    return global_position(df, order, name, total)


def page_rows(df: DataFrame, order: list[Column], page: int | None,
              page_size: int = DEFAULT_PAGE_SIZE, total: str = "total_records") -> DataFrame:
    """Positions ``(page-1)*page_size+1 .. page*page_size``, or every row when ``page`` is None.

    ``total`` (the number of matches) is attached to every row: for the whole
    listing from the numbering itself, for a page by one count of the matches.
    """
    check_page(page, page_size)
    if page is None:
        return number_rows(df, order, total=total)
    skip = (page - 1) * page_size
    if skip + page_size > TOP_K_LIMIT:
        numbered = number_rows(df, order, total=total)
        return numbered.filter(F.col("position").between(skip + 1, skip + page_size))
    top = df.orderBy(*order).limit(skip + page_size)
    # At most page * page_size rows remain; numbering them in one task is bounded.
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return with_total(numbered.filter(F.col("position") > skip), df, total)


def with_total(page: DataFrame, matches: DataFrame, name: str = "total_records") -> DataFrame:
    """Attach the match count to every row of the page (an uncorrelated scalar subquery)."""
    return page.withColumn(name, matches.select(F.count(F.lit(1))).scalar())
