"""Removal of boilerplate lines by their frequency within a site.

The text of a web page is cut into lines at its block elements. For each host, the
pages that contain a line are divided by all pages of the host; lines above
``RATIO`` are boilerplate of that site and are dropped from its pages. A line that
is at one address only is not repeated and stays, however small the site.

A site may hold most of the pages: its lines are counted by host and line, and no
task gathers a site. Pages are cut into lines once and stored so; the rest reads the lines.

Pages with a null or malformed address form one site. A null or empty page has no
lines and keeps an empty text. Repeated pages count each time. An empty table
gives an empty result. Other columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.sources.sinks import materialize

RATIO = 0.1
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
BLOCKS = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html"
          r"|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")


def host_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit(""))


def page_lines(html: Column) -> Column:
    """The visible lines of a page, trimmed, without empty ones."""
    text = F.regexp_replace(F.regexp_replace(html, HIDDEN, " "), BLOCKS, "\n")
    lines = F.split(F.regexp_replace(text, r"<[^>]*>", ""), r"\s*\n\s*")
    return F.coalesce(F.filter(F.transform(lines, lambda x: F.trim(x)), lambda x: x != ""), F.array().cast("array<string>"))


def drop_boilerplate(pages: DataFrame, ratio: float = RATIO) -> DataFrame:
    """``pages`` (url, html, ...) with ``host, n_lines, n_dropped, clean_text`` in place of ``html``."""
    others = [c for c in pages.columns if c != "html"]
    # Cutting pages into lines is most of the work, and three steps read the lines.
    keyed = materialize(pages.select(
        *others, F.xxhash64(*[c for c, kind in pages.dtypes if not kind.startswith("map")]).alias("_page"),
        host_of(F.col("url")).alias("_host"), F.xxhash64(F.coalesce("url", "html")).alias("_address"),
        page_lines(F.col("html")).alias("_lines")))
    hashes = F.transform("_lines", lambda x: F.xxhash64(x))
    lines = keyed.select("_page", "_host", "_address", F.explode(F.array_distinct(hashes)).alias("_line"))
    totals = keyed.groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    common = (lines.groupBy("_host", "_line")
              .agg(F.count(F.lit(1)).alias("_with"), F.min("_address").alias("_low"), F.max("_address").alias("_high"))
              .filter(F.col("_low") != F.col("_high"))
              .join(totals, "_host").filter(F.col("_with") > F.col("_pages") * ratio).select("_host", "_line"))
    dropped = lines.join(common, ["_host", "_line"]).groupBy("_page").agg(F.collect_set("_line").alias("_dropped"))
    kept = F.filter("_lines", lambda x: ~F.coalesce(F.array_contains("_dropped", F.xxhash64(x)), F.lit(False)))
    return (keyed.join(dropped, "_page", "left").withColumn("_kept", kept)
            .select(*others, F.col("_host").alias("host"),
                    F.size("_lines").alias("n_lines"), (F.size("_lines") - F.size("_kept")).alias("n_dropped"),
                    F.array_join("_kept", "\n").alias("clean_text")))
