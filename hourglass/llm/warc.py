"""Web archives: writing pages as WARC files, reading them back, and merging their indexes.

Each page becomes one record. Of pages with equal payloads of at least
``REVISIT_BYTES``, the one with the largest id is stored as a response and the
others as revisits that refer to it. Spark writes the records as text with the
separator that the format asks for, so archives can lie in any store Spark reaches;
each file is one gzip stream.

Reading parses an archive record by record and sorts its captures by address key
and time: one sorted run per archive. The runs are then split by range, and each
task merges the pieces it gets with a loser tree, which yields capture histories in
one global order.

A null page is an empty payload; a null address is written as an empty one. Pages
that share the largest id of their payload are all responses. Without a
``captured_at`` column, page ids count as seconds from 2024. An empty table gives
an empty result. Other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.runtime import ship_package
from hourglass.sources.sinks import materialize, run_dir

REVISIT_BYTES = 1000
RECORDS_PER_FILE = 20_000
FIRST_SECOND = 1704067200
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CAPTURES = ("url_key string, captured_at string, page_id long, url string, archive string, offset long, "
            "payload_bytes long, payload_digest string, record_type string, refers_to long")
ORDER = ["url_key", "captured_at", "page_id"]


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a record into new WARC files under ``folder``."""
    if "captured_at" in pages.columns:
        time = F.to_utc_timestamp("captured_at", F.current_timezone())
    else:
        time = F.to_utc_timestamp(F.timestamp_seconds(F.coalesce("page_id", F.lit(0)) + FIRST_SECOND), F.current_timezone())
    rows = pages.select(
        "page_id", F.coalesce("html", F.lit("")).alias("html"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A").alias("url"),
        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    rows = rows.withColumns({"size": F.octet_length("html"), "digest": F.sha1(F.col("html").cast("binary"))})
    shared = (rows.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    rows = rows.join(shared, "digest", "left").withColumn("revisit", revisit)
    block = F.concat(F.lit(HTTP_HEADER), F.when(F.col("revisit"), "").otherwise(F.col("html")))

    def line(name: str, *value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), page, F.lit(">")), line("WARC-Date", F.coalesce("date", F.lit(""))),
        line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.lit("<urn:page:"), F.col("keeper").cast("string"), F.lit(">")),
            line("X-Payload-Length", F.col("size").cast("string")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block, F.lit("\r\n"))
    (rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in all archives under ``folder``, each archive's sorted by address key and time."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_sorted_run, CAPTURES)


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures in one order by address key, time and page, merged from the sorted runs."""
    runs = materialize(captures)
    return runs.repartitionByRange(*ORDER).mapInArrow(_merge_runs, CAPTURES)


def url_key(url: str) -> str:
    """The address with its host's labels reversed, so that pages of a site and its subdomains sort together."""
    rest = url.split("#", 1)[0].split("://", 1)[-1]
    cut = min((at for at in (rest.find("/"), rest.find("?")) if at >= 0), default=len(rest))
    host = rest[:cut].rsplit("@", 1)[-1].lower().removesuffix(":80").removesuffix(":443").removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (rest[cut:] or "/")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an uncompressed archive stream."""
    offset = 0
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {offset}")
        size, fields = len(version), {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            size += len(line)
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at byte {offset} is cut short")
        yield offset, fields, block
        offset += size + 2 + length + 4


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _sorted_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name, rows = path.as_py().rsplit("/", 1)[-1], []
            with gzip.open(pa.BufferReader(content.as_buffer())) as stream:
                for offset, fields, block in parse_records(io.BufferedReader(stream, 1 << 20)):
                    payload = block[block.index(b"\r\n\r\n") + 4:]
                    revisit = fields["warc-type"] == "revisit"
                    url = fields["warc-target-uri"]
                    rows.append((
                        url_key(url), fields["warc-date"], _page_of(fields["warc-record-id"]), url, name, offset,
                        int(fields["x-payload-length"]) if revisit else len(payload),
                        fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                        fields["warc-type"], _page_of(fields.get("warc-refers-to"))))
            if rows:
                rows.sort(key=_order)
                kinds = [pa.int64() if c.split()[1] == "long" else pa.string() for c in CAPTURES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[c.split()[0] for c in CAPTURES.split(", ")])


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, so the next winner costs one path."""

    def __init__(self, runs: list[list]):
        self.runs, self.at, self.size = runs, [0] * len(runs), len(runs)
        self.losers = [-1] * self.size
        for run in range(self.size):
            self._play(run, building=True)

    def _beats(self, a: int, b: int) -> bool:
        if self.at[b] >= len(self.runs[b]):
            return True
        return self.at[a] < len(self.runs[a]) and self.runs[a][self.at[a]] <= self.runs[b][self.at[b]]

    def _play(self, run: int, building: bool = False) -> None:
        node = (run + self.size) // 2
        while node > 0:
            rival = self.losers[node]
            if rival < 0 and building:
                self.losers[node] = run
                return
            if not self._beats(run, rival):
                self.losers[node], run = run, rival
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator:
        for _ in range(sum(map(len, self.runs))):
            run = self.losers[0]
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            self._play(run)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shuffle hands over each archive's piece in its order: a new run starts where the order falls."""
    pieces = list(batches)
    if not pieces:
        return
    table = pa.Table.from_batches(pieces)
    runs: list[list] = []
    for i, key in enumerate(zip(*(table[c].to_pylist() for c in ORDER))):
        item = (*_order(key), i)
        if not runs or item < runs[-1][-1]:
            runs.append([])
        runs[-1].append(item)
    if runs:
        yield from table.take([item[-1] for item in LoserTree(runs)]).to_batches()
