"""Web archives: WARC writing and reading, and one ordered index of many archives' captures.

Archives hold one ``response`` record for each distinct payload and ``revisit`` records
for its other captures.  Reading an archive yields a run of captures sorted by URL key and
time.  The runs are range-partitioned by that order, and each partition merges its slices
of the runs with a loser tree, so the partitions in turn give every URL's history in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 20_000
RECORD_ID = "urn:x-capture:"
#: Follows RECORD_ID in the records of rows without a key.
KEYLESS = "keyless:"

CAPTURE = ("url_key string, captured_at string, record_id string, url string, record_type string, "
           "payload_bytes long, payload_digest string, refers_to string")
_CAPTURE = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                      for name, kind in (field.split() for field in CAPTURE.split(", "))])


def base32_sha1(content: Column) -> Column:
    """SHA-1 in base 32: each 20 bits of the hex digest become four digits."""
    digest = F.sha1(content)
    digits = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   captured_at: str | None = None, revisit_from_bytes: int = 0) -> str:
    """Write one WARC 1.1 record for each row to gzip files in the new folder ``path``.

    Of rows with equal payloads of at least ``revisit_from_bytes`` bytes the one with the
    largest key is the response, and the others revisit it.  A null payload is empty, a
    null URL leaves its header out, and line breaks in a URL are percent-encoded.  Keys
    must be unique; a row with a null key is named by a digest of its payload, URL and
    time instead, marked ``KEYLESS``.  ``captured_at`` names a timestamp column; without
    one, captures bear the time of writing.
    """
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    when = F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'") \
        if captured_at else F.lit(now)
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
                        F.coalesce(when, F.lit(now)).alias("at"), body.alias("body"),
                        F.octet_length(body).alias("bytes"), base32_sha1(body.cast("binary")).alias("digest"))
    rows = rows.withColumn("own", F.when(F.col("key").isNull(), F.xxhash64("url", "at")))

    def name(key: str, own: str) -> Column:
        return F.coalesce(F.col(key).cast("string"), F.concat(F.lit(KEYLESS), "digest", F.lit(":"), F.hex(own)))

    latest = (rows.filter(F.col("bytes") >= revisit_from_bytes).groupBy("digest")
              .agg(F.max("key").alias("latest_key"), F.max("own").alias("latest_own"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1").select("digest", name("latest_key", "latest_own").alias("latest")))
    rows = rows.withColumn("name", name("key", "own")).join(latest, "digest", "left")
    revisits = (F.col("latest") != F.col("name")) & (F.col("bytes") >= revisit_from_bytes)
    rows = rows.withColumn("revisits", F.coalesce(revisits, F.lit(False)))

    def header(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit("\r\n"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    header("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"),
                    F.when(F.col("revisits"), "").otherwise(F.col("body")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(F.col("revisits"), "revisit").otherwise("response")),
        header("WARC-Record-ID", f"<{RECORD_ID}", F.col("name"), ">"), header("WARC-Date", F.col("at")),
        F.coalesce(header("WARC-Target-URI", F.col("url")), F.lit("")),
        header("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(F.col("revisits"), F.concat(
            header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            header("WARC-Refers-To", f"<{RECORD_ID}", F.col("latest"), ">"))).otherwise(""),
        header("Content-Type", "application/http;msgtype=response"),
        header("Content-Length", F.octet_length("http").cast("string")), F.lit("\r\n"), F.col("http"))
    (rows.withColumn("http", http).select(record.alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))
    return path


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one archive, compressed or not."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20) if content[:2] == b"\x1f\x8b" \
        else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        headers = _headers(stream)
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends inside a record")
        yield headers, block


def url_key(url: str) -> str:
    """The URL as a sort key: host parts from the top level down, then port, path and query."""
    try:
        parts = urlsplit(url.strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        port = f":{parts.port}" if parts.port and parts.port not in (80, 443) else ""
    except ValueError:  # not a URL; it sorts under its own text
        return url
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def capture(headers: dict[str, str], block: bytes) -> tuple | None:
    """The index entry of a response or revisit record."""
    kind = headers.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size: int | None = len(block)
    if headers.get("content-type", "").startswith("application/http"):
        stream = io.BytesIO(block)
        stream.readline()
        declared = _headers(stream).get("content-length")
        payload = stream.read()
        size = len(payload) if kind == "response" else int(declared) if declared else None
    else:
        payload = block
    if kind == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    url = headers.get("warc-target-uri")
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    return (url_key(url or ""), headers.get("warc-date", ""), bare("warc-record-id") or "", url, kind, size, digest,
            bare("warc-refers-to"))


class LoserTree:
    """Merges sorted runs: an inner node keeps the loser of its match, the winner moves up.

    After the winner is taken, only the matches on its path are played again.
    """

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run, build=True)

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) < (y, b))

    def _play(self, run: int, build: bool = False) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if build and other < 0:
                self.losers[node] = run
                return
            if self._beats(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def ascending_runs(rows: Iterable[tuple]) -> list[list[tuple]]:
    runs: list[list[tuple]] = []
    for row in rows:
        if not runs or row < runs[-1][-1]:
            runs.append([])
        runs[-1].append(row)
    return runs


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                       zip(zip(*rows), _CAPTURE.types)], schema=_CAPTURE)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Every capture of the archives in ``path``, ordered by URL key, time and record.

    Payload size and digest of a response come from its payload as read, those of a
    revisit from its headers.  Other record types are passed over.
    """
    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                run = sorted(filter(None, (capture(*record) for record in read_records(content.as_py()))),
                             key=lambda row: row[:3])
                for start in range(0, len(run), 10_000):
                    yield _entries(run[start:start + 10_000])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keys go first and the row's other fields follow as one item that is never compared
        # for different records; equal record ids compare by their full text.
        rows = ((*row[:3], tuple(map(str, row[3:])), row) for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns)))
        merged: list[tuple] = []
        for entry in LoserTree([iter(run) for run in ascending_runs(rows)]):
            merged.append(entry[4])
            if len(merged) == 10_000:
                yield _entries(merged)
                merged.clear()
        if merged:
            yield _entries(merged)

    archives = spark.read.format("binaryFile").load(path).select("content")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return (archives.mapInArrow(to_runs, CAPTURE)
            .repartitionByRange(parts, "url_key", "captured_at", "record_id").mapInArrow(merge, CAPTURE))
