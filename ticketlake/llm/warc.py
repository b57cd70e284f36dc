"""Web archives of page captures, and a merged index of their contents.

Pages are written as WARC 1.1 records, one gzip file per task. Reading a file back gives its captures
sorted by URL key and time: a sorted run. The index cuts the order of all captures into ranges, and each
range merges its share of the runs with a loser tree, so that every URL's history stands together.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.storage import written
from ticketlake.store import workspace

# Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 20_000
CAPTURE = "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, file string, place long"


def write_archives(pages: DataFrame, captured_at: Column, folder: str) -> None:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) to gzip files in ``folder``.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of at least
    ``LEAST_REVISIT_BYTES`` bytes the one with the smallest page_id is a response, the others revisit it
    and store headers only; shorter ones are all responses. A null url is written as an empty one. Line
    breaks in urls are percent-encoded. Repeated rows are written as often as they come.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.replace(F.replace(F.coalesce(F.col("url").cast("string"), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select("page_id", url.alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"), F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes")).filter(F.col("bytes") >= LEAST_REVISIT_BYTES)
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    rows = rows.join(written(repeated, "warc-repeated").withColumnRenamed("digest", "_digest"), F.col("digest") == F.col("_digest"), "left")
    revisit = F.coalesce((F.col("bytes") >= LEAST_REVISIT_BYTES) & (F.col("first") != F.col("page_id")), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), F.coalesce("date", F.lit("1970-01-01T00:00:00Z")),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name(F.col("first")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string"), F.lit("\r\n\r\n"),
    )
    # The writer adds the second of the two line breaks that end a record.
    record = F.concat(header, http, F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n"))
    files = rows.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
    files.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def url_key(url: str) -> str:
    """A url as a sort key: host labels from the last to the first, then the rest, in lower case."""
    rest = url.partition("://")[2] or url
    cut = min((i for i in (rest.find(c) for c in "/?#") if i >= 0), default=len(rest))
    return (",".join(reversed(rest[:cut].split("."))) + ")" + (rest[cut:] or "/")).lower()


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a WARC stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(": ")
            headers[key] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record doesn't end where its length says")
        yield headers, block


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted run of captures of each archive file."""
    schema = pa.schema([(n, pa.int64() if k == "long" else pa.string()) for n, k in (c.split() for c in CAPTURE.split(", "))])
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            run = []
            for headers, block in _records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())), 1 << 20)):
                head, _, payload = block.partition(b"\r\n\r\n")
                size, digest = int(head.rpartition(b"Content-Length: ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if headers["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                    raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                run.append((url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], _number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], _number(headers.get("WARC-Refers-To")), size, digest, path))
            run.sort(key=_order)
            columns = [*zip(*run, strict=True), range(len(run))] if run else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], -1 if capture[2] is None else capture[2]


def merge_runs(runs: list[list[tuple]], key=_order) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path of ``log2(runs)`` matches."""
    k = len(runs)
    heads = [iter(run) for run in runs]
    current = [next(h, None) for h in heads]
    rank = [(c is None, key(c) if c is not None else ()) for c in current]
    losers = [-1] * k

    def play(winner: int) -> int:
        node = (winner + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = winner
                return -1
            if rank[losers[node]] < rank[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    winner = -1
    for run in range(k):
        winner = play(run)
    while k and current[winner] is not None:
        yield current[winner]
        current[winner] = following = next(heads[winner], None)
        rank[winner] = (following is None, key(following) if following is not None else ())
        winner = play(winner)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            runs.setdefault(row[8], []).append(row)
    if schema is not None:
        for run in runs.values():
            run.sort(key=lambda row: row[9])
        merged = list(merge_runs(list(runs.values())))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*merged, strict=True), schema, strict=True)], schema=schema)


def capture_index(spark, folder: str) -> DataFrame:
    """All captures in the archives of ``folder``, checked and in order of URL key and time.

    Ranges of the order are cut by page too, so a URL with very many captures spreads over tasks.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = written(files.mapInArrow(_read, CAPTURE), "warc-runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge, CAPTURE)


def archive_pages(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Write ``pages`` to archives under ``spark.checkpoint.dir`` and return their index."""
    folder = workspace(pages.sparkSession, "warc")
    write_archives(pages, captured_at, folder)
    return capture_index(pages.sparkSession, folder)
