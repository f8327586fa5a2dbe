"""Web archives: WARC files written and read in parallel, and their capture index in global order.

Pages with equal payloads are stored once; the others are revisit records that refer to the one
stored. Reading an archive gives one index entry for each record, sorted within the archive: a run.
The runs are cut into ranges of URL key and time, and each range is merged by a tree of losers.
Ranges follow one another, so the whole index is in order and each URL's captures
stand together, the oldest first.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.batches import checkpoint, shared_folder

END = "\r\n\r\n"
#: Payloads of fewer bytes are always stored.
LEAST = 1000
#: Bytes of one archive file, about; and index entries merged by one task.
FILE_BYTES, ENTRIES = 32 << 20, 200_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY = (
    "url_key string, captured string, page_id string, archive string, position long, length long, url string, "
    "record_type string, payload_digest string, payload_bytes long, refers_to string"
)
ORDER = ["url_key", "captured", "page_id", "archive", "position"]


def _record(stored: Column, captured: Column) -> Column:
    """A WARC record but for the blank lines after it. No header value holds a control character."""
    clean = lambda c: F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"[\x00-\x20]", "")
    name = lambda c: F.concat(F.lit("<urn:page:"), clean(c), F.lit(">"))
    size = F.octet_length("html").cast("string")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    block = F.when(stored, F.concat(head, F.col("html"))).otherwise(head)
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(stored, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), clean(captured),
        F.lit("\r\nWARC-Target-URI: "), clean(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(stored, "").otherwise(F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT}\r\nWARC-Refers-To: "), name(F.col("kept")))),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"),
        F.lit(END), block,
    )


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", captured: str | None = None) -> None:
    """Write one record for each page into WARC files in a new folder.

    Of pages with equal payloads of LEAST bytes or more, the one with the largest id is stored, and rows
    that repeat its id are stored too. Null payloads are empty; null ids and URLs are
    written as empty values. captured names a timestamp column; without it pages are dated now.
    """
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    date = F.date_format(F.col(captured), "yyyy-MM-dd'T'HH:mm:ss'Z'") if captured else F.lit(now)
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"), date.alias("captured"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    slim = checkpoint(pages.select("page_id", "digest", F.octet_length("html").alias("size")))
    total = slim.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    kept = slim.where(F.col("size") >= LEAST).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    stored = F.col("kept").isNull() | F.col("page_id").eqNullSafe(F.col("kept"))
    each = max(1, FILE_BYTES * total["n"] // max(total["size"] + 500 * total["n"], 1))
    records = pages.join(kept, "digest", "left").select(_record(stored, F.col("captured")))
    # Every record ends with two blank lines, which is what parts the lines of this text.
    records.write.option("lineSep", END).option("maxRecordsPerFile", each).text(folder)


def url_key(url: str) -> str:
    """A URL with its host turned around, so that the pages of a site and its parts sort together."""
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query


def records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], memoryview]]:
    """(position, length, headers, block) of each record."""
    view, at = memoryview(archive), 0
    while (end := archive.find(END.encode(), at)) >= 0:
        lines = archive[at:end].decode().split("\r\n")
        headers = dict(x.split(": ", 1) if ": " in x else (x.rstrip(":"), "") for x in lines[1:])
        body = end + len(END)
        stop = body + int(headers["Content-Length"])
        yield at, stop - at, headers, view[body:stop]
        at = stop + len(END)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The run of each archive: its entries in order."""
    page = lambda name: name[len("<urn:page:") : -1] or None
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            run, archive = [], path.as_py().rpartition("/")[2]
            for at, length, headers, block in records(content.as_py()):
                head = bytes(block[:200]).partition(END.encode())[0]
                payload = block[len(head) + len(END) :]
                stored = headers["WARC-Type"] == "response"
                run.append({
                    "url_key": url_key(headers["WARC-Target-URI"]), "captured": headers["WARC-Date"], "page_id": page(headers["WARC-Record-ID"]),
                    "archive": archive, "position": at, "length": length, "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
                    "payload_digest": hashlib.sha1(payload).hexdigest() if stored else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "payload_bytes": len(payload) if stored else int(head.rpartition(b": ")[2]),
                    "refers_to": page(headers["WARC-Refers-To"]) if "WARC-Refers-To" in headers else None,
                })
            run.sort(key=lambda e: (e["url_key"], e["captured"], e["page_id"] or "", e["position"]))
            if run:
                yield pa.RecordBatch.from_pylist(run, _SCHEMA)


_SCHEMA = pa.schema([(name, {"string": pa.string(), "long": pa.int64()}[kind]) for name, kind in map(str.split, ENTRY.split(", "))])


def merge(runs: list[list]) -> Iterator[int]:
    """The run that holds the next smallest value, again and again, until all sorted runs are used up.

    Each inner node of a tournament tree keeps the loser of the match played there, so after a
    value is taken only the matches on the way from its run to the top are played again.
    """
    k = len(runs)
    at = [0] * k
    beats = lambda a, b: a is not None and (b is None or (runs[a][at[a]], a) < (runs[b][at[b]], b))
    losers: list[int | None] = [None] * k
    playing: list[int | None] = [None] * k + [i if runs[i] else None for i in range(k)]
    for node in range(k - 1, 0, -1):
        a, b = playing[2 * node], playing[2 * node + 1]
        playing[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = playing[1] if k > 1 else playing[-1] if k else None
    while winner is not None:
        yield winner
        own = winner
        at[own] += 1
        if at[own] == len(runs[own]):
            winner = None
        node = (own + k) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All entries of one range, which come run by run, in order."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    archives = table["archive"].to_pylist()
    keys = list(zip(*(table[c].to_pylist() for c in ("url_key", "captured")), ((x or "") for x in table["page_id"].to_pylist()), table["position"].to_pylist(), strict=True))
    starts = [i for i in range(len(keys)) if not i or archives[i] != archives[i - 1]]
    following = starts.copy()
    order = []
    for run in merge([keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)], strict=True)]):
        order.append(following[run])
        following[run] += 1
    yield from table.take(pa.array(order)).to_batches()


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """ENTRY for every record in the archives of a folder, ordered by URL key, time and page id.

    Sizes and digests of stored payloads are taken from what the archive holds. Ids are
    strings here; empty ones are null.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = checkpoint(files.mapInArrow(_entries, ENTRY))
    parts = max(1, -(-runs.count() // ENTRIES))
    ranges = runs.repartitionByRange(parts, *ORDER).sortWithinPartitions("archive", "url_key", "captured", F.coalesce("page_id", F.lit("")), "position")
    return ranges.mapInArrow(_merge_range, ENTRY)


def new_folder(spark: SparkSession) -> str:
    """A folder for archives that nothing has used yet, where all executors can reach it."""
    return f"{shared_folder(spark)}/warc-{uuid.uuid4()}"
