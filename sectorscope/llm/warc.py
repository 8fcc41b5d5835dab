"""Web pages in WARC archives with an index of byte ranges.

Writing gives the index: file, offset and length of every record with its URL
and payload digest.  Reading starts from any selection of index rows, sorts them
and joins neighbouring ranges, so that each file is read in few long stretches.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.tables import stored

MAX_GAP = 64 << 10  # unselected bytes that are read over rather than skipped
MAX_READ = 8 << 20
STRETCH = 64 << 20  # bytes of a file that one task reads

INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parsed(member: bytes) -> dict:
    """The fields of :data:`RECORDS` from one gzip member, the digest taken from the payload where there is one."""
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("Page-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest_of(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"),
        "payload": None if revisit else payload,
    }


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        # A retried task writes a new file; the index names only that of the task that ended.
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                payload = (row["html"] or "").encode("utf-8", "surrogatepass")
                digest, revisit = digest_of(payload), row["revisit"]
                member = record(row["page_id"], row["url"], payload, digest, row["refers_to"], revisit, date)
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(member)
                rows.append((row["page_id"], row["url"], digest, "revisit" if revisit else "response", name, offset, len(member)))
                offset += len(member)
            if rows:
                kinds = (pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["page_id", "url", "payload_digest", "record_type", "file", "offset", "length"],
                )
        if out:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record under ``folder``; return the index.

    Of records with equal payloads of at least ``min_bytes`` bytes, that of the
    smallest ``page_id`` is the response and the others revisit it; repeated rows
    of that id are all responses.  A null html is an empty payload; null ids and
    urls are left out of the record; an empty table gives an empty index.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    same = F.when(F.length(payload) >= min_bytes, F.sha1(payload))
    repeats = stored(  # its size is known then: the join broadcasts it or splits a payload with very many copies
        rows.select(same.alias("same"), "page_id").groupBy("same")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1 and same is not null"),
        "repeated-payloads",
    )
    revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    typed = rows.withColumn("same", same).join(repeats, "same", "left").select(
        "page_id", "url", "html", revisit.alias("revisit"), F.when(revisit, F.col("first_id")).alias("refers_to")
    )
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(typed.mapInArrow(_write(folder, date), INDEX), "archive-index")


def _stretches(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Neighbouring index rows that one read covers; the rows come sorted by file and offset."""
    run: list[dict] = []
    for row in rows:
        if run and (
            row["file"] != run[-1]["file"]
            or row["offset"] - run[-1]["offset"] - run[-1]["length"] > MAX_GAP
            or row["offset"] + row["length"] - run[0]["offset"] > MAX_READ
        ):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def _read(folder: str, payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        names = [part.split()[0] for part in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for wanted in _stretches(row for batch in batches for row in batch.to_pylist()):
            first = wanted[0]["offset"]
            with system.open_input_file(f"{root}/{wanted[0]['file']}") as file:
                data = file.read_at(wanted[-1]["offset"] + wanted[-1]["length"] - first, first)
            found = [parsed(data[row["offset"] - first : row["offset"] - first + row["length"]]) for row in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[n] if payloads or n != "payload" else None for r in found], k) for n, k in zip(names, kinds, strict=True)],
                names=names,
            )

    return run


def read_records(index: DataFrame, folder: str, where: Column | None = None, payloads: bool = True) -> DataFrame:
    """The records of the selected ``index`` rows (default: all), read from the archives in ``folder``.

    A revisit has no payload of its own.  With ``payloads`` off that column stays null.
    """
    wanted = (index if where is None else index.where(where)).select("file", "offset", "length")
    stretch = F.floor(F.col("offset") / STRETCH)
    size = wanted.agg(F.sum("length")).first()[0] or 0
    # A fixed number: the index is so small that its partitions would be merged into one task.
    tasks = size // STRETCH + index.sparkSession.sparkContext.defaultParallelism
    return wanted.repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset").mapInArrow(_read(folder, payloads), RECORDS)
