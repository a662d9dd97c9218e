"""WARC archives written from, and read into, a table of record chunks.

A record is as many rows as its payload has chunks.  Writing and reading pass chunk by
chunk and carry the digest along, so no task ever holds a whole record.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm import storage

#: Bytes of payload in a row, and of records after which an archive is closed.
CHUNK, ARCHIVE = 256 * 1024, 256 * 1024 * 1024
CHUNKS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, chunk int, last boolean, data binary"


def record_chunks(pages: DataFrame, folder: str, least: int = 100) -> DataFrame:
    """The chunk table of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    Of pages with equal payloads of ``least`` bytes or more, the one with the smallest
    ``page_id`` is a response and the others are revisits of it, which carry no data.  A
    null html is an empty payload: one chunk without data.  Of rows that repeat a page_id
    each gives a record.  ``folder`` keeps the digests, so that payloads are read for them once.
    """
    html = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"), F.sha2(html, 256).alias("payload_digest"))
    facts = storage.stored(marked.where(F.col("payload_bytes") >= least).select("page_id", "payload_digest"), folder, "digests")
    first = facts.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = facts.join(first, "payload_digest").where("page_id <> refers_to").select("page_id", "payload_digest", "refers_to").distinct()
    payload = F.when(F.col("refers_to").isNull(), F.encode("html", "UTF-8")).otherwise(F.lit(b""))
    count = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(F.col("payload_bytes") / CHUNK), F.lit(1))).otherwise(1).cast("int")
    return (marked.join(revisits, ["page_id", "payload_digest"], "left").withColumn("payload", payload).withColumn("chunks", count)
            .select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
            .select("page_id", "url", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), "refers_to",
                    "payload_bytes", "payload_digest", "chunk", (F.col("chunk") == F.col("chunks") - 1).alias("last"),
                    F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK)).alias("data")))


def _head(row: dict, date: str) -> bytes:
    """The record's WARC header and its HTTP header; a revisit keeps the length of the full payload there."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["record_type"] == "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(row['url'] or f'urn:page:{row["page_id"]}', safe='/:?#[]@!$&()*+,;=%~-._')}",
             f"WARC-Payload-Digest: sha256:{row['payload_digest']}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the chunk table as ``.warc.gz`` files, one gzip member per record.

    The chunks of a record must follow each other, as ``record_chunks`` gives them.
    ``date`` is the time of the crawl.  Returns ``path`` and ``records`` per archive.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        rows = (r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist())
        row = next(rows, None)
        while row:
            path, size, records = f"{folder}/pages-{task:06d}-{made:05d}.warc.gz", 0, 0
            with storage.new_file(path) as out:
                while row and size < ARCHIVE:
                    pack, digest = zlib.compressobj(1, wbits=31), hashlib.sha256()
                    out.write(pack.compress(_head(row, date)))
                    while True:
                        digest.update(row["data"])
                        out.write(pack.compress(row["data"]))
                        size += len(row["data"]) + 500
                        if row["last"]:
                            break
                        row = next(rows)
                    if row["record_type"] == "response" and digest.hexdigest() != row["payload_digest"]:
                        raise ValueError(f"chunks of page {row['page_id']} are incomplete or out of order")
                    out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                    records, row = records + 1, next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
            made += 1

    return storage.stored(chunks.mapInArrow(write, "path string, records long"), folder, "archives")


def _fields(source) -> dict[str, str]:
    lines = iter(lambda: source.readline().strip(), b"")
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines)}


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """Read archives into a chunk table.

    ``payload_digest`` is that of the bytes up to the row, so in a response's last chunk it
    is the digest of the payload as read; a revisit has the one from its header.  Without
    ``with_data`` only last chunks come, without their bytes.
    """
    number = lambda text: int(text.rpartition(":")[2].rstrip(">"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("chunk", pa.int32()), ("last", pa.bool_()), ("data", pa.binary())])
        waiting, held = [], 0
        for path in (p for b in batches for p in b["path"].to_pylist()):
            with storage.open_file(path) as raw, gzip.GzipFile(fileobj=raw) as source:
                while source.readline():  # the version
                    head = _fields(source)
                    source.readline()  # the HTTP status
                    size, revisit = int(_fields(source)["content-length"]), head["warc-type"] == "revisit"
                    digest, left, chunk = hashlib.sha256(), 0 if revisit else size, 0
                    while True:
                        data = source.read(min(CHUNK, left))
                        if left and not data:
                            raise EOFError(path)
                        digest.update(data)
                        left -= len(data)
                        if with_data or not left:
                            waiting.append({"page_id": number(head["warc-record-id"]), "url": head["warc-target-uri"], "record_type": head["warc-type"],
                                            "refers_to": number(head["warc-refers-to"]) if revisit else None, "payload_bytes": size,
                                            "payload_digest": head["warc-payload-digest"].partition(":")[2] if revisit else digest.hexdigest(),
                                            "chunk": chunk, "last": not left, "data": data if with_data else None})
                            held += len(data) if with_data else 100
                        chunk += 1
                        if held > 4 * CHUNK:
                            yield pa.RecordBatch.from_pylist(waiting, schema=schema)
                            waiting, held = [], 0
                        if not left:
                            break
                    source.read(4)  # the end of the record
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, schema=schema)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, CHUNKS)
