"""Web archives with a shared Zstandard dictionary.

Each archive starts with a skippable frame that holds the dictionary, followed by one frame per record,
so any record can be read alone. Pages with equal payloads are stored once and revisited by the others.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderscan.llm.storage import stored
from insiderscan.session import new_output_path

DICTIONARY_FRAME = 0x184D2A5D
WRITTEN = "path string, records long, size long"
FOUND = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def build_dictionary(samples: list[bytes], size: int = 1 << 16) -> bytes:
    """A trained dictionary; with too few or too uniform samples, their plain text serves as one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return (b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: " + b"".join(samples))[-size:]


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", smallest_revisit: int = 1000,
                   archive_bytes: int = 1 << 26, sample_rows: int = 400) -> DataFrame:
    """Write one record per row of ``pages`` and return the list of archives (``path, records, size``).

    Reads ``page_id`` (long), ``url`` and ``html`` and ignores other columns; a null html is an empty payload, a
    null url leaves its header out, and a null id becomes a random record id. Of equal payloads of at least
    ``smallest_revisit`` bytes, the row with the largest id is the response; where all ids are null, each is one.
    The dictionary is built from the first 64 kB of ``sample_rows`` pages. A new archive begins after ``archive_bytes``
    of records. Each attempt of a task writes files of its own, and only those of finished tasks are listed, so a
    repeated task never leaves a record twice.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.encode("html", "UTF-8"))
    narrow = rows.select("page_id", digest.alias("digest"), F.octet_length("html").alias("bytes")).where(F.col("bytes") >= smallest_revisit)
    first = narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = stored(narrow.join(first, "digest").where("refers_to is not null and not page_id <=> refers_to")
                   .select(F.col("page_id").alias("again"), F.col("digest").alias("equal"), "refers_to").distinct(), "revisits")

    # The sample has a fixed number of rows.
    some = rows.select("page_id").orderBy(F.xxhash64("page_id")).limit(sample_rows).distinct()
    samples = [_response(r["page_id"], r["url"], r["html"].encode(), date)[0] for r in
               rows.join(F.broadcast(some), "page_id").select("page_id", "url", F.substring("html", 1, 1 << 16).alias("html"))
               .limit(sample_rows).collect()]
    dictionary = build_dictionary(samples)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        packer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary))
        done, out, name = [], None, ""
        records = size = 0
        for batch in batches:
            for page, url, html, known, refers_to in zip(*batch.columns):
                payload = html.as_py().encode("utf-8", "surrogatepass")
                make = _response if not refers_to.is_valid else _revisit
                record, _ = make(page.as_py(), url.as_py(), payload, date, refers_to.as_py())
                if out is None:
                    name, records, size = f"pages-{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(f"{top}/{name}")
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(packer.compress(record))
                records, size = records + 1, size + len(record)
                if size >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", records, size))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records, size))
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "records", "size"), d)) for d in done],
                                         pa.schema([("path", pa.string()), ("records", pa.int64()), ("size", pa.int64())]))

    marked = rows.withColumn("digest", digest).join(again, F.col("page_id").eqNullSafe(F.col("again")) & (F.col("digest") == F.col("equal")), "left")
    return stored(marked.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, WRITTEN), "archives")


def _record(kind: str, page: int | None, url: str | None, date: str, payload: bytes, body: bytes, more: str = "") -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = uuid.uuid4().urn if page is None else f"urn:page:{page}"
    target = "" if url is None else "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) + "\r\n"
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nWARC-Date: {date}\r\n{target}{more}"
            f"WARC-Payload-Digest: sha1:{sha1}\r\nContent-Type: application/http;msgtype=response\r\n"
            f"Content-Length: {len(http) + len(body)}\r\n\r\n")
    return head.encode("utf-8", "surrogatepass") + http + body + b"\r\n\r\n"


def _response(page: int | None, url: str | None, payload: bytes, date: str, _=None) -> tuple[bytes, str]:
    return _record("response", page, url, date, payload, payload), "response"


def _revisit(page: int, url: str | None, payload: bytes, date: str, refers_to: int) -> tuple[bytes, str]:
    more = ("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
            f"WARC-Refers-To: <urn:page:{refers_to}>\r\n")
    return _record("revisit", page, url, date, payload, b"", more), "revisit"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    with unpacker.stream_reader(stream, read_across_frames=True, closefd=False) as plain:
        data = b""
        while True:
            while (end := data.find(b"\r\n\r\n")) < 0:
                more = plain.read(1 << 16)
                if not more:
                    return
                data += more
            lines = data[:end].decode("utf-8", "surrogatepass").split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines[1:])
            start, length = end + 4, int(headers["Content-Length"])
            parts, held = [data], len(data)
            while held < start + length + 4:
                parts.append(plain.read(max(1 << 16, start + length + 4 - held)))
                if not parts[-1]:
                    raise ValueError("the archive ends within a record")
                held += len(parts[-1])
            data = b"".join(parts)
            yield headers, data[start:start + length]
            data = data[start + length + 4:]


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the listed archives.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) are those of the full payload, also for a revisit, which
    holds none; ``page_id`` is null where the page had none. A stored payload that doesn't match its digest fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = pa.fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_stream(name) as stream:
                    for headers, block in read_records(stream):
                        rows.append(dict(zip(schema.names, _described(headers, block))))
                        if len(rows) == 4096:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, FOUND)


def _described(headers: dict[str, str], block: bytes) -> tuple[int | None, int, str, str, int | None]:
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()

    def page(field: str) -> int | None:
        name = headers[field].strip("<>")
        return int(name.removeprefix("urn:page:")) if name.startswith("urn:page:") else None

    if headers["WARC-Type"] == "revisit":
        return page("WARC-Record-ID"), length, digest, "revisit", page("WARC-Refers-To")
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} is damaged")
    return page("WARC-Record-ID"), length, digest, "response", None


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and describe every record read back from them."""
    return read_archives(write_archives(pages, new_output_path(pages.sparkSession, "warc")))
