"""Web archives: writing pages as WARC records and reading archives back in byte ranges.

Each record is a gzip member of its own, so an archive can be read from any point.  A
reading task scans its range for the gzip magic, decodes the start of each candidate, and
accepts it only if a WARC header follows; it owns the records that start inside its range
and reads the last one to its end, wherever that is.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.copies import digest, equal_groups
from marketlens.session import cut_lineage, run_folder

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
RECORD_SCHEMA = (
    "record_id long, record_type string, url string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI or plain path."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def warc_record(page_id: int, url: str | None, payload: bytes, sha256: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{sha256}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Writes one archive per partition into ``folder``; returns path and bytes of each archive.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest page_id
    is stored as a response and the others as revisits of it.  A NULL page has an empty
    payload; page_id must be unique and other columns are ignored.  Every attempt of a task writes a file of its own and only the files of
    successful attempts are returned, so a lost executor leaves no half-written archive.
    """
    html = F.coalesce("html", F.lit(""))
    groups = equal_groups(pages.select("page_id", *digest(html)), "page_id", ["text_sha256", "text_bytes", "text_check"])
    revisited = F.when((F.col("text_bytes") >= min_bytes) & (F.col("keep_id") != F.col("page_id")), F.col("keep_id"))
    groups = groups.select("page_id", "text_sha256", revisited.alias("refers_to"))
    rows = pages.select("page_id", "url", html.alias("html")).join(groups, "page_id")

    def write_batches(batches):
        system, path = open_folder(folder)
        path, size, out = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page_id, url, text, sha256, refers_to in zip(*batch.columns):
                out = out or system.open_output_stream(path, compression=None)
                record = warc_record(page_id.as_py(), url.as_py(), text.as_py().encode(), sha256.as_py(), refers_to.as_py(), date)
                out.write(record)
                size += len(record)
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], ["path", "bytes"])

    return cut_lineage(rows.mapInArrow(write_batches, "path string, bytes long"))


def _member(file, start: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at ``start``, or None if no WARC record starts there."""
    unpack, content, at = zlib.decompressobj(31), [], start
    file.seek(start)
    try:
        while not unpack.eof:
            data = file.read(BLOCK if content else 4096)
            if not data:
                return None
            at += len(data)
            content.append(unpack.decompress(data))
            if len(content) == 1 and not content[0].startswith(b"WARC/1."):
                return None
    except zlib.error:
        return None
    return b"".join(content), at - len(unpack.unused_data)


def records_in_range(file, start: int, stop: int) -> Iterator[bytes]:
    """Decoded records that start in [start, stop) of an open archive."""
    at = start
    while at < stop:
        if found := _member(file, at):
            yield found[0]
            at = found[1]
            continue
        file.seek(at + 1)
        data = file.read(min(BLOCK, stop - at - 1) + len(MAGIC) - 1)
        next_magic = data.find(MAGIC)
        at += 1 + next_magic if next_magic >= 0 else max(1, len(data) - len(MAGIC) + 2)


def parse_record(record: bytes) -> tuple:
    """A record as a row of ``RECORD_SCHEMA``."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    response = fields["WARC-Type"] == "response"
    return (
        page("WARC-Record-ID"), fields["WARC-Type"], fields["WARC-Target-URI"], page("WARC-Refers-To"),
        fields["WARC-Payload-Digest"].removeprefix("sha256:"), size, payload if response else None,
    )


def read_archives(archives: DataFrame, folder: str, range_bytes: int = 16 << 20) -> DataFrame:
    """All records of ``archives`` (path, bytes), read in ranges of ``range_bytes``: see RECORD_SCHEMA.

    ``folder`` tells the file system.  Payloads of revisits are NULL; their size and digest
    are those of the full payload.
    """

    def read_batches(batches):
        system, _ = open_folder(folder)
        arrow = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow)], names)
        for batch in batches:
            for path, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                with system.open_input_file(path) as file:
                    for record in records_in_range(file, start, stop):
                        rows.append(parse_record(record))
                        held += len(record)
                        if held > 8 * BLOCK:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    starts = archives.select("path", "bytes", F.explode(F.expr(f"sequence(0L, bytes - 1, {range_bytes}L)")).alias("start"))
    ranges = starts.select("path", "start", F.least(F.col("start") + range_bytes, "bytes").alias("stop"))
    # One task per range: the rows are tiny, so their number must not follow their size.
    tasks = archives.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0] or 1
    return ranges.repartition(int(tasks)).mapInArrow(read_batches, RECORD_SCHEMA)


def run_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives in the shared folder and read back from there."""
    archive_folder = run_folder(spark, "archives")
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archive_folder)
    records = read_archives(archives, archive_folder)
    payload = F.col("payload")
    return records.select(
        F.col("record_id").alias("page_id"),
        F.coalesce(F.octet_length(payload), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
