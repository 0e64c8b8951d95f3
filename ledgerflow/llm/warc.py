"""Web archives in WARC format: writing, an index of records, and reading records back by byte range.

Every task writes archives of separately compressed records straight to the
shared storage and returns an index row per record: archive, offset, length,
URL and digest.  The stored index is what makes an archive valid; files that a
lost task left behind appear in no index.  To read records, their index rows are
sorted by place, and neighbouring ranges are fetched with one request.

Archives are written and read through pyarrow's file systems: local or mounted
paths, S3, Google Cloud Storage, Azure and HDFS.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

# Smaller payloads are stored every time, as a revisit record would save nothing.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
# Ranges no further apart than this are read with one request of at most READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
# Most archive bytes that one task reads.
TASK_BYTES = 128 << 20
DATE = "2000-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "archive string, offset long, length long, url string, digest string, page_id long"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One record; a revisit names the record that holds its payload and leaves the payload out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    fields["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        payload = b""
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(head) + len(payload))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + head + payload + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The fields, the HTTP fields and the payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder`` and return the stored index.

    A null page has an empty payload.  Of pages with equal payloads of at
    least ``revisit_bytes`` bytes, that with the smallest id keeps it and the
    others refer to it.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = (pages.where(F.length("payload") >= revisit_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    repeated.write.parquet(f"{folder}/repeated")
    known = pages.sparkSession.read.parquet(f"{folder}/repeated")
    archives = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(archives)
        files.create_dir(root)
        out, place = None, 0
        for batch in batches:
            rows = []
            for page_id, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or place >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, place = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress(record(page_id, url, payload, digest, None if first in (None, page_id) else first), 5, mtime=0)
                out.write(data)
                rows.append((f"{archives}/{name}", place, len(data), url, digest, page_id))
                place += len(data)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _INDEX_TYPES)] if rows else [pa.array([], t) for t in _INDEX_TYPES],
                                             names=_INDEX_NAMES)
        if out:
            out.close()

    pages.join(known, "digest", "left").select("page_id", "url", "payload", "digest", "first").mapInArrow(
        write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


_INDEX_NAMES = ["archive", "offset", "length", "url", "digest", "page_id"]
_INDEX_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]


def _ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of sorted places that one request can fetch."""
    archive, run = None, []
    for name, offset, length in places:
        if run and (name != archive or offset - sum(run[-1]) > GAP_BYTES or offset + length - run[0][0] > READ_BYTES):
            yield archive, run
            run = []
        archive = name
        run.append((offset, length))
    if run:
        yield archive, run


def _tasks(index: DataFrame) -> int:
    """How many tasks read the records: all cores as soon as each has a whole request to make, more for large archives.

    The index rows are small, so their own size says nothing about the work.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    each = min(max(size // index.sparkSession.sparkContext.defaultParallelism, READ_BYTES), TASK_BYTES)
    return max(1, -(-size // each))


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of the index point to.

    Returns page_id, record_type, refers_to, url, payload_bytes and
    payload_digest of the full payload, and payload, which is null for a
    revisit.  The digest of a stored payload is computed again from its bytes.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, run in _ranges(zip(*(c.to_pylist() for c in batch.columns))):
                rows = []
                files, path = FileSystem.from_uri(archive)
                begin = run[0][0]
                with files.open_input_file(path) as f:
                    data = f.read_at(sum(run[-1]) - begin, begin)
                for offset, length in run:
                    fields, http, payload = parse(gzip.decompress(data[offset - begin:offset - begin + length]))
                    of = fields.get("WARC-Refers-To")
                    stored = fields["WARC-Type"] == "response"
                    rows.append((int(fields["WARC-Record-ID"][10:-1]), fields["WARC-Type"], int(of[10:-1]) if of else None,
                                 fields.get("WARC-Target-URI"), int(http["Content-Length"]),
                                 hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 payload if stored else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORD_TYPES)], names=_RECORD_NAMES)

    return index.select("archive", "offset", "length").repartitionByRange(_tasks(index), "archive", "offset").sortWithinPartitions(
        "archive", "offset").mapInArrow(read, "page_id long, record_type string, refers_to long, url string, "
                                              "payload_bytes long, payload_digest string, payload binary")


_RECORD_NAMES = ["page_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"]
_RECORD_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read every record back, and list what the archives hold for each page."""
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), new_work_dir(spark, "web-archive"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
