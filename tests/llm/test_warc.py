"""Archives read back as written, by index and as plain files."""

import glob
import gzip
import hashlib

from pyspark.sql import functions as F

from ledgerflow.llm import warc


def expected(pages):
    first = {}
    for page_id, _, page in sorted(pages, key=lambda p: p[0]):
        first.setdefault((page or "").encode(), page_id)
    out = []
    for page_id, _, page in pages:
        payload = (page or "").encode()
        revisit = len(payload) >= 100 and first[payload] != page_id
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first[payload] if revisit else None))
    return sorted(out)


def test_round_trip(spark, scratch):
    long = "é<p>\r\n\r\n" * 30_000
    pages = [(5, "http://x.example/ü b\r\nX: y", "same " * 40), (2, "http://x.example/2", "same " * 40), (3, None, None), (4, "", ""), (6, "u", "short"),
             (7, "u", "short"), (8, "u", long), (9, "v", long), (9, "v", long)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    index = warc.write_archives(table, scratch + "/a")
    rows = warc.read_records(index).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows) == expected(pages)
    assert {(r.page_id, bytes(r.payload).decode()) for r in rows if r.payload is not None} == {(i, p or "") for i, _, p in pages if i not in (5, 9)}
    chosen = warc.read_records(index.where("page_id IN (8, 2)")).collect()
    assert sorted(r.page_id for r in chosen) == [2, 8]
    plain = b"".join(gzip.open(f).read() for f in glob.glob(scratch + "/a/archives/*.warc.gz"))
    assert plain.count(b"WARC/1.1\r\n") == len(pages) and b"\r\nX: y" not in plain
    assert warc.read_records(warc.write_archives(table.limit(0), scratch + "/b")).count() == 0


def test_neighbouring_ranges_are_read_together():
    places = [("a", 0, 10), ("a", 10, 5), ("a", 20, 5), ("a", 10 ** 6, 5), ("b", 0, 1)]
    assert list(warc._ranges(iter(places))) == [("a", [(0, 10), (10, 5), (20, 5)]), ("a", [(10 ** 6, 5)]), ("b", [(0, 1)])]


def test_job(spark, sf001):
    pages = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    assert sorted(map(tuple, warc.archived_pages(spark, sf001).collect())) == expected(pages)


def test_tasks_follow_the_bytes_to_read(spark):
    def tasks(records, length):
        return warc._tasks(spark.range(records).select(F.lit(length).cast("long").alias("length")))

    cores = spark.sparkContext.defaultParallelism
    assert tasks(0, 1) == 1 and tasks(100, 10) == 1
    assert tasks(cores, warc.READ_BYTES) == tasks(cores, warc.TASK_BYTES) == cores
    assert tasks(1000, warc.TASK_BYTES) == 1000
