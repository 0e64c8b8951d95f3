"""Exact deduplication against an index of live text digests.

The index is split into shards by digest.  Each shard holds a cuckoo filter,
which also allows deletion, and the digests it stands for with the document
that stays of each group.  A digest that misses the filter is certainly new;
a hit is verified against the stored digests of the shard.  A filter that
overflows is rebuilt at twice the size from the stored digests.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

# Rows of documents that one shard is made for.
SHARD_ROWS = 200_000
WHITE_SPACE = " \t\n\x0b\x0c\r"

INDEX_SCHEMA = "shard int, digest string, keep_id long, n_chars long, group_size long, filter binary"
_SLOTS, _KICKS = 4, 200


class CuckooFilter:
    """Approximate set of digests: false positives happen, false negatives do not."""

    def __init__(self, buckets: int = 64, table: bytes | None = None):
        self.table = array("H", table if table is not None else bytes(2 * _SLOTS * buckets))
        self.mask = len(self.table) // _SLOTS - 1

    @staticmethod
    def sized_for(keys: int) -> CuckooFilter:
        buckets = 64
        while buckets * _SLOTS * 0.8 < keys:
            buckets *= 2
        return CuckooFilter(buckets)

    def _places(self, digest: str) -> tuple[int, int, int]:
        mark = int(digest[:4], 16) or 1
        first = int(digest[4:16], 16) & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 7) & self.mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for slot in range(bucket * _SLOTS, (bucket + 1) * _SLOTS):
            if self.table[slot] == old:
                self.table[slot] = new
                return True
        return False

    def __contains__(self, digest: str) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.table[a * _SLOTS:(a + 1) * _SLOTS] or mark in self.table[b * _SLOTS:(b + 1) * _SLOTS]

    def add(self, digest: str) -> bool:
        """Whether there was room; without room the filter must be rebuilt, as one mark has lost its place."""
        mark, a, b = self._places(digest)
        if self._swap(a, 0, mark) or self._swap(b, 0, mark):
            return True
        bucket = b
        for kick in range(_KICKS):
            slot = bucket * _SLOTS + kick % _SLOTS
            mark, self.table[slot] = self.table[slot], mark
            bucket = self._other(bucket, mark)
            if self._swap(bucket, 0, mark):
                return True
        return False

    def remove(self, digest: str) -> None:
        """Take out a digest that was added before."""
        mark, a, b = self._places(digest)
        if not self._swap(a, mark, 0):
            self._swap(b, mark, 0)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()


class Shard:
    """One shard of the index while a task updates it."""

    def __init__(self, rows: Iterable[dict]):
        self.live: dict[str, list[int]] = {}
        table = None
        for row in rows:
            if row["digest"] is None:
                table = row["filter"]
            else:
                self.live[row["digest"]] = [row["keep_id"], row["n_chars"], row["group_size"]]
        self.filter = CuckooFilter(table=table) if table else CuckooFilter()

    def add(self, digest: str, keep_id: int, n_chars: int, group_size: int) -> None:
        group = self.live.get(digest) if digest in self.filter else None
        if group is None:
            self.live[digest] = [keep_id, n_chars, group_size]
            if not self.filter.add(digest):
                self._rebuild()
            return
        if (-n_chars, keep_id) < (-group[1], group[0]):
            group[:2] = keep_id, n_chars
        group[2] += group_size

    def remove(self, digest: str) -> None:
        if digest in self.filter and self.live.pop(digest, None):
            self.filter.remove(digest)

    def _rebuild(self) -> None:
        buckets = 2 * (self.filter.mask + 1)
        while True:
            self.filter = CuckooFilter(buckets)
            if all(map(self.filter.add, self.live)):
                return
            buckets *= 2

    def rows(self, shard: int) -> pa.Table:
        groups = list(self.live.values())
        n = len(groups)
        return pa.table({
            "shard": pa.array([shard] * (n + 1), pa.int32()),
            "digest": pa.array([*self.live, None], pa.string()),
            **{name: pa.array([*(g[i] for g in groups), None], pa.int64())
               for i, name in enumerate(("keep_id", "n_chars", "group_size"))},
            "filter": pa.array([None] * n + [self.filter.to_bytes()], pa.binary()),
        })


def squeezed(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, the SHA-256 of its text without white space, and its length in code points."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(squeezed(F.col(text_col)), 256).alias("digest"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("n_chars"),
    )


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest of a batch, so that a text with very many copies stays small in the shuffle."""
    for batch in batches:
        best: dict[str, list[int]] = {}
        for doc_id, digest, n_chars in zip(*(c.to_pylist() for c in batch.columns)):
            group = best.setdefault(digest, [doc_id, n_chars, 0])
            group[2] += 1
            if (-n_chars, doc_id) < (-group[1], group[0]):
                group[:2] = doc_id, n_chars
        groups = list(best.values())
        yield pa.RecordBatch.from_arrays(
            [pa.array(best, pa.string()), *(pa.array([g[i] for g in groups], pa.int64()) for i in range(3))],
            names=["digest", "keep_id", "n_chars", "group_size"])


class DigestIndex:
    """The index as a stored table; every change writes a new version of it.

    ``rows`` documents are expected over its life; more make larger shards.
    """

    def __init__(self, spark: SparkSession, rows: int):
        self.spark = spark
        self.shards = max(16, -(-rows // SHARD_ROWS))
        self.folder = new_work_dir(spark, "digest-index")
        self.version = 0
        self.table = spark.createDataFrame([], INDEX_SCHEMA)

    def _sharded(self, digests: DataFrame) -> DataFrame:
        return digests.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int"))

    def _update(self, changes: DataFrame, apply) -> None:
        def update(key: tuple[pa.Scalar], stored: pa.Table, changed: pa.Table) -> pa.Table:
            shard = Shard(stored.to_pylist())
            apply(shard, changed)
            return shard.rows(key[0].as_py())

        updated = self.table.groupBy("shard").cogroup(self._sharded(changes).groupBy("shard")).applyInArrow(update, INDEX_SCHEMA)
        self.version += 1
        path = f"{self.folder}/version-{self.version}"
        updated.write.parquet(path)
        self.table = self.spark.read.schema(INDEX_SCHEMA).parquet(path)

    def add(self, digests: DataFrame) -> None:
        """Insert documents given as (doc_id, digest, n_chars), copies included."""
        def apply(shard: Shard, changed: pa.Table) -> None:
            columns = (changed[c].to_pylist() for c in ("digest", "keep_id", "n_chars", "group_size"))
            for row in zip(*columns):
                shard.add(*row)

        self._update(digests.select("doc_id", "digest", "n_chars").mapInArrow(
            _combine, "digest string, keep_id long, n_chars long, group_size long"), apply)

    def remove(self, digests: DataFrame) -> None:
        """Delete the digests of column ``digest``; those that are not live change nothing."""
        def apply(shard: Shard, changed: pa.Table) -> None:
            for digest in changed["digest"].to_pylist():
                shard.remove(digest)

        self._update(digests.select("digest").where("digest IS NOT NULL").distinct(), apply)

    def groups(self) -> DataFrame:
        """One row per live digest: digest, keep_id, n_chars of the kept document, group_size."""
        return self.table.where("digest IS NOT NULL").select("digest", "keep_id", "n_chars", "group_size")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each document the one that stays of all with an equal text.

    Texts are equal if they are without ASCII white space; a null text counts
    as empty.  Of equal texts the longest stays, then that with the smallest
    id.  Returns doc_id, keep_id, group_size, kept and text_sha256.  An id
    that occurs twice gives two rows, both kept or both not.
    """
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'digests')}/table"
    text_digests(docs).write.parquet(path)
    digests = spark.read.parquet(path)
    index = DigestIndex(spark, digests.count())
    index.add(digests)
    groups = index.groups().drop("n_chars")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
