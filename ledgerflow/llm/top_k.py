"""Exact top-k search by inner product, term at a time.

Candidates are packed into blocks that store each term's postings: the rows
where it is not zero, and their weights.  Every query row of a block scatters
its weighted postings into a dense array of scores, the best k of the array are
selected, and the blocks' selections merge into the final ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

K = 20
SCALE = 64
CANDIDATE_ROWS, QUERY_ROWS = 8192, 1024
# Queries whose score arrays are filled at once, so that they stay in the CPU cache.
AT_ONCE = 32


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """(id, terms): each component x as floor(scale * x); vectors that are null or hold null or non-finite components are left out."""
    x = F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return table.where(x.isNotNull() & ~F.coalesce(bad, F.lit(True))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(F.lit(float(scale)) * v.cast("double")).cast("long")).alias("terms"))


def _blocks(vectors: DataFrame, rows: int, path: str) -> DataFrame:
    """The vectors as a stored table of blocks of about ``rows`` rows: ids, and a dense matrix padded with zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), rows):
                some = batch.slice(begin, rows)
                order = np.argsort(some["id"].to_numpy(), kind="stable")
                terms = some["terms"]
                lengths = np.diff(terms.offsets.to_numpy())
                matrix = np.zeros((len(some), max(lengths.max(), 1)), "<i8")
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = terms.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([some["id"].to_numpy()[order].astype("<i8").tobytes()]), pa.array([matrix[order].tobytes()])],
                    names=["ids", "matrix"])

    parts = max(1, -(-vectors.count() // rows))
    vectors.repartition(parts).mapInArrow(pack, "ids binary, matrix binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _unpack(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(matrix, "<i8").reshape(len(ids), -1)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int):
    """Per query the k best other rows: (query index, row index, score); ties go to the smaller id.  ``ids`` ascend."""
    terms = min(queries.shape[1], matrix.shape[1])
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(matrix).max(initial=0)) * max(terms, 1)
    kind = np.int32 if bound < 2 ** 31 else np.int64
    postings = []
    for term in range(terms):
        rows = np.flatnonzero(matrix[:, term])
        postings.append((slice(None) if len(rows) == len(ids) else rows, matrix[rows, term].astype(kind)))
    queries = queries.astype(kind)
    found = []
    for begin in range(0, len(queries), AT_ONCE):
        some = queries[begin:begin + AT_ONCE]
        scores = np.zeros((len(some), len(ids)), kind)
        for term, (rows, weights) in enumerate(postings):
            scores[:, rows] += some[:, term, None] * weights
        own = query_ids[begin:begin + AT_ONCE, None] == ids
        least = min(k + int(own.sum(1).max(initial=0)), len(ids))
        # The k-th best score first, then only the rows that reach it.
        limit = np.partition(scores, len(ids) - least, axis=1)[:, len(ids) - least]
        query, row = np.nonzero((scores >= limit[:, None]) & ~own)
        value = scores[query, row]
        order = np.lexsort((row, -value.astype(np.int64), query))
        query, row, value = query[order], row[order], value[order]
        first = np.searchsorted(query, np.arange(len(some)))
        use = np.arange(len(query)) - first[query] < k
        found.append((query[use] + begin, row[use], value[use].astype(np.int64)))
    return [np.concatenate(column) for column in zip(*found)]


def search(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` candidates of highest inner product with each query.

    Both sides are (id long, terms array<long>); shorter vectors count as
    ended by zeros.  A candidate with the query's own id is left out; ties go
    to the smaller id.  Returns query_id, rank from 1, id and score.  Every
    query meets every candidate, block by block.
    """
    folder = new_work_dir(queries.sparkSession, "top-k")
    asked = _blocks(queries, QUERY_ROWS, f"{folder}/queries").toDF("query_ids", "queries")
    blocks = _blocks(candidates, CANDIDATE_ROWS, f"{folder}/candidates")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, query_matrix, ids, matrix in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, query_matrix = _unpack(query_ids, query_matrix)
                ids, matrix = _unpack(ids, matrix)
                query, row, score = best_of_block(query_ids, query_matrix, ids, matrix, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(ids[row]), pa.array(score)],
                                                 names=["query_id", "id", "score"])

    scored = asked.crossJoin(blocks).mapInArrow(best, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    found = search(vectors.where(F.col("id") % 20 == 0), vectors)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")
