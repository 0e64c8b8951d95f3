"""Hard negatives for contrastive training: rows of other labels that score almost like an anchor's positives.

Scores are integer inner products.  An anchor's positives are its best rows of
the same label, and each positive opens a window of scores just below its own,
which the best rows of other labels fill.

Both searches are threshold joins.  All rows lie in blocks with an inverted
index over groups of dimensions.  For a threshold, the index leaves out the last
dimensions of a row as soon as the norms of what follows cannot reach it alone.
Partial scores add up over the lists, and a pair is dropped once its partial
score and the remaining norms stay below the threshold; only pairs left over are
scored exactly.  Thresholds start high and are lowered for the windows that are
not full yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

POSITIVES, NEGATIVES = 5, 5
SCALE = 256
# Negatives score from this to that per cent of their positive's score.
LOWEST, HIGHEST = 80, 100
ROW_BLOCK, ANCHOR_BLOCK = 8192, 1024
# Anchors compared at once, and dimensions of one list.
AT_ONCE, LIST_WIDTH = 32, 8
# Where thresholds lie between the least and the greatest score of interest, in the order tried.
LEVELS = (0.8, 0.65, 0.5, 0.25, 0.0)
# No score lies beyond.
LIMIT = 1 << 62
# Share of both norms that rounding may take from a bound.
SLACK = 1e-9


def labelled_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int = SCALE) -> DataFrame:
    """(id, label, terms): each component x as floor(scale * x); rows without a label or with a null or non-finite component are left out."""
    x = F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return table.where(F.col(label_col).isNotNull() & x.isNotNull() & ~F.coalesce(bad, F.lit(True))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(F.lit(float(scale)) * v.cast("double")).cast("long")).alias("terms"))


def _matrix(lists: pa.Array, fill: int = 0) -> np.ndarray:
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.full((len(lists), max(lengths.max(initial=0), 1)), fill, "<i8")
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def _blocks(rows: DataFrame, size: int, path: str, side: str) -> DataFrame:
    """``rows`` as a stored table of blocks of about ``size`` rows by ascending id, with one binary column for each of theirs."""
    names = rows.columns
    outer = {"low": LIMIT, "high": -LIMIT}  # what is missing is an empty window

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), size):
                some = batch.slice(begin, size)
                some = some.take(pa.array(np.argsort(some["id"].to_numpy(), kind="stable")))
                content = [_matrix(some[n], outer.get(n, 0)) if pa.types.is_list(some[n].type) else some[n].to_numpy().astype("<i8") for n in names]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in content], names=[f"{side}_{n}" for n in names])

    parts = max(1, -(-rows.count() // size))
    rows.repartition(parts).mapInArrow(pack, ", ".join(f"{side}_{n} binary" for n in names)).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _rest(rows: np.ndarray) -> np.ndarray:
    """The norm of each row from each list's first dimension on, and 0 after the last."""
    squares = np.add.reduceat(rows * rows, np.arange(0, rows.shape[1], LIST_WIDTH), axis=1)
    return np.sqrt(np.pad(squares[:, ::-1].cumsum(1)[:, ::-1], ((0, 0), (0, 1))))


class Lists:
    """The rows of a block by dimension, the weightiest first, with the norms that bound what follows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, terms: np.ndarray):
        self.ids, self.labels, self.terms = ids, labels, terms
        whole = terms.astype(float)
        self.order = np.argsort(-(whole * whole).sum(0), kind="stable")
        self.rows = whole[:, self.order]
        self.rest = _rest(self.rows)

    def reaching(self, queries: np.ndarray, least: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of every allowed pair that scores at least the query's threshold."""
        weights = queries[:, self.order].astype(float)
        rest = _rest(weights)
        rows = np.arange(len(self.ids))
        partial = rest[:, :1] * self.rest[:, 0] * SLACK
        found = [(np.zeros(0, np.int64),) * 2]
        for turn in range(rest.shape[1]):
            ahead = rest[:, turn, None] * self.rest[rows, turn]
            alive = allowed[:, rows] & (partial + ahead >= least[:, None])
            # From here on the index holds only rows that could still reach a threshold by what follows alone.
            listed = ((ahead >= least[:, None]) & alive).any(0) if turn + 1 < rest.shape[1] else np.zeros(len(rows), bool)
            query, at = np.nonzero(alive & ~listed)
            found.append((query, rows[at]))
            rows, partial = rows[listed], partial[:, listed]
            if not len(rows):
                break
            these = slice(turn * LIST_WIDTH, (turn + 1) * LIST_WIDTH)
            partial += weights[:, these] @ self.rows[rows, these].T
        query, row = (np.concatenate(side) for side in zip(*found))
        score = np.concatenate([np.einsum("ij,ij->i", queries[query[i:i + 65536]], self.terms[row[i:i + 65536]]) for i in range(0, len(row) + 1, 65536)])
        use = score >= least[query]
        return query[use], row[use], score[use]

    def fill(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray, k: int) -> list[tuple]:
        """(query, window, row, score): the ``k`` best allowed rows of each window of each query; ties go to the smaller id."""
        reach = np.sqrt((queries.astype(float) ** 2).sum(1)) * self.rest[:, 0].max()
        top, floor = np.minimum(high.max(1), reach), np.maximum(low.min(1), -reach - 1)
        todo, found = np.arange(len(queries)), []
        for level in LEVELS:
            least = np.floor(floor + np.maximum(top - floor, 0) * level)[todo]
            query, row, score = self.reaching(queries[todo], least, allowed[todo])
            order = np.lexsort((row, -score, query))
            query, row, score = query[order], row[order], score[order]
            full, picked = np.ones(len(todo), bool), []
            for window in range(low.shape[1]):
                begin, end = low[todo, window], high[todo, window]
                inside = np.flatnonzero((score >= begin[query]) & (score <= end[query]))
                first = np.searchsorted(query[inside], np.arange(len(todo) + 1))
                inside = inside[np.arange(len(inside)) - first[query[inside]] < k]
                picked.append((inside, window))
                full &= (np.diff(first) >= k) | (least <= np.maximum(begin, floor[todo])) | (begin > end)
            found += [(todo[query[i]], np.full(len(i), window), row[i], score[i]) for at, window in picked for i in [at[full[query[at]]]]]
            todo = todo[~full]
            if not len(todo):
                break
        return [np.concatenate(column) for column in zip(*found)]


def _search(queries: DataFrame, blocks: DataFrame, k: int, same_label: bool, path: str) -> DataFrame:
    """(query, window, rank, id, score): the ``k`` best rows within each window, of the query's label or of the others.

    ``queries`` has id, label, terms, and the ends ``low`` and ``high`` of its windows.
    """
    asked = _blocks(queries, ANCHOR_BLOCK, path, "query")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                part = {name: np.frombuffer(value.as_py(), "<i8") for name, value in zip(batch.schema.names, batch.slice(at, 1).to_struct_array()[0].values())}
                ids, labels = part["query_id"], part["query_label"]
                terms, low, high = (part[f"query_{n}"].reshape(len(ids), -1) for n in ("terms", "low", "high"))
                rows = part["row_terms"].reshape(len(part["row_id"]), -1)
                width = max(rows.shape[1], terms.shape[1])
                terms, rows = (np.pad(side, ((0, 0), (0, width - side.shape[1]))) for side in (terms, rows))
                lists = Lists(part["row_id"], part["row_label"], rows)
                for i in range(0, len(ids), AT_ONCE):
                    some = slice(i, i + AT_ONCE)
                    allowed = ((labels[some, None] == lists.labels) == same_label) & (ids[some, None] != lists.ids)
                    query, window, row, score = lists.fill(terms[some], low[some], high[some], allowed, k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some][query]), pa.array(window.astype(np.int32)), pa.array(lists.ids[row]), pa.array(score)],
                                                     names=["query", "window", "id", "score"])

    scored = asked.crossJoin(blocks).mapInArrow(best, "query long, window int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query", "window").orderBy(F.desc("score"), "id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
         lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables are (id, label, terms) as from ``labelled_vectors``; shorter
    vectors count as ended by zeros.  A positive is one of the ``positives``
    best other rows of the anchor's label; its negatives are the ``negatives``
    best rows of other labels that score from ``lowest`` to ``highest`` per cent
    of its score.  Ties go to the smaller id.  An anchor without positives, and
    a positive without rows in its window, give no row; so does a positive with
    a score below zero.  Repeated rows count one by one, but an anchor's id only
    once, with its smallest label and vector.
    """
    folder = new_work_dir(rows.sparkSession, "hard-negatives")
    once = anchors.groupBy("id").agg(F.min(F.struct("label", "terms")).alias("of")).select("id", "of.label", "of.terms")
    blocks = _blocks(rows.select("id", "label", "terms"), ROW_BLOCK, f"{folder}/rows", "row")

    everything = once.select("*", F.array(F.lit(-LIMIT)).alias("low"), F.array(F.lit(LIMIT)).alias("high"))
    near = _search(everything, blocks, positives, True, f"{folder}/anchors").where("score >= 0")
    near.select(F.col("query").alias("id"), F.struct("rank", F.col("id").alias("positive"), "score").alias("near")).write.parquet(f"{folder}/positives")
    near = rows.sparkSession.read.parquet(f"{folder}/positives")

    # Window i belongs to the positive of rank i + 1.
    opened = near.groupBy("id").agg(F.sort_array(F.collect_list("near")).alias("near")).join(once, "id").select(
        "id", "label", "terms", F.expr(f"transform(near, p -> (p.score * {lowest} + 99) div 100)").alias("low"),
        F.expr(f"transform(near, p -> p.score * {highest} div 100)").alias("high"))
    found = _search(opened, blocks, negatives, False, f"{folder}/windows")
    return found.join(near.withColumnRenamed("id", "anchor"), (F.col("query") == F.col("anchor")) & (F.col("window") == F.col("near.rank") - 1)).select(
        F.col("query").alias("anchor_id"), F.col("near.positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("near.score").alias("positive_score"), F.col("score").alias("negative_score"))
