"""The best documents for each item by the words they share, found by a dual-tree search.

Scores are sums of whole numbers over an item's terms, each a weight that falls
with the number of documents holding the term, times a value that grows with its
occurrences and falls with the length of the document.

Items and documents each form a tree: single ones, runs of similar ones, and
whole blocks.  A node holds, for every term, the greatest weight or value below
it.  The product of two nodes bounds the score of every pair below them, so a
pair of nodes is dropped, exactly, once its bound falls short of the weakest
k-th score that the node's items have so far.  A task carries these scores from
one block of documents to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import slices, utf8, word_hashes
from ledgerflow.session import new_work_dir

K = 10
DOC_BLOCK, DOC_RUN = 4096, 64
# An item block ends at so many items or terms.
ITEM_BLOCK, ITEM_TERMS, ITEM_RUN = 256, 1 << 14, 8
# Bits of the filter that spares documents the terms of no item; a false hit costs space, never a result.
FILTER_BITS = 1 << 24

# Terms consist of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN_TERMS = np.ones(256, bool)
for _first, _last in ("09", "AZ", "az", "\x80\xff"):
    _BETWEEN_TERMS[ord(_first):ord(_last) + 1] = False


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of all texts, and the text it belongs to."""
    hashes, ends = word_hashes(*utf8(texts), _BETWEEN_TERMS)
    return hashes.view(np.int64), np.repeat(np.arange(len(texts)), np.diff(ends))


def _counted(text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different terms with their occurrences."""
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])])[:len(text)])
    return text[first], term[first], np.diff(np.append(first, len(text)))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in slices(batch["text"]):
            term, text = _terms(texts)
            text, term, _ = _counted(text, term)
            yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(text + at)), pa.array(term)], names=["item", "term"])
            at += len(texts)


def _filter_of(terms: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for every term."""
    place = F.col("term").bitwiseAND(FILTER_BITS - 1) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part in parts:
        bits[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
    return bits.ravel()


_DOC_PARTS = ["ids", "lengths", "docs", "terms", "counts"]


def _document_blocks(bits: np.ndarray):
    """Blocks of documents with the terms that items ask for, and how many documents and words they hold in all."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(bits, bitorder="little").view(bool)
        for batch in batches:
            for begin in range(0, len(batch), DOC_BLOCK):
                some = batch.slice(begin, DOC_BLOCK)
                at, found, lengths = 0, [], []
                for texts in slices(some["text"]):
                    term, text = _terms(texts)
                    lengths.append(np.bincount(text, minlength=len(texts)))
                    use = asked[term & (FILTER_BITS - 1)]
                    text, term, count = _counted(text[use], term[use])
                    found.append((text + at, term, count))
                    at += len(texts)
                docs, terms, counts = (np.concatenate(column) for column in zip(*found))
                lengths = np.concatenate(lengths)
                held, holders = np.unique(terms, return_counts=True)
                content = [some["id"].to_numpy(), lengths, docs, terms, counts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]), pa.array([held.tolist()], pa.list_(pa.int64())),
                     pa.array([holders.tolist()], pa.list_(pa.int64())), *(pa.array([c.astype("<i8").tobytes()]) for c in content)],
                    names=["n_docs", "n_words", "held", "holders", *_DOC_PARTS])

    return pack


def _item_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of items; each record is an item with its terms and their weights."""
    for batch in batches:
        sizes = np.diff(batch["terms"].offsets.to_numpy())
        begin = 0
        while begin < len(batch):
            upto = np.searchsorted(np.cumsum(sizes[begin:begin + ITEM_BLOCK]), ITEM_TERMS, side="right")
            some = batch.slice(begin, max(int(upto), 1))
            begin += len(some)
            items = np.repeat(some["item"].to_numpy(), sizes[begin - len(some):begin])
            yield pa.RecordBatch.from_arrays([pa.array([c.astype("<i8").tobytes()]) for c in (items, some["terms"].flatten().to_numpy(), some["weights"].flatten().to_numpy())],
                                             names=["items", "asked", "weights"])


def _similar_first(owner: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The different owners, ordered by their weightiest term so that neighbours share it."""
    order = np.lexsort((term, -weight, owner))
    owners, first = np.unique(owner[order], return_index=True)
    return owners[np.argsort(term[order][first], kind="stable")]


class Items:
    """A block of items as a tree, with the best documents found so far."""

    def __init__(self, items: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int):
        self.k = k
        self.terms, column = np.unique(terms, return_inverse=True)
        self.items = _similar_first(items, column, weights)
        place = np.argsort(self.items)
        self.weights = np.zeros((len(self.items), len(self.terms)))
        self.weights[place[np.searchsorted(self.items, items, sorter=place)], column] = weights
        self.runs = np.maximum.reduceat(self.weights, np.arange(0, len(self.items), ITEM_RUN))
        self.root = self.runs.max(0)
        self.best = [np.zeros(0, np.int64)] * 3  # item, document and score, the best first
        self.least = np.ones(len(self.items))  # what a document must score to enter

    def _add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = (np.concatenate(pair) for pair in zip(self.best, (item, doc, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        first = np.searchsorted(item, np.arange(len(self.items)))
        use = np.arange(len(item)) - first[item] < self.k
        self.best = [item[use], doc[use], score[use]]
        last = np.flatnonzero(np.arange(len(item)) - first[item] == self.k - 1)
        self.least[item[last]] = score[last]

    def meet(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, values: np.ndarray) -> int:
        """Search a block of documents, given as the values of their terms; returns how many pairs were scored."""
        column = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        use = self.terms[column] == terms
        docs, column, values = docs[use], column[use], values[use]
        if not len(docs):
            return 0
        order = _similar_first(docs, column, self.root[column])
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(order))
        at = place[docs]
        by_run = np.argsort(at // DOC_RUN, kind="stable")
        at, column, values = at[by_run], column[by_run], values[by_run]
        begin = np.searchsorted(at // DOC_RUN, np.arange(-(-len(order) // DOC_RUN) + 1))
        greatest = np.zeros((len(begin) - 1, len(self.terms)))
        np.maximum.at(greatest, (at // DOC_RUN, column), values)

        top = greatest.max(0)
        if self.root @ top < self.least.min():
            return 0
        starts = np.arange(0, len(self.items), ITEM_RUN)
        near = np.flatnonzero(self.runs @ top >= np.minimum.reduceat(self.least, starts))
        bounds = self.runs[near] @ greatest.T
        scored = 0
        for run in np.argsort(-bounds.max(0, initial=0), kind="stable"):
            open_runs = near[bounds[:, run] >= np.minimum.reduceat(self.least, starts)[near]]
            items = (open_runs[:, None] * ITEM_RUN + np.arange(ITEM_RUN)).ravel()
            items = items[items < len(self.items)]
            items = items[self.weights[items] @ greatest[run] >= self.least[items]]
            if not len(items):
                continue
            part = slice(begin[run], begin[run + 1])
            some, where = np.unique(column[part], return_inverse=True)
            members = order[run * DOC_RUN:(run + 1) * DOC_RUN]
            matrix = np.zeros((len(some), len(members)))
            matrix[where, at[part] - run * DOC_RUN] = values[part]
            scores = (self.weights[np.ix_(items, some)] @ matrix).astype(np.int64)
            scored += scores.size
            item, doc = np.nonzero(scores >= self.least[items, None])
            if len(item):
                self._add(items[item], ids[members[doc]], scores[item, doc])
        return scored


def search(items: DataFrame, docs: DataFrame, item_text: str = "text", doc_id: str = "doc_id", doc_text: str = "text", k: int = K) -> DataFrame:
    """The columns of ``items``, and rank from 1, doc_id and score of the ``k`` documents that fit each row best.

    Only documents with a score above 0 count; ties go to the smaller id.  A
    null or empty text has no terms: such an item gives no row, and such a
    document is never found.  Every row of either table counts for itself,
    repeated ones too.  Case is ignored for A to Z only.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "lexical-search")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    numbered = stored(items.select(F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")), "items")
    asked = stored(numbered.select("item", F.col(f"row.{item_text}").alias("text")).mapInArrow(_item_terms, "item long, term long"), "item-terms")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(doc_text).alias("text"))
    blocks = stored(texts.mapInArrow(_document_blocks(_filter_of(asked)), "n_docs long, n_words long, held array<long>, holders array<long>, "
                                     + ", ".join(f"{name} binary" for name in _DOC_PARTS)), "documents")

    n_docs, n_words = (total or 0 for total in blocks.agg(F.sum("n_docs"), F.sum("n_words")).first())
    holding = blocks.select(F.explode(F.arrays_zip("held", "holders")).alias("of")).groupBy(F.col("of.held").alias("term")).agg(F.sum("of.holders").alias("docs"))
    weight = F.floor(1000 * F.log((2 * F.lit(float(n_docs)) + 2) / (2 * F.col("docs") + 1))).cast("long")
    weighted = asked.join(holding, "term").groupBy("item").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("of"))
    item_blocks = stored(weighted.select("item", F.col("of.term").alias("terms"), F.col("of.weight").alias("weights")).mapInArrow(
        _item_blocks, "items binary, asked binary, weights binary"), "item-blocks")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = {}
        for batch in batches:
            for at in range(len(batch)):
                part = {name: np.frombuffer(batch[name][at].as_py(), "<i8") for name in ("items", "asked", "weights", *_DOC_PARTS)}
                key = int(part["items"][0])
                if key not in trees:
                    trees[key] = Items(part["items"], part["asked"], part["weights"], k)
                length = 100 - 90 + 90 * part["lengths"] * n_docs // n_words
                values = 10 ** 9 * part["counts"] // (1000 * part["counts"] + 8 * length[part["docs"]])
                trees[key].meet(part["ids"], part["docs"], part["terms"], values)
        for tree in trees.values():
            item, doc, score = tree.best
            yield pa.RecordBatch.from_arrays([pa.array(tree.items[item]), pa.array(doc), pa.array(score)], names=["item", "id", "score"])

    found = item_blocks.crossJoin(blocks.select(*_DOC_PARTS)).mapInArrow(best, "item long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(numbered, "item").select("row.*", "rank", F.col("id").alias("doc_id"), "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find items that leaked into the corpus."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    return search(items, spark.read.parquet(f"{data_dir}/documents.parquet")).select("item_id", "rank", "doc_id", "score")
