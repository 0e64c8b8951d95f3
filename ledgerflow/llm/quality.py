"""A quality classifier trained by co-training two views of a document.

The content view sees the byte n-grams of the text, the page view its
metadata (source, language, length) and layout (lines, shares of kinds of
characters, repeated words).  Over several rounds, each view labels all the
documents that it is sure of for the other view.  The calibrated views together
then score every document.

Both views start from a sample of labelled documents of bounded size.  Every round
reads all documents whole: those that a view is sure of are added up by kind
(source, language and given label), and the other view learns from the mean
document of each kind.  So the training set stays small while every document
counts, and rare kinds are not lost in a sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import slices, word_hashes
from ledgerflow.llm.ngram_weights import Ngrams, padded

# About so many of the documents with a label are sampled.
LABELLED = 5000
ROUNDS = 3
# A view labels documents for the other one from this probability on.
SURE = 0.95
# Features are added up as whole multiples of this part, so that sums do not depend on their order.
PART = 2.0 ** -20
LENGTHS, BITS = (2, 3), 10
NAMES = 16  # slots for the names of sources, and as many for languages

# Kinds of bytes whose shares describe the layout.
_KINDS = {"line breaks": b"\n", "spaces": b" \t", "digits": b"0123456789", "capitals": bytes(range(65, 91)),
          "sentence marks": b".,;:!?'\"", "other marks": b"#$%&()*+-/<=>@[\\]^_`{|}~", "non-ASCII": bytes(range(128, 256))}
_KIND = np.stack([np.isin(np.arange(256), list(k)) for k in _KINDS.values()], 1).astype(np.float32)


def content_view(data: np.ndarray, offsets: np.ndarray) -> Ngrams:
    return Ngrams(data, offsets, LENGTHS, BITS)


def _slots(names: list) -> np.ndarray:
    return np.array([crc32(repr(n).encode()) % NAMES for n in names], np.int64)


def page_view(data: np.ndarray, offsets: np.ndarray, source: list, lang: list) -> np.ndarray:
    """A row per document: log length, shares of kinds of bytes and of repeated words, and slots of its source and language."""
    size = np.maximum(np.diff(offsets), 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(_KIND[:, k][data], dtype=np.float64)])[offsets]) / size
              for k in range(_KIND.shape[1])]
    words, begin = word_hashes(data, offsets)
    again = np.concatenate([[0], np.cumsum(np.append(False, words[1:] == words[:-1]))])[begin] if len(words) else begin
    shares.append(np.diff(again) / np.maximum(np.diff(begin), 1))
    names = np.zeros((len(size), 2 * NAMES))
    for k, values in enumerate((source, lang)):
        names[np.arange(len(size)), k * NAMES + _slots(values)] = 1
    return np.column_stack([np.log(size), *shares, *(np.sqrt(s) for s in shares), names])


def _solved(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray) -> np.ndarray:
    """The x with ``product(x) = right`` to about one part in a hundred, by conjugate gradients."""
    x, rest, way = np.zeros(len(right)), right, right
    size = rest @ rest
    enough = 1e-4 * size
    for _ in range(2 * len(right)):
        if size <= enough:
            break
        image = product(way)
        step = size / (way @ image)
        x, rest = x + step * way, rest - step * image
        size, before = rest @ rest, size
        way = rest + size / before * way
    return x


@dataclass
class Kinds:
    """Documents labelled by a view, as the mean features and the number of those of each kind."""

    means: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray


@dataclass
class View:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def fit(features: np.ndarray, labels: np.ndarray, penalty: float, kinds: Kinds | None = None, balanced: bool = True, steps: int = 25) -> View:
        """Newton steps; if ``balanced``, both classes weigh the same.

        The mean documents of ``kinds`` weigh as much together as the others do,
        each by the root of its number of documents.
        """
        mean, spread = features.mean(0, dtype=np.float64), features.std(0, dtype=np.float64) + 1e-6
        weigh = np.ones(len(features))
        if kinds and len(kinds.labels):
            roots = np.sqrt(kinds.sizes)
            weigh = np.append(weigh, roots * (len(weigh) / roots.sum()))
            features, labels = np.concatenate([features, kinds.means]), np.append(labels, kinds.labels)
        x = np.column_stack([(features - mean) / spread, np.ones(len(features))]).astype(np.float32)
        if balanced:
            good = weigh @ labels / weigh.sum()
            weigh = weigh * np.where(labels, 0.5 / max(good, 1e-9), 0.5 / max(1 - good, 1e-9))
        w = np.zeros(x.shape[1])
        ridge = np.full(len(w), penalty * len(x))
        ridge[-1] = 1e-6

        def times(v: np.ndarray) -> np.ndarray:
            return (x @ v.astype(np.float32)).astype(np.float64)

        def sums(v: np.ndarray) -> np.ndarray:
            return (v.astype(np.float32) @ x).astype(np.float64)

        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(times(w), -30, 30)))
            bend = weigh * np.maximum(p * (1 - p), 1e-5)
            step = _solved(lambda v: sums(bend * times(v)) + ridge * v, sums(weigh * (p - labels)) + ridge * w)
            w -= step
            if np.abs(step).max() < 1e-4:
                break
        return View(mean, w[:-1] / spread, float(w[-1]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) @ self.weights + self.bias


@dataclass
class QualityModel:
    content: View
    page: View
    mix: View  # of the two views' logits


def _content_logits(view: View, grams: Ngrams) -> np.ndarray:
    """The content view's logits of a batch, without a row of features per text."""
    return grams.weighed(view.weights.astype(np.float32)[:, None])[:, 0] / np.maximum(grams.total(), 1) + view.bias - view.mean @ view.weights


def _views(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Ngrams, np.ndarray]]:
    """Bounded runs of rows (text, source, lang, ...) with their n-grams and page features."""
    begin = 0
    for texts in slices(batch["text"]):
        rows = batch.slice(begin, len(texts))
        begin += len(texts)
        data, offsets = padded(texts)
        yield rows, content_view(data, offsets), page_view(data, offsets, rows["source"].to_pylist(), rows["lang"].to_pylist())


def _labelled_by_views(docs: DataFrame, content: View, page: View) -> list[Kinds]:
    """What the content view learns from the page view, and the page view from the content view, over all documents.

    Each task adds up its documents by kind, so that it returns a bounded number of sums.
    """
    shared = docs.sparkSession.sparkContext.broadcast((content, page))
    widths = len(content.weights) + 1, len(page.weights) + 1
    least = np.log(SURE / (1 - SURE))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, page = shared.value
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for rows, grams, layout in _views(batch):
                kind = (_slots(rows["source"].to_pylist()) * NAMES + _slots(rows["lang"].to_pylist())) * 2
                for learner, logits in enumerate((page.logits(layout), _content_logits(content, grams))):
                    for i in np.flatnonzero(np.abs(logits) > least):
                        features = layout[i] if learner else grams.counts(i) / max(grams.total()[i], 1)
                        total = sums.setdefault((learner, int(kind[i] + (logits[i] > 0))), np.zeros(widths[learner], np.int64))
                        total[:-1] += np.rint(features / PART).astype(np.int64)
                        total[-1] += 1
        for (learner, kind), total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([learner], pa.int32()), pa.array([kind], pa.int32()), pa.array([total], pa.list_(pa.int64()))],
                                             names=["learner", "kind", "sums"])

    each = docs.select("text", "source", "lang").mapInArrow(gather, "learner int, kind int, sums array<long>")
    added = (each.select("learner", "kind", F.posexplode("sums").alias("place", "part")).where("part <> 0")
             .groupBy("learner", "kind", "place").agg(F.sum("part").alias("part")).toArrow())
    learner, kind, place, part = (added[c].to_numpy() for c in ("learner", "kind", "place", "part"))
    found = []
    for k, width in enumerate(widths):
        kinds, row = np.unique(kind[learner == k], return_inverse=True)
        total = np.zeros((len(kinds), width))
        total[row, place[learner == k]] = part[learner == k]
        found.append(Kinds(total[:, :-1] * PART / total[:, -1:], total[:, -1], kinds % 2 == 1))
    return found


def _sample(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """About LABELLED documents with their label, drawn by a hash of their ids."""
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    known = labels.where(F.col(label).isNotNull())
    drawn = known.where(draw < F.lit(LABELLED / max(known.count(), 1) * 1_000_000)).select("doc_id", label).dropDuplicates(["doc_id"]).toArrow()
    given = docs.sparkSession.createDataFrame(drawn).select("doc_id", F.col(label).cast("int").alias("label"))
    return docs.join(given, "doc_id").select("doc_id", "text", "source", "lang", "label")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rounds: int = ROUNDS) -> QualityModel | None:
    """Train on ``docs`` (doc_id, text, source, lang) and ``labels`` (doc_id, ``label`` 0 or 1).

    A fifth of the labelled documents is kept apart to calibrate the views.
    None if the labels do not have both values.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grams, page in _views(batch):
                content = np.stack([grams.counts(i) for i in range(len(page))]) / np.maximum(grams.total(), 1)[:, None]
                packed = [pa.array([row.tobytes() for row in view.astype("<f4")], pa.binary()) for view in (content, page)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *packed, rows["label"]], names=["doc_id", "content", "page", "label"])

    rows = _sample(docs, labels, label).mapInArrow(features, "doc_id long, content binary, page binary, label int").toArrow()
    rows = rows.sort_by("doc_id")
    given = rows["label"].to_numpy() == 1
    if len(given) < 10 or given.all() or not given.any():
        return None
    views = [np.frombuffer(b"".join(rows[c].to_pylist()), "<f4").reshape(len(given), -1) for c in ("content", "page")]
    apart = np.arange(len(given)) % 5 == 0

    def fitted(kinds: list[Kinds | None]) -> list[View]:
        return [View.fit(view[~apart], given[~apart], penalty, kind) for view, penalty, kind in zip(views, (0.02, 0.001), kinds)]

    content, page = fitted([None, None])
    for _ in range(rounds):
        content, page = fitted(_labelled_by_views(docs, content, page))
    judged = apart if len({*given[apart]}) > 1 else ~apart
    both = np.stack([view.logits(features[judged]) for view, features in zip((content, page), views)], 1)
    return QualityModel(content, page, View.fit(both, given[judged], 0.001, balanced=False))


def score(docs: DataFrame, model: QualityModel) -> Column:
    """A column struct(quality, content, page) of probabilities for ``text``, ``source`` and ``lang``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("quality double, content double, page double")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = shared.value
        for columns in batches:
            parts = [np.zeros((0, 3))]
            for _, grams, layout in _views(pa.RecordBatch.from_arrays([*columns], names=["text", "source", "lang"])):
                content, page = _content_logits(model.content, grams), model.page.logits(layout)
                both = model.mix.logits(np.stack([content, page], 1))
                parts.append(1 / (1 + np.exp(-np.clip(np.stack([both, content, page], 1), -30, 30))))
            found = np.concatenate(parts)
            yield pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], ["quality", "content", "page"])

    return judge("text", "source", "lang")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: doc_id, quality, content_score, page_score and keep.

    A null or white text has quality 0 and is not kept.  If the labels cannot
    train a model, scores are null and every other document is kept.
    """
    docs = docs.select("doc_id", "text", "source", "lang")
    model = fit(docs, labels)
    found = score(docs, model) if model else F.lit(None).cast("struct<quality:double,content:double,page:double>")
    empty = ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    scored = docs.withColumn("found", found).withColumn("empty", empty)
    return scored.select(
        "doc_id", F.when(F.col("empty"), 0.0).otherwise(F.col("found.quality")).alias("quality"),
        F.col("found.content").alias("content_score"), F.col("found.page").alias("page_score"),
        (~F.col("empty") & F.coalesce(F.col("found.quality") >= 0.5, F.lit(True))).alias("keep"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
