"""Language identification with error-correcting output codes.

Every language has a binary codeword.  For each bit, a classifier on byte
n-grams tells the languages with a one from those with a zero.  A text gets the
language whose codeword loses least against the bits' margins; a text whose
best two codewords lose about the same is flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_text import slices
from ledgerflow.llm.ngram_weights import FOLDED, Ngrams, padded

UNKNOWN = "und"
# About so many documents of each language are learned from.
TRAIN_DOCS = 4000
AMBIGUOUS_BELOW = 0.6
LENGTHS, BITS = (3, 4), 15
SAMPLE_TASKS = 8


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language: all splits for up to six, else random rows far from each other."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = [s for s in itertools.product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits).T
    draw, best, apart = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = draw.choice([-1, 1], (languages, 16 + int(8 * np.log2(languages))))
        code = code[:, abs(code.sum(0)) < languages]
        closest = min((a != b).sum() for a, b in itertools.combinations(code, 2))
        if closest > apart:
            best, apart = code, closest
    return best


class LanguageModel:
    """``weights`` has the log odds of every n-gram for each bit."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.code = codewords(len(self.languages))
        if len(self.languages) < 2:
            self.weights = np.zeros((len(LENGTHS) << BITS, self.code.shape[1]), np.float32)
            return
        share = np.array([counts[language] + 0.5 for language in self.languages], np.float64)
        share /= share.sum(1, keepdims=True)
        ones = np.stack([share[bits > 0].mean(0) for bits in self.code.T], 1)
        zeros = np.stack([share[bits < 0].mean(0) for bits in self.code.T], 1)
        self.weights = np.log(ones / zeros).astype(np.float32)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The index of each text's language, and how sure it is from 0 to 1."""
        if len(self.languages) < 2:
            return np.zeros(len(texts), np.int64), np.ones(len(texts))
        data, offsets = padded(texts)
        grams = Ngrams(FOLDED[data], offsets, LENGTHS, BITS)
        margins = grams.weighed(self.weights) / np.sqrt(np.maximum(grams.total(), 1))[:, None]
        loss = np.stack([np.logaddexp(0, -margins * word).sum(1) for word in self.code], 1)
        sure = np.exp(loss.min(1, keepdims=True) - loss)
        return loss.argmin(1), 1 / sure.sum(1)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        per_language: int = TRAIN_DOCS) -> LanguageModel:
    """Learn from about ``per_language`` documents of each language, drawn by a hash of their ids.

    Rows without text or language are not learned from.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.pmod(F.xxhash64(id_col), F.lit(1_000_000)).alias("draw"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    part = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n * 1_000_000)))
    sample = known.where(F.col("draw") < part[F.col("lang")]).select("lang", "text").repartition(SAMPLE_TASKS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            begin = 0
            for texts in slices(batch["text"]):
                langs = np.array(batch["lang"].slice(begin, len(texts)).to_pylist(), object)
                begin += len(texts)
                data, offsets = padded(texts)
                grams = Ngrams(FOLDED[data], offsets, LENGTHS, BITS)
                for lang in set(langs):
                    total[lang] = total.get(lang, 0) + grams.all_counts(langs == lang)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.string()), pa.array([c.astype("<i8").tobytes() for c in total.values()], pa.binary())],
            names=["lang", "counts"])

    counts: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(count, "lang string, counts binary").collect():
        counts[row.lang] = counts.get(row.lang, 0) + np.frombuffer(row.counts, "<i8")
    return LanguageModel(counts)


def predictor(spark: SparkSession, model: LanguageModel):
    """A column function: text to struct(lang, score)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(shared.value.languages, pa.string())
        for batch in batches:
            found = [shared.value.predict(texts) for texts in slices(batch)] or [(np.zeros(0, np.int64), np.zeros(0))]
            best, score = map(np.concatenate, zip(*found))
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    return predict


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` from 0 to 1, and ``ambiguous``.

    A text that is null or has no letter gets ``und``, score 0 and is not
    ambiguous.  Columns of these names are replaced.
    """
    found = "_language"
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "ambiguous": F.lit(False)})
    return (docs.withColumn(found, predictor(docs.sparkSession, model)(F.col(text_col))).withColumns({
        "lang_pred": F.when(has_letter, F.col(found)["lang"]).otherwise(UNKNOWN),
        "score": F.when(has_letter, F.col(found)["score"]).otherwise(0.0),
        "ambiguous": has_letter & (F.col(found)["score"] < AMBIGUOUS_BELOW)}).drop(found))


def held_out(id_col: str = "doc_id"):
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that did not see the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")
