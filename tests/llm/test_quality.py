"""Accuracy of the co-trained quality model on labels it did not see, and odd inputs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerflow.llm import quality
from ledgerflow.llm.ngram_weights import padded


def test_accuracy_on_unseen_labels(spark, data_root):
    path = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet")
    unseen = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    docs = spark.read.parquet(f"{path}/documents.parquet")
    keep = {r.doc_id: r.keep for r in quality.score_documents(docs, labels.where(~unseen)).collect()}
    assert len(keep) == docs.count()
    texts = {r.doc_id for r in docs.where(F.col("text").rlike(r"\S")).collect()}
    truth = [(r.quality, keep[r.doc_id]) for r in labels.where(unseen).collect() if r.doc_id in texts]
    for value in (0, 1):
        judged = [kept for given, kept in truth if given == value]
        assert sum(kept == value for kept in judged) / len(judged) > 0.97, value


def test_odd_inputs(spark):
    # Made-up rows: too few labels to learn from, null columns, an empty and a very long text.
    docs = spark.createDataFrame([(1, None, None, None, 1), (2, " \n", "a", "en", 2), (3, "word " * 50_000, None, "en", 3), (3, "b", "a", None, 4)],
                                 "doc_id long, text string, source string, lang string, quality int")
    labels = spark.createDataFrame([(1, None), (3, 1)], "doc_id long, quality int")
    got = sorted((r.doc_id, r.quality, r.keep) for r in quality.score_documents(docs, labels).collect())
    assert got == [(1, 0.0, False), (2, 0.0, False), (3, None, True), (3, None, True)]
    many = spark.createDataFrame([(i, "fine text here" if i % 2 else "$$$ ### $$", None, None) for i in range(100)],
                                 "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    assert all(r.keep == bool(r.doc_id % 2) for r in quality.score_documents(many, known).collect())
    assert quality.score_documents(many.limit(0), known).count() == 0


def test_every_sure_document_teaches_the_other_view(spark):
    # Made-up rows; the mean documents must equal those of a plain loop over all texts.
    rows = [(i, None if i == 7 else "fine text here " * (i % 5 + 1) if i % 2 else "$$$ ### 11", "abc"[i % 3], None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(5)
    model = quality.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(0, 90)], "doc_id long, quality int"), rounds=0)
    for learner, kinds in enumerate(quality._labelled_by_views(docs, model.content, model.page)):
        expected = {}
        for _, text, source, lang in rows:
            data, offsets = padded(pa.array([text], pa.string()))
            grams, layout = quality.content_view(data, offsets), quality.page_view(data, offsets, [source], [lang])
            content = grams.counts(0) / grams.total()[0]
            logit = model.page.logits(layout)[0] if learner == 0 else model.content.logits(content)
            if abs(logit) > np.log(quality.SURE / (1 - quality.SURE)):
                expected.setdefault((source, logit > 0), []).append(layout[0] if learner else content)
        assert len(expected) == len(kinds.sizes) > 3
        assert sorted(map(len, expected.values())) == sorted(kinds.sizes)
        means = sorted((np.mean(x, 0) for x in expected.values()), key=lambda m: tuple(np.round(m, 3)))
        assert np.allclose(means, sorted(kinds.means, key=lambda m: tuple(np.round(m, 3))), atol=1e-5)
