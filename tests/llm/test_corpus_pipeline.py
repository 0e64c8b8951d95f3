"""The corpus pipeline end to end on small data."""

from collections import Counter

import corpus_pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf0001).toArrow())
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] > counts[3] > 0.5 * counts[0]
    assert max(Counter(r.doc_id for r in docs.collect()).values()) == 2
    assert all(stage(spark, docs.limit(0), sf0001).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_run(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert rows and all(r.lossless and len(r.token_ids) == 4 * r.n_tokens for r in rows)


def test_repeated_deliveries_count_once(spark):
    rows = [(i, f"story {i} " * 5, "en", "web", 40) for i in range(20)]
    docs = spark.createDataFrame(rows * 3 + [(7, "another text of seven", "en", "web", 21)], "doc_id long, text string, lang string, source string, n_chars long")
    once = spark.createDataFrame(corpus_pipeline.without_copies(spark, docs, "").toArrow())
    assert Counter(r.doc_id for r in once.collect()) == {i: 2 if i == 7 else 1 for i in range(20)}
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mixed_sources(spark, once, "").collect())
    assert len(mixed) == 21 and max(mixed.values()) == 2


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "Some text", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_stages_with_odd_rows_and_clashing_names(spark):
    """Null and empty texts, and columns named like those that the stages add."""
    names = ["copies", "component_id", "kept", "lang_pred", "token_ids", "size", "name"]
    rows = [(i, text, "en", source, *[i] * len(names)) for i, (text, source) in enumerate([(None, "a"), ("", None), (" \n", "a"), ("One text", "a"), ("Two texts", None)])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {', '.join(n + ' long' for n in names)}")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {3, 4}, name
    assert {r.doc_id: r.n_tokens for r in corpus_pipeline.encoded(spark, docs, "").collect()}[1] == 0
