"""Held-out accuracy of language identification, its codes and odd inputs."""

import itertools
import zlib

import pytest

from ledgerflow.llm import language_id


@pytest.mark.parametrize("languages", [2, 4, 6, 9, 40])
def test_codewords_are_apart(languages):
    code = language_id.codewords(languages)
    assert all(len(set(bits)) == 2 for bits in code.T)
    least = min((a != b).sum() for a, b in itertools.combinations(code, 2))
    assert least >= (1 if languages == 2 else 2)


def test_held_out_accuracy(spark, data_root):
    path = f"{data_root}/sf0.1"
    truth = {r.doc_id: r for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = language_id.document_languages(spark, path).collect()
    assert len(rows) == len(truth)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in truth[r.doc_id].text or ""))
    judged = [r for r in rows if r.held_out and r.lang_pred != "und" and truth[r.doc_id].lang]
    right = sum(r.lang_pred == truth[r.doc_id].lang for r in judged)
    assert right / len(judged) > 0.98
    assert sum(r.ambiguous for r in judged) / len(judged) < 0.01


def test_odd_inputs(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 !", "de"), (4, "the house of the man", "en"), (5, "x", None),
            (6, "das haus und der mann " * 20_000, "de"), (6, "das haus und der mann", "de")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    model = language_id.fit(docs)
    got = [(r.doc_id, r.lang_pred) for r in language_id.identify(docs, model).collect()]
    assert [g for g in sorted(got) if g[0] != 5] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (6, "de"), (6, "de")]
    assert language_id.identify(docs.limit(0), model).count() == 0
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
