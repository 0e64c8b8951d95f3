"""Hard negatives against scoring every pair in Python."""

import math
import random

import numpy as np

from ledgerflow.llm import hard_negatives

LARGE = 10 ** 9


def brute_force(rows, chosen, positives=5, negatives=5, lowest=80, highest=100):
    """Rows are (id, vector, label)."""
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in whole:
        if not chosen(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in whole if i != anchor)
        near = [(-s, i) for s, i, other in scores if other == label][:positives]
        for score, positive in near:
            window = [(-s, i) for s, i, other in scores if other != label and lowest * score <= -100 * s <= highest * score][:negatives]
            out += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(window, 1)]
    return sorted(out)


def mined(spark, rows, chosen, **settings):
    table = spark.createDataFrame([(*r, 1) for r in rows], "i long, v array<double>, c int, terms int")
    vectors = hard_negatives.labelled_vectors(table, "i", "v", "c")
    return sorted(map(tuple, hard_negatives.mine(vectors, vectors.where(chosen), **settings).collect()))


def test_embeddings_match_brute_force(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.vec_id % 3) for r in table.collect()]
    got = mined(spark, rows, "id % 10 = 0")
    assert got and got == brute_force(rows, lambda i: i % 10 == 0)


def test_odd_rows_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 8)
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.0, 0.0, 0.5, -1.25, 3.0]) for _ in range(rng.choice([3, 10, 20]))], rng.randrange(3)) for i in range(90)]
    rows += [(100 + i, [0.5] * 6, i % 2) for i in range(30)]  # ties
    rows += [(200, None, 1), (201, [1.0, None], 1), (202, [float("nan")], 1), (203, [float("inf")], 1), (204, [], 1), (205, [1.0], None), (206, [9.0], 77)]
    assert mined(spark, rows, "true") == brute_force(rows, lambda i: True)
    assert mined(spark, rows, "id < 40", positives=2, negatives=3, lowest=50, highest=95) == brute_force(rows, lambda i: i < 40, 2, 3, 50, 95)
    assert mined(spark, rows, "false") == []
    assert mined(spark, [], "true") == []


def test_lists_find_every_pair_above_a_threshold():
    rng = np.random.default_rng(3)
    terms = rng.integers(-200, 200, (300, 21)) * (rng.random((300, 21)) < 0.4)
    terms[:40] *= 10
    lists = hard_negatives.Lists(np.arange(300), np.zeros(300), terms)
    scores = terms[:50] @ terms.T
    for least in (-LARGE, 0, 1, 20_000, 300_000, LARGE):
        query, row, score = lists.reaching(terms[:50], np.full(50, float(least)), np.ones((50, 300), bool))
        assert sorted(zip(query, row)) == sorted(map(tuple, np.argwhere(scores >= least)))
        assert (scores[query, row] == score).all()
