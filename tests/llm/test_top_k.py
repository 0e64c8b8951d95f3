"""Top-k search against scoring every pair in Python."""

import math
import random

from ledgerflow.llm import top_k


def brute_force(rows, chosen, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(chosen, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def test_job_matches_brute_force(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    got = sorted(map(tuple, top_k.nearest_embeddings(spark, sf0001).collect()))
    assert got == brute_force(rows, lambda i: i % 20 == 0, 20)


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_ROWS", 16)
    random.seed(2)
    rows = [(i, [random.choice([0.0, 0.0, 0.5, -1.25, 3.0]) for _ in range(6)]) for i in range(60)]
    rows += [(100 + i, [0.5] * 6) for i in range(30)] + [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")] * 6),
                                                        (204, []), (205, [1.0]), (206, [1e7] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, terms string")
    vectors = top_k.whole_vectors(table, "vec_id", "embedding")
    got = sorted((r.query_id, r["rank"], r.id, r.score) for r in top_k.search(vectors, vectors, 7).collect())
    assert got == brute_force(rows, lambda i: True, 7)
    few = vectors.where("id < 5")
    assert top_k.search(few, few, 7).count() == 20
    assert top_k.search(few, vectors.limit(0), 7).count() == 0
