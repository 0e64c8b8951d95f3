"""Lexical search against scoring every document in Python."""

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerflow.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(items, docs, k=10):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holding.items()}
    out = []
    for item, text in items:
        asked, scores = set(terms(text)), []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_words, 1)
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_job_matches_brute_force(spark, sf001):
    items, docs = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("benchmark", "item_id"), ("documents", "doc_id")))
    assert sorted(map(tuple, lexical_search.benchmark_sources(spark, sf001).collect())) == brute_force(items, docs)


def test_odd_texts_in_small_blocks(spark, monkeypatch):
    for name, size in (("DOC_BLOCK", 32), ("DOC_RUN", 4), ("ITEM_BLOCK", 5), ("ITEM_TERMS", 40), ("ITEM_RUN", 2)):
        monkeypatch.setattr(lexical_search, name, size)
    rng = random.Random(6)

    def text(n):
        return " ".join(f"w{int(rng.paretovariate(0.4)) % 500}" for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(300)]
    docs += [(i + 1000, docs[i % 3][1]) for i in range(60)]  # repeated texts tie
    docs += [(2000, None), (2001, ""), (2002, "?! \n"), (2003, "Été ÉTÉ été_W1-w2\x7fw3"), (2004, "w1 " * 50_000), (2005, "日本語 中文"), (3, docs[3][1])]
    items = [(i, text(rng.choice([1, 4, 25]))) for i in range(25)]
    items += [(100, None), (101, ""), (102, "unheardof"), (103, "ÉTÉ W1"), (104, "日本語 w1"), (105, text(300)), (106, "w1 w1 W1")]
    documents = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item long").repartition(3)
    table = spark.createDataFrame([(*i, 0) for i in items], "i int, text string, terms int")
    got = lexical_search.search(table, documents, k=7).select("i", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, got)) == brute_force(items, docs, 7)
    assert lexical_search.search(table.limit(0), documents).count() == 0
    assert lexical_search.search(table, documents.limit(0)).count() == 0


def test_bounds_spare_most_pairs():
    """Documents that share no weighty term with an item are dropped in whole runs."""
    docs = np.repeat(np.arange(4096), 2)
    words = np.stack([np.arange(4096) // 16, np.full(4096, 9999)], 1).ravel()
    items = np.repeat(np.arange(64), 2)
    tree = lexical_search.Items(items, np.stack([np.arange(64), np.full(64, 9999)], 1).ravel(), np.tile([900, 1], 64), 10)
    scored = tree.meet(np.arange(4096), docs, words, np.full(8192, 1000))
    assert scored < 64 * 4096 / 5  # runs that tie with the weakest score are still looked at
    assert len(tree.best[0]) == 640 and (tree.best[1] // 16 == tree.items[tree.best[0]]).all()
