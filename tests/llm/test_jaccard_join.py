"""The similarity join against comparing all pairs."""

import random
import re

from ledgerflow.llm import jaccard_join
from ledgerflow.llm.components import components


def brute_force(rows, words=4, percent=85):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    lists = {}
    for i, s in enumerate(sets):
        for gram in s:
            lists.setdefault(gram, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for gram in s for j in lists[gram] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= percent * len(s | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_matches_all_pairs(spark):
    rng = random.Random(9)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (905, "one two three"), (906, "É a b c"), (907, "é a b c"),
            (908, "x " * 30_000), (909, "x " * 20_000)]
    for base in range(40):  # groups of near copies, from very short to long
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([5, 9, 11, 14, 16, 17, 18, 20, 30, 60, 200, 900]))]
        rows += [(base * 20 + i, edited(words, rng.randrange(0, max(2, len(words) // 25)), rng) + " tail" * rng.randrange(3)) for i in range(18)]
    line = "a common line of several words that very many texts share "
    rows += [(1000 + i, line + " ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(rng.choice([1, 3, 40])))) for i in range(150)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, name int")
    assert sorted(map(tuple, jaccard_join.similar_groups(docs, words=4, percent=85).collect())) == brute_force(rows)
    assert sorted(map(tuple, jaccard_join.similar_groups(docs).collect())) == brute_force(rows, 5, 80)
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_job(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, jaccard_join.document_groups(spark, sf001).collect())) == brute_force(rows)


def test_components_of_chains(spark, scratch):
    links = [(i, i + 1) for i in range(50)] + [(200, 100), (200, 300), (7, 7), (500, 500)]
    found = dict(components(spark.createDataFrame(links, "a long, b long"), scratch + "/c").collect())
    assert found == {i: 0 for i in range(51)} | {100: 100, 200: 100, 300: 100}
