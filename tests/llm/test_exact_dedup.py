"""Groups of equal texts against a plain grouping, and the index's filter on its own."""

import hashlib
import random
import re
from collections import defaultdict

from ledgerflow.llm import exact_dedup


def digest(i):
    return hashlib.sha256(str(i).encode()).hexdigest()


def test_shard_keeps_exactly_the_live_digests():
    random.seed(3)
    shard, live = exact_dedup.Shard([]), {}
    for i in range(6000):
        d = digest(random.randint(0, 3000))
        if random.random() < 0.3:
            shard.remove(d)
            live.pop(d, None)
        else:
            shard.add(d, i, 5, 1)
            live[d] = live.get(d, 0) + 1
    assert {d: g[2] for d, g in shard.live.items()} == live
    assert all(d in shard.filter for d in live)
    false_hits = sum(digest(f"x{i}") in shard.filter for i in range(5000))
    assert false_hits < 25
    again = exact_dedup.Shard(shard.rows(0).to_pylist())
    assert again.live == shard.live and again.filter.to_bytes() == shard.filter.to_bytes()


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted((doc_id, min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for _, doc_id in g)


def test_groups_match_plain_grouping(spark):
    # Made-up texts: nulls, white space only, equal up to spacing, and a non-ASCII space, which counts.
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a b"), (5, "ab"), (6, "a\x0bb "), (7, "a b"), (8, "é" * 9), (9, "é" * 9)]
    rows += [(100 + i, "same  text") for i in range(50)] + [(200, "x" * 100_000), (201, "x" * 100_000 + " ")]
    docs = spark.createDataFrame([(a, b, "clash") for a, b in rows], "doc_id long, text string, digest string")
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == expected(rows)
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_job_matches_plain_grouping(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, exact_dedup.document_duplicates(spark, sf001).collect())) == expected(map(tuple, rows))


def test_index_over_several_batches(spark):
    def batch(ids):
        return spark.createDataFrame([(i, digest(i % 7), i) for i in ids], "doc_id long, digest string, n_chars long")

    index = exact_dedup.DigestIndex(spark, 100)
    index.add(batch(range(10)))
    index.remove(batch([3, 5]))
    index.add(batch(range(10, 20)))
    got = {r.digest: (r.keep_id, r.group_size) for r in index.groups().collect()}
    want = {}
    for i in [i for i in range(10) if i % 7 not in (3, 5)] + list(range(10, 20)):
        want[digest(i % 7)] = (i, want.get(digest(i % 7), (0, 0))[1] + 1)
    assert got == want
