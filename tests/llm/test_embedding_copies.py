"""Near-copies among embeddings against comparing all pairs."""

import math

import numpy as np

from ledgerflow.llm import embedding_copies


def brute_force(rows, least=0.98):
    """(id, n_links, component_id, kept) per row (id, vector, label)."""
    def usable(vector, label):
        return label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector) and any(vector)

    whole = [i for i, (_, vector, label) in enumerate(rows) if usable(vector, label)]
    width = max((len(rows[i][1]) for i in whole), default=1)
    matrix = np.array([list(rows[i][1]) + [0.0] * (width - len(rows[i][1])) for i in whole]).reshape(-1, width)
    matrix /= np.abs(matrix).max(1, initial=0)[:, None]
    norms = np.sqrt((matrix ** 2).sum(1))
    labels = np.array([rows[i][2] for i in whole])
    linked = (matrix @ matrix.T / norms / norms[:, None] >= least) & (labels[:, None] == labels)
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    count = [0] * len(rows)
    for a, b in np.argwhere(np.triu(linked, 1)):
        count[whole[a]] += 1
        count[whole[b]] += 1
        parent[root(whole[a])] = root(whole[b])
    least_id = {}
    for i, row in enumerate(rows):
        least_id[root(i)] = min(row[0], least_id.get(root(i), row[0]))
    return sorted((row[0], count[i], least_id[root(i)], row[0] == least_id[root(i)]) for i, row in enumerate(rows))


def found(spark, rows, **settings):
    table = spark.createDataFrame([(*row, "x") for row in rows], "i long, v array<double>, label int, name string")
    return sorted(map(tuple, embedding_copies.near_copies(table, "i", "v", "label", **settings).collect()))


def test_job_matches_all_pairs(spark, sf001):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_copies.embedding_groups(spark, sf001).collect())) == brute_force(rows)


def test_groups_chains_and_copies(spark, monkeypatch):
    monkeypatch.setattr(embedding_copies, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embedding_copies, "RUN_ROWS", 4)
    monkeypatch.setattr(embedding_copies, "FAN_OUT", 2)
    rng = np.random.default_rng(4)
    vectors = []
    for size in (1, 2, 5, 40, 150):  # groups of near copies at various distances
        centre = rng.normal(size=12)
        vectors += [centre + rng.normal(size=12) * rng.choice([0.02, 0.1, 0.3]) for _ in range(size)]
    vectors += [vectors[-1]] * 60 + [vectors[-1] * 3] * 5 + list(rng.normal(size=(150, 12)))
    vectors += [[math.cos(a / 10), math.sin(a / 10)] + [0.0] * (a % 3) for a in range(20)]  # a chain, at times ended by zeros
    rows = [(int(i), [float(x) for x in v], int(i) % 7 % 2) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    assert found(spark, rows) == brute_force(rows)
    assert found(spark, rows, least=0.8) == brute_force(rows, 0.8)


def test_odd_rows(spark):
    ones = [1.0, 1.0, 1.0]
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, -0.0], 1), (4, [1.0, None], 1), (5, [float("nan")] * 3, 1), (6, [float("inf"), 0.0, 0.0], 1), (7, ones, None),
            (8, ones, 1), (8, ones, 1), (9, ones, 2), (10, [1e200] * 3, 1), (11, [1e-200] * 3, 1), (12, [-1.0] * 3, 1), (13, [2.0], -3)]
    assert found(spark, rows) == brute_force(rows)
    assert found(spark, rows[:7]) == brute_force(rows[:7])
    assert found(spark, []) == []


def test_distant_blocks_never_meet(spark):
    rng = np.random.default_rng(1)
    far = np.repeat(np.eye(8), 300, axis=0) + rng.normal(size=(2400, 8)) * 0.001
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(far)]
    got = found(spark, rows)
    assert [r[1:3] for r in got] == [(299, i // 300 * 300) for i in range(2400)]
    axes = embedding_copies.principal_axes(spark.createDataFrame([(r[1],) for r in rows[::10]], "v array<double>").toArrow()["v"].combine_chunks())
    assert np.allclose(axes.T @ axes, np.eye(axes.shape[1]))
    names = [f"{end}_{name}" for end in ("low", "high") for name in embedding_copies._BOUNDS]
    still = [0.0] * (len(names) // 2 - 2)
    table = spark.createDataFrame([(k, 0.0, float(k), *still, 0.0, k + 0.1, *still) for k in range(40)], ["block", *names])
    pairs = embedding_copies.block_pairs(table, 0.95).collect()
    assert sorted(map(tuple, pairs)) == sorted([(k, k) for k in range(40)] + [(k, k + 1) for k in range(39)])
