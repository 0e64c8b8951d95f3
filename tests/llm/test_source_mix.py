"""Targets, flow and selection of the source mix."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import source_mix


def test_targets_share_excess_by_weight():
    targets = source_mix.source_targets({"b": 100, "a": 10, None: 1000, "c": 0})
    assert targets["a"] == 20 and targets["c"] == 0
    assert targets["b"] == 200 and targets[None] == pytest.approx(1665 - 220)
    assert source_mix.source_targets({}) == {} and source_mix.source_targets({"a": 0}) == {"a": 0}


def test_flow_prefers_unused_words():
    # The shared set fills up x, so nothing repeats.
    taken = source_mix.route({"x": 10, "xy": 30, "y": 50}, {"x": ["x"], "xy": ["x", "y"], "y": ["y"]}, {"x": 35, "y": 55})
    assert taken == {"x": 10, "xy": 30, "y": 50}
    assert source_mix.route({"x": 10}, {"x": ["x"]}, {"x": 15}) == {"x": 15}
    assert source_mix.route({"x": 10}, {"x": ["x"]}, {"x": 99}) == {"x": 20}


def check(rows, sources):
    """Each source's words come within half a document of its target."""
    total, longest = defaultdict(int), defaultdict(int)
    for r in rows:
        s = sources[r.doc_id]
        total[s] += r.taken
        longest[s] = max(longest[s], r.size)
        assert 0 <= r.taken <= 2 * r.size
    for r in rows:
        s = sources[r.doc_id]
        assert abs(total[s] - r.target) <= longest[s] / 2 + 1, s


def test_job(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    rows = source_mix.mixed_documents(spark, sf001).collect()
    size = {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs}
    assert {r.doc_id: r["size"] for r in rows} == size
    check(rows, {d.doc_id: d.source for d in docs})
    assert sorted(rows) == sorted(source_mix.mixed_documents(spark, sf001).collect())


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (3, "w " * 50_000, "a"), (4, "a b", '"ü\\'), (5, "a b c", None), (5, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    copies, sizes, targets = source_mix.mix(docs, F.array("source"))
    assert sizes == {None: 4, "a": 50_000, '"ü\\': 2}
    assert len(copies.collect()) == 6
    assert source_mix.mix(docs.limit(0), F.array("source"))[0].count() == 0
